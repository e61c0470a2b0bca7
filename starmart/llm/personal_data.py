"""Personal data (PII) detection using regex matching, validation and context-based scoring.

Detection is a single projection of built-in Spark expressions. To avoid catastrophic backtracking,
the patterns use possessive quantifiers and only match from the start of a run of their characters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.functions.text import as_text
from starmart.llm.spans import let, find_matches, redact_spans, total, with_context

MIN_SCORE = 0.5

# Score adjustments for a supporting or negative context word near a span.
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.25

# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "order|invoice|serial|sku|isbn|imei|tracking|version|build|sample|dummy"
)
# Context words that commonly appear near each kind of personal data.
EMAIL_WORDS = "e-?mail|mail|contact|correo|courriel"
IP_ADDRESS_WORDS = "ip|address|host|client|login"
CARD_WORDS = "card|credit|debit|visa|mastercard|amex|cvv|cartão|tarjeta|carte|karte"
PHONE_WORDS = "phone|tel|call|mobile|cell|fax|whatsapp|telefone?|teléfono|téléphone"
ACCOUNT_WORDS = "iban|account|bank|transfer|conta|cuenta|compte|konto"
TAX_WORDS = "cpf|ssn|social security|taxpayer|tax id"


@dataclass(frozen=True)
class Recognizer:
    """Finds matches of ``pattern`` that pass ``valid`` and gives each an initial ``score``.

    Matches of a base recognizer are always reported; the others must reach the minimum score.
    ``hint`` is a substring of every match, used as a prefilter so most documents skip the regex.
    """

    kind: str
    pattern: str
    score: float
    supporting_words: str
    valid: Callable[[Column], Column] = F.isnotnull
    hint: str = ""
    is_base: bool = False

    def spans(self, text: Column) -> Column:
        """Return the validated matches in ``text`` with their scores."""

        def score_match(match: Column) -> Column:
            context = F.concat_ws(" ", match["before"], match["after"])

            def context_contains(words: str) -> Column:
                return context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

            adjustment = CONTEXT_BOOST * context_contains(
                self.supporting_words
            ) - CONTEXT_PENALTY * context_contains(NEGATIVE_CONTEXT_WORDS)
            return F.struct(
                F.lit(self.kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                F.round(F.least(self.score + adjustment, F.lit(1.0)), 2).alias("score"),
                F.lit(self.is_base).alias("is_base"),
            )

        prefiltered = F.when(text.contains(self.hint), text).otherwise("")
        valid_matches = F.filter(
            find_matches(prefiltered, self.pattern), lambda m: self.valid(m["value"])
        )
        return F.transform(with_context(text, valid_matches), score_match)


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in ``value`` pass the Luhn checksum."""

    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return total(F.transform(F.reverse(_extract_digits(value)), weight_digit)) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Check whether an IBAN has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def passes_mod_11(value: Column) -> Column:
    """Check whether a Brazilian CPF has two valid check digits and is not one repeated digit."""

    def check_digit_matches(digits: Column, count: int) -> Column:
        weighted = F.transform(
            F.slice(digits, 1, count), lambda digit, i: digit * (count + 1 - i)
        )
        return total(weighted) * 10 % 11 % 10 == F.get(digits, count)

    def is_valid(digits: Column) -> Column:
        return (
            check_digit_matches(digits, 9)
            & check_digit_matches(digits, 10)
            & (F.array_min(digits) < F.array_max(digits))
        )

    return let(_extract_digits(value), is_valid)


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.regexp_count(value, F.lit("[0-9]")).between(
        min_digits, max_digits
    )


def _card_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: _digit_count_validator(min_digits, max_digits)(
        value
    ) & passes_luhn(value)


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


# Maps each IBAN length to the country codes that use it.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}

_IBAN = "|".join(
    f"(?:{c})[0-9]{{2}}(?: ?[0-9A-Z]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items()
)
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_CARD = "[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"


def _standalone_number_pattern(first_char: str, rest: str) -> str:
    """Build a regex that skips longer numbers or words; ``first_char`` must match one character."""
    return rf"{first_char}(?<![\w+].|[0-9][ .-].){rest}(?!\w|[ .-][0-9])"


_SHORT_CARD = _standalone_number_pattern("[34]", "(?:[ -]?[0-9]){12,14}")
_LOCAL_PHONE = _standalone_number_pattern(
    r"\(", r"[0-9]{2,3}\) ?[0-9]{3,5}[ -][0-9]{4}"
)
_CPF = _standalone_number_pattern("[0-9]", r"[0-9]{2}\.?[0-9]{3}\.?[0-9]{3}-[0-9]{2}")
_SSN = _standalone_number_pattern(
    "[0-8]", "[0-9]{2}(?<!000|666)-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"
)

RECOGNIZERS = (
    Recognizer("email", _EMAIL, 0.8, EMAIL_WORDS, hint="@", is_base=True),
    Recognizer("ip", _IP, 0.6, IP_ADDRESS_WORDS, _is_valid_ipv4, is_base=True),
    Recognizer("card", _CARD, 0.7, CARD_WORDS, _card_validator(16, 19), is_base=True),
    Recognizer(
        "phone",
        _PHONE,
        0.6,
        PHONE_WORDS,
        _digit_count_validator(8, 15),
        hint="+",
        is_base=True,
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN})\b",
        0.8,
        ACCOUNT_WORDS,
        passes_mod_97,
    ),
    Recognizer("short_card", _SHORT_CARD, 0.4, CARD_WORDS, passes_luhn),
    Recognizer("local_phone", _LOCAL_PHONE, 0.4, PHONE_WORDS, hint="("),
    Recognizer("cpf", _CPF, 0.6, TAX_WORDS, passes_mod_11, hint="-"),
    Recognizer("ssn", _SSN, 0.3, TAX_WORDS, hint="-"),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.is_base)


def personal_data_spans(
    text: ColumnOrName,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return ``kind``, ``start``, ``end``, ``score`` and ``is_base`` for each PII span in a text.

    Spans follow the order of ``recognizers``, then start offset. Spans of different kinds may
    overlap. Null and empty texts have no spans.
    """
    candidates = F.concat(
        *(recognizer.spans(as_text(text)) for recognizer in recognizers)
    )
    return F.filter(
        candidates, lambda span: span["is_base"] | (span["score"] >= min_score)
    )


def find_personal_data(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including rows with a null or duplicate id."""
    return documents.select(
        "doc_id", personal_data_spans("text", min_score).alias("spans")
    )


def redact_personal_data(
    documents: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Mask personal data in ``text``, preserving all rows and columns."""
    return documents.withColumn(
        "text", redact_spans("text", personal_data_spans("text", min_score))
    )
