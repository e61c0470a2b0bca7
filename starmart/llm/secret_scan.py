"""Detect secrets in text using known patterns and statistical randomness tests.

Each token is mapped to the smallest matching encoding alphabet and tested for uniformity, runs and
serial correlation. These tests have little power on short tokens, so the null hypothesis is
reversed: a token is assumed to be ordinary text, whose deviation from randomness grows with the
square root of its length. The resulting p-values go through a length-weighted Benjamini-Hochberg
procedure within each document: once over all tokens, and once over long tokens only, so that the
many short words in prose do not mask a long key.

The whole scan is a single projection of built-in Spark expressions.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.functions.labels import first_match
from starmart.functions.text import as_text
from starmart.llm.spans import let, find_matches, redact_spans, total

FALSE_DISCOVERY_RATE = 0.05

# Tokens with at least this many characters are also tested as a separate family.
LONG_TOKEN = 20

# Names and words of n characters are at least this many times sqrt(n) standard errors from random.
BASELINE_DEVIATION = 0.85

RANDOM_KIND = "random"

_ASSIGNMENT = (
    r"""(?i)(?=[psta])(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
)
# Known secret formats: kind, search pattern, and a validation pattern the match must also satisfy.
SECRET_PATTERNS = (
    (
        "assign",
        _ASSIGNMENT + "[A-Za-z0-9+/_.=-]++",
        rf"\A{_ASSIGNMENT}[A-Za-z0-9+/_.=-]{{8}}",
    ),
    ("access", "AKIA[A-Z0-9]{12,}+", ""),
    ("hex", "[0-9a-f]{32,}+", ""),
)
BASE_KINDS = tuple(kind for kind, _, _ in SECRET_PATTERNS)

# The alphabets of common encodings, smallest first.
ALPHABETS = (
    digits,
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    digits + ascii_uppercase,
    digits + ascii_lowercase,
    digits + ascii_uppercase + ascii_lowercase,
    "+/" + digits + ascii_uppercase + ascii_lowercase,
    "-_" + digits + ascii_uppercase + ascii_lowercase,
)
_SYMBOLS = "A-Za-z0-9+/_-"
# The tests need at least two symbols. A run matching no alphabet is parsed as base64 and base64url.
_RUN = f"(?<![{_SYMBOLS}])[{_SYMBOLS}]{{2,}}+={{0,2}}"
_PARTS = ("[A-Za-z0-9+/]{2,}+={0,2}", "[A-Za-z0-9_-]{2,}+={0,2}")
# A short lowercase word only uses the upper half of its alphabet. That alone puts its
# p-value above 0.2, well over the default false discovery rate, so its tests can be skipped.
_NO_PLAIN_WORD = f"(?![a-z]{{1,{LONG_TOKEN - 1}}}+(?![{_SYMBOLS}]))"


def secret_spans(
    text: ColumnOrName, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> Column:
    """Return the ``kind``, ``start``, ``end`` and ``is_base`` of each secret in the text.

    Known pattern matches are base spans and always reported; random tokens have kind ``random``.
    Spans are ordered by start, then by kind, and may overlap. Null or empty text yields no spans.
    """
    text = as_text(text)
    matches = {
        kind: _find_valid_matches(text, pattern, validation_pattern)
        for kind, pattern, validation_pattern in SECRET_PATTERNS
    }
    matches[RANDOM_KIND] = _find_random_tokens(text, false_discovery_rate)

    def label_spans(rank: int, kind: str) -> Column:
        constants = {"rank": rank, "kind": kind, "is_base": kind != RANDOM_KIND}
        labels = [F.lit(value).alias(name) for name, value in constants.items()]
        return F.transform(
            matches[kind],
            lambda span: F.struct(
                span["start"].alias("start"), *labels, span["end"].alias("end")
            ),
        )

    sorted_spans = F.sort_array(
        F.concat(*(label_spans(rank, kind) for rank, kind in enumerate(matches)))
    )
    return F.transform(sorted_spans, lambda span: span.dropFields("rank"))


def find_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including rows with null or duplicate ids."""
    return documents.select(
        "doc_id", secret_spans("text", false_discovery_rate).alias("spans")
    )


def redact_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Redact secrets in ``text``, preserving all rows and columns."""
    spans = secret_spans("text", false_discovery_rate)
    return documents.withColumn("text", redact_spans("text", spans))


def uniformity(symbols: Column, base: Column) -> Column:
    """Return the chi-squared z-score of the symbol counts, which is high if they are skewed."""
    length = F.size(symbols)
    counts = F.transform(
        F.array_distinct(symbols),
        lambda symbol: length - F.size(F.array_remove(symbols, symbol)),
    )
    chi_squared = (
        base * total(F.transform(counts, lambda count: F.pow(count, 2))) / length
        - length
    )
    return (chi_squared - (base - 1)) / F.sqrt(2 * (base - 1) * (1 - 1 / length))


def runs(symbols: Column, base: Column) -> Column:
    """Return the z-score of the runs test over the lower and upper halves of the alphabet."""
    num_pairs = F.size(symbols) - 1
    changes = F.filter(
        symbols, lambda s, i: (s < base / 2) != (F.get(symbols, i - 1) < base / 2)
    )
    return (F.size(changes) - num_pairs / 2) / F.sqrt(num_pairs / 4)


def serial_correlation(symbols: Column, base: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the symbols."""
    num_pairs = F.size(symbols) - 1
    mean = (base - 1) / 2
    variance = (base * base - 1) / 12
    next_symbols = F.slice(symbols, 2, num_pairs)
    products = F.transform(
        next_symbols, lambda symbol, i: (symbol - mean) * (symbols[i] - mean)
    )
    return total(products) / (variance * F.sqrt(num_pairs))


def ordinary_text_p_value(token: Column) -> Column:
    """Return the probability that ordinary text this long looks as random; null if untestable."""

    def compute_p_value(symbols: Column, base: Column) -> Column:
        # The runs and serial correlation tests largely overlap, so weight them as a single test.
        order_score = F.hypot(
            runs(symbols, base), serial_correlation(symbols, base)
        ) / math.sqrt(2)
        deviation = F.hypot(uniformity(symbols, base), order_score)
        return _normal_cdf(deviation - BASELINE_DEVIATION * F.sqrt(F.size(symbols)))

    def score_with_alphabet(alphabet: Column) -> Column:
        base = F.length(alphabet)
        symbols = F.transform(
            F.split(token, ""), lambda char: F.position(char, alphabet) - 1
        )
        is_testable = base.isNotNull() & (F.length(token) > 1)
        return F.when(
            is_testable,
            let(base, lambda n: let(symbols, lambda s: compute_p_value(s, n))),
        )

    return let(_infer_alphabet(token), score_with_alphabet)


def _find_valid_matches(text: Column, pattern: str, validation_pattern: str) -> Column:
    return F.filter(
        find_matches(text, pattern),
        lambda match: match["value"].rlike(validation_pattern),
    )


def _infer_alphabet(token: Column) -> Column:
    """Return the smallest matching alphabet. Single-case ones require a digit in the token."""

    def matches_alphabet(alphabet: str) -> Column:
        is_mixed_case = "a" in alphabet and "A" in alphabet
        return token.rlike(
            rf"\A{'' if is_mixed_case else '(?=[^0-9]*+[0-9])'}[{alphabet}]++\z"
        )

    return first_match((matches_alphabet(alphabet), alphabet) for alphabet in ALPHABETS)


def _find_random_tokens(text: Column, fdr: float) -> Column:
    def select_significant(tokens: Column) -> Column:
        long_tokens = F.filter(
            tokens, lambda token: token["end"] - token["start"] >= LONG_TOKEN
        )
        long_length = total(
            F.transform(long_tokens, lambda token: token["end"] - token["start"])
        )
        total_length = F.length(F.regexp_replace(text, f"[^={_SYMBOLS}]++", ""))
        return F.array_union(
            _apply_fdr_control(long_tokens, long_length, fdr),
            _apply_fdr_control(tokens, total_length, fdr),
        )

    pattern = _NO_PLAIN_WORD + _RUN if fdr <= FALSE_DISCOVERY_RATE else _RUN
    return let(_score_tokens(find_matches(text, pattern)), select_significant)


def _split_run(run: Column) -> Column:
    """Split a run that mixes base64 and base64url separators; otherwise keep it as one token."""

    def to_absolute_span(part: Column) -> Column:
        start = run["start"] + part["start"]
        end = run["start"] + part["end"]
        return F.struct(
            start.alias("start"), end.alias("end"), part["value"].alias("value")
        )

    parts = F.array_union(*(find_matches(run["value"], pattern) for pattern in _PARTS))
    is_mixed = run["value"].rlike("[+/]") & run["value"].rlike("[_-]")
    return F.when(is_mixed, F.transform(parts, to_absolute_span)).otherwise(
        F.array(run)
    )


def _score_tokens(matches: Column) -> Column:
    """Score the tokens in the matched runs and sort by ascending ``evidence`` (p-value / length)."""

    def score_match(match: Column) -> Column:
        start, end = match["start"], match["end"]
        p_value = let(F.rtrim(match["value"], F.lit("=")), ordinary_text_p_value)
        evidence = p_value / (end - start)
        return F.struct(
            evidence.alias("evidence"), start.alias("start"), end.alias("end")
        )

    tokens = F.transform(F.flatten(F.transform(matches, _split_run)), score_match)
    return F.sort_array(F.filter(tokens, lambda token: token["evidence"].isNotNull()))


def _apply_fdr_control(
    scored_tokens: Column, family_length: Column, fdr: float
) -> Column:
    """Apply the Benjamini-Hochberg step-up procedure, weighting each token by its length."""

    def step_up(tokens: Column, num_chars: Column) -> Column:
        def rank_if_significant(token: Column, index: Column) -> Column:
            return F.when(token["evidence"] * num_chars <= fdr * (index + 1), index + 1)

        cutoff_rank = F.array_max(F.transform(tokens, rank_if_significant))
        return F.slice(tokens, 1, F.coalesce(cutoff_rank, F.lit(0)))

    return let(
        scored_tokens,
        lambda tokens: let(family_length, lambda length: step_up(tokens, length)),
    )


def _normal_cdf(z_score: Column) -> Column:
    """Approximate the standard normal CDF to within 0.0002 (Bowling et al., 2009)."""
    return let(z_score, lambda z: 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z)))
