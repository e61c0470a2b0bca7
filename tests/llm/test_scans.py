"""Test the secret and PII scanners against reference Python regular expressions.

All credentials, numbers and addresses in this file are synthetic test data.
"""

from __future__ import annotations

import random
import re
from string import ascii_letters, digits

import pytest
from pyspark.sql import functions as F

from starmart.llm import jobs, personal_data, secret_scan
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    generate_text,
    with_extra_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    reversed_digits = extract_digits(match)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and checksum % 10 == 0


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_FRAGMENTS = [
    *" =:'\"\né\N{DOG FACE}",
    *"token Secret= API_KEY: to\N{KELVIN SIGN}en= passwd AKIA TEST00 0123456789abcdef abc".split(),
]
PII_FRAGMENTS = [
    *" .-+@()_\né\N{DOG FACE}\N{ARABIC-INDIC DIGIT ONE}",
    *"ana a@b.example .org 1. 25. 0255. 256 10.0.0.1 4111111111111111 4111 +1 555".split(),
]


def find_reference_spans(text, patterns):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]


def find_spans_by_text(spark, find, texts):
    spans_by_id = dict(find(make_documents(spark, list(enumerate(texts)))).collect())
    return {text: spans_by_id[doc_id] for doc_id, text in enumerate(texts)}


@pytest.mark.parametrize(
    ("find", "shapes", "fragments", "order"),
    [
        (
            secret_scan.find_secrets,
            SECRET_PATTERNS,
            SECRET_FRAGMENTS,
            lambda span: span[1],
        ),
        (personal_data.find_personal_data, PII_PATTERNS, PII_FRAGMENTS, lambda span: 0),
    ],
)
def test_base_spans_match_reference_regexes(spark, find, shapes, fragments, order):
    rng = random.Random(1)
    corpus = [(n, "".join(rng.choices(fragments, k=60))) for n in range(1500)]
    corpus += [(2000, "".join(rng.choices(fragments, k=50_000))), *EDGE_CASE_DOCUMENTS]
    expected = [
        (n, sorted(find_reference_spans(text or "", shapes), key=order))
        for n, text in corpus
    ]
    assert {kind for _, spans in expected for kind, _, _ in spans} == set(shapes)
    result = find(make_documents(spark, corpus)).collect()
    actual = [
        (n, [(s.kind, s.start, s.end) for s in spans if s.is_base])
        for n, spans in result
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert collect_sorted_rows(find(make_documents(spark, []))) == []


@pytest.mark.parametrize(
    "find", [secret_scan.find_secrets, personal_data.find_personal_data]
)
def test_long_repetitive_input_does_not_hang_or_overflow(spark, find):
    texts = ["1" * 200_000, "1 " * 100_000, "x" * 200_000 + "@", "a@b" + ".c" * 100_000]
    assert sum(map(len, find_spans_by_text(spark, find, texts).values())) == 1


def test_randomness_statistics_are_z_scores_on_random_input(spark):
    symbols = F.expr("transform(sequence(1, 40), n -> int(pmod(xxhash64(id, n), 16)))")
    statistics = (
        secret_scan.uniformity,
        secret_scan.runs,
        secret_scan.serial_correlation,
    )
    samples = spark.range(4000).select(symbols.alias("symbols"))
    scores = samples.select(
        *(statistic(F.col("symbols"), F.lit(16)) for statistic in statistics)
    ).toPandas()
    assert scores.mean().tolist() == pytest.approx([0] * 3, abs=0.06)
    assert scores.std().tolist() == pytest.approx([1] * 3, abs=0.06)


@pytest.mark.parametrize("job", [jobs.scan_secrets, jobs.scan_personal_data])
def test_scan_plan_has_no_python_udf_or_shuffle(spark, small_data, capsys, job):
    job(spark, small_data).explain("formatted")
    plan = capsys.readouterr().out
    assert "struct<doc_id:bigint,text:string>" in plan
    assert not re.search("Python|Arrow|Exchange", plan)


def test_detects_random_tokens_without_false_positives(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(alphabet, k=rng.randrange(32, 64)))
        for alphabet in secret_scan.ALPHABETS
        for _ in range(40)
    ]
    non_secrets = [
        "internationalization",
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "test_random_tokens_are_discovered",
        "src/main/resources/application-production",
        "deadbeef00deadbeef00deadbeef00",
        digits * 4,
        ascii_letters,
        "Qx7" * 12,
        "aZ3kQ9xT",
    ]
    spans_by_text = find_spans_by_text(
        spark, secret_scan.find_secrets, keys + non_secrets
    )
    flagged = {
        text
        for text, spans in spans_by_text.items()
        if any(s.kind == "random" for s in spans)
    }
    assert flagged <= set(keys) and len(flagged) > 0.95 * len(keys)


def test_multiple_testing_correction_suppresses_only_short_tokens(spark):
    rng = random.Random(3)
    extra_candidates = " internationalization" * 200

    def count_detections(token_length, suffix):
        texts = [
            "".join(rng.choices(ascii_letters + digits, k=token_length)) + suffix
            for _ in range(50)
        ]
        return sum(
            map(
                len, find_spans_by_text(spark, secret_scan.find_secrets, texts).values()
            )
        )

    assert count_detections(22, extra_candidates) < 20 and count_detections(22, "") > 40
    assert count_detections(80, extra_candidates) == 50


@pytest.mark.parametrize(
    ("template", "separator", "half", "least"),
    [
        ("example.org/hooks/{}/send", "-", 20, 48),
        ("key_{}", "/", 20, 48),
        ("use {}", "", 8, 30),
    ],
)
def test_detects_short_and_embedded_keys(spark, template, separator, half, least):
    rng = random.Random(4)
    alphabet = ascii_letters + digits
    halves = ["".join(rng.choices(alphabet, k=half)) for _ in range(100)]
    keys = [separator.join(halves[n : n + 2]) for n in range(0, 100, 2)]
    spans_by_text = find_spans_by_text(
        spark, secret_scan.find_secrets, [template.format(key) for key in keys]
    )
    detected = {
        text[span.start : span.end]
        for text, spans in spans_by_text.items()
        for span in spans
    }
    assert len(detected & set(keys)) >= least


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": ["iban"],
        "pay GB83 WEST 1234 5698 7654 32 NOW": [],
        "Amex 3782 822463 10005": ["short_card"],
        "Amex 3782 822463 10006": [],
        "it was 3782 822463 10005": [],
        "card order 3782 822463 10005": ["short_card"],
        "é 111.444.777-35": ["cpf"],
        "é 111.444.777-36": [],
        "é 111.111.111-11": [],
        "invoice 111.444.777-35": [],
        "SSN 123-45-6789": ["ssn"],
        "SSN 666-45-6789": [],
        "part 123-45-6789": [],
        "call (555) 555-0100": ["local_phone"],
        "call +1 (555) 555-0100": ["phone"],
    }
    spans_by_text = find_spans_by_text(
        spark, personal_data.find_personal_data, list(expected)
    )
    assert {
        text: [span.kind for span in spans] for text, spans in spans_by_text.items()
    } == expected


def test_context_keyword_applies_to_all_numbers_within_window(spark):
    emoji_padding = "\N{DOG FACE}" * 22
    expected = {
        "SSN 123-45-6789, 234-56-7890": ["ssn"] * 2,
        "123-45-6789, 234-56-7890: SSN": ["ssn"] * 2,
        "call (555) 555-0100, (555) 555-0101": ["local_phone"] * 2,
        "Amex 3782 822463 10005, 3714 496353 98431": ["short_card"] * 2,
        f"{emoji_padding}\nSSN {emoji_padding} 123-45-6789, 234-56-7890": ["ssn"] * 2,
        f"{emoji_padding}\nSSN {emoji_padding}  123-45-6789, 234-56-7890": ["ssn"],
    }
    spans_by_text = find_spans_by_text(
        spark, personal_data.find_personal_data, list(expected)
    )
    assert {
        text: [span.kind for span in spans] for text, spans in spans_by_text.items()
    } == expected


def test_context_adjusts_score_without_dropping_base_span(spark):
    texts = [
        "version 10.1.2.3",
        f"host {generate_text(1, 30)} 10.1.2.3",
        "host 10.1.2.3",
    ]
    spans_by_text = find_spans_by_text(spark, personal_data.find_personal_data, texts)
    assert [span.score for (span,) in spans_by_text.values()] == [0.35, 0.6, 0.95]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    text = f"\N{DOG FACE} token={'0123abcd' * 4} and 10.0.0.1@example.org"
    corpus = make_documents(spark, [(1, text), *EDGE_CASE_DOCUMENTS])
    redacted = personal_data.redact_personal_data(secret_scan.redact_secrets(corpus))
    expected = [(1, "\N{DOG FACE} [REDACTED] and [REDACTED]"), *EDGE_CASE_DOCUMENTS]
    assert collect_sorted_rows(redacted) == sort_rows(with_extra_columns(expected))
