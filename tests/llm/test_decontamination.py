"""Tests comparing winnowing-based decontamination with a brute-force sliding window search."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm.decontamination import (
    Winnowing,
    detect_contamination,
    drop_contaminated,
)
from starmart.llm.ngrams import hash_words
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    make_dataframe,
    generate_text,
    with_extra_columns,
)
from tests.support import sort_rows, collect_sorted_rows

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
BENCHMARK_ITEMS = [
    *((n, generate_text(1000 + n, n, vocabulary=10**6)) for n in range(2, 30)),
    (30, "la " * 12),
    (31, generate_text(7, 300, vocabulary=4)),
    (32, "Delivered, TWICE!"),
    (32, "ONE"),
    (None, "without any id"),
    (33, None),
    (34, "?!"),
]


def make_contaminated_text(seed):
    """Mix filler text with benchmark excerpts, some one word shorter than the match window."""
    rng, parts = random.Random(seed), []
    for _, item in rng.sample(BENCHMARK_ITEMS[:30], 3):
        start = rng.choice([0, 0, 1, 5])
        excerpt = item.split()[start : start + rng.choice([9, 10, 11, 25])]
        parts += [
            rng.choice([" ", ", ", "\n-"]).join(excerpt).upper(),
            generate_text(seed, seed % 3),
        ]
    return " ".join(parts)


CORPUS = [
    *((n, make_contaminated_text(n)) for n in range(120)),
    *((200 + n, generate_text(n, 200, vocabulary=4)) for n in range(10)),
    (300, f"{generate_text(300, 50_000)} {BENCHMARK_ITEMS[20][1]}"),
    (301, "la " * 40),
    *EDGE_CASE_DOCUMENTS,
]


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(text):
    """Return the word count, matched word positions and matching benchmark item IDs."""
    words = tokenize(text)
    positions = set()
    item_ids = set()
    for item_id, item in (
        (n, tokenize(item)) for n, item in BENCHMARK_ITEMS if tokenize(item)
    ):
        size = min(len(item), 10)
        windows = {item[pos : pos + size] for pos in range(len(item) - size + 1)}
        for pos in (
            pos for pos in range(len(words)) if words[pos : pos + size] in windows
        ):
            positions.update(range(pos, pos + size))
            item_ids.add(item_id)
    return len(words), sorted(positions), sorted(item_ids - {None})


@pytest.fixture(scope="module")
def expected():
    return [brute_force_contamination(text) for _, text in CORPUS]


@pytest.mark.parametrize(("session", "gram"), [("cluster_like", 6), ("spark", 2)])
def test_detect_contamination_matches_brute_force(request, expected, session, gram):
    spark = request.getfixturevalue(session)
    result = detect_contamination(
        make_documents(spark, CORPUS),
        make_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        gram=gram,
    )
    actual = [
        (doc_id, n_words, [pos for span in spans for pos in range(*span)], item_ids)
        for doc_id, n_words, spans, item_ids in result.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (n, *e) for (n, _), e in zip(CORPUS, expected, strict=True)
    )


def test_drop_contaminated_keeps_exactly_the_clean_documents(spark, expected):
    clean_rows = [
        row
        for row, (_, positions, _) in zip(CORPUS, expected, strict=True)
        if not positions
    ]
    filtered = drop_contaminated(
        make_documents(spark, CORPUS),
        make_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    )
    assert collect_sorted_rows(filtered) == sort_rows(with_extra_columns(clean_rows))
    assert 10 < len(clean_rows) < len(CORPUS) - 10


def test_empty_inputs_produce_no_matches(spark):
    no_items = make_dataframe(spark, [], BENCHMARK_SCHEMA)
    items = make_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    assert collect_sorted_rows(
        detect_contamination(make_documents(spark, [(1, "a b")]), no_items)
    ) == [(1, 2, [], [])]
    assert (
        collect_sorted_rows(detect_contamination(make_documents(spark, []), items))
        == []
    )


def word_lists(**kwargs):
    return st.lists(st.sampled_from([b"a", b"b", b"c"]), **kwargs)


@given(word_lists(), word_lists(min_size=10, max_size=10), word_lists())
def test_window_fingerprints_are_preserved_in_any_context(prefix, window, suffix):
    window_positions, _ = Winnowing().fingerprints(hash_words(window))
    text_positions, _ = Winnowing().fingerprints(hash_words(prefix + window + suffix))
    assert (
        len(window_positions)
        and np.isin(window_positions + len(prefix), text_positions).all()
    )
