"""Line deduplication against a comparison of all pairs of lines."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from unittest import mock

import pytest
from pyspark.sql import functions as F

from starmart.llm.corpus import document_key
from starmart.llm.line_dedup import deduplicate_lines_with_stats, remove_repeated_lines
from starmart.llm.set_join import RANK_SHIFT, JaccardBounds, PrefixIndex
from starmart.llm.word_sets import build_line_word_sets
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    mutate_text,
    generate_text,
    with_extra_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def make_near_duplicate_lines(seed):
    """Lines of all sizes from a few families, many of them just above or below a threshold."""
    chance = random.Random(seed)
    for _ in range(6):
        size = chance.choice([1, 2, 4, 5, 9, 10, 20, 45, 70, 130, 260, 600])
        words = generate_text(
            size + chance.randrange(2), size, vocabulary=10**5
        ).split(" ")
        shortened = " ".join(words[chance.randrange(size // 5 + 1) :])
        added = generate_text(
            chance.random(), chance.randrange(size // 6 + 2), vocabulary=300
        )
        yield f"{mutate_text(shortened, chance.random(), chance.randrange(size // 9 + 1))}\t{added}\r"


CORPUS = [
    *((n, "\n".join(make_near_duplicate_lines(n))) for n in range(100)),
    (100, "a\n\na\n \nb"),
    *(
        (101 + n, mutate_text(generate_text(101, 20_000, vocabulary=10**6), n, 100))
        for n in range(2)
    ),
    *EDGE_CASE_DOCUMENTS,
]


def get_word_set(line):
    return frozenset(re.findall(r"[^ \t\r\n]+", line))


def get_deduplicated_lines(frame, threshold):
    """By id and text, the lines of each document that match no earlier line."""
    ordered = frame.select(document_key(), "text").distinct().orderBy("doc").collect()
    least = Fraction(str(threshold))
    earlier = set()
    left = {}
    for (doc_id, _), text in ordered:
        left[doc_id, text] = []
        for line in [] if text is None else text.split("\n"):
            own = get_word_set(line)
            if not own or all(
                len(own & other) < least * len(own | other) for other in earlier
            ):
                left[doc_id, text].append(line)
            earlier.add(own)
    return left


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_the_lines_left_equal_brute_force(spark, threshold):
    corpus = make_documents(spark, CORPUS)
    left = get_deduplicated_lines(corpus, threshold)
    expected = []
    for doc_id, text in CORPUS:
        lines = 0 if text is None else text.count("\n") + 1
        kept = left[doc_id, text]
        expected.append((doc_id, lines, lines - len(kept), text and "\n".join(kept)))
    assert collect_sorted_rows(
        deduplicate_lines_with_stats(corpus, threshold)
    ) == sort_rows(expected)


def test_documents_keep_their_columns_and_go_only_if_they_lose_all_words(cluster_like):
    rows = [*CORPUS, (500, "b\n\na")]
    corpus = make_documents(cluster_like, rows)
    left = get_deduplicated_lines(corpus, 0.8)
    texts = [(n, text, text and "\n".join(left[n, text])) for n, text in rows]
    expected = [
        (n, new)
        for n, old, new in texts
        if get_word_set(new or "") or not get_word_set(old or "")
    ]
    assert len(expected) < len(rows)
    with mock.patch.multiple("starmart.llm.set_join", FAMILY_SIZE=2, CROWD_SIZE=4):
        assert collect_sorted_rows(remove_repeated_lines(corpus)) == sort_rows(
            with_extra_columns(expected)
        )


def test_a_large_family_of_similar_lines_does_not_yield_all_its_pairs(spark):
    line = " ".join(f"word{n}" for n in range(40))
    family = [(n, mutate_text(line, n)) for n in range(3000)]
    proposed, propose = [], PrefixIndex.candidates

    def counted(index, settled):
        pairs = propose(index, settled)
        proposed.append(pairs.count())
        return pairs

    with mock.patch.object(PrefixIndex, "candidates", counted):
        assert collect_sorted_rows(
            remove_repeated_lines(make_documents(spark, family)), "doc_id"
        ) == [(0,)]
    assert sum(proposed) < 2 * len(family)


@pytest.mark.parametrize("rows", [[], [(1, None, 0), (2, " \n", 2)]])
def test_a_corpus_without_words_loses_nothing(spark, rows):
    result = deduplicate_lines_with_stats(
        make_documents(spark, [row[:2] for row in rows])
    )
    assert (
        collect_sorted_rows(result.filter("n_removed = 0"), "doc_id", "text", "n_lines")
        == rows
    )


def test_words_are_ranked_by_their_count_in_the_whole_corpus(spark):
    rows = [(1, "often  seldom\tonly often"), (2, "seldom\n" * 3 + "often " * 29)]
    sets = build_line_word_sets(
        make_documents(spark, rows).select(document_key(), "text")
    )
    first = sets.filter("doc.doc_id = 1").first()
    assert [code >> RANK_SHIFT for code in first.codes] == [0, 4, 10]


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.8, 1.0])
def test_no_match_is_larger_than_the_bound_on_its_size(spark, threshold):
    jaccard = JaccardBounds.at_least(threshold)
    cases = (
        spark.range(1, 200)
        .selectExpr("id AS size", "explode(sequence(0, id - 1)) AS position")
        .selectExpr("*", "explode(sequence(size, 11 * size)) AS other_size")
    )
    small = {"size": F.col("size"), "position": F.col("position"), "bitmap": F.lit(0)}
    large = {"size": F.col("other_size"), "position": F.lit(0), "bitmap": F.lit(0)}
    passing = cases.filter(
        jaccard.may_hold(small, large) & jaccard.in_position(small, large)
    )
    excess = large["size"] - jaccard.largest_match(small["size"], small["position"])
    assert passing.agg(F.max(excess)).first()[0] == 0


def test_a_threshold_that_everything_meets_is_refused():
    with pytest.raises(ValueError, match="threshold"):
        JaccardBounds.at_least(0)
