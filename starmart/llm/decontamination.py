"""Detect benchmark contamination in training documents using winnowing.

For each window of words, the k-gram with the smallest hash is selected as a fingerprint (Schleimer,
Wilkerson and Aiken, 2003). A window shared by a document and a benchmark item selects the same
k-gram in both, so joining on fingerprints has no false negatives. Each match is then extended over
the surrounding words, which also rules out hash collisions. Texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import document_key, map_text, exclude_documents
from starmart.llm.ngrams import hash_ngrams, tokenize_words, hash_words
from starmart.llm.spans import merge_spans
from starmart.operators.lookup import Lookup
from starmart.session import materialize_as_table

WINDOW_WORDS = 10
NGRAM_WORDS = 6

# A seed is a fingerprint, its position, the preceding words (reversed) and the words from there on.
_SEEDS_SCHEMA = (
    "array<struct<fingerprint bigint, position int, before string, onward string>>"
)

# A fixed 16 MiB bitmap filters out most fingerprints absent from the benchmark before the join.
_FILTER_BITS = 1 << 27


@dataclass(frozen=True)
class Winnowing:
    """Selects ``gram``-word fingerprints that detect every shared run of ``window`` words."""

    window: int = WINDOW_WORDS
    gram: int = NGRAM_WORDS

    def fingerprints(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of each window's minimum-hash k-grams, including ties."""
        ngram_size = min(self.gram, self.window)
        ngram_hashes = hash_ngrams(hashes, ngram_size).view(np.int64)
        num_windows = max(len(hashes) - self.window + 1, 0)
        slices = [
            slice(i, i + num_windows) for i in range(self.window - ngram_size + 1)
        ]
        min_hashes = np.minimum.reduce(
            [ngram_hashes[offset_slice] for offset_slice in slices]
        )
        is_selected = np.zeros(len(ngram_hashes), bool)
        for offset_slice in slices:
            is_selected[offset_slice] |= ngram_hashes[offset_slice] == min_hashes
        return np.flatnonzero(is_selected), ngram_hashes[is_selected]

    def seeds(
        self,
        words: Sequence[bytes],
        hashes: np.ndarray,
        bitmap: np.ndarray | None = None,
    ) -> Iterator[tuple[int, int, str, str]]:
        """Yield each fingerprint with its position and context, filtered by ``bitmap`` if given."""
        positions, fingerprints = self.fingerprints(hashes)
        if bitmap is not None:
            bit_indices = fingerprints % _FILTER_BITS
            is_candidate = (bitmap[bit_indices // 64] >> (bit_indices % 64)) & 1 == 1
            positions = positions[is_candidate]
            fingerprints = fingerprints[is_candidate]
        lookback = max(self.window - self.gram, 0)
        for position, fingerprint in zip(
            positions.tolist(), fingerprints.tolist(), strict=True
        ):
            prefix = b" ".join(words[max(position - lookback, 0) : position][::-1])
            suffix = b" ".join(words[position : position + self.window])
            yield fingerprint, position, prefix.decode("latin-1"), suffix.decode(
                "latin-1"
            )


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, contaminated ``spans`` and matching ``item_ids`` per row.

    ``benchmark`` has ``item_id`` and ``text`` columns. A word is contaminated if it is part of a
    match with ``window`` consecutive words of an item, or with the whole of a shorter item. Spans
    are zero-based, end-exclusive word ranges, merged when overlapping or adjacent. Null text has no
    words. Duplicate documents produce identical rows. ``item_ids`` is distinct and excludes nulls.
    """
    doc_seeds, matches = _find_overlaps(documents, benchmark, window, gram)
    matches_by_doc = matches.groupBy("doc").agg(
        merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    joined = Lookup(matches_by_doc, "doc").join(doc_seeds.select("doc", "n_words"))
    array_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    return joined.select("doc.doc_id", "n_words", *array_cols)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Drop documents that :func:`detect_contamination` would flag, preserving all columns."""
    _, matches = _find_overlaps(documents, benchmark, window, gram)
    return exclude_documents(documents, matches.select("doc").distinct())


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return every document's seeds and ``n_words``, and the spans matching a benchmark item."""
    item_seeds = _build_benchmark_seeds(benchmark, window, gram)
    winnowers = [
        Winnowing(row.needed, gram)
        for row in item_seeds.select("needed").distinct().collect()
    ]
    bitmap_bc = documents.sparkSession.sparkContext.broadcast(
        _build_seed_bitmap(item_seeds)
    )

    def extract_seeds(text: bytes) -> tuple[int, list]:
        words = tokenize_words(text)
        hashes = hash_words(words)
        seeds = {
            seed for w in winnowers for seed in w.seeds(words, hashes, bitmap_bc.value)
        }
        return len(words), list(seeds)

    seeds_col = map_text(extract_seeds, f"n_words bigint, seeds {_SEEDS_SCHEMA}").alias(
        "found"
    )
    doc_seeds = materialize_as_table(
        documents.select(document_key(), seeds_col).select("doc", "found.*")
    )
    contexts = item_seeds.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    matches = (
        Lookup(contexts.drop("position"), "fingerprint", stored=True)
        .join(doc_seeds.select("doc", F.inline("seeds")), "inner")
        .withColumn(
            "start",
            F.col("position") - _common_prefix_word_count("before", "item_before"),
        )
        .withColumn(
            "end",
            F.col("position") + _common_prefix_word_count("onward", "item_onward"),
        )
        .filter("end - start >= needed")
    )
    return doc_seeds, matches


def _build_benchmark_seeds(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Extract seeds for all benchmark items, with the minimum match length in ``needed``."""

    def extract_seeds(text: bytes) -> tuple[int, list]:
        words = tokenize_words(text)
        winnower = Winnowing(min(window, max(len(words), 1)), gram)
        return winnower.window, list(winnower.seeds(words, hash_words(words)))

    seeds_col = map_text(extract_seeds, f"needed int, seeds {_SEEDS_SCHEMA}").alias(
        "found"
    )
    items = benchmark.select("item_id", seeds_col)
    return materialize_as_table(
        items.select("item_id", "found.needed", F.inline("found.seeds"))
    )


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    bits = seeds.select(F.pmod("fingerprint", F.lit(_FILTER_BITS)).alias("bit"))
    masks = bits.groupBy(F.expr("bit div 64")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
    )
    indices, values = (column.to_numpy() for column in masks.toArrow().columns)
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[indices] = values
    return bitmap


def _common_prefix_word_count(left_col: str, right_col: str) -> Column:
    """Count the words in the common prefix of two space-delimited string columns."""
    words = (F.array_remove(F.split(name, " "), "") for name in (left_col, right_col))
    match_flags = F.array_append(
        F.zip_with(*words, lambda a, b: a.eqNullSafe(b)), False
    )
    return (F.array_position(match_flags, False) - 1).cast("int")
