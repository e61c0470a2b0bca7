"""Near-duplicate document detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance ``r`` have a midpoint within ``r / 2`` of both. Each
distinct fingerprint therefore emits all its variants within half the radius, the variants are
shuffled, and only fingerprints that collide on a variant are compared.

An odd radius leaves a half step, where both sides ignore the same differing bit. The half step
masks out the entire block containing that bit, which finds the same pairs with far fewer variants:
196 instead of 2,081 for a radius of three and four blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.corpus import (
    nest_metadata,
    document_key,
    map_text,
    unnest_metadata,
    exclude_documents,
)
from starmart.llm.memory import release_freed_memory
from starmart.operators.graph import connected_components
from starmart.operators.lookup import Lookup
from starmart.operators.ranking import first_per_key
from starmart.session import materialize_as_table, shuffle_partitions

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCKS = 4

# Once a task has buffered this many verified pairs, it reduces them to a spanning forest.
_MAX_BUFFERED_PAIRS = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed integer: the bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Text shorter than one shingle is
    treated as a single shingle, and text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    ``component_id`` is the smallest id reachable through edges of at most ``max_distance`` bits,
    and is null only if all reachable ids are null. Null and empty texts have fingerprint zero and
    are linked like any other text.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    grouped = _with_group_minimum(fingerprints, "doc.doc_id", max_distance)
    return grouped.select(
        "doc.doc_id", "fingerprint", F.col("minimum").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, preserving all columns.

    Null ids sort first. Ties between rows with the same id and text are broken arbitrarily.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    grouped = _with_group_minimum(fingerprints, "doc", max_distance).filter(
        "has_company"
    )
    canonical_counts = grouped.filter("doc = minimum").groupBy("doc").count()
    tied_keys = Lookup(canonical_counts.filter("count > 1").select("doc"), "doc")
    duplicate_keys = grouped.filter("doc != minimum").select("doc").distinct()
    retained_df = exclude_documents(documents, duplicate_keys.union(tied_keys.table))
    if tied_keys.is_empty:
        return retained_df
    deduplicated_ties = first_per_key(
        tied_keys.join(nest_metadata(documents), "semi"), ["doc"], ["doc"]
    )
    return retained_df.union(unnest_metadata(deduplicated_ties, documents))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, num_blocks: int = BLOCKS
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` has a single column. Duplicates emit variants only once, and each task outputs
    a spanning forest instead of its pairs, so the result grows with the number of distinct
    fingerprints rather than quadratically with group size. A higher ``num_blocks`` produces more
    variants but fewer accidental collisions.
    """
    # The small input expands into many variants, so repartition before exploding it.
    num_partitions = shuffle_partitions(fingerprints.sparkSession)
    distinct_df = (
        fingerprints.toDF("fingerprint").distinct().repartition(num_partitions)
    )
    masks_sql = ", ".join(
        f"({flip}L, {keep}L)" for flip, keep in _variant_masks(max_distance, num_blocks)
    )
    return (
        distinct_df.selectExpr(
            "fingerprint", f"inline(array({masks_sql})) AS (flip, keep)"
        )
        .selectExpr("(fingerprint ^ flip) & keep AS variant", "fingerprint")
        .repartition("variant")
        .sortWithinPartitions("variant")
        .mapInArrow(
            partial(_link_collisions, max_distance), "node bigint, other bigint"
        )
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    simhash = map_text(partial(fingerprint, shingle_words=shingle_words), "bigint")
    return materialize_as_table(
        documents.select(document_key(), simhash.alias("fingerprint"))
    )


def _with_group_minimum(df: DataFrame, value_col: str, max_distance: int) -> DataFrame:
    """Add the group ``minimum`` of ``value_col`` and flag multi-row groups as ``has_company``."""
    edges = find_spanning_edges(df.select("fingerprint"), max_distance)
    components = connected_components(edges).toDF("fingerprint", "component")
    duplicates = materialize_as_table(
        df.groupBy("fingerprint")
        .agg(F.min(value_col).alias("minimum"), F.count("*").alias("copies"))
        .join(components, "fingerprint", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "minimum", "coalesce(component, fingerprint) AS component"
        )
    )
    minima = Lookup(
        duplicates.groupBy("component").agg(F.min("minimum").alias("minimum")),
        "component",
    )
    fingerprint_lookup = Lookup(minima.join(duplicates.drop("minimum")), "fingerprint")
    return fingerprint_lookup.join(df).withColumns(
        {
            "has_company": F.isnotnull("component"),
            "minimum": F.coalesce("minimum", value_col),
        }
    )


def _variant_masks(radius: int, num_blocks: int) -> Iterator[tuple[int, int]]:
    """Yield the (flip, keep) bitmasks for each variant, as signed integers."""

    def to_mask(bits: Iterable[int]) -> int:
        return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)

    max_flips, half_step = divmod(radius, 2)
    for masked_block in range(num_blocks) if half_step else [None]:
        unmasked_bits = [
            bit for bit in range(BITS) if bit * num_blocks // BITS != masked_block
        ]
        for num_flips in range(max_flips + 1):
            yield from (
                (to_mask(flipped), to_mask(unmasked_bits))
                for flipped in combinations(unmasked_bits, num_flips)
            )


def _link_collisions(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify variant collisions and emit a spanning forest over the pairs within ``radius``."""
    pairs, num_buffered = [], 0
    for variants, fingerprints in _rebatch_by_variant(batches):
        offset = 1
        indices = np.flatnonzero(variants[:-1] == variants[1:])
        while len(indices):
            candidates = np.column_stack(
                [fingerprints[indices], fingerprints[indices + offset]]
            )
            distances = np.bitwise_count(
                (candidates[:, 0] ^ candidates[:, 1]).view(np.uint64)
            )
            pairs.append(candidates[distances <= radius])
            num_buffered += len(pairs[-1])
            if num_buffered >= _MAX_BUFFERED_PAIRS:
                yield _build_spanning_forest(np.concatenate(pairs))
                pairs, num_buffered = [], 0
            offset += 1
            indices = indices[indices + offset < len(variants)]
            indices = indices[variants[indices] == variants[indices + offset]]
    if num_buffered:
        yield _build_spanning_forest(np.concatenate(pairs))
        pairs.clear()
    release_freed_memory()


def _rebatch_by_variant(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield both columns of sorted batches, rebatched so no variant crosses a batch boundary."""
    carryover = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        last_run_start = np.searchsorted(rows[0], rows[0, -1])
        yield rows[:, :last_run_start]
        carryover = rows[:, last_run_start:]
    yield carryover


def _build_spanning_forest(pairs: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node in ``pairs`` to the smallest node in its component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(-1, 2)
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[roots][is_non_root]}
    )
