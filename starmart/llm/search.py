"""Exact top-k inner product search, using one M-tree per shard and processing queries in blocks.

Inputs have two columns: an id and an array of integers. Rows with a null id, a null vector or a
null component are ignored, as are vectors with a norm so large that an inner product could
overflow 64 bits. Vectors with fewer dimensions are zero-padded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.llm.mtree import NO_SCORE, MTree, Page, TopKSearch
from starmart.operators.ranking import first_per_key
from starmart.session import materialize_as_table, shuffle_partitions

# Approximate number of indexed vectors and of queries that a task holds in memory.
SHARD_SIZE = 8192
BLOCK_SIZE = 8192

_LARGEST_SQUARED_LENGTH = 9e18
_PAGE_SCHEMA = """
    shard bigint, page bigint, scale double, is_leaf boolean, vectors array<bigint>,
    targets array<bigint>, radii array<double>, parent_distances array<double>"""
_PAGE_ARRAYS = ("vectors", "targets", "radii", "parent_distances")


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``; null if it is null, non-finite or too large."""

    def to_integer(component: Column) -> Column:
        scaled = scale * component.cast("double")
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, to_integer)


def build_index(vectors: DataFrame, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Build a sharded M-tree index with one row per page. Duplicate input rows are all indexed.

    Rows are assigned to shards round-robin, so duplicates and clusters cannot cause skew.
    """
    with_ids = _filter_valid_vectors(vectors).withColumn(
        "turn", F.monotonically_increasing_id()
    )
    df = materialize_as_table(with_ids)
    num_shards = max(math.ceil(df.count() / shard_size), 1)
    sharded = df.select((F.col("turn") % num_shards).alias("shard"), "id", "vector")
    return (
        _repartition_by_keys(sharded, "shard")
        .groupBy("shard")
        .applyInArrow(_build_shard_pages, _PAGE_SCHEMA)
    )


def top_k(
    index: DataFrame, queries: DataFrame, k: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Ties go to the smaller id, and self-matches are excluded. Queries are deduplicated by id,
    keeping the smallest vector. ``index`` is read twice, so it should be materialized.
    """
    queries = materialize_as_table(
        first_per_key(_filter_valid_vectors(queries), ["id"], ["vector"])
    )
    num_blocks = max(math.ceil(queries.count() / block_size), 1)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))

    def search_group(pages: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(pages, query_block, k)

    group_keys = ("shard", "block")
    pages = index.withColumn("block", explode_range(num_blocks))
    query_blocks = queries.withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(num_blocks))
    )
    candidates = (
        _repartition_by_keys(pages, *group_keys)
        .groupBy(*group_keys)
        .cogroup(
            _repartition_by_keys(
                query_blocks.withColumn("shard", explode_range(num_shards)), *group_keys
            ).groupBy(*group_keys)
        )
        .applyInArrow(search_group, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.toDF("id", "vector").withColumn("id", F.col("id").cast("bigint"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(F.isnotnull("id") & (squared_norm < _LARGEST_SQUARED_LENGTH))


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def _to_matrix(vectors: Sequence[np.ndarray], num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    for row, vector in zip(matrix, vectors, strict=True):
        row[: len(vector)] = vector[:num_dims]
    return matrix


def _build_shard_pages(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("id")
    vectors = shard["vector"].to_numpy()
    tree = MTree.build(
        shard["id"].to_numpy(), _to_matrix(vectors, max(1, *map(len, vectors)))
    )
    return pa.table(
        {
            "shard": [shard["shard"][0].as_py()] * len(tree.pages),
            "page": np.arange(len(tree.pages)),
            "scale": [tree.scale] * len(tree.pages),
            "is_leaf": [page.is_leaf for page in tree.pages],
            **{
                name: [getattr(page, name).ravel() for page in tree.pages]
                for name in _PAGE_ARRAYS
            },
        }
    )


def _deserialize_tree(table: pa.Table) -> MTree:
    table = table.sort_by("page")
    columns = (table[name].to_numpy() for name in ("is_leaf", *_PAGE_ARRAYS))
    pages = [
        Page(is_leaf, vectors.reshape(len(targets), -1), targets, *distances)
        for is_leaf, vectors, targets, *distances in zip(*columns, strict=True)
    ]
    return MTree(pages, table["scale"][0].as_py())


def _search_shard(pages: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    column_names = ["query_id", "vec_id", "score"]
    if not len(pages) or not len(query_block):
        return pa.table([np.empty(0, np.int64)] * len(column_names), column_names)
    tree = _deserialize_tree(pages)
    query_ids = query_block["id"].to_numpy()
    queries = _to_matrix(
        query_block["vector"].to_numpy(), tree.pages[0].vectors.shape[1]
    )
    results = TopKSearch(tree, query_ids, queries, k)
    hits = np.nonzero(results.scores != NO_SCORE)
    return pa.table(
        [query_ids[hits[0]], results.ids[hits], results.scores[hits]], column_names
    )
