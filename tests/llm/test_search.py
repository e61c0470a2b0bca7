"""Test M-tree search against brute-force inner product search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.mtree import MTree, TopKSearch
from starmart.llm.search import build_index, quantize, top_k
from starmart.session import materialize_as_table
from tests.llm.support import make_dataframe
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = pa.schema({"shard": pa.int64(), "score": pa.list_(pa.float32())})


def brute_force_top_k(query_id, query, rows, k):
    scored = [(sum(a * b for a, b in zip(query, v, strict=False)), n) for n, v in rows]
    top_matches = sorted((-score, n) for score, n in scored if n != query_id)[:k]
    return [(n, -score) for score, n in top_matches]


def run_top_k_search(spark, rows, k, **options):
    vectors = make_dataframe(spark, rows, VECTOR_SCHEMA).select(
        "shard", quantize("score", 256)
    )
    index = materialize_as_table(build_index(vectors, options.pop("shard_size", 100)))
    return collect_sorted_rows(
        top_k(index, vectors.filter("shard % 10 = 0"), k, **options)
    )


def test_top_k_matches_brute_force_with_ties_and_edge_cases(cluster_like):
    rng = np.random.default_rng(1)
    valid_rows = [(n, (rng.integers(-4, 5, 6) / 8).tolist()) for n in range(700)]
    valid_rows += [(1000 + n, [0.5] * 6) for n in range(400)]
    valid_rows += [
        (-10, []),
        (2000, [-0.001]),
        (2010, [-3.0] * 9),
        (2020, [-9.0]),
        (2020, [-9.0]),
    ]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 9.0],
        [math.inf],
        [-math.inf],
        [3e38],
        [1e9],
    ]
    rows = [
        *valid_rows,
        *((3000 + 10 * n, v) for n, v in enumerate(invalid_vectors)),
        (None, [9.0] * 6),
    ]
    quantized = [(n, [math.floor(256 * x) for x in vector]) for n, vector in valid_rows]
    expected = [
        (query_id, rank, *match)
        for query_id, query in sorted(dict(quantized).items())
        if query_id % 10 == 0
        for rank, match in enumerate(
            brute_force_top_k(query_id, query, quantized, 5), start=1
        )
    ]
    assert (
        run_top_k_search(cluster_like, rows, 5, shard_size=600, block_size=50)
        == expected
    )


def test_top_k_handles_fewer_than_k_vectors(spark):
    assert run_top_k_search(spark, [(0, [1.0]), (1, [-1.0])], 5) == [(0, 1, 1, -65536)]
    assert run_top_k_search(spark, [], 5) == []


@pytest.mark.parametrize("magnitude", [1, 100_003])
def test_pruning_is_exact_and_skips_most_inner_products_on_clustered_vectors(magnitude):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(20, 16))
    centroids = (
        3000 * centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    ).astype(np.int64)
    noise = rng.integers(9, size=(4000, 16))
    vectors = centroids[rng.integers(20, size=4000)] * magnitude + noise
    ids = np.arange(len(vectors))
    search = TopKSearch(
        MTree.build(ids, vectors, leaf_size=16, fanout=8), ids[:20], vectors[:20], 3
    )
    rows = list(enumerate(vectors.tolist()))
    for query_id, query in rows[:20]:
        actual = zip(
            search.ids[query_id].tolist(), search.scores[query_id].tolist(), strict=True
        )
        assert list(actual) == brute_force_top_k(query_id, query, rows, 3)
    assert search.products < 0.25 * 20 * len(vectors)
