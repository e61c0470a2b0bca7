"""Test that Python workers do not allocate or retain unnecessary memory."""

from __future__ import annotations

import platform
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import toxicity, training
from starmart.llm.memory import release_freed_memory


def resident_megabytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1000
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="measures the GNU allocator"
)
def test_fragmented_free_memory_is_released_to_os():
    blocks = [np.ones(50_000, np.uint8) for _ in range(2000)]
    blocks = blocks[19::20]
    rss_before = resident_megabytes()
    release_freed_memory()
    assert rss_before - resident_megabytes() > 50


def test_sorts_shard_without_copying_features():
    chunks = pa.chunked_array(
        [[[1, 2], []], [], [[3], [4, 5, 6]]], pa.list_(pa.int32())
    )
    shard = pa.table(
        {"digest": [9, 3, 7, 1], "label": [0, 1, 0, 1], "features": chunks}
    )
    features, labels = training._sort_examples_by_digest(shard)
    assert [row.tolist() for row in features] == [[4, 5, 6], [], [3], [1, 2]]
    assert labels.tolist() == [1, 1, 0, 0]
    assert np.shares_memory(features[0], chunks.chunk(2).values.to_numpy())


def test_random_factors_match_full_matrix_with_lower_peak_memory():
    terms = np.array([0, 5, 32_767, 32_768, 700_000, 1 << training.FEATURE_BITS])
    full_matrix = np.random.default_rng(0).standard_normal(
        (terms[-1] + 1, 8), np.float32
    )
    tracemalloc.start()
    try:
        factors = toxicity._random_factors(terms, 8)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(factors, full_matrix[terms])
    assert peak_bytes < full_matrix.nbytes / 10
