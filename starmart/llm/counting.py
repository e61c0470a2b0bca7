"""Counting over a fixed number of buckets, with map-side aggregation before the shuffle."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_NUM_BLOCKS = 512
_SCHEMA = "block int, counts binary"


def bucket_counts(
    df: DataFrame, bucket_func: Callable[[pa.RecordBatch], np.ndarray], bits: int
) -> np.ndarray:
    """Count how often ``bucket_func`` returns each of ``2 ** bits`` bucket indices across ``df``.

    Partial counts are shuffled in blocks to spread the final aggregation across tasks.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in batches:
            np.add.at(counts, bucket_func(batch), 1)
        blocks = list(map(_compress_counts, np.split(counts, _NUM_BLOCKS)))
        yield pa.record_batch(
            {"block": np.arange(_NUM_BLOCKS, dtype=np.int32), "counts": blocks}
        )

    totals = (
        df.mapInArrow(count_partition, _SCHEMA)
        .groupBy("block")
        .applyInArrow(_sum_block_counts, _SCHEMA)
    )
    blocks = totals.toArrow().sort_by("block")["counts"].to_pylist()
    return np.concatenate(
        list(map(_decompress_counts, blocks)) or [np.zeros(1 << bits, np.int64)]
    )


def _sum_block_counts(block: pa.Table) -> pa.Table:
    total = sum(
        _decompress_counts(compressed.as_py()) for compressed in block["counts"]
    )
    return pa.table({"block": block["block"][:1], "counts": [_compress_counts(total)]})


def _compress_counts(counts: np.ndarray) -> bytes:
    return zlib.compress(counts.tobytes(), level=1)


def _decompress_counts(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.int64)
