"""Shared helpers for reading, identifying and filtering corpus documents."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starmart.functions.text import as_text
from starmart.llm.memory import release_freed_memory
from starmart.operators.lookup import Lookup

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_key() -> Column:
    """Build the composite key ``doc``, which identifies documents even with null or duplicate IDs.

    Rows with the same ID and text are duplicates of one document. Keys sort by ID, nulls first.
    """
    return F.struct("doc_id", F.xxhash64(as_text("text")).alias("digest")).alias("doc")


def nest_metadata(documents: DataFrame) -> DataFrame:
    """Select ``doc`` and ``text``, nesting other columns in ``rest`` to avoid name collisions."""
    return documents.select(
        document_key(), "text", F.struct("*").dropFields("text").alias("rest")
    )


def unnest_metadata(nested_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Flatten the output of :func:`nest_metadata` back to the columns of ``original_df``."""
    metadata = F.col("rest")
    return nested_df.select(
        *(c if c == "text" else metadata[c].alias(c) for c in original_df.columns)
    )


def exclude_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against the document keys in the ``doc`` column of ``keys``."""
    return unnest_metadata(
        Lookup(keys.select("doc"), "doc").join(nest_metadata(documents), "anti"),
        documents,
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes unless the session already sets a limit.

    Each task holds several copies of a batch, off-heap and in its Python worker.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of approximately ``target_bytes`` each."""
    for batch in filter(len, batches):
        slice_rows = math.ceil(len(batch) / math.ceil(batch.nbytes / target_bytes))
        yield from (
            batch.slice(start, slice_rows) for start in range(0, len(batch), slice_rows)
        )


def map_text(func: Callable[[bytes], Any], result_type: str) -> Column:
    """Apply ``func`` to the UTF-8 bytes of the ``text`` column, treating null as empty."""
    limit_arrow_batches(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def map_text_udf(texts: pa.Array) -> pa.Array:
        results = pa.array([func(text.as_py()) for text in texts], arrow_type)
        release_freed_memory()
        return results

    return map_text_udf(as_text("text").cast("binary"))
