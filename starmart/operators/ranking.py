"""Row numbers, running totals and top-N queries that avoid shuffling all rows to one partition."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.session import materialize

# monotonically_increasing_id keeps a row's position within its partition in the lower 33 bits.
_ROW_IDS_PER_PARTITION = 2**33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers in the given order.

    Rows are sorted into range partitions, and each partition is offset by the row count of the
    preceding ones. Only one count per partition is collected. The result is sorted.
    """
    position = F.monotonically_increasing_id() % _ROW_IDS_PER_PARTITION
    sorted_df = materialize(
        _sort_with_partition_id(df, order_by).withColumn("_position", position)
    )
    sizes = dict(sorted_df.groupBy("_slice").count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets_json = json.dumps(list(accumulate(preceding_sizes, initial=start)))
    offset = F.get(F.from_json(F.lit(offsets_json), "array<bigint>"), "_slice")
    return sorted_df.withColumn(output_col, offset + F.col("_position")).drop(
        "_slice", "_position"
    )


def add_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: str, totals: Mapping[str, str]
) -> DataFrame:
    """Add a per-group cumulative sum for each ``output name: input column`` entry in ``totals``.

    A group may span many range partitions. Each computes a local running sum, offset by the totals
    of the preceding ones. Group keys must be non-null, and ``order_by`` unique within a group.
    """
    sorted_df = materialize(_sort_with_partition_id(df, [*group_by, order_by]))
    partition_keys = [*group_by, "_slice"]
    preceding_window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sorted_df.groupBy(*partition_keys)
        .agg(*(F.sum(column).alias(name) for name, column in totals.items()))
        .withColumns(
            {name: F.zeroifnull(F.sum(name).over(preceding_window)) for name in totals}
        )
    )
    local_window = Window.partitionBy(*partition_keys).orderBy(order_by)
    return (
        sorted_df.join(offsets, partition_keys)
        .withColumns(
            {
                name: F.sum(col).over(local_window) + F.col(name)
                for name, col in totals.items()
            }
        )
        .drop("_slice")
    )


def top_and_bottom(
    df: DataFrame, metric: str, tie_breaker: str, lowest: int, highest: int
) -> DataFrame:
    """Return the bottom ``lowest`` and top ``highest`` rows, with ``side`` and ``rank_no``.

    Rows are ranked by ``metric``; those where it is null are excluded.
    """
    non_null_df = materialize(df.filter(F.isnotnull(metric)))

    def take_ranked(side: str, order: ColumnOrName, n: int) -> DataFrame:
        rank = F.row_number().over(Window.orderBy(order, tie_breaker)).cast("bigint")
        top_n = non_null_df.orderBy(order, tie_breaker).limit(n)
        return top_n.select(F.lit(side).alias("side"), rank.alias("rank_no"), "*")

    return take_ranked("lowest", F.asc(metric), lowest).unionByName(
        take_ranked("highest", F.desc(metric), highest)
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark keeps only each task's top row per key before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``version_cols``."""
    return first_per_key(df, key_cols, [F.desc(name) for name in version_cols])


def _sort_with_partition_id(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Range boundaries are sampled, so callers must materialize the result before reading it twice.
    return df.orderBy(*order_by).withColumn("_slice", F.spark_partition_id())
