"""Additive totals that can be rolled up, allocated over a bridge table and converted to means.

A measure ``m`` is represented by two columns: ``m_sum`` and ``m_count``, the number of non-null
values. Both are fully additive, so rows can be pre-aggregated before a join and re-aggregated
after it, and every mean keeps its own denominator.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.functions.figures import precise_ratio, ratio

ROW_COUNT = "order_count"


def total_columns(measures: Sequence[str]) -> list[str]:
    """Return the names of the columns that hold the totals of ``measures``."""
    return [
        ROW_COUNT,
        *(f"{name}_{suffix}" for name in measures for suffix in ("sum", "count")),
    ]


def total_aggregates(measures: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the row count and each measure's sum and count."""
    aggregates = [F.count("*").alias(ROW_COUNT)]
    for name in measures:
        aggregates += [
            F.sum(name).alias(f"{name}_sum"),
            F.count(name).alias(f"{name}_count"),
        ]
    return aggregates


def aggregate_totals(
    df: DataFrame, group_by: Sequence[ColumnOrName], measures: Sequence[str]
) -> DataFrame:
    """Aggregate detail rows into totals per group."""
    return df.groupBy(*group_by).agg(*total_aggregates(measures))


def aggregate_signed_totals(
    changes: DataFrame, group_by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate insertions (``sign`` 1) and retractions (-1) into non-null net totals."""
    sign = F.col("sign").cast("bigint")
    aggregates = [F.sum(sign).alias(ROW_COUNT)]
    for name in measures:
        signed = F.when(sign > 0, F.col(name)).otherwise(-F.col(name))
        aggregates.append(F.zeroifnull(F.sum(signed)).alias(f"{name}_sum"))
        aggregates.append(count_where(F.isnotnull(name), "sign").alias(f"{name}_count"))
    return changes.groupBy(*group_by).agg(*aggregates)


def sum_or_null(measure: str) -> Column:
    """Return a measure's net sum, or null rather than zero if no values remain."""
    return F.when(F.col(f"{measure}_count") > 0, F.col(f"{measure}_sum"))


def roll_up(
    totals: DataFrame, group_by: Sequence[ColumnOrName], measures: Sequence[str]
) -> DataFrame:
    """Re-aggregate totals to a coarser grain."""
    return totals.groupBy(*group_by).agg(
        *(F.sum(name).alias(name) for name in total_columns(measures))
    )


def roll_up_segments(
    totals: DataFrame, segment_cols: Mapping[str, str], measures: Sequence[str]
) -> DataFrame:
    """Roll up by ``segment_kind`` and ``segment``; ``segment_cols`` maps each kind to a column."""
    segments = struct_array(
        {"segment_kind": k, "segment": F.col(name)} for k, name in segment_cols.items()
    )
    return roll_up(
        totals.select("*", F.inline(segments)), ["segment_kind", "segment"], measures
    )


def allocate(
    totals: DataFrame,
    bridge: DataFrame,
    join_key: str,
    group_by: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Allocate totals over a many-to-many ``bridge`` table by its ``weight``, without rounding."""
    weight = F.col("weight")
    weighted_sums = (
        F.sum(F.col(name) * weight).alias(name) for name in total_columns(measures)
    )
    return totals.join(bridge, join_key).groupBy(*group_by).agg(*weighted_sums)


def struct_array(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Build an array for ``F.inline``: one struct per mapping of names to columns or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    )
    return F.array(*structs)


def literal_rows(spark: SparkSession, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Create a small DataFrame from literals without starting a Python worker."""
    return spark.range(0, 1, 1, 1).select(F.inline(struct_array(rows)))


def summarize(df: DataFrame, row_specs: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Compute one row per mapping of aggregates in a single pass, even when ``df`` is empty."""
    return df.agg(struct_array(row_specs).alias("lines")).select(F.inline("lines"))


def count_where(condition: Column, count_col: str = ROW_COUNT) -> Column:
    """Compute ``count_if`` over pre-aggregated rows whose counts are in ``count_col``."""
    return F.zeroifnull(F.sum(F.when(condition, F.col(count_col))))


def having(
    groups: DataFrame, condition: Column, count_col: str = ROW_COUNT
) -> DataFrame:
    """Filter aggregated ``groups`` on their keys, evaluating the condition once per group.

    Spark would push a plain filter below the aggregation and re-evaluate its cleansing expressions
    for every order. Making the condition depend on ``count_col`` prevents that predicate pushdown.
    """
    return groups.filter(F.when(F.col(count_col) > 0, condition))


def with_overall_group(df: DataFrame, column: str, label: str) -> DataFrame:
    """Duplicate each row, setting ``column`` to ``label`` in the copy to form the overall group."""
    return df.withColumn(column, F.explode(F.array(column, F.lit(label))))


def mean_of(measure: str) -> Column:
    """Return the mean of a measure, rounded to two decimal places."""
    return ratio(f"{measure}_sum", f"{measure}_count")


def unrounded_mean_of(measure: str) -> Column:
    """Return the mean of a measure for comparison or subtraction before rounding."""
    return precise_ratio(f"{measure}_sum", f"{measure}_count")


def grand_total(df: DataFrame, column: ColumnOrName) -> Column:
    """Return the sum of a column over all rows of ``df`` as a scalar subquery."""
    return df.agg(F.sum(column)).scalar()


def over_all_labels(aggregate: Column) -> Column:
    """Apply an aggregate over an unpartitioned window, for results with one row per standard label.

    The rule lists bound the size of such results regardless of data volume. For unbounded sets,
    such as stores or areas, use :func:`grand_total`.
    """
    return aggregate.over(Window.partitionBy())


def rank_labels(*order_by: ColumnOrName) -> Column:
    """Return ``rank_no`` for a result with one row per standard label.

    For unbounded results, use ``add_row_numbers``.
    """
    return (
        F.row_number().over(Window.orderBy(*order_by)).cast("bigint").alias("rank_no")
    )
