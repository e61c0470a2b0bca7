"""Discount effectiveness reports by sales channel and order size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.figures import METRIC_TYPE, percent, ratio, multiply_as_decimal
from starmart.functions.labels import first_match
from starmart.operators.totals import (
    over_all_labels,
    count_where,
    having,
    mean_of,
    rank_labels,
    aggregate_totals,
    unrounded_mean_of,
)
from starmart.reports.revenue import revenue_share_of_labels
from starmart.rules import NO, UNKNOWN_LABEL, YES
from starmart.warehouse.star import StagedStar, Star, revenue

# Lower bounds of the order size buckets, by gross amount.
ORDER_SIZE_BOUNDS = (0, 50, 100, 200, 400, 800)


def discount_by_channel(star: Star) -> DataFrame:
    """Rank channels by descending revenue and report the mean ticket with and without discount.

    Orders with an unknown discount flag count toward the totals but are excluded from both means.
    """
    return _channel_tickets(star).select(
        "channel",
        "order_count",
        revenue(),
        revenue_share_of_labels(),
        "discounted_orders",
        "ticket_with_discount",
        "ticket_without_discount",
        "ticket_difference",
        rank_labels(F.desc("net_amount_sum"), "channel"),
    )


def discount_ratio(star: Star) -> DataFrame:
    """Return the ratio and difference of discounted and undiscounted mean tickets per channel.

    Each row also includes the min and max of both metrics across known channels.
    """
    ticket_ratio = ratio(
        multiply_as_decimal("with_sum") * F.col("without_count"),
        multiply_as_decimal("without_sum") * F.col("with_count"),
    )
    is_known = F.col("channel") != UNKNOWN_LABEL
    min_max_cols = (
        over_all_labels(agg_fn(F.when(is_known, F.col(f"ticket_{metric}")))).alias(
            f"{prefix}_{metric}"
        )
        for metric in ("ratio", "difference")
        for prefix, agg_fn in (("min", F.min), ("max", F.max))
    )
    channels = _channel_tickets(star).withColumn("ticket_ratio", ticket_ratio)
    return channels.select(
        "channel", "ticket_ratio", "ticket_difference", *min_max_cols
    )


def discount_by_order_size(
    star: StagedStar, size_bounds: Sequence[int] = ORDER_SIZE_BOUNDS
) -> DataFrame:
    """Compare mean tickets with and without discount per channel and gross amount bucket.

    Bucketing controls for order size, since large orders are more likely to be discounted.
    """
    gross = F.col("gross_amount")
    bucket = first_match(
        (gross >= bound, bound) for bound in sorted(size_bounds, reverse=True)
    )
    facts = star.facts("channel", "discounted", "gross_amount", "net_amount")
    totals = aggregate_totals(
        facts, ["channel", bucket.alias("gross_from"), "discounted"], ["net_amount"]
    )
    valid_totals = having(
        totals, F.isnotnull("gross_from") & F.col("discounted").isin(YES, NO)
    )
    return _pivot_by_discount_flag(valid_totals, ["channel", "gross_from"]).select(
        "channel",
        "gross_from",
        "order_count",
        "discounted_orders",
        percent("discounted_orders", "order_count").alias("discounted_pct"),
        "ticket_with_discount",
        "ticket_without_discount",
    )


def ticket_quantiles(
    star: Star, percentiles: Sequence[int] = (25, 50, 75, 99), rank_error: float = 0.001
) -> DataFrame:
    """Estimate order amount percentiles per channel and discount flag using mergeable sketches."""
    probabilities = [pct / 100 for pct in percentiles]
    approx_quantiles = F.percentile_approx(
        "net_amount", probabilities, int(1 / rank_error)
    )
    quantile_cols = (
        F.get("quantiles", index).alias(f"p{pct}")
        for index, pct in enumerate(percentiles)
    )
    return (
        star.facts("channel", "discounted", "net_amount")
        .groupBy("channel", "discounted")
        .agg(
            F.count("net_amount").alias("value_count"),
            approx_quantiles.alias("quantiles"),
        )
        .filter("value_count > 0")
        .select("channel", "discounted", "value_count", *quantile_cols)
    )


def _channel_tickets(star: Star) -> DataFrame:
    difference = unrounded_mean_of("with") - unrounded_mean_of("without")
    tickets = _pivot_by_discount_flag(
        star.totals(["channel", "discounted"], "net_amount"), ["channel"]
    )
    return tickets.withColumn("ticket_difference", difference.cast(METRIC_TYPE))


def _pivot_by_discount_flag(
    totals_by_flag: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Pivot totals on the discount flag into the ``with`` and ``without`` measures."""
    conditions = {
        "with": F.col("discounted") == YES,
        "without": F.col("discounted") == NO,
    }
    pivot_aggs = (
        F.sum(F.when(condition, F.col(f"net_amount_{stat}"))).alias(f"{measure}_{stat}")
        for measure, condition in conditions.items()
        for stat in ("sum", "count")
    )
    return (
        totals_by_flag.groupBy(*group_cols)
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("net_amount_sum").alias("net_amount_sum"),
            count_where(conditions["with"]).alias("discounted_orders"),
            *pivot_aggs,
        )
        .withColumns(
            {f"ticket_{measure}_discount": mean_of(measure) for measure in conditions}
        )
    )
