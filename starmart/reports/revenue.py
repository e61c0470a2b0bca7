"""Revenue reports by category, channel, store size and franchise tier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.figures import METRIC_TYPE, percent, precise_ratio
from starmart.functions.labels import map_label_to_group
from starmart.operators.dimension import join_as_of
from starmart.operators.ranking import add_row_numbers
from starmart.operators.totals import (
    over_all_labels,
    grand_total,
    literal_rows,
    rank_labels,
    struct_array,
    roll_up,
    roll_up_segments,
)
from starmart.rules import TOTAL, UNKNOWN_TIER
from starmart.session import materialize
from starmart.warehouse.star import Star, revenue

CUBE_ATTRIBUTES = ("order_month", "subregion", "store_format", "category_group")

_SEGMENT_COLUMNS = {
    "category": "category",
    "channel": "channel",
    "size_band": "size_band",
    "tier": "tier_label",
}


def revenue_share_of_labels() -> Column:
    """Return the ``revenue_pct`` column for an aggregate with one row per standard label."""
    return percent("net_amount_sum", over_all_labels(F.sum("net_amount_sum"))).alias(
        "revenue_pct"
    )


def revenue_by_category(star: Star) -> DataFrame:
    """Return orders, items, revenue and revenue share per category, ranked highest revenue first."""
    return star.totals(["category", "category_group"], "items", "net_amount").select(
        "category",
        "category_group",
        "order_count",
        F.col("items_sum").alias("items_sold"),
        revenue(),
        revenue_share_of_labels(),
        rank_labels(F.desc("net_amount_sum"), "category"),
    )


def revenue_by_size_category(star: Star) -> DataFrame:
    """Return revenue per size band and category, ranked by band and then descending revenue."""
    rank = rank_labels("size_band", F.desc("net_amount_sum"), "category")
    totals_df = star.totals(["size_band", "category"], "net_amount")
    return totals_df.select("size_band", "category", revenue(), rank)


def sales_cube(star: Star, group_cols: Sequence[str] = CUBE_ATTRIBUTES) -> DataFrame:
    """Aggregate additive sales measures by ``group_cols``, for slicing in downstream tools."""
    items_sold = F.col("items_sum").alias("items_sold")
    return star.totals(group_cols, "items", "net_amount").select(
        *group_cols, "order_count", items_sold, revenue()
    )


def category_ranks_by_size(star: Star) -> DataFrame:
    """Compare each category's revenue rank within a size band with its network-wide rank."""
    category_window = Window.partitionBy("category")
    totals_df = star.totals(["size_band", "category"], "net_amount").withColumns(
        {
            "network_revenue": F.sum("net_amount_sum").over(category_window),
            "stands_for_category": F.row_number().over(
                category_window.orderBy("size_band")
            )
            == 1,
        }
    )
    # A category has one row per size band. Count only one so the rank is over distinct categories.
    category_count = F.count_if("stands_for_category")
    cumulative_count = category_count.over(Window.orderBy(F.desc("network_revenue")))
    tie_count = category_count.over(Window.partitionBy("network_revenue"))
    band_window = Window.partitionBy("size_band").orderBy(F.desc("net_amount_sum"))
    return totals_df.select(
        "size_band",
        "category",
        revenue(),
        F.rank().over(band_window).alias("band_rank"),
        (cumulative_count - tie_count + 1).cast("int").alias("overall_rank"),
    ).selectExpr(
        "*", "band_rank = 1 AS is_leader", "band_rank != overall_rank AS rank_differs"
    )


def revenue_rollup(star: Star) -> DataFrame:
    """Roll up revenue to subtotals and a grand total for the category and channel hierarchies."""
    measures = ["items", "net_amount"]
    hierarchies = {"category": star.rules.categories, "channel": star.rules.channels}

    def build_level(hierarchy: str, depth: int) -> dict[str, Column | str | int]:
        return {
            "hierarchy": hierarchy,
            "depth": depth,
            "parent": (
                map_label_to_group(hierarchy, hierarchies[hierarchy])
                if depth >= 1
                else TOTAL
            ),
            "child": F.col(hierarchy) if depth == 2 else TOTAL,
        }

    totals_df = star.totals(list(hierarchies), *measures)
    levels = struct_array(
        build_level(hierarchy, depth) for hierarchy in hierarchies for depth in range(3)
    )
    # Seed the grand total rows so they appear even when there are no orders.
    seed_rows = (
        {**build_level(hierarchy, 0), "order_count": 0} for hierarchy in hierarchies
    )
    seed_df = literal_rows(totals_df.sparkSession, seed_rows)
    exploded_df = totals_df.select("*", F.inline(levels)).unionByName(
        seed_df, allowMissingColumns=True
    )
    grain = ["hierarchy", "depth", "parent", "child"]
    network_revenue = F.sum("net_amount_sum").over(
        Window.partitionBy("hierarchy", "depth")
    )
    return roll_up(exploded_df, grain, measures).select(
        *grain,
        "order_count",
        F.col("items_sum").alias("items_sold"),
        revenue(),
        percent("net_amount_sum", network_revenue).alias("revenue_pct"),
    )


def order_vs_revenue_share(star: Star) -> DataFrame:
    """Compare order and revenue share by segment. A positive gap means above-average order value."""
    totals_df = materialize(star.totals(list(_SEGMENT_COLUMNS.values()), "net_amount"))
    segments_df = roll_up_segments(totals_df, _SEGMENT_COLUMNS, ["net_amount"])
    order_cols = ("order_count", "all_orders")
    revenue_cols = ("net_amount_sum", "all_revenue")
    grand_totals = {
        alias: grand_total(totals_df, measure)
        for measure, alias in (order_cols, revenue_cols)
    }
    share_gap = precise_ratio(*revenue_cols, per=100) - precise_ratio(
        *order_cols, per=100
    )
    return segments_df.withColumns(grand_totals).select(
        "segment_kind",
        "segment",
        "order_count",
        revenue(),
        percent(*order_cols).alias("order_pct"),
        percent(*revenue_cols).alias("revenue_pct"),
        share_gap.cast(METRIC_TYPE).alias("gap_points"),
    )


def revenue_by_tier(star: Star) -> DataFrame:
    """Return stores, orders and revenue per current franchise tier, ranked highest revenue first."""
    stores_df = star.totals(["is_unknown", "store_code", "tier_label"], "net_amount")
    tiers_df = _aggregate_by_tier(
        stores_df.withColumnRenamed("tier_label", "tier"), ["tier"]
    )
    # Tier is free text in the store master data, so its cardinality is unbounded.
    ranked_df = add_row_numbers(tiers_df, [F.desc("revenue"), "tier"], "rank_no")
    revenue_share = percent("revenue", grand_total(ranked_df, "revenue")).alias(
        "revenue_pct"
    )
    return ranked_df.select(*tiers_df.columns, revenue_share, "rank_no")


def revenue_by_tier_at_order(star: Star, history_df: DataFrame) -> DataFrame:
    """Aggregate revenue by the store's tier as of the order date and its current tier."""
    store_keys = ["is_unknown", "store_code"]
    daily_df = star.totals(
        [*store_keys, "link_code", "tier_label", "order_date"], "net_amount"
    )
    versions_df = history_df.selectExpr(
        "store_code AS link_code", "tier", "valid_from", "valid_to"
    )
    joined_df = (
        join_as_of(daily_df, versions_df, "link_code", "order_date")
        .withColumnsRenamed({"tier": "tier_at_order", "tier_label": "tier_today"})
        .fillna({"tier_at_order": UNKNOWN_TIER})
    )
    tier_cols = ["tier_at_order", "tier_today"]
    tiers_df = materialize(
        _aggregate_by_tier(
            roll_up(joined_df, [*store_keys, *tier_cols], ["net_amount"]), tier_cols
        )
    )
    return tiers_df.withColumn(
        "revenue_pct", percent("revenue", grand_total(tiers_df, "revenue"))
    )


def _aggregate_by_tier(store_totals_df: DataFrame, tier_cols: list[str]) -> DataFrame:
    return store_totals_df.groupBy(*tier_cols).agg(
        F.count("*").alias("store_count"),
        F.sum("order_count").alias("order_count"),
        F.sum("net_amount_sum").cast(METRIC_TYPE).alias("revenue"),
    )
