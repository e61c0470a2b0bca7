"""Market penetration reports: store sales relative to city population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.figures import ratio
from starmart.operators.ranking import add_row_numbers, top_and_bottom
from starmart.operators.totals import mean_of
from starmart.warehouse.star import Star, revenue

_STORE_COLUMNS = ["store_code", "store_name", "city", "size_band", "city_population"]


def store_totals(star: Star) -> DataFrame:
    """Aggregate items, net amount and total days for each known store with orders."""
    totals_df = star.totals(
        ["is_unknown", *_STORE_COLUMNS], "items", "net_amount", "days_total"
    )
    return totals_df.filter("NOT is_unknown")


def store_penetration(star: Star) -> DataFrame:
    """Rank stores by items sold per thousand residents, lowest (most growth potential) first."""
    return add_row_numbers(
        _penetration(star), ["items_per_thousand", "store_code"], "rank_no"
    )


def penetration_extremes(star: Star, bottom_n: int = 6, top_n: int = 5) -> DataFrame:
    """Return the stores with the lowest and highest market penetration."""
    stores_df = _penetration(star).select(
        "store_code", "size_band", "items_sold", "items_per_thousand", "avg_days_total"
    )
    return top_and_bottom(
        stores_df, "items_per_thousand", "store_code", bottom_n, top_n
    )


def _penetration(star: Star) -> DataFrame:
    return store_totals(star).select(
        *_STORE_COLUMNS,
        F.col("items_sum").alias("items_sold"),
        ratio("items_sum", "city_population", per=1000).alias("items_per_thousand"),
        revenue(),
        mean_of("days_total").alias("avg_days_total"),
    )
