"""Allocation of store sales to service areas by bridge weight, and expansion analysis.

Orders are pre-aggregated per store before the bridge join, which is exact in decimal arithmetic
and limits the fan-out to a few rows per store. The unknown store and unlinked stores are not
allocated to any area but count toward the network total, so area shares sum to less than 100%.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.figures import (
    METRIC_TYPE,
    PRECISE_METRIC_TYPE,
    percent,
    precise_ratio,
    ratio,
)
from starmart.operators.graph import connected_components
from starmart.operators.lookup import Lookup
from starmart.operators.ranking import first_per_key, add_row_numbers
from starmart.operators.totals import allocate, grand_total, mean_of
from starmart.session import materialize, run_concurrently
from starmart.warehouse.star import Star, revenue

# A store is dedicated to an area when more than this share of its customers lives there.
DEDICATED_WEIGHT_THRESHOLD = Decimal("0.5")


def allocated_revenue_by_area(star: Star) -> DataFrame:
    """Rank areas by descending allocated revenue, with revenue share and revenue per household."""
    store_totals = materialize(star.totals(["link_code"], "net_amount"))
    allocated = allocate(
        store_totals, star.links, "link_code", ["area_code"], ["net_amount"]
    )
    report = allocated.join(star.areas, "area_code").select(
        "area_code",
        "area_name",
        "region",
        "households",
        revenue("allocated_revenue"),
        percent("net_amount_sum", grand_total(store_totals, "net_amount_sum")).alias(
            "revenue_pct"
        ),
        ratio("net_amount_sum", "households").alias("revenue_per_household"),
    )
    return add_row_numbers(
        report, [F.desc("allocated_revenue"), "area_code"], "rank_no"
    )


def allocation_detail(star: Star) -> DataFrame:
    """Return unrounded allocations, with one row per order and area linked to its store."""
    # Join stores to the bridge first so that the fact table is joined only once.
    store_links = star.stores_by_handle(["store_code", "link_code"]).join(
        star.links, "link_code"
    )
    facts = star.facts(
        star.store_handle, "order_number", "order_date_key", "net_amount"
    )
    amount = (
        (F.col("net_amount") * F.col("weight"))
        .cast(PRECISE_METRIC_TYPE)
        .alias("allocated_amount")
    )
    joined = Lookup(store_links.drop("link_code"), star.store_handle).join(
        facts, "inner"
    )
    return joined.select(
        "order_number",
        "order_date_key",
        "store_code",
        "area_code",
        "weight",
        "net_amount",
        amount,
    )


def area_penetration(star: Star) -> DataFrame:
    """Return each area's allocated items per thousand households.

    Households are the denominator because city population only approximates the market served.
    """
    measures = ["items", "days_total"]
    store_totals = materialize(star.totals(["link_code"], *measures))
    allocated = allocate(store_totals, star.links, "link_code", ["area_code"], measures)
    return allocated.join(star.areas, "area_code").select(
        "area_code",
        "households",
        F.col("order_count").cast(PRECISE_METRIC_TYPE).alias("allocated_orders"),
        F.col("items_sum").cast(PRECISE_METRIC_TYPE).alias("allocated_items"),
        ratio("items_sum", "households", per=1000).alias("items_per_thousand"),
        mean_of("days_total").alias("avg_days_total"),
    )


def area_seasonality(star: Star) -> DataFrame:
    """Compare each month's share of an area's revenue with its share of network revenue."""
    store_totals = materialize(star.totals(["link_code", "order_month"], "net_amount"))
    # Safe to broadcast: one row per calendar month, so at most 2,400 rows.
    monthly_totals = store_totals.groupBy("order_month").agg(
        F.sum("net_amount_sum").alias("month_revenue")
    )
    area_share_cols = ("net_amount_sum", "area_revenue")
    network_share_cols = ("month_revenue", "all_revenue")
    gap = precise_ratio(*area_share_cols, per=100) - precise_ratio(
        *network_share_cols, per=100
    )
    return (
        allocate(
            store_totals,
            star.links,
            "link_code",
            ["area_code", "order_month"],
            ["net_amount"],
        )
        .withColumn(
            "area_revenue",
            F.sum("net_amount_sum").over(Window.partitionBy("area_code")),
        )
        .join(F.broadcast(monthly_totals), "order_month")
        .withColumn("all_revenue", grand_total(store_totals, "net_amount_sum"))
        .select(
            "area_code",
            "order_month",
            revenue("allocated_revenue"),
            percent(*area_share_cols).alias("area_month_pct"),
            percent(*network_share_cols).alias("network_month_pct"),
            gap.cast(METRIC_TYPE).alias("gap_points"),
        )
    )


def area_coverage(
    star: Star, dedicated_threshold: Decimal = DEDICATED_WEIGHT_THRESHOLD
) -> DataFrame:
    """Count the stores serving each area and flag areas that have a dedicated store."""
    coverage = star.links.groupBy("area_code").agg(
        F.count("*").alias("store_count"),
        F.max("weight").alias("max_weight"),
        F.count_if(F.col("weight") > dedicated_threshold).alias("dedicated_stores"),
    )
    return (
        star.areas.select("area_code")
        .join(coverage, "area_code", "left")
        .fillna(0, ["store_count", "dedicated_stores"])
        .withColumn("has_dedicated", F.col("dedicated_stores") > 0)
    )


def area_opportunity(star: Star) -> DataFrame:
    """Rank areas by how much their household share exceeds their revenue share."""
    gaps = _share_gaps(star, materialize(star.totals(["link_code"], "net_amount")))
    return add_row_numbers(gaps, [F.desc("gap_points"), "area_code"], "rank_no")


def expansion_shortlist(
    star: Star, dedicated_threshold: Decimal = DEDICATED_WEIGHT_THRESHOLD
) -> DataFrame:
    """Rank underserved areas that lack a dedicated store, each with its highest-weighted store."""
    measures = ("net_amount", "items", "days_total")
    store_totals = materialize(star.totals(["link_code", "store_code"], *measures))
    stores = star.stores.select("link_code", "store_code", "city_population")
    store_links = star.links.filter("weight IS NOT NULL").join(stores, "link_code")
    lead_stores = (
        first_per_key(store_links, ["area_code"], [F.desc("weight"), "store_code"])
        .join(store_totals, ["link_code", "store_code"], "left")
        .select(
            "area_code",
            F.col("store_code").alias("lead_store_code"),
            ratio("items_sum", "city_population", per=1000).alias(
                "lead_items_per_thousand"
            ),
            mean_of("days_total").alias("lead_avg_days_total"),
        )
    )
    areas_without_dedicated = area_coverage(star, dedicated_threshold).filter(
        "NOT has_dedicated"
    )
    shortlist = (
        _share_gaps(star, store_totals)
        .filter("gap_points > 0")
        .select("area_code", "households", "gap_points")
        .join(areas_without_dedicated.select("area_code", "max_weight"), "area_code")
        .join(lead_stores, "area_code", "left")
    )
    return add_row_numbers(shortlist, [F.desc("gap_points"), "area_code"], "rank_no")


def store_territories(star: Star) -> DataFrame:
    """Group areas into territories, the connected components formed by shared stores.

    No store spans two territories, so territory revenue does not depend on the bridge weights.
    """
    links = materialize(star.links.drop("weight"))
    # Connect each store's areas to its lowest area code, which needs only one edge per link.
    anchors = links.groupBy("link_code").agg(F.min("area_code").alias("anchor"))
    anchors = Lookup(anchors, "link_code")
    edges = anchors.join(links, "inner").select("area_code", "anchor")
    anchor_totals = (
        anchors.table.join(
            star.totals(["link_code"], "net_amount"), "link_code", "left"
        )
        .groupBy(F.col("anchor").alias("area_code"))
        .agg(F.count("*").alias("stores"), F.sum("net_amount_sum").alias("amount"))
    )
    components, anchor_totals = run_concurrently(
        links.sparkSession,
        lambda: connected_components(edges),
        lambda: materialize(anchor_totals),
    )
    areas = materialize(
        star.areas.select("area_code")
        .join(components.toDF("area_code", "component"), "area_code", "left")
        .withColumn("component", F.coalesce("component", "area_code"))
        .join(anchor_totals, "area_code", "left")
    )
    territories = areas.groupBy("component").agg(
        F.min("area_code").alias("territory"),
        F.count("*").alias("area_count"),
        F.zeroifnull(F.sum("stores")).alias("store_count"),
        F.sum("amount").cast(METRIC_TYPE).alias("territory_revenue"),
    )
    area_components = areas.select("area_code", "component")
    return Lookup(territories, "component").join(area_components).drop("component")


def _share_gaps(star: Star, store_totals: DataFrame) -> DataFrame:
    """Compare each area's household and revenue shares. Areas without sales have zero revenue."""
    allocated = allocate(
        store_totals, star.links, "link_code", ["area_code"], ["net_amount"]
    )
    areas = star.areas.join(allocated, "area_code", "left").withColumns(
        {
            "amount": F.zeroifnull("net_amount_sum"),
            "all_revenue": grand_total(store_totals, "net_amount_sum"),
            "all_households": grand_total(star.areas, "households"),
        }
    )
    household_share_cols = ("households", "all_households")
    revenue_share_cols = ("amount", "all_revenue")
    gap = precise_ratio(*household_share_cols, per=100) - precise_ratio(
        *revenue_share_cols, per=100
    )
    return areas.select(
        "area_code",
        "households",
        percent(*household_share_cols).alias("household_pct"),
        percent(*revenue_share_cols).alias("revenue_pct"),
        ratio("amount", "households").alias("revenue_per_household"),
        ratio("all_revenue", "all_households").alias("network_per_household"),
        gap.cast(PRECISE_METRIC_TYPE).alias("gap_points"),
    )
