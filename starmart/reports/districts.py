"""Validation of the estimated bridge weights against actual delivery districts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.figures import METRIC_TYPE, SHARE_TYPE, percent, ratio
from starmart.functions.numbers import WEIGHT
from starmart.operators.lookup import Lookup
from starmart.operators.totals import allocate, roll_up, aggregate_totals
from starmart.session import materialize
from starmart.warehouse.star import StagedStar


def observed_weights(star: StagedStar) -> DataFrame:
    """Compare each store's declared area weights with its observed share of orders per area."""
    join_keys = ["store_code", "area_code"]
    area_totals = _totals_by_delivery_area(
        star, ["is_unknown", "store_code"], []
    ).filter("NOT is_unknown")
    store_totals = area_totals.groupBy("store_code").agg(
        F.sum("order_count").alias("store_orders")
    )
    declared = star.links.join(star.stores, "link_code").select(
        *join_keys,
        F.lit(True).alias("is_declared"),
        F.col("weight").alias("declared_weight"),
    )
    store_areas = declared.join(
        area_totals.selectExpr(*join_keys, "order_count AS located_orders"),
        join_keys,
        "full",
    )
    store_areas = store_areas.fillna({"is_declared": False, "located_orders": 0})
    weight = F.when(F.col("is_declared"), F.col("declared_weight")).otherwise(0)
    excess_orders = F.col("located_orders") - weight * F.col("store_orders")
    return (
        Lookup(store_totals, "store_code")
        .join(store_areas)
        .select(
            *store_areas.columns,
            ratio("located_orders", "store_orders", result=WEIGHT).alias(
                "observed_weight"
            ),
            ratio(excess_orders, "store_orders", result=SHARE_TYPE).alias("difference"),
        )
    )


def revenue_by_delivery_area(star: StagedStar) -> DataFrame:
    """Compare each area's weight-allocated revenue with revenue measured by delivery district.

    Both metrics use the same orders: those with an amount, a linked store and a known district.
    """
    measures = ["net_amount"]
    area_totals = _totals_by_delivery_area(star, ["link_code"], measures).filter(
        "net_amount_count > 0"
    )
    store_totals = roll_up(area_totals, ["link_code"], measures)
    allocated = allocate(store_totals, star.links, "link_code", ["area_code"], measures)
    linked_stores = Lookup(star.links.select("link_code").distinct(), "link_code")
    measured = linked_stores.join(area_totals, "semi")
    combined = allocated.selectExpr(
        "area_code", "net_amount_sum AS allocated"
    ).unionByName(
        measured.selectExpr("area_code", "net_amount_sum AS measured"),
        allowMissingColumns=True,
    )
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in ("allocated", "measured"))
    difference = F.col("measured") - F.col("allocated")
    return (
        combined.groupBy("area_code")
        .agg(*sums)
        .select(
            "area_code",
            F.col("allocated").cast(METRIC_TYPE).alias("allocated_revenue"),
            F.col("measured").cast(METRIC_TYPE).alias("measured_revenue"),
            difference.cast(METRIC_TYPE).alias("difference"),
            percent(difference, "allocated").alias("difference_pct"),
        )
    )


def _totals_by_delivery_area(
    star: StagedStar, store_cols: list[str], measures: list[str]
) -> DataFrame:
    """Aggregate orders by store and delivery area, excluding districts not mapped to an area."""
    totals = aggregate_totals(
        star.located_facts(*store_cols, *measures), [*store_cols, "area_code"], measures
    )
    return materialize(totals.filter("area_code IS NOT NULL"))
