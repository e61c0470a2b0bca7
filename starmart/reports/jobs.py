"""Read-only entry points, one per business report.

By default they read the staging tables in ``data_dir``. Given ``warehouse_dir``, they read the
persisted warehouse instead, including merged updates. Five reports need staging-only columns and
do not accept ``warehouse_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.reports import (
    areas,
    delivery,
    discounts,
    districts,
    gaps,
    revenue,
    stores,
)
from starmart.session import materialize
from starmart.sources.staging import Staging
from starmart.warehouse.calendar import DATE_KEYS, build_calendar, period_covering_keys
from starmart.warehouse.star import StagedStar, Star
from starmart.warehouse.stores import tier_history
from starmart.warehouse.tables import Warehouse


def lead_time_overall(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the network-wide mean days per delivery stage and end to end."""
    return delivery.lead_time_overall(_get_star(spark, data_dir, warehouse_dir))


def lead_time_by_size(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the mean days per delivery stage for each store size band, ranked slowest first."""
    return delivery.lead_time_by_size(_get_star(spark, data_dir, warehouse_dir))


def bottleneck_stage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the slowest delivery stage, per store size band and network-wide."""
    return delivery.bottleneck_stage(_get_star(spark, data_dir, warehouse_dir))


def dispatch_gap_by_store(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the days each store would save by matching the mean dispatch time of large stores."""
    return delivery.dispatch_gap_by_store(_get_star(spark, data_dir, warehouse_dir))


def open_order_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, value and age of open orders by store size band and last milestone."""
    return delivery.open_order_aging(StagedStar.at(spark, data_dir))


def lead_time_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead time survival curves per store size band, treating open orders as censored."""
    return delivery.lead_time_survival(StagedStar.at(spark, data_dir))


def milestone_lags(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return a histogram of each delivery stage's duration in days, per store size band."""
    return delivery.lag_histogram(_get_star(spark, data_dir, warehouse_dir))


def approx_lead_time_quantiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the p50, p90 and p99 duration of each delivery stage per store size band."""
    return delivery.lead_time_quantiles(_get_star(spark, data_dir, warehouse_dir))


def join_date_roles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate orders by the month and weekend flag of their order and delivery dates.

    Both dates are joined to the same role-playing date dimension.
    """
    star = _get_star(spark, data_dir, warehouse_dir)
    date_totals = materialize(star.totals(DATE_KEYS, "net_amount", "days_total"))
    period = period_covering_keys(date_totals, star.rules.base_calendar)
    return delivery.orders_by_date_roles(date_totals, build_calendar(spark, period))


def revenue_by_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return orders, items and revenue per product category."""
    return revenue.revenue_by_category(_get_star(spark, data_dir, warehouse_dir))


def revenue_by_size_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return revenue per category within each store size band."""
    return revenue.revenue_by_size_category(_get_star(spark, data_dir, warehouse_dir))


def join_star(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return a denormalized sales cube by month, subregion, store format and category group."""
    return revenue.sales_cube(_get_star(spark, data_dir, warehouse_dir))


def rank_within_segment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank categories within each store size band and compare with the network-wide ranking."""
    return revenue.category_ranks_by_size(_get_star(spark, data_dir, warehouse_dir))


def revenue_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return revenue per category and channel, with group subtotals and the grand total."""
    return revenue.revenue_rollup(_get_star(spark, data_dir, warehouse_dir))


def order_vs_revenue_share(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare order share with revenue share for each category, channel, size band and tier."""
    return revenue.order_vs_revenue_share(_get_star(spark, data_dir, warehouse_dir))


def revenue_by_tier(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return store count, orders and revenue by current franchise tier."""
    return revenue.revenue_by_tier(_get_star(spark, data_dir, warehouse_dir))


def revenue_by_tier_at_order(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return revenue by franchise tier as of the order date, using the store snapshot history."""
    history = tier_history(Staging(spark, data_dir)["store_snapshots"])
    return revenue.revenue_by_tier_at_order(
        _get_star(spark, data_dir, warehouse_dir), history
    )


def discount_by_channel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each sales channel's revenue and its mean ticket with and without a discount."""
    return discounts.discount_by_channel(_get_star(spark, data_dir, warehouse_dir))


def discount_ratio(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare discounted and undiscounted tickets per channel, with the range across channels."""
    return discounts.discount_ratio(_get_star(spark, data_dir, warehouse_dir))


def discount_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of discounted orders and mean tickets per channel and order size bucket."""
    return discounts.discount_by_order_size(StagedStar.at(spark, data_dir))


def approx_ticket_quantiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the quartiles and p99 of order amounts per channel and discount flag."""
    return discounts.ticket_quantiles(_get_star(spark, data_dir, warehouse_dir))


def store_penetration(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank all stores by items sold per thousand residents of their city."""
    return stores.store_penetration(_get_star(spark, data_dir, warehouse_dir))


def top_bottom_k(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the bottom six and top five stores by penetration."""
    return stores.penetration_extremes(_get_star(spark, data_dir, warehouse_dir))


def completeness_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count incomplete orders by type of missing data."""
    return gaps.completeness_report(_get_star(spark, data_dir, warehouse_dir))


def zero_fill_bias(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report how treating nulls as zero would bias each measure's mean."""
    return gaps.zero_fill_bias(_get_star(spark, data_dir, warehouse_dir))


def allocated_revenue_by_area(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank service areas by revenue allocated through the bridge weights."""
    return areas.allocated_revenue_by_area(_get_star(spark, data_dir, warehouse_dir))


def join_bridge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Allocate each order to its store's areas so that area totals can be traced to orders."""
    return areas.allocation_detail(_get_star(spark, data_dir, warehouse_dir))


def area_penetration(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each service area's allocated orders and its items per thousand households."""
    return areas.area_penetration(_get_star(spark, data_dir, warehouse_dir))


def area_seasonality(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each area's monthly revenue distribution with the network's."""
    return areas.area_seasonality(_get_star(spark, data_dir, warehouse_dir))


def area_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the stores that serve each area and those dedicated to it."""
    return areas.area_coverage(_get_star(spark, data_dir, warehouse_dir))


def area_opportunity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank all areas by the gap between their household share and revenue share."""
    return areas.area_opportunity(_get_star(spark, data_dir, warehouse_dir))


def expansion_shortlist(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return expansion candidates: underserved areas with no dedicated store."""
    return areas.expansion_shortlist(_get_star(spark, data_dir, warehouse_dir))


def store_territories(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group areas connected by shared stores into territories, with exact revenue for each."""
    return areas.store_territories(_get_star(spark, data_dir, warehouse_dir))


def validate_bridge_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's declared area weights with those observed in its deliveries."""
    return districts.observed_weights(StagedStar.at(spark, data_dir))


def revenue_by_delivery_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's allocated revenue with revenue measured by delivery district."""
    return districts.revenue_by_delivery_area(StagedStar.at(spark, data_dir))


def _get_star(spark: SparkSession, data_dir: str, warehouse_dir: str | None) -> Star:
    staging = Staging(spark, data_dir)
    if warehouse_dir is None:
        return StagedStar(staging)
    warehouse = Warehouse(spark, warehouse_dir, staging.rules)
    warehouse.require_loaded()
    return Warehouse(spark, warehouse_dir, warehouse.applied_rules())
