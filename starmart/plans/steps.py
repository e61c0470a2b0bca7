"""Idempotent steps of a full pipeline run: build, validate and publish."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.figures import PRECISE_METRIC_TYPE
from starmart.quality import integrity
from starmart.reports import areas, delivery, discounts, gaps, revenue, stores
from starmart.rules import Period
from starmart.session import run_concurrently
from starmart.sources.staging import Staging
from starmart.sources.tables import publish
from starmart.warehouse.loading import reload_orders, reload_sheet
from starmart.warehouse.star import Star
from starmart.warehouse.tables import Warehouse, WarehouseError

# A failure in these checks indicates a bad load. The other checks measure source data quality.
STRUCTURAL_CHECKS = ("fact_row_count", "foreign_keys")


@dataclass(frozen=True)
class Report:
    """A report builder with its label column (``headline``) and main metric column (``figure``)."""

    build: Callable[[Star], DataFrame]
    headline: str
    figure: str

    @property
    def name(self) -> str:
        """The report name, also used as its output directory name."""
        return self.build.__name__


STANDARD_REPORTS = (
    Report(delivery.lead_time_overall, "size_band", "avg_days_total"),
    Report(delivery.lead_time_by_size, "size_band", "avg_days_total"),
    Report(revenue.revenue_by_category, "category", "revenue"),
    Report(revenue.revenue_by_size_category, "category", "revenue"),
    Report(discounts.discount_by_channel, "channel", "ticket_difference"),
    Report(areas.allocated_revenue_by_area, "area_code", "allocated_revenue"),
    Report(stores.store_penetration, "store_code", "items_per_thousand"),
    Report(revenue.revenue_by_tier, "tier", "revenue"),
    Report(gaps.completeness_report, "gap", "order_count"),
)
REPORTS_BY_NAME = {
    report.name: report
    for report in (
        *STANDARD_REPORTS,
        Report(areas.area_opportunity, "area_code", "gap_points"),
    )
}


def build(staging: Staging, warehouse: Warehouse) -> None:
    """Rebuild all six tables from staging, scanning the raw orders twice.

    The warehouse is marked complete only once its row counts match those expected from staging.
    If the build is interrupted, reads are rejected until it is rerun.
    """
    with warehouse.rebuilding():
        profile, _ = run_concurrently(
            warehouse.spark,
            lambda: reload_orders(staging, warehouse),
            lambda: reload_sheet(staging, warehouse),
        )
        period = Period(
            *warehouse.dim_date.read().agg(F.min("date"), F.max("date")).first()
        )
        expected_counts = integrity.expected_row_counts(staging, profile, period)
        require_passed(integrity.compare_row_counts(warehouse, expected_counts))


def run_report(warehouse: Warehouse, report: str) -> DataFrame:
    """Run the named report on the stored tables, including merged updates. Read-only."""
    if report not in REPORTS_BY_NAME:
        raise ValueError(
            f"There is no report {report!r}; choose one of {', '.join(REPORTS_BY_NAME)}."
        )
    warehouse.require_complete()
    return REPORTS_BY_NAME[report].build(warehouse)


def key_figures(warehouse: Warehouse) -> DataFrame:
    """Return the ``label`` and main metric (``figure``) for each row of every registered report."""

    def select_metrics(report: Report) -> DataFrame:
        report_df = run_report(warehouse, report.name)
        return report_df.select(
            F.lit(report.name).alias("report"),
            _rank(report_df).alias("rank_no"),
            F.col(report.headline).alias("label"),
            F.col(report.figure).cast(PRECISE_METRIC_TYPE).alias("figure"),
        )

    metrics = run_concurrently(
        warehouse.spark, *(partial(select_metrics, r) for r in REPORTS_BY_NAME.values())
    )
    return reduce(DataFrame.union, metrics)


def run_acceptance_checks(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Run all acceptance checks on the stored tables, then write and return the results."""
    warehouse.require_complete()
    return publish(
        integrity.evaluate_acceptance_checks(staging, warehouse),
        f"{warehouse.folder}/verdicts",
    )


def require_passed(checks: DataFrame) -> None:
    """Raise ``WarehouseError`` if ``passed`` is false in any row of a small DataFrame of checks."""
    if failures := [row.asDict() for row in checks.filter("NOT passed").collect()]:
        raise WarehouseError(f"The warehouse failed these checks: {failures}")


def publish_standard_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write each standard report to its own directory under ``reports``; return them by name."""
    warehouse.require_complete()

    def write_report(report: Report) -> tuple[str, DataFrame]:
        path = f"{warehouse.folder}/reports/{report.name}"
        return report.name, publish(report.build(warehouse), path)

    return dict(
        run_concurrently(
            warehouse.spark, *(partial(write_report, r) for r in STANDARD_REPORTS)
        )
    )


def summarize_reports(published_reports: dict[str, DataFrame]) -> DataFrame:
    """Return the row count and top-ranked label of each standard report."""

    def summarize_report(report: Report) -> DataFrame:
        report_df = published_reports[report.name]
        return report_df.agg(
            F.lit(report.name).alias("report"),
            F.count("*").alias("row_count"),
            F.max(F.when(_rank(report_df) == 1, F.col(report.headline))).alias(
                "headline"
            ),
        )

    return reduce(DataFrame.union, map(summarize_report, STANDARD_REPORTS))


def _rank(report_df: DataFrame) -> Column:
    return (
        F.col("rank_no") if "rank_no" in report_df.columns else F.lit(1).cast("bigint")
    )
