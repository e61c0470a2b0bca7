"""Entry points for multi-step jobs.

Each job reads the input tables in ``data_dir`` and writes under ``output_dir``, by default a new
directory in shared scratch storage. Only the two rebuild jobs overwrite an existing fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import steps
from starmart.plans.intake import StagingArea
from starmart.quality import integrity
from starmart.quality.drift import detect_drift
from starmart.session import resolve_output_dir
from starmart.sources.extracts import loaded_rows
from starmart.sources.schemas import ORDERS
from starmart.sources.staging import Staging
from starmart.sources.text_files import TextFiles
from starmart.warehouse.calendar import covering_period
from starmart.warehouse.fact import store_lookup
from starmart.warehouse.loading import OrderProfile, load_missing_tables
from starmart.warehouse.maintenance import apply_updates
from starmart.warehouse.tables import Warehouse


def read_order_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of all order extracts as raw text, with file name and line number."""
    return loaded_rows(Staging(spark, data_dir)["extract_files"], ORDERS)


def load_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load source files into staging, quarantine invalid data, and return a per-file summary."""
    files = Staging(spark, data_dir)["extract_files"]
    staging_area = StagingArea(
        spark, f"{resolve_output_dir(spark, output_dir)}/staging"
    )
    staging_area.load(files)
    return staging_area.account_for(files).drop("control_total")


def load_extract_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of text files into staging and return each file's status and control total.

    Here ``data_dir`` holds the raw files, in the subdirectories order, store and store_area.
    """
    source = TextFiles(spark, data_dir)
    staging_area = StagingArea(
        spark, f"{resolve_output_dir(spark, output_dir)}/staging"
    )
    staging_area.store(source.quarantined(), source.loaded_rows)
    return staging_area.account_for(source.files)


def build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the full star schema from staging and return a summary of the written tables."""
    staging = Staging(spark, data_dir)
    warehouse = Warehouse.of(staging, output_dir)
    steps.build(staging, warehouse)
    return integrity.summarize_tables(warehouse)


def check_row_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each warehouse table's row count with the count expected from staging.

    Builds the warehouse only if ``output_dir`` has none of its tables; otherwise writes nothing.
    """
    staging, warehouse = _get_or_build_warehouse(spark, data_dir, output_dir)
    period = covering_period(staging["stg_order"], staging.rules.base_calendar)
    expected = integrity.expected_row_counts(staging, OrderProfile(staging), period)
    return integrity.compare_row_counts(warehouse, expected)


def reconcile_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each warehouse table row by row against the current staging data and update feed.

    Builds the warehouse only if ``output_dir`` has none of its tables; otherwise writes nothing.
    """
    return detect_drift(*_get_or_build_warehouse(spark, data_dir, output_dir))


def ask_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load any missing tables, merge the update feed, and return key metrics from ten reports."""
    staging = Staging(spark, data_dir)
    warehouse = Warehouse.of(staging, output_dir)
    load_missing_tables(staging, warehouse)
    stores = store_lookup(warehouse.dim_store.read(), staging["store_aliases"])
    apply_updates(warehouse, staging["order_updates"], stores)
    return steps.key_figures(warehouse)


def verify_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load any missing tables, then run acceptance checks on the warehouse in ``output_dir``."""
    staging = Staging(spark, data_dir)
    warehouse = Warehouse.of(staging, output_dir)
    load_missing_tables(staging, warehouse)
    return steps.run_acceptance_checks(staging, warehouse)


def publish_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load any missing tables, publish the nine standard reports, and return a summary of each."""
    staging = Staging(spark, data_dir)
    warehouse = Warehouse.of(staging, output_dir)
    load_missing_tables(staging, warehouse)
    return steps.summarize_reports(steps.publish_standard_reports(warehouse))


def rebuild_from_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline from source files to published reports and return revenue per area.

    Reports are written only if the row count and foreign key checks pass.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    inputs = Staging(spark, data_dir)
    staging_area = StagingArea(spark, f"{base_dir}/staging")
    staging_area.load(inputs["extract_files"])

    staging = inputs.with_tables(**staging_area.current_tables())
    warehouse = Warehouse.of(inputs, base_dir)
    steps.build(staging, warehouse)
    check_results = steps.run_acceptance_checks(staging, warehouse)
    steps.require_passed(
        check_results.filter(F.col("check_name").isin(*steps.STRUCTURAL_CHECKS))
    )
    return steps.publish_standard_reports(warehouse)["allocated_revenue_by_area"].drop(
        "rank_no"
    )


def _get_or_build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Staging, Warehouse]:
    staging = Staging(spark, data_dir)
    warehouse = Warehouse.of(staging, output_dir)
    if warehouse.is_absent():
        steps.build(staging, warehouse)
    return staging, warehouse
