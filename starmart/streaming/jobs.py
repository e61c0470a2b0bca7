"""Entry points that consume a stream from ``data_dir`` and return the table they maintain.

Each job stores its tables and checkpoint in its own directory under ``output_dir`` and resumes
from that checkpoint when rerun. It returns once all available data is processed, unless ``every``
sets a trigger interval such as ``"1 minute"``, in which case it keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.text import norm
from starmart.session import resolve_output_dir
from starmart.sources.staging import Staging
from starmart.streaming.intake import OrderIngestion
from starmart.streaming.runner import run
from starmart.streaming.views import (
    AreaAllocation,
    DailyChannelRevenue,
    FeedQuality,
    LiveView,
    StalledOrders,
)
from starmart.warehouse.fact import READABLE_COLUMNS, store_lookup
from starmart.warehouse.loading import load_orders_if_missing
from starmart.warehouse.maintenance import apply_updates
from starmart.warehouse.star import StagedStar
from starmart.warehouse.tables import Warehouse


def stream_extract_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append incoming order files to staging and the warehouse, and return a daily summary."""
    staging = Staging(spark, data_dir)
    warehouse = Warehouse.of(
        staging, f"{resolve_output_dir(spark, output_dir)}/order_intake"
    )
    ingestion = OrderIngestion(staging, warehouse)
    ingestion.follow(staging.stream("extract_files"), every)
    return ingestion.daily_summary()


def stream_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest order versions into an initially empty fact table and update dimensions."""
    staging = Staging(spark, data_dir)
    warehouse = Warehouse.of(
        staging, f"{resolve_output_dir(spark, output_dir)}/live_fact"
    )
    load_orders_if_missing(staging.without_rows("stg_order"), warehouse)
    stores = store_lookup(warehouse.dim_store.read(), staging["store_aliases"])

    def upsert(batch_df: DataFrame, _batch_id: int) -> None:
        apply_updates(warehouse, batch_df, stores)

    run(staging.stream("order_updates"), upsert, warehouse.folder, every)
    facts = warehouse.facts("order_number", "update_id", *READABLE_COLUMNS)
    return facts.withColumn("order_number", norm("order_number"))


def stream_daily_channel_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily order counts and revenue per channel, handling duplicates and corrections."""
    view_dir = f"{resolve_output_dir(spark, output_dir)}/daily_channel_revenue"
    return _run_view_stream(
        DailyChannelRevenue(StagedStar.at(spark, data_dir), view_dir), every
    )


def stream_area_allocation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the allocation of current order revenue to service areas via the bridge table."""
    view_dir = f"{resolve_output_dir(spark, output_dir)}/area_allocation"
    return _run_view_stream(
        AreaAllocation(StagedStar.at(spark, data_dir), view_dir), every
    )


def stream_stalled_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track undelivered orders that have not been updated for more than a week."""
    view_dir = f"{resolve_output_dir(spark, output_dir)}/stalled_orders"
    return _run_view_stream(
        StalledOrders(StagedStar.at(spark, data_dir), view_dir), every
    )


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of late, incomplete and unmatched updates to monitor source health."""
    view_dir = f"{resolve_output_dir(spark, output_dir)}/feed_quality"
    return _run_view_stream(
        FeedQuality(StagedStar.at(spark, data_dir), view_dir), every
    )


def _run_view_stream(view: LiveView, every: str | None) -> DataFrame:
    return view.follow(view.star.staging.stream("order_updates"), every)
