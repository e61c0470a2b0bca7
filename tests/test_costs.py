"""Test how many rows jobs read, shuffle and write without broadcasts, as on a large cluster."""

from __future__ import annotations

import pytest
from pyspark.sql.streaming import DataStreamWriter

from starmart.catalog import JOBS
from starmart.plans import steps
from starmart.sources.staging import Staging
from starmart.warehouse.fact import store_lookup
from starmart.warehouse.maintenance import apply_updates
from starmart.warehouse.tables import Warehouse
from tests.metrics import measured
from tests.support import (
    make_store_area,
    make_order,
    store,
    update,
    write_rows,
    write_tables,
)

NUM_ORDERS = 60_000
NUM_UPDATES = 150


@pytest.fixture(scope="module")
def staging(cluster_like, tmp_path_factory):
    """Stage orders across seven months and ten stores, skewed so one store has over a third."""
    order_dates = [
        *(f"{month}/2/2023" for month in (9, 10, 11, 12)),
        "1/2/2024",
        "2/2/2024",
        "3/2/2024",
    ]

    def make_order_fields(n):
        return {
            "ordered_at": f"{order_dates[n % 7]} 9:00 AM",
            "store_name": f"Store {n % 3 and n % 10}",
        }

    tables = {
        "stg_store": [store(f"S{n}", f"Store {n}") for n in range(10)],
        "stg_store_area": [
            make_store_area(f"S{n}", area, "0.5") for n in range(10) for area in "AB"
        ],
        "stg_order": [
            make_order(f"P{n}", delivered_on="", **make_order_fields(n))
            for n in range(NUM_ORDERS)
        ],
        "order_updates": [
            update(n, "2024-04-25", f"P{n}", **make_order_fields(n))
            for n in range(NUM_UPDATES)
        ],
    }
    return Staging(
        cluster_like, write_tables(tmp_path_factory.mktemp("costs"), **tables)
    )


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        ("completeness_report", 1, 0),
        ("revenue_by_size_category", 1, 0),
        ("rank_within_segment", 1, 0),
        ("open_order_aging", 1, 0),
        ("missing_by_segment", 1, 0),
        ("area_seasonality", 1, 0),
        ("build_daily_backlog", 1, 0),
        ("join_bridge", 2, 1),
        ("predict_delivery_days", 2, 2 / 7),
    ],
)
def test_reports_avoid_redundant_order_scans_and_shuffles(
    staging, job, scans, shuffles
):
    with measured(staging.spark) as metrics:
        JOBS[job](staging.spark, staging.folder).toArrow()
    assert metrics["read"] / NUM_ORDERS == pytest.approx(scans, abs=0.1)
    assert metrics["shuffled"] / NUM_ORDERS == pytest.approx(shuffles, abs=0.05)


def test_build_scans_twice_and_checks_and_merge_do_not_shuffle_fact_table(
    staging, tmp_path
):
    warehouse = Warehouse(staging.spark, str(tmp_path))
    with measured(staging.spark) as build_metrics:
        steps.build(staging, warehouse)
    with measured(staging.spark) as check_metrics:
        steps.run_acceptance_checks(staging, warehouse)
    stores = store_lookup(warehouse.dim_store.read(), staging["store_aliases"])
    with measured(staging.spark) as merge_metrics:
        apply_updates(warehouse, staging["order_updates"], stores)
    # Two scans of the raw orders, one of the written keys, and one count from the Parquet footers.
    assert (
        build_metrics["read"] < 4.1 * NUM_ORDERS
        and build_metrics["written"] < 1.05 * NUM_ORDERS
    )
    assert (
        check_metrics["shuffled"] < 0.05 * NUM_ORDERS
        and merge_metrics["shuffled"] < 0.05 * NUM_ORDERS
    )
    assert merge_metrics["written"] == NUM_UPDATES


def test_quarantine_orders_does_not_spill_with_low_spill_threshold(spark, tmp_path):
    orders = [make_order(f"P{n}", items="1" if n % 10 else "one") for n in range(2000)]
    data_dir = write_tables(tmp_path / "data", stg_order=orders)
    executor_conf = spark.sparkContext._jsc.sc().env().conf()
    spill_threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    executor_conf.set(spill_threshold_key, "500")
    try:
        with measured(spark) as metrics:
            rejected_orders = JOBS["quarantine_orders"](
                spark, data_dir, f"{tmp_path}/output"
            )
    finally:
        executor_conf.remove(spill_threshold_key)
    assert (rejected_orders.count(), metrics["written"], metrics["spilled_bytes"]) == (
        200,
        2000,
        0,
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


@pytest.mark.parametrize(
    "job",
    ["stream_daily_channel_revenue", "stream_stalled_orders", "stream_fact_upsert"],
)
def test_small_micro_batch_does_not_reprocess_history(
    spark, tmp_path, monkeypatch, job
):
    history = [update(n, "2024-04-01", f"P{2 * n}") for n in range(3000)]
    data_dir = write_tables(tmp_path / "data", order_updates=history)
    JOBS[job](spark, data_dir, f"{tmp_path}/live")
    new_updates = [
        update(5000 + n, "2024-04-02", f"P{501 * n + n % 2 + 1}") for n in range(10)
    ]
    write_rows(
        f"{data_dir}/order_updates.parquet/part-1.parquet", "order_updates", new_updates
    )

    original_foreach_batch = DataStreamWriter.foreachBatch
    batch_metrics = []

    def foreach_batch_with_metrics(writer, process_batch):
        def process_batch_with_metrics(batch_df, batch_id):
            with measured(spark) as metrics:
                process_batch(batch_df, batch_id)
            batch_metrics.append(metrics)

        return original_foreach_batch(writer, process_batch_with_metrics)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_metrics)
    JOBS[job](spark, data_dir, f"{tmp_path}/live")
    (metrics,) = batch_metrics
    assert 0 < metrics.total() < len(history) / 3
