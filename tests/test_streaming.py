"""Streaming results match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import os
import random
import threading
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from starmart.catalog import JOBS
from starmart.sources.extracts import quarantined
from starmart.sources.staging import Staging
from starmart.streaming.changes import VERSION_KEY, signed_changes
from starmart.streaming.intake import OrderIngestion
from starmart.streaming.runner import run
from starmart.warehouse.star import StagedStar
from starmart.warehouse.tables import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    Crosscheck,
    make_store_area,
    collect_sorted_rows,
    store,
    update,
    write_rows,
    write_tables,
)

STREAM_JOBS = [name for name in JOBS if name.startswith("stream_")]


def fail_second_batch_once():
    """Fail batch 1 of each stream once, after its writes complete, so that Spark replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_threads = set()

    def failing_foreach_batch(writer, process_batch):
        thread_id = threading.get_ident()

        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and thread_id not in failed_threads:
                failed_threads.add(thread_id)
                raise InterruptedError("stopped on purpose")

        return original_foreach_batch(writer, process_then_fail)

    return mock.patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch)


def follow_three_deliveries(spark, folder, job):
    """Randomly split the source rows into three files and run the job after each one arrives."""
    tables = generate_edge_case_tables(seed=2)
    source = "extract_files" if job == "stream_extract_intake" else "order_updates"
    source_rows = tables[source]
    random.Random(5).shuffle(source_rows)
    data_dir = write_tables(folder / "data", **{**tables, source: source_rows[0::3]})

    def run_job():
        return JOBS[job](spark, data_dir, f"{folder}/output")

    def write_source_file(part):
        path = f"{data_dir}/{source}.parquet/part-{part}.parquet"
        write_rows(path, source, source_rows[part::3])
        # A copied file may keep a modification time long before its arrival.
        os.utime(path, (10**9, 10**9))

    run_job()
    write_source_file(1)
    with pytest.raises(StreamingQueryException, match="on purpose"):
        run_job()
    write_source_file(2)
    return data_dir, run_job().toArrow()


@pytest.fixture(scope="module")
def followed(spark, tmp_path_factory):
    """Run each streaming job in its own thread and return the futures keyed by job name."""
    with fail_second_batch_once(), ThreadPoolExecutor(len(STREAM_JOBS)) as pool:
        return {
            job: pool.submit(
                follow_three_deliveries, spark, tmp_path_factory.mktemp(job), job
            )
            for job in STREAM_JOBS
        }


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_resumes_without_data_loss_or_duplicates(followed, job):
    data_dir, result = followed[job].result()
    Crosscheck(data_dir).assert_agrees(job, result)


def test_stream_with_trigger_interval_picks_up_new_files(spark, tmp_path):
    open_order = update(1, "2024-04-01", delivered_on="")
    data_dir = write_tables(tmp_path / "data", order_updates=[open_order])
    with ThreadPoolExecutor(1) as pool:
        job = JOBS["stream_stalled_orders"]
        future = pool.submit(
            job, spark, data_dir, f"{tmp_path}/output", every="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_rows(
                tmp_path / "later.parquet",
                "order_updates",
                [update(2, "2024-04-09", "A2")],
            )
            os.link(
                tmp_path / "later.parquet",
                f"{data_dir}/order_updates.parquet/later.parquet",
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result(), "order_number", "idle_hours") == [
        ("A1", 192)
    ]


def test_signed_changes_sum_to_latest_versions_after_every_batch(spark, tmp_path):
    # Each batch lists (order, version). Order 3 receives no updates for four batches.
    batches = [
        [(1, 5), (3, 1)],
        [(1, 7), (2, 4)],
        [(1, 6)],
        [(2, 4), (2, 9)],
        [(1, 8)],
        [(3, 2)],
    ]
    for batch_id, rows in enumerate(batches):
        path = f"{tmp_path}/order_updates.parquet/part-{batch_id}.parquet"
        updates = [update(-v, f"2024-04-01 00:00:00.00000{v}", str(n)) for n, v in rows]
        write_rows(path, "order_updates", updates)
        os.utime(path, (10**9 + batch_id,) * 2)
    star = StagedStar.at(spark, str(tmp_path))
    changes = []
    versions_df = star.facts_of(
        star.staging.stream("order_updates", files_per_batch=1), *VERSION_KEY
    )
    run(
        signed_changes(versions_df),
        lambda batch_df, _: changes.append(batch_df.collect()),
        str(tmp_path),
    )

    net_counts, latest_versions = Counter(), {}
    for rows, batch_changes in zip(batches, changes, strict=True):
        for change in batch_changes:
            net_counts[
                int(change.order_id), change.changed_at.microsecond
            ] += change.sign
        latest_versions = dict(sorted([*latest_versions.items(), *rows]))
        assert net_counts == Counter(latest_versions.items())


def test_replayed_ingestion_batch_stores_each_line_once(spark, awkward_data, tmp_path):
    staging = Staging(spark, awkward_data)
    warehouse = Warehouse(spark, str(tmp_path))
    files_df = staging["extract_files"].filter("kind = 'order'")
    ingestion = OrderIngestion(staging, warehouse)
    for batch_id in (0, 0, 1, 1):
        ingestion.append(
            files_df.filter(f"int(file_name = 'order_1.csv') = {batch_id}"), batch_id
        )
    staged_orders = ingestion.staged.read().toArrow()
    Crosscheck(awkward_data).assert_agrees("read_order_extracts", staged_orders)
    assert collect_sorted_rows(ingestion.quarantine.read()) == collect_sorted_rows(
        quarantined(files_df)
    )
    assert collect_sorted_rows(warehouse.fact.read(), "order_key") == [
        (n + 1,) for n in range(len(staged_orders))
    ]


def measure_state_sizes(spark, folder):
    """Return state size in bytes per order, asserting the stateful operator is native (no Python)."""
    operators_df = spark.read.format("state-metadata").load(f"{folder}/progress")
    assert collect_sorted_rows(operators_df, "operatorName") == [("stateStoreSave",)]
    state_df = spark.read.format("statestore").load(f"{folder}/progress")
    return {row.key.order_id: len(row.value[0]) for row in state_df.collect()}


def test_order_resent_within_batch_is_deduplicated_in_allocation_and_state(
    spark, tmp_path
):
    repeated_updates = [
        update(n, "2024-04-01", "A1", store_name=f"Store {n % 2}")
        for n in range(12_000)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        stg_store=[store(f"S{n}", f"Store {n}") for n in range(2)],
        stg_store_area=[
            make_store_area("S0", "A", "1"),
            make_store_area("S1", "B", "1"),
        ],
        order_updates=[
            *repeated_updates,
            update(-1, "2024-04-01", "A2", store_name="Store 1"),
        ],
    )
    allocated_df = JOBS["stream_area_allocation"](spark, data_dir, f"{tmp_path}/output")
    assert collect_sorted_rows(allocated_df, "area_code", "order_count") == [("B", 2)]
    state_sizes = measure_state_sizes(spark, f"{tmp_path}/output/area_allocation")
    assert state_sizes["A1"] == state_sizes["A2"]


def test_updates_without_order_number_advance_event_time_and_leave_no_state(
    spark, tmp_path
):
    updates = [update(1, "2024-04-01", delivered_on=""), update(2, "2024-04-09", " ")]
    data_dir = write_tables(tmp_path / "data", order_updates=updates)
    stalled_df = JOBS["stream_stalled_orders"](spark, data_dir, f"{tmp_path}/output")
    assert collect_sorted_rows(stalled_df, "order_number", "idle_hours") == [
        ("A1", 192)
    ]
    assert list(measure_state_sizes(spark, f"{tmp_path}/output/stalled_orders")) == [
        "A1"
    ]


def test_correction_retracts_current_version_not_late_arriving_version(spark, tmp_path):
    def make_version(day):
        return update(day, f"2024-04-0{day}", ordered_at=f"3/{day}/2024 9:00 AM")

    data_dir = write_tables(tmp_path / "data", order_updates=[make_version(2)])
    daily_counts = []
    for part, day in enumerate([2, 1, 2, 3], start=1):
        path = f"{data_dir}/order_updates.parquet/part-{part}.parquet"
        write_rows(path, "order_updates", [make_version(day)])
        summary_df = JOBS["stream_daily_channel_revenue"](
            spark, data_dir, f"{tmp_path}/output"
        )
        daily_counts += collect_sorted_rows(summary_df, "order_date_key", "order_count")
    assert daily_counts == [(20240302, 1)] * 3 + [(20240303, 1)]
    assert list(
        measure_state_sizes(spark, f"{tmp_path}/output/daily_channel_revenue")
    ) == ["A1"]
