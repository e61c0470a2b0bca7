"""Jobs that share a warehouse directory preserve its rows and keys, or fail before running."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from starmart.catalog import JOBS
from starmart.plans import steps
from starmart.sources.schemas import ORDERS
from starmart.sources.tables import Table
from starmart.warehouse.tables import Warehouse, WarehouseError
from tests.support import (
    Crosscheck,
    list_parquet_files,
    make_store_area,
    make_order,
    collect_sorted_rows,
    store,
    update,
    write_tables,
)

TABLES = {
    "stg_store": [store("A", "Alpha"), store("B", "Beta")],
    "stg_store_area": [
        make_store_area("A", "North", "1"),
        make_store_area("B", "South", "1"),
    ],
    "stg_order": [make_order("1", category="brinquedo para gato")],
    "order_updates": [
        update(1, "2024-04-02", "1", category="brinquedo para gato", net_amount="200"),
        update(2, "2024-04-02", "2", category="brinquedo para cao", store_name="Beta"),
        update(
            3,
            "2024-04-03",
            "2",
            category="Higiene",
            store_name="Beta",
            delivered_on="2024-06-01",
        ),
    ],
}
EXPECTED_MERGED_ROWS = [("1", "A", "Racao", 200), ("2", "B", "Higiene", 100)]


class Site:
    """Test environment with a warehouse directory and the input data for its jobs."""

    def __init__(self, spark, base_dir):
        self.warehouse = Warehouse(spark, f"{base_dir}/warehouse")
        self.data_dir = write_tables(base_dir / "data", **TABLES)

    def deliver(self, **tables):
        write_tables(self.data_dir, **{**TABLES, **tables})

    def run(self, job):
        return JOBS[job](self.warehouse.spark, self.data_dir, self.warehouse.folder)

    def facts(self):
        return collect_sorted_rows(
            self.warehouse.facts("order_number", "store_code", "category", "net_amount")
        )


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, tmp_path)


@pytest.fixture(scope="module")
def merged(spark, tmp_path_factory):
    site = Site(spark, tmp_path_factory.mktemp("merged"))
    site.run("build_warehouse")
    site.run("upsert_fact")
    return site


def fail_on_table_replace(table_name):
    """Patch Table.replace to fail for one table, simulating a job interrupted at that write."""
    original_replace = Table.replace

    def failing_replace(table, *args):
        if table.name == table_name:
            raise InterruptedError
        return original_replace(table, *args)

    return mock.patch.object(Table, "replace", failing_replace)


def test_single_table_builds_preserve_merged_updates_and_all_keys(merged):
    before = {
        name: collect_sorted_rows(df)
        for name, df in merged.warehouse.read_all().items()
    }
    for table in ("dim_date", "dim_store", "dim_category", "dim_area", "bridge"):
        merged.run(f"build_{table}")
    assert ("foreign_keys", 0, True) in collect_sorted_rows(
        merged.run("verify_warehouse")
    )
    assert {
        name: collect_sorted_rows(df)
        for name, df in merged.warehouse.read_all().items()
    } == before
    assert merged.facts() == EXPECTED_MERGED_ROWS


def test_reports_include_merged_updates_and_checks_detect_drift_without_writing(merged):
    files_before = list_parquet_files(merged.warehouse.folder)
    by_category = collect_sorted_rows(
        merged.run("revenue_by_category"), "category", "revenue"
    )
    assert by_category == [("Higiene", 100), ("Racao", 200)]
    by_area_df = steps.run_report(merged.warehouse, "area_opportunity")
    assert collect_sorted_rows(by_area_df, "area_code", "revenue_per_household") == [
        ("NORTH", 2),
        ("SOUTH", 1),
    ]
    assert ("fact_order", 2, 1, False) in collect_sorted_rows(
        merged.run("check_row_counts")
    )
    # A superseded update added a category spelling that no current order references.
    drift_df = merged.run("reconcile_warehouse").filter("NOT passed")
    assert collect_sorted_rows(drift_df) == [("dim_category", 4, 3, 0, 1, False)]
    assert list_parquet_files(merged.warehouse.folder) == files_before
    with pytest.raises(ValueError, match="no report"):
        steps.run_report(merged.warehouse, "weather")


def test_partially_rebuilt_warehouse_is_rejected_and_not_reloaded(site):
    with pytest.raises(WarehouseError, match="lacks"):
        site.run("revenue_by_category")
    site.run("upsert_fact")
    with fail_on_table_replace("fact_order"), pytest.raises(InterruptedError):
        site.run("build_warehouse")
    files_before = list_parquet_files(site.warehouse.folder)
    for job in ("publish_reports", "upsert_fact", "revenue_by_category"):
        with pytest.raises(WarehouseError, match="repeat its rebuild"):
            site.run(job)
    assert list_parquet_files(site.warehouse.folder) == files_before


def test_missing_and_corrupt_tables_fail_only_their_own_checks(site):
    site.deliver(order_updates=[])
    site.run("build_fact")
    counts = collect_sorted_rows(
        site.run("check_row_counts").filter("NOT passed"), "table_name", "row_count"
    )
    assert counts == [("bridge_store_area", None), ("dim_area", None)]
    # The file is corrupted on purpose.
    (Path(site.warehouse.dim_date.path) / "part-9.parquet").write_bytes(
        b"not Parquet at all"
    )
    drift_df = site.run("reconcile_warehouse").filter("NOT passed")
    failed_tables = collect_sorted_rows(drift_df, "table_name", "stored_rows")
    assert failed_tables == [("bridge_store_area", 0), ("dim_area", 0), ("dim_date", 0)]


def test_bridge_build_preserves_streamed_fact_table(spark, site):
    site.run("stream_fact_upsert")
    JOBS["build_bridge"](spark, site.data_dir, f"{site.warehouse.folder}/live_fact")
    assert collect_sorted_rows(site.run("stream_fact_upsert"), "update_id") == [
        (1,),
        (3,),
    ]


def test_reports_can_read_fact_table_from_streaming_ingestion(spark, site):
    line = ";".join(make_order().get(column, "") for column in ORDERS.columns)
    content = f"{ORDERS.header}\n{line}\n{line}".encode()
    site.deliver(
        extract_files=[{"file_name": "a.csv", "kind": "order", "content": content}]
    )
    site.run("stream_extract_intake")
    ingestion_dir = f"{site.warehouse.folder}/order_intake"
    report_df = JOBS["revenue_by_size_category"](spark, site.data_dir, ingestion_dir)
    assert collect_sorted_rows(report_df) == [("Media", "Petisco", 200, 1)]


def test_stores_with_codes_differing_by_case_keep_their_own_attributes(site):
    site.deliver(stg_store=[store("L1", "Alpha"), store("l1", "Beta", floor_m2="900")])
    initial_rows = collect_sorted_rows(site.run("build_dim_store"))
    assert collect_sorted_rows(
        site.run("refresh_dim_store"), "store_code", "action"
    ) == [("L1", "unchanged")]
    assert collect_sorted_rows(site.warehouse.dim_store.read()) == [
        (*row, False) for row in initial_rows
    ]


def test_closed_store_keeps_its_key_and_reused_name_resolves_to_active_store(site):
    snapshot = {**store("A", "Alpha"), "record_id": 1, "updated_on": "31/08/2023"}
    site.deliver(store_snapshots=[snapshot], stg_store=[store("b", "Alpha")])
    site.run("refresh_dim_store")
    assert collect_sorted_rows(site.run("upsert_fact"), "order_number", "store_code")[
        0
    ] == ("1", "b")
    stores = collect_sorted_rows(
        site.warehouse.stores, "store_key", "store_code", "is_closed"
    )
    assert stores == [(1, "A", True), (2, "b", False)]


def test_reclassification_is_idempotent_and_applies_to_new_spellings(site):
    for _ in range(2):
        assert collect_sorted_rows(site.run("reclassify_categories")) == [
            ("Racao", "Brinquedo", 1, 1, 100)
        ]
    labels = dict(
        collect_sorted_rows(site.run("extend_dim_category"), "spelling_key", "category")
    )
    assert labels["BRINQUEDO PARA CAO"] == labels["BRINQUEDO PARA GATO"] == "Brinquedo"


def test_store_recovery_by_code_updates_loaded_and_merged_facts_idempotently(site):
    unmatched_store = {"store_name": "?", "store_code": " b "}
    orders = [
        make_order("1", **unmatched_store),
        make_order("2", store_code="B"),
        make_order("3", store_name="?"),
    ]
    site.deliver(
        stg_order=orders,
        order_updates=[update(1, "2024-04-02", "4", **unmatched_store)],
    )
    site.run("upsert_fact")
    site.run("recover_stores_by_code")
    files_before = list_parquet_files(site.warehouse.folder)
    site.run("recover_stores_by_code")
    assert [code for _, code, *_ in site.facts()] == ["B", "A", "N/I", "B"]
    assert list_parquet_files(site.warehouse.folder) == files_before


def test_rebuild_from_extracts_recovers_from_interruption_at_each_stage(
    spark, awkward_data, tmp_path
):
    def rebuild():
        return JOBS["rebuild_from_extracts"](spark, awkward_data, str(tmp_path))

    for table in (
        "stg_store.parquet",
        "dim_category",
        "fact_order",
        "verdicts",
        "revenue_by_tier",
    ):
        with fail_on_table_replace(table), pytest.raises(InterruptedError):
            rebuild()
    Crosscheck(awkward_data).assert_agrees("rebuild_from_extracts", rebuild().toArrow())
