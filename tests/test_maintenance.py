"""Tests for table maintenance: stable keys, minimal rewrites, idempotency and failure recovery."""

from __future__ import annotations

import pytest

from starmart.sources.staging import Staging
from starmart.warehouse import jobs
from starmart.warehouse.fact import store_lookup
from starmart.warehouse.loading import load_orders_if_missing, load_missing_tables
from starmart.warehouse.maintenance import (
    apply_updates,
    update_quarantine_table,
    rekey_unknown_stores,
)
from starmart.warehouse.monthly_revenue import MonthlyRevenue
from starmart.warehouse.tables import Warehouse
from tests.support import (
    list_parquet_files,
    make_order,
    collect_sorted_rows,
    fail_after_renames,
    store,
    update,
    write_tables,
)

SEPTEMBER, NOVEMBER, DECEMBER = (f"{month}/15/2023 10:00 AM" for month in (9, 11, 12))


@pytest.fixture(scope="module")
def staging(spark, tmp_path_factory):
    tables = {
        "stg_store": [
            store("a", "Alpha"),
            store("B", "Beta", tier="Rubi"),
            store("D", "Delta"),
        ],
        "store_aliases": [{"alias_name": "Bta", "target_name": "Beta"}],
        "store_snapshots": [
            {**store(code, name), "record_id": record_id, "updated_on": "31/08/2023"}
            for record_id, (code, name) in enumerate(
                [("A", "Alpha"), ("B", "Beta"), ("C", "Gone")]
            )
        ],
        "stg_order": [
            make_order("A1"),
            make_order("a1 "),
            make_order("A2", ordered_at=SEPTEMBER, category="brinquedo para gato"),
            make_order("", ordered_at=SEPTEMBER, store_name="Bta"),
        ],
        "order_updates": [
            update(
                1,
                "2024-04-03",
                ordered_at=DECEMBER,
                net_amount="30",
                delivered_on="2024-05-02",
            ),
            update(2, "2024-04-02", ordered_at=NOVEMBER, net_amount="20"),
            update(
                3,
                "2024-04-02",
                "A3",
                ordered_at=DECEMBER,
                category="Higiene",
                net_amount="",
            ),
            update(4, "2024-04-02", " "),
        ],
    }
    return Staging(spark, write_tables(tmp_path_factory.mktemp("feed"), **tables))


@pytest.fixture
def warehouse(staging, tmp_path):
    warehouse = Warehouse(staging.spark, str(tmp_path))
    load_orders_if_missing(staging.without_rows("store_aliases"), warehouse)
    return warehouse


def test_apply_updates_handles_out_of_order_batches_failures_and_replays(
    staging, warehouse
):
    updates = staging["order_updates"]
    stores = store_lookup(warehouse.dim_store.read(), staging["store_aliases"])
    september_files = list_parquet_files(f"{warehouse.fact.path}/month_key=202309")
    old_keys = collect_sorted_rows(warehouse.fact.read(), "order_key")
    old_categories = collect_sorted_rows(warehouse.dim_category.read())

    with fail_after_renames(0, within="merge_folder="), pytest.raises(InterruptedError):
        apply_updates(warehouse, updates.filter("update_id IN (1, 4)"), stores)
    apply_updates(warehouse, updates.filter("update_id > 1"), stores)

    facts = warehouse.fact.read()
    assert collect_sorted_rows(
        facts, "order_number", "update_id", "month_key", "net_amount"
    ) == [
        ("", None, 202309, 100),
        ("A1", 1, 202312, 30),
        ("A2", None, 202309, 100),
        ("A3", 3, 202312, None),
    ]
    order_keys = dict(collect_sorted_rows(facts, "order_number", "order_key"))
    assert (order_keys["A1"],) in old_keys and (order_keys["A3"],) > max(old_keys)
    assert (
        list_parquet_files(f"{warehouse.fact.path}/month_key=202309") == september_files
    )
    assert collect_sorted_rows(warehouse.dim_category.read())[:-1] == old_categories
    assert warehouse.dim_date.read().filter("date_key > 20240422").count() == 10
    assert collect_sorted_rows(
        update_quarantine_table(warehouse).read(), "update_id"
    ) == [(4,)]

    files = list_parquet_files(warehouse.folder)
    apply_updates(warehouse, updates.union(updates), stores)
    assert list_parquet_files(warehouse.folder) == files

    load_missing_tables(staging, warehouse)
    warehouse.require_complete()
    assert list_parquet_files(warehouse.folder) > files


def test_rekeying_and_reclassification_preserve_unaffected_facts(staging, warehouse):
    stores = store_lookup(warehouse.dim_store.read(), staging["store_aliases"])
    non_store_values = collect_sorted_rows(
        warehouse.fact.read().drop("store_key", "unmatched_name")
    )
    matched_files = {
        path
        for path in list_parquet_files(warehouse.fact.path)
        if "unmatched_at_load=0" in path
    }

    rekey_unknown_stores(warehouse, stores)
    files = list_parquet_files(warehouse.fact.path)
    assert collect_sorted_rows(warehouse.facts("order_number", "store_code"))[0] == (
        "",
        "B",
    )
    assert (
        collect_sorted_rows(warehouse.fact.read().drop("store_key", "unmatched_name"))
        == non_store_values
    )
    assert matched_files < files

    rekey_unknown_stores(warehouse, stores)
    report = jobs.reclassify_categories(staging.spark, staging.folder, warehouse.folder)
    assert collect_sorted_rows(report) == [
        ("Petisco", "Petisco", 1, 3, 300),
        ("Racao", "Brinquedo", 1, 1, 100),
    ]
    assert list_parquet_files(warehouse.fact.path) == files


def test_extend_dim_category_is_idempotent(spark, staging, tmp_path):
    first_run_keys = collect_sorted_rows(
        jobs.extend_dim_category(spark, staging.folder, str(tmp_path)), "key_after"
    )
    files = list_parquet_files(tmp_path)
    rerun_report = jobs.extend_dim_category(spark, staging.folder, str(tmp_path))
    assert (
        collect_sorted_rows(rerun_report, "key_before")
        == first_run_keys
        == [(1,), (2,), (3,)]
    )
    assert list_parquet_files(tmp_path) == files


def test_refresh_dim_store_is_idempotent(spark, staging, tmp_path):
    def refresh():
        report = jobs.refresh_dim_store(spark, staging.folder, str(tmp_path))
        actions = [
            action for _, action in collect_sorted_rows(report, "store_code", "action")
        ]
        return actions, collect_sorted_rows(
            Warehouse(spark, str(tmp_path)).dim_store.read()
        )

    actions, dim_rows = refresh()
    assert actions == ["unchanged", "updated", "retained", "inserted"]
    assert [row[0] for row in dim_rows] == [-1, 1, 2, 3, 4]
    assert refresh() == (["unchanged", "unchanged", "retained", "unchanged"], dim_rows)


def test_refresh_dim_store_matches_unnormalised_codes_after_build(
    spark, staging, tmp_path
):
    initial_rows = collect_sorted_rows(
        jobs.build_dim_store(spark, staging.folder, str(tmp_path))
    )
    report = jobs.refresh_dim_store(spark, staging.folder, str(tmp_path))
    assert collect_sorted_rows(report, "action") == [("unchanged",)] * 3
    assert (
        collect_sorted_rows(
            Warehouse(spark, str(tmp_path)).dim_store.read().drop("is_closed")
        )
        == initial_rows
    )


def test_restate_rewrites_only_changed_month_partitions(spark, staging, tmp_path):
    orders = staging["stg_order"]
    updates = staging["order_updates"]
    summary = MonthlyRevenue(spark, f"{tmp_path}/summary")
    summary.load_if_missing(orders)

    def restate(batch_df):
        return [partition[-2:] for partition in summary.restate(orders, batch_df)]

    assert restate(updates.filter("update_id = 2")) == ["10", "11"]
    assert restate(updates) == ["11", "12"]
    assert restate(updates) == []
    assert collect_sorted_rows(summary.changes()) == [
        ("2023-09", "Petisco", 1, 1, 100, 100, 0),
        ("2023-09", "Racao", 1, 1, 100, 100, 0),
        ("2023-10", "Petisco", 2, 0, 200, None, -200),
        ("2023-12", "Higiene", 0, 1, None, None, 0),
        ("2023-12", "Petisco", 0, 1, None, 30, 30),
    ]
