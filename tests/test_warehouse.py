"""Warehouse build, validation and publishing tests on a dataset small enough to verify by hand."""

from __future__ import annotations

import json
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import functions as F

from starmart import crosscheck
from starmart.plans import steps
from starmart.plans.jobs import ask_warehouse
from starmart.quality import integrity
from starmart.quality.star_checks import allocation_balance
from starmart.reports.areas import allocated_revenue_by_area
from starmart.reports.delivery import lead_time_overall, open_order_aging
from starmart.reports.revenue import revenue_by_category, sales_cube
from starmart.rules import Rules
from starmart.sources.schemas import TEXT_TABLES
from starmart.sources.staging import Staging
from starmart.sources.tables import Table
from starmart.warehouse.loading import OrderProfile
from starmart.warehouse.star import StagedStar
from starmart.warehouse.tables import Warehouse, WarehouseError
from tests.support import (
    Crosscheck,
    make_store_area,
    make_order,
    collect_sorted_rows,
    store,
    write_tables,
)


@pytest.fixture(scope="module")
def staging(spark, tmp_path_factory):
    tables = {
        "stg_store": [store("A", "Alpha"), store("B", "Beta")],
        "stg_store_area": [
            make_store_area("A", "North", "1.00"),
            make_store_area("B", "North", "0.70"),
            make_store_area("B", "South", "0.30", households="50"),
        ],
        "stg_order": [
            make_order("1", delivered_on="2023-10-07"),
            make_order(
                "2",
                store_name="Beta",
                net_amount="R$ 200,00",
                delivered_on="2023-10-10",
            ),
            make_order("3", store_name="Beta", net_amount="-", delivered_on=""),
            make_order("4", store_name="", delivered_on=""),
        ],
    }
    return Staging(spark, write_tables(tmp_path_factory.mktemp("network"), **tables))


@pytest.fixture(scope="module")
def warehouse(staging, tmp_path_factory):
    warehouse = Warehouse(staging.spark, str(tmp_path_factory.mktemp("warehouse")))
    steps.build(staging, warehouse)
    return warehouse


@pytest.fixture(params=["staged", "written"])
def star(request, staging):
    if request.param == "written":
        return request.getfixturevalue("warehouse")
    return StagedStar(staging)


def test_open_orders_are_counted_but_excluded_from_average_lead_time(star):
    assert collect_sorted_rows(
        lead_time_overall(star), "order_count", "avg_days_total"
    ) == [(4, 6.5)]


def test_revenue_is_allocated_by_weight_and_reconciles(star):
    columns = ("area_code", "allocated_revenue", "revenue_pct", "revenue_per_household")
    assert collect_sorted_rows(allocated_revenue_by_area(star), *columns) == [
        ("NORTH", 240, 60, Decimal("2.40")),
        ("SOUTH", 60, 15, Decimal("1.20")),
    ]
    assert collect_sorted_rows(allocation_balance(star)) == [
        (400, 300, 100, 0, 0, True)
    ]


def test_sales_cube_groups_by_arbitrary_attributes(star):
    assert collect_sorted_rows(
        sales_cube(star, ["order_month", "tier_label", "category"])
    ) == [
        ("2023-10", "JADE", "Petisco", 3, 6, 300),
        ("2023-10", "NAO INFORMADO", "Petisco", 1, 2, 100),
    ]


def test_tables_can_be_queried_in_sql(spark, warehouse):
    warehouse.register_views()
    revenue_df = spark.sql("""
        SELECT store_code, sum(net_amount) FROM fact_order JOIN dim_store USING (store_key)
        GROUP BY store_code""")
    assert collect_sorted_rows(revenue_df) == [("A", 100), ("B", 200), ("N/I", 100)]


def test_csv_and_parquet_inputs_build_same_warehouse(
    spark, staging, warehouse, tmp_path
):
    for name, layout in TEXT_TABLES.items():
        lines = (
            ";".join(value or "" for value in row)
            for row in collect_sorted_rows(staging[name])
        )
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([layout.header, *lines]), "utf-8-sig"
        )
    csv_warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    steps.build(Staging(spark, str(tmp_path)), csv_warehouse)
    for name, expected_df in warehouse.read_all().items():
        actual_df = csv_warehouse.read_all()[name]
        assert collect_sorted_rows(actual_df.drop("order_key")) == collect_sorted_rows(
            expected_df.drop("order_key")
        )


def test_rules_file_overrides_categories_amount_parsing_and_cutoff_date(
    spark, tmp_path
):
    rules = {
        "categories": [["PET", "Treats", "Food"]],
        "dot_groups": True,
        "cut_off": "2023-10-12",
    }
    (tmp_path / "rules.json").write_text(json.dumps(rules, indent=2))
    data_dir = write_tables(
        tmp_path, stg_order=[make_order(net_amount="1.200", delivered_on="")]
    )
    star = StagedStar.at(spark, data_dir)
    report_df = revenue_by_category(star)
    assert collect_sorted_rows(report_df, "category", "category_group", "revenue") == [
        ("Treats", "Food", 1200)
    ]
    assert collect_sorted_rows(open_order_aging(star), "max_age_days") == [(10,)]


def test_unknown_rule_key_is_rejected():
    with pytest.raises(TypeError, match="cutoff"):
        Rules.from_json('{"cutoff": "2023-10-12"}')


def test_valid_warehouse_passes_all_checks(staging, warehouse):
    assert (
        collect_sorted_rows(
            steps.run_acceptance_checks(staging, warehouse), "violations", "passed"
        )
        == [(0, True)] * 7
    )


def test_checks_detect_invalid_fact_rows(staging, warehouse):
    def make_invalid_fact(order_number, **overrides):
        order_df = warehouse.fact.read().filter(F.col("order_number") == order_number)
        return order_df.withColumns(
            {name: F.lit(value) for name, value in overrides.items()}
        )

    fact_df = (
        make_invalid_fact("1", store_key=99, category_key=None)
        .union(make_invalid_fact("2", order_date_key=19990101, days_to_pick=-1))
        .union(make_invalid_fact("4", unmatched_name="Gamma"))
    )
    with mock.patch.object(warehouse.fact, "read", return_value=fact_df):
        failed_checks_df = integrity.evaluate_acceptance_checks(
            staging, warehouse
        ).filter("NOT passed")
        fk_violations_df = integrity.foreign_keys(warehouse.read_all()).filter(
            "null_rows + orphan_rows > 0"
        )
        profile = OrderProfile(staging)
        expected = integrity.expected_row_counts(
            staging, profile, staging.rules.base_calendar
        )
        row_counts_df = integrity.compare_row_counts(warehouse, expected)
    with pytest.raises(WarehouseError, match="fact_order"):
        steps.require_passed(row_counts_df)
    assert dict(collect_sorted_rows(failed_checks_df, "check_name", "violations")) == {
        "fact_row_count": 1,
        "foreign_keys": 2,
        "store_names_matched": 1,
        "order_period": 1,
        "no_negative_lag": 1,
    }
    assert collect_sorted_rows(
        fk_violations_df, "foreign_key", "null_rows", "orphan_rows"
    ) == [
        ("category_key", 1, 0),
        ("order_date_key", 0, 1),
        ("store_key", 0, 1),
    ]


def test_interrupted_rebuild_blocks_publishing_until_rerun(
    staging, awkward_data, tmp_path
):
    warehouse = Warehouse(staging.spark, str(tmp_path))
    steps.build(staging, warehouse)
    original_replace = Table.replace

    def fail_on_fact_replace(table, *args):
        if table.name == "fact_order":
            raise InterruptedError
        return original_replace(table, *args)

    new_staging = Staging(staging.spark, awkward_data)
    with mock.patch.object(Table, "replace", fail_on_fact_replace), pytest.raises(
        InterruptedError
    ):
        steps.build(new_staging, warehouse)
    with pytest.raises(WarehouseError, match="no complete warehouse"):
        steps.publish_standard_reports(warehouse)

    steps.build(new_staging, warehouse)
    published_reports = steps.publish_standard_reports(warehouse)
    duckdb = Crosscheck(awkward_data)
    expected_headlines = []
    for report in steps.STANDARD_REPORTS:
        rows = published_reports[report.name].toArrow()
        duckdb.assert_agrees(report.name, rows)
        top_row = min(rows.to_pylist(), key=lambda row: row.get("rank_no", 1))
        expected_headlines.append((report.name, len(rows), top_row[report.headline]))
    assert collect_sorted_rows(steps.summarize_reports(published_reports)) == sorted(
        expected_headlines
    )
    keys = [key for (key,) in collect_sorted_rows(warehouse.fact.read(), "order_key")]
    assert keys == sorted(set(keys)) and keys[0] > 0


def test_reports_are_computed_from_merged_facts(cluster_like, awkward_data):
    duckdb, expected = Crosscheck(awkward_data), []
    shared_sql = crosscheck.load_shared_sql()
    area_gap_sql = shared_sql[shared_sql.index("area_gap AS") :].split(";")[0]
    duckdb.connection.execute("CREATE OR REPLACE TABLE fact AS FROM merged_fact")
    duckdb.connection.execute(f"CREATE OR REPLACE TABLE {area_gap_sql}")
    for name, report in steps.REPORTS_BY_NAME.items():
        rank = 1 if name == "lead_time_overall" else "rank_no"
        columns = f"'{name}', {rank}, {report.headline}, {report.figure}"
        expected += duckdb.rows(
            f"SELECT {columns} FROM (\n{crosscheck.load_job_queries()[name]})"
        )
    assert collect_sorted_rows(ask_warehouse(cluster_like, awkward_data)) == sorted(
        expected
    )
