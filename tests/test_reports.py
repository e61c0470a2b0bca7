"""Tests for report metrics and column types, using hand-calculated results for five orders."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starmart.catalog import JOBS
from tests.support import make_store_area, make_order, store, write_tables

DECIMAL_TYPE = "decimal(25,2)"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    late_dispatch_fields = {"store_name": "Beta", "dispatched_on": "2023-10-11"}
    return write_tables(
        tmp_path_factory.mktemp("five_orders"),
        stg_store=[
            store("A", "Alpha", floor_m2="500", city_population="20.000"),
            store("B", "Beta", floor_m2="100", city_population="1.000", tier="Rubi"),
        ],
        stg_store_area=[
            make_store_area("A", "North", "1"),
            make_store_area("B", "North", "0.5"),
            make_store_area("B", "South", "0.5", households="300"),
        ],
        stg_order=[
            make_order("1"),
            make_order("2", net_amount="300", discounted="S", category="Ração"),
            make_order(
                "3",
                net_amount="400",
                channel="Site",
                delivered_on="2023-10-12",
                **late_dispatch_fields,
            ),
            make_order(
                "4",
                net_amount="-",
                items="",
                delivered_on="",
                discounted="",
                **late_dispatch_fields,
            ),
            make_order(
                "5", net_amount="200", store_name="?", channel="Site", discounted="S"
            ),
        ],
    )


@pytest.mark.parametrize(
    ("job", "where", "columns", "rows"),
    [
        (
            "lead_time_by_size",
            "true",
            f"rank_no bigint; size_band string; order_count bigint; avg_days_total {DECIMAL_TYPE}",
            [(1, "Pequena", 2, 10), (2, "Grande", 2, 6), (3, "Nao Informado", 1, 6)],
        ),
        (
            "revenue_by_category",
            "true",
            f"category string; order_count bigint; revenue {DECIMAL_TYPE}; revenue_pct {DECIMAL_TYPE}",
            [("Petisco", 4, 700, 70), ("Racao", 1, 300, 30)],
        ),
        (
            "revenue_by_size_category",
            "size_band = 'Grande'",
            f"rank_no bigint; category string; revenue {DECIMAL_TYPE}",
            [(1, "Racao", 300), (2, "Petisco", 100)],
        ),
        (
            "discount_by_channel",
            "true",
            f"channel string; order_count bigint; revenue_pct {DECIMAL_TYPE}; ticket_difference {DECIMAL_TYPE}",
            [("App", 3, 40, 200), ("Site", 2, 60, -200)],
        ),
        (
            "allocated_revenue_by_area",
            "true",
            f"area_code string; households int; allocated_revenue {DECIMAL_TYPE}; revenue_pct {DECIMAL_TYPE}",
            [("NORTH", 100, 600, 60), ("SOUTH", 300, 200, 20)],
        ),
        (
            "store_penetration",
            "true",
            f"rank_no bigint; store_code string; items_per_thousand {DECIMAL_TYPE}",
            [(1, "A", Decimal("0.2")), (2, "B", 2)],
        ),
        (
            "revenue_by_tier",
            "true",
            f"tier string; store_count bigint; order_count bigint; revenue_pct {DECIMAL_TYPE}",
            [("JADE", 1, 2, 40), ("NAO INFORMADO", 1, 1, 20), ("RUBI", 1, 2, 40)],
        ),
        (
            "completeness_report",
            "true",
            f"rank_no bigint; order_count bigint; order_pct {DECIMAL_TYPE}",
            [(1, 1, 20), (2, 1, 20), (3, 1, 20), (4, 1, 20), (5, 0, 0), (6, 1, 20)],
        ),
        (
            "bottleneck_stage",
            "size_band IN ('Grande', 'Pequena')",
            f"size_band string; stage string; stage_pct {DECIMAL_TYPE}",
            [("Grande", "days_to_dispatch", 50), ("Pequena", "days_to_dispatch", 70)],
        ),
        (
            "revenue_rollup",
            "revenue = 1000",
            f"order_count bigint; revenue_pct {DECIMAL_TYPE}",
            [(5, 100)] * 4,
        ),
        (
            "order_vs_revenue_share",
            "segment_kind = 'channel'",
            f"segment string; order_pct {DECIMAL_TYPE}; revenue_pct {DECIMAL_TYPE}",
            [("App", 60, 40), ("Site", 40, 60)],
        ),
        (
            "discount_ratio",
            "true",
            f"channel string; ticket_ratio {DECIMAL_TYPE}",
            [("App", 3), ("Site", Decimal("0.5"))],
        ),
        (
            "area_opportunity",
            "true",
            f"area_code string; network_per_household {DECIMAL_TYPE}; gap_points decimal(32,6)",
            [("NORTH", Decimal("2.5"), -35), ("SOUTH", Decimal("2.5"), 55)],
        ),
        (
            "area_coverage",
            "true",
            "area_code string; store_count bigint; max_weight decimal(6,4); has_dedicated boolean",
            [("NORTH", 2, 1, True), ("SOUTH", 1, Decimal("0.5"), False)],
        ),
    ],
)
def test_report_values_and_schema(spark, data_dir, job, where, columns, rows):
    expected_dtypes = [tuple(column.split()) for column in columns.split("; ")]
    report = JOBS[job](spark, data_dir).filter(where).select(*dict(expected_dtypes))
    assert report.dtypes == expected_dtypes
    assert sorted(map(tuple, report.collect())) == rows
