"""Tests for physical plan properties that determine how jobs scale on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from starmart.catalog import JOBS
from starmart.operators.totals import having
from starmart.sources.staging import Staging
from starmart.warehouse.orders import get_latest_versions
from starmart.warehouse.star import StagedStar


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("revenue_by_category", "category items net_amount"),
        ("revenue_rollup", "category channel items net_amount"),
        ("discount_by_channel", "discounted channel net_amount"),
        ("rank_within_segment", "store_name category net_amount"),
        ("reconcile_allocation", "store_name net_amount"),
        ("label_crosswalk", "category discounted channel"),
        ("join_bridge", "order_number ordered_at store_name net_amount"),
    ],
)
def test_orders_are_scanned_once_with_column_pruning(
    spark, small_data, plan_of, job, columns
):
    plan = plan_of(JOBS[job](spark, small_data))
    read_schemas = re.findall(
        r"stg_order\.parquet\].*?ReadSchema: struct<(.*?)>", plan, re.S
    )
    assert read_schemas == [",".join(f"{name}:string" for name in columns.split())]
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_small_store_table_is_broadcast_without_shuffling_orders(
    spark, small_data, plan_of
):
    plan = plan_of(StagedStar.at(spark, small_data).facts("store_code", "items"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_store_table_uses_salted_join(cluster_like, small_data, plan_of):
    plan = plan_of(StagedStar.at(cluster_like, small_data).facts("store_code", "items"))
    assert "Broadcast" not in plan and re.search(
        r"hashpartitioning\(cleaned_name\S+ _salt", plan
    )


def test_having_filter_is_not_pushed_below_aggregation(spark, small_data, plan_of):
    totals = StagedStar.at(spark, small_data).totals(["cleaned_name"])
    plan = plan_of(having(totals, F.col("cleaned_name") != ""))
    assert re.findall(r"Filter \(\d+\)\s+\+- (\w+)", plan) == ["HashAggregate"]


def test_get_latest_versions_applies_window_group_limit_before_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(get_latest_versions(Staging(spark, small_data)["order_updates"]))
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)
