"""Read-only, row-level drift detection between a stored warehouse and its current sources."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import norm
from starmart.operators.dimension import Dimension, add_member
from starmart.operators.lookup import Lookup
from starmart.operators.totals import literal_rows
from starmart.session import materialize, run_concurrently
from starmart.sources.staging import Staging
from starmart.warehouse.areas import AREA_DIMENSION
from starmart.warehouse.calendar import build_calendar, covering_period
from starmart.warehouse.categories import CATEGORY_DIMENSION, category_members
from starmart.warehouse.fact import READABLE_COLUMNS
from starmart.warehouse.orders import get_latest_versions
from starmart.warehouse.star import StagedStar
from starmart.warehouse.stores import STORE_DIMENSION, store_members
from starmart.warehouse.tables import Warehouse

_COUNTS = ("stored_rows", "expected_rows", "missing_rows", "surplus_rows")

_log = logging.getLogger(__name__)


def detect_drift(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Count the missing and surplus rows in each table.

    The expected state is a load of staging in which the latest version of each order in the update
    feed replaces its staged rows. Surrogate keys are not compared. A missing or unreadable table
    is treated as empty and fails; the remaining tables are still checked.
    """
    orders = _current_orders(staging)
    rules = staging.rules
    star = StagedStar(staging)
    fact_columns = ("order_number", *READABLE_COLUMNS)
    categories = category_members(orders, warehouse.applied_rules()).drop(
        "raw_category"
    )
    builders = {
        "dim_date": lambda: build_calendar(
            staging.spark, covering_period(orders, rules.base_calendar)
        ),
        "dim_store": lambda: _expected_dimension_rows(
            STORE_DIMENSION, store_members(staging["stg_store"], rules)
        ),
        "dim_category": lambda: _expected_dimension_rows(
            CATEGORY_DIMENSION, categories
        ),
        "dim_area": lambda: _expected_dimension_rows(AREA_DIMENSION, star.areas),
        "bridge_store_area": lambda: star.links.withColumnRenamed(
            "link_code", "store_code"
        ),
        "fact_order": lambda: star.facts_of(orders, *fact_columns),
    }
    readers = {table.name: table.read for table in warehouse.tables}
    readers["fact_order"] = partial(warehouse.facts, *fact_columns)
    checks = (
        partial(_compare_table, name, readers[name], builders[name])
        for name in builders
    )
    results = literal_rows(staging.spark, run_concurrently(staging.spark, *checks))
    return results.withColumns({name: F.col(name).cast("bigint") for name in _COUNTS})


def count_row_differences(stored: DataFrame, expected: DataFrame) -> dict[str, int]:
    """Count stored, expected, missing and surplus rows using a null-safe multiset comparison."""
    sides = (stored.select(*expected.columns), expected)
    tagged = [df.withColumn("_side", F.lit(side)) for side, df in enumerate(sides)]
    grouped = tagged[0].union(tagged[1]).groupBy(*expected.columns)
    n_stored = F.count_if(F.col("_side") == 0)
    n_expected = F.count_if(F.col("_side") == 1)
    metrics = (
        n_stored,
        n_expected,
        F.greatest(n_expected - n_stored, F.lit(0)),
        F.greatest(n_stored - n_expected, F.lit(0)),
    )
    per_row = grouped.agg(
        *(metric.alias(name) for name, metric in zip(_COUNTS, metrics, strict=True))
    )
    totals = per_row.agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNTS))
    return totals.first().asDict()


def _compare_table(
    name: str, read: Callable[[], DataFrame], imply: Callable[[], DataFrame]
) -> dict:
    expected = imply()
    try:
        counts, is_readable = count_row_differences(read(), expected), True
    except (PySparkException, Py4JJavaError) as error:
        # If the error came from the sources, this second attempt also raises and fails the job.
        counts, is_readable = count_row_differences(expected.limit(0), expected), False
        _log.warning("The stored %s cannot be read: %.300s", name, error)
    passed = is_readable and counts["missing_rows"] == counts["surplus_rows"] == 0
    return {"table_name": name, **counts, "passed": passed}


def _current_orders(staging: Staging) -> DataFrame:
    staged = staging["stg_order"]
    order_id = norm("order_number").alias("order_id")
    latest = materialize(
        get_latest_versions(staging["order_updates"]).select(*staged.columns)
    )
    updated_ids = Lookup(latest.select(order_id), "order_id", stored=True)
    return (
        updated_ids.join(staged.select("*", order_id), "anti")
        .drop("order_id")
        .unionByName(latest)
    )


def _expected_dimension_rows(dimension: Dimension, members: DataFrame) -> DataFrame:
    known_members = members.withColumn("is_unknown", F.lit(False))
    return add_member(known_members, {"is_unknown": True, **dimension.unknown_member})
