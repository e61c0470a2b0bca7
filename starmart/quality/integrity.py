"""Referential integrity checks on warehouse tables and reconciliation against staging."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_to_key
from starmart.functions.text import is_blank, norm
from starmart.operators.dimension import exclude_unknown_member
from starmart.operators.lookup import HotKeys, Lookup
from starmart.operators.totals import count_where, literal_rows, struct_array, summarize
from starmart.quality.star_checks import weight_sums
from starmart.rules import UNKNOWN_KEY, UNKNOWN_LABEL, Period
from starmart.session import materialize, run_concurrently
from starmart.sources.staging import Staging
from starmart.sources.tables import Table
from starmart.warehouse.calendar import DATE_KEYS
from starmart.warehouse.loading import OrderProfile
from starmart.warehouse.orders import LAGS
from starmart.warehouse.tables import Warehouse

_PRIMARY_KEYS = {
    "dim_date": "date_key",
    "dim_store": "store_key",
    "dim_category": "category_key",
    "dim_area": "area_key",
}
# The dimension referenced by each surrogate foreign key.
_FOREIGN_KEY_TARGETS = {
    "fact_order": {
        **dict.fromkeys(DATE_KEYS, "dim_date"),
        "store_key": "dim_store",
        "category_key": "dim_category",
    },
    "bridge_store_area": {"area_key": "dim_area"},
}


def foreign_key_counts(df: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, unknown and orphan values for each foreign key in a single scan of ``df``.

    ``targets`` maps a column of ``df`` to a single-column DataFrame of its valid keys. Values are
    aggregated before the join, so a hot key contributes only one row to it.
    """
    value_counts = _count_key_values(df, targets)
    is_numeric = dict(value_counts.dtypes)["value"] != "string"
    is_unknown = F.col("value") == UNKNOWN_KEY if is_numeric else F.lit(False)
    conditions = {
        "row_count": F.lit(True),
        "null_rows": F.isnull("value"),
        "unknown_rows": is_unknown,
        "orphan_rows": F.isnotnull("value") & ~is_unknown & F.isnull("is_member"),
    }

    def build_row(key: str) -> dict[str, Column | str]:
        is_key = F.col("foreign_key") == key
        counts = {
            name: count_where(is_key & cond, "count")
            for name, cond in conditions.items()
        }
        return {"foreign_key": key, **counts}

    return summarize(value_counts, map(build_row, targets))


def foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run :func:`foreign_key_counts` on the fact and bridge, given all six tables by name."""
    bridge = tables["bridge_store_area"].selectExpr(
        "store_code AS bridge_store_code", "area_key AS bridge_area_key"
    )
    store_codes = exclude_unknown_member(tables["dim_store"]).select(norm("store_code"))
    summaries = [
        foreign_key_counts(tables["fact_order"], _fact_targets(tables)),
        foreign_key_counts(bridge, {"bridge_store_code": store_codes}),
        foreign_key_counts(
            bridge, {"bridge_area_key": tables["dim_area"].select("area_key")}
        ),
    ]
    return reduce(DataFrame.unionByName, summaries)


def expected_row_counts(
    staging: Staging, profile: OrderProfile, calendar: Period
) -> dict[str, int]:
    """Compute each table's expected row count from staging, including unknown members."""
    area = norm("area_code")
    store = norm("store_code")
    store_areas = staging["stg_store_area"].filter(area != "")
    distinct_counts = store_areas.agg(
        F.count_distinct(area), F.count_distinct(area, F.nullif(store, F.lit("")))
    )
    (area_count, link_count), store_count, category_count = run_concurrently(
        staging.spark,
        distinct_counts.first,
        staging["stg_store"].count,
        profile.categories().count,
    )
    return {
        "dim_date": (calendar.last - calendar.first).days + 2,
        "dim_store": store_count + 1,
        "dim_category": category_count + 1,
        "dim_area": area_count + 1,
        "bridge_store_area": link_count,
        "fact_order": profile.order_count,
    }


def compare_row_counts(warehouse: Warehouse, expected: Mapping[str, int]) -> DataFrame:
    """Compare each stored table's row count with ``expected``. A missing table has a null count."""

    def check_table(table: Table) -> dict:
        row_count = table.read().count() if table.exists() else None
        counts = {"row_count": row_count, "expected_rows": expected[table.name]}
        count_cols = {
            name: F.lit(value).cast("bigint") for name, value in counts.items()
        }
        return {
            "table_name": table.name,
            **count_cols,
            "passed": row_count == expected[table.name],
        }

    results = run_concurrently(
        warehouse.spark, *(partial(check_table, table) for table in warehouse.tables)
    )
    return literal_rows(warehouse.spark, results)


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Count the rows, unknown members and referenced members of each stored table.

    Each row emits one entry for its own table and key, plus one for each member that its foreign
    keys reference, so a single aggregation covers all tables without a join.
    """

    def build_entry(table: str, key: str | None, is_reference: bool | None) -> dict:
        value = F.col(key) if key else F.lit(None)
        return {
            "table_name": table,
            "key": value.cast("bigint"),
            "is_use": is_reference,
        }

    tables = warehouse.read_all()
    entries = literal_rows(
        warehouse.spark, (build_entry(name, None, None) for name in tables)
    )
    for name, df in tables.items():
        fk_entries = (
            build_entry(dimension, key, True)
            for key, dimension in _FOREIGN_KEY_TARGETS.get(name, {}).items()
        )
        row_entry = build_entry(name, _PRIMARY_KEYS.get(name), False)
        entries = entries.union(
            df.select(F.inline(struct_array([row_entry, *fk_entries])))
        )
    key_usage = entries.groupBy("table_name", "key").agg(
        F.count_if(~F.col("is_use")).alias("rows"), F.bool_or("is_use").alias("is_used")
    )
    used_members = count_where(F.col("is_used"), "rows")
    return key_usage.groupBy("table_name").agg(
        F.sum("rows").alias("row_count"),
        count_where(F.col("key") == UNKNOWN_KEY, "rows").alias("unknown_rows"),
        F.when(F.col("table_name").isin(*_PRIMARY_KEYS), used_members).alias(
            "used_members"
        ),
    )


def evaluate_acceptance_checks(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Count ``violations`` for each of the seven acceptance checks, without failing fast."""
    tables = warehouse.read_all()
    period = staging.rules.order_period
    staged_count, fk_violations = run_concurrently(
        staging.spark,
        staging["stg_order"].count,
        lambda: _count_foreign_key_violations(
            tables["fact_order"], _fact_targets(tables)
        ),
    )
    in_period = F.col("order_date_key").between(
        date_to_key(period.first), date_to_key(period.last)
    )
    is_unmatched = (F.col("store_key") == UNKNOWN_KEY) & ~is_blank("unmatched_name")

    def summarize_checks(df: DataFrame, **counts: Column) -> DataFrame:
        return summarize(
            df, ({"check_name": k, "violations": v} for k, v in counts.items())
        )

    summaries = [
        summarize_checks(
            tables["fact_order"],
            fact_row_count=F.abs(F.count("*") - staged_count),
            foreign_keys=F.lit(fk_violations).cast("bigint"),
            store_names_matched=F.count_if(is_unmatched),
            order_period=F.count("*") - F.count_if(in_period),
            no_negative_lag=F.count_if(F.least(*LAGS) < 0),
        ),
        summarize_checks(
            exclude_unknown_member(tables["dim_category"]),
            categories_classified=F.count_if(F.col("category") == UNKNOWN_LABEL),
        ),
        summarize_checks(
            weight_sums(warehouse.links),
            weights_sum_to_one=F.count_if(F.col("status") != "ok"),
        ),
    ]
    return reduce(DataFrame.union, summaries).withColumn(
        "passed", F.col("violations") == 0
    )


def _fact_targets(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        key: tables[dimension].select(_PRIMARY_KEYS[dimension])
        for key, dimension in _FOREIGN_KEY_TARGETS["fact_order"].items()
    }


def _count_foreign_key_violations(
    df: DataFrame, targets: Mapping[str, DataFrame]
) -> int:
    """Count rows with a foreign key that is null or missing from its dimension.

    Distinct keys are checked first. ``df`` is rescanned only if an invalid key is found.
    """
    invalid_keys = materialize(
        _count_key_values(df, targets).filter(F.isnull("is_member"))
    )
    if invalid_keys.isEmpty():
        return 0
    flagged = keys = df.select(*targets)
    for key in targets:
        invalid_values = invalid_keys.filter(F.col("foreign_key") == key)
        orphans = invalid_values.selectExpr(f"value AS {key}", f"true AS lacks_{key}")
        flagged = Lookup(orphans, key, stored=True).join(
            flagged, hot=HotKeys(keys, key)
        )
    return flagged.filter(
        " OR ".join(f"lacks_{key} OR {key} IS NULL" for key in targets)
    ).count()


def _count_key_values(df: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per ``foreign_key`` and ``value``; ``is_member`` is true if matched, else null."""
    join_keys = ["foreign_key", "value"]
    value_counts = df.unpivot([], list(targets), *join_keys).groupBy(*join_keys).count()
    members = (
        keys.select(F.lit(name), "*").toDF(*join_keys) for name, keys in targets.items()
    )
    valid_keys = (
        reduce(DataFrame.union, members).distinct().withColumn("is_member", F.lit(True))
    )
    return value_counts.join(valid_keys, join_keys, "left")
