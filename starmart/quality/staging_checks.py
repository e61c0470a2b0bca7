"""Pre-load data quality checks on the staging tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date, parse_time_day
from starmart.functions.figures import METRIC_TYPE, percent
from starmart.functions.labels import first_match
from starmart.functions.numbers import (
    is_missing_money,
    parse_grouped_integer,
    parse_integer,
    parse_money,
)
from starmart.functions.text import as_text, is_blank, is_missing, norm, trim_spaces
from starmart.operators.lookup import Lookup
from starmart.operators.totals import count_where, having, aggregate_totals, summarize
from starmart.quality import profiling
from starmart.session import materialize
from starmart.sources.schemas import ORDERS
from starmart.sources.staging import Staging
from starmart.warehouse.areas import store_links
from starmart.warehouse.star import StagedStar, revenue

MILESTONE_DATES = ("picked_on", "invoiced_on", "dispatched_on", "delivered_on")

# Maximum string length, in characters, that the warehouse model allows per column.
MAX_LENGTHS = {
    "stg_order": {"order_number": 20, "category": 50},
    "stg_store": {
        "store_code": 10,
        "store_name": 80,
        "city": 60,
        "state": 3,
        "subregion": 40,
        "tier": 15,
        "store_format": 20,
    },
    "stg_store_area": {
        "store_code": 10,
        "area_code": 10,
        "area_name": 60,
        "region": 30,
    },
}
_LOADED_UNTRIMMED = {("stg_order", "category"), ("stg_store", "store_code")}


def diagnose_staging(staging: Staging) -> DataFrame:
    """Compute sixteen counts over the three staging tables, ten also as a percentage of orders."""
    orders = staging["stg_order"]
    store_areas = staging["stg_store_area"]
    conditions = {
        **{
            f"blank_{c}": is_blank(c)
            for c in ("store_code", "store_name", *MILESTONE_DATES)
        },
        **{f"missing_{c}": is_missing(c) for c in ("items", "net_amount")},
    }
    row_count = F.count("*")
    spellings = profiling.spellings(orders, ("store_name", "category"))
    timestamp_counts = profiling.value_counts(orders, ["ordered_at"])
    is_parseable = {
        "month_first_orders": parse_time_day("raw_value").isNotNull(),
        "day_first_orders": parse_time_day("raw_value", day_first=True).isNotNull(),
    }
    links_per_store = store_links(store_areas).groupBy("link_code").count()

    def build_row(
        metric: str, quantity: Column, denominator: Column | None = None
    ) -> dict:
        return {
            "metric": metric,
            "quantity": quantity,
            "base": F.lit(denominator).cast("bigint"),
        }

    missing_metrics = (
        build_row(metric, F.count_if(cond), row_count)
        for metric, cond in conditions.items()
    )
    parse_metrics = (
        build_row(metric, count_where(cond, "row_count"), F.sum("row_count"))
        for metric, cond in is_parseable.items()
    )
    summaries = [
        summarize(timestamp_counts, parse_metrics),
        summarize(orders, [build_row("order_rows", row_count), *missing_metrics]),
        summarize(staging["stg_store"], [build_row("store_rows", row_count)]),
        summarize(store_areas, [build_row("store_area_rows", row_count)]),
        summarize(
            links_per_store,
            [build_row("multi_area_stores", F.count_if(F.col("count") > 1))],
        ),
        spellings.selectExpr("column_name || '_spellings'", "folded_distinct", "NULL"),
    ]
    order_pct = percent("quantity", "base").alias("order_pct")
    return reduce(DataFrame.union, summaries).select("metric", "quantity", order_pct)


def constraint_violations(staging: Staging) -> DataFrame:
    """Count rows that would violate the model's length, not-null and primary key constraints."""
    null_checks = {
        "stg_order": {
            "ordered_at": parse_time_day("ordered_at").isNull(),
            "delivered_on": _is_bad_date("delivered_on"),
        },
        "stg_store": {},
        "stg_store_area": {
            name: is_blank(name) for name in ("store_code", "area_code")
        },
    }

    def build_row(table: str, column: str, rule: str, violations: Column) -> dict:
        return {
            "table_name": table,
            "column_name": column,
            "rule": rule,
            "violations": violations,
        }

    summaries = []
    for table, limits in MAX_LENGTHS.items():
        checks = [
            build_row(table, c, "length", F.count_if(_is_too_long(table, c)))
            for c in limits
        ]
        checks += [
            build_row(table, c, "not_null", F.count_if(cond))
            for c, cond in null_checks[table].items()
        ]
        summaries.append(summarize(staging[table], checks))

    key_cols = ("store_code", "area_code")
    key_counts = (
        staging["stg_store_area"]
        .groupBy(*(norm(name).alias(name) for name in key_cols))
        .count()
    )
    duplicate_count = F.zeroifnull(
        F.sum(F.when(F.least(*key_cols) != "", F.col("count") - 1))
    )
    summaries.append(
        summarize(
            key_counts,
            [
                build_row(
                    "stg_store_area", ",".join(key_cols), "unique", duplicate_count
                )
            ],
        )
    )
    return reduce(DataFrame.unionByName, summaries)


def with_faulty_columns(orders: DataFrame) -> DataFrame:
    """Add ``faulty_columns``, listing the columns a strictly typed load would reject, or ''.

    Blank dates for pending milestones and intentionally omitted measures are valid.
    """
    violations = {
        "order_number": _is_too_long("stg_order", "order_number"),
        **{name: parse_time_day(name).isNull() for name in ("ordered_at", "intake_at")},
        **{name: _is_bad_date(name) for name in MILESTONE_DATES},
        "category": _is_too_long("stg_order", "category"),
        "items": parse_integer("items").isNull() & ~is_missing("items"),
        "net_amount": parse_money("net_amount").isNull()
        & ~is_missing_money("net_amount"),
    }
    invalid_cols = F.concat_ws(
        ",", *(F.when(is_invalid, name) for name, is_invalid in violations.items())
    )
    return orders.withColumn("faulty_columns", invalid_cols)


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Find duplicate order numbers and the revenue added by the extra rows.

    Order numbers are counted first, so full rows are shuffled only for the few duplicated orders.
    """
    keyed_orders = orders.select(
        norm("order_number").alias("order_id"), *ORDERS.columns
    )
    duplicate_counts = aggregate_totals(keyed_orders, ["order_id"], []).filter(
        "order_count > 1"
    )
    duplicate_ids = having(duplicate_counts, F.col("order_id") != "").select("order_id")
    variants = (
        Lookup(duplicate_ids, "order_id")
        .join(keyed_orders, "inner")
        .groupBy("order_id", *(as_text(name).alias(name) for name in ORDERS.columns))
        .count()
        .select("order_id", "count", parse_money("net_amount").alias("amount"))
    )
    total_revenue = F.sum(F.col("amount") * F.col("count"))
    return variants.groupBy(F.col("order_id").alias("order_number")).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        total_revenue.cast(METRIC_TYPE).alias("revenue"),
        (total_revenue - F.max("amount")).cast(METRIC_TYPE).alias("surplus_revenue"),
    )


def store_code_conflicts(star: StagedStar) -> DataFrame:
    """Summarize orders whose source store code differs from that of the store matched by name."""
    code_pairs = star.totals(
        ["stated_code", "store_code", "link_code", "is_unknown"], "net_amount"
    )
    mismatches = (
        having(
            code_pairs, F.expr("stated_code != '' AND NOT stated_code <=> link_code")
        )
        .groupBy("stated_code", F.col("store_code").alias("matched_code"))
        .agg(
            F.bool_or("is_unknown").alias("is_unknown"),
            F.sum("order_count").alias("order_count"),
            F.sum("net_amount_sum").alias("net_amount_sum"),
        )
    )
    known_codes = star.stores.selectExpr(
        "link_code AS stated_code", "true AS registered"
    ).distinct()
    findings = [
        (F.isnull("registered"), "code_not_in_register"),
        (F.col("is_unknown"), "recoverable"),
    ]
    finding = first_match(findings, "conflict").alias("finding")
    joined = Lookup(known_codes, "stated_code").join(materialize(mismatches))
    return joined.select(
        "stated_code", "matched_code", finding, "order_count", revenue()
    )


def compare_amount_formats(orders: DataFrame) -> DataFrame:
    """Group orders by the number format under which gross minus discount equals net.

    The dot in ``2.340`` could be a decimal or a thousands separator. The order's other two amounts
    disambiguate it, indicating whether ``Rules.dot_groups`` should be enabled.
    """

    def compute_residual(dot_groups: bool) -> Column:
        gross, discount = (
            parse_money(f"{c}_amount", dot_groups) for c in ("gross", "discount")
        )
        return gross - discount - parse_money("net_amount", dot_groups)

    parsed = orders.select(
        compute_residual(False).alias("as_decimal"),
        compute_residual(True).alias("as_grouped"),
        parse_money("net_amount").alias("net_amount"),
        parse_money("net_amount", dot_groups=True).alias("net_if_grouped"),
    )
    balances_as_decimal = F.col("as_decimal") == 0
    balances_as_grouped = F.col("as_grouped") == 0
    outcomes = [
        (F.isnull("as_decimal"), "incomplete"),
        (balances_as_decimal & balances_as_grouped, "either"),
        (balances_as_decimal, "decimal_dot"),
        (balances_as_grouped, "grouping_dot"),
    ]
    return parsed.groupBy(first_match(outcomes, "neither").alias("balances_with")).agg(
        F.count("*").alias("order_count"),
        F.sum("net_amount").alias("revenue"),
        F.sum("net_if_grouped").alias("revenue_if_grouped"),
    )


def area_attribute_conflicts(store_areas: DataFrame) -> DataFrame:
    """Return the conflicting values of each area attribute in the store-area table.

    The area dimension keeps the maximum value, which is only safe when all rows agree.
    """
    attributes = store_areas.select(
        norm("area_code").alias("area_code"),
        *(trim_spaces(name).alias(name) for name in ("area_name", "region")),
        as_text(parse_grouped_integer("households").cast("string")).alias("households"),
    ).filter("area_code != ''")
    key_cols = ["area_code", "attribute"]
    unpivoted = attributes.unpivot("area_code", None, "attribute", "value")
    value_counts = unpivoted.groupBy(*key_cols, "value").agg(
        F.count("*").alias("row_count")
    )
    conflicts = value_counts.groupBy(*key_cols).count().filter("count > 1")
    return value_counts.join(conflicts, key_cols, "semi")


def shared_store_names(star: StagedStar) -> DataFrame:
    """Find names shared by multiple stores, and the store all their orders are attributed to."""
    shared_names = (
        star.stores.filter("match_key != ''")
        .groupBy("match_key")
        .agg(
            F.count("*").alias("store_count"),
            F.min("store_code").alias("credited_store_code"),
        )
        .filter("store_count > 1")
    )
    sales = star.totals(["is_unknown", "match_key"], "net_amount").filter(
        "NOT is_unknown"
    )
    return shared_names.join(sales, "match_key", "left").select(
        *shared_names.columns,
        F.zeroifnull("order_count").alias("order_count"),
        revenue(),
    )


def _is_too_long(table: str, column: str) -> Column:
    text = column if (table, column) in _LOADED_UNTRIMMED else trim_spaces(column)
    return F.length(text) > MAX_LENGTHS[table][column]


def _is_bad_date(column: str) -> Column:
    return ~is_blank(column) & parse_date(column).isNull()
