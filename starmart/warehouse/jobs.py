"""Entry points for loading and maintaining individual warehouse tables.

Each job reads the input tables in ``data_dir`` and writes under ``output_dir``, which defaults to
a new directory in shared scratch storage. Maintenance jobs update the existing table, running the
initial load first if it is missing. Only ``build_fact`` discards merged updates.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.figures import METRIC_TYPE
from starmart.functions.labels import first_match
from starmart.operators.dimension import exclude_unknown_member
from starmart.operators.ranking import first_per_key
from starmart.operators.totals import allocate, aggregate_totals
from starmart.rules import DEFAULT_RULES, Rules
from starmart.session import materialize, resolve_output_dir
from starmart.sources.extracts import loaded_rows, quarantined
from starmart.sources.schemas import STORE_AREAS
from starmart.sources.staging import Staging
from starmart.sources.tables import publish
from starmart.warehouse import loading, maintenance
from starmart.warehouse.backlog import daily_backlog
from starmart.warehouse.categories import (
    CATEGORY_DIMENSION,
    category_members,
    with_labels,
)
from starmart.warehouse.fact import READABLE_COLUMNS, category_lookup, store_lookup
from starmart.warehouse.monthly_revenue import MonthlyRevenue
from starmart.warehouse.orders import cleanse
from starmart.warehouse.star import StagedStar, revenue
from starmart.warehouse.stores import (
    STORE_DIMENSION,
    earliest_register,
    store_members,
    tier_history,
)
from starmart.warehouse.tables import Warehouse

# This token also occurs in many unrelated words.
OVERMATCHING_TOKEN = "RA"


def build_dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the date dimension, covering every order date and delivery date."""
    staging, warehouse = _open_warehouse(spark, data_dir, output_dir)
    return loading.load_calendar(staging, warehouse)


def build_dim_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed store dimension with match keys, size bands and the unknown member."""
    staging, warehouse = _open_warehouse(spark, data_dir, output_dir)
    return loading.load_stores(staging, warehouse).drop("is_closed")


def build_dim_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the category dimension, mapping source spellings to standard categories and groups."""
    staging, warehouse = _open_warehouse(spark, data_dir, output_dir)
    return loading.load_categories(
        warehouse, category_members(staging["stg_order"], staging.rules)
    )


def build_dim_area(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the area dimension, deduplicating the store-area mapping by service area."""
    staging, warehouse = _open_warehouse(spark, data_dir, output_dir)
    return loading.load_areas(staging, warehouse)


def build_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the weighted many-to-many bridge from store codes to service areas."""
    staging, warehouse = _open_warehouse(spark, data_dir, output_dir)
    return loading.load_bridge(staging, warehouse)


def build_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the order fact table and its dimensions; return the facts with codes and labels."""
    staging, warehouse = _open_warehouse(spark, data_dir, output_dir)
    with warehouse.rebuilding():
        loading.reload_orders(staging, warehouse)
    keys = ("order_key", "order_number", "store_key", "category_key")
    return warehouse.facts(*keys, *READABLE_COLUMNS)


def build_store_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 store dimension with an effective-dated row per franchise tier change."""
    history = tier_history(Staging(spark, data_dir)["store_snapshots"])
    return publish(
        history, f"{resolve_output_dir(spark, output_dir)}/dim_store_history"
    )


def build_daily_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the undelivered order backlog by store, day and stage to help identify bottlenecks."""
    backlog = daily_backlog(StagedStar.at(spark, data_dir))
    return publish(
        backlog, f"{resolve_output_dir(spark, output_dir)}/fact_daily_backlog"
    )


def upsert_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new milestones, corrections and orders from the update feed into the fact table."""
    staging, warehouse = _open_warehouse(spark, data_dir, output_dir)
    loading.load_orders_if_missing(staging, warehouse)
    stores = store_lookup(warehouse.dim_store.read(), staging["store_aliases"])
    maintenance.apply_updates(warehouse, staging["order_updates"], stores)
    return warehouse.facts("order_number", "update_id", *READABLE_COLUMNS)


def rekey_unknown_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rekey unknown-store facts using late-arriving aliases; return before/after store totals."""
    staging, warehouse = _open_warehouse(spark, data_dir, output_dir)
    aliases = staging["store_aliases"]
    loading.load_orders_if_missing(staging.without_rows("store_aliases"), warehouse)
    stores = store_lookup(warehouse.dim_store.read(), aliases)
    rekey = partial(maintenance.rekey_unknown_stores, stores=stores)
    return _stores_before_and_after(warehouse, rekey)


def recover_stores_by_code(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rekey unknown-store facts by their source store code; return before/after store totals."""
    staging, warehouse = _open_warehouse(spark, data_dir, output_dir)
    loading.load_orders_if_missing(staging, warehouse)
    return _stores_before_and_after(warehouse, maintenance.recover_stores_by_code)


def refresh_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge store-area extracts into areas and bridge; return before/after allocated revenue.

    Rejected files and lines go to ``refused_sheet_lines``, and rejected links to ``refused_links``.
    """
    staging, warehouse = _open_warehouse(spark, data_dir, output_dir)
    loading.load_missing_tables(staging, warehouse)
    sales = materialize(warehouse.totals(["link_code"], "net_amount"))

    def summarize_by_area(suffix: str) -> DataFrame:
        links = warehouse.links.groupBy("area_code").agg(
            F.count("*").alias(f"links_{suffix}")
        )
        allocated = allocate(
            sales, warehouse.links, "link_code", ["area_code"], ["net_amount"]
        )
        return (
            exclude_unknown_member(warehouse.dim_area.read())
            .selectExpr("area_code", "households", f"area_key AS key_{suffix}")
            .join(links, "area_code", "left")
            .join(
                allocated.select("area_code", revenue(f"revenue_{suffix}")),
                "area_code",
                "left",
            )
        )

    before = materialize(summarize_by_area("before").drop("households"))
    files = staging["extract_files"].filter(F.col("kind") == STORE_AREAS.kind)
    publish(quarantined(files), f"{warehouse.folder}/refused_sheet_lines")
    rejected_links = maintenance.merge_store_areas(
        warehouse, loaded_rows(files, STORE_AREAS)
    )
    publish(rejected_links, f"{warehouse.folder}/refused_links")
    columns = [
        f"{name}_{suffix}"
        for name in ("links", "revenue", "key")
        for suffix in ("before", "after")
    ]
    comparison = (
        summarize_by_area("after")
        .join(before, "area_code", "left")
        .fillna(0, columns[:2])
    )
    return comparison.select("area_code", "households", *columns)


def extend_dim_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add new spellings from the update feed to ``dim_category``; return before/after keys."""
    staging, warehouse = _open_warehouse(spark, data_dir, output_dir)
    before = _stored_categories(staging, warehouse)
    spellings = category_members(staging["order_updates"])
    after = exclude_unknown_member(maintenance.extend_categories(warehouse, spellings))
    old_keys = before.select("spelling_key", F.col("category_key").alias("key_before"))
    return after.join(old_keys, "spelling_key", "left").select(
        "spelling_key",
        "category",
        "category_group",
        F.isnull("key_before").alias("is_new"),
        "key_before",
        F.col("category_key").alias("key_after"),
    )


def reclassify_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_rules: Rules | None = None,
) -> DataFrame:
    """Reclassify only the dimension; return order counts and revenue by old and new category.

    ``new_rules`` defaults to the rules in ``rules.json``. If that file does not change the category
    rules, the defaults are used with ``OVERMATCHING_TOKEN`` evaluated last. The old category always
    comes from the default rules, so reruns return the same rows.
    """
    staging, warehouse = _open_warehouse(spark, data_dir, output_dir)
    before = with_labels(_stored_categories(staging, warehouse), DEFAULT_RULES)
    facts = _facts_by_category_key(staging, warehouse, before)
    maintenance.reclassify(warehouse, new_rules or _revise_rules(staging.rules))
    after = warehouse.dim_category.read()
    return (
        aggregate_totals(facts, ["category_key"], ["net_amount"])
        .join(
            before.selectExpr("category_key", "category AS old_category"),
            "category_key",
        )
        .join(
            after.selectExpr("category_key", "category AS new_category"), "category_key"
        )
        .groupBy("old_category", "new_category")
        .agg(
            F.count("*").alias("spelling_count"),
            F.sum("order_count").alias("order_count"),
            F.sum("net_amount_sum").cast(METRIC_TYPE).alias("revenue"),
        )
    )


def refresh_dim_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert current store master data into ``dim_store``; return the merge action for each store.

    The initial load uses each store's earliest snapshot.
    """
    staging, warehouse = _open_warehouse(spark, data_dir, output_dir)
    build_members = partial(store_members, rules=staging.rules)
    warehouse.dim_store.create_if_missing(
        lambda: STORE_DIMENSION.build(
            build_members(earliest_register(staging["store_snapshots"]))
        )
    )
    tracked_cols = F.struct("match_key", "tier_label", "floor_m2")
    before = materialize(
        warehouse.stores.select("store_key", tracked_cols.alias("watched_before"))
    )
    maintenance.merge_stores(
        warehouse, materialize(build_members(staging["stg_store"]))
    )

    is_new = F.isnull("watched_before")
    actions = [
        (is_new, "inserted"),
        (F.col("is_closed"), "retained"),
        (tracked_cols == F.col("watched_before"), "unchanged"),
    ]
    stores_with_code = warehouse.stores.filter("link_code != ''")
    stores = first_per_key(stores_with_code, ["link_code"], ["is_closed", "store_code"])
    return stores.join(before, "store_key", "left").select(
        F.col("link_code").alias("store_code"),
        first_match(actions, "updated").alias("action"),
        "match_key",
        F.col("tier_label").alias("tier"),
        "floor_m2",
        "size_band",
        F.when(~is_new, F.col("store_key")).alias("key_before"),
        F.col("store_key").alias("key_after"),
    )


def restate_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the revenue summary by month and category; return before/after totals."""
    staging = Staging(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/monthly_revenue"
    summary = MonthlyRevenue(spark, path, staging.rules)
    summary.load_if_missing(staging["stg_order"])
    summary.restate(staging["stg_order"], staging["order_updates"])
    return summary.changes()


def _open_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Staging, Warehouse]:
    staging = Staging(spark, data_dir)
    return staging, Warehouse.of(staging, output_dir)


def _stores_before_and_after(
    warehouse: Warehouse, apply_change: Callable[[Warehouse], None]
) -> DataFrame:
    group_cols = ["is_unknown", "store_code"]

    def summarize_by_store(suffix: str) -> DataFrame:
        totals = warehouse.totals(group_cols, "net_amount")
        order_count = F.col("order_count").alias(f"orders_{suffix}")
        return totals.select(*group_cols, order_count, revenue(f"revenue_{suffix}"))

    before = materialize(summarize_by_store("before"))
    apply_change(warehouse)
    count_cols = ["orders_before", "orders_after"]
    comparison = before.join(summarize_by_store("after"), group_cols, "full").fillna(
        0, count_cols
    )
    return comparison.select(
        *group_cols, *count_cols, "revenue_before", "revenue_after"
    )


def _revise_rules(rules: Rules) -> Rules:
    is_default = rules.categories == DEFAULT_RULES.categories
    return rules.with_category_last(OVERMATCHING_TOKEN) if is_default else rules


def _stored_categories(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Return a materialized snapshot of the category members, unaffected by later table writes."""
    table = warehouse.dim_category
    table.create_if_missing(
        lambda: CATEGORY_DIMENSION.build(
            category_members(staging["stg_order"], warehouse.rules)
        )
    )
    return materialize(exclude_unknown_member(table.read()))


def _facts_by_category_key(
    staging: Staging, warehouse: Warehouse, categories: DataFrame
) -> DataFrame:
    """Return the fact table if loaded; otherwise write one with only category keys and amounts."""
    if warehouse.is_loaded():
        warehouse.fact.recover()
        return warehouse.fact.read()
    amounts = cleanse(
        staging["stg_order"], ["spelling_key", "net_amount"], staging.rules
    )
    facts = category_lookup(categories).join(amounts)
    return publish(
        facts.drop("spelling_key"), f"{warehouse.folder}/fact_category_amount"
    )
