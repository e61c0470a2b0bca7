"""Idempotent maintenance operations on loaded tables that preserve existing keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import clean_name, is_blank, norm
from starmart.operators.dimension import Dimension, exclude_unknown_member
from starmart.operators.lookup import Lookup
from starmart.operators.ranking import first_per_key
from starmart.rules import UNKNOWN_KEY, Period, Rules
from starmart.session import materialize, run_concurrently
from starmart.sources.schemas import INPUT_SCHEMAS
from starmart.sources.tables import Table, distinct_partitions
from starmart.warehouse.areas import (
    AREA_DIMENSION,
    area_members,
    build_bridge,
    store_links,
)
from starmart.warehouse.calendar import build_calendar, covering_period
from starmart.warehouse.categories import (
    CATEGORY_DIMENSION,
    category_members,
    with_labels,
)
from starmart.warehouse.fact import category_lookup, feed_order_key, build_facts
from starmart.warehouse.orders import VERSION, get_latest_versions
from starmart.warehouse.stores import STORE_DIMENSION
from starmart.warehouse.tables import Warehouse

NO_ORDER_NUMBER = "no_order_number"
UNREADABLE_WEIGHT = "unreadable_weight"
WRONG_WEIGHT_SUM = "wrong_weight_sum"


def add_members(table: Table, dimension: Dimension, members: DataFrame) -> DataFrame:
    """Append new members to a dimension table, creating it if needed, and return its rows."""
    table.recover()
    if not table.exists():
        return table.replace(dimension.build(members))
    table.append(dimension.additions(table.read(), members))
    return table.read()


def extend_categories(warehouse: Warehouse, spellings: DataFrame) -> DataFrame:
    """Add new spellings to ``dim_category``, classified by the most recently applied rules."""
    members = with_labels(spellings, warehouse.applied_rules())
    return add_members(warehouse.dim_category, CATEGORY_DIMENSION, members)


def extend_calendar(warehouse: Warehouse, orders: DataFrame) -> None:
    """Append missing dates so that ``dim_date`` covers raw ``orders`` without gaps."""
    warehouse.dim_date.recover()
    existing = warehouse.dim_date.read()
    min_date, max_date = existing.agg(F.min("date"), F.max("date")).first()
    base_period = (
        Period(min_date, max_date) if min_date else warehouse.rules.base_calendar
    )
    if (period := covering_period(orders, base_period)) != base_period:
        dates = build_calendar(warehouse.spark, period)
        warehouse.dim_date.append(dates.join(existing, "date_key", "anti"))


def extend_dimensions(warehouse: Warehouse, orders: DataFrame) -> Lookup:
    """Add missing dates and category spellings for raw ``orders``; return the category lookup."""
    categories, _ = run_concurrently(
        warehouse.spark,
        lambda: category_lookup(extend_categories(warehouse, category_members(orders))),
        lambda: extend_calendar(warehouse, orders),
    )
    return categories


def reclassify(warehouse: Warehouse, rules: Rules) -> None:
    """Relabel ``dim_category`` and record ``rules`` for future spellings. Facts are unchanged."""
    table = warehouse.dim_category
    table.recover()
    existing = table.read()
    warehouse.record_category_rules(rules)
    table.replace(
        with_labels(exclude_unknown_member(existing), rules).unionByName(
            existing.filter("is_unknown")
        )
    )


def merge_stores(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Upsert typed store records. Absent stores are marked closed and kept for historical facts.

    Stores are matched on normalized code. If incoming rows share one, the row with the smallest raw
    code is canonical: it overwrites the existing store with that exact code, falling back to the
    match with the smallest code. The other rows only update stores whose code matches exactly.
    """
    table = warehouse.dim_store
    table.recover()
    existing = table.read()
    link_code = norm("store_code").alias("link_code")
    canonical = incoming.groupBy(link_code).agg(
        F.min("store_code").alias("listed_code")
    )
    canonical = canonical.filter("link_code != ''")
    candidates = warehouse.stores.join(canonical, "link_code")
    priority = [F.col("store_code") != F.col("listed_code"), "store_code"]
    matches = first_per_key(candidates, ["link_code"], priority).select(
        "store_key", "listed_code"
    )
    target = materialize(
        existing.join(matches, "store_key", "left")
        .withColumn("store_code", F.coalesce("listed_code", "store_code"))
        .withColumn("is_closed", ~F.col("is_unknown"))
        .drop("listed_code")
    )
    codes = (
        exclude_unknown_member(target)
        .select("store_code")
        .union(canonical.select("listed_code"))
    )
    table.replace(
        STORE_DIMENSION.merge(target, incoming.join(codes, "store_code", "semi"))
    )


def merge_store_areas(warehouse: Warehouse, mapping: DataFrame) -> DataFrame:
    """Merge a revised store-area mapping into ``dim_area`` and the bridge; return rejected links.

    All areas are upserted. A store's links are replaced as a set, and only if the new weights are
    all non-null and sum to exactly 1.
    """
    warehouse.recover()
    links = materialize(store_links(mapping))
    reason = F.when(F.count("weight") < F.count("*"), UNREADABLE_WEIGHT)
    reason = reason.when(F.sum("weight") != 1, WRONG_WEIGHT_SUM).alias("reason")
    validated = materialize(
        Lookup(links.groupBy("link_code").agg(reason), "link_code").join(links)
    )
    accepted = validated.filter("reason IS NULL")
    areas = AREA_DIMENSION.merge(
        warehouse.dim_area.read(), materialize(area_members(mapping))
    )
    updated_stores = Lookup(
        accepted.selectExpr("link_code AS store_code").distinct(), "store_code"
    )
    unchanged_links = updated_stores.join(warehouse.bridge.read(), "anti")
    new_links = build_bridge(accepted, warehouse.dim_area.replace(areas))
    warehouse.bridge.replace(unchanged_links.unionByName(new_links))
    return validated.filter("reason IS NOT NULL")


def update_quarantine_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table that holds rejected updates and their rejection reasons."""
    schema = f"{INPUT_SCHEMAS['order_updates']}, reason string"
    return Table(warehouse.spark, f"{warehouse.folder}/refused_updates", schema)


def apply_updates(warehouse: Warehouse, updates: DataFrame, stores: Lookup) -> None:
    """Upsert raw updates into the fact table after adding any missing dimension members.

    Only changed orders are written. The result is the same regardless of how the updates are
    ordered, replayed or batched.
    """
    warehouse.fact.recover()
    pending_updates, categories, _ = run_concurrently(
        warehouse.spark,
        lambda: _versions_to_apply(updates, warehouse),
        lambda: extend_dimensions(warehouse, updates),
        lambda: _quarantine_unnumbered(update_quarantine_table(warehouse), updates),
    )
    warehouse.fact.merge(
        build_facts(pending_updates, stores, categories, warehouse.rules)
    )


def rekey_unknown_stores(warehouse: Warehouse, stores: Lookup) -> None:
    """Retry the store lookup for unknown-store facts, using the name recorded at load time."""
    _rekey_unknown_stores(
        warehouse, stores, clean_name("unmatched_name", warehouse.rules.name_noise)
    )


def recover_stores_by_code(warehouse: Warehouse) -> None:
    """Rekey unknown-store facts to the first open store that matches their source store code."""
    by_code = warehouse.stores.filter("link_code != '' AND NOT is_closed").groupBy(
        "link_code"
    )
    store_keys = by_code.agg(F.min_by("store_key", "store_code").alias("store_key"))
    _rekey_unknown_stores(
        warehouse, Lookup(store_keys, "link_code"), F.col("unmatched_code")
    )


def _rekey_unknown_stores(
    warehouse: Warehouse, stores: Lookup, join_key: Column
) -> None:
    """Rewrite the partitions in which an unknown-store fact now matches a store on ``join_key``."""
    warehouse.fact.recover()
    is_unknown = (F.col("unmatched_at_load") == 1) & (F.col("store_key") == UNKNOWN_KEY)
    for table in warehouse.fact.layers:
        existing = table.read()
        unmatched = existing.filter(is_unknown).drop("store_key")
        joined = stores.join(unmatched.withColumn(stores.key, join_key))
        if partitions := distinct_partitions(
            joined.filter(F.isnotnull("store_key")), table.partition
        ):
            rekeyed = joined.fillna({"store_key": UNKNOWN_KEY}).drop(stores.key)
            facts = existing.filter(~is_unknown).unionByName(rekeyed)
            table.rewrite(facts.filter(table.partition.isin(partitions)), partitions)


def _quarantine_unnumbered(quarantine: Table, updates: DataFrame) -> None:
    quarantine.create_if_missing()
    rejected = updates.filter(is_blank("order_number")).distinct()
    newly_rejected = rejected.join(quarantine.read(), "update_id", "anti")
    quarantine.append(
        materialize(newly_rejected.withColumn("reason", F.lit(NO_ORDER_NUMBER)))
    )


def _versions_to_apply(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each order's latest raw update if it is newer than all its versions in the fact table.

    Each row includes an ``order_key``. Existing orders keep their current key.
    """
    latest = materialize(
        get_latest_versions(updates).withColumn("order_id", norm("order_number"))
    )
    # Facts loaded from staging have a null version, which sorts before any update feed version.
    version = F.struct(*VERSION)
    current_versions = (
        warehouse.fact.versions_of(latest.select("order_id"))
        .groupBy("order_id")
        .agg(F.max(version).alias("held_version"), F.max("order_key").alias("held_key"))
    )
    is_newer = F.isnull("held_version") | (version > F.col("held_version"))
    pending = latest.join(current_versions, "order_id", "left").filter(is_newer)
    return materialize(
        pending.withColumn("order_key", F.coalesce("held_key", feed_order_key()))
    )
