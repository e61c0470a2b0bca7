"""Loads from staging. Only a rebuild replaces a loaded fact table or changes keys it references."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import HotKeys
from starmart.session import materialize, run_concurrently
from starmart.sources.staging import Staging
from starmart.warehouse import maintenance
from starmart.warehouse.areas import (
    AREA_DIMENSION,
    area_members,
    build_bridge,
    store_links,
)
from starmart.warehouse.calendar import (
    build_calendar,
    covering_period,
    date_key_bounds,
    extend_period,
)
from starmart.warehouse.categories import CATEGORY_DIMENSION, category_members
from starmart.warehouse.fact import (
    FOREIGN_KEYS,
    category_lookup,
    build_facts,
    store_lookup,
    with_order_keys,
)
from starmart.warehouse.orders import cleanse
from starmart.warehouse.stores import STORE_DIMENSION, store_members
from starmart.warehouse.tables import Warehouse, WarehouseError


class OrderProfile:
    """Value counts of raw categories and store names, computed in one pass over staged orders."""

    _KEYS = {"category": "spelling_key", "store_name": "cleaned_name"}

    def __init__(self, staging: Staging) -> None:
        self._staging = staging

    def categories(self) -> DataFrame:
        """Return the members of the category dimension."""
        return category_members(self._texts("category"), self._staging.rules, "count")

    def hot_keys(self) -> dict[str, HotKeys]:
        """Return the skewed join key values for the category and store lookups."""
        rules = self._staging.rules
        return {
            key: HotKeys(
                cleanse(self._texts(column), [key, "count"], rules), key, "count"
            )
            for column, key in self._KEYS.items()
        }

    @cached_property
    def order_count(self) -> int:
        """The number of staged orders."""
        return self._texts("category").agg(F.sum("count")).first()[0] or 0

    @cached_property
    def _counts(self) -> DataFrame:
        unpivoted = self._staging["stg_order"].unpivot(
            [], list(self._KEYS), "field", "text"
        )
        return materialize(unpivoted.groupBy("field", "text").count())

    def _texts(self, column: str) -> DataFrame:
        return self._counts.filter(F.col("field") == column).withColumnRenamed(
            "text", column
        )


def load_calendar(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Write and return ``dim_date``, preserving existing dates if facts are loaded."""
    orders = staging["stg_order"]
    if _must_keep_keys(warehouse):
        maintenance.extend_calendar(warehouse, orders)
        return warehouse.dim_date.read()
    period = covering_period(orders, warehouse.rules.base_calendar)
    return warehouse.dim_date.replace(build_calendar(warehouse.spark, period))


def load_stores(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Write and return ``dim_store``, preserving keys and closed stores if facts are loaded."""
    members = store_members(staging["stg_store"], warehouse.rules)
    if _must_keep_keys(warehouse):
        maintenance.merge_stores(warehouse, members)
        return maintenance.add_members(warehouse.dim_store, STORE_DIMENSION, members)
    return warehouse.dim_store.replace(STORE_DIMENSION.build(members))


def load_categories(warehouse: Warehouse, members: DataFrame) -> DataFrame:
    """Write and return ``dim_category``, preserving keys and applied rules if facts are loaded."""
    if _must_keep_keys(warehouse):
        return maintenance.extend_categories(warehouse, members)
    warehouse.record_category_rules(None)
    return warehouse.dim_category.replace(CATEGORY_DIMENSION.build(members))


def load_areas(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Write and return ``dim_area``, preserving existing keys and areas if the bridge exists."""
    members = area_members(staging["stg_store_area"])
    table = warehouse.dim_area
    if warehouse.bridge.exists():
        table.recover()
        return table.replace(AREA_DIMENSION.merge(table.read(), members))
    return table.replace(AREA_DIMENSION.build(members))


def load_bridge(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Add missing areas to ``dim_area``, then write and return the bridge."""
    mapping = staging["stg_store_area"]
    dim_area = maintenance.add_members(
        warehouse.dim_area, AREA_DIMENSION, area_members(mapping)
    )
    return warehouse.bridge.replace(build_bridge(store_links(mapping), dim_area))


def reload_sheet(staging: Staging, warehouse: Warehouse) -> None:
    """Overwrite ``dim_area`` and the bridge. Call within ``warehouse.rebuilding()``."""
    mapping = staging["stg_store_area"]
    dim_area = warehouse.dim_area.replace(AREA_DIMENSION.build(area_members(mapping)))
    warehouse.bridge.replace(build_bridge(store_links(mapping), dim_area))


def reload_orders(staging: Staging, warehouse: Warehouse) -> OrderProfile:
    """Overwrite the fact table and its three dimensions. Call within ``warehouse.rebuilding()``."""
    return _load_orders(
        staging,
        warehouse,
        lambda: load_stores(staging, warehouse),
        lambda members: load_categories(warehouse, members),
    )


def load_orders_if_missing(staging: Staging, warehouse: Warehouse) -> None:
    """Recover the fact table, or run its initial load while preserving existing dimension keys.

    Raises ``WarehouseError`` if a fact table exists but its keys may be invalid.
    """
    warehouse.recover()
    if not warehouse.fact.exists():
        stores = store_members(staging["stg_store"], warehouse.rules)
        warehouse.settle()
        _load_orders(
            staging,
            warehouse,
            lambda: maintenance.add_members(
                warehouse.dim_store, STORE_DIMENSION, stores
            ),
            lambda members: maintenance.extend_categories(warehouse, members),
        )
    warehouse.require_loaded()


def load_missing_tables(staging: Staging, warehouse: Warehouse) -> None:
    """Load any missing warehouse tables, preserving all existing rows and keys."""
    load_orders_if_missing(staging, warehouse)
    if not warehouse.bridge.exists():
        load_bridge(staging, warehouse)
    warehouse.require_complete()


def _must_keep_keys(warehouse: Warehouse) -> bool:
    """Return whether a loaded fact table references the dimensions.

    Raises if a referenced dimension is missing, since its keys cannot be regenerated.
    """
    if not warehouse.is_loaded():
        return False
    warehouse.recover()
    warehouse.require_loaded()
    return True


def _load_orders(
    staging: Staging,
    warehouse: Warehouse,
    write_stores: Callable[[], DataFrame],
    write_categories: Callable[[DataFrame], DataFrame],
) -> OrderProfile:
    """Load the fact table and its dimensions.

    The fact table is committed last, and only if every staged order produced one row with all
    four foreign keys.
    """
    profile = OrderProfile(staging)
    stores, categories = run_concurrently(
        warehouse.spark,
        lambda: store_lookup(write_stores(), staging["store_aliases"]),
        lambda: category_lookup(write_categories(profile.categories())),
    )

    def validate_facts_and_write_calendar(written_facts: DataFrame) -> None:
        has_all_keys = F.least(*map(F.isnotnull, FOREIGN_KEYS))
        summary = written_facts.agg(
            F.count("*"), F.count_if(has_all_keys), *date_key_bounds()
        )
        (fact_count, valid_count, *date_bounds), staged_count = run_concurrently(
            warehouse.spark, summary.first, lambda: profile.order_count
        )
        if not staged_count == fact_count == valid_count:
            raise WarehouseError(
                f"{staged_count} orders gave {fact_count} facts, {valid_count} with all keys."
            )
        period = extend_period(warehouse.rules.base_calendar, *date_bounds)
        warehouse.dim_date.replace(build_calendar(warehouse.spark, period))

    orders = staging["stg_order"]
    facts = build_facts(orders, stores, categories, warehouse.rules, profile.hot_keys())
    # Misdated orders would create one small file per task in every month partition. Rebalancing
    # consolidates them and splits skewed months across multiple write tasks.
    rebalanced = facts.hint("rebalance", *warehouse.fact.partition_by)
    warehouse.fact.replace(
        with_order_keys(rebalanced), validate_facts_and_write_calendar
    )
    return profile
