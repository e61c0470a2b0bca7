"""The six materialized warehouse tables, their schemas and the star schema built on them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_label
from starmart.operators.dimension import exclude_unknown_member
from starmart.operators.lookup import HotKeys, Lookup
from starmart.operators.totals import literal_rows, roll_up, aggregate_totals
from starmart.rules import DEFAULT_RULES, Rules, TokenRule
from starmart.session import resolve_output_dir
from starmart.sources.keyed import KeyedTable
from starmart.sources.paths import StoragePath
from starmart.sources.staging import Staging
from starmart.sources.tables import Table, empty_dataframe
from starmart.warehouse.categories import CATEGORY_ATTRIBUTES
from starmart.warehouse.star import Star
from starmart.warehouse.stores import (
    STORE_ATTRIBUTES,
    fill_unknown_store,
    normalize_store_attributes,
)

DIM_DATE_SCHEMA = """
    date_key int, date date, year int, month int, day int, year_month string, month_name string,
    quarter int, day_name string, is_weekend string"""
DIM_STORE_SCHEMA = """
    store_key bigint, is_unknown boolean, store_code string, match_key string, store_name string,
    city string, state string, subregion string, city_population int, floor_m2 int,
    size_band string, tier string, store_format string, is_closed boolean"""
DIM_CATEGORY_SCHEMA = """
    category_key bigint, is_unknown boolean, spelling_key string, raw_category string,
    category string, category_group string"""
DIM_AREA_SCHEMA = """
    area_key bigint, is_unknown boolean, area_code string, area_name string, region string,
    households int"""
BRIDGE_STORE_AREA_SCHEMA = (
    "store_code string, area_code string, area_key bigint, weight decimal(6,4)"
)
# order_id is the normalized order number. Orders with no matching store keep their source store
# name and code. changed_at and update_id are null until the update feed replaces the order.
FACT_ORDER_SCHEMA = """
    order_key bigint, order_number string, order_date_key int, delivery_date_key int,
    store_key bigint, category_key bigint, discounted string, channel string,
    ordered_at timestamp_ntz, items int, net_amount decimal(15,2), days_to_pick int,
    days_to_invoice int, days_to_dispatch int, days_to_deliver int, days_total int,
    order_id string, unmatched_name string, unmatched_code string, changed_at timestamp_ntz,
    update_id bigint, file_name string, month_key int, unmatched_at_load int"""
# unmatched_at_load isolates the few orders with no matching store in their own partitions, so
# their store can be backfilled without rewriting other orders.
FACT_PARTITION_COLUMNS = ("month_key", "unmatched_at_load")

CATEGORY_RULES_SCHEMA = "rules array<array<string>>"

_Join = Callable[[DataFrame, DataFrame, str], DataFrame]


class WarehouseError(RuntimeError):
    """Raised when the warehouse tables are incomplete or inconsistent with their source."""


class Warehouse(Star):
    """Warehouse tables stored in one directory. The fact table is partitioned by order month."""

    store_handle = "store_key"

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self.dim_date = Table(spark, f"{folder}/dim_date", DIM_DATE_SCHEMA)
        self.dim_store = Table(spark, f"{folder}/dim_store", DIM_STORE_SCHEMA)
        self.dim_category = Table(spark, f"{folder}/dim_category", DIM_CATEGORY_SCHEMA)
        self.dim_area = Table(spark, f"{folder}/dim_area", DIM_AREA_SCHEMA)
        self.bridge = Table(
            spark, f"{folder}/bridge_store_area", BRIDGE_STORE_AREA_SCHEMA
        )
        self.fact = KeyedTable(
            spark,
            f"{folder}/fact_order",
            FACT_ORDER_SCHEMA,
            "order_id",
            FACT_PARTITION_COLUMNS,
        )
        self._category_rules = Table(
            spark, f"{folder}/category_rules", CATEGORY_RULES_SCHEMA
        )
        self._settled = StoragePath(spark, folder) / "_SETTLED"
        self._rebuilding = StoragePath(spark, folder) / "_REBUILDING"

    @classmethod
    def of(cls, staging: Staging, output_dir: str | None) -> Warehouse:
        """Return the warehouse for ``staging`` in ``output_dir`` or a new shared temp directory."""
        return cls(
            staging.spark, resolve_output_dir(staging.spark, output_dir), staging.rules
        )

    @property
    def tables(self) -> list[Table]:
        """All six tables in dependency order."""
        dimensions = [self.dim_date, self.dim_store, self.dim_category, self.dim_area]
        return [*dimensions, self.bridge, self.fact]

    def read_all(self) -> dict[str, DataFrame]:
        """Read all six tables into DataFrames keyed by table name."""
        return {table.name: table.read() for table in self.tables}

    def register_views(self) -> None:
        """Register the six tables, including merged updates, as temp views for ``spark.sql``."""
        self.require_complete()
        for name, df in self.read_all().items():
            df.createOrReplaceTempView(name)

    def recover(self) -> None:
        """Complete any interrupted table writes."""
        for table in [*self.tables, self._category_rules]:
            table.recover()

    @contextmanager
    def rebuilding(self) -> Iterator[None]:
        """Mark surrogate keys as being reassigned until the block completes successfully."""
        if self._settled.exists():
            self._settled.rename(self._rebuilding)
        else:
            self._rebuilding.touch()
        yield
        self.settle()

    def settle(self) -> None:
        """Mark the rebuild as complete, meaning no stored fact row has stale surrogate keys."""
        if self._rebuilding.exists():
            self._rebuilding.rename(self._settled)

    def is_absent(self) -> bool:
        """Return whether none of the six tables exists."""
        return not any(table.exists() for table in self.tables)

    def is_loaded(self) -> bool:
        """Return whether the fact table exists and no rebuild is running or was interrupted."""
        return self.fact.exists() and not self._rebuilding.exists()

    def require_loaded(self) -> None:
        """Raise ``WarehouseError`` unless the fact and its dimensions exist and keys are in sync."""
        if self._rebuilding.exists():
            raise WarehouseError(
                f"{self.folder} holds no complete warehouse: repeat its rebuild."
            )
        self._require(self.dim_date, self.dim_store, self.dim_category, self.fact)

    def require_complete(self) -> None:
        """Raise ``WarehouseError`` unless all six tables exist and keys are in sync."""
        self.require_loaded()
        self._require(self.dim_area, self.bridge)

    def applied_rules(self) -> Rules:
        """Return the rules of the last ``dim_category`` reclassification, or ``self.rules``."""
        saved = self._category_rules.exists() and self._category_rules.read().first()
        if not saved:
            return self.rules
        return replace(
            self.rules, categories=tuple(TokenRule(*rule) for rule in saved.rules)
        )

    def record_category_rules(self, rules: Rules | None) -> None:
        """Save the reclassification rules alongside the dimension, or clear them if None."""
        if rules:
            serialized = [list(astuple(rule)) for rule in rules.categories]
            self._category_rules.replace(
                literal_rows(self.spark, [{"rules": serialized}])
            )
        elif self._category_rules.exists():
            self._category_rules.replace(
                empty_dataframe(self.spark, CATEGORY_RULES_SCHEMA)
            )

    @property
    def stores(self) -> DataFrame:
        return normalize_store_attributes(exclude_unknown_member(self.dim_store.read()))

    @property
    def areas(self) -> DataFrame:
        self._require(self.dim_area)
        return exclude_unknown_member(self.dim_area.read()).drop(
            "area_key", "is_unknown"
        )

    @property
    def links(self) -> DataFrame:
        self._require(self.bridge)
        return (
            self.bridge.read()
            .withColumnRenamed("store_code", "link_code")
            .drop("area_key")
        )

    def facts(self, *columns: str) -> DataFrame:
        def skew_join(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
            hot_keys = HotKeys(self.fact.base.read(), key, spread_by=["order_key"])
            return Lookup(dimension, key, stored=True).join(df, hot=hot_keys)

        return self._described(self._dated_facts(), columns, skew_join).select(*columns)

    def totals(self, by: Sequence[str], *measures: str) -> DataFrame:
        def left_join(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
            return df.join(dimension, key, "left")

        group_keys = list(dict.fromkeys(_foreign_key_for(name) or name for name in by))
        totals_by_key = aggregate_totals(self._dated_facts(), group_keys, measures)
        if group_keys == list(by):
            return totals_by_key
        return roll_up(self._described(totals_by_key, by, left_join), by, measures)

    def stores_by_handle(self, attributes: Sequence[str]) -> DataFrame:
        return self.stores.select("store_key", *attributes)

    def _require(self, *tables: Table) -> None:
        if missing := [table.name for table in tables if not table.exists()]:
            raise WarehouseError(
                f"{self.folder} holds no complete warehouse: it lacks {missing}."
            )

    def _dated_facts(self) -> DataFrame:
        day = F.col("ordered_at").cast("date")
        return self.fact.read().withColumns(
            {"order_date": day, "order_month": month_label(day)}
        )

    def _described(
        self, df: DataFrame, columns: Sequence[str], join: _Join
    ) -> DataFrame:
        """Join the store and category dimension attributes listed in ``columns`` to ``df``."""
        if category_cols := [
            name for name in columns if _foreign_key_for(name) == "category_key"
        ]:
            categories = self.dim_category.read().select("category_key", *category_cols)
            df = join(df, categories, "category_key")
        if store_cols := [
            name for name in columns if _foreign_key_for(name) == "store_key"
        ]:
            df = join(df, self.stores_by_handle(store_cols), "store_key")
            df = fill_unknown_store(df, store_cols)
        return df


def _foreign_key_for(column: str) -> str | None:
    """Return the foreign key for a dimension attribute, or None for a fact table column."""
    if column in CATEGORY_ATTRIBUTES:
        return "category_key"
    return "store_key" if column in STORE_ATTRIBUTES and column != "store_key" else None
