"""Star schema interface for reports, and an implementation that reads directly from staging."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.figures import METRIC_TYPE
from starmart.operators.lookup import HotKeys, Lookup
from starmart.operators.totals import roll_up, aggregate_totals, total_columns
from starmart.rules import Rules
from starmart.session import run_concurrently
from starmart.sources.staging import Staging
from starmart.warehouse.areas import area_members, district_areas, store_links
from starmart.warehouse.orders import LABEL_SOURCES, cleanse
from starmart.warehouse.stores import (
    STORE_ATTRIBUTES,
    StoreResolver,
    fill_unknown_store,
    store_members,
    normalize_store_attributes,
)


class Star(ABC):
    """Source-independent interface to orders and their stores, categories and areas.

    Reports are written against this class, so one definition works for both ad hoc queries on
    staging (:class:`StagedStar`) and the persisted tables (``Warehouse``).
    """

    rules: Rules
    # Name of the join key column between orders and stores.
    store_handle: str

    @property
    @abstractmethod
    def stores(self) -> DataFrame:
        """The registered stores and their attributes, excluding the unknown member."""

    @property
    @abstractmethod
    def areas(self) -> DataFrame:
        """``area_code``, ``area_name``, ``region`` and ``households`` for each known area."""

    @property
    @abstractmethod
    def links(self) -> DataFrame:
        """``link_code``, ``area_code`` and ``weight`` for each store-area link."""

    @abstractmethod
    def facts(self, *columns: str) -> DataFrame:
        """Return one row per order with the requested order, store and category columns."""

    @abstractmethod
    def totals(self, group_cols: Sequence[str], *measures: str) -> DataFrame:
        """Return ``order_count`` and each measure's ``_sum`` and ``_count`` per group of orders."""

    @abstractmethod
    def stores_by_handle(self, attributes: Sequence[str]) -> DataFrame:
        """Return one row of attributes for each ``store_handle`` value that matches a store."""

    def with_store(self, aggregated: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Join store attributes to orders already aggregated by ``store_handle``."""
        joined = aggregated.join(
            self.stores_by_handle(attributes), self.store_handle, "left"
        )
        return fill_unknown_store(joined, attributes)


class StagedStar(Star):
    """Star schema over staging, cleansed on read. It writes no tables and has no surrogate keys."""

    store_handle = "cleaned_name"

    def __init__(self, staging: Staging) -> None:
        self.staging = staging
        self.rules = staging.rules

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> StagedStar:
        """Create a star schema view over the input tables in ``data_dir``."""
        return cls(Staging(spark, data_dir))

    @property
    def orders(self) -> DataFrame:
        """The raw order rows."""
        return self.staging["stg_order"]

    @cached_property
    def stores(self) -> DataFrame:
        return normalize_store_attributes(
            store_members(self.staging["stg_store"], self.rules)
        )

    @cached_property
    def areas(self) -> DataFrame:
        return area_members(self.staging["stg_store_area"])

    @cached_property
    def links(self) -> DataFrame:
        return store_links(self.staging["stg_store_area"])

    @cached_property
    def directory(self) -> StoreResolver:
        """The resolver that matches free-text store names to stores."""
        return StoreResolver(self.stores, self.staging["store_aliases"])

    def facts(self, *columns: str) -> DataFrame:
        return self.facts_of(self.orders, *columns)

    def facts_of(self, orders: DataFrame, *columns: str) -> DataFrame:
        """Return :meth:`facts` for the given raw orders, such as a batch of updates."""
        order_cols, store_cols = _split_store_attributes(columns)
        if not store_cols:
            return cleanse(orders, order_cols, self.rules)
        cleansed = cleanse(
            orders, dict.fromkeys([*order_cols, "cleaned_name"]), self.rules
        )
        return self.directory.attach(cleansed, store_cols).select(*columns)

    def located_facts(self, *columns: str) -> DataFrame:
        """Return :meth:`facts` with the delivery district's ``area_code`` (null if unmapped)."""
        district_lookup, facts = run_concurrently(
            self.staging.spark,
            lambda: Lookup(district_areas(self.staging["district_areas"]), "district"),
            lambda: self.facts("district", *columns),
        )
        hot_districts = HotKeys(self.facts("district"), "district")
        return district_lookup.join(facts, hot=hot_districts).drop("district")

    def totals(self, group_cols: Sequence[str], *measures: str) -> DataFrame:
        # Pre-aggregate by store name or spelling so that only the aggregated rows are resolved.
        order_cols, store_cols = _split_store_attributes(group_cols)
        if store_cols:
            by_name = self.totals(
                list(dict.fromkeys([self.store_handle, *order_cols])), *measures
            )
            return roll_up(self.with_store(by_name, store_cols), group_cols, measures)
        if group_cols and set(group_cols) <= LABEL_SOURCES.keys():
            return roll_up(
                self._totals_by_spelling(group_cols, measures), group_cols, measures
            )
        return aggregate_totals(
            self.facts(*dict.fromkeys([*group_cols, *measures])), group_cols, measures
        )

    def stores_by_handle(self, attributes: Sequence[str]) -> DataFrame:
        return self.directory.by_cleaned_name(attributes)

    def _totals_by_spelling(
        self, label_cols: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        """Aggregate by raw spelling so each spelling is classified once rather than per order."""
        rename_map = {
            f"written_{LABEL_SOURCES[name]}": LABEL_SOURCES[name] for name in label_cols
        }
        by_spelling = self.totals(list(rename_map), *measures).withColumnsRenamed(
            rename_map
        )
        return cleanse(by_spelling, [*label_cols, *total_columns(measures)], self.rules)


def revenue(alias: str = "revenue") -> Column:
    """Return ``net_amount_sum`` cast to the report metric type."""
    return F.col("net_amount_sum").cast(METRIC_TYPE).alias(alias)


def _split_store_attributes(columns: Sequence[str]) -> tuple[list[str], list[str]]:
    store_cols = [name for name in columns if name in STORE_ATTRIBUTES]
    return [name for name in columns if name not in store_cols], store_cols
