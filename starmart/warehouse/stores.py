"""Store dimension: register parsing, tier history and lookup by manually entered name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_day_first_date
from starmart.functions.labels import size_band, tier_label
from starmart.functions.numbers import parse_grouped_integer, parse_integer
from starmart.functions.text import norm, trim_spaces
from starmart.operators.dimension import Dimension, build_scd2_history
from starmart.operators.lookup import Lookup
from starmart.operators.ranking import first_per_key, latest_per_key
from starmart.rules import (
    DEFAULT_RULES,
    UNKNOWN_CODE,
    UNKNOWN_KEY,
    UNKNOWN_LABEL,
    UNKNOWN_TIER,
    Rules,
)

_TEXT_ATTRIBUTES = ("store_name", "city", "state", "subregion", "tier", "store_format")

STORE_DIMENSION = Dimension(
    surrogate_key="store_key",
    natural_key="store_code",
    unknown_member={
        **dict.fromkeys((*_TEXT_ATTRIBUTES, "size_band"), UNKNOWN_LABEL),
        "store_code": UNKNOWN_CODE,
        "state": UNKNOWN_CODE,
        "match_key": UNKNOWN_LABEL.upper(),
        "is_closed": False,
    },
)

# Store attributes that can be joined to an order, mapped to their unknown-member defaults. The
# unknown store's link_code is null, so it never joins to an area.
STORE_ATTRIBUTES = {
    "store_key": UNKNOWN_KEY,
    "is_unknown": True,
    **STORE_DIMENSION.unknown_member,
    "city_population": None,
    "floor_m2": None,
    "tier_label": UNKNOWN_TIER,
    "link_code": None,
}


def store_members(register: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse the raw register into typed store rows with a ``match_key`` for name lookups."""
    floor_m2 = parse_integer("floor_m2")
    return register.select(
        "store_code",
        norm("store_name").alias("match_key"),
        *(trim_spaces(name).alias(name) for name in _TEXT_ATTRIBUTES),
        parse_grouped_integer("city_population").alias("city_population"),
        floor_m2.alias("floor_m2"),
        size_band(floor_m2, rules.medium_floor_m2).alias("size_band"),
        F.lit(False).alias("is_closed"),
    )


def normalize_store_attributes(stores: DataFrame) -> DataFrame:
    """Add the normalized ``tier_label`` and ``link_code`` columns that other tables use."""
    return stores.withColumns(
        {"tier_label": tier_label("tier"), "link_code": norm("store_code")}
    )


def fill_unknown_store(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Fill null attributes with the unknown-member defaults after a left join to stores."""
    defaults = {name: STORE_ATTRIBUTES[name] for name in attributes}
    return df.withColumns(
        {name: F.coalesce(name, F.lit(v)) for name, v in defaults.items()}
    )


class StoreResolver:
    """Resolves stores by ``cleaned_name``, because the store code on orders is often blank.

    Aliases are resolved one hop and take precedence over a direct name match. If several stores
    share a name, the one with the smallest code is used, so a lookup never fans out rows.
    """

    def __init__(self, stores: DataFrame, aliases: DataFrame) -> None:
        self._stores = stores.filter("match_key != ''").withColumn(
            "is_unknown", F.lit(False)
        )
        self._corrections = aliases.select(
            norm("alias_name").alias("cleaned_name"),
            norm("target_name").alias("lookup_name"),
        ).filter("cleaned_name != '' AND lookup_name != ''")
        self._lookups: dict[frozenset[str], Lookup] = {}

    @property
    def aliases(self) -> DataFrame:
        """One row per alias (``cleaned_name``) with its smallest target (``lookup_name``)."""
        return _deduplicate_aliases(self._corrections)

    def by_name(self, attributes: Sequence[str]) -> DataFrame:
        """Return one row of store attributes per normalized name, keyed by ``lookup_name``."""
        agg_exprs = (F.min_by(name, "store_code").alias(name) for name in attributes)
        # Spark can only split a skewed join (e.g. many aliases to one store) if it shuffles both
        # sides. Computing the join key as an aggregate stops it reusing this side's partitioning.
        grouped = self._stores.groupBy(F.col("match_key").alias("_name"))
        return grouped.agg(F.min("match_key").alias("lookup_name"), *agg_exprs).drop(
            "_name"
        )

    def resolve(self, names: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Add ``lookup_name`` and store attributes to rows already grouped by name."""
        joined = (
            names.join(self.aliases, "cleaned_name", "left")
            .withColumn("lookup_name", F.coalesce("lookup_name", "cleaned_name"))
            .join(self.by_name(attributes), "lookup_name", "left")
        )
        return fill_unknown_store(joined, attributes)

    def attach(self, orders: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Add store attributes to order-level rows using a single skew-tolerant join."""
        return fill_unknown_store(self.lookup(attributes).join(orders), attributes)

    def by_cleaned_name(self, attributes: Sequence[str]) -> DataFrame:
        """Flatten aliases and stores into one row per ``cleaned_name`` that resolves to a store."""
        store_names = self._stores.selectExpr("match_key", "NULL")
        names = _deduplicate_aliases(self._corrections.union(store_names))
        names = names.withColumn(
            "lookup_name", F.coalesce("lookup_name", "cleaned_name")
        )
        return names.join(self.by_name(attributes), "lookup_name").drop("lookup_name")

    def lookup(self, attributes: Sequence[str]) -> Lookup:
        """Return a ``Lookup`` over :meth:`by_cleaned_name`, memoized per set of attributes."""
        cache_key = frozenset(attributes)
        if cache_key not in self._lookups:
            self._lookups[cache_key] = Lookup(
                self.by_cleaned_name(attributes), "cleaned_name"
            )
        return self._lookups[cache_key]


def _deduplicate_aliases(aliases: DataFrame) -> DataFrame:
    return aliases.groupBy("cleaned_name").agg(
        F.min("lookup_name").alias("lookup_name")
    )


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Normalize ``store_code``, parse the ``taken_on`` date and drop snapshots missing either."""
    return snapshots.withColumns(
        {
            "store_code": norm("store_code"),
            "taken_on": parse_day_first_date("updated_on"),
        }
    ).filter("store_code != '' AND taken_on IS NOT NULL")


def tier_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 tier history, using the highest ``record_id`` per store and day."""
    daily = latest_per_key(
        parse_snapshots(snapshots), ["store_code", "taken_on"], ["record_id"]
    )
    tiers = daily.select("store_code", "taken_on", tier_label("tier").alias("tier"))
    return build_scd2_history(tiers, "store_code", "taken_on", ["tier"])


def earliest_register(snapshots: DataFrame) -> DataFrame:
    """Return the earliest raw snapshot row for each normalized store code."""
    order_by = ["taken_on", F.desc("record_id")]
    return first_per_key(parse_snapshots(snapshots), ["store_code"], order_by)
