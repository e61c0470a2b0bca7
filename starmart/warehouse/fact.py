"""The accumulating snapshot fact: one row per order, with a lag for each milestone reached."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.dimension import exclude_unknown_member
from starmart.operators.lookup import HotKeys, Lookup
from starmart.rules import DEFAULT_RULES, UNKNOWN_KEY, Rules
from starmart.warehouse.calendar import DATE_KEYS
from starmart.warehouse.orders import LAGS, VERSION, cleanse
from starmart.warehouse.stores import StoreResolver

FOREIGN_KEYS = (*DATE_KEYS, "store_key", "category_key")
_FACT_COLUMNS = ("discounted", "channel", "ordered_at", "items", "net_amount", *LAGS)
_PASSTHROUGH_COLUMNS = ("order_key", *VERSION, "file_name")

# Start feed keys well above any surrogate key assigned by a load to avoid collisions.
_FIRST_FEED_KEY = 2**62

# Human-readable fact columns, with the store code and category in place of their surrogate keys.
READABLE_COLUMNS = (*DATE_KEYS, "store_code", "category", *_FACT_COLUMNS)


def month_key(day_key: Column) -> Column:
    """Convert a date key to ``yyyymm``, preserving the unknown key."""
    return (
        F.when(day_key == UNKNOWN_KEY, UNKNOWN_KEY).otherwise(day_key / 100).cast("int")
    )


def category_lookup(dim_category: DataFrame) -> Lookup:
    """Build a lookup from ``spelling_key`` to ``category_key`` over a persisted dimension."""
    keys = exclude_unknown_member(dim_category).select("spelling_key", "category_key")
    return Lookup(keys, "spelling_key", stored=True)


def store_lookup(dim_store: DataFrame, aliases: DataFrame) -> Lookup:
    """Build a lookup from ``cleaned_name`` to ``store_key`` for open stores."""
    open_stores = exclude_unknown_member(dim_store).filter("NOT is_closed")
    return StoreResolver(open_stores, aliases).lookup(["store_key"])


def build_facts(
    orders: DataFrame,
    stores: Lookup,
    categories: Lookup,
    rules: Rules = DEFAULT_RULES,
    hot_keys: Mapping[str, HotKeys] | None = None,
) -> DataFrame:
    """Transform raw orders into fact rows, preserving any order key, version and file name.

    Each input row produces exactly one output row. Failed lookups get the unknown key, and orders
    with no matching store keep their source store name and code so the lookup can be retried.
    """
    missing_cols = {
        name: F.lit(None) for name in _PASSTHROUGH_COLUMNS if name not in orders.columns
    }
    output_cols = [
        "order_number",
        "order_id",
        *DATE_KEYS,
        *_FACT_COLUMNS,
        *_PASSTHROUGH_COLUMNS,
    ]
    lookup_cols = ["raw_name", "stated_code", "cleaned_name", "spelling_key"]
    joined = cleansed = cleanse(
        orders.withColumns(missing_cols), [*output_cols, *lookup_cols], rules
    )
    for lookup in (categories, stores):
        joined = lookup.join(
            joined,
            hot=hot_keys[lookup.key] if hot_keys else HotKeys(cleansed, lookup.key),
        )
    is_unmatched = F.isnull("store_key")
    return joined.select(
        *output_cols,
        *(
            F.coalesce(key, F.lit(UNKNOWN_KEY)).alias(key)
            for key in ("store_key", "category_key")
        ),
        F.when(is_unmatched, F.col("raw_name")).alias("unmatched_name"),
        F.when(is_unmatched, F.col("stated_code")).alias("unmatched_code"),
        month_key(F.col("order_date_key")).alias("month_key"),
        is_unmatched.cast("int").alias("unmatched_at_load"),
    )


def with_order_keys(facts: DataFrame) -> DataFrame:
    """Add a unique, positive ``order_key`` without a global sort. Keys may have gaps.

    This must be the last step before the write: a retried task may number its rows differently.
    """
    return facts.withColumn("order_key", F.monotonically_increasing_id() + 1)


def feed_order_key() -> Column:
    """Map ``update_id`` to a surrogate key in the range reserved for orders the feed inserts."""
    return F.pmod("update_id", F.lit(_FIRST_FEED_KEY)) + _FIRST_FEED_KEY
