"""Surrogate keys, unknown members and slowly changing dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ranking import add_row_numbers
from starmart.rules import UNKNOWN_KEY


@dataclass(frozen=True)
class Dimension:
    """A dimension's key columns and the attributes of its unknown member.

    In the methods below, ``members`` has one row per natural key and no surrogate key. Only
    ``is_unknown`` identifies the unknown member, so a real member may have the same values.
    """

    surrogate_key: str
    natural_key: str
    unknown_member: Mapping[str, Any]

    def build(self, members: DataFrame) -> DataFrame:
        """Build a new dimension, assigning keys in natural key order for deterministic rebuilds."""
        unknown = {
            self.surrogate_key: UNKNOWN_KEY,
            "is_unknown": True,
            **self.unknown_member,
        }
        return add_member(self._keyed(members, 1), unknown)

    def additions(self, existing: DataFrame, members: DataFrame) -> DataFrame:
        """Return the members missing from ``existing``, with surrogate keys above its maximum."""
        max_key = existing.agg(F.max(self.surrogate_key)).first()[0] or 0
        new_members = members.join(
            exclude_unknown_member(existing), self.natural_key, "anti"
        )
        return self._keyed(new_members, max(max_key, 0) + 1)

    def merge(self, existing: DataFrame, members: DataFrame) -> DataFrame:
        """Upsert ``members`` into ``existing`` (SCD Type 1), retaining all its rows and keys."""
        known = exclude_unknown_member(existing)
        keys = known.select(self.natural_key, self.surrogate_key, "is_unknown")
        return (
            existing.filter("is_unknown")
            .unionByName(known.join(members, self.natural_key, "anti"))
            .unionByName(members.join(keys, self.natural_key))
            .unionByName(self.additions(existing, members))
        )

    def _keyed(self, members: DataFrame, first_key: int) -> DataFrame:
        numbered = add_row_numbers(
            members, [self.natural_key], self.surrogate_key, first_key
        )
        return numbered.withColumn("is_unknown", F.lit(False))


def exclude_unknown_member(dimension: DataFrame) -> DataFrame:
    """Filter out rows that belong to the unknown member."""
    return dimension.filter(~F.col("is_unknown"))


def add_member(dimension: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Append one row to ``dimension``; columns missing from ``values`` are null."""
    row = (
        F.lit(values.get(f.name)).cast(f.dataType).alias(f.name)
        for f in dimension.schema
    )
    return dimension.unionByName(dimension.sparkSession.range(0, 1, 1, 1).select(*row))


def build_scd2_history(
    snapshots: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history, starting a new version whenever ``tracked_cols`` change.

    ``snapshots`` has one row per key and day, so each key's window is bounded by the date range.
    ``valid_to`` is exclusive, and null for the current version.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    attributes = F.struct(*tracked_cols)
    has_changed = ~attributes.eqNullSafe(F.lag(attributes).over(window))
    next_change = F.lead(date_col).over(window)
    return (
        snapshots.withColumn("_changed", has_changed)
        .filter("_changed")
        .select(
            key,
            F.row_number().over(window).alias("version_no"),
            *tracked_cols,
            F.col(date_col).alias("valid_from"),
            next_change.alias("valid_to"),
            next_change.isNull().alias("is_current"),
        )
    )


def join_as_of(df: DataFrame, history: DataFrame, key: str, date_col: str) -> DataFrame:
    """Left join each row to the version of its key that was valid as of ``date_col``."""
    as_of = F.col(date_col)
    is_valid = (F.col("valid_from") <= as_of) & (
        F.isnull("valid_to") | (as_of < F.col("valid_to"))
    )
    keys_match = F.col(key) == F.col("_key")
    joined = df.join(
        history.withColumnRenamed(key, "_key"), keys_match & is_valid, "left"
    )
    return joined.drop("_key")


def join_role_playing_dimension(
    df: DataFrame, dimension: DataFrame, key: str, role: str
) -> DataFrame:
    """Join a role-playing dimension on ``<role>_<key>``, prefixing its columns with the role."""
    prefixed = dimension.toDF(*(f"{role}_{name}" for name in dimension.columns))
    return df.join(prefixed, f"{role}_{key}")
