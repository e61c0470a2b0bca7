"""Filters for an exact Jaccard self-join of token sets (Xiao, Wang, Lin and Yu, 2008).

When all sets use the same global token order, two similar sets must share a prefix token. Rare
tokens sort first to reduce the number of candidate pairs. The filters allow false positives but no
false negatives, so candidates still need verification. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.lookup import HotKeys, Lookup
from starmart.operators.ranking import first_per_key
from starmart.session import materialize_as_table, shuffle_partitions

# Sets form a family (a likely cluster) if more than this many share their end-of-prefix tokens.
FAMILY_SIZE = 4
LEADERS_PER_SET = 3
_ANCHOR_TOKENS = 3

# Prefix tokens that occur in more sets than this are salted across multiple tasks.
CROWD_SIZE = 1024

# The bitmap filter is weak on large sets. Extend the prefix by one token per this many tokens, up
# to the maximum, and raise the required prefix overlap by the same amount.
_TOKENS_PER_PREFIX_EXTENSION = 96
_MAX_PREFIX_EXTENSION = 3

# The join sorts many entries per set, so it uses more partitions than the other stages.
_TASKS_PER_PARTITION = 3

# Bit offset of the rank (twice the log of the token's count) within a token code.
RANK_SHIFT = 56

Fields = Mapping[str, Column]


@dataclass(frozen=True)
class JaccardBounds:
    """Bounds derived from a minimum Jaccard similarity, using exact integer arithmetic."""

    least: Fraction

    @classmethod
    def at_least(cls, threshold: float) -> JaccardBounds:
        """Create bounds for a similarity ``threshold`` in (0, 1]."""
        if not 0 < threshold <= 1:
            raise ValueError(
                f"A similarity threshold lies above 0 and up to 1, not {threshold}."
            )
        return cls(Fraction(threshold).limit_denominator(10_000))

    def holds(self, left: Column, right: Column) -> Column:
        """Check whether two arrays of distinct tokens meet the similarity threshold."""
        return self._suffices(
            F.size(F.array_intersect(left, right)), F.size(left), F.size(right)
        )

    def summary(self, codes: Column, size: Column) -> list[Column]:
        """Build index columns from sorted ``codes``. ``top_rank`` is the prefix's highest rank."""
        length = self.prefix_length(size)
        prefix = F.slice(codes, 1, length)
        return [
            F.transform(prefix, lambda code: F.hash(code)).alias("prefix"),
            F.hash(F.slice(codes, length, _ANCHOR_TOKENS)).alias("anchor"),
            F.shiftright(F.array_max(prefix), RANK_SHIFT).alias("top_rank"),
        ]

    def prefix_length(self, size: Column, against_larger: bool = False) -> Column:
        """Return a set's prefix length, which is shorter if the other set is at least as large."""
        ratio = 2 * self.least / (1 + self.least) if against_larger else self.least
        max_unmatched = (
            size.cast("bigint")
            * (ratio.denominator - ratio.numerator)
            / ratio.denominator
        )
        return F.floor(max_unmatched).cast("int") + 1 + _prefix_extension(size)

    def shared_in_prefixes(self, smaller_size: Column) -> Column:
        """Return the minimum prefix overlap between two similar sets."""
        overlap = (
            smaller_size.cast("bigint") * self.least.numerator / self.least.denominator
        )
        return F.least(1 + _prefix_extension(smaller_size), F.ceil(overlap))

    def may_hold(self, left: Fields, right: Fields) -> Column:
        """Apply the length and bitmap filters to the ``size`` and ``bitmap`` of two sets.

        Each differing bit implies at least one token in the sets' symmetric difference.
        """
        sizes = left["size"], right["size"]
        max_overlap = F.shiftright(
            sizes[0] + sizes[1] - _hamming_distance(left, right), 1
        )
        return self._suffices(max_overlap, *sizes) & self._suffices(
            F.least(*sizes), *sizes
        )

    def in_position(self, small: Fields, large: Fields) -> Column:
        """Apply the positional filter: enough tokens must follow a shared token's ``position``."""
        remaining_tokens = F.least(
            *(side["size"] - side["position"] for side in (small, large))
        )
        return self._suffices(
            remaining_tokens + _prefix_extension(small["size"]),
            small["size"],
            large["size"],
        )

    def largest_match(self, size: Column, position: Column) -> Column:
        """Return the maximum size of a matching set under the length and positional filters."""
        numerator, denominator = self.least.as_integer_ratio()
        overlap = F.least(size, size - position + _prefix_extension(size)).cast(
            "bigint"
        )
        return F.greatest(
            size, F.floor(overlap * (numerator + denominator) / numerator) - size
        )

    def _suffices(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        numerator, denominator = (
            F.lit(n).cast("bigint") for n in self.least.as_integer_ratio()
        )
        return (
            overlap * (numerator + denominator) >= (left_size + right_size) * numerator
        )


class PrefixIndex:
    """Generates candidate pairs (``one``, ``other``) that include an earlier match per set, if any.

    ``sets_df`` is materialized and has ``set_id``, ``size``, a ``bitmap`` with one bit toggled per
    token, the :meth:`JaccardBounds.summary` columns, and an ``order`` that is non-decreasing from
    earlier to later sets.
    """

    def __init__(self, sets_df: DataFrame, jaccard: JaccardBounds) -> None:
        self._sets, self._jaccard = sets_df, jaccard
        may_have_hot_token = F.col("top_rank") >= math.floor(2 * math.log2(CROWD_SIZE))
        token_counts = (
            _explode_prefixes(sets_df.filter(may_have_hot_token))
            .groupBy("token")
            .count()
        )
        self._crowded = materialize_as_table(
            token_counts.filter(F.col("count") > CROWD_SIZE)
        )
        self._hot = HotKeys(self._crowded, "token", "count", spread_by=["set_id"])

    def pairs_with_leaders(self) -> DataFrame:
        """Return a few likely matches per set, enough to resolve nearly all of a large family.

        A token's leader is an early family member in which the token has the lowest prefix
        position. It is one of the least modified variants, and therefore similar to most others.
        """
        anchors = (
            self._sets.groupBy("anchor").count().filter(F.col("count") > FAMILY_SIZE)
        )
        members = Lookup(anchors.drop("count"), "anchor").join(self._sets, "semi")
        # Add jitter so that different tokens select different early sets.
        jitter = 1.0 + F.pmod(F.hash("token", "set_id"), F.lit(64))
        sort_keys = ["position", jitter * F.col("order"), "set_id"]
        leader_entries = first_per_key(_explode_prefixes(members), ["token"], sort_keys)
        leaders, leader_cols = _prefix_columns(
            leader_entries, "leader", ("set_id", "size", "bitmap")
        )
        entries = Lookup(leaders, "token").join(
            _explode_prefixes(self._sets), "inner", self._hot
        )
        set_cols = {field: F.col(field) for field in leader_cols}
        distance_rank = F.row_number().over(
            Window.partitionBy("other").orderBy("apart", "one")
        )
        return (
            entries.filter(
                self._jaccard.may_hold(leader_cols, set_cols)
                & (leader_cols["set_id"] != set_cols["set_id"])
            )
            .select(
                leader_cols["set_id"],
                set_cols["set_id"],
                _hamming_distance(leader_cols, set_cols),
            )
            .toDF("one", "other", "apart")
            .distinct()
            .withColumn("place", distance_rank)
            .filter(F.col("place") <= LEADERS_PER_SET)
            .select("one", "other")
        )

    def candidates(self, resolved_sets: Lookup) -> DataFrame:
        """Return all pairs that pass the filters, unless the later set is in ``resolved_sets``.

        Sets are joined only in the larger set's size class, which avoids generating most pairs the
        length filter would reject. The smaller set is replicated to every class it could match.
        """
        size = F.col("size")
        flagged_sets = resolved_sets.join(self._sets).fillna({"is_settled": False})
        flagged_sets = flagged_sets.withColumn("size_class", _size_class(size))
        max_salts = shuffle_partitions(flagged_sets.sparkSession)
        num_salts_expr = f"int(least(count div {CROWD_SIZE}, {max_salts})) AS lanes"
        salt_counts = Lookup(
            self._crowded.selectExpr("token", num_salts_expr), "token", stored=True
        )
        entries = salt_counts.join(_explode_prefixes(flagged_sets), hot=self._hot)

        # Resolved sets probe hot tokens with negative salts, which only index unresolved sets.
        num_salts = F.col("lanes")
        is_resolved = F.col("is_settled")
        probe_salt = F.pmod(F.hash("set_id"), num_salts) - F.when(
            is_resolved, num_salts
        ).otherwise(0)
        index_salts = F.explode_outer(
            F.sequence(F.when(is_resolved, 0).otherwise(-num_salts), num_salts - 1)
        )
        is_indexed = F.col("position") < self._jaccard.prefix_length(size, True)
        max_size_class = _size_class(
            self._jaccard.largest_match(size, F.col("position"))
        )
        size_classes = F.explode(F.sequence("size_class", max_size_class))
        index_entries = entries.filter(is_indexed).withColumn(
            "size_class", size_classes
        )
        probes, large = _prepare_join_side(entries, probe_salt, "large")
        index, small = _prepare_join_side(index_entries, index_salts, "small")

        is_smaller = (small["size"] < large["size"]) | (
            (small["size"] == large["size"]) & (small["set_id"] < large["set_id"])
        )
        is_pair_resolved = (
            (small["is_settled"] & large["is_settled"])
            | (small["is_settled"] & (small["order"] > large["order"]))
            | (large["is_settled"] & (large["order"] > small["order"]))
        )
        may_match = self._jaccard.may_hold(small, large) & self._jaccard.in_position(
            small, large
        )
        pair = small["set_id"].alias("one"), large["set_id"].alias("other")
        return (
            probes.join(index.hint("merge"), "token")
            .filter(may_match & is_smaller & ~is_pair_resolved.eqNullSafe(True))
            .groupBy(
                *pair, self._jaccard.shared_in_prefixes(small["size"]).alias("needed")
            )
            .count()
            .filter("count >= needed")
            .select("one", "other")
        )


def _prefix_extension(size: Column) -> Column:
    return F.least(
        F.floor(size / _TOKENS_PER_PREFIX_EXTENSION).cast("int"),
        F.lit(_MAX_PREFIX_EXTENSION),
    )


def _size_class(size: Column) -> Column:
    return F.floor(F.log2(size))


def _hamming_distance(left: Fields, right: Fields) -> Column:
    return F.bit_count(left["bitmap"].bitwiseXOR(right["bitmap"]))


def _explode_prefixes(sets_df: DataFrame) -> DataFrame:
    return sets_df.select("*", F.posexplode("prefix").alias("position", "token")).drop(
        "prefix"
    )


def _prepare_join_side(
    entries: DataFrame, salt: Column, side: str
) -> tuple[DataFrame, Fields]:
    """Bit-pack entries and hash the size class and any hot-token salt into the ``token`` key."""
    join_key = F.hash("token", "size_class", "lane")
    packed_fields = F.expr("bigint(size) << 32 | position << 1 | int(is_settled)")
    packed_df = entries.withColumn("lane", salt).withColumns(
        {"token": join_key, "shape": packed_fields}
    )
    side_df, fields = _prefix_columns(
        packed_df, side, ("set_id", "order", "shape", "bitmap")
    )
    num_partitions = _TASKS_PER_PARTITION * shuffle_partitions(side_df.sparkSession)
    return side_df.repartition(num_partitions, "token"), {
        **fields,
        "size": F.shiftright(fields["shape"], 32),
        "position": F.shiftright(fields["shape"].bitwiseAND(2**32 - 1), 1),
        "is_settled": fields["shape"].bitwiseAND(1) == 1,
    }


def _prefix_columns(
    df: DataFrame, side: str, fields: tuple[str, ...]
) -> tuple[DataFrame, Fields]:
    """Select ``token`` and ``side``-prefixed ``fields``; also return a field-to-column mapping."""
    renamed_df = df.select(
        "token", *(F.col(field).alias(f"{side}_{field}") for field in fields)
    )
    return renamed_df, {field: F.col(f"{side}_{field}") for field in fields}
