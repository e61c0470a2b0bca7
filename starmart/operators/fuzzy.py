"""An exact edit-distance join that uses substring blocking to limit comparisons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.lookup import Lookup
from starmart.session import materialize, materialize_as_table, shuffle_partitions

# A block is split again when both its probe count and its key count exceed this threshold.
CROWD_SIZE = 64


def find_nearest_keys(
    probes: DataFrame, keys: DataFrame, max_distance: int
) -> DataFrame:
    """Return each probe's closest matches from :func:`edit_distance_join`, including ties."""
    distance_rank = F.rank().over(Window.partitionBy("probe").orderBy("distance"))
    matches = edit_distance_join(probes, keys, max_distance)
    return matches.withColumn("_rank", distance_rank).filter("_rank = 1").drop("_rank")


def edit_distance_join(
    probes: DataFrame,
    keys: DataFrame,
    max_distance: int,
    split_threshold: int = CROWD_SIZE,
) -> DataFrame:
    """Return all ``probe``/``key`` pairs with a Levenshtein ``distance`` up to ``max_distance``.

    Each input must be a single column of distinct, non-null strings. No matching pair is missed.
    """
    distance = F.levenshtein("probe", "key", max_distance).alias("distance")
    candidates = generate_candidate_pairs(probes, keys, max_distance, split_threshold)
    return (
        candidates.select("probe", "key", distance).filter("distance >= 0").distinct()
    )


def generate_candidate_pairs(
    probes: DataFrame,
    keys: DataFrame,
    max_distance: int,
    split_threshold: int = CROWD_SIZE,
) -> DataFrame:
    """Return a superset of the matching ``probe``/``key`` pairs, possibly with duplicates.

    If a key is split into ``max_distance + 1`` segments, at least one appears unchanged in any
    matching probe, shifted by at most the number of edits. Strings that share such a segment form
    a block. Removing the segment from both strings preserves their distance, so an oversized block
    (caused by a common brand name, for example) is split the same way on the remaining characters,
    until it is small enough or its keys are too short to split.
    """
    strings = probes.selectExpr("*", "false").union(keys.selectExpr("*", "true"))
    pending = strings.toDF("text", "is_key").selectExpr(
        "*", "0L AS block", "text AS rest"
    )
    final_blocks = []
    while not final_blocks or not pending.isEmpty():
        members = materialize_as_table(_split_blocks(pending, max_distance))
        min_count = F.least(F.count_if("is_key"), F.count_if(~F.col("is_key")))
        can_split = F.bool_or(F.col("is_key") & (F.length("rest") > max_distance))
        needs_split = F.when(
            min_count > 0, (min_count > split_threshold) & can_split
        ).alias("is_crowded")
        blocks = (
            members.groupBy("block").agg(needs_split).filter("is_crowded IS NOT NULL")
        )
        flagged = materialize(Lookup(blocks, "block").join(members, "inner"))
        final_blocks.append(flagged.filter("NOT is_crowded"))
        pending = flagged.filter("is_crowded")
    members = reduce(DataFrame.union, final_blocks)
    # Force a sort-merge join: the planner cannot size the exploded blocks and might broadcast them.
    key_blocks = (
        members.filter("is_key").selectExpr("block", "text AS key").hint("merge")
    )
    probe_blocks = members.filter("NOT is_key").selectExpr("block", "text AS probe")
    return probe_blocks.join(key_blocks, "block").drop("block")


def _split_blocks(members: DataFrame, max_distance: int) -> DataFrame:
    """Explode keys by segment of ``rest``, and probes by every possible segment position."""
    num_segments = max_distance + 1
    max_offset = F.when(F.col("is_key"), 0).otherwise(max_distance)

    def explode_range(name: str, low: Column, high: Column) -> Column:
        return F.explode(F.sequence(low, high)).alias(name)

    rest, length_diff, segment, shift = map(F.col, ("rest", "growth", "part", "shift"))
    key_length = F.length(rest) - length_diff
    seg_start, seg_end = (
        F.floor(key_length * i / num_segments).cast("int")
        for i in (segment, segment + 1)
    )
    start = seg_start + shift + 1
    length = seg_end - seg_start
    # Edits before the segment explain its shift; edits after it, the remaining length difference.
    is_feasible = F.abs(shift) + F.abs(length_diff - shift) <= max_distance
    # Repartition before exploding, since a few strings expand into many rows.
    return (
        members.repartition(shuffle_partitions(members.sparkSession), "text")
        .dropDuplicates(["text", "is_key", "block", "rest"])
        .select("*", explode_range("growth", -max_offset, max_offset))
        .select("*", explode_range("part", F.lit(0), F.lit(max_distance)))
        .select("*", explode_range("shift", -max_offset, max_offset))
        .filter(
            is_feasible
            & (key_length >= 0)
            & (start > 0)
            & (seg_end + shift <= F.length(rest))
        )
        .select(
            "text",
            "is_key",
            F.xxhash64(
                "block", key_length, segment, F.substring(rest, start, length)
            ).alias("block"),
            F.overlay(rest, F.lit(""), start, length).alias("rest"),
        )
    )
