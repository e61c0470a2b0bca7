"""Tests comparing generic operators with brute-force results on multi-partition plans."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.operators.dimension import Dimension, join_as_of, build_scd2_history
from starmart.operators.fuzzy import (
    generate_candidate_pairs,
    find_nearest_keys,
    edit_distance_join,
)
from starmart.operators.graph import connected_components, follow_pointers
from starmart.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    HotKeys,
    Lookup,
    salted_join,
)
from starmart.operators.ranking import (
    add_row_numbers,
    add_running_totals,
    top_and_bottom,
)
from tests.support import sort_rows, collect_sorted_rows


def make_df(session, columns, rows):
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return session.createDataFrame(pa.Table.from_pylist(records))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(cluster_like, how):
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END").alias("key")
    df = cluster_like.range(0, 6000, 1, 5).select("id", join_key)
    lookup_df = cluster_like.range(400).selectExpr(
        "int(id div 2) AS key", "id AS value"
    )
    assert collect_sorted_rows(
        salted_join(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_join_distributes_identical_rows_across_partitions(cluster_like):
    df = cluster_like.range(0, 3000, 1, 6).selectExpr("id * 0 AS key")
    joined_df = salted_join(df, cluster_like.range(5).toDF("key"), "key", "inner")
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 3000 > max(partition_sizes)


def test_only_hot_keys_are_salted_in_proportion_to_frequency(spark):
    df = spark.range(8000).selectExpr("if(id < 5000, id div 4000, id) AS key")
    salt_counts = df.select(
        "key", HotKeys(df, "key").slices("key").alias("slices")
    ).distinct()
    assert collect_sorted_rows(salt_counts.filter("slices > 1")) == [(0, 8), (1, 2)]


def test_lookup_broadcast_threshold_uses_bytes_not_row_count(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "5000")
    tables = [
        session.range(10).selectExpr("id", f"{value} AS value")
        for value in ("'short'", "repeat('long', 500)", "struct(repeat('long', 500))")
    ]
    assert [Lookup(table, "id").is_small for table in tables] == [True, False, False]


def test_row_numbers_are_consecutive_across_partitions(cluster_like):
    df = cluster_like.range(2000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 10) AS score"
    )
    numbered_df = add_row_numbers(df, [F.desc("score"), "id"], "number", start=5)
    expected = sorted(range(2000), key=lambda n: (1 if n % 3 == 0 else -(n % 10), n))
    assert collect_sorted_rows(numbered_df, "number", "id") == list(
        enumerate(expected, start=5)
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1


def test_running_totals_accumulate_across_partitions(cluster_like):
    rows = [("big" if n % 10 else "small", n, n % 7 - 3) for n in range(600)]
    sums, expected = defaultdict(int), []
    for group, position, amount in rows:
        sums[group] += amount
        expected.append((position, sums[group]))
    df = make_df(cluster_like, "group position amount", rows)
    totals = add_running_totals(df, ["group"], "position", {"total": "amount"})
    assert collect_sorted_rows(totals, "position", "total") == expected


def test_top_and_bottom_breaks_ties_without_adding_rows(spark):
    df = make_df(
        spark, "code score", [("a", 1), ("b", 1), ("c", 9), ("d", 9), ("e", None)]
    )
    ranked_df = top_and_bottom(df, "score", "code", lowest=1, highest=3)
    assert collect_sorted_rows(ranked_df, "side", "rank_no", "code") == [
        ("highest", 1, "c"),
        ("highest", 2, "d"),
        ("highest", 3, "a"),
        ("lowest", 1, "a"),
    ]


def test_dimension_merge_preserves_keys_and_avoids_unknown_member_collision(spark):
    dimension = Dimension("key", "code", {"code": "?", "label": "unknown"})
    existing_df = dimension.build(
        make_df(spark, "code label", [("r", "red"), ("g", "gren")])
    )
    merged_df = dimension.merge(
        existing_df, make_df(spark, "code label", [("g", "green"), ("?", "mystery")])
    )
    assert collect_sorted_rows(merged_df, "key", "is_unknown", "code", "label") == [
        (-1, True, "?", "unknown"),
        (1, False, "g", "green"),
        (2, False, "r", "red"),
        (3, False, "?", "mystery"),
    ]


def test_join_as_of_matches_one_effective_scd2_version_per_date(spark):
    states = {2: "a", 3: "a", 5: None, 6: None, 8: "a"}
    snapshots = make_df(
        spark, "key day state", [(1, date(2024, 1, d), s) for d, s in states.items()]
    )
    days = make_df(spark, "key day", [(1, date(2024, 1, day)) for day in range(1, 10)])
    joined_df = join_as_of(
        days, build_scd2_history(snapshots, "key", "day", ["state"]), "key", "day"
    )
    versions = [
        version for _, version in collect_sorted_rows(joined_df, "day", "version_no")
    ]
    assert versions == [None, 1, 1, 1, 2, 2, 2, 3, 3]


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(150)] + [(200, 201 + n) for n in range(150)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    expected = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b:
            expected.update(
                dict.fromkeys(expected[a] | expected[b], expected[a] | expected[b])
            )
    actual = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, "a b", edges * 2))
    ):
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


def test_long_path_forms_single_component(spark):
    edges = spark.range(20_000).selectExpr("id", "id + 1 AS next")
    assert collect_sorted_rows(
        connected_components(edges).groupBy("component").count(), "count"
    ) == [(20_001,)]


def test_follow_pointers_resolves_long_chains_and_excludes_cycles(spark):
    chain = [(n, n - 1, n == 1) for n in range(1, 70)]
    cycles = [
        (100, 101, False),
        (101, 102, False),
        (102, 100, False),
        (103, 100, False),
    ]
    resolved_df = follow_pointers(
        make_df(spark, "node target is_final", [*chain, *cycles, (99, 99, False)])
    )
    assert collect_sorted_rows(resolved_df) == [(n, 0, n) for n in range(1, 70)]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_row[j] + (source_char != target_char)
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, substitution_cost))
    return row[-1]


@pytest.fixture(scope="module")
def close_texts(spark):
    """Return random probes and keys over a small alphabet, plus all pairs within two edits."""
    rng = random.Random(4)
    probes, keys = (
        {
            "".join(rng.choices("ab\N{DOG FACE}", k=rng.randrange(10)))
            for _ in range(150)
        }
        for _ in range(2)
    )
    pairs = [(p, k, d) for p in probes for k in keys if (d := edit_distance(p, k)) <= 2]
    return (
        make_df(spark, "text", zip(probes)),
        make_df(spark, "text", zip(keys)),
        sort_rows(pairs),
    )


@pytest.mark.parametrize("crowd_size", [0, 5, 1000])
def test_edit_distance_join_matches_brute_force(close_texts, crowd_size):
    probes, keys, pairs = close_texts
    assert collect_sorted_rows(edit_distance_join(probes, keys, 2, crowd_size)) == pairs


@pytest.mark.parametrize("shared", [20, 200])
def test_candidate_pairs_are_pruned_despite_long_common_prefix(spark, shared):
    rng = random.Random(5)
    prefix, *suffixes = (
        "".join(rng.choices("abcdefgh", k=k)) for k in [shared] + [40] * 1000
    )
    keys = make_df(spark, "text", [(prefix + suffix,) for suffix in suffixes])
    probes = make_df(
        spark, "text", [(prefix + suffix[:7] + suffix[8:],) for suffix in suffixes]
    )
    assert 1000 <= generate_candidate_pairs(probes, keys, 2).distinct().count() < 20_000


def test_nearest_keys_have_minimum_edit_distance(close_texts):
    probes, keys, pairs = close_texts
    min_distances = {
        probe: min(d for p, _, d in pairs if p == probe) for probe, _, _ in pairs
    }
    assert collect_sorted_rows(find_nearest_keys(probes, keys, 2)) == [
        p for p in pairs if p[2] == min_distances[p[0]]
    ]
