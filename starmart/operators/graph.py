"""Graph algorithms built on iterative joins. Iteration counts are logarithmic in path length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import HotKeys, Lookup
from starmart.session import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges as two non-null columns.

    A component is identified by one of its nodes. Nodes with no edge to another node are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration maps every node to
    whichever of itself and its neighbours has the smallest hash, shrinking the graph by a constant
    factor regardless of topology. No iteration holds more edges than the input.
    """
    remaining = _normalise_edges(edges.toDF("node", "other"))
    mappings: list[DataFrame] = []
    while not remaining.isEmpty():
        lookup = Lookup(_select_representatives(remaining, seed=len(mappings)), "node")
        mappings.append(lookup.table)
        half_relabelled = lookup.join(remaining).selectExpr(
            "other AS node", "component AS other"
        )
        relabelled = lookup.join(half_relabelled, hot=HotKeys(remaining, "other"))
        remaining = _normalise_edges(
            relabelled.selectExpr("component AS node", "other")
        )

    # Compose the mappings in reverse order, smallest first, so that each is joined only once.
    labels = mappings.pop() if mappings else remaining.toDF("node", "component")
    for mapping in reversed(mappings):
        composed = Lookup(labels.toDF("component", "final"), "component").join(mapping)
        labels = composed.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each pointer chain to its end, returning ``node``, ``target`` and ``hops``.

    ``pointers`` has one row per ``node``, with its ``target`` and an ``is_final`` flag. A non-final
    target is itself a node. Nodes that lead into a cycle are omitted.

    Uses pointer jumping: each iteration replaces a pointer with its target's pointer, doubling the
    distance covered. If an iteration resolves no chain, only cycles remain.
    """
    state = materialize_as_table(
        pointers.selectExpr("node", "target", "is_final", "1L AS hops")
    )
    prev_unresolved = None
    num_unresolved = state.filter("NOT is_final").count()
    while num_unresolved not in (0, prev_unresolved):
        next_pointers = state.toDF(
            "target", "next_target", "next_is_final", "next_hops"
        )
        lookup = Lookup(next_pointers, "target", stored=True)
        advanced = lookup.join(state.filter("NOT is_final")).selectExpr(
            "node",
            "next_target AS target",
            "next_is_final AS is_final",
            "hops + next_hops AS hops",
        )
        state = materialize_as_table(state.filter("is_final").unionByName(advanced))
        prev_unresolved = num_unresolved
        num_unresolved = state.filter("NOT is_final").count()
    return state.filter("is_final").drop("is_final")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction and drop self-loops."""
    endpoints = ("node", "other")
    ordered = edges.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("other")
    )
    return materialize_as_table(ordered.filter("node != other").distinct())


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours has the smallest seeded hash."""

    def hash_node(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("name")
        )

    candidate = F.least(*map(hash_node, edges.columns)).alias("offer")
    candidates = edges.select(
        F.explode(F.array(*edges.columns)).alias("node"), candidate
    )
    return candidates.groupBy("node").agg(
        F.min("offer").getField("name").alias("component")
    )
