"""Suggest new entries and resolve chains in the manually maintained list of store aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.labels import first_match
from starmart.operators.fuzzy import find_nearest_keys
from starmart.operators.graph import follow_pointers
from starmart.operators.lookup import Lookup
from starmart.session import materialize, run_concurrently
from starmart.warehouse.star import StagedStar
from starmart.warehouse.stores import StoreResolver


def suggest_aliases(star: StagedStar, max_distance: int = 2) -> DataFrame:
    """Suggest the closest store by edit distance for each unmatched store name."""
    names = star.directory.resolve(star.totals(["cleaned_name"]), ["is_unknown"])
    unmatched, stores = run_concurrently(
        names.sparkSession,
        lambda: materialize(
            names.filter("is_unknown").select("cleaned_name", "order_count")
        ),
        lambda: materialize(
            star.directory.by_name(["store_code"]).toDF("key", "store_code")
        ),
    )
    unmatched = unmatched.filter("cleaned_name != ''")
    best_matches = (
        find_nearest_keys(
            unmatched.select("cleaned_name"), stores.select("key"), max_distance
        )
        .join(stores, "key")
        .groupBy(F.col("probe").alias("cleaned_name"))
        .agg(
            F.min("store_code").alias("suggested_store_code"),
            F.min("distance").alias("distance"),
            F.count("*").alias("candidate_count"),
        )
    )
    return unmatched.join(best_matches, "cleaned_name", "left").fillna(
        {"candidate_count": 0}
    )


def resolve_aliases(resolver: StoreResolver) -> DataFrame:
    """Resolve each alias transitively and classify the outcome as a store, dead end or cycle."""
    aliases = resolver.aliases.toDF("node", "target")
    store_names = resolver.by_name(["store_code"]).toDF("target", "store_code")
    non_terminal = aliases.select(F.col("node").alias("target")).join(
        store_names, "target", "anti"
    )
    stores, non_terminal = run_concurrently(
        aliases.sparkSession,
        lambda: Lookup(store_names, "target"),
        lambda: Lookup(non_terminal.withColumn("is_final", F.lit(False)), "target"),
    )
    resolved = stores.join(
        follow_pointers(non_terminal.join(aliases).fillna({"is_final": True}))
    )
    outcomes = [(F.isnull("hops"), "cycle"), (F.isnull("store_code"), "dead_end")]
    return (
        aliases.select("node")
        .join(resolved, "node", "left")
        .select(
            F.col("node").alias("alias_name"),
            first_match(outcomes, "store").alias("outcome"),
            F.col("target").alias("final_name"),
            F.col("hops").cast("int"),
            "store_code",
        )
    )
