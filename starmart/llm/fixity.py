"""Audit the fixity of replicated web archives using Merkle trees.

Each leaf is the hash of one record. Its parent covers a fixed range of byte offsets, each higher
node covers ``fanout`` child ranges, and the root covers the whole file. Comparison starts at the
roots and descends only into mismatched nodes, so an intact file needs a single comparison.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.labels import first_match
from starmart.llm.warc import index_records
from starmart.operators.lookup import Lookup
from starmart.session import materialize_as_table

RANGE_BYTES = 256 * 1024
FANOUT = 64

ALTERED = "altered"
MISSING = "missing"
UNEXPECTED = "unexpected"
MOVED = "moved"


@dataclass(frozen=True)
class MerkleTrees:
    """Materialized Merkle trees for every file in a set of replicas.

    ``levels`` is ordered from leaves to roots. Each node has a ``replica`` (an index into
    ``names``), a ``file``, a ``position`` within its level and a ``digest``. Integer division of a
    position by the level's entry in ``widths`` gives the parent's position.
    """

    names: Sequence[str]
    levels: Sequence[DataFrame]
    widths: Sequence[int]

    @classmethod
    def of(
        cls,
        replicas: Mapping[str, DataFrame],
        range_bytes: int = RANGE_BYTES,
        fanout: int = FANOUT,
    ) -> MerkleTrees:
        """Build trees from each named replica's ``warc.read_records`` output in a single pass."""
        tagged_dfs = (
            df.withColumn("replica", F.lit(i)) for i, df in enumerate(replicas.values())
        )
        records = index_records(reduce(DataFrame.unionByName, tagged_dfs), ["replica"])
        levels = [materialize_as_table(records.withColumnRenamed("offset", "position"))]
        widths = [range_bytes]
        max_position = (levels[0].agg(F.max("position")).first()[0] or 0) // range_bytes
        while max_position:
            widths.append(fanout)
            max_position //= fanout
        for width in widths:
            levels.append(materialize_as_table(_build_parent_level(levels[-1], width)))
        return cls(list(replicas), levels, widths)

    def roots(self) -> DataFrame:
        """Return a manifest with ``replica``, ``file``, ``length`` and ``root`` hash columns."""
        root = F.lower(F.hex("digest")).alias("root")
        return self.levels[-1].select(self._replica_name(), "file", "length", root)

    def suspect_leaves(self) -> DataFrame:
        """Traverse top-down and return the leaves under nodes that differ between replicas."""
        nodes = self.levels[-1]
        for children, width in zip(self.levels[-2::-1], self.widths[::-1], strict=True):
            is_intact = (F.count("*") == len(self.names)) & (
                F.min("digest") == F.max("digest")
            )
            compared = nodes.groupBy("file", "position").agg(
                is_intact.alias("is_sound")
            )
            mismatched_keys = compared.filter("NOT is_sound").select(
                _node_key(F.col("position"))
            )
            keyed_children = children.select("*", _node_key(_parent_position(width)))
            nodes = (
                Lookup(mismatched_keys, "node")
                .join(keyed_children, "semi")
                .drop("node")
            )
        return nodes

    def findings(self) -> DataFrame:
        """Return ``replica``, ``file``, ``offset``, ``length``, ``uri`` and ``finding`` per error.

        The expected record at each offset is chosen by majority vote, with ties broken by replica
        order. A record is reported as ``altered``, ``missing`` or ``unexpected``, or as ``moved``
        if it is intact but shifted by earlier insertions or deletions. All records of a deleted or
        emptied file are reported missing. Intact replicas and empty archives produce no rows.
        """
        diffs = materialize_as_table(
            _find_majority_mismatches(self.suspect_leaves(), len(self.names))
        )

        def match_records(side: str, other_side: str) -> DataFrame:
            """Return the records of ``side``, flagging those in ``other_side`` at any offset."""
            join_keys = ["replica", "file", "digest"]
            other_df = (
                diffs.select("replica", "file", f"{other_side}.digest")
                .dropna()
                .distinct()
            )
            side_df = diffs.dropna(subset=side).select(
                "*", f"{side}.*", F.lit(side).alias("side")
            )
            return side_df.join(
                other_df.withColumn("is_elsewhere", F.lit(True)), join_keys, "left"
            )

        unmatched_expected = match_records("expected", "found").filter(
            "is_elsewhere IS NULL"
        )
        offset_window = Window.partitionBy("replica", "file", "position")
        is_altered = F.count_if(F.isnull("is_elsewhere")).over(offset_window) == 2
        is_expected_side = F.col("side") == "expected"
        cases = [
            (F.col("is_elsewhere"), MOVED),
            (is_altered, ALTERED),
            (is_expected_side, MISSING),
        ]
        return (
            match_records("found", "expected")
            .unionByName(unmatched_expected)
            .withColumn("finding", first_match(cases, UNEXPECTED))
            .filter(~is_expected_side | (F.col("finding") == MISSING))
            .withColumnRenamed("position", "offset")
            .select(self._replica_name(), "file", "offset", "length", "uri", "finding")
        )

    def _replica_name(self) -> Column:
        return F.get(F.lit(list(self.names)), "replica").alias("replica")


def _node_key(position: Column) -> Column:
    return F.struct("file", position.alias("position")).alias("node")


def _parent_position(width: int) -> Column:
    return F.expr(f"position div {width}")


def _build_parent_level(children: DataFrame, width: int) -> DataFrame:
    """Build parent nodes by hashing their children's positions, lengths and digests in order."""
    sorted_children = F.sort_array(
        F.collect_list(F.struct("position", "length", "digest"))
    )
    digest = F.unhex(F.sha2(F.to_json(sorted_children), 256))
    return (
        children.groupBy("replica", "file", _parent_position(width).alias("parent"))
        .agg(F.sum("length").alias("length"), digest.alias("digest"))
        .withColumnRenamed("parent", "position")
    )


def _find_majority_mismatches(leaves: DataFrame, num_replicas: int) -> DataFrame:
    """Return nullable expected and found records wherever a replica differs from the majority."""
    record = F.struct("length", "digest", "uri")
    replica_cols = (
        F.max(F.when(F.col("replica") == i, record)) for i in range(num_replicas)
    )
    records = F.col("held")
    votes = F.transform(
        records, lambda x: F.size(F.filter(records, lambda y: y.eqNullSafe(x)))
    )
    expected = F.element_at(
        records, F.array_position(votes, F.array_max(votes)).cast("int")
    )
    return (
        leaves.groupBy("file", "position")
        .agg(F.array(*replica_cols).alias("held"))
        .withColumn("expected", expected)
        .select(
            "file",
            "position",
            "expected",
            F.posexplode(records).alias("replica", "found"),
        )
        .filter(~F.col("found").eqNullSafe(F.col("expected")))
    )
