"""A merge-on-read table whose upsert cost scales with the size of the change, not the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.lookup import HotKeys, Lookup
from starmart.operators.ranking import latest_per_key
from starmart.sources.tables import Table

# Compact once the change log exceeds both this fraction of the table size and this many bytes.
COMPACTION_THRESHOLD = 0.2
COMPACTION_BYTES = 64 * 1024 * 1024

# Merges per change log partition. Its small files are compacted once it is full.
MERGES_PER_FOLDER = 64

# Maximum number of keys to push down to the Parquet reader, which skips files with no match.
MAX_PUSHDOWN_KEYS = 1000


class KeyedTable(Table):
    """A plain Parquet ``base`` table with a change log, ``changes``, stored under ``_merged``.

    A change supersedes all earlier rows with the same key. :meth:`read` applies the change log;
    direct Parquet readers see changes only after :meth:`compact`. Replacing the table drops the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self.key = key
        self.base = Table(spark, path, schema, partition_by)
        self.changes = Table(
            spark,
            f"{path}/_merged/changes",
            f"{schema}, merge_no bigint, merge_folder bigint",
            ["merge_folder"],
            {
                f"parquet.bloom.filter.enabled#{key}": "true",
                f"parquet.bloom.filter.fpp#{key}": str(0.1 / MAX_PUSHDOWN_KEYS),
                "parquet.bloom.filter.adaptive.enabled": "true",
            },
        )

    @property
    def layers(self) -> list[Table]:
        """The underlying tables: the base and, if it exists, the change log."""
        return [self.base, self.changes] if self.changes.exists() else [self.base]

    def read(self) -> DataFrame:
        base_df = self.base.read()
        if not self.changes.exists():
            return base_df
        changes_df = self.changes.read()
        latest_df = self._latest(changes_df).select(*base_df.columns)
        return self._filter(base_df, changes_df, "anti").union(latest_df)

    def versions_of(self, keys_df: DataFrame) -> DataFrame:
        """Return all stored rows for the given keys, including superseded versions.

        ``keys_df`` must be a materialized DataFrame containing only the key column.
        """
        versions_df = self.base.read()
        if self.changes.exists():
            versions_df = versions_df.union(
                self.changes.read().select(*versions_df.columns)
            )
        pushdown_keys = [key for (key,) in keys_df.take(MAX_PUSHDOWN_KEYS + 1)]
        if len(pushdown_keys) <= MAX_PUSHDOWN_KEYS:
            return versions_df.filter(F.col(self.key).isin(pushdown_keys))
        return self._filter(versions_df, keys_df, "semi")

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, replacing all rows with a matching key. Its keys must be unique."""
        if updates_df.isEmpty():
            return
        self.changes.create_if_missing()
        (merge_no,) = self.changes.progress() or (0,)
        merge_folder, offset = divmod(merge_no, MERGES_PER_FOLDER)
        changes_df = updates_df.withColumns(
            {"merge_no": F.lit(merge_no), "merge_folder": F.lit(merge_folder)}
        )
        self.changes.append(self._tidy(changes_df), [merge_no + 1])
        if self.changes.size() > max(
            COMPACTION_BYTES, COMPACTION_THRESHOLD * self.size()
        ):
            self.compact()
        elif offset == MERGES_PER_FOLDER - 1:
            partition_df = self.changes.read().filter(
                F.col("merge_folder") == merge_folder
            )
            self.changes.rewrite(
                self._tidy(self._latest(partition_df)), [f"merge_folder={merge_folder}"]
            )

    def compact(self) -> None:
        """Merge the change log into the base table."""
        self.recover()
        if self.changes.exists():
            self.replace(self._tidy(self.read(), self.partition_by), keep_progress=True)

    def recover(self) -> None:
        super().recover()
        self.changes.recover()

    def _filter(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        hot_keys = HotKeys(df, self.key, spread_by=df.columns[:1])
        lookup = Lookup(keys_df.select(self.key), self.key, stored=True)
        return lookup.join(df, how, hot_keys).select(*df.columns)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return latest_per_key(changes_df, [self.key], ["merge_no"])

    def _tidy(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Rebalance and sort ``df`` so output files are evenly sized and ordered by key."""
        return df.hint("rebalance", *partition_by).sortWithinPartitions(
            *partition_by, self.key
        )
