"""Parquet tables with explicit schemas and recoverable overwrite and append operations.

Each change is written once to a pending directory and committed by renaming. A failed write leaves
the table unchanged, and the next writer completes an interrupted commit. Replaced data is deleted
only if the current run wrote it; older data is archived in ``_retired`` next to the table.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.sources.paths import StoragePath

# Marker files. Spark's readers skip names that start with an underscore.
_WRITTEN_MARKER = "_WRITTEN"
_OWNER_PREFIX = "_run."
_PROGRESS_PREFIX = "_progress."
_REPLACES_PREFIX = "_replaces."
_READY_MARKER = "_READY"
_SETTLED_MARKER = "_SETTLED"

_WHOLE_TABLE = ""

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_log = logging.getLogger(__name__)


class Table:
    """A directory of plain Parquet files readable by any Spark job. Supports one writer at a time.

    ``partition_by`` must name integer columns. Partitions are identified by relative path, such as
    ``a=1/b=2``. ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._declared = schema
        self._options = options or {}
        self._folder = StoragePath(spark, path)

    @classmethod
    def shaped_like(
        cls, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> Table:
        """Return a table at ``path`` with the same schema as ``df``."""
        schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
        return cls(df.sparkSession, path, schema, partition_by)

    @property
    def name(self) -> str:
        """The table name, taken from the final path component."""
        return self._folder.name

    @cached_property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self._declared)

    @property
    def partition(self) -> Column:
        """Each row's partition path. Filtering on this column enables partition pruning."""
        return F.format_string(
            "/".join(f"{c}=%s" for c in self.partition_by), *self.partition_by
        )

    def exists(self) -> bool:
        """Return whether the table exists and its initial write completed."""
        return (self._folder / _WRITTEN_MARKER).exists()

    def size(self) -> int:
        """Return the size of the table directory in bytes."""
        return self._folder.size()

    def progress(self) -> tuple[int, ...] | None:
        """Return the progress values most recently committed by an append, if any."""
        markers = self._folder.children(_PROGRESS_PREFIX)
        return tuple(map(int, markers[0].name.split(".")[1:])) if markers else None

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        return self._read(self._folder)

    def create_if_missing(
        self, build_initial_df: Callable[[], DataFrame] | None = None
    ) -> None:
        """Run recovery, then create the table if missing, empty or from ``build_initial_df()``."""
        self.recover()
        if not self.exists():
            self.replace(
                build_initial_df()
                if build_initial_df
                else empty_dataframe(self.spark, self._declared)
            )

    def replace(
        self,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        keep_progress: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may derive from it, and return the written data.

        ``validate`` is called on the written data before the commit and may raise to abort it.
        """
        with self._change(df, [_WHOLE_TABLE]) as pending_dir:
            if validate:
                validate(self._read(pending_dir / "rows"))
            progress_markers = (
                self._folder.children(_PROGRESS_PREFIX) if keep_progress else []
            )
            for name in (
                _WRITTEN_MARKER,
                self._own_marker,
                *(marker.name for marker in progress_markers),
            ):
                (pending_dir / "rows" / name).touch()
        _log.info("Wrote %s", self.path)
        return self.read()

    def rewrite(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite the given partitions with ``df``, emptying any that receive no rows."""
        with self._change(df, partitions) as pending_dir:
            for partition in partitions:
                (pending_dir / "rows" / partition / _WRITTEN_MARKER).touch()
        _log.info("Rewrote %s of %s", ", ".join(partitions), self.path)

    def append(self, df: DataFrame, progress: Sequence[int] = ()) -> None:
        """Append ``df`` as an all-or-nothing commit, recording ``progress`` for replay detection."""
        if progress or not df.isEmpty():
            with self._change(df, []) as pending_dir:
                if progress:
                    (
                        pending_dir
                        / f"{_PROGRESS_PREFIX}{'.'.join(map(str, progress))}"
                    ).touch()

    def recover(self) -> None:
        """Finish interrupted commits and revoke earlier runs' ownership. Writers call this first."""
        for pending_dir in self._folder.parent.children(self._pending_prefix):
            if (pending_dir / _READY_MARKER).exists():
                _log.warning(
                    "Completing an interrupted change of %s from %s",
                    self.path,
                    pending_dir,
                )
                self._move_in(pending_dir)
        for marker in self._folder.children(_OWNER_PREFIX):
            if marker.name != self._own_marker:
                marker.rename(self._folder / f"_earlier{marker.name}")

    @contextmanager
    def _change(
        self, df: DataFrame, replaced_partitions: Collection[str]
    ) -> Iterator[StoragePath]:
        self.recover()
        if self._folder.exists() and not self.exists():
            raise FileExistsError(f"{self.path} exists and was not written as a table.")
        casts = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        writer = df.selectExpr(*casts).write.options(**self._options)
        with self._folder.parent.work_folder(self._pending_prefix) as pending_dir:
            writer.parquet(
                str(pending_dir / "rows"), partitionBy=list(self.partition_by) or None
            )
            yield pending_dir
            for partition in replaced_partitions:
                (pending_dir / f"{_REPLACES_PREFIX}{quote(partition, safe='')}").touch()
            (pending_dir / _READY_MARKER).touch()
            self._move_in(pending_dir)

    def _move_in(self, pending_dir: StoragePath) -> None:
        """Commit a fully written change. Each step is idempotent, so it is safe to retry."""
        for marker in pending_dir.children(_REPLACES_PREFIX):
            partition = unquote(marker.name.removeprefix(_REPLACES_PREFIX))
            if (pending_dir / "rows" / partition).exists():
                self._vacate(self._folder / partition)
                (pending_dir / "rows" / partition).rename(self._folder / partition)
        _move_files(pending_dir / "rows", self._folder, self.partition_by)
        for marker in pending_dir.children(_PROGRESS_PREFIX):
            current_marker = next(iter(self._folder.children(_PROGRESS_PREFIX)), marker)
            if not (self._folder / marker.name).exists():
                current_marker.rename(self._folder / marker.name)
        (pending_dir / _READY_MARKER).rename(pending_dir / _SETTLED_MARKER)

    def _vacate(self, path: StoragePath) -> None:
        if (self._folder / self._own_marker).exists():
            path.remove()
        elif path.exists():
            path.rename(
                self._folder.parent / "_retired" / f"{self.name}.{uuid.uuid4().hex}"
            )

    @cached_property
    def _own_marker(self) -> str:
        """The name of the marker indicating that the current run wrote all of the table's data."""
        return f"{_OWNER_PREFIX}{self.spark.sparkContext.applicationId}"

    @property
    def _pending_prefix(self) -> str:
        return f"_pending.{self.name}."

    def _read(self, path: StoragePath) -> DataFrame:
        return self.spark.read.schema(self._declared).parquet(str(path))


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Enable concurrent file writers for the given number of ``partitions``, unless already set.

    Without them, each task sorts its rows by partition before writing and spills if they exceed
    its memory. Every open file buffers a row group, so use this only with a few partitions.
    """
    is_unset = spark.conf.get(_OPEN_FILES_SETTING, None) is None
    if is_unset:
        # Add one because Spark falls back to sorting as soon as the limit is reached.
        spark.conf.set(_OPEN_FILES_SETTING, partitions + 1)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_OPEN_FILES_SETTING)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer can treat as an empty relation."""
    null_struct = F.lit(None).cast(StructType.fromDDL(schema)).alias("row")
    return spark.range(1).select(null_struct).select("row.*").limit(0)


def distinct_partitions(df: DataFrame, partition_col: Column) -> list[str]:
    """Collect the distinct partitions in ``df``, sorted. Bounded by the table's partition count."""
    return sorted(row[0] for row in df.select(partition_col).distinct().collect())


def publish(df: DataFrame, path: str) -> DataFrame:
    """Create or overwrite the table at ``path`` with ``df`` and its schema, then read it back."""
    return Table.shaped_like(df, path).replace(df)


def _move_files(
    source: StoragePath, target: StoragePath, partition_by: Sequence[str]
) -> None:
    if partition_by:
        for partition_dir in source.children(f"{partition_by[0]}="):
            _move_files(partition_dir, target / partition_dir.name, partition_by[1:])
    else:
        for file in source.children("part-"):
            file.rename(target / file.name)
