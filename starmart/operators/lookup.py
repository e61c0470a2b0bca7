"""Broadcast and salted lookup joins for when table size and key skew are not known in advance."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
    VariantType,
)

from starmart.functions.labels import first_match
from starmart.session import materialize, shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.starmart.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Salt buckets are sized so that this many add up to the average number of rows per task.
SALT_BUCKETS_PER_TASK = 2

_BYTES_PER_FIELD = 16

_log = logging.getLogger(__name__)


class HotKeys:
    """Lazily detects key values that have too many rows for a single task.

    An instance can be reused across joins. If ``rows`` is pre-aggregated, ``count`` names its row
    count column. ``spread_by`` names the columns hashed to assign a hot key's rows to salt buckets.
    By default all hashable columns are used, which prevents Spark from pruning them.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        count: str | None = None,
        spread_by: Sequence[str] = (),
    ) -> None:
        self.spread_by = spread_by
        self._rows = rows
        self._key = key
        self._weight = F.col(count) if count else F.lit(1)

    def slices(self, key: str) -> Column:
        """Return the number of salt buckets for each value of ``key``: 1 unless it is hot."""
        # Equal numbers of different types hash differently, and both sides of a join must agree.
        key_type = self._rows.schema[self._key].dataType.simpleString()
        format_predicate = f"xxhash64(try_cast(`{key}` AS {key_type})) IN ({{}})".format
        cases = self._hashes_by_slices.items()
        return first_match(
            ((F.expr(format_predicate(", ".join(hashes))), n) for n, hashes in cases), 1
        )

    @cached_property
    def _hashes_by_slices(self) -> dict[int, list[str]]:
        total_buckets = SALT_BUCKETS_PER_TASK * shuffle_partitions(
            self._rows.sparkSession
        )
        by_hash = self._rows.groupBy(F.xxhash64(self._key).alias("hash"))
        counts = by_hash.agg(F.sum(self._weight).alias("rows"))
        buckets_needed = F.try_divide(
            total_buckets * F.col("rows"), counts.agg(F.sum("rows")).scalar()
        )
        # Safe to collect: each hot key needs over one bucket, so there are fewer keys than buckets.
        hot = counts.select("hash", F.ceil(buckets_needed).alias("slices")).filter(
            "slices > 1"
        )
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, num_buckets in hot.collect():
            hashes_by_bucket_count[1 << (num_buckets - 1).bit_length()].append(
                f"{key_hash}L"
            )
        return hashes_by_bucket_count


class Lookup:
    """A reusable lookup table for joining to large DataFrames on a single key column.

    If its estimated size is within the session's ``spark.starmart.broadcastLimitBytes``, the table
    is broadcast to avoid a shuffle. Otherwise a shuffle join is used, with hot keys salted. The
    table is materialized first, unless ``stored`` marks it as a projection of persisted data.
    """

    def __init__(self, table: DataFrame, key: str, stored: bool = False) -> None:
        setting = table.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
        limit = DEFAULT_BROADCAST_LIMIT if setting is None else int(setting)
        self.key = key
        self.table = table if stored else materialize(table)
        size = _size_in_bytes(self.table)
        self.is_empty = size == 0
        self.is_small = size <= limit
        _log.info("Lookup by %s: %d bytes, broadcast: %s", key, size, self.is_small)

    def join(
        self, rows: DataFrame, how: str = "left", hot: HotKeys | None = None
    ) -> DataFrame:
        """Join ``rows`` to the table; ``how`` is left, inner, semi or anti.

        Without ``hot``, a shuffle join needs an extra scan of ``rows`` to count its keys. Pass
        ``hot`` if ``rows`` is the result of another join, or if several joins share the key.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.key, how)
        return salted_join(rows, self.table, self.key, how, hot)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join ``rows`` to ``table``, salting hot keys to spread them across tasks.

    Each key gets salt buckets in proportion to its row count, and only its matching ``table`` rows
    are replicated to each bucket. The salt is derived from a row's content and input partition, so
    it spreads even identical rows and stays deterministic across task retries.
    """
    hot = hot or HotKeys(rows, key)
    num_buckets = hot.slices(key)
    hash_cols = (
        rows[index] for index, field in enumerate(rows.schema) if _is_hashable(field)
    )
    row_salt = F.pmod(
        F.hash(F.spark_partition_id(), *(hot.spread_by or hash_cols)), num_buckets
    )
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted = rows.withColumn("_salt", F.when(num_buckets > 1, row_salt).otherwise(0))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def _is_hashable(field: StructField) -> bool:
    return isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, VariantType
    )


def _size_in_bytes(table: DataFrame) -> int:
    fields = table.schema.fields
    payload_sizes = (size for size in map(_payload_bytes, fields) if size is not None)
    row_bytes = sum(
        map(F.zeroifnull, payload_sizes), F.lit(_BYTES_PER_FIELD * len(fields))
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _payload_bytes(field: StructField) -> Column | None:
    """Estimate the size of a variable-length value in bytes; return None for fixed-width types."""
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return F.octet_length(field.name)
    if isinstance(data_type, AtomicType):
        return None
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.array_size(field.name).cast("bigint") * 8
    return F.octet_length(F.to_json(field.name))
