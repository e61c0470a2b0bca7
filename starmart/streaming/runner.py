"""Helpers for running ``foreachBatch`` queries and persisting totals across micro-batches."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.tables import Table

BatchHandler = Callable[[DataFrame, int], None]

# Keep state on disk in RocksDB and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


def run(
    stream: DataFrame, handler: BatchHandler, job_dir: str, every: str | None = None
) -> None:
    """Run ``handler`` on each micro-batch, resuming from the checkpoint in ``job_dir``.

    By default this returns once all available data is processed. If ``every`` sets a trigger
    interval such as ``"1 minute"``, it keeps running. Unless the session configures a state store,
    RocksDB is used so that state can exceed executor memory.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(handler)
    writer = writer.option("checkpointLocation", f"{job_dir}/progress")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    # A query copies the session config on start, so the caller's config can then be restored.
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def update_running_totals(
    state_dir: str, batch_id: int, deltas: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Add a batch's ``deltas`` to the running totals per group; all other columns are summed.

    Writes alternate between two tables, so the previous totals stay intact if a batch is replayed
    and nothing is double-counted.
    """

    def get_slot_table(slot_batch_id: int) -> Table:
        return Table.shaped_like(deltas, f"{state_dir}/slot_{slot_batch_id % 2}")

    measures = [name for name in deltas.columns if name not in group_cols]
    combined = (
        get_slot_table(batch_id - 1).read().unionByName(deltas) if batch_id else deltas
    )
    return get_slot_table(batch_id).replace(
        combined.groupBy(*group_cols).sum(*measures).toDF(*group_cols, *measures)
    )
