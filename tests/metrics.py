"""Collect task input, shuffle and output metrics from the Spark event log."""

from __future__ import annotations

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

_METRICS = {
    "read": ("Input Metrics", "Records Read"),
    "shuffled": ("Shuffle Write Metrics", "Shuffle Records Written"),
    "written": ("Output Metrics", "Records Written"),
}


def event_log_settings(log_dir):
    """Return Spark settings that log task events, but not query plans, to one uncompressed file."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"org.apache.spark.sql.execution.ui.SparkListenerSQL{event}"
            for event in ("ExecutionStart", "AdaptiveExecutionUpdate")
        ),
    }


@contextmanager
def measured(spark):
    """Yield a Counter of row counts and spilled bytes for the block's tasks, populated on exit."""
    sc = spark.sparkContext
    (log_path,) = Path(sc.getConf().get("spark.eventLog.dir")).glob("local-*")

    def drain_and_get_log_size():
        sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        return log_path.stat().st_size

    totals = Counter()
    start_offset = drain_and_get_log_size()
    yield totals
    with log_path.open("rb") as log:
        log.seek(start_offset)
        events = log.read(drain_and_get_log_size() - start_offset).splitlines()
    for task in (
        json.loads(event) for event in events if b"SparkListenerTaskEnd" in event[:50]
    ):
        metrics = task.get("Task Metrics", {})
        totals.update(
            {
                name: metrics[group][field]
                for name, (group, field) in _METRICS.items()
                if metrics
            }
        )
        totals.update(spilled_bytes=metrics.get("Disk Bytes Spilled", 0))
