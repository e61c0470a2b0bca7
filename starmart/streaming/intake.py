"""Exactly-once ingestion of incoming order files into the staging and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.figures import METRIC_TYPE
from starmart.operators.ranking import add_row_numbers
from starmart.rules import UNKNOWN_KEY
from starmart.session import materialize, run_concurrently
from starmart.sources.extracts import (
    LINEAGE_SCHEMA,
    QUARANTINE_SCHEMA,
    loaded_rows,
    quarantined,
)
from starmart.sources.schemas import ORDERS
from starmart.sources.staging import Staging
from starmart.sources.tables import Table
from starmart.streaming.runner import run
from starmart.warehouse.fact import build_facts, store_lookup
from starmart.warehouse.loading import load_orders_if_missing
from starmart.warehouse.maintenance import extend_dimensions
from starmart.warehouse.tables import Warehouse

_STAGED_SCHEMA = f"{LINEAGE_SCHEMA}, {ORDERS.schema}"


class OrderIngestion:
    """Ingest order files into staging, quarantine and fact tables in the warehouse directory.

    The fact table starts empty. Each table commits the last micro-batch ID together with that
    batch's rows, so replayed batches are skipped.
    """

    def __init__(self, staging: Staging, warehouse: Warehouse) -> None:
        spark = warehouse.spark
        warehouse_dir = warehouse.folder
        self.warehouse = warehouse
        self.staged = Table(spark, f"{warehouse_dir}/stg_order.parquet", _STAGED_SCHEMA)
        self.quarantine = Table(spark, f"{warehouse_dir}/quarantine", QUARANTINE_SCHEMA)
        run_concurrently(
            spark,
            self.staged.create_if_missing,
            self.quarantine.create_if_missing,
            lambda: load_orders_if_missing(
                staging.without_rows("stg_order"), warehouse
            ),
        )
        self._stores = store_lookup(
            warehouse.dim_store.read(), staging["store_aliases"]
        )

    def follow(self, files: DataFrame, every: str | None = None) -> None:
        """Process the order files in a stream, resuming from the last checkpoint."""
        run(
            files.filter(F.col("kind") == ORDERS.kind),
            self.append,
            self.warehouse.folder,
            every,
        )

    def append(self, files: DataFrame, batch_id: int) -> None:
        """Validate and store one batch of files."""
        valid_df = materialize(loaded_rows(files, ORDERS))
        fact = self.warehouse.fact
        writers = {
            self.staged: lambda: self.staged.append(valid_df, [batch_id]),
            self.quarantine: lambda: self.quarantine.append(
                quarantined(files), [batch_id]
            ),
            fact: lambda: self._append_facts(valid_df, batch_id),
        }
        pending = [
            write
            for table, write in writers.items()
            if (table.progress() or (-1,))[0] < batch_id
        ]
        run_concurrently(files.sparkSession, *pending)

    def daily_summary(self) -> DataFrame:
        """Summarize the orders ingested so far by order date."""
        return (
            self.warehouse.fact.read()
            .groupBy("order_date_key")
            .agg(
                F.count("*").alias("order_count"),
                F.count_distinct("file_name").alias("file_count"),
                F.count_if(F.col("store_key") == UNKNOWN_KEY).alias(
                    "unknown_store_orders"
                ),
                F.count_if(F.col("delivery_date_key") == UNKNOWN_KEY).alias(
                    "open_orders"
                ),
                F.sum("net_amount").cast(METRIC_TYPE).alias("revenue"),
            )
        )

    def _append_facts(self, valid_df: DataFrame, batch_id: int) -> None:
        fact = self.warehouse.fact
        *_, last_key = (
            fact.progress() or fact.base.read().agg(F.max("order_key")).first()
        )
        last_key = last_key or 0
        orders, categories = run_concurrently(
            fact.spark,
            lambda: add_row_numbers(
                valid_df, ["file_name", "line_no"], "order_key", last_key + 1
            ),
            lambda: extend_dimensions(self.warehouse, valid_df),
        )
        facts = build_facts(orders, self._stores, categories, self.warehouse.rules)
        rebalanced = facts.hint("rebalance", *fact.partition_by)
        fact.append(rebalanced, progress=[batch_id, last_key + valid_df.count()])
