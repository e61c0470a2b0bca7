"""Ingest source files into the three string-typed staging tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.figures import PRECISE_METRIC_TYPE
from starmart.functions.numbers import (
    WEIGHT,
    parse_decimal,
    parse_grouped_integer,
    parse_money,
)
from starmart.operators.ranking import latest_per_key
from starmart.session import run_concurrently
from starmart.sources.extracts import (
    BAD_FIELD_COUNT,
    LINEAGE_SCHEMA,
    LOADED,
    QUARANTINE_SCHEMA,
    loaded_rows,
    quarantined,
)
from starmart.sources.schemas import LAYOUTS, ORDERS, STORE_AREAS, STORES, Layout
from starmart.sources.tables import Table


class StagingArea:
    """The staging tables and the quarantine table under one directory.

    Tables follow the input naming convention, so the directory can be another job's ``data_dir``.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.tables = {
            layout.table: Table(
                spark,
                f"{base_dir}/{layout.table}.parquet",
                f"{LINEAGE_SCHEMA}, {layout.schema}",
            )
            for layout in LAYOUTS
        }
        self.quarantine = Table(spark, f"{base_dir}/quarantine", QUARANTINE_SCHEMA)

    def load(self, files: DataFrame) -> None:
        """Overwrite the staging and quarantine tables with the contents of ``files``."""
        self.store(quarantined(files), partial(loaded_rows, files))

    def store(
        self, rejected: DataFrame, get_rows: Callable[[Layout], DataFrame]
    ) -> None:
        """Overwrite the quarantine with ``rejected`` and each table with ``get_rows(layout)``."""
        writes = [
            partial(self.tables[layout.table].replace, get_rows(layout))
            for layout in LAYOUTS
        ]
        run_concurrently(
            self.spark, *writes, partial(self.quarantine.replace, rejected)
        )

    def current_tables(self) -> dict[str, DataFrame]:
        """Read the staging tables for loading, deduplicating stores to their latest record."""
        tables = {name: table.read() for name, table in self.tables.items()}
        stores = latest_per_key(
            tables[STORES.table], ["store_code"], ["file_name", "line_no"]
        )
        return {**tables, STORES.table: stores}

    def account_for(self, files: DataFrame) -> DataFrame:
        """Return each file's status, loaded and quarantined row counts, and control total.

        These are computed from the written tables.
        """
        amounts = {
            ORDERS.kind: parse_money("net_amount"),
            STORES.kind: parse_grouped_integer("city_population"),
            STORE_AREAS.kind: parse_decimal("weight", WEIGHT),
        }

        def read_loaded_entries(layout: Layout) -> DataFrame:
            columns = (
                F.lit(layout.kind),
                F.lit(LOADED),
                amounts[layout.kind].cast("decimal(20,6)"),
            )
            return self.tables[layout.table].read().select("file_name", *columns)

        file_keys = ["file_name", "kind"]
        reason = F.col("reason")
        rejected = self.quarantine.read().select(
            *file_keys, reason, F.lit(None).alias("amount")
        )
        entries = reduce(DataFrame.union, map(read_loaded_entries, LAYOUTS), rejected)
        file_stats = entries.groupBy(*file_keys).agg(
            F.max(F.when(~reason.isin(LOADED, BAD_FIELD_COUNT), reason)).alias(
                "status"
            ),
            F.count_if(reason == LOADED).alias("loaded_rows"),
            F.count_if(reason == BAD_FIELD_COUNT).alias("quarantined_rows"),
            F.sum("amount").cast(PRECISE_METRIC_TYPE).alias("control_total"),
        )
        audit_df = files.select(*file_keys).join(file_stats, file_keys, "left")
        return audit_df.fillna(
            {"status": LOADED, "loaded_rows": 0, "quarantined_rows": 0}
        )
