"""Test helpers for building raw rows and input datasets and comparing results with DuckDB."""

from __future__ import annotations

import math
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starmart import crosscheck
from starmart.sources.paths import StoragePath
from starmart.sources.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def make_order(number="A1", **overrides):
    """Build a raw order that defaults to a valid one for store Alpha, delivered after six days."""
    return {
        "order_number": number,
        "ordered_at": "10/02/2023 09:15 AM",
        "intake_at": "10/02/2023 11:00 AM",
        "picked_on": "2023-10-03",
        "invoiced_on": "2023-10-04",
        "dispatched_on": "2023-10-07",
        "delivered_on": "2023-10-08",
        "store_name": "Alpha",
        "category": "Petiscos",
        "discounted": "N",
        "channel": "App",
        "items": "2",
        "net_amount": "100.00",
        **overrides,
    }


def update(update_id, changed_at, number="A1", **overrides):
    """Build a raw change feed row. ``received_at`` defaults to ``changed_at``."""
    timestamp = datetime.fromisoformat(changed_at)
    metadata = {
        "update_id": update_id,
        "changed_at": timestamp,
        "received_at": timestamp,
    }
    return make_order(number, **{**metadata, **overrides})


def store(code, name, **overrides):
    """Build a raw store master row, defaulting to a medium-sized store."""
    defaults = {"city_population": "10.000", "floor_m2": "200", "tier": "Jade"}
    return {"store_code": code, "store_name": name, **defaults, **overrides}


def make_store_area(store_code, area_code, weight, households="100"):
    """Build a raw store-to-area mapping row."""
    columns = ("store_code", "area_code", "weight", "households")
    return dict(zip(columns, (store_code, area_code, weight, households), strict=True))


def write_rows(path, table_name, rows):
    """Write rows of an input table to one Parquet file. Omitted columns are null."""
    fields = (field.split() for field in INPUT_SCHEMAS[table_name].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        write_rows(
            f"{data_dir}/{name}.parquet/part-0.parquet", name, tables.get(name, [])
        )
    return str(data_dir)


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows):
    """Sort rows with nulls first, comparing floats to six decimal places."""

    def sort_key(row):
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def apply_column_function(spark, column_fn, texts):
    """Apply a column function to each text and return a mapping of text to result."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(
        collect_sorted_rows(df.select("text", column_fn("text").alias("result")))
    )


def list_parquet_files(directory):
    """Return relative paths of Parquet files under a directory. Each write uses new file names."""
    return {
        path.relative_to(directory).as_posix()
        for path in Path(directory).rglob("part-*.parquet")
    }


def fail_after_renames(n_renames, within=""):
    """Patch renames of paths containing ``within`` to fail once, after ``n_renames`` succeed."""
    original_rename = StoragePath.rename
    call_counter = count()

    def rename_or_raise(path, target):
        if within in str(path) and next(call_counter) == n_renames:
            raise InterruptedError
        original_rename(path, target)

    return mock.patch.object(StoragePath, "rename", rename_or_raise)


class Crosscheck:
    """Validate job results against DuckDB reference queries over a data directory."""

    def __init__(self, data_dir):
        self.connection = duckdb.connect()
        for name in INPUT_SCHEMAS:
            self.connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        shared_sql = crosscheck.load_shared_sql()
        self.connection.execute(shared_sql.replace("CREATE VIEW", "CREATE TABLE"))

    def rows(self, sql):
        """Run a SQL query and return its sorted rows."""
        return sort_rows(self.connection.execute(sql).fetchall())

    def assert_agrees(self, job_name, result):
        """Assert that the Arrow table ``result`` has the same rows as the job's reference query."""
        cursor = self.connection.execute(crosscheck.load_job_queries()[job_name])
        columns = [description[0] for description in cursor.description]
        expected = sort_rows(cursor.fetchall())
        assert columns == [name for name in result.column_names if name != "order_key"]
        actual = sort_rows(
            zip(*(result[name].to_pylist() for name in columns), strict=True)
        )
        assert len(actual) == len(expected)
        mismatches = [
            (a, b)
            for a, b in zip(actual, expected, strict=True)
            if not _rows_match(a, b)
        ]
        assert not mismatches, mismatches[:3]


def _rows_match(actual, expected):
    return all(
        (
            math.isclose(a, b, abs_tol=1e-9)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
