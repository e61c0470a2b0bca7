"""Test deterministic jobs against DuckDB reference queries on valid, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from starmart import crosscheck
from starmart.catalog import JOBS
from tests.support import Crosscheck

CROSSCHECKED_JOBS = [name for name in JOBS if name in crosscheck.load_job_queries()]
OTHER_JOBS = [
    name for name in JOBS if name not in (*CROSSCHECKED_JOBS, "load_extract_folder")
]
JOBS_WITH_FIXED_ROWS = ("publish_reports", "ask_warehouse")
SCENARIOS = [
    ("spark", "small_data"),
    ("cluster_like", "awkward_data"),
    ("spark", "empty_data"),
]

# Output schema per job: the column names, order and types that downstream consumers rely on.
_COLUMNS_FILE = Path(__file__).with_name("result_columns.txt")
RESULT_COLUMNS = dict(
    line.split(": ") for line in _COLUMNS_FILE.read_text().splitlines()
)


@pytest.fixture(scope="module", params=SCENARIOS, ids="-".join)
def scenario(request):
    """Run the selected jobs concurrently and yield the dataset's Crosscheck and the job futures."""
    spark, data_dir = map(request.getfixturevalue, request.param)
    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    )
    selected_jobs = dict.fromkeys(
        params["job"] for params in test_params if params["scenario"] == request.param
    )

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield Crosscheck(data_dir), {
        name: pool.submit(run_job, name) for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CROSSCHECKED_JOBS)
def test_job_matches_duckdb(scenario, job):
    duckdb, futures = scenario
    duckdb.assert_agrees(job, futures[job].result())


@pytest.mark.parametrize("job", OTHER_JOBS)
def test_job_without_reference_query_returns_rows_when_orders_exist(scenario, job):
    duckdb, futures = scenario
    has_orders = duckdb.rows("SELECT count(*) > 0 FROM stg_order") == [(True,)]
    assert (futures[job].result().num_rows > 0) == (
        has_orders or job in JOBS_WITH_FIXED_ROWS
    )


@pytest.mark.parametrize("job", RESULT_COLUMNS)
def test_job_returns_expected_schema(scenario, job):
    _, futures = scenario
    schema = from_arrow_schema(futures[job].result().schema, prefer_timestamp_ntz=True)
    columns = [f"{field.name} {field.dataType.simpleString()}" for field in schema]
    assert columns == RESULT_COLUMNS[job].split(", ")
