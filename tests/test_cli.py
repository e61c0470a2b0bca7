"""Test the command-line interface."""

from __future__ import annotations

from unittest import mock

import pytest

from starmart import cli
from starmart.catalog import JOBS
from starmart.sources.schemas import ORDERS
from starmart.sources.staging import Staging
from tests.support import collect_sorted_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_rejects_unsupported_options():
    with pytest.raises(SystemExit, match="2"):
        cli.main(["area_coverage", "data", "--output-dir", "out"])


def test_fail_if_exits_only_when_rows_match(spark, awkward_data):
    args = ["check_bridge_weights", awkward_data, "--fail-if"]
    with mock.patch.object(cli, "create_session", return_value=spark):
        cli.main([*args, "link_count < 0"])
        with pytest.raises(SystemExit, match="has rows where"):
            cli.main([*args, "status != 'ok'"])


def test_job_writes_tables_and_saves_result(spark, awkward_data, tmp_path):
    output_args = ["--output-dir", str(tmp_path), "--save", f"{tmp_path}/result"]
    with mock.patch.object(cli, "create_session", return_value=spark):
        cli.main(["quarantine_orders", awkward_data, *output_args])
    screened_orders = spark.read.parquet(f"{tmp_path}/screened_orders")
    assert collect_sorted_rows(screened_orders, *ORDERS.columns) == collect_sorted_rows(
        Staging(spark, awkward_data)["stg_order"]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        == screened_orders.filter("refused = 1").count()
    )
