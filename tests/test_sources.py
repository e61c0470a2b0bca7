"""Tests for file ingestion, table writes and shared storage."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from starmart.plans.jobs import load_extract_folder, load_staging
from starmart.session import (
    materialize,
    resolve_output_dir,
    run_concurrently,
    get_scratch_dir,
)
from starmart.sources.keyed import KeyedTable
from starmart.sources.paths import StoragePath
from starmart.sources.schemas import STORE_AREAS
from starmart.sources.staging import Staging
from starmart.sources.tables import Table
from starmart.sources.text_files import MalformedTextError, TextFiles, read_delimited
from tests.support import (
    Crosscheck,
    list_parquet_files,
    collect_sorted_rows,
    fail_after_renames,
)

CSV_LINE = 'S1; "Içara" ;A1;;Sul;1.000;0.5'
EXPECTED_FIELDS = ("S1", ' "Içara" ', "A1", "", "Sul", "1.000", "0.5")


def test_files_on_disk_are_loaded_or_quarantined_with_line_numbers(spark, tmp_path):
    csv_text = "\r\n".join(
        [
            STORE_AREAS.header,
            "",
            "cut;short",
            STORE_AREAS.header,
            CSV_LINE,
            f"{CSV_LINE};",
        ]
    )
    contents = {
        "store_area/good one+1%.csv": csv_text.encode("utf-8-sig"),
        "store_area/latin.csv": csv_text.encode("latin-1"),
        "store_area/headless.csv": CSV_LINE.encode(),
        "store_area/empty.csv": b"",
        "store/latin.csv": csv_text.encode(),
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    files = TextFiles(spark, str(tmp_path))

    assert collect_sorted_rows(files.loaded_rows(STORE_AREAS)) == [
        ("good one+1%.csv", 5, *EXPECTED_FIELDS)
    ]
    assert collect_sorted_rows(files.loaded_rows(STORE_AREAS), "store_code") == [
        ("S1",)
    ]
    assert collect_sorted_rows(files.quarantined()) == [
        ("empty.csv", "store_area", None, "bad_header", None),
        ("good one+1%.csv", "store_area", 3, "bad_field_count", b"cut;short"),
        (
            "good one+1%.csv",
            "store_area",
            6,
            "bad_field_count",
            f"{CSV_LINE};".encode(),
        ),
        ("headless.csv", "store_area", None, "bad_header", None),
        ("latin.csv", "store", None, "bad_header", None),
        ("latin.csv", "store_area", None, "bad_encoding", None),
    ]


def test_validation_and_line_numbers_are_per_file_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines = [STORE_AREAS.header, *(f"{line_no};;;;;;0.5" for line_no in range(2, 1000))]
    (tmp_path / "in/store_area").mkdir(parents=True)
    (tmp_path / "in/store_area/sound.csv").write_text("\n".join(lines))
    (tmp_path / "in/store_area/spoilt.csv").write_bytes(
        "\n".join([*lines, CSV_LINE]).encode("latin-1")
    )
    assert collect_sorted_rows(
        load_extract_folder(session, f"{tmp_path}/in", str(tmp_path))
    ) == [
        ("sound.csv", "store_area", "loaded", 998, 0, 499),
        ("spoilt.csv", "store_area", "bad_encoding", 0, 0, None),
    ]
    staged_df = spark.read.parquet(f"{tmp_path}/staging/stg_store_area.parquet")
    assert staged_df.filter("store_code != line_no").isEmpty()


def test_load_staging_is_idempotent(spark, awkward_data, tmp_path):
    for _ in range(2):
        load_summary = load_staging(spark, awkward_data, str(tmp_path)).toArrow()
    duckdb = Crosscheck(awkward_data)
    duckdb.assert_agrees("load_staging", load_summary)
    expected_rows = duckdb.rows(
        "SELECT * EXCLUDE (file_name, line_no) FROM extract_order"
    )
    assert (
        collect_sorted_rows(Staging(spark, f"{tmp_path}/staging")["stg_order"])
        == expected_rows
    )


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_bulk_reader_preserves_raw_text(spark, tmp_path, encoding):
    (tmp_path / "sheet.csv").write_text(f"{STORE_AREAS.header}\n{CSV_LINE}\n", encoding)
    assert collect_sorted_rows(
        read_delimited(spark, str(tmp_path), STORE_AREAS, encoding)
    ) == [EXPECTED_FIELDS]


@pytest.mark.parametrize(
    ("lines", "encoding"),
    [
        ([CSV_LINE, CSV_LINE], "utf-8"),
        ([STORE_AREAS.header, "cut;short"], "utf-8"),
        ([STORE_AREAS.header, f"stray;{CSV_LINE}"], "utf-8"),
        ([STORE_AREAS.header, CSV_LINE], "latin-1"),
    ],
)
def test_bulk_reader_rejects_malformed_text_despite_column_pruning(
    spark, tmp_path, lines, encoding
):
    (tmp_path / "stg_store_area.csv").write_text("\n".join(lines), encoding)
    with pytest.raises(MalformedTextError, match="stg_store_area.csv"):
        Staging(spark, str(tmp_path))["stg_store_area"].select("store_code").collect()


@pytest.fixture
def table(spark, tmp_path):
    table = Table(
        spark, f"{tmp_path}/numbers", "id bigint, part int", partition_by=["part"]
    )
    table.replace(spark.range(0, 3, 1, 1).selectExpr("id", "id AS part"))
    return table


def move_partition_one_to_two(table):
    moved_df = table.read().filter("part > 0").selectExpr("id", "2 AS part")
    table.rewrite(moved_df, ["part=1", "part=2"])


def test_rewrite_empties_partitions_and_leaves_others_untouched(table, tmp_path):
    files_before = list_parquet_files(f"{table.path}/part=0")
    move_partition_one_to_two(table)
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 2), (2, 2)]
    assert list_parquet_files(f"{table.path}/part=0") == files_before
    assert [path.name for path in tmp_path.iterdir() if path.is_dir()] == ["numbers"]


@pytest.mark.parametrize("renames", range(3))
def test_recover_completes_interrupted_rewrite_exactly_once(table, spark, renames):
    with fail_after_renames(renames), pytest.raises(InterruptedError):
        move_partition_one_to_two(table)
    table.recover()
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 2), (2, 2)]
    table.rewrite(spark.sql("SELECT 9 AS id, 2 AS part"), ["part=2"])
    table.recover()
    assert collect_sorted_rows(table.read()) == [(0, 0), (9, 2)]


def test_interrupted_rewrite_is_not_applied_to_replaced_table(table, spark):
    with fail_after_renames(0), pytest.raises(InterruptedError):
        move_partition_one_to_two(table)
    table.replace(spark.sql("SELECT 9 AS id, 2 AS part"))
    table.recover()
    assert collect_sorted_rows(table.read()) == [(9, 2)]


@pytest.mark.parametrize("renames", range(4))
def test_recover_commits_all_rows_and_progress_of_interrupted_append(
    table, spark, renames
):
    table.append(table.read().limit(0), [6])
    with fail_after_renames(renames), pytest.raises(InterruptedError):
        table.append(spark.range(3, 5, 1, 1).selectExpr("id", "id AS part"), [7, 8])
    table.recover()
    assert (collect_sorted_rows(table.read()), table.progress()) == (
        [(n, n) for n in range(5)],
        (7, 8),
    )


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="on purpose"):
        table.replace(table.read().withColumn("id", F.raise_error("failed on purpose")))
    table.recover()
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1), (2, 2)]


def test_replace_retains_files_written_by_another_run(table, spark, tmp_path):
    original_files = {Path(path).name for path in list_parquet_files(table.path)}
    with mock.patch.object(type(spark.sparkContext), "applicationId", "a-later-run"):
        Table(spark, table.path, "id bigint").replace(spark.range(1))
    assert {
        Path(path).name for path in list_parquet_files(tmp_path / "_retired")
    } == original_files


def test_keyed_table_reads_are_consistent_across_merges_and_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, f"{tmp_path}/keyed", "value int, name string", "name"
    )
    initial_df = spark.sql("VALUES (1, 'twice'), (2, 'twice'), (3, 'stays'), (4, NULL)")
    keyed_table.replace(initial_df.toDF("value", "name"))
    keyed_table.append(keyed_table.read().limit(0), progress=[3])
    base_files = list_parquet_files(keyed_table.path)
    with mock.patch("starmart.sources.keyed.MERGES_PER_FOLDER", 2):
        for values in ("(5, 'twice'), (6, 'new')", "(7, 'new')", "(8, 'twice')"):
            keyed_table.merge(spark.sql(f"VALUES {values}").toDF("value", "name"))
    assert collect_sorted_rows(keyed_table.read()) == [
        (3, "stays"),
        (4, None),
        (7, "new"),
        (8, "twice"),
    ]
    assert (
        base_files < list_parquet_files(keyed_table.path)
        and keyed_table.changes.read().count() == 3
    )

    with mock.patch("starmart.sources.keyed.COMPACTION_BYTES", 0):
        keyed_table.merge(spark.sql("SELECT 9 AS value, 'new' AS name"))
    compacted_df = spark.read.parquet(keyed_table.path)
    assert collect_sorted_rows(compacted_df) == [
        (3, "stays"),
        (4, None),
        (8, "twice"),
        (9, "new"),
    ]
    assert keyed_table.progress() == (3,)


def test_directory_name_is_not_treated_as_glob_pattern(spark, tmp_path):
    directory = StoragePath(spark, f"{tmp_path}/[a]{{b}}*")
    assert directory.children() == []
    for name in ("_one", "two"):
        (directory / name).touch()
    assert [child.name for child in directory.children("_")] == ["_one"]


def test_append_ignores_temporary_files_from_killed_job(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/numbers", "id bigint")
    table.replace(spark.range(1))
    spark.range(1, 2).write.parquet(f"{table.path}/_temporary/0/task_0_0000_m_000099")
    table.append(spark.range(1, 2))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_replace_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Table(spark, f"{tmp_path}/numbers", "id bigint").replace(spark.range(1))
    assert (tmp_path / "numbers" / "notes.txt").read_text() == "keep"


def test_runs_get_unique_output_dirs_under_checkpoint_dir(spark, tmp_path):
    materialize(spark.range(1))
    settings = {"spark.checkpoint.dir": str(tmp_path)}
    session = mock.Mock(sparkContext=spark.sparkContext, conf=settings)
    output_dirs = {Path(resolve_output_dir(session, None)) for _ in range(2)}
    assert [output_dir.parent for output_dir in output_dirs] == [tmp_path, tmp_path]


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    context = mock.Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock.Mock(sparkContext=context, conf={}))


def test_failing_step_does_not_cancel_concurrent_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
