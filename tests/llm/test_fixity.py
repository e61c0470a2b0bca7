"""Tests for WARC file I/O and fixity audits of deliberately corrupted replicas."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
import pytest

from starmart.llm.fixity import MerkleTrees
from starmart.llm.jobs import audit_replicas
from starmart.llm.warc import index_records, read_records, write_archive
from tests.llm.support import make_dataframe, generate_text
from tests.support import sort_rows, collect_sorted_rows

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
PAGES = [
    *(
        (n, f"https://example.org/{n}", f"<p>é {generate_text(n, 30)}\r\n\r\n</p>")
        for n in range(200)
    ),
    (200, "https://example.org/long", generate_text(200, 20_000)),
    (201, "https://example.org/a b\r\n", ""),
    (None, None, None),
    (None, None, None),
]
FIRST = "pages-000000.warc"
SECOND = "pages-000001.warc"


def parse_records(data):
    """Yield the offset, length, URI and payload of each record, delimited by Content-Length."""
    offset = 0
    while offset < len(data):
        start = data.index(b"\r\n\r\n", offset) + 4
        version, *lines = data[offset : start - 4].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        end = start + int(headers["Content-Length"])
        assert version == "WARC/1.1" and data[end : end + 4] == b"\r\n\r\n"
        assert re.fullmatch(r"<urn:uuid:[-0-9a-f]{36}>", headers["WARC-Record-ID"])
        yield offset, end + 4 - offset, headers["WARC-Target-URI"], data[
            start:end
        ].decode()
        offset = end + 4


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that splits every input file across several tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    return session


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("written") / "archive"
    pages = (
        make_dataframe(spark, PAGES, PAGE_SCHEMA)
        .coalesce(1)
        .sortWithinPartitions("page_id")
    )
    write_archive(pages, str(archive_dir), "2024-05-01T00:00:00Z", records_per_file=150)
    return {path.name: path.read_bytes() for path in archive_dir.glob("*.warc")}


def write_and_read_records(session, archive_dir, files):
    Path(archive_dir).mkdir()
    for name, data in files.items():
        (archive_dir / name).write_bytes(data)
    return read_records(session, str(archive_dir))


def build_merkle_trees(session, tmp_path, **replicas):
    records = {
        name: write_and_read_records(session, tmp_path / name, files)
        for name, files in replicas.items()
    }
    return MerkleTrees.of(records, range_bytes=2048, fanout=8)


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 0x80]) + data[offset + 1 :]


def test_archive_contains_every_page(files):
    payloads = [
        payload for data in files.values() for *_, payload in parse_records(data)
    ]
    assert sorted(payloads) == sorted(html or "" for *_, html in PAGES)


def test_index_offsets_are_correct_across_file_splits(session, files, tmp_path):
    index = index_records(
        write_and_read_records(session, tmp_path / "my archive", files)
    )
    expected = [
        (name, *record[:3])
        for name, data in files.items()
        for record in parse_records(data)
    ]
    assert collect_sorted_rows(index, "file", "offset", "length", "uri") == sorted(
        expected
    )


def test_majority_vote_finds_corrupt_record_from_mismatched_branch_only(
    session, files, tmp_path
):
    offset, length, uri, _ = list(parse_records(files[FIRST]))[77]
    corrupted_files = {**files, FIRST: flip_bit(files[FIRST], offset + length - 20)}
    trees = build_merkle_trees(session, tmp_path, a=corrupted_files, b=files, c=files)
    assert collect_sorted_rows(
        audit_replicas(session, str(tmp_path))
    ) == collect_sorted_rows(trees.findings())
    assert collect_sorted_rows(trees.findings()) == [
        ("a", FIRST, offset, length, uri, "altered")
    ]
    assert trees.suspect_leaves().count() < 3 * 8
    assert trees.roots().select("file", "root").distinct().count() == 3


def test_distinguishes_missing_unexpected_and_moved_records(session, files, tmp_path):
    *_, missing, moved, last = parse_records(files[FIRST])
    spliced = files[FIRST][: missing[0]] + files[FIRST][moved[0] :]
    trees = build_merkle_trees(
        session,
        tmp_path,
        origin=files,
        copy={FIRST: spliced, SECOND: b"", "junk": b"\xff"},
    )
    assert collect_sorted_rows(trees.findings().drop("replica")) == sort_rows(
        [
            (FIRST, *missing[:3], "missing"),
            *(
                (FIRST, offset - missing[1], size, uri, "moved")
                for offset, size, uri, _ in (moved, last)
            ),
            *(
                (SECOND, *record[:3], "missing")
                for record in parse_records(files[SECOND])
            ),
            ("junk", 0, 1, None, "unexpected"),
        ]
    )


def test_locates_corruption_at_any_byte_offset(spark, files, tmp_path):
    data = files[FIRST][: list(parse_records(files[FIRST]))[3][0]]
    boundary = list(parse_records(data))[1][0]
    offsets = [0, 7, 60, *range(boundary - 6, boundary + 10), len(data) - 1]
    intact_files = {str(offset): data for offset in offsets}
    trees = build_merkle_trees(
        spark,
        tmp_path,
        a=intact_files,
        b={str(offset): flip_bit(data, offset) for offset in offsets},
    )
    findings = collect_sorted_rows(trees.findings(), "file", "offset", "length")
    assert {
        name
        for name, offset, length in findings
        if offset <= int(name) < offset + length
    } == set(intact_files)


def test_intact_and_empty_archives_have_no_findings(spark, files, tmp_path):
    assert (
        collect_sorted_rows(
            build_merkle_trees(spark, tmp_path, a=files, b=files).findings()
        )
        == []
    )
    write_archive(
        make_dataframe(spark, [], PAGE_SCHEMA),
        f"{tmp_path}/empty",
        "2024-05-01T00:00:00Z",
    )
    empty_records = read_records(spark, f"{tmp_path}/empty")
    assert (
        collect_sorted_rows(
            MerkleTrees.of({"a": empty_records, "b": empty_records}).findings()
        )
        == []
    )
