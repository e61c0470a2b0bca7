"""Test the pipeline and job entry points on a synthetic corpus with a case for each stage."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmart.llm import jobs
from starmart.llm.corpus import read_table
from starmart.session import materialize_as_table
from tests.llm.support import CONFLICTING_COLUMNS, generate_text
from tests.support import collect_sorted_rows

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        **dict.fromkeys(CONFLICTING_COLUMNS, pa.string()),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}
BENCHMARK_ITEM = generate_text(-1, 12, vocabulary=10**6)
FOOTER = "all rights reserved by nobody in particular"

CLEAN_DOCS = [(n, f"{generate_text(n, 60)}\n{FOOTER}") for n in range(100)]
TOXIC_DOCS = [
    (100 + n, f"{generate_text(100 + n, 60)} grubby\n{FOOTER}") for n in range(30)
]
COPY = (200, CLEAN_DOCS[5][1])
SHOUTED_COPY = (201, generate_text(6, 60).upper())
CONTAMINATED_DOC = (202, f"{generate_text(202, 60)} {BENCHMARK_ITEM}")
EDGE_CASE_DOCS = [
    (None, generate_text(203, 60)),
    (204, None),
    (205, ""),
    (206, "sent twice"),
    (206, "sent twice"),
]


def write_data_folder(data_dir, documents=(), labels=(), benchmark=()):
    document_rows = [
        (n, text, text and len(text) or None, *CONFLICTING_COLUMNS)
        for n, text in documents
    ]
    for (name, schema), rows in zip(
        SCHEMAS.items(), (document_rows, labels, benchmark), strict=True
    ):
        records = [dict(zip(schema, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    labels = [(n, int(n >= 100)) for n in range(125)]
    corpus = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        COPY,
        SHOUTED_COPY,
        CONTAMINATED_DOC,
        *EDGE_CASE_DOCS,
    ]
    data_dir = write_data_folder(tmp_path, corpus, labels, [(1, BENCHMARK_ITEM)])
    docs, removed_ids = read_table(spark, data_dir, "documents"), {}
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_docs, docs = docs, materialize_as_table(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        removed_ids[name] = [
            n
            for (n,) in collect_sorted_rows(
                input_docs[["doc_id"]].exceptAll(docs[["doc_id"]])
            )
        ]
    assert removed_ids == {
        "toxicity": [n for n, _ in TOXIC_DOCS],
        "line_dedup": [COPY[0]],
        "simhash_near_dedup": [SHOUTED_COPY[0], 205, 206],
        "benchmark_decontamination": [CONTAMINATED_DOC[0]],
    }
    retained_rows = collect_sorted_rows(docs, "doc_id", "text", "n_chars")
    assert [n for n, text, _ in retained_rows if FOOTER in (text or "")] == [0]
    assert all(n_chars == len(text) for _, text, n_chars in retained_rows if text)
    assert collect_sorted_rows(pack(spark, docs, data_dir), "doc_id") == [
        row[:1] for row in retained_rows
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, write_data_folder(tmp_path)))
        == []
    )


def digest(text):
    return sha256(text.encode()).hexdigest()


# The password and addresses are synthetic test data.
@pytest.mark.parametrize(
    ("job", "text", "columns", "values"),
    [
        (
            jobs.simhash_groups,
            None,
            "fingerprint:string,component_id:bigint",
            ("0" * 16, 1),
        ),
        (
            jobs.pack_sequences,
            None,
            "piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
            "sequence_id:bigint,offset:bigint",
            (0, 0, 1, zlib.crc32(bytes(4)), 0, 0),
        ),
        (
            jobs.scan_secrets,
            "é password: not-a-real-one",
            "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
            (1, 0, 0, digest("assign:2:26"), "assign:2:26"),
        ),
        (
            jobs.scan_personal_data,
            "10.0.0.1 a@b.example",
            "n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
            "base_sha256:string,spans:string",
            (1, 1, 0, 0, digest("email:9:20,ip:0:8"), "email:9:20,ip:0:8"),
        ),
        (
            jobs.benchmark_overlap,
            "One, two; three. Four",
            "n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean",
            (4, 3, 2, digest("10,9"), True),
        ),
    ],
)
def test_entry_points_return_expected_schema_and_values(
    spark, tmp_path, job, text, columns, values
):
    benchmark_items = [(9, "one two"), (10, "two three")]
    result = job(
        spark, write_data_folder(tmp_path, [(1, text)], benchmark=benchmark_items)
    )
    assert result.schema.simpleString() == f"struct<doc_id:bigint,{columns}>"
    assert collect_sorted_rows(result) == [(1, *values)]
