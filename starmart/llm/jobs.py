"""Job entry points, each of which runs one corpus operator on a full table in ``data_dir``."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import packing, personal_data, search, secret_scan
from starmart.llm.corpus import read_table
from starmart.llm.decontamination import detect_contamination
from starmart.llm.fixity import MerkleTrees
from starmart.llm.line_dedup import deduplicate_lines_with_stats
from starmart.llm.quality import fit_quality, quality_score
from starmart.llm.simhash import find_near_duplicate_groups
from starmart.llm.spans import format_spans, total
from starmart.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, toxicity_score
from starmart.llm.training import in_fold
from starmart.llm.warc import read_records
from starmart.session import materialize_as_table
from starmart.sources.paths import StoragePath

TOKENIZER_FILE = "byte_bpe_50k.json"

# The fold held out from each classifier's training, as (number of folds, remainder).
QUALITY_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (4, 2)

QUANTIZATION_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near duplicates."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning a row and checksum per chunk."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a third of the labels held out."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(*QUALITY_HOLDOUT)
    model = fit_quality(
        documents, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _predict_holdout(documents, is_holdout, quality_score(model), threshold=0.5)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials and high-entropy tokens in every document."""
    findings = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(findings, secret_scan.BASE_KINDS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every fiftieth embedding."""
    quantized = search.quantize("embedding", QUANTIZATION_SCALE)
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    index = materialize_as_table(search.build_index(vectors))
    return search.top_k(
        index,
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NUM_NEIGHBOURS,
    )


def audit_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate corruption in a web archive, treating each directory in ``data_dir`` as a replica."""
    replica_dirs = sorted(StoragePath(spark, data_dir).children(), key=str)
    replicas = {path.name: read_records(spark, str(path)) for path in replica_dirs}
    return MerkleTrees.of(replicas).findings()


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of the labels held out."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(documents, read_table(spark, data_dir, "labels"))
    return _predict_holdout(
        documents, in_fold(*TOXICITY_HOLDOUT), toxicity_score(model), THRESHOLD
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's text with duplicates of earlier lines removed."""
    return deduplicate_lines_with_stats(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the overlapping words and matched benchmark items for every document."""
    overlaps = detect_contamination(
        *(read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    )
    num_matched_words = total(
        F.transform("spans", lambda span: span["end"] - span["start"])
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        num_matched_words.cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the email and IP addresses, card and phone numbers and other PII in every document."""
    findings = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _build_span_report(findings, personal_data.BASE_KINDS)


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on all labels outside the holdout fold."""
    return fit_toxicity(documents, labels.filter(~in_fold(*TOXICITY_HOLDOUT)))


def build_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in its sequence, with ``ids_crc32`` replacing its token ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks = packing.tokenize_and_chunk(documents, path)
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def _predict_holdout(
    documents: DataFrame, is_holdout: Column, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each document's span count per base kind, a digest of base spans, and all spans."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    base_spans = F.filter("spans", lambda span: span["is_base"])
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_spans, base_kinds),
        digest,
        format_spans("spans").alias("spans"),
    )
