"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the previous stage's full output. All but
the last preserve the columns of ``docs``. ``data_dir`` contains the ``labels`` and ``benchmark``
tables. Every stage returns an empty result for an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.cli import main
from starmart.llm.corpus import read_table
from starmart.llm.decontamination import drop_contaminated
from starmart.llm.jobs import build_packing_layout, train_toxicity_model
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.toxicity import drop_toxic
from starmart.session import materialize_as_table


def filter_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a model on the corpus labels and drop toxic documents. Null text is scored as empty."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents that lose all their words, and update ``n_chars``."""
    deduped_docs = remove_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_docs
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_docs.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark. Null text never matches."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows into sequences, returning one row per chunk. Null text is treated as empty."""
    return build_packing_layout(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
