"""Shared utilities for the text classifiers: training sets, feature counts and sharded fitting."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import as_text
from starmart.llm.corpus import map_text
from starmart.llm.counting import bucket_counts
from starmart.llm.memory import release_freed_memory
from starmart.operators.lookup import Lookup
from starmart.session import materialize_as_table

# Texts are hashed into 2 ** FEATURE_BITS features, which bounds model and count table sizes.
FEATURE_BITS = 20

# Target number of feature occurrences (four bytes each) per training task.
SHARD_SIZE = 8_000_000
_ROW_OVERHEAD = 50

Featurizer = Callable[[bytes], np.ndarray]
FitFunction = Callable[[list[np.ndarray], np.ndarray], np.ndarray]


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % num_folds`` is ``fold``. False for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class TrainingSet:
    """Materialized ``rows`` with a binary ``label`` and ``features``, plus the class sizes."""

    rows: DataFrame
    class_sizes: tuple[int, int]
    occurrences: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str,
        featurize: Featurizer,
    ) -> TrainingSet:
        """Build a training set from documents whose ``doc_id`` has 0 or 1 in ``labels[label_col]``.

        Examples are deduplicated by text and label, so duplicates carry no extra weight.
        Null ids and null labels are ignored; an id with both labels is labelled 1.
        """
        targets = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        targets = (
            targets.filter("label IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.max("label").alias("label"))
        )
        texts = documents.select("doc_id", as_text("text").alias("text"))
        deduplicated = (
            Lookup(targets, "doc_id").join(texts, "inner").drop("doc_id").distinct()
        )
        features = map_text(featurize, "array<int>").alias("features")
        digest = F.xxhash64("text", "label").alias("digest")
        examples = materialize_as_table(deduplicated.select(digest, "label", features))
        count_exprs = [F.count_if(F.col("label") == value) for value in (0, 1)]
        *class_sizes, occurrences = examples.agg(
            *count_exprs, F.sum(F.size("features"))
        ).first()
        return cls(examples, tuple(class_sizes), occurrences or 0)

    def class_counts(self) -> np.ndarray:
        """Return the document frequency of each feature, with one row per class."""
        examples = self.rows.select("label", "features")
        return bucket_counts(examples, _features_by_class, FEATURE_BITS + 1).reshape(
            2, -1
        )

    def fit_in_shards(
        self, fit_fn: FitFunction, num_params: int, shard_size: int = SHARD_SIZE
    ) -> np.ndarray:
        """Run ``fit_fn(features, labels)`` on hash-partitioned shards and average the parameters.

        Every example is used, and each task holds at most about ``shard_size`` feature occurrences.
        Shard assignment and row order come from a content hash, so task retries are deterministic.
        """
        total_size = self.occurrences + _ROW_OVERHEAD * sum(self.class_sizes)
        num_shards = max(math.ceil(total_size / shard_size), 1)

        def fit_shard(shard: pa.Table) -> pa.Table:
            release_freed_memory()
            shard_params = _to_sparse_table(fit_fn(*_sort_examples_by_digest(shard)))
            release_freed_memory()
            return shard_params

        param_sums = (
            self.rows.withColumn("shard", F.pmod("digest", F.lit(num_shards)))
            .groupBy("shard")
            .applyInArrow(fit_shard, "place bigint, value double")
            .groupBy("place")
            .sum("value")
        )
        indices, values = (column.to_numpy() for column in param_sums.toArrow().columns)
        mean_params = np.zeros(num_params, np.float32)
        mean_params[indices] = values / num_shards
        return mean_params


def _sort_examples_by_digest(shard: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the shard's features (as zero-copy views) and labels, sorted by digest."""
    order = np.argsort(shard["digest"].to_numpy())
    features = []
    for chunk in filter(len, shard["features"].chunks):
        end_offsets = np.cumsum(chunk.value_lengths().to_numpy())
        features += np.split(chunk.flatten().to_numpy(), end_offsets[:-1])
    return [features[row] for row in order], shard["label"].to_numpy()[order]


def _to_sparse_table(parameters: np.ndarray) -> pa.Table:
    indices = np.flatnonzero(parameters)
    return pa.table({"place": indices, "value": parameters[indices].astype(np.float64)})


def _features_by_class(batch: pa.RecordBatch) -> np.ndarray:
    features = batch["features"]
    labels = np.repeat(batch["label"].to_numpy(), features.value_lengths().to_numpy())
    return labels << FEATURE_BITS | features.flatten().to_numpy()
