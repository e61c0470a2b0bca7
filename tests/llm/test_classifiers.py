"""Tests for the quality and toxicity classifiers on held-out labels and synthetic patterns."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from starmart.llm import jobs
from starmart.llm.quality import dual_coordinate_descent, fit_quality, quality_score
from starmart.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, toxicity_score
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    make_dataframe,
    generate_text,
    with_extra_columns,
)
from tests.support import sort_rows, collect_sorted_rows

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "mark": pa.int32()})
JOBS = [(jobs.score_quality, "quality", 3, 1), (jobs.score_toxicity, "toxic", 4, 2)]


def is_in_holdout_fold(doc_ids, num_folds, fold):
    return doc_ids.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds == fold
    )


@pytest.mark.parametrize(("job", "label", "folds", "fold"), JOBS)
def test_predicts_holdout_labels_without_leakage(
    spark, medium_data, tmp_path, job, label, folds, fold
):
    scores = job(spark, medium_data).toPandas().sort_values("doc_id", ignore_index=True)
    labels = pd.read_parquet(f"{medium_data}/labels.parquet")
    assert scores.held_out.equals(is_in_holdout_fold(scores.doc_id, folds, fold))
    holdout = scores[scores.held_out].merge(labels)
    recalls = (holdout.predicted == holdout[label]).groupby(holdout[label]).mean()
    assert recalls.mean() > {"quality": 0.97, "toxic": 0.8}[label]

    flipped = labels[label].mask(
        is_in_holdout_fold(labels.doc_id, folds, fold), 1 - labels[label]
    )
    labels.assign(**{label: flipped}).to_parquet(tmp_path / "labels.parquet")
    texts = pd.read_parquet(
        f"{medium_data}/documents.parquet", columns=["doc_id", "text"]
    )
    texts[::-1].to_parquet(tmp_path / "documents.parquet", index=False)
    rerun_scores = (
        job(spark, str(tmp_path)).toPandas().sort_values("doc_id", ignore_index=True)
    )
    pd.testing.assert_frame_equal(rerun_scores, scores)


def test_coordinate_descent_maximizes_margin():
    features = [np.array([0]), np.array([1])] * 5
    weights = dual_coordinate_descent(
        np.array([1.0, -1.0]), 10.0, features, np.array([1, 0] * 5)
    )
    assert weights == pytest.approx([1, 1, 0], abs=0.1)


def test_sharded_quality_model_detects_repetition_of_unseen_words(cluster_like):
    def make_text(seed):
        words = generate_text(seed, 40, vocabulary=10**9).split(" ")
        return " ".join(
            words if seed % 3 else [word for word in words[:5] for _ in range(8)]
        )

    corpus = make_documents(cluster_like, [(n, make_text(n)) for n in range(300)])
    labels = make_dataframe(
        cluster_like, [(n, min(n % 3, 1)) for n in range(300)], LABEL_SCHEMA
    )
    model = fit_quality(corpus, labels, "mark", shard_size=10_000)
    assert all(
        (model.score_text(make_text(n).encode()) >= 0.5) == bool(n % 3)
        for n in range(300, 400)
    )


@pytest.mark.parametrize(("factors", "accuracies"), [(8, (0.97, 1)), (0, (0, 0.8))])
def test_learning_term_interactions_requires_latent_factors(spark, factors, accuracies):
    # Synthetic toxicity: each of two epithets is toxic for one group and harmless for the other.
    def make_example(seed):
        epithet, group = random.Random(seed).choices([0, 1], k=2)
        pair = f"{['grubby', 'soggy'][epithet]} {['elves', 'trolls'][group]}"
        return f"{generate_text(-seed - 0.5, 6)} {pair}", int(epithet == group)

    corpus = make_documents(spark, [(n, make_example(n)[0]) for n in range(2000)])
    labels = make_dataframe(
        spark, [(n, make_example(n)[1]) for n in range(2000)], LABEL_SCHEMA
    )
    model = fit_toxicity(corpus, labels, "mark", factors, shard_size=70_000)
    holdout = map(make_example, range(2000, 2400))
    accuracy = np.mean(
        [(model.score_text(text.encode()) >= 0.5) == label for text, label in holdout]
    )
    assert accuracies[0] <= accuracy <= accuracies[1]


def test_learns_interactions_of_individually_neutral_terms_in_long_texts(spark):
    # Synthetic toxicity: each epithet is toxic for one group. Each of the eight words appears in
    # 25% of the clean texts and 25% of the toxic ones, and over 100 other words are more frequent.
    epithets = ["icky", "drab", "daft", "smug"]
    groups = ["orcs", "imps", "ents", "elves"]

    def make_example(n):
        epithet, group = n % 4, n // 4 % 4
        return f"{epithets[epithet]} {generate_text(n, 300)} {groups[group]}", int(
            epithet == group
        )

    corpus = make_documents(spark, [(n, make_example(n)[0]) for n in range(6400)])
    labels = make_dataframe(
        spark, [(n, make_example(n)[1]) for n in range(6400)], LABEL_SCHEMA
    )
    model = fit_toxicity(corpus, labels, "mark", shard_size=1_000_000)
    holdout = map(make_example, range(6400, 6800))
    accuracy = np.mean(
        [(model.score_text(text.encode()) >= 0.5) == label for text, label in holdout]
    )
    assert accuracy >= 0.97


def test_learns_rare_toxic_term_from_few_examples(spark):
    # Synthetic toxicity: one insult is frequent and the other has only three labeled examples.
    insults = {n: "grubby" for n in range(0, 300, 5)} | dict.fromkeys(
        [1, 2, 3], "zounderkite"
    )
    corpus = make_documents(
        spark,
        [(n, f"{generate_text(n, 100)} {insults.get(n, '')}") for n in range(300)],
    )
    labels = make_dataframe(
        spark, [(n, int(n in insults)) for n in range(300)], LABEL_SCHEMA
    )
    model = fit_toxicity(corpus, labels, "mark")
    for text in (generate_text(n, 100) for n in range(300, 320)):
        assert model.score_text(text.encode()) < THRESHOLD
        assert model.score_text(f"{text} zounderkite".encode()) >= THRESHOLD


@pytest.mark.parametrize(
    ("fit", "score", "untaught"),
    [(fit_quality, quality_score, 0.5), (fit_toxicity, toxicity_score, 0.0)],
)
def test_edge_case_rows_and_labels_produce_valid_scores(spark, fit, score, untaught):
    def fit_and_score(rows, labels):
        corpus = make_documents(spark, rows)
        model = fit(corpus, make_dataframe(spark, labels, LABEL_SCHEMA), "mark")
        return [value for (value,) in collect_sorted_rows(corpus.select(score(model)))]

    invalid_labels = [(None, 1), (9004, None), (9007, 7), (404, 1)]
    assert fit_and_score(EDGE_CASE_DOCUMENTS, invalid_labels) == [untaught] * len(
        EDGE_CASE_DOCUMENTS
    )
    one_class_scores = fit_and_score(
        EDGE_CASE_DOCUMENTS, [(9001, 1), (9005, 1), (9005, 0), (9006, 1)]
    )
    assert len(one_class_scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0.5 < value <= 1 for value in one_class_scores
    )
    assert fit_and_score([], []) == []


def test_detects_toxic_word_at_end_of_very_long_text(spark):
    corpus = [
        (n, f"{generate_text(n, 20 + n)} {'grubby' if n % 5 == 0 else ''}")
        for n in range(300)
    ]
    labels = make_dataframe(
        spark, [(n, int(n % 5 == 0)) for n in range(300)], LABEL_SCHEMA
    )
    model = fit_toxicity(make_documents(spark, corpus), labels, "mark")
    clean_rows = [(1, generate_text(1, 50_000)), *EDGE_CASE_DOCUMENTS]
    filtered = drop_toxic(
        make_documents(
            spark, [*clean_rows, (2, f"{generate_text(2, 50_000)} Grubby!")]
        ),
        model,
    )
    assert collect_sorted_rows(filtered) == sort_rows(with_extra_columns(clean_rows))
