"""Quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each n-gram indicator is scaled by the log ratio of its counts in high- and low-quality documents,
computed over the full training set. A linear model with hinge loss is then fitted by dual
coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame

from starmart.llm.corpus import map_text
from starmart.llm.ngrams import distinct_buckets, hash_ngrams, hash_words
from starmart.llm.training import FEATURE_BITS, SHARD_SIZE, TrainingSet, sigmoid

COST = 1.0
SMOOTHING = 1.0

_MAX_EPOCHS = 30
_TOLERANCE = 0.05

# A document on the margin scores 0.88 or 0.12.
_MARGIN_SLOPE = 2.0

# Capitals, digits and all other letters each map to one character class; punctuation is unchanged.
_CHAR_CLASS_HASHES = hash_words(
    [
        (
            b"A"
            if byte.isupper()
            else b"0" if byte.isdigit() else byte if byte < b"a" else b"a"
        )
        for byte in (bytes([value]) for value in range(256))
    ]
)
_CHAR_CLASS_HASHES[list(b"{|}~")] = hash_words([b"{", b"|", b"}", b"~"])
_WORD_REPEAT_HASHES = hash_words([b"<another word>", b"<the same word>"])


def ngram_features(text: bytes) -> np.ndarray:
    """Extract hashed n-gram features from the full text.

    The features are word unigrams and bigrams, character-class trigrams, and patterns of
    consecutive word repetition. The last two generalize to junk made of out-of-vocabulary words.
    """
    words = hash_words(text.lower().split())
    char_classes = _CHAR_CLASS_HASHES[np.frombuffer(text, np.uint8)]
    repeats = _WORD_REPEAT_HASHES[(words[1:] == words[:-1]).astype(np.intp)]
    ngrams = [
        words,
        hash_ngrams(words, 2),
        hash_ngrams(char_classes, 3),
        hash_ngrams(repeats, 6),
    ]
    return distinct_buckets(np.concatenate(ngrams), FEATURE_BITS)


def log_count_ratios(counts: np.ndarray, smoothing: float = SMOOTHING) -> np.ndarray:
    """Return each feature's log ratio of relative frequency in high- vs. low-quality documents.

    Pseudo-counts are proportional to class size, so an unseen feature has a log ratio of zero.
    """
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = (
        counts + 2 * smoothing * class_totals / class_totals.sum()
    ) / class_totals
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def dual_coordinate_descent(
    ratios: np.ndarray, cost: float, features: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Fit a hinge-loss model on the scaled features and return its weights, then its bias."""
    weights = np.zeros(len(ratios), np.float32)
    bias = 0.0
    signs = (2.0 * labels - 1).tolist()
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    all_rows = list(range(len(labels)))
    active_set = all_rows
    for _ in range(_MAX_EPOCHS):
        max_step, near_margin = 0.0, []
        for row in rng.permutation(active_set).tolist():
            indices = features[row].astype(np.intp)
            values = _scale_features(ratios, indices)
            gradient = signs[row] * (float(weights[indices] @ values) + bias) - 1
            dual = min(
                max(duals[row] - gradient / (float(values @ values) + 1), 0.0), cost
            )
            if step := signs[row] * (dual - duals[row]):
                weights[indices] += step * values
                bias, duals[row], max_step = bias + step, dual, max(max_step, abs(step))
            if dual > 0 or gradient < _TOLERANCE:
                near_margin.append(row)
        if max_step < _TOLERANCE and active_set is all_rows:
            break
        # Shrinking heuristic: skip examples far outside the margin until the active set converges.
        active_set = all_rows if max_step < _TOLERANCE else near_margin
    return np.append(weights, bias)


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM: log-count ``ratios`` and ``weights`` per hashed feature, and a ``bias``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score_text(self, text: bytes) -> float:
        """Score a text from 0 to 1; 0.5 or more is high quality. Empty text uses only the bias."""
        indices = ngram_features(text)
        margin = (
            float(self.weights[indices] @ _scale_features(self.ratios, indices))
            + self.bias
        )
        return float(sigmoid(_MARGIN_SLOPE * margin))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    cost: float = COST,
    shard_size: int = SHARD_SIZE,
) -> QualityModel:
    """Train the quality model on all labelled documents selected by :meth:`TrainingSet.of`.

    With no examples, every text scores 0.5; with only one class, scores are biased towards it.
    """
    training_set = TrainingSet.of(documents, labels, label, ngram_features)
    ratios = log_count_ratios(training_set.class_counts())
    fit_shard = partial(dual_coordinate_descent, ratios, cost)
    coefficients = training_set.fit_in_shards(fit_shard, len(ratios) + 1, shard_size)
    return QualityModel(ratios, coefficients[:-1], float(coefficients[-1]))


def quality_score(model: QualityModel) -> Column:
    """Score each row's ``text`` independently, treating null as empty."""
    return map_text(model.score_text, "double")


def _scale_features(ratios: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Scale indicators by their ratios, capping the L2 norm at 1 so long texts are comparable."""
    values = ratios[indices]
    return values / max(float(values @ values) ** 0.5, 1.0)
