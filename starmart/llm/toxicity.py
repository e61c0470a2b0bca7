"""A toxicity classifier: a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent factor vector, and each pair of terms in a document adds
the dot product of their vectors. The model can therefore learn that two terms are toxic together
but harmless on their own, which a linear model cannot express.

All hashed terms are fitted, with no up-front feature selection. Noise is suppressed by an L1
penalty on the weights and a group lasso penalty on the factor vectors, so only sufficiently
predictive terms get nonzero parameters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame

from starmart.llm.corpus import map_text
from starmart.llm.memory import release_freed_memory
from starmart.llm.ngrams import distinct_buckets, tokenize_words, hash_words
from starmart.llm.training import FEATURE_BITS, SHARD_SIZE, TrainingSet, sigmoid

THRESHOLD = 0.3
FACTORS = 8

# Word prefixes of these byte lengths are also terms, so that inflected forms share features.
STEM_LENGTHS = (4, 5)

# Index of the bias term, which follows the hashed terms and is present in every document.
_BIAS = 1 << FEATURE_BITS

_BATCH_SIZE = 32
_TRIAL_EPOCHS = 2
_MIN_EPOCHS = 4
_MIN_STEPS = 1500
_WEIGHT_LEARNING_RATE = 1.0
_FACTOR_LEARNING_RATE = 0.1
_FACTOR_INIT_SCALE = 0.4
_WEIGHT_DECAY = 1e-4
_FACTOR_DECAY = 1e-2
_TERMS_PER_DRAW = 1 << 15

# Penalties scale with the square root of a term's count, like an uninformative term's gradient.
_WEIGHT_PENALTY = 2.0
_FACTOR_PENALTY = 0.2
# The weight penalty decays smoothly with the term-label G statistic and is halved at this value.
_HALVING_ASSOCIATION = 3.0

_PROBES = 16
_PROBE_PASSES = 4
_PROBE_NOISE = 1.5
_SCALE_PER_DOCUMENT = 8.0
_MIN_SCALE = 0.05


def hashed_terms(text: bytes) -> np.ndarray:
    """Return the distinct hash buckets of all words and word stems in a text."""
    words = set(tokenize_words(text))
    stems = {word[:length] for word in words for length in STEM_LENGTHS}
    return distinct_buckets(hash_words(words | stems), FEATURE_BITS)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine with sparse parameter storage.

    ``slots`` maps each term to its row of ``parameters``: a weight followed by the factors.
    Terms whose parameters are all zero share row 0, which keeps the model small.
    """

    slots: np.ndarray
    parameters: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray) -> ToxicityModel:
        """Build a model from a dense matrix with one row per hashed term and a final bias row."""
        nonzero_rows = np.flatnonzero(parameters.any(axis=1))
        slots = np.zeros(len(parameters), np.int32)
        slots[nonzero_rows] = np.arange(1, len(nonzero_rows) + 1)
        return cls(slots, np.insert(parameters[nonzero_rows], 0, 0, axis=0))

    def score_text(self, text: bytes) -> float:
        """Return the probability that a text is toxic, using only the bias if no term is known."""
        rows = self.parameters.take(
            self.slots[np.append(hashed_terms(text), _BIAS)], axis=0
        )
        sums = np.ones(len(rows), np.float32) @ rows
        squares = np.einsum("ij,ij->j", rows, rows)
        return float(sigmoid(sums[0] + (np.square(sums) - squares)[1:].sum() / 2))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    factors: int = FACTORS,
    shard_size: int = SHARD_SIZE,
) -> ToxicityModel:
    """Train a model on all labelled documents, as selected by :meth:`TrainingSet.of`.

    If there are no toxic examples, every text scores 0, so filtering drops nothing.
    """
    training_set = TrainingSet.of(documents, labels, label, hashed_terms)
    if not training_set.class_sizes[1]:
        return ToxicityModel.of(np.append(np.zeros(_BIAS), -np.inf)[:, None])
    shape = (_BIAS + 1, factors + 1)
    params = training_set.fit_in_shards(
        partial(_fit_shard, factors), math.prod(shape), shard_size
    )
    return ToxicityModel.of(params.reshape(shape))


def toxicity_score(model: ToxicityModel) -> Column:
    """Score the ``text`` column of each row independently, treating null as empty."""
    return map_text(model.score_text, "double")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return documents.filter(toxicity_score(model) < threshold)


class _ShardBatches:
    """A shard's mini-batches, its distinct ``terms`` and their document frequencies, ``counts``."""

    def __init__(self, features: list[np.ndarray]) -> None:
        counts = np.zeros(_BIAS + 1, np.float32)
        self._batches = []
        for rows in np.array_split(
            np.arange(len(features)), math.ceil(len(features) / _BATCH_SIZE)
        ):
            documents = [np.append(features[row], _BIAS) for row in rows]
            terms, columns = np.unique(np.concatenate(documents), return_inverse=True)
            doc_term = np.zeros((len(rows), len(terms)), bool)
            doc_term[
                np.repeat(np.arange(len(rows)), list(map(len, documents))), columns
            ] = True
            counts[terms] += np.bincount(columns)
            self._batches.append(
                (rows, terms.astype(np.int32), np.packbits(doc_term, axis=1))
            )
        self.terms = np.flatnonzero(counts)
        self.counts = counts[self.terms]
        term_to_index = np.cumsum(counts > 0, dtype=np.int32) - 1
        for _, terms, _ in self._batches:
            terms[:] = term_to_index[terms]
        self._random = np.random.default_rng(0)

    def __len__(self) -> int:
        return len(self._batches)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch's row indices, indices into ``terms`` and binary document-term matrix.

        The batch order is reshuffled on every pass.
        """
        for batch_index in self._random.permutation(len(self)):
            rows, term_indices, packed = self._batches[batch_index]
            doc_term = np.unpackbits(packed, axis=1, count=len(term_indices))
            yield rows, term_indices.astype(np.intp), doc_term.astype(np.float32)


class _FtrlOptimizer:
    """FTRL-Proximal optimizer that penalises the L2 norm of each ``values`` row (McMahan, 2011)."""

    def __init__(
        self, values: np.ndarray, rates: np.ndarray, penalties: np.ndarray
    ) -> None:
        self.values = values
        self._rates = rates
        self._penalties = penalties
        self._pulls = values / rates[:, None]
        self._history = np.ones_like(rates)

    def step(
        self, indices: np.ndarray, gradient: np.ndarray, penalties: np.ndarray
    ) -> None:
        """Update the rows at ``indices`` with a batch's gradient and its share of the penalties."""
        rates = self._rates[indices]
        old_norms = self._history[indices]
        new_norms = np.sqrt(
            np.square(old_norms) + _squared_norms(gradient) / gradient.shape[1]
        )
        accumulator = self._pulls.take(indices, axis=0) - gradient
        accumulator += ((new_norms - old_norms) / rates)[:, None] * self.values.take(
            indices, axis=0
        )
        penalties = self._penalties[indices] + penalties
        shrink_factor = np.maximum(
            1 - penalties / (np.sqrt(_squared_norms(accumulator)) + 1e-9), 0
        )
        self._pulls[indices], self._history[indices] = accumulator, new_norms
        self._penalties[indices] = penalties
        self.values[indices] = (
            accumulator * (shrink_factor * rates / new_norms)[:, None]
        )


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _fit_shard(
    factor_count: int, features: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Fit a shard and return dense parameters, allocated only after the training state is freed."""
    terms, weights, factors = _fit_terms(factor_count, features, labels)
    release_freed_memory()
    parameters = np.zeros((_BIAS + 1, factor_count + 1), np.float32)
    parameters[terms, :1], parameters[terms, 1:] = weights, factors
    return parameters.ravel()


def _fit_terms(
    factor_count: int, features: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the residuals of a linear-only model, then fit weights and factors jointly."""
    batches = _ShardBatches(features)
    labels = labels.astype(np.float32)
    damping = 1 + np.square(_g_statistic(batches, labels) / _HALVING_ASSOCIATION)
    weight_reg = (
        _WEIGHT_PENALTY / np.sqrt(batches.counts) / damping * (batches.terms != _BIAS)
    )
    _, residuals = _run_gradient_descent(batches, labels, _TRIAL_EPOCHS, weight_reg)
    scales = _interaction_scales(batches, residuals)

    init_factors = _random_factors(batches.terms, factor_count)
    init_factors *= (_FACTOR_INIT_SCALE * scales)[:, None]
    scales += _MIN_SCALE
    factors = _FtrlOptimizer(
        init_factors, _FACTOR_LEARNING_RATE * scales, np.zeros_like(scales)
    )
    factor_reg = _FACTOR_PENALTY / np.sqrt(batches.counts) / scales
    epochs = max(_MIN_EPOCHS, math.ceil(_MIN_STEPS / len(batches)))
    weights, _ = _run_gradient_descent(
        batches, labels, epochs, weight_reg, factors, factor_reg
    )
    return batches.terms, weights, factors.values


def _random_factors(terms: np.ndarray, factor_count: int) -> np.ndarray:
    """Draw random initial factors for ``terms``, which must be sorted in ascending order.

    A term gets the same values in every shard, so that the fitted factors can be averaged.
    """
    rng = np.random.default_rng(0)
    factors = np.empty((len(terms), factor_count), np.float32)
    for start in range(0, _BIAS + 1, _TERMS_PER_DRAW):
        samples = rng.standard_normal((_TERMS_PER_DRAW, factor_count), np.float32)
        term_slice = slice(*np.searchsorted(terms, [start, start + _TERMS_PER_DRAW]))
        factors[term_slice] = samples[terms[term_slice] - start]
    return factors


def _g_statistic(batches: _ShardBatches, labels: np.ndarray) -> np.ndarray:
    """Compute the G-test statistic between each term and the label."""
    toxic_counts = np.zeros(len(batches.counts))
    for rows, term_indices, doc_term in batches:
        toxic_counts[term_indices] += labels[rows] @ doc_term
    counts = np.array([batches.counts - toxic_counts, toxic_counts])
    class_sizes = counts[:, -1:]
    g_stats = np.zeros_like(batches.counts)
    for observed in (counts, class_sizes - counts):
        expected = observed.sum(axis=0) * class_sizes / len(labels)
        ratio = np.divide(
            observed, expected, out=np.ones_like(expected), where=observed > 0
        )
        g_stats += 2 * (observed * np.log(ratio)).sum(axis=0)
    return g_stats


def _interaction_scales(batches: _ShardBatches, residuals: np.ndarray) -> np.ndarray:
    """Score each term from 0 to 1 by how well its interactions explain the linear residuals.

    If all factors were initialised at the same scale, a pair's signal would be lost among the
    hundreds of other terms in its document. The gradient is therefore probed with random factors,
    and each pass upweights the terms that exceeded the noise level in the previous one. A higher
    scale gives a term larger initial factors and weaker regularization.
    """
    rng = np.random.default_rng(1)
    doc_freqs = batches.counts / len(residuals)
    scales = max_scales = 2 * np.sqrt(doc_freqs * (1 - doc_freqs))
    probes, gradient = np.empty((2, len(doc_freqs), _PROBES), np.float32)
    for _ in range(_PROBE_PASSES):
        rng.standard_normal(dtype=np.float32, out=probes)
        probes *= scales[:, None]
        gradient[:], null_variance = 0, np.zeros_like(doc_freqs)
        for rows, term_indices, doc_term in batches:
            batch_probes = probes.take(term_indices, axis=0)
            doc_lengths = doc_term.sum(axis=1)
            sums = doc_term @ batch_probes
            # Regress out document length, which carries no information about interactions.
            sums -= np.outer(
                doc_lengths, doc_lengths @ sums / (doc_lengths @ doc_lengths)
            )
            scaled_residuals = residuals[rows] / np.sqrt(_squared_norms(sums) + 1)
            gradient[term_indices] += _interaction_gradient(
                doc_term, batch_probes, sums, scaled_residuals
            )
            null_variance[term_indices] += np.square(residuals[rows]) @ doc_term
        noise = (
            _PROBE_NOISE * (null_variance + 1e-9) / (_squared_norms(gradient) + 1e-9)
        )
        # Large factors on many terms of a document would overfit it, so raise the noise threshold.
        while (
            doc_freqs @ (scales := max_scales * np.maximum(1 - noise, 0))
            > _SCALE_PER_DOCUMENT
        ):
            noise *= 1.1
    return scales


def _interaction_gradient(
    doc_term: np.ndarray, factors: np.ndarray, sums: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Compute each term's gradient: the residual-weighted sum of co-occurring terms' factors."""
    return (
        doc_term.T @ (residuals[:, None] * sums)
        - (residuals @ doc_term)[:, None] * factors
    )


def _run_gradient_descent(
    batches: _ShardBatches,
    labels: np.ndarray,
    epochs: int,
    weight_reg: np.ndarray,
    factors: _FtrlOptimizer | None = None,
    factor_reg: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the logistic loss and return the fitted weights and the residuals.

    ``factors`` are updated in place. ``weight_reg`` and ``factor_reg`` are the regularization
    penalties per occurrence of a term.
    """
    counts = batches.counts
    residuals = np.zeros_like(labels)
    init_weights = np.zeros((len(counts), 1), np.float32)
    init_weights[-1] = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    weights = _FtrlOptimizer(
        init_weights, np.full_like(counts, _WEIGHT_LEARNING_RATE), weight_reg * counts
    )
    for _ in range(epochs):
        # All-zero factors have a zero gradient, so their updates can be skipped.
        has_interactions = factors is not None and factors.values.any()
        for rows, term_indices, doc_term in batches:
            batch_weights = weights.values.take(term_indices)
            batch_counts = doc_term.sum(axis=0)
            margins = doc_term @ batch_weights
            if has_interactions:
                batch_factors = factors.values.take(term_indices, axis=0)
                sums = doc_term @ batch_factors
                margins += (
                    _squared_norms(sums) - doc_term @ _squared_norms(batch_factors)
                ) / 2
            residuals[rows] = sigmoid(margins) - labels[rows]
            gradient = (
                residuals[rows] @ doc_term
                + _WEIGHT_DECAY * batch_counts * batch_weights
            )
            weights.step(
                term_indices, gradient[:, None], batch_counts * weight_reg[term_indices]
            )
            if has_interactions:
                gradient = _interaction_gradient(
                    doc_term, batch_factors, sums, residuals[rows]
                )
                gradient += (_FACTOR_DECAY * batch_counts)[:, None] * batch_factors
                factors.step(
                    term_indices, gradient, batch_counts * factor_reg[term_indices]
                )
    return weights.values, residuals
