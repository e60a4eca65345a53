"""A small convolutional network that classifies sequences of hashed words (Kim 2014), in numpy.

A text is an array with one hash, or one row of hashes, per word. A word's vector is the sum of their embeddings, so
words with a common subword share its representation (Bojanowski et al. 2017). K-max pooling keeps each filter's top
activations (Kalchbrenner et al. 2014), which distinguishes a single occurrence of a word from repeated ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

DIMENSIONS = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
POOLING_TOP_K = 4
EPOCHS = 3
LEARNING_RATE = 0.02
WORD_DROPOUT = 0.1

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_POSITIONS_PER_BATCH = 1 << 15
_EVIDENCE_REFINEMENT_STEPS = 2
_EMPTY_HASHES = np.zeros(0, np.uint32)
# Filters are rows of one matrix; narrower filters are zero-padded to the maximum width.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * DIMENSIONS)
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None] * DIMENSIONS
)


@dataclass
class ConvNet:
    """A text classifier with hash embeddings, filters of several widths, k-max pooling and a linear output layer.

    Only hashes seen in at least two training texts have an embedding. Unknown hashes and padding map to the last row,
    which is all zeros.
    """

    buckets: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, texts: Sequence[np.ndarray]) -> list[float]:
        """Return the log-odds of the positive class for each text. A text may be empty."""
        offsets = np.cumsum([len(text) for text in texts[:-1]], dtype=int)
        indices_by_text = np.split(self._rows(np.concatenate(texts)), offsets, axis=1)
        return [self._logit(self._pool(indices)[0]) for indices in indices_by_text]

    def _logit(self, features: np.ndarray) -> float:
        return float(np.vdot(self.weights, features) + self.bias)

    def _rows(self, words: np.ndarray) -> np.ndarray:
        """Look up the embedding index of each hash, with one column per word."""
        hashes = np.atleast_2d(words.T)
        return self.buckets.get_indexer(hashes.ravel()).reshape(hashes.shape)

    def _pool(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k ReLU activations and the embedding indices of their windows, by rank and filter."""
        padded = np.hstack(
            (
                indices,
                np.full((len(indices), POOLING_TOP_K + _MAX_FILTER_WIDTH - 1), -1),
            )
        )
        batch_results = []
        for start in range(0, indices.shape[1] + POOLING_TOP_K, _POSITIONS_PER_BATCH):
            batch = padded[
                :, start : start + _POSITIONS_PER_BATCH + _MAX_FILTER_WIDTH - 1
            ]
            vectors = self.embeddings.take(batch, axis=0).sum(axis=0)
            windows = np.hstack(
                [
                    vectors[i : len(vectors) - _MAX_FILTER_WIDTH + 1 + i]
                    for i in range(_MAX_FILTER_WIDTH)
                ]
            )
            activations, positions = _pop_top_activations(self.filters @ windows.T)
            batch_results.append((activations, start + positions))
        if len(batch_results) > 1:
            activations, positions = map(np.vstack, zip(*batch_results))
            activations, top_indices = _pop_top_activations(activations.T)
            positions = np.take_along_axis(positions, top_indices, axis=0)
        return (
            np.maximum(activations + self.filter_biases, 0),
            padded[:, positions[..., None] + np.arange(_MAX_FILTER_WIDTH)],
        )

    def _learn_from(
        self, indices: np.ndarray, label: bool, learning_rate: float
    ) -> None:
        """Take one gradient descent step on the log loss. Gradients flow only to the windows selected by pooling."""
        features, windows = self._pool(indices)
        step = learning_rate * float(
            (1 + np.tanh(self._logit(features) / 2)) / 2 - label
        )
        activation_steps = (step * self.weights * (features > 0))[..., None]
        inputs = (
            self.embeddings[windows]
            .sum(axis=0)
            .reshape(POOLING_TOP_K, *self.filters.shape)
        )
        # Split each word's update evenly across its subword embeddings.
        embedding_steps = np.tile(
            (activation_steps * self.filters / len(indices)).ravel(), len(indices)
        )
        flat_indices = windows[..., None] * DIMENSIONS + np.arange(DIMENSIONS)
        np.subtract.at(self.embeddings.ravel(), flat_indices.ravel(), embedding_steps)
        self.embeddings[-1] = 0
        self.filters -= (activation_steps * inputs).sum(axis=0) * _FILTER_MASK
        self.filter_biases -= activation_steps.sum(axis=(0, 2))
        self.weights -= step * features
        self.bias -= step


def train(
    texts: Sequence[np.ndarray],
    labels: Sequence[bool],
    epochs: int = EPOCHS,
    seed: int = 0,
) -> ConvNet:
    """Fit a network by stochastic gradient descent. With no training examples, it always predicts negative."""
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels, bool)
    network = _initialize_network(texts, labels, rng)
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
    for i, learning_rate in zip(
        order, np.linspace(LEARNING_RATE, 0, len(order)).tolist()
    ):
        indices = network._rows(texts[i])
        network._learn_from(
            np.where(rng.random(indices.shape[1]) < WORD_DROPOUT, -1, indices),
            labels[i],
            learning_rate,
        )
    return network


def _pop_top_activations(activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's top-k values and positions, by rank. Overwrites them with -inf in `activations`."""
    filter_ids = np.arange(len(activations))
    shape = (POOLING_TOP_K, len(activations))
    values = np.empty(shape, np.float32)
    positions = np.empty(shape, int)
    for rank in range(POOLING_TOP_K):
        positions[rank] = best = activations.argmax(axis=1)
        values[rank], activations[filter_ids, best] = (
            activations[filter_ids, best],
            -np.inf,
        )
    return values, positions


def _initialize_network(
    texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> ConvNet:
    """Initialize small random weights, with word evidence in one embedding dimension read by one filter per width.

    Max pooling propagates gradients to only a few words per text, so a purely random initialization overfits a small
    sample before it finds the predictive words. Wide filters cover a word in several windows, so only their maximum is
    weighted.
    """
    base_rate = (labels.sum() + 0.1) / (len(labels) + 1)
    buckets, evidence = _estimate_word_evidence(texts, labels, base_rate)
    embeddings = rng.standard_normal((len(buckets) + 1, DIMENSIONS), np.float32) * 0.02
    embeddings[:-1, 0], embeddings[-1] = 2 * evidence, 0
    filters = rng.standard_normal(_FILTER_MASK.shape, np.float32) * 0.1
    weights = rng.standard_normal((POOLING_TOP_K, len(filters)), np.float32) * 0.1
    filters[::FILTERS_PER_WIDTH, ::DIMENSIONS] = 1 / np.array(FILTER_WIDTHS)[:, None]
    weights[0, ::FILTERS_PER_WIDTH], weights[:, 0] = 0.2, 1
    biases = np.zeros(len(filters), np.float32)
    prior = float(np.log(base_rate / (1 - base_rate)))
    return ConvNet(buckets, embeddings, filters * _FILTER_MASK, biases, weights, prior)


def _estimate_word_evidence(
    texts: Sequence[np.ndarray], labels: np.ndarray, base_rate: float
) -> tuple[pd.Index, np.ndarray]:
    """Return the hashes found in at least two texts, and the probability that each makes a text positive.

    The initial estimate is how far a hash's positive rate exceeds the base rate, using the lower bound of the Wilson
    score interval at three standard deviations. Expectation-maximization steps for a noisy-OR model then down-weight
    words whose texts are explained by stronger ones.
    """
    per_text_hashes = np.concatenate(
        [_EMPTY_HASHES, *(pd.unique(text.ravel()) for text in texts)]
    )
    buckets, n = np.unique(per_text_hashes, return_counts=True)
    buckets, n = pd.Index(buckets[n > 1]), n[n > 1]
    positives = (
        buckets.get_indexer(pd.unique(text.ravel()))
        for text, label in zip(texts, labels)
        if label
    )
    positives = [indices[indices >= 0] for indices in positives]
    indices = np.concatenate([_EMPTY_HASHES, *positives])
    text_ids = np.repeat(np.arange(len(positives)), [*map(len, positives)])
    n_positive = np.bincount(indices, minlength=len(n))
    z = 3
    lower_bound = (
        n_positive
        + z**2 / 2
        - z * np.sqrt(n_positive * (n - n_positive) / n + z**2 / 4)
    ) / (n + z**2)
    probs = np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
    for _ in range(_EVIDENCE_REFINEMENT_STEPS):
        text_probs = -np.expm1(
            np.log1p(-base_rate)
            + np.bincount(text_ids, np.log1p(-probs[indices]), len(positives))
        )
        probs = probs * np.bincount(indices, 1 / text_probs[text_ids], len(n)) / (n + 1)
    return buckets, probs
