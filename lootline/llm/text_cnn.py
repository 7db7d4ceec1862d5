"""A convolutional text classifier (Kim, EMNLP 2014) over hashed word embeddings, trained in NumPy.

A word's vector is the sum of the embeddings of its own hash and of its prefixes' hashes, so inflections of a stem
get similar vectors. Filters of several widths are convolved over the whole text, followed by global max pooling and
a logistic output layer.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from lootline.llm.adam import Adam
from lootline.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    get_parent_indices,
    find_sorted_indices,
)
from lootline.llm.words import BY_PUNCTUATION, hash_words, split_words

EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
PREFIX_BYTES = (4, 5, 6, 7, 8)

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_WORDS_PER_BATCH = 1 << 15
_TRAIN_BATCH_SIZE = 32
_DRAWS, _SHARES = 4, 3


def _features(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each distinct word's hashed features (0 for prefixes longer than the word) and each text's word ids.

    The last word is a padding token. Every text is padded with a full window, so even an empty text has one window.
    """
    words = split_words(texts, BY_PUNCTUATION)
    _, offsets, data = words.vocabulary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(words.vocabulary) + 1)
    data = np.frombuffer(bytes(data or b"") + bytes(8), np.uint8)
    leading_bytes = (
        np.lib.stride_tricks.sliding_window_view(data, 8)[offsets[:-1]]
        .view(np.uint64)
        .ravel()
    )
    prefix_hashes = [
        hash_rows(leading_bytes << np.uint64(64 - 8 * size))
        * (np.diff(offsets) >= size)
        for size in PREFIX_BYTES
    ]
    features = np.pad(
        np.column_stack([hash_words(words.vocabulary), *prefix_hashes]),
        ((0, 1), (0, 0)),
    )
    padding = np.full(_MAX_KERNEL_WIDTH, len(words.vocabulary), np.int32)
    return features, [
        np.append(word_ids, padding)
        for word_ids in np.split(words.codes, lengths_to_offsets(words.lengths)[1:])[
            :-1
        ]
    ]


def _estimate_initial_probabilities(
    features: np.ndarray, sequences: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features found in multiple texts, and the probability that each alone makes a text positive.

    Max pooling learns only from the window that a filter selects, which is rarely the informative one after random
    initialisation. These noisy-OR probabilities steer the first filter to it. A single fit would credit only a few
    of a set of co-occurring words, so stems are hashed into subsets that are fitted separately, over several rounds.
    """
    keys, key_indices = np.unique(features, return_inverse=True)
    doc_freqs, positive_bags = np.zeros(len(keys)), []
    for word_ids, label in zip(sequences, labels, strict=True):
        bag = np.unique(key_indices[word_ids])[1:].astype(np.int32)
        doc_freqs[bag] += 1
        if label:
            positive_bags.append(bag)

    text_ids = get_parent_indices(
        np.array([len(bag) for bag in positive_bags], np.int64)
    )
    feature_ids = np.concatenate([np.zeros(0, np.int32), *positive_bags])
    expected_positives = doc_freqs * len(positive_bags) / max(len(labels), 1)
    is_informative = np.bincount(feature_ids, minlength=len(keys)) > np.maximum(
        expected_positives, 1
    )
    stems = np.zeros(len(keys), np.uint64)
    stems[key_indices] = np.where(features[:, 1:2], features[:, 1:2], features[:, :1])

    probabilities = np.zeros(len(keys))
    for seed in range(_DRAWS):
        subset_ids = hash_rows(stems + np.uint64(seed)) % _SHARES
        for subset_id in range(_SHARES):
            mask = (is_informative & (subset_ids == subset_id))[feature_ids]
            probabilities += (
                _fit_noisy_or(text_ids[mask], feature_ids[mask], doc_freqs) / _DRAWS
            )
    return keys[doc_freqs > 1], probabilities[doc_freqs > 1]


def _fit_noisy_or(
    text_ids: np.ndarray, feature_ids: np.ndarray, doc_freqs: np.ndarray
) -> np.ndarray:
    """Estimate each feature's noisy-OR probability by expectation-maximisation over (positive text, feature) pairs."""
    probabilities = np.full(len(doc_freqs), 1e-3)
    for _ in range(20):
        likelihoods = -np.expm1(
            np.bincount(text_ids, np.log1p(-probabilities[feature_ids])) - 0.05
        )
        probabilities *= np.bincount(
            feature_ids, 1 / likelihoods[text_ids], len(probabilities)
        ) / (doc_freqs + 1)
    # A feature that explains at most one text is probably overfitted to it.
    return np.maximum(probabilities - 1 / (doc_freqs + 1), 0)


class TextCNN:
    """A binary text classifier. Embeddings are stored only for the feature hashes in ``keys``; all others are zero."""

    def __init__(self, keys: np.ndarray, seed: int = 1):
        self._random = np.random.default_rng(seed)
        self._keys = keys
        widths = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
        self._taps = (np.arange(_MAX_KERNEL_WIDTH) < widths[:, None])[:, :, None]
        self.embeddings = self._noise(0.01, len(keys) + 1, EMBEDDING_DIM)
        self.embeddings[-1] = 0
        self.filters = (
            self._noise(0.1, len(widths), _MAX_KERNEL_WIDTH, EMBEDDING_DIM) * self._taps
        )
        self.filter_biases = np.zeros(len(widths), np.float32)
        self.output = self._noise(0.1, len(widths))
        self.output_bias = np.array([-4.0], np.float32)

    def _noise(self, scale: float, *shape: int) -> np.ndarray:
        return self._random.standard_normal(shape, np.float32) * np.float32(scale)

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, epochs: int = 4) -> "TextCNN":
        """Train a classifier on 0/1 labels. With no positive examples, every text scores near 0."""
        features, sequences = _features(texts)
        keys, probabilities = _estimate_initial_probabilities(
            features, sequences, labels
        )
        model = cls(keys)
        embedding_ids = (
            find_sorted_indices(keys, features.ravel())
            .reshape(features.shape)
            .astype(np.int32)
        )
        model.embeddings[:-1, 0] = probabilities
        model.filters[0, 0], model.output[0] = np.eye(EMBEDDING_DIM)[0], 12

        dense_params = [
            model.filters,
            model.filter_biases,
            model.output,
            model.output_bias,
        ]
        optimisers = [Adam(weights, 0.005) for weights in dense_params]
        embedding_optimiser = Adam(model.embeddings, 0.005, epsilon=1e-3)
        for _ in range(epochs):
            order = model._random.permutation(len(sequences))
            for batch_start in range(0, len(order), _TRAIN_BATCH_SIZE):
                batch_indices = order[batch_start : batch_start + _TRAIN_BATCH_SIZE]
                windows = np.stack(
                    [
                        model._picked_rows(embedding_ids[sequences[index]])
                        for index in batch_indices
                    ]
                )
                *dense_grads, word_grad = model.gradients(
                    model._vectors(windows), labels[batch_indices]
                )
                for optimiser, grad in zip(optimisers, dense_grads, strict=True):
                    optimiser.step(grad)
                active = np.nonzero((windows >= 0) & model._taps)
                embedding_optimiser.step_scattered(
                    word_grad[active[:-1]], windows[active]
                )
        return model

    def _vectors(self, embedding_ids: np.ndarray) -> np.ndarray:
        return sum(
            self.embeddings.take(ids, axis=0)
            for ids in np.moveaxis(embedding_ids, -1, 0)
        )

    def _picked_rows(self, embedding_ids: np.ndarray) -> np.ndarray:
        return embedding_ids[self._picked_places(self._vectors(embedding_ids))]

    def _picked_places(self, vectors: np.ndarray) -> np.ndarray:
        """Convolve and max-pool, returning the word positions of the highest-activation window for each filter."""
        filter_ids = np.arange(len(self.filters))
        max_activations = np.full(len(filter_ids), -np.inf)
        starts = np.zeros_like(filter_ids)
        for batch_start in range(
            0, len(vectors) - _MAX_KERNEL_WIDTH + 1, _WORDS_PER_BATCH
        ):
            batch = vectors[
                batch_start : batch_start + _WORDS_PER_BATCH + _MAX_KERNEL_WIDTH - 1
            ]
            windows = np.hstack(
                [
                    batch[offset : len(batch) - _MAX_KERNEL_WIDTH + 1 + offset]
                    for offset in range(_MAX_KERNEL_WIDTH)
                ]
            )
            activations = self.filters.reshape(len(filter_ids), -1) @ windows.T
            best = activations.argmax(axis=1)
            starts = np.where(
                activations[filter_ids, best] > max_activations,
                batch_start + best,
                starts,
            )
            max_activations = np.maximum(max_activations, activations[filter_ids, best])
        return starts[:, None] + np.arange(_MAX_KERNEL_WIDTH)

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(
            (windows * self.filters).sum(axis=(-2, -1)) + self.filter_biases, 0
        )
        logits = (pooled * self.output).sum(
            axis=-1, dtype=np.float64
        ) + self.output_bias[0]
        return pooled, np.exp(-np.logaddexp(0, -logits))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return log loss gradients for the filters, filter biases, output weights, output bias and window vectors."""
        pooled, scores = self._forward(windows)
        logit_grad = (scores - labels) / len(labels)
        activation_grad = logit_grad[:, None] * self.output * (pooled > 0)
        filter_grad = np.einsum("tf,tfwd->fwd", activation_grad, windows) * self._taps
        word_grad = activation_grad[:, :, None, None] * self.filters
        return [
            filter_grad,
            activation_grad.sum(axis=0),
            logit_grad @ pooled,
            logit_grad.sum(keepdims=True),
            word_grad,
        ]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        features, sequences = _features(texts)
        unique_features, inverse = np.unique(features, return_inverse=True)
        vectors = self._vectors(
            find_sorted_indices(self._keys, unique_features)[inverse]
        )
        embedded_texts = (vectors.take(word_ids, axis=0) for word_ids in sequences)
        return np.array(
            [
                self._forward(text[self._picked_places(text)])[1]
                for text in embedded_texts
            ]
        )
