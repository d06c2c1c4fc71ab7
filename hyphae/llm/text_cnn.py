"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, trained in numpy.

A word's vector is the sum of the hashed embeddings of the word and its prefixes, so that inflected
forms share features. Filters of several widths are convolved over the whole text, followed by
global max pooling and a logistic output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hyphae.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_starts,
    take_lists,
)
from hyphae.llm.words import Words, hash_words, hash_multipliers, normalize_words

_BUCKET_BITS = 32


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters.

    A hash bucket gets an embedding if it occurs in at least `min_texts` texts. Its evidence for the
    positive class is initialised from a Wilson lower bound at `z` standard deviations.
    """

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    stem_letters: tuple[int, ...] = (3, 5)
    min_texts: int = 2
    z: float = 3.0
    steps: int = 250
    texts_per_step: int = 32
    learning_rate: float = 0.05
    embedding_rate: float = 0.05
    seed: int = 42


def _hash_to_buckets(words: Words, stem_lengths: tuple[int, ...]) -> np.ndarray:
    """Hash the vocabulary into buckets: one row for whole words, then one per stem length."""
    hashes = [hash_words(words.vocabulary)[0]]
    for length, multiplier in zip(
        stem_lengths, hash_multipliers(len(stem_lengths), "stems")
    ):
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, length).dictionary_encode()
        hashes.append(
            (hash_words(stems.dictionary)[0] * multiplier)[stems.indices.to_numpy()]
        )
    return np.stack(hashes) >> np.uint64(64 - _BUCKET_BITS)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits.astype(float) / 2)


@dataclass
class TextCnn:
    """The weights of a trained network.

    `buckets` is sorted and holds only the buckets frequent enough in training to get an embedding.
    All others map to the last column of `embeddings`, which is zero. Narrow filters are zero-padded
    to the maximum width.
    """

    settings: CnnSettings
    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        words = normalize_words(texts)
        vectors = self.embed(self.columns_of(words))
        patches, bounds, _ = self.patches(
            vectors.take(words.codes, axis=1), words.offsets
        )
        pooled = np.maximum.reduceat(self.filters @ patches, bounds[:-1], axis=1)
        return self.decide(pooled.T)[1]

    def columns_of(self, words: Words) -> np.ndarray:
        """Return the column indices into `embeddings` for each vocabulary word and its stems."""
        buckets = _hash_to_buckets(words, self.settings.stem_letters)
        columns = np.searchsorted(self.buckets, buckets)
        is_known = np.append(self.buckets, np.uint64(0))[columns] == buckets
        return np.where(is_known, columns, len(self.buckets))

    def embed(self, columns: np.ndarray) -> np.ndarray:
        """Sum the word and stem embeddings, returning one column vector per word."""
        return sum(self.embeddings.take(indices, axis=1) for indices in columns)

    def patches(
        self, vectors: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the convolution patches, their bounds per text, and each word's padded position.

        Zero padding separates adjacent texts and ensures that even an empty text has a patch.
        """
        max_width = max(self.settings.widths)
        lengths = np.diff(offsets)
        bounds = lengths_to_offsets(lengths + max_width)
        positions = concat_ranges(bounds[:-1] + max_width, lengths)
        padded = np.zeros((len(vectors), bounds[-1] + max_width), np.float32)
        for row, values in zip(padded, vectors):
            row[positions] = values
        shifted = [padded[:, shift : shift + bounds[-1]] for shift in range(max_width)]
        return np.concatenate(shifted), bounds, positions

    def decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute hidden activations and probabilities from the max-pooled filter outputs."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, _sigmoid(hidden @ self.output + self.output_bias)


def train_cnn(
    texts: pa.Array,
    labels: np.ndarray,
    settings: CnnSettings = CnnSettings(),
    label_counts: Sequence[int] | None = None,
) -> TextCnn:
    """Train a network by backpropagation. If either class is missing, its score is constant.

    Mini-batches are class-balanced. After training, the output bias is shifted by the prior
    log-odds from `label_counts`, the population class counts, which default to those of `labels`.
    """
    trainer = _Trainer(normalize_words(texts), labels, settings)
    classes = [np.flatnonzero(labels == label) for label in (0, 1)]
    if all(map(len, classes)):
        for _ in range(settings.steps):
            batch = [
                trainer.random.choice(rows, settings.texts_per_step // 2)
                for rows in classes
            ]
            trainer.step(np.concatenate(batch))
    n_negative, n_positive = label_counts or map(len, classes)
    trainer.model.output_bias += np.log((n_positive + 0.5) / (n_negative + 1))
    return trainer.model


def _wilson_evidence(
    n_positive: np.ndarray, n: np.ndarray, base_rate: float, z: float
) -> np.ndarray:
    """Score from 0 to 1 how far the positive rate's Wilson lower bound exceeds the base rate."""
    margin = z * np.sqrt(
        np.maximum(n_positive * (n - n_positive), 0) / (n + 1e-9) + z * z / 4
    )
    lower_bound = (n_positive + z * z / 2 - margin) / (n + z * z)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


class _Trainer:
    """Trains dense weights with Adam and embeddings with plain SGD, so rare words change little.

    Max pooling passes gradients to only a few words per text. With random initialisation these are
    rarely the informative ones, and the network overfits to rare words instead. One embedding
    dimension is therefore initialised to each bucket's evidence for the positive class. Training
    uses leave-one-out evidence, so that a text's own label does not leak into its features.
    """

    def __init__(self, words: Words, labels: np.ndarray, settings: CnnSettings):
        self.words = words
        self.labels = labels
        self.settings = settings
        self.random = np.random.default_rng(settings.seed)
        buckets, n_texts, n_positive = self._count_buckets()
        base_rate = (labels.sum() + 1) / (len(labels) + 2)
        evidence, *leave_one_out = (
            np.append(
                _wilson_evidence(
                    n_positive - label, n_texts - n_held_out, base_rate, settings.z
                ),
                0,
            )
            for n_held_out, label in ((0, 0), (1, 0), (1, 1))
        )
        self.own_share = evidence - leave_one_out

        embeddings = self.random.normal(0, 0.01, (settings.dimensions, len(evidence)))
        embeddings[0], embeddings[:, -1] = evidence, 0
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.in_width = (
            np.repeat(np.arange(widths.max()), settings.dimensions) < widths[:, None]
        )
        filters = self.random.normal(0, 0.3, self.in_width.shape) * self.in_width
        filters[:, 0] = np.abs(filters[:, 0])
        dense = (filters, np.zeros(len(filters)), np.zeros(len(filters)), np.zeros(1))
        self.weights = [weights.astype(np.float32) for weights in dense]
        self.model = TextCnn(
            settings, buckets, embeddings.astype(np.float32), *self.weights
        )
        self.moments = [np.zeros((2, *weights.shape)) for weights in dense]
        self.n_steps = 0

    def _count_buckets(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the buckets that reach `min_texts`, with their total and positive text counts."""
        words, labels = self.words, self.labels
        word_buckets = _hash_to_buckets(words, self.settings.stem_letters)
        buckets, inverse = np.unique(word_buckets, return_inverse=True)
        n_texts, n_positive = np.zeros((2, len(buckets)))
        for bucket_ids in inverse.reshape(word_buckets.shape):
            pair_keys = np.sort(
                bucket_ids[words.codes] * len(labels)
                + offsets_to_parent_indices(words.offsets)
            )
            bucket_idx, text_idx = np.divmod(
                pair_keys[run_starts(pair_keys)], len(labels)
            )
            n_texts += np.bincount(bucket_idx, minlength=len(buckets))
            n_positive += np.bincount(bucket_idx, labels[text_idx], len(buckets))
        is_frequent = n_texts >= self.settings.min_texts
        return buckets[is_frequent], n_texts[is_frequent], n_positive[is_frequent]

    def step(self, batch_idx: np.ndarray) -> None:
        """Run one training step on the texts at the given indices."""
        model = self.model
        labels = self.labels[batch_idx]
        max_width = max(self.settings.widths)
        codes, offsets = take_lists(self.words.codes, self.words.offsets, batch_idx)
        columns = self.columns[:, codes]
        vectors = model.embed(columns)
        vectors[0] -= self.own_share[np.repeat(labels, np.diff(offsets)), columns].sum(
            axis=0
        )
        patches, bounds, positions = model.patches(vectors, offsets)
        conv_out = model.filters @ patches
        max_idx = np.array(
            [a + conv_out[:, a:b].argmax(axis=1) for a, b in pairwise(bounds)]
        )
        hidden, probs = model.decide(conv_out[np.arange(len(conv_out)), max_idx])

        grad_logits = (probs - labels) / len(batch_idx)
        grad_pooled = grad_logits[:, None] * model.output * (hidden > 0)
        grad_filters = (
            np.einsum("tf,ptf->fp", grad_pooled, patches[:, max_idx]) * self.in_width
        )

        padded_columns = np.full(
            (len(columns), bounds[-1] + max_width), len(model.buckets)
        )
        padded_columns[:, positions] = columns
        for shift, weights in enumerate(np.split(model.filters, max_width, axis=1)):
            update = -self.settings.embedding_rate * grad_pooled[:, :, None] * weights
            np.add.at(model.embeddings.T, padded_columns[:, max_idx + shift], update)
        model.embeddings[:, -1] = 0
        self._adam(
            (
                grad_filters,
                grad_pooled.sum(axis=0),
                grad_logits @ hidden,
                grad_logits.sum(),
            )
        )

    @cached_property
    def columns(self) -> np.ndarray:
        return self.model.columns_of(self.words)

    def _adam(self, gradients: tuple[np.ndarray, ...]) -> None:
        step_size = self.settings.learning_rate * (
            1 - self.n_steps / self.settings.steps
        )
        self.n_steps += 1
        step_size *= np.sqrt(1 - 0.999**self.n_steps) / (1 - 0.9**self.n_steps)
        for weights, (mean, mean_square), gradient in zip(
            self.weights, self.moments, gradients
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            weights -= step_size * mean / (np.sqrt(mean_square) + 1e-8)
