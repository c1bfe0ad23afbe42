"""A convolutional text classifier (Kim, 2014) over hashed word embeddings."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from footfall.llm.arrays import lengths_to_offsets, concat_ranges
from footfall.llm.learning import Adam, sigmoid
from footfall.llm.words import normalized_words

BUCKETS = 1 << 19
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6

_MAX_WIDTH = max(WIDTHS)
_STEM_BYTES = (4, 5, 6, 7)
# Extra bucket whose embedding stays zero. Each text is padded with it so that no filter window spans two texts.
_PADDING_BUCKET = BUCKETS
_TEXTS_PER_CLASS = 16
# Number of words convolved at a time, regardless of text length.
_CHUNK_WORDS = 1 << 14
# Additive smoothing for each bucket's initial estimate, as a pseudocount of class-neutral texts.
_SMOOTHING = 4


class EncodedTexts:
    """Texts encoded as one row of hash buckets per word: two for the word, to mitigate collisions, and one per stem."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        words = normalized_words(texts)
        hashes = np.column_stack(
            [words.hashes, words.hashes >> 32, *map(words.stem_hashes, _STEM_BYTES)]
        )
        self.offsets = lengths_to_offsets(words.counts + _MAX_WIDTH - 1)
        self.buckets = np.full(
            (self.offsets[-1], hashes.shape[1]), _PADDING_BUCKET, np.int32
        )
        self.buckets[concat_ranges(self.offsets[:-1], words.counts)] = hashes & (
            BUCKETS - 1
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def is_word(self) -> np.ndarray:
        """Return a boolean mask of the non-padding rows."""
        return self.buckets[:, 0] != _PADDING_BUCKET


class TextCnn:
    """A text CNN with embeddings, filters of several widths, ReLU, global max pooling and a single output logit."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        widths = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
        # All filters are stored at the maximum width; narrower ones are masked to zero beyond their own width.
        self._reach = np.arange(_MAX_WIDTH * DIMENSIONS) < widths[:, None] * DIMENSIONS
        self.embeddings = np.zeros((BUCKETS + 1, DIMENSIONS), np.float32)
        self.filters = (
            self._random.normal(0, 0.1, self._reach.shape) * self._reach
        ).astype(np.float32)
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = self._random.normal(0, 0.1, len(widths))
        self.output_bias = np.zeros(1)

    def logits(self, texts: EncodedTexts) -> np.ndarray:
        """Return the log odds of the positive class, assuming equal class priors."""
        maxima = np.full((len(texts), len(self.filters)), -np.inf, np.float32)
        for start, rows, offsets in _iter_chunks(texts):
            chunk_maxima = np.maximum.reduceat(
                self._activations(texts, start), offsets[:-1], axis=1
            )
            maxima[rows] = np.maximum(maxima[rows], chunk_maxima.T)
        return np.maximum(maxima + self.filter_bias, 0) @ self.output + self.output_bias

    def fit(self, texts: pa.Array, labels: np.ndarray, steps: int) -> None:
        """Train with stochastic gradient descent on class-balanced batches.

        Max pooling backpropagates to only a few words per text, so random initialisation would be slow to find
        the informative ones. One dimension is therefore initialised to each bucket's log-count ratio between classes.
        """
        class_rows = [np.flatnonzero(labels == label) for label in (0, 1)]
        doc_freqs = [
            self._share_holding(texts, rows, len(labels)) for rows in class_rows
        ]
        self.embeddings[:BUCKETS, 0] = np.log(doc_freqs[1] / doc_freqs[0])[:BUCKETS] / (
            2 + len(_STEM_BYTES)
        )
        for i, width in enumerate(WIDTHS):
            self.filters[i * FILTERS_PER_WIDTH, : width * DIMENSIONS : DIMENSIONS] = 1
            self.output[i * FILTERS_PER_WIDTH] = 2 / width**2
        sample_rows = np.concatenate(
            [self._random.choice(rows, 4 * _TEXTS_PER_CLASS) for rows in class_rows]
        )
        self.output_bias -= self.logits(EncodedTexts(texts.take(sample_rows))).mean()

        optimiser = Adam(
            [self.filters, self.filter_bias, self.output, self.output_bias], rate=0.01
        )
        for _ in range(steps):
            rows = np.concatenate(
                [self._random.choice(rows, _TEXTS_PER_CLASS) for rows in class_rows]
            )
            dense_grads, buckets, sparse_grads = self.gradients(
                EncodedTexts(texts.take(rows)), labels[rows]
            )
            optimiser.step(dense_grads)
            np.subtract.at(self.embeddings, buckets, 0.1 * sparse_grads)
            self.embeddings[_PADDING_BUCKET] = 0

    def gradients(
        self, texts: EncodedTexts, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the gradients of the mean log loss as (dense gradients, buckets, sparse embedding gradients)."""
        maxima, positions = self._peaks(texts)
        pooled = np.maximum(maxima + self.filter_bias, 0)
        errors = (sigmoid(pooled @ self.output + self.output_bias) - labels) / len(
            labels
        )
        max_grads = errors[:, None] * self.output * (pooled > 0)
        buckets = texts.buckets.take(
            positions[..., None] + np.arange(_MAX_WIDTH), axis=0, mode="clip"
        )
        windows = self.embeddings[buckets].sum(axis=-2).reshape(*positions.shape, -1)
        filter_grads = np.einsum("tf,tfd->fd", max_grads, windows) * self._reach
        dense_grads = [
            filter_grads,
            max_grads.sum(axis=0),
            errors @ pooled,
            errors.sum(keepdims=True),
        ]
        return (
            dense_grads,
            buckets,
            (max_grads[..., None] * self.filters).reshape(
                *positions.shape, _MAX_WIDTH, 1, DIMENSIONS
            ),
        )

    def _peaks(self, texts: EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum activation and the start position of its window for each text and filter."""
        maxima = np.full((len(texts), len(self.filters)), -np.inf, np.float32)
        positions = np.zeros(maxima.shape, np.int64)
        for start, rows, offsets in _iter_chunks(texts):
            for row, offset, activations in zip(
                rows,
                offsets,
                np.split(self._activations(texts, start), offsets[1:-1], axis=1),
            ):
                chunk_maxima = activations.max(axis=1)
                positions[row] = np.where(
                    chunk_maxima > maxima[row],
                    start + offset + activations.argmax(axis=1),
                    positions[row],
                )
                maxima[row] = np.maximum(maxima[row], chunk_maxima)
        return maxima, positions

    def _activations(self, texts: EncodedTexts, start: int) -> np.ndarray:
        """Return the activations, one row per filter, for the windows that begin in the chunk at `start`."""
        buckets = texts.buckets[start : start + _CHUNK_WORDS + _MAX_WIDTH]
        is_padding = buckets[:_CHUNK_WORDS, 0] == _PADDING_BUCKET
        vectors = np.zeros((len(is_padding) + _MAX_WIDTH, DIMENSIONS), np.float32)
        for column in buckets.T:
            vectors[: len(column)] += self.embeddings.take(column, axis=0)
        windows = np.ascontiguousarray(
            sliding_window_view(vectors.ravel(), _MAX_WIDTH * DIMENSIONS)[
                :-1:DIMENSIONS
            ]
        )
        activations = self.filters @ windows.T
        activations[:, np.flatnonzero(is_padding)] = -np.inf
        return activations

    @staticmethod
    def _share_holding(
        texts: pa.Array, rows: np.ndarray, total_texts: int
    ) -> np.ndarray:
        """Return each bucket's smoothed relative document frequency among the texts indexed by `rows`."""
        doc_counts = np.zeros(BUCKETS + 1)
        for batch in np.array_split(rows, len(rows) // _TEXTS_PER_CLASS + 1):
            encoded = EncodedTexts(texts.take(batch))
            for text_buckets in np.split(encoded.buckets, encoded.offsets[1:-1]):
                doc_counts[text_buckets] += 1
        return doc_counts / len(rows) + _SMOOTHING / total_texts


def _iter_chunks(texts: EncodedTexts) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each chunk's start position, the indices of the texts it overlaps, and their offsets within the chunk."""
    for start in range(0, len(texts.buckets), _CHUNK_WORDS):
        offsets = np.clip(texts.offsets - start, 0, _CHUNK_WORDS)
        yield start, np.flatnonzero(np.diff(offsets)), np.unique(offsets)
