"""A small byte-level convolutional network for text classification, implemented in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D
convolution, global max pooling and a hidden layer. The hidden activations are averaged over all
chunks to predict one probability per text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 256
# Larger than the filter width, so every convolution window is fully contained in some chunk.
OVERLAP_BYTES = 16
FILTER_WIDTH = 6
EMBEDDING_SIZE = 8
NUM_FILTERS = 32
HIDDEN_SIZE = 32

TRAINING_STEPS = 600
_TRAINING_BATCH_SIZE = 48
_CHUNKS_PER_TEXT = 2
# One rate per weight array. The embedding and filters use a lower rate than the dense layers.
_LEARNING_RATES = (0.004, 0.004, 0.01, 0.01, 0.01, 0.01)
# Approximate maximum activation of an untrained filter, subtracted to centre the features.
_TYPICAL_MAX_ACTIVATION = 1.25
# Chunks per convolution batch, small enough to keep the activations in the CPU cache.
_CHUNK_BATCH_SIZE = 16
_PAD_SYMBOL = 256


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split a text into overlapping chunks of symbols, one per row.

    The last chunk is aligned with the end of the text. Texts shorter than one chunk are padded.
    """
    symbols = _encode_symbols(text)
    last_start = len(symbols) - CHUNK_BYTES
    starts = [*range(0, last_start, CHUNK_BYTES - OVERLAP_BYTES), last_start]
    return sliding_window_view(symbols, CHUNK_BYTES)[starts]


def _sample_chunks(text: bytes, rng: np.random.Generator) -> list[np.ndarray]:
    starts = rng.integers(max(len(text) - CHUNK_BYTES, 0) + 1, size=_CHUNKS_PER_TEXT)
    return [_encode_symbols(text[start : start + CHUNK_BYTES]) for start in starts]


def _encode_symbols(text: bytes) -> np.ndarray:
    symbols = np.full(max(len(text), CHUNK_BYTES), _PAD_SYMBOL, np.uint16)
    symbols[: len(text)] = np.frombuffer(text, np.uint8)
    return symbols


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN classifier. Fields hold the weights in order from input to output."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialise a network with random weights and a zero output layer, so all scores are 0.5."""

        def init_normal(num_rows: int, num_columns: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (num_rows, num_columns)).astype(np.float32)

        window_size = FILTER_WIDTH * EMBEDDING_SIZE
        return cls(
            embedding=init_normal(_PAD_SYMBOL + 1, EMBEDDING_SIZE, 0.5),
            filters=init_normal(NUM_FILTERS, window_size, window_size**-0.5),
            hidden=init_normal(NUM_FILTERS, HIDDEN_SIZE, NUM_FILTERS**-0.5),
            hidden_bias=np.zeros(HIDDEN_SIZE),
            output=np.zeros(HIDDEN_SIZE),
            output_bias=np.zeros(1),
        )

    @classmethod
    def fit(
        cls,
        texts: Sequence[bytes],
        labels: Sequence[float],
        steps: int = TRAINING_STEPS,
    ) -> ByteNetwork:
        """Minimise the log loss with Adam. Each step samples texts and random chunks from each.

        Noise is added to the max-pooled features to avoid overfitting to a few low-quality texts.
        """
        rng = np.random.default_rng(0)
        network = cls.untrained(rng)
        if not texts:
            return network
        weights = list(vars(network).values())
        moments = [np.zeros((2, *weight.shape)) for weight in weights]
        for step in range(1, steps + 1):
            indices = rng.integers(len(texts), size=_TRAINING_BATCH_SIZE)
            chunks = np.array([_sample_chunks(texts[index], rng) for index in indices])
            noise = rng.standard_normal(
                (_TRAINING_BATCH_SIZE * _CHUNKS_PER_TEXT, NUM_FILTERS)
            )
            grads = network.gradients(
                chunks, np.array([labels[index] for index in indices]), noise
            )
            lr_scale = (
                (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            )
            for weight, grad, (first_moment, second_moment), lr in zip(
                weights, grads, moments, _LEARNING_RATES, strict=True
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                weight -= lr * lr_scale * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def predict(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        chunks_by_text = [split_into_chunks(text) for text in texts]
        counts = np.array([len(chunks) for chunks in chunks_by_text])
        chunks = np.vstack(chunks_by_text)
        pooled = [
            self._pool(
                self._responses(
                    self._windows(chunks[start : start + _CHUNK_BATCH_SIZE])
                )
            )
            for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
        ]
        sums = np.add.reduceat(
            self._describe(np.vstack(pooled)), np.cumsum(counts) - counts
        )
        return self._probability(sums / counts[:, None])

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray, noise: np.ndarray | float = 0.0
    ) -> list[np.ndarray]:
        """Return the gradient of the mean log loss with respect to each weight array.

        `chunks` has shape (texts, chunks per text, symbols per chunk).
        """
        num_texts, num_chunks, _ = chunks.shape
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        windows = self._windows(chunks)
        activations = self._responses(windows)
        pooled = self._pool(activations)
        pooled += noise * pooled.std(axis=0)
        chunk_features = self._describe(pooled)
        text_features = chunk_features.reshape(num_texts, num_chunks, -1).mean(axis=1)

        d_logits = (self._probability(text_features) - labels) / num_texts
        d_chunk_features = np.outer(
            np.repeat(d_logits, num_chunks) / num_chunks, self.output
        )
        d_hidden = d_chunk_features * (1 - chunk_features**2)
        d_pooled = d_hidden @ self.hidden.T
        # Max pooling propagates the gradient only through each filter's argmax window.
        max_indices = np.arange(len(chunks))[:, None], activations.argmax(axis=2)
        symbols = sliding_window_view(chunks, FILTER_WIDTH, axis=1)[max_indices].ravel()
        d_embedded = (d_pooled[:, :, None] * self.filters).reshape(-1, EMBEDDING_SIZE)
        return [
            np.stack(
                [np.bincount(symbols, grad, _PAD_SYMBOL + 1) for grad in d_embedded.T],
                axis=1,
            ),
            np.einsum("cf,cfw->fw", d_pooled, windows[max_indices]),
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            text_features.T @ d_logits,
            d_logits.sum(keepdims=True),
        ]

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, FILTER_WIDTH * EMBEDDING_SIZE, axis=1)
        return np.ascontiguousarray(windows[:, ::EMBEDDING_SIZE])

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        return self.filters @ windows.transpose(0, 2, 1)

    def _pool(self, activations: np.ndarray) -> np.ndarray:
        return activations.max(axis=2).astype(np.float64) - _TYPICAL_MAX_ACTIVATION

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def _probability(self, text_features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((text_features @ self.output + self.output_bias) / 2)
