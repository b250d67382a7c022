"""A small byte-level CNN text classifier (based on Kim, 2014; Zhang et al., 2015).

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a convolution
and global max pooling. A hidden layer maps the pooled activations to features that also capture
*absent* activations, which is how a chunk of one repeated word is detected. The features are
mean-pooled over all chunks to produce one probability, regardless of text length.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from courtform.llm import limits
from courtform.llm.arrays import offsets_from_lengths, ranges

CHUNK_BYTES, OVERLAP_BYTES = 128, 8
FILTER_BYTES = 4

# Padding symbol for texts shorter than one chunk.
PADDING = 256

_EMBEDDING_SIZE, _FILTERS, _FEATURES = 8, 32, 16

# Approximate max activation of an untrained filter over a chunk. Used to centre the hidden layer's
# inputs, which speeds up training.
TYPICAL_MAX_ACTIVATION = 1.2


class Chunks(NamedTuple):
    """A batch of chunked texts: flat ``symbols``, chunk ``starts`` and chunk ``counts`` per text."""

    symbols: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Chunks":
        """Split texts into chunks covering every byte, aligning each text's last chunk to its end."""
        lengths = np.array([len(text) for text in texts], np.int64)
        last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
        stride = CHUNK_BYTES - OVERLAP_BYTES
        offsets = offsets_from_lengths(last_starts + CHUNK_BYTES)
        counts = 1 - (-last_starts // stride)
        symbols = np.full(offsets[-1], PADDING, np.uint16)
        for text, offset in zip(texts, offsets.tolist()):
            symbols[offset : offset + len(text)] = np.frombuffer(text, np.uint8)
        local_starts = np.minimum(
            ranges(np.zeros_like(counts), counts) * stride, last_starts.repeat(counts)
        )
        return cls(symbols, offsets[:-1].repeat(counts) + local_starts, counts)

    def blocks(self) -> Iterator[slice]:
        """Yield small slices of chunks to bound activation memory, even for very long texts."""
        block_size = max(1, limits.STEP // (4 * CHUNK_BYTES))
        return (
            slice(start, start + block_size)
            for start in range(0, len(self.starts), block_size)
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average the per-chunk rows of ``values`` for each text."""
        sums = np.add.reduceat(
            values, offsets_from_lengths(self.counts)[:-1], dtype=np.float64
        )
        return sums / self.counts[:, None]


class Network(NamedTuple):
    """The weights of the network, or a gradient with respect to them."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int, base_rate: float = 0.5) -> "Network":
        """Return a randomly initialised network that predicts ``base_rate`` for every text."""
        rng = np.random.default_rng(seed)
        fan_in = FILTER_BYTES * _EMBEDDING_SIZE
        weights = (
            rng.normal(0, 0.5, (PADDING + 1, _EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
            # A random mean per feature biases it for or against high activations overall.
            rng.normal(rng.normal(0, 0.5, _FEATURES), 1, (_FILTERS, _FEATURES))
            * _FILTERS**-0.5,
            np.zeros(_FEATURES),
            np.zeros(_FEATURES),
            np.log([base_rate / (1 - base_rate)]),
        )
        return cls(*(layer.astype(np.float32) for layer in weights))

    def as_vector(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self])

    def with_vector(self, vector: np.ndarray) -> "Network":
        """Return a network of the same shape with its weights taken from the flat ``vector``."""
        parts = np.split(vector, np.cumsum([layer.size for layer in self])[:-1])
        return Network(
            *(new.reshape(old.shape).astype(old.dtype) for new, old in zip(parts, self))
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        chunks = Chunks.of(texts)
        pooled = [
            self._responses(chunks, block).max(axis=0) for block in chunks.blocks()
        ]
        return self._judge(chunks.means(self._features(np.concatenate(pooled))))

    def gradient(self, texts: Sequence[bytes], labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean log loss. Filters receive it only at their argmax."""
        chunks = Chunks.of(texts)
        pooled_blocks = [
            _max_and_argmax(self._responses(chunks, block)) for block in chunks.blocks()
        ]
        pooled, argmax = map(np.concatenate, zip(*pooled_blocks))
        features = self._features(pooled)
        mean_features = chunks.means(features)

        grad_logit = (self._judge(mean_features) - labels) / len(texts)
        grad_features = (grad_logit / chunks.counts).repeat(chunks.counts)[
            :, None
        ] * self.output
        grad_hidden = grad_features * (1 - features**2)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()

        # Gradient of each symbol's contribution to an activation, by (window offset, symbol, filter).
        positions = chunks.starts[:, None] + argmax
        n_bins = len(self.embedding) * _FILTERS
        window_symbols = (
            chunks.symbols[positions + offset] for offset in range(FILTER_BYTES)
        )
        bin_ids = (
            symbols * _FILTERS + np.arange(_FILTERS) for symbols in window_symbols
        )
        grad_contribs = np.array(
            [np.bincount(ids.ravel(), grad_pooled, n_bins) for ids in bin_ids]
        )
        grad_contribs = grad_contribs.reshape(FILTER_BYTES, -1, _FILTERS)
        filters = self.filters.reshape(FILTER_BYTES, -1, _FILTERS)
        return Network(
            embedding=(grad_contribs @ filters.transpose(0, 2, 1)).sum(axis=0),
            filters=(self.embedding.T @ grad_contribs).reshape(self.filters.shape),
            hidden=(pooled - TYPICAL_MAX_ACTIVATION).T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=mean_features.T @ grad_logit,
            output_bias=grad_logit.sum(keepdims=True),
        )

    def _responses(self, chunks: Chunks, block: slice) -> np.ndarray:
        """Compute the convolution activations, with shape (position, chunk, filter)."""
        symbols = chunks.symbols[np.arange(CHUNK_BYTES)[:, None] + chunks.starts[block]]
        windows = self.embedding.take(
            sliding_window_view(symbols, FILTER_BYTES, axis=0), axis=0
        )
        activations = windows.reshape(-1, len(self.filters)) @ self.filters
        return activations.reshape(*windows.shape[:2], _FILTERS)

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(
            (pooled - TYPICAL_MAX_ACTIVATION) @ self.hidden + self.hidden_bias
        )

    def _judge(self, mean_features: np.ndarray) -> np.ndarray:
        return (1 + np.tanh((mean_features @ self.output + self.output_bias) / 2)) / 2


def _max_and_argmax(activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the maxima along axis 0 and an index of each, several times faster than ``argmax``."""
    maxima = activations.max(axis=0)
    rows, cols = np.divmod(np.flatnonzero(activations == maxima), maxima.size)
    argmax = np.zeros(maxima.size, np.int16)
    argmax[cols] = rows
    return maxima, argmax.reshape(maxima.shape)
