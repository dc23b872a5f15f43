"""A single-layer convolutional classifier for symbol sequences, implemented in NumPy.

Follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014). Sequences are split
into chunks that overlap by the widest filter, so every window is evaluated once and working memory
is independent of sequence length.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from strata.llm import ragged

# Positions per convolution pass, sized so that the feature maps fit in the CPU cache.
POSITIONS_AT_ONCE = 2048

# Maximum chunks per gradient. Larger batches are subsampled at even intervals to bound memory.
GRADIENT_CHUNKS = 2048

# Computes feature maps from positions (one column per chunk) and a mask of those in bounds.
_FilterFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Architecture:
    """Network dimensions and the method for aggregating a sequence's max-pooled chunks.

    Use ``mean`` for a property of the whole sequence, and ``max`` when a single passage determines
    the label. With ``max``, output weights are constrained to be non-negative, so no amount of
    other text can mask such a passage.
    """

    symbols: int
    dimensions: int
    widths: tuple[int, ...]
    filters_per_width: int
    chunk_stride: int
    combine: Literal["max", "mean"]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each step samples ``per_label`` examples from each class.

    Examples longer than ``long_from`` are sampled in inverse proportion to their length, and a
    batch of them counts as several steps, so training time doesn't depend on the longest example.
    """

    steps: int = 300
    per_label: int = 8
    learning_rate: float = 0.02
    long_from: int = 8192
    seed: int = 0


class Sequences(NamedTuple):
    """Concatenated sequences. Each position is a row of ``symbols`` whose embeddings are summed."""

    symbols: np.ndarray
    offsets: np.ndarray

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at ``positions``. Out-of-range positions give arbitrary values."""
        if not len(self.symbols):
            return np.zeros(
                (*positions.shape, self.symbols.shape[1]), self.symbols.dtype
            )
        return self.symbols.take(positions, axis=0, mode="clip")


class _Chunks(NamedTuple):
    """Chunk boundaries for a batch of sequences.

    ``owners``, ``starts`` and ``ends`` hold each chunk's sequence index, start offset and sequence
    end offset. ``firsts`` holds the index of each sequence's first chunk.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


class ConvNet:
    """A CNN with embeddings, multi-width filters, max pooling, ReLU and a sigmoid output."""

    def __init__(
        self, architecture: Architecture, embeddings: np.ndarray, seed: int = 0
    ):
        self.architecture = architecture
        widths = np.repeat(architecture.widths, architecture.filters_per_width)
        # Pad narrow filters with taps fixed at zero, so one matrix product handles all widths.
        self._taps = (np.arange(widths.max()) < widths[:, None])[:, :, None]
        shape = (len(widths), widths.max(), architecture.dimensions)
        noise = np.random.default_rng(seed).normal(size=shape)
        init_std = (widths * architecture.dimensions)[:, None, None] ** -0.5
        self.embeddings = embeddings.astype(np.float32)
        self.filters = (noise * init_std * self._taps).astype(np.float32)
        self.biases = np.zeros(len(widths), np.float32)
        self.weights = np.zeros(len(widths), np.float32)
        self.intercept = np.zeros(1, np.float32)

    def predict(self, sequences: Sequences) -> np.ndarray:
        """Return the probability of label 1 for each sequence (0.5 for an untrained model)."""
        chunks = self._chunks(sequences, np.arange(len(sequences.offsets) - 1))
        pooled = np.empty((len(chunks.starts), len(self.filters)), np.float32)
        for chunk_slice, feature_maps in self._convolve(sequences, chunks):
            feature_maps.max(axis=0, out=pooled[chunk_slice])
        probabilities, _, _ = self._combine(pooled, chunks)
        return probabilities

    def fit(
        self, sequences: Sequences, labels: np.ndarray, training: TrainingConfig
    ) -> None:
        """Minimize the log loss with Adam, using class-balanced batches."""
        rng = np.random.default_rng(training.seed)
        rows_by_label = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        optimizers = [_Adam(param) for param in self.parameters]
        lengths = np.diff(sequences.offsets)
        weights = 1 / np.maximum(lengths, training.long_from)

        def sample_rows(rows: np.ndarray) -> np.ndarray:
            return rng.choice(
                rows, training.per_label, p=weights[rows] / weights[rows].sum()
            )

        step = 0
        while rows_by_label and step < training.steps:
            batch = np.concatenate(list(map(sample_rows, rows_by_label)))
            lr = training.learning_rate * min(1, 2 * (1 - step / training.steps))
            step += max(
                1, lengths[np.unique(batch)].sum() // (len(batch) * training.long_from)
            )
            gradients = self.gradients(sequences, batch, labels[batch])
            for optimizer, (rows, gradient) in zip(optimizers, gradients):
                optimizer.step(rows, gradient, lr)
            if self.architecture.combine == "max":
                np.maximum(self.weights, 0, out=self.weights)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.filters,
            self.biases,
            self.weights,
            self.intercept,
        ]

    def gradients(
        self, sequences: Sequences, batch: np.ndarray, labels: np.ndarray
    ) -> list[tuple[np.ndarray | slice, np.ndarray]]:
        """Return each parameter's affected rows and their gradient of the batch's mean log loss."""
        chunks = self._chunks(sequences, batch)
        pooled, max_positions = self._locate_peaks(sequences, chunks)
        probabilities, features, coeffs = self._combine(pooled, chunks)
        d_logit = (probabilities - labels) / len(batch)
        d_pooled = (
            d_logit[chunks.owners, None]
            * self.weights
            * coeffs
            * (pooled + self.biases > 0)
        )

        # Max pooling routes the gradient only to the window that produced each filter's maximum.
        interval = -(-len(d_pooled) // GRADIENT_CHUNKS)
        chunk_idx, filter_idx = np.nonzero(d_pooled[::interval])
        chunk_idx *= interval
        _, width, embed_dim = self.filters.shape
        window_starts = max_positions[chunk_idx, filter_idx]
        sizes = np.clip(chunks.ends[chunk_idx] - window_starts, 0, width)
        symbols = sequences.symbols[ragged.concat_ranges(window_starts, sizes)]

        # Each embedding in a window multiplies one filter tap, so each is the other's local gradient.
        encoded = pa.array(symbols.ravel()).dictionary_encode()
        rows = encoded.dictionary.to_numpy()
        row_idx = encoded.indices.to_numpy().astype(np.intp)
        tap_idx = np.repeat(
            ragged.concat_ranges(filter_idx * width, sizes), symbols.shape[1]
        )
        d_output = np.repeat(
            interval * d_pooled[chunk_idx, filter_idx], sizes * symbols.shape[1]
        )
        taps = self.filters.reshape(-1, embed_dim)
        d_embeddings = _sparse_product(row_idx, tap_idx, d_output, taps, len(rows))
        d_taps = _sparse_product(
            tap_idx, row_idx, d_output, self.embeddings[rows], len(taps)
        )
        d_filters = d_taps.reshape(self.filters.shape) * self._taps
        dense_grads = [
            d_filters,
            d_pooled.sum(0),
            d_logit @ features,
            d_logit.sum(keepdims=True),
        ]
        return [
            (rows, d_embeddings),
            *((slice(None), gradient) for gradient in dense_grads),
        ]

    def _chunks(self, sequences: Sequences, batch: np.ndarray) -> _Chunks:
        stride = self.architecture.chunk_stride
        seq_starts = sequences.offsets[batch]
        seq_ends = sequences.offsets[batch + 1]
        counts = np.maximum(1, -((seq_starts - seq_ends) // stride))
        seq_idx = ragged.owners(counts)
        starts = seq_starts[seq_idx] + stride * ragged.concat_ranges(0, counts)
        return _Chunks(
            seq_idx, starts, seq_ends[seq_idx], ragged.lengths_to_offsets(counts)[:-1]
        )

    def _convolve(
        self, sequences: Sequences, chunks: _Chunks
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of the chunks with their feature maps, shaped (position, chunk, filter)."""
        stride = self.architecture.chunk_stride
        width = self.filters.shape[1]
        apply_filters = self._filtering(sequences)
        slice_size = max(1, POSITIONS_AT_ONCE // stride)
        for start in range(0, len(chunks.starts), slice_size):
            chunk_slice = slice(start, start + slice_size)
            positions = (
                np.arange(stride + width - 1)[:, None] + chunks.starts[chunk_slice]
            )
            yield chunk_slice, apply_filters(
                positions, positions < chunks.ends[chunk_slice]
            )

    def _filtering(self, sequences: Sequences) -> _FilterFn:
        """Return a function that multiplies sliding windows of embeddings by the current filters.

        With one column per chunk, the windows at a position are consecutive rows and need no copy.
        Each matrix product is also too small for BLAS to start threads, which would only busy-wait.
        """
        num_filters, width, embed_dim = self.filters.shape
        filters = np.ascontiguousarray(self.filters.reshape(num_filters, -1).T)

        def apply_filters(positions: np.ndarray, in_bounds: np.ndarray) -> np.ndarray:
            vectors = np.zeros((*positions.shape, embed_dim), np.float32)
            for symbols in np.moveaxis(sequences.at(positions), -1, 0):
                vectors += self.embeddings.take(symbols, axis=0)
            vectors[~in_bounds] = 0
            columns = vectors.transpose(0, 2, 1).reshape(-1, positions.shape[1])
            return (
                sliding_window_view(columns, width * embed_dim, axis=0)[::embed_dim]
                @ filters
            )

        return apply_filters

    def _locate_peaks(
        self, sequences: Sequences, chunks: _Chunks
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum per chunk and the start of the first window to reach it."""
        stride = self.architecture.chunk_stride
        pooled = np.empty((len(chunks.starts), len(self.filters)), np.float32)
        # Taking the max of these distances from the chunk's end is much faster than argmax.
        distances = np.arange(stride, 0, -1).astype(np.min_scalar_type(stride))[
            :, None, None
        ]
        max_dist = np.empty(pooled.shape, distances.dtype)
        for chunk_slice, feature_maps in self._convolve(sequences, chunks):
            pooled[chunk_slice] = feature_maps.max(axis=0)
            max_dist[chunk_slice] = (
                (feature_maps == pooled[chunk_slice]) * distances
            ).max(axis=0)
        return pooled, chunks.starts[:, None] + stride - max_dist

    def _combine(self, pooled: np.ndarray, chunks: _Chunks) -> tuple[np.ndarray, ...]:
        """Return per-sequence probabilities and features, and per-chunk pooling coefficients."""
        seq_idx, starts, seq_ends, offsets = chunks
        activations = np.maximum(pooled + self.biases, 0)
        if self.architecture.combine == "max":
            coeffs = (
                activations == np.maximum.reduceat(activations, offsets)[seq_idx]
            ).astype(float)
        else:
            coeffs = np.clip(seq_ends - starts, 1, self.architecture.chunk_stride)[
                :, None
            ]
        coeffs = coeffs / np.add.reduceat(coeffs, offsets)[seq_idx]
        features = np.add.reduceat(coeffs * activations, offsets)
        probabilities = np.exp(
            -np.logaddexp(0, -(features @ self.weights + self.intercept))
        )
        return probabilities, features, coeffs


class ByteConvNet(ConvNet):
    """A ``ConvNet`` for one byte per position that uses lookup tables instead of matrix products.

    The vocabulary is small enough that every tap's output for every byte fits in the CPU cache.
    """

    def _filtering(self, sequences: Sequences) -> _FilterFn:
        stride = self.architecture.chunk_stride
        padding_idx = np.intp(len(self.embeddings))
        first, *rest = np.pad(
            self.embeddings, [(0, 1), (0, 0)]
        ) @ self.filters.transpose(1, 2, 0)

        def apply_filters(positions: np.ndarray, in_bounds: np.ndarray) -> np.ndarray:
            symbols = np.where(in_bounds, sequences.at(positions)[:, :, 0], padding_idx)
            feature_maps = first.take(symbols[:stride], axis=0)
            for tap, lookup_table in enumerate(rest, start=1):
                feature_maps += lookup_table.take(symbols[tap : tap + stride], axis=0)
            return feature_maps

        return apply_filters


class _Adam:
    """Sparse Adam optimizer that updates only the rows used by a batch, in place."""

    def __init__(self, param: np.ndarray):
        self._values, self._steps = param, 0
        self._mean = np.zeros_like(param)
        self._square = np.zeros_like(param)

    def step(self, rows: np.ndarray | slice, gradient: np.ndarray, lr: float) -> None:
        self._steps += 1
        exp_avg = self._mean[rows]
        exp_avg_sq = self._square[rows]
        exp_avg += 0.1 * (gradient - exp_avg)
        exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
        self._mean[rows], self._square[rows] = exp_avg, exp_avg_sq
        rms = np.sqrt(exp_avg_sq / (1 - 0.99**self._steps))
        self._values[rows] -= lr * (exp_avg / (1 - 0.9**self._steps)) / (rms + 1e-3)


def _sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse COO matrix of ``num_rows`` rows by ``dense``, summing duplicate entries."""
    products = (
        values * column.take(columns) for column in dense.T.astype(float, order="C")
    )
    return np.stack(
        [np.bincount(rows, product, num_rows) for product in products], axis=1
    )
