"""Subword lattices for summing probabilities over all segmentations of a word."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from strata.llm import ragged

SECTION_BYTES = 1024


class PieceTrie:
    """A trie of reversed pieces, so one traversal finds every piece that ends at a position."""

    def __init__(self, pieces: Sequence[bytes]):
        arcs: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in reversed(piece):
                node = arcs.setdefault(node << 8 | byte, len(arcs) + 1)
            terminal_nodes.append(node)
        self.n_pieces = len(pieces)
        self.longest = max(map(len, pieces))
        self.joined = _adjacent_byte_pairs(pieces)
        self._arcs = pd.Index(list(arcs), np.int64)
        self.piece_at = np.full(len(arcs) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))

    def step(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Advance each node by one byte, returning 0 (the root) where there is no transition."""
        return self._arcs.get_indexer(nodes << 8 | data) + 1


class Lattice:
    """A graph with a vertex at every byte boundary of every word and an edge for every piece.

    The vocabulary must contain every single byte. Edges are sorted by end offset within their
    word, so a pass over the graph takes one vectorized step per byte of the longest word.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = ragged.flatten_bytes(words)
        lengths = np.diff(offsets)
        depths = ragged.concat_ranges(1, lengths)
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        word_ids = ragged.owners(lengths)[order]
        depths = depths[order]

        # Vertex 0 is the shared start of all words; the rest are numbered by their byte's rank.
        vertex_after = np.empty(len(data), np.int64)
        vertex_after[order] = np.arange(1, len(data) + 1)
        self._finals = vertex_after[offsets[1:] - 1]

        edges_by_length = []
        active = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(active):
            length = len(edges_by_length) + 1
            nodes = trie.step(nodes, data[order[active] - length + 1])
            pieces = trie.piece_at[nodes]
            ends = active[pieces >= 0]
            sources = np.where(
                depths[ends] > length, vertex_after[order[ends] - length], 0
            )
            edges_by_length.append((ends, sources, pieces[pieces >= 0]))
            can_extend = (nodes > 0) & (depths[active] > length)
            active = active[can_extend]
            nodes = nodes[can_extend]

        ends, sources, pieces = map(np.concatenate, zip(*edges_by_length))
        edge_order = np.argsort(ends, kind="stable")
        self._sources = sources[edge_order]
        self._targets = ends[edge_order] + 1
        self.pieces, self.word_of_edge = pieces[edge_order], word_ids[self._targets - 1]
        self._first_edge = ragged.lengths_to_offsets(np.bincount(ends))
        self._levels = ragged.lengths_to_offsets(np.bincount(depths)[1:]).tolist()

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalized over all its segmentations.

        ``weights`` holds one log probability per edge, or one row per edge for multiple models.
        """
        return self.forward(weights)[self._finals]

    def edge_posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is used in its word's segmentation."""
        log_alpha = self.forward(weights)
        posteriors = np.exp(
            log_alpha[self._sources] + weights - log_alpha[self._targets]
        )
        vertex_posteriors = np.zeros(len(log_alpha))
        vertex_posteriors[self._finals] = 1
        for first, last in zip(self._levels[-2::-1], self._levels[:0:-1]):
            edges = slice(self._first_edge[first], self._first_edge[last])
            posteriors[edges] *= vertex_posteriors[self._targets[edges]]
            vertex_posteriors[self._sources[edges]] += posteriors[edges]
        return posteriors

    def forward(self, weights: np.ndarray, initial: Sequence = (0,)) -> np.ndarray:
        """Return the forward log probability of each vertex, summing over all paths to it.

        For a single word, ``initial`` can supply precomputed values for the first few vertices.
        """
        log_alpha = np.zeros((len(self._first_edge), *weights.shape[1:]))
        log_alpha[: len(initial)] = initial
        for first, last in pairwise(self._levels[len(initial) - 1 :]):
            starts = self._first_edge[first:last]
            edges = slice(starts[0], self._first_edge[last])
            scores = log_alpha.take(self._sources[edges], axis=0) + weights[edges]
            log_alpha[first + 1 : last + 1] = np.logaddexp.reduceat(
                scores, starts - starts[0]
            )
        return log_alpha


def word_likelihoods(
    words: pa.Array, trie: PieceTrie, table: np.ndarray, max_bytes: int
) -> np.ndarray:
    """Return log likelihoods for words of any length, capping each lattice at about ``max_bytes``.

    ``table`` holds log probabilities, with one row per piece and one column per model.
    """
    sections, word_ids = split_sections(words, trie.joined)
    sums = np.zeros((len(words), table.shape[1]))
    for chunk in ragged.iter_batch_slices(ragged.flatten_bytes(sections)[1], max_bytes):
        if chunk.stop - chunk.start == 1:
            scores = _chunked_log_likelihoods(
                sections[chunk.start].as_py(), trie, table, max_bytes
            )
        else:
            lattice = Lattice(sections[chunk], trie)
            scores = lattice.log_likelihoods(table.take(lattice.pieces, 0))
        np.add.at(sums, word_ids[chunk], scores)
    return sums


def split_sections(
    words: pa.Array, joined: np.ndarray, force: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Split long words for independent scoring, returning the sections and their word indices.

    Splits fall between bytes that are not adjacent in any piece, according to ``joined``. Every
    segmentation has a boundary there, so none is lost. A run with no safe split point is left
    intact, unless ``force`` is set to cap the section length.
    """
    data, offsets = ragged.flatten_bytes(words)
    can_split = np.ones(len(data) + 1, bool)
    can_split[1:-1] = ~joined[data[:-1], data[1:]]
    can_split[offsets] = True
    safe_splits = np.flatnonzero(can_split)
    counts = -(-np.diff(offsets) // SECTION_BYTES)
    targets = np.repeat(offsets[:-1], counts) + SECTION_BYTES * ragged.concat_ranges(
        0, counts
    )
    splits = safe_splits[np.searchsorted(safe_splits, targets)]
    if force:
        splits = np.minimum(splits, targets + SECTION_BYTES)
    starts = splits[np.diff(splits, append=len(data)) > 0]
    sections = ragged.to_binary_array(data, np.append(starts, len(data)))
    return sections, np.searchsorted(offsets, starts, "right") - 1


def _chunked_log_likelihoods(
    word: bytes, trie: PieceTrie, table: np.ndarray, chunk_size: int
) -> np.ndarray:
    """Compute one word's log likelihoods in chunks, carrying forward scores between lattices."""
    log_alpha = np.zeros((1, table.shape[1]))
    for offset in range(0, len(word), chunk_size):
        lattice = Lattice(
            pa.array([word[offset + 1 - len(log_alpha) : offset + chunk_size]]), trie
        )
        log_alpha = lattice.forward(table.take(lattice.pieces, 0), log_alpha)[
            -trie.longest :
        ]
    return log_alpha[-1]


def _adjacent_byte_pairs(pieces: Sequence[bytes]) -> np.ndarray:
    """Return a 256x256 boolean matrix marking the byte bigrams that occur in any piece."""
    is_adjacent = np.zeros((256, 256), bool)
    for pair in {pair for piece in pieces for pair in pairwise(piece)}:
        is_adjacent[pair] = True
    return is_adjacent
