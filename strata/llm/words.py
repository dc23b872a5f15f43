"""Vectorized word splitting and hashing for batches of texts, with no per-word Python objects."""

import string

import numpy as np
import pyarrow as pa

from strata.llm import ragged

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_CASE_FOLD_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0 for byte in range(256)
).lower()
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words:
    """Splits texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z.

    Words are indexed across the batch; those of text ``i`` run from ``offsets[i]`` up to, but not
    including, ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = ragged.flatten_bytes(texts)
        self._data = np.frombuffer(
            data.tobytes().translate(_CASE_FOLD_TABLE) + bytes(8), np.uint8
        )
        in_word = self._data[: len(data) + 1] != 0
        prev_in_word = np.roll(in_word, 1)
        is_boundary = prev_in_word != in_word
        is_boundary[text_offsets] = True
        self._starts = np.flatnonzero(is_boundary & in_word)
        self._lengths = np.flatnonzero(is_boundary & prev_in_word) - self._starts
        self.offsets = np.searchsorted(self._starts, text_offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as strings."""
        lengths = self._lengths[indices]
        data = self._data[ragged.concat_ranges(self._starts[indices], lengths)]
        return ragged.to_string_array(data, ragged.lengths_to_offsets(lengths)).cast(
            pa.string()
        )

    def hashes(self, stem: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``stem`` bytes."""
        lengths = self._lengths if stem is None else np.minimum(self._lengths, stem)
        n_lanes = (lengths + 7) // 8
        word_indices = ragged.owners(n_lanes)
        lane_offsets = 8 * ragged.concat_ranges(0, n_lanes)
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        lanes = uint64_view[self._starts[word_indices] + lane_offsets]
        lanes &= _PREFIX_MASKS[np.minimum(lengths[word_indices] - lane_offsets, 8)]
        salts = (lane_offsets + ((stem or 0) << 32)).view(np.uint64)
        return np.add.reduceat(
            mix64(mix64(lanes) + salts), ragged.lengths_to_offsets(n_lanes)[:-1]
        )


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a signed hash of the ``width``-word shingle starting at each word; may span texts."""
    shingles = hashes
    for offset in range(1, width):
        shingles = mix64(shingles) + np.roll(hashes, -offset)
    return shingles.view(np.int64)
