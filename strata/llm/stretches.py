"""Tokenize each distinct segment in a batch once, since repeated words dominate tokenizer time."""

from abc import ABC, abstractmethod
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strata.llm import ragged

# Pre-tokenization pattern that GPT-2-style byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_ID = np.dtype("<i4")

CACHE_BYTES = 48 << 20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_NON_SPACE_MASK = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), _MULTIBYTE_SPACE_LEAD_BYTES
)


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently tokenizable segments and return them with per-text offsets.

    Splits occur before a space not followed by whitespace, and between an ASCII letter and an
    ASCII non-letter. A ``SPLIT_PATTERN`` match always starts at such a boundary, and the preceding
    matches are the same as if the text ended there.
    """
    data, text_offsets = ragged.flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[_NON_SPACE_MASK[data[spaces + 1]]]] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return ragged.to_string_array(data, boundaries), np.searchsorted(
        boundaries, text_offsets
    )


class SegmentEncoder(ABC):
    """Base class for batch tokenizers that encode and cache distinct segments.

    Segments are cached in Arrow arrays, which fit four times as many entries as a dict of the
    same size. The cache is cleared once it exceeds ``cache_bytes``.
    """

    def __init__(self, cache_bytes: int = CACHE_BYTES):
        self._cache_bytes = cache_bytes
        self._forget()

    @abstractmethod
    def encode_stretches(self, segments: list[str]) -> Iterable[bytes]:
        """Return the packed token ids for each segment."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        if self._known.nbytes + self._ids.nbytes > self._cache_bytes:
            self._forget()
        # Growing the cache copies it, and Arrow would otherwise retain the old copies' memory.
        pa.default_memory_pool().release_unused()
        segments, offsets = split_segments(texts)
        dict_encoded = segments.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        segment_tokens = self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return ragged.to_list_array(
            segment_tokens.values, segment_tokens.offsets.to_numpy()[offsets]
        )

    def _places(self, distinct_segments: pa.Array) -> np.ndarray:
        """Return the cache index of each segment, encoding and inserting any cache misses."""
        batch_indices = (
            pc.index_in(self._known, distinct_segments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(distinct_segments.take(misses))
        return cache_indices

    def _learn(self, segments: pa.Array) -> None:
        packed = list(
            self.encode_stretches(segments.to_numpy(zero_copy_only=False).tolist())
        )
        counts = (
            np.fromiter(map(len, packed), np.int64, len(packed)) // TOKEN_ID.itemsize
        )
        ids = ragged.to_list_array(
            np.frombuffer(b"".join(packed), TOKEN_ID), ragged.lengths_to_offsets(counts)
        )
        self._known = pa.concat_arrays([self._known, segments])
        self._ids = pa.concat_arrays([self._ids, ids])

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )
