"""A size-bounded Bloom filter, built in Spark and probed in NumPy, to prefilter join inputs."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from strata.functions.sql import quote
from strata.operators.frames import aggregate

MAX_BYTES = 64 << 20

# A hash's low bits select a 64-bit block; the six bits at each of these offsets select a bit in it.
_SHIFTS = (34, 40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    blocks: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of all hashes present in the filter, plus possible false positives."""
        hashes = hashes.view(np.uint64)
        blocks = self.blocks.take((hashes & (len(self.blocks) - 1)).view(np.int64))
        indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            matches = np.flatnonzero(blocks >> (hashes >> shift & 63) & 1)
            indices = indices[matches]
            hashes = hashes[matches]
            blocks = blocks[matches]
        return indices


def build_bloom_filter(
    df: DataFrame, column: str, max_bytes: int = MAX_BYTES
) -> BloomFilter:
    """Build a Bloom filter from a column of 64-bit hashes.

    The size is capped at ``max_bytes``; exceeding its capacity only raises the false positive rate.
    """
    num_blocks = 1 << (min(2 * df.count() + 1, max_bytes // 8).bit_length() - 1)
    hash_col = quote(column)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {s}) & 63))" for s in _SHIFTS
    )
    masks_df = df.selectExpr(
        f"{hash_col} & {num_blocks - 1} AS block", f"{mask_expr} AS bits"
    )
    block_masks = aggregate(masks_df, ["block"], bits="bit_or(bits)").toArrow()
    blocks = np.zeros(num_blocks, np.int64)
    blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
    return BloomFilter(blocks.view(np.uint64))
