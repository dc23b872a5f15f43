"""Bloom filters that prune rows with non-matching keys before a shuffle.

A filter is a table of at most ``BLOCKS`` rows, about 7 MB when broadcast, regardless of key count.
The false positive rate grows with the number of keys, to about 7% at six million. It is therefore
only a prefilter for an exact join or aggregation and never affects results. Matching is null-safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from strata.functions.hashing import fingerprint
from strata.operators.frames import aggregate, with_columns

BLOCKS = 1 << 17
# A key sets one bit in each 64-bit word of its block.
WORDS = 4


def split_candidates(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on all ``keys_df`` columns."""
    key_types = dict(keys_df.dtypes)
    # Equal values of different types hash differently.
    if not key_types.items() <= set(df.dtypes):
        return df, df.limit(0)
    key_hash = fingerprint(key_types)
    block_id = f"({key_hash} & {BLOCKS - 1})"
    masks = {
        f"_word_{n}": f"shiftleft(1L, int(shiftright({key_hash}, {32 + 6 * n}) & 63))"
        for n in range(WORDS)
    }
    words = {word: f"coalesce(bit_or({mask}), 0L)" for word, mask in masks.items()}
    bloom_df = broadcast(
        aggregate(with_columns(keys_df, _block=block_id), ["_block"], **words)
    )
    bit_checks = (f"({word} & {mask}) != 0" for word, mask in masks.items())
    may_match = expr(" AND ".join([f"_block = {block_id}", *bit_checks]))
    return df.join(bloom_df, may_match, "left_semi"), df.join(
        bloom_df, may_match, "left_anti"
    )


def candidates(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows that match ``keys_df``, plus all rows of any false positive keys."""
    return split_candidates(df, keys_df)[0]
