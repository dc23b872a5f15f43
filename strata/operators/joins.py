"""Equi-joins that stay balanced when the join key is skewed.

Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle
and nothing downstream relies on the join's partitioning. A side just deduplicated by the join key
would reuse its partitioning, which prevents the split. Null-safe equality hashes differently from
plain grouping, so it forces a separate shuffle on both sides. Spark then uses runtime statistics
to broadcast a small side or otherwise split the skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strata.functions.sql import quote


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, aliasing the sides as ``l`` and ``r``."""
    condition = " AND ".join(f"l.{quote(key)} <=> r.{quote(key)}" for key in keys)
    return left.alias("l").join(right.alias("r"), expr(condition), how)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a null-safe match in ``keys_df`` on all its columns."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in ``keys_df``."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_anti")


def lookup_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``table``, which has one row per key; null keys never match."""
    lookup_cols = (f"r.{quote(name)}" for name in table.columns if name != key)
    lookup_df = table.filter(f"{quote(key)} IS NOT NULL")
    return null_safe_join(df, lookup_df, [key], how).selectExpr("l.*", *lookup_cols)
