"""Cleaning and deduplication of raw rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from strata.functions.sql import literal, quote, quote_all
from strata.functions.times import parse_iso_time
from strata.operators.frames import aggregate, with_columns
from strata.operators.schemas import require_columns

DELETED_FLAG = "is_deleted"


def is_soft_deleted(df: DataFrame) -> str:
    """Return a non-nullable SQL predicate that is true for the soft-deleted rows of ``df``."""
    return (
        f"(CAST({DELETED_FLAG} AS bigint) <=> 1)"
        if DELETED_FLAG in df.columns
        else "false"
    )


def drop_soft_deleted(df: DataFrame) -> DataFrame:
    """Drop soft-deleted rows; a null flag or a missing flag column counts as not deleted."""
    return df.filter(f"NOT {is_soft_deleted(df)}")


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing spaces, but no other whitespace, from all string columns."""
    string_cols = (name for name, dtype in df.dtypes if dtype == "string")
    return with_columns(df, **{name: f"trim({quote(name)})" for name in string_cols})


def standardize_case(
    df: DataFrame, upper_cols: Sequence[str] = (), title_cols: Sequence[str] = ()
) -> DataFrame:
    """Upper-case ``upper_cols`` and title-case ``title_cols``, ignoring missing columns."""
    case_funcs = dict.fromkeys(upper_cols, "upper") | dict.fromkeys(
        title_cols, "initcap"
    )
    columns = (name for name in df.columns if name in case_funcs)
    return with_columns(
        df, **{name: f"{case_funcs[name]}({quote(name)})" for name in columns}
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with per-column defaults, ignoring missing columns."""
    columns = (name for name in df.columns if name in defaults)
    return with_columns(
        df, **{n: f"coalesce({quote(n)}, {literal(defaults[n])})" for n in columns}
    )


def parse_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as ISO timestamps; unparseable values become null."""
    return with_columns(df, **{name: parse_iso_time(quote(name)) for name in columns})


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    /,
    **aggregations: str,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values.

    Ties are broken by the remaining columns from left to right. Nulls rank lowest, and null keys
    are grouped like any other. The ordering is total, so the result is independent of row order
    and batching. Partial aggregation runs before the shuffle, so a hot key sends one row per task.
    ``aggregations`` are extra aggregates over all rows of each key; an input column with the same
    name is excluded from the ordering.
    """
    require_columns(df, [*keys, *order_by])
    dtypes = {name: dtype for name, dtype in df.dtypes if name not in aggregations}
    value_cols = [
        name for name in dict.fromkeys([*order_by, *dtypes]) if name not in keys
    ]
    # Map columns are not orderable, so they are kept in the row but left out of the sort key.
    sort_cols = [name for name in value_cols if "map<" not in dtypes[name]]
    row = f"struct({quote_all(value_cols)})"
    sort_key = f"struct({quote_all(sort_cols)})"
    latest_expr = (
        f"max({row})" if sort_cols == value_cols else f"max_by({row}, {sort_key})"
    )
    latest_df = aggregate(df, keys, _winner=latest_expr, **aggregations)
    return latest_df.selectExpr(
        *(quote(name) if name in keys else f"_winner.{quote(name)}" for name in dtypes),
        *map(quote, aggregations),
    )
