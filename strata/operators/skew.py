"""Salted joins, which spread a hot key over many tasks whatever the session's settings are."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strata.functions.hashing import fingerprint
from strata.functions.sql import is_in, quote, quote_all
from strata.operators.frames import aggregate, with_columns

# Up to this many numbered children of a parent stay together; more are spread over many slices.
ROWS_PER_SALT_BUCKET = 1024
MAX_SALT_BUCKETS = 8192

# A value is popular if it has this share of the rows, so there are at most 100 of them.
HOT_KEY_MIN_SHARE = 0.01
HOT_KEY_SALT_BUCKETS = 512


def join_parents(
    children: DataFrame,
    parents: DataFrame,
    key: str,
    position: str,
    details: DataFrame | None = None,
) -> DataFrame:
    """Inner-join children to their parents, one per key, salting the large families.

    A parent's children differ in the integer ``position``, so a large family betrays itself by
    positions beyond the first ``SLICE_ROWS``. Only those are salted and only their parents are
    copied. File statistics let the search for them skip ordinary data.

    ``details``, at most one row per key and position, are left-joined to the children. For the
    first positions they are gathered by parent, so that those children are shuffled only once.
    """
    number = quote(position)
    beyond = f"{number} < 0 OR {number} >= {ROWS_PER_SALT_BUCKET}"
    salt = f"pmod(xxhash64({number} DIV {ROWS_PER_SALT_BUCKET}), {MAX_SALT_BUCKETS})"
    first = children.filter(f"{number} IS NULL OR NOT ({beyond})").join(parents, key)
    further = with_columns(children.filter(beyond), _slice=salt)
    large = aggregate(further, [key], _slices="collect_set(_slice)")
    copies = with_columns(parents.join(large, key), _slice="explode(_slices)").drop(
        "_slices"
    )
    if details is not None:
        added = [name for name in details.columns if name not in (key, position)]
        entries = f"map_from_entries(collect_list(struct({number}, struct({quote_all(added)}))))"
        gathered = aggregate(details.filter(f"NOT ({beyond})"), [key], _details=entries)
        own = {
            name: f"try_element_at(_details, {number}).{quote(name)}" for name in added
        }
        first = with_columns(first.join(gathered, key, "left"), **own).drop("_details")
        further = further.join(details.filter(beyond), [key, position], "left")
    return first.unionByName(further.join(copies, [key, "_slice"]).drop("_slice"))


def find_hot_keys(df: DataFrame, *columns: str) -> dict[str, list]:
    """For each column, its popular values and perhaps a few nearly so, from one sketching scan."""
    most = int(1 / HOT_KEY_MIN_SHARE)
    sketches = (f"approx_top_k({quote(name)}, {most}, {10 * most})" for name in columns)
    rows, *tops = df.selectExpr("count(*)", *sketches).first()
    least = max(HOT_KEY_MIN_SHARE * rows, 2)
    return {
        name: sorted(
            value for value, count in top if value is not None and count >= least
        )
        for name, top in zip(columns, tops)
    }


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Whether some combination of values of ``keys``, nulls included, is popular."""
    hashed = fingerprint({name: kind for name, kind in df.dtypes if name in keys})
    return bool(find_hot_keys(df.selectExpr(f"{hashed} AS key"), "key")["key"])


def salted_lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    popular: Sequence,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join ``table``, which has one row per key, salting null and the ``popular`` keys.

    Their rows are spread by the columns ``spread_by``. The result is the same for any list.
    """
    is_hot = f"{quote(key)} IS NULL OR {is_in(quote(key), popular)}"
    salt = (
        f"if({is_hot}, pmod(hash({quote_all(spread_by)}), {HOT_KEY_SALT_BUCKETS}), 0)"
    )
    copies = with_columns(
        table,
        _slice=f"explode(sequence(0, if({is_hot}, {HOT_KEY_SALT_BUCKETS - 1}, 0)))",
    )
    return (
        with_columns(df, _slice=salt)
        .join(copies, [key, "_slice"], "left")
        .drop("_slice")
    )


def skew_aware_lookup(
    df: DataFrame, table: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """``salted_lookup`` with the popular keys of ``df``, which one more scan of it finds."""
    return salted_lookup(df, table, key, find_hot_keys(df, key)[key], spread_by)
