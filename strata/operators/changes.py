"""Upserts and change feeds between snapshots of a keyed table. Key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strata.functions.hashing import fingerprint
from strata.functions.sql import quote
from strata.operators.cleaning import keep_latest
from strata.operators.frames import aggregate, with_columns
from strata.operators.joins import null_safe_join, anti_join
from strata.operators.key_filter import candidates, split_candidates
from strata.operators.schemas import (
    conform_to_schema,
    require_columns,
    union_with_schema_evolution,
)

OPERATIONS = ("INSERT", "UPDATE", "DELETE")


def changed_keys(
    upserts: DataFrame, keys: Sequence[str], deletes: DataFrame | None
) -> DataFrame:
    """Return the upserted and deleted keys; fail if either input is missing a key column."""
    require_columns(upserts, keys)
    if deletes is None:
        return upserts.select(*keys)
    require_columns(deletes, keys)
    return upserts.select(*keys).unionByName(deletes.select(*keys))


def upsert_rows(
    target: DataFrame,
    upserts: DataFrame,
    keys: Sequence[str],
    deletes: DataFrame | None = None,
) -> DataFrame:
    """Remove the keys in ``deletes`` from ``target``, then apply ``upserts`` (one row per key).

    Columns are matched by name; a column missing from either side is filled with nulls.
    """
    unchanged = anti_join(target, changed_keys(upserts, keys, deletes))
    return union_with_schema_evolution(unchanged, upserts)


def change_feed(
    old: DataFrame, new: DataFrame, keys: Sequence[str], skip_unchanged: bool = False
) -> DataFrame:
    """Compute the change feed from ``old`` to ``new``, with an ``operation`` for each row.

    A key only in ``new`` is an INSERT, a key in both is an UPDATE, and a key only in ``old`` is a
    DELETE with null non-key columns. Unless ``skip_unchanged`` is set, only the key columns of
    ``old`` are read.
    """
    joined = null_safe_join(
        with_columns(old, _old="true"), with_columns(new, _new="true"), keys, "full"
    )
    if skip_unchanged:
        unchanged = " AND ".join(
            f"l.{quote(name)} <=> r.{quote(name)}" for name in new.columns
        )
        joined = joined.filter(f"_old IS NULL OR _new IS NULL OR NOT ({unchanged})")
    columns = (
        (
            f"coalesce(r.{quote(n)}, l.{quote(n)}) AS {quote(n)}"
            if n in keys
            else f"r.{quote(n)}"
        )
        for n in new.columns
    )
    operation = (
        "CASE WHEN _old IS NULL THEN 'INSERT' WHEN _new THEN 'UPDATE' ELSE 'DELETE' END"
    )
    return joined.selectExpr(*columns, f"{operation} AS operation")


def net_changes(feed: DataFrame, keys: Sequence[str], sequence_col: str) -> DataFrame:
    """Return the latest change per key from combined, duplicated or out-of-order feeds."""
    return keep_latest(feed, keys, [sequence_col])


def split_feed(feed: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a feed with one row per key into rows to upsert and keys to delete."""
    upserts = feed.filter("operation != 'DELETE'").drop("operation")
    return upserts, feed.filter("operation = 'DELETE'").select(*keys)


def effective_changes(
    target: DataFrame, feed: DataFrame, keys: Sequence[str], locator_cols: Sequence[str]
) -> DataFrame:
    """Return the feed entries that actually modify ``target``, which has the same data columns.

    ``old`` holds the ``locator_cols`` of the replaced or deleted row and ``new`` the upserted row;
    either may be null. Entries whose key is definitely not in ``target`` are not shuffled.
    """

    def to_struct(alias: str, columns: Sequence[str]) -> str:
        return "struct(" + ", ".join(f"{alias}.{quote(name)}" for name in columns) + ")"

    def comparable(alias: str, name: str, dtype: str) -> str:
        return (
            f"to_json({alias}.{quote(name)})"
            if "map<" in dtype
            else f"{alias}.{quote(name)}"
        )

    equal = " AND ".join(
        f"{comparable('l', *c)} <=> {comparable('r', *c)}" for c in target.dtypes
    )
    candidate_rows, unmatched = split_candidates(feed, target.select(*keys))
    joined = null_safe_join(
        candidate_rows, with_columns(target, _old="true"), keys, "left"
    )
    is_upsert = "l.operation != 'DELETE'"
    exists = "_old IS NOT NULL"
    changes = joined.filter(
        f"if({is_upsert} AND {exists}, NOT ({equal}), {is_upsert} OR {exists})"
    ).selectExpr(
        f"if({exists}, {to_struct('r', locator_cols)}, NULL) AS old",
        f"if({is_upsert}, {to_struct('l', target.columns)}, NULL) AS new",
    )
    inserts = (
        unmatched.alias("l")
        .filter(is_upsert)
        .selectExpr(f"{to_struct('l', target.columns)} AS new")
    )
    return changes.unionByName(inserts, allowMissingColumns=True)


def affected_groups(
    old: DataFrame, new: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct old and new groups of changed rows; a row that moved affects both."""
    return old.select(*group_cols).union(new.select(*group_cols)).distinct()


def feed_effect(
    target: DataFrame,
    feed: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row counting the ``target`` rows ``changed`` and ``deleted`` by a feed.

    A row has changed if it differs in ``compare_cols``. Those columns are hashed before the join,
    so only keys and a 64-bit hash are shuffled, and only for rows that may match the feed.
    """
    dtypes = {
        name: dtype
        for name, dtype in feed.dtypes
        if name in compare_cols and name not in keys
    }
    if not dtypes:
        feed = feed.filter("operation = 'DELETE'")
    candidate_rows = candidates(target, feed.select(*keys))
    hashed_target = with_columns(
        conform_to_schema(candidate_rows, dtypes), _values=fingerprint(dtypes)
    )
    return aggregate(
        null_safe_join(
            hashed_target,
            with_columns(feed, _values=fingerprint(dtypes)),
            keys,
            "inner",
        ),
        changed="count_if(r.operation != 'DELETE' AND l._values != r._values)",
        deleted="count_if(r.operation = 'DELETE')",
    )
