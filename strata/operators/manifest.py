"""Change manifests record which keys changed and when, so downstream layers avoid full diffs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from strata.functions.sql import to_utc, literal, quote, quote_all
from strata.functions.times import utc_date
from strata.operators.cleaning import DELETED_FLAG, is_soft_deleted, keep_latest
from strata.operators.frames import aggregate
from strata.operators.joins import semi_join
from strata.operators.key_filter import candidates

STAMP_COLUMNS = {
    "silver_run_id": "string",
    "changed_at": "timestamp",
    "change_date": "date",
}


def build_manifest(
    df: DataFrame, keys: Sequence[str], run_id: str, changed_at: str
) -> DataFrame:
    """Build an entry for each changed current row: DELETE if soft-deleted, otherwise UPSERT.

    ``run_id`` and ``changed_at`` are SQL expressions.
    """
    return df.selectExpr(
        *map(quote, keys),
        f"if({is_soft_deleted(df)}, 'DELETE', 'UPSERT') AS operation",
        f"{run_id} AS silver_run_id",
        f"{changed_at} AS changed_at",
        f"{utc_date(changed_at)} AS change_date",
    )


def affected_parents(
    incoming: DataFrame, target: DataFrame, keys: Sequence[str], parent_col: str
) -> DataFrame:
    """Return the parent keys of incoming rows and their matching target rows, with duplicates.

    A row that moves to another parent therefore also affects its previous parent.
    """
    incoming_keys = incoming.select(*keys)
    matched = semi_join(candidates(target, incoming_keys), incoming_keys.distinct())
    return matched.select(parent_col).union(incoming.select(parent_col))


def state_after_each_load(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], load_col: str
) -> DataFrame:
    """Return each key's soft-delete flag as of every load that contained the key.

    Rows are first deduplicated by key and load, so window size is bounded by the number of loads.
    """
    if DELETED_FLAG not in df.columns:
        return df.select(*keys, load_col).distinct()
    sort_cols = dict.fromkeys([*order_by, load_col, DELETED_FLAG])
    latest_expr = f"""max(struct({quote_all(sort_cols)})) OVER (
        PARTITION BY {quote_all(keys)} ORDER BY {quote(load_col)} ROWS UNBOUNDED PRECEDING)"""
    return keep_latest(df, [*keys, load_col], order_by).selectExpr(
        *map(quote, [*keys, load_col]),
        f"({latest_expr}).{DELETED_FLAG} AS {DELETED_FLAG}",
    )


def changed_since(manifest: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the entries strictly after ``watermark``; the date filter prunes older partitions."""
    if watermark is None:
        return manifest
    start_date = literal(to_utc(watermark).date())
    return manifest.filter(
        f"change_date >= {start_date} AND changed_at > {literal(watermark)}"
    )


def net_operations(manifest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's latest ``operation`` and ``changed_at``, and its count of ``entries``."""
    return aggregate(
        manifest,
        keys,
        entries="count(*)",
        operation="if(max_by(operation = 'DELETE', changed_at), 'DELETE', 'UPSERT')",
        changed_at="max(changed_at)",
    )
