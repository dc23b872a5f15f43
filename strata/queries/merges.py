"""Partial table operations: upserts, deletes, partition rewrites and key lookups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.operators.changes import change_feed
from strata.operators.cleaning import is_soft_deleted, drop_soft_deleted
from strata.operators.joins import semi_join
from strata.plans import audits, silver
from strata.plans.facts import PURCHASE_CALENDAR
from strata.queries.history import History
from strata.queries.replay import CUTOFF, scratch_lake
from strata.scratch import materialize
from strata.session import run_concurrently
from strata.storage.layout import Layout
from strata.storage.tables import DEFAULT_BUCKETS

ORDERS_BY_MONTH = Layout(
    ("order_id",), partition_by=("purchase_year", "purchase_month")
)


def upsert_with_deletes(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Upsert order items loaded since ``cutoff`` into a table of earlier, non-deleted items.

    Soft-deleted items are hard-deleted from the table. Each stored row is returned with its
    ``origin``: INSERTED, UPDATED or KEPT.
    """
    history = History(spark, folder)
    items = silver.ORDER_ITEMS
    lake = scratch_lake(spark, DEFAULT_BUCKETS)
    initial_df, batch_df = (loads.silver(items) for loads in history.split([cutoff]))
    table = lake.table("order_items", items.layout)
    before, batch_df = run_concurrently(
        spark,
        lambda: table.overwrite(drop_soft_deleted(initial_df)),
        lambda: materialize(batch_df),
    )
    after = before.upsert(
        drop_soft_deleted(batch_df), batch_df.filter(is_soft_deleted(batch_df))
    )
    upsert_keys_df = drop_soft_deleted(batch_df).select(*items.keys)
    changes_df = materialize(
        change_feed(
            semi_join(before.read(), upsert_keys_df), upsert_keys_df, items.keys
        )
    )
    origin_expr = "decode(operation, 'INSERT', 'INSERTED', 'UPDATE', 'UPDATED', 'KEPT')"
    result_df = after.read().join(changes_df, list(items.keys), "left")
    return result_df.selectExpr(*items.columns, f"{origin_expr} AS origin")


def replace_partitions(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Update a month-partitioned table of non-deleted orders and report changes per partition."""
    history = History(spark, folder)
    orders = silver.ORDERS

    def prepare_orders(df: DataFrame) -> DataFrame:
        return drop_soft_deleted(df).selectExpr("*", *PURCHASE_CALENDAR)

    table = scratch_lake(spark).table("orders", ORDERS_BY_MONTH)
    before = table.overwrite(prepare_orders(history.before(cutoff).silver(orders)))
    keys_df = _order_ids(history.since(cutoff))
    latest_df = prepare_orders(semi_join(history.silver(orders), keys_df))
    changes_df = change_feed(
        before.read_for(keys_df), latest_df, orders.keys, skip_unchanged=True
    )
    after = before.apply(materialize(changes_df))
    report_df = materialize(audits.partition_changes(before, after))
    after.tidy()
    return report_df


def read_items_for_changed_orders(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Read the stored items of orders loaded since ``cutoff`` using a key-prefix lookup."""
    history = History(spark, folder)
    items = silver.ORDER_ITEMS
    lake = scratch_lake(spark, DEFAULT_BUCKETS)
    snapshot = lake.silver(items).overwrite(history.silver(items))
    return snapshot.read_for(_order_ids(history.since(cutoff)))


def _order_ids(history: History) -> DataFrame:
    return (
        silver.ORDERS.clean(history.raw(silver.ORDERS.source))
        .select("order_id")
        .distinct()
    )
