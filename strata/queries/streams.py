"""Tables maintained by streaming queries.

Each query lands the loads before ``cutoff`` in Bronze and runs its stream to completion, then
lands the remaining loads and restarts the stream from its checkpoint.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.jobs.run import Run
from strata.lake import Lake
from strata.plans import gold, silver
from strata.plans.gold import GoldTable
from strata.queries.history import History
from strata.queries.replay import AS_OF, CUTOFF, land_in_bronze, scratch_lake
from strata.sources import schemas
from strata.sources.schemas import RawTable
from strata.streaming import counts, tables


def _run_stream(
    history: History,
    sources: Sequence[RawTable],
    start_stream: Callable[[Lake], StreamingQuery],
    cutoff: datetime,
) -> Lake:
    lake = scratch_lake(history.spark)
    for loads in history.split([cutoff]):
        land_in_bronze(lake, loads, sources, Run.start())
        start_stream(lake).awaitTermination()
    return lake


def _read_gold_or_empty(lake: Lake, history: History, table: GoldTable) -> DataFrame:
    """Read a Gold table, or return an empty DataFrame if it does not exist.

    A stream that received no input files has not created its tables.
    """
    gold_table = lake.gold(table)
    return (
        gold_table.read() if gold_table.exists else history.gold(table, AS_OF).limit(0)
    )


def stream_orders_upsert(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return Silver orders with their raw row counts, which reveal any file processed twice."""
    lake = _run_stream(
        History(spark, folder), [schemas.ORDERS], tables.start_orders_stream, cutoff
    )
    orders = lake.silver(silver.ORDERS).read()
    return orders.selectExpr(*silver.ORDERS.columns, "_rows_seen AS rows_seen")


def stream_delivery_status(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream carrier API pages and return each parcel's status, location and delay flags."""
    history = History(spark, folder)
    start_stream = partial(tables.start_deliveries_stream, as_of=as_of)
    lake = _run_stream(history, [schemas.API_PAGES], start_stream, cutoff)
    return _read_gold_or_empty(lake, history, gold.FACT_SHIPMENT_DELIVERY)


def stream_sales_daily(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Stream orders and order items and return the daily sales mart."""
    history = History(spark, folder)
    sources = [schemas.ORDERS, schemas.ORDER_ITEMS]
    lake = _run_stream(history, sources, tables.start_sales_stream, cutoff)
    return _read_gold_or_empty(lake, history, gold.FACT_SALES_DAILY)


def stream_tracking_event_counts(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Stream carrier API pages and count distinct tracking events per day and status."""
    lake = _run_stream(
        History(spark, folder),
        [schemas.API_PAGES],
        counts.start_scan_counts_stream,
        cutoff,
    )
    return counts.get_scan_counts_table(lake).read()


def stream_payment_checks(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Stream payments and count data quality rule violations per load."""
    start_stream = partial(counts.start_quality_checks_stream, table=silver.PAYMENTS)
    lake = _run_stream(History(spark, folder), [schemas.PAYMENTS], start_stream, cutoff)
    return counts.read_check_results(lake, silver.PAYMENTS)
