"""Full builds of the Gold star schema and its marts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.refresh import TableWriter
from strata.jobs.run import Run
from strata.operators.frames import summary_frame
from strata.plans import gold, marts
from strata.plans.gold import GoldTable
from strata.queries.history import History
from strata.queries.replay import AS_OF, run_gold_increment, scratch_lake


def _materialize_table(
    history: History,
    table: GoldTable,
    as_of: datetime = AS_OF,
    sources: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Build a table with its data quality checks, write it to a scratch lake and read it back."""
    lake = scratch_lake(history.spark)
    writer = TableWriter(lake, Run.start(), as_of)
    df = writer.build(table, sources or history.sources(table, as_of))
    return lake.gold(table).overwrite(df).read()


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-deleted customers with their location and loyalty points."""
    return _materialize_table(History(spark, folder), gold.DIM_CUSTOMER)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-deleted products with their category and measurements."""
    return _materialize_table(History(spark, folder), gold.DIM_PRODUCT)


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-deleted sellers with their location."""
    return _materialize_table(History(spark, folder), gold.DIM_SELLER)


def dim_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return inventory records with their warehouse, product and stock levels."""
    return _materialize_table(History(spark, folder), gold.DIM_INVENTORY)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order item with its order, shipment, latest review and delivery metrics."""
    return _materialize_table(History(spark, folder), gold.FACT_SALES)


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each paid order with its payment types and totals."""
    return _materialize_table(History(spark, folder), gold.FACT_PAYMENTS)


def fact_shipment_delivery(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each parcel with its carrier status, last known location and delay indicators."""
    return _materialize_table(
        History(spark, folder), gold.FACT_SHIPMENT_DELIVERY, as_of
    )


def fact_tracking_event(spark: SparkSession, folder: str) -> DataFrame:
    """Return each carrier tracking event with its event date."""
    return _materialize_table(History(spark, folder), gold.FACT_TRACKING_EVENT)


def fact_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, items, sales, freight and delivery performance by purchase date."""
    history = History(spark, folder)
    return _materialize_table(history, gold.FACT_SALES_DAILY, sources=[history.sales()])


def inventory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return stock totals per warehouse and product."""
    return _materialize_table(History(spark, folder), gold.INVENTORY_SUMMARY)


def inventory_status_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse and product pairs whose inventory records have conflicting statuses."""
    return marts.inventory_status_conflicts(
        History(spark, folder).gold(gold.DIM_INVENTORY)
    )


def shipment_delivery_daily(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the daily snapshot of delivered, in-transit and delayed parcel counts per carrier."""
    return _materialize_table(
        History(spark, folder), gold.SHIPMENT_DELIVERY_DAILY, as_of
    )


def silver_to_gold_full(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the initial Gold load; return row count, change feed inserts and control total per table.

    Each table is also registered as a session view of the same name.
    """
    lake = scratch_lake(spark, session_views=True)
    result = run_gold_increment(lake, History(spark, folder), gold.TABLES, as_of)
    return summary_frame(
        spark,
        [
            (
                table.name,
                row_count,
                result.updates[table].feed_rows("INSERT"),
                control_total,
            )
            for table, (row_count, control_total) in result.totals.items()
        ],
        "table_name string, row_count bigint, feed_inserts bigint, control_total decimal(38,2)",
    )
