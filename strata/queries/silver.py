"""Silver queries: the cleaned, deduplicated tables and their change manifest."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from strata.functions.sql import to_utc, quote
from strata.jobs import silver as job
from strata.jobs.run import Run
from strata.lake import Lake
from strata.operators.frames import summary_frame, union_all
from strata.operators.manifest import net_operations
from strata.plans import gold, silver
from strata.plans.silver import SilverTable
from strata.queries.history import History
from strata.queries.replay import (
    CUTOFF,
    land_in_bronze,
    temporary_lake,
    reopen_lake,
    scratch_lake,
    get_raw_sources,
)
from strata.session import map_concurrently

SAVED_WATERMARK = datetime(2018, 7, 21, tzinfo=timezone.utc)


def _materialize_table(
    spark: SparkSession, folder: str, table: SilverTable
) -> DataFrame:
    """Run the Silver job for one table, using the raw table as Bronze, and read the result."""
    bronze_folders = {table.source.name: History(spark, folder).path(table.source)}
    lake = scratch_lake(spark, bronze_folders=bronze_folders)
    job.update_table(lake, table, Run.start())
    return lake.silver(table).read().selectExpr(*table.columns)


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each customer, with null loyalty points set to 0."""
    return _materialize_table(spark, folder, silver.CUSTOMERS)


def silver_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each seller."""
    return _materialize_table(spark, folder, silver.SELLERS)


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each product."""
    return _materialize_table(spark, folder, silver.PRODUCTS)


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each order, reflecting its current status."""
    return _materialize_table(spark, folder, silver.ORDERS)


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each order item, resolving corrections by load time."""
    return _materialize_table(spark, folder, silver.ORDER_ITEMS)


def silver_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each order payment."""
    return _materialize_table(spark, folder, silver.PAYMENTS)


def silver_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each order review, preserving the review text."""
    return _materialize_table(spark, folder, silver.REVIEWS)


def silver_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each inventory ID."""
    return _materialize_table(spark, folder, silver.INVENTORY)


def silver_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each warehouse shipment."""
    return _materialize_table(spark, folder, silver.SHIPMENTS)


def silver_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per zip code prefix, latitude and longitude."""
    return _materialize_table(spark, folder, silver.GEOLOCATION)


def silver_vendor_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest carrier API status for each tracking number."""
    return _materialize_table(spark, folder, silver.VENDOR_STATUS)


def silver_tracking_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated tracking events from the carrier API pages."""
    return _materialize_table(spark, folder, silver.TRACKING_EVENTS)


def bronze_to_silver(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Update all Silver tables in two runs and return row and key counts per run and table."""
    history = History(spark, folder)
    sources = get_raw_sources(silver.TABLES)
    rows = []
    with temporary_lake(spark) as lake:
        for run_no, loads in enumerate(history.split([cutoff]), start=1):
            run = Run.start()
            land_in_bronze(lake, loads, sources, run)
            rows += [(run_no, *result) for result in job.bronze_to_silver(lake, run)]
    return summary_frame(
        spark,
        rows,
        """run_no int, table_name string, rows_read bigint, upserted_keys bigint,
        deleted_keys bigint, table_rows bigint""",
    )


def silver_restart(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Simulate recovery: stop the second run before it writes its manifest, then restart it.

    Returns the Silver orders, each with its manifest row count and last operation.
    """
    history = History(spark, folder)
    table = silver.ORDERS
    lake = scratch_lake(spark)
    first_run = Run.start()
    second_run = Run.start()
    land_in_bronze(lake, history.before(cutoff), [table.source], first_run)
    job.update_table(lake, table, first_run)
    land_in_bronze(lake, history.since(cutoff), [table.source], second_run)
    if pending_loads := job.get_pending_loads(lake, table):
        job.write_table(lake, table, pending_loads.read(), second_run)

    lake = reopen_lake(lake)
    job.update_table(lake, table, Run.start(second_run.id))
    operations = net_operations(lake.manifest(table).since(), table.keys)
    orders = lake.silver(table).read().join(operations, "order_id", "left")
    return orders.selectExpr(
        *table.columns, "entries AS manifest_rows", "operation AS last_operation"
    )


def _backfill_manifest(
    lake: Lake, history: History, tables: Sequence[SilverTable]
) -> None:
    """Backfill the manifest of each table with one run per load."""
    map_concurrently(
        lake.spark,
        lambda t: job.backfill_manifest(lake, t, history.raw(t.source)),
        tables,
    )


def change_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each load's changed keys as UPSERT or DELETE, with up to two string key columns."""
    history = History(spark, folder)
    lake = scratch_lake(spark)
    _backfill_manifest(lake, history, gold.silver_inputs())

    def read_manifest(table: SilverTable) -> DataFrame:
        first_key, second_key = [*map(quote, table.keys), "NULL"][:2]
        manifest = lake.manifest(table).since()
        return manifest.selectExpr(
            "table_name",
            f"CAST({first_key} AS string) AS key_1",
            f"CAST({second_key} AS string) AS key_2",
            "changed_at",
            "change_date",
            "operation",
            "silver_run_id",
        )

    return union_all(map(read_manifest, gold.silver_inputs()))


def manifest_since_watermark(
    spark: SparkSession,
    folder: str,
    watermark: datetime = SAVED_WATERMARK,
    table_names: Sequence[str] = (),
) -> DataFrame:
    """Return per-table counts of the changes Gold has not consumed, and the next watermark.

    Covers all Gold input tables unless ``table_names`` is given.
    """
    history = History(spark, folder)
    tables = [silver.table_named(name) for name in table_names] or gold.silver_inputs()
    with temporary_lake(spark) as lake:
        _backfill_manifest(lake, history, tables)
        pending = map_concurrently(
            spark, lambda t: lake.manifest(t).pending(watermark), tables
        )
        latest_change_times = [lake.manifest(table).newest_change for table in tables]
    next_watermark = max(filter(None, [to_utc(watermark), *latest_change_times]))
    return summary_frame(
        spark,
        [
            (table.name, *counts, next_watermark)
            for table, counts in zip(tables, pending)
        ],
        """table_name string, pending_rows bigint, changed_keys bigint, deleted_keys bigint,
        next_watermark timestamp""",
    )
