"""Streaming updates for Silver and Gold tables.

Each micro-batch goes through the same merge and incremental build as a batch run, so
manifests and change feeds are consistent between batch and streaming.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strata.jobs.gold import silver_to_gold
from strata.jobs.run import Run
from strata.jobs.silver import merge_rows
from strata.lake import Lake
from strata.plans import gold, silver
from strata.plans.gold import GoldTable
from strata.plans.silver import SilverTable
from strata.session import map_concurrently
from strata.streaming.bronze import TriggerConfig, read_bronze, start


def start_tables_stream(
    lake: Lake,
    name: str,
    silver_tables: Sequence[SilverTable],
    gold_tables: Sequence[GoldTable] = (),
    as_of: datetime | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Merge incoming Bronze files into ``silver_tables``, then refresh ``gold_tables``.

    The stored tables are the only state, so late data is never dropped. All sources are unioned
    into one stream, one struct column each, so there is a single writer and a single checkpoint.
    """
    sources = dict.fromkeys(table.source for table in silver_tables)
    stream_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            read_bronze(lake, source, pace).selectExpr(f"struct(*) AS {source.name}")
            for source in sources
        ),
    )
    progress_key = f"stream:{name}"

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        run = Run.start(f"{name}-{batch_id}")

        def merge_table(table: SilverTable) -> None:
            if batch_id != lake.manifest(table).progress.get(progress_key):
                source_name = table.source.name
                raw_df = batch_df.filter(f"{source_name} IS NOT NULL").selectExpr(
                    f"{source_name}.*"
                )
                merge_rows(
                    lake, table, raw_df, run, {progress_key: batch_id}
                ).before.tidy()

        map_concurrently(lake.spark, merge_table, silver_tables)
        if gold_tables:
            for update in silver_to_gold(
                lake, run, as_of, gold_tables
            ).updates.values():
                update.before.tidy()

    return start(lake, name, stream_df, process_batch, pace)


def start_orders_stream(
    lake: Lake, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Start a stream that updates Silver orders."""
    return start_tables_stream(lake, "orders", [silver.ORDERS], pace=pace)


def start_deliveries_stream(
    lake: Lake, pace: TriggerConfig = TriggerConfig(), as_of: datetime | None = None
) -> StreamingQuery:
    """Start a stream that updates shipment status, location and delay flags from carrier pages."""
    facts = [gold.FACT_SHIPMENT_DELIVERY]
    return start_tables_stream(
        lake, "deliveries", silver.API_TABLES, facts, as_of, pace
    )


def start_sales_stream(
    lake: Lake, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Start a stream that updates the sales fact and daily mart from orders and order items."""
    sources = [silver.ORDERS, silver.ORDER_ITEMS]
    facts = [gold.FACT_SALES, gold.FACT_SALES_DAILY]
    return start_tables_stream(lake, "sales", sources, facts, pace=pace)
