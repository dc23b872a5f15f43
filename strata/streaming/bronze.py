"""Helpers for reading Bronze tables as streams and starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strata.functions.sql import to_ddl
from strata.lake import Lake
from strata.sources.schemas import RawTable

# Matches committed Bronze loads, but not staging directories that are still being written.
VISIBLE_FILES_GLOB = "[^_.]*"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and file source options for a stream.

    With an ``interval`` such as ``"5 minutes"`` the query keeps running; without one it processes
    the available files and stops. ``files_per_batch`` splits a backlog into micro-batches.

    Spark tracks every processed file name in memory. With ``forget_after_days``, files that many
    days older than the newest file are evicted and ignored from then on.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    forget_after_days: int | None = None


def read_bronze(lake: Lake, table: RawTable, trigger: TriggerConfig) -> DataFrame:
    """Read a Bronze table as a file stream with its declared schema."""
    reader = lake.spark.readStream.schema(to_ddl(table.landed_columns))
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    # Spark's default of one week would silently skip late-arriving files.
    reader = reader.option("maxFileAge", f"{trigger.forget_after_days or 36500}d")
    return reader.parquet(f"{lake.bronze(table.name).path}/{VISIBLE_FILES_GLOB}")


def start(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``handler``, resuming from the checkpoint for ``name``.

    After a failure Spark replays the last micro-batch with the same ID. Handlers stay idempotent
    by storing that ID with their output and skipping completed work. The ID includes the query ID,
    so batches from a new checkpoint, whose numbering restarts at 0, are not skipped as replays.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(batch_df, f"{query_id}-{batch_number}")

    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", f"{lake.root}/checkpoints/{name}")
    if trigger.interval:
        return writer.trigger(processingTime=trigger.interval).start()
    return writer.trigger(availableNow=True).start()
