"""Append-only batch logs with atomic commits."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.files import HadoopFileSystem
from strata.functions.sql import to_ddl, quote
from strata.operators.frames import empty_frame, observe_metrics
from strata.scratch import COMPRESSION

BATCH_PREFIX = "batch="
STAGING_PREFIX = "_draft-"
METADATA_FILE = "_note.json"

PARQUET_OPTIONS = {
    **COMPRESSION,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # IDs and timestamps rarely repeat, so early fallback from dictionary encoding speeds up writes.
    "parquet.dictionary.page.size": str(32 << 10),
}


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), /, **metrics: str
) -> dict:
    """Write to a staging path and return the SQL aggregates ``metrics`` from the same pass."""
    df, get_metrics = observe_metrics(df, **metrics)
    writer = df.write.options(**PARQUET_OPTIONS)
    writer.parquet(path, mode="append", partitionBy=list(partition_by) or None)
    return get_metrics()


def read_parquet(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Mapping[str, str],
    base_path: str | None = None,
) -> DataFrame:
    """Read ``columns`` from ``paths``, with partition discovery starting at ``base_path``."""
    if not paths:
        return empty_frame(spark, columns)
    reader = spark.read.schema(to_ddl(columns))
    if base_path is None:
        return reader.parquet(*paths)
    return (
        reader.option("basePath", base_path)
        .parquet(*paths)
        .selectExpr(*map(quote, columns))
    )


def parse_time(text: str | None) -> datetime | None:
    """Parse an optional ISO 8601 timestamp, as stored in batch metadata."""
    return datetime.fromisoformat(text) if text else None


@dataclass(frozen=True)
class Batch:
    """A published batch and its metadata (``note``). Number 0 with no metadata means no batch."""

    number: int
    note: dict

    def time(self, key: str) -> datetime | None:
        """Return the timestamp stored under ``key`` in the metadata, if any."""
        return parse_time(self.note.get(key))


@dataclass(frozen=True)
class BatchLog:
    """A directory of numbered batches, each holding Parquet files and a small JSON metadata file.

    A batch is written to a hidden staging directory and published by renaming it. Jobs store their
    checkpoints in the batch metadata, so data and checkpoint stay consistent after a crash.
    """

    spark: SparkSession
    files: HadoopFileSystem
    path: str

    def folder(self, batch_number: int | str) -> str:
        return f"{self.path}/{BATCH_PREFIX}{batch_number}"

    def numbers(self) -> list[int]:
        names = (
            name
            for name in self.files.children(self.path)
            if name.startswith(BATCH_PREFIX)
        )
        return sorted(int(name.removeprefix(BATCH_PREFIX)) for name in names)

    def next_number(self) -> int:
        return max(self.numbers(), default=0) + 1

    def get(self, batch_number: int) -> Batch:
        metadata = (
            self.files.read_json(f"{self.folder(batch_number)}/{METADATA_FILE}")
            if batch_number
            else {}
        )
        return Batch(batch_number, metadata)

    def last(self) -> Batch:
        return self.get(self.next_number() - 1)

    def after(self, batch_number: int) -> list[Batch]:
        """Return the batches published after ``batch_number``, oldest first."""
        return [self.get(n) for n in self.numbers() if n > batch_number]

    def newest_first(self) -> Iterator[Batch]:
        """Iterate over all batches from newest to oldest, reading metadata lazily."""
        return map(self.get, reversed(self.numbers()))

    def draft(self) -> str:
        """Create a hidden staging directory for the next batch and return its path."""
        staging_dir = f"{self.path}/{STAGING_PREFIX}{uuid.uuid4().hex}"
        self.files.make(staging_dir)
        return staging_dir

    def abandoned_drafts(self) -> list[str]:
        """List orphaned staging directories. Only reliable while no job is running."""
        names = self.files.children(self.path, hidden=True)
        return [
            f"{self.path}/{name}" for name in names if name.startswith(STAGING_PREFIX)
        ]

    def publish(
        self, staging_dir: str, batch_number: int | None = None, /, **note: object
    ) -> Batch:
        """Commit a staging directory as a batch; ``note`` holds JSON values and timestamps.

        ``batch_number`` defaults to the next available. A job that builds on the latest batch passes
        that batch's number plus one, so it fails instead of overwriting a concurrent run's changes.
        """
        batch_number = batch_number or self.next_number()
        note = {
            key: v.isoformat() if isinstance(v, datetime) else v
            for key, v in note.items()
        }
        self.files.write_json(f"{staging_dir}/{METADATA_FILE}", note)
        self.files.publish(staging_dir, self.folder(batch_number))
        return Batch(batch_number, note)

    def append(
        self, df: DataFrame, partition_by: Sequence[str] = (), /, **note: object
    ) -> Batch:
        """Write and publish a batch, adding ``columns`` and the ``rows`` count to its metadata."""
        staging_dir = self.draft()
        metrics = write_parquet(df, staging_dir, partition_by, rows="count(*)")
        return self.publish(staging_dir, columns=dict(df.dtypes), **metrics, **note)

    def keep(
        self, df: DataFrame, partition_by: Sequence[str] = (), /, **note: object
    ) -> DataFrame:
        """Append a batch and read it back from storage."""
        return self.read(self.append(df, partition_by, **note))

    def read(self, *batches: Batch) -> DataFrame:
        """Read the given appended batches (all by default) using the last one's schema."""
        batch_numbers = [batch.number for batch in batches] or self.numbers()
        if not batch_numbers:
            raise FileNotFoundError(f"Nothing was published in {self.path}")
        columns = (batches[-1] if batches else self.get(batch_numbers[-1])).note[
            "columns"
        ]
        return read_parquet(
            self.spark, [self.folder(n) for n in batch_numbers], columns, self.path
        )
