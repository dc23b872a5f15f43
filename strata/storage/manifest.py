"""Storage for the change manifest, which records the keys changed by each Silver run."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame, Row

from strata.functions.sql import to_utc
from strata.functions.times import from_micros
from strata.operators.frames import aggregate
from strata.operators.manifest import STAMP_COLUMNS, changed_since, net_operations
from strata.storage.batches import Batch, BatchLog, read_parquet, write_parquet
from strata.storage.loads import PendingLoads

# A hidden path within each batch, so reading the manifest directory returns only manifest entries.
PARENTS_PATH = "_parents/rows"


@dataclass(frozen=True)
class Manifest:
    """The change manifest for one Silver table, as of the batch ``last``.

    Each batch has one entry per key changed by its run. Publishing the batch commits the run:
    its metadata holds the run timestamp, the table version written and the input consumed.
    ``keys`` and ``parent`` map the table's key columns and optional parent column to their types.
    """

    log: BatchLog
    last: Batch
    keys: Mapping[str, str]
    parent: Mapping[str, str]

    @property
    def newest_change(self) -> datetime | None:
        return self.last.time("changed_at")

    @property
    def table_version(self) -> int:
        return self.last.note.get("table_version", 0)

    @property
    def progress(self) -> dict:
        return self.last.note.get("progress", {})

    def append(
        self,
        entries: DataFrame,
        table_version: int,
        progress: Mapping[str, object],
        parents: DataFrame | None = None,
        loads: PendingLoads | None = None,
    ) -> Batch:
        """Publish a run's entries, storing its progress and entry counts in the batch metadata.

        ``parents`` holds the current and previous parent keys (orders or parcels) of the changed
        rows. ``loads`` holds the Bronze loads the run consumed.
        """
        staging_dir = self.log.draft()
        if loads is not None:
            loads.record(staging_dir)
            progress = {**progress, "bronze": loads.position}
        if parents is not None:
            write_parquet(parents, f"{staging_dir}/{PARENTS_PATH}")
        metrics = write_parquet(
            entries,
            staging_dir,
            ["change_date"],
            upserted="count_if(operation = 'UPSERT')",
            deleted="count_if(operation = 'DELETE')",
            newest="unix_micros(max(changed_at))",
        )
        return self.log.publish(
            staging_dir,
            self.last.number + 1,
            changed_at=from_micros(metrics["newest"]) or self.newest_change,
            table_version=table_version,
            progress={**self.progress, **progress},
            upserted=metrics["upserted"],
            deleted=metrics["deleted"],
            has_parents=parents is not None,
        )

    def since(self, watermark: datetime | None = None) -> DataFrame:
        """Return the entries strictly after ``watermark``, or all entries if it is None."""
        columns = {
            **self.keys,
            "operation": "string",
            "table_name": "string",
            **STAMP_COLUMNS,
        }
        paths = [
            self.log.folder(batch.number) for batch in self._batches_since(watermark)
        ]
        base_path = self.log.path.rpartition("/")[0]
        return changed_since(
            read_parquet(self.log.spark, paths, columns, base_path), watermark
        )

    def pending(self, watermark: datetime | None) -> Row:
        """Count the entries, distinct keys and net deleted keys after ``watermark``."""
        counts = aggregate(
            net_operations(self.since(watermark), list(self.keys)),
            pending_rows="coalesce(sum(entries), 0)",
            changed_keys="count(*)",
            deleted_keys="count_if(operation = 'DELETE')",
        )
        return counts.first()

    def parents_since(self, watermark: datetime | None) -> DataFrame:
        """Return parent keys recorded after ``watermark``, without deduplicating across runs."""
        batches = (
            batch
            for batch in self._batches_since(watermark)
            if batch.note["has_parents"]
        )
        paths = [f"{self.log.folder(batch.number)}/{PARENTS_PATH}" for batch in batches]
        return read_parquet(self.log.spark, paths, self.parent)

    def _batches_since(self, watermark: datetime | None) -> list[Batch]:
        """Return the batches after ``watermark``, newest first.

        Change timestamps increase monotonically, so files in older batches are never listed.
        """

        def is_pending(batch: Batch) -> bool:
            changed_at = batch.time("changed_at")
            return changed_at is not None and (
                watermark is None or changed_at > to_utc(watermark)
            )

        visible_batches = (
            batch
            for batch in self.log.newest_first()
            if batch.number <= self.last.number
        )
        return list(takewhile(is_pending, visible_batches))
