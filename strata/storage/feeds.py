"""Change feeds published by the Gold layer, one batch per run."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.functions.sql import literal
from strata.operators.changes import OPERATIONS
from strata.operators.frames import with_columns, union_all
from strata.storage.batches import Batch, BatchLog, read_parquet, write_parquet

FEED_COLUMNS = {"operation": "string", "run_id": "string", "changed_at": "timestamp"}


@dataclass(frozen=True)
class ChangeFeed:
    """A table's changes for one run, stored in ``<folder>/run_id=<id>/operation=<operation>``."""

    spark: SparkSession
    folder: str
    columns: dict[str, str]
    counts: dict[str, int]

    @property
    def is_empty(self) -> bool:
        return not any(self.counts.values())

    def read(self) -> DataFrame:
        """Read the feed, with the table's columns followed by ``FEED_COLUMNS``."""
        paths = [] if self.is_empty else [self.folder]
        return read_parquet(self.spark, paths, self.columns, self.folder)

    def changes(self) -> DataFrame:
        """Return the changes without the run metadata columns, ready to apply."""
        return self.read().drop("run_id", "changed_at")


def write_feed(
    changes_df: DataFrame, path: str, run_id: str, changed_at: datetime
) -> ChangeFeed:
    """Add run metadata to rows with an ``operation`` and write them. Empty input writes no files."""
    feed_df = with_columns(
        changes_df, run_id=literal(run_id), changed_at=literal(changed_at)
    )
    count_exprs = {op: f"count_if(operation = '{op}')" for op in OPERATIONS}
    counts = write_parquet(feed_df, path, ["run_id", "operation"], **count_exprs)
    return ChangeFeed(changes_df.sparkSession, path, dict(feed_df.dtypes), counts)


@dataclass(frozen=True)
class ChangeFeedLog:
    """Log of published change feeds: one batch per Gold run, one directory per updated table.

    Publishing the batch commits the run, since its metadata also holds every table's
    version and watermarks.
    """

    log: BatchLog

    def publish(
        self,
        staging_dir: str,
        previous: Batch,
        run_id: str,
        feeds: dict[str, ChangeFeed],
        states: dict,
    ) -> Batch:
        """Commit the ``feeds`` in ``staging_dir`` along with their tables' new ``states``.

        Fails if any of these tables was published after ``previous``, the batch this run started
        from. Runs that update different tables may execute concurrently.
        """
        latest_batch = self.log.last()
        if conflicts := [
            t for t in states if self.state(t, latest_batch) != self.state(t, previous)
        ]:
            raise FileExistsError(
                f"Another run has published {', '.join(conflicts)} meanwhile"
            )
        return self.log.publish(
            staging_dir,
            latest_batch.number + 1,
            run_id=run_id,
            feeds={
                name: {"columns": f.columns, "counts": f.counts}
                for name, f in feeds.items()
            },
            tables=latest_batch.note.get("tables", {}) | states,
        )

    def state(self, table: str, batch: Batch | None = None) -> dict:
        """Return the table state saved in ``batch``, which defaults to the latest batch."""
        return (batch or self.log.last()).note.get("tables", {}).get(table, {})

    def of_run(self, run_id: str) -> Batch:
        """Return the latest batch published for ``run_id``."""
        for batch in self.log.newest_first():
            if batch.note["run_id"] == run_id:
                return batch
        raise LookupError(f"No Gold run was published as {run_id!r}")

    def after(self, table: str, batch_number: int) -> list[Batch]:
        """Return the batches after ``batch_number`` that contain a feed for ``table``."""
        return [
            batch
            for batch in self.log.after(batch_number)
            if table in batch.note["feeds"]
        ]

    def feed(self, table: str, batch: Batch) -> ChangeFeed | None:
        """Return the table's feed from ``batch``, or None if that run didn't update the table."""
        feed_metadata = batch.note["feeds"].get(table)
        path = f"{self.log.folder(batch.number)}/{table}"
        return (
            ChangeFeed(self.log.spark, path, **feed_metadata) if feed_metadata else None
        )

    def changes(self, table: str, batches: Sequence[Batch]) -> DataFrame:
        """Union the changes from batches that updated ``table``; ``feed_no`` is the batch number."""
        return union_all(
            with_columns(self.feed(table, batch).changes(), feed_no=str(batch.number))
            for batch in batches
        )
