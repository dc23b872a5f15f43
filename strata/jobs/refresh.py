"""Write the next version of a Gold table and its change feed, by full or incremental refresh."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from strata.functions.sql import to_utc
from strata.jobs.accounts import TableChange
from strata.jobs.run import Run
from strata.lake import Lake
from strata.operators.changes import affected_groups, change_feed, split_feed
from strata.operators.frames import with_columns, empty_frame
from strata.operators.quality import require_unique
from strata.plans import gold, marts
from strata.plans.gold import GoldTable
from strata.scratch import ScratchDir
from strata.storage.feeds import FEED_COLUMNS, ChangeFeed, write_feed
from strata.storage.tables import VersionedTable, read_for_keys

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableUpdate:
    """A table's versions before and after a run, with the change feed between them.

    ``feed`` is None if the table was skipped. After an incremental refresh, ``replaced`` holds
    the previous rows of the recomputed units.
    """

    table: GoldTable
    before: VersionedTable
    after: VersionedTable
    feed: ChangeFeed | None = None
    replaced: DataFrame | None = None

    @property
    def change(self) -> TableChange:
        changes_df = self.feed.changes() if self.feed else None
        return TableChange(self.table, self.before, self.after, changes_df)

    def read_feed(self) -> DataFrame:
        """Read the change feed, or return an empty DataFrame if the table was skipped."""
        if self.feed:
            return self.feed.read()
        return empty_frame(self.after.log.spark, {**self.after.columns, **FEED_COLUMNS})

    def feed_rows(self, operation: str) -> int:
        return self.feed.counts[operation] if self.feed else 0

    def affected(self, columns: Sequence[str]) -> DataFrame:
        """Return the old and new values of ``columns`` for the refreshed rows."""
        upserts_df, _ = split_feed(self.feed.changes(), self.table.keys)
        return affected_groups(self.replaced, upserts_df, columns)


class TableWriter:
    """Writes Gold tables for one run, staging change feeds in ``draft`` until it publishes them."""

    def __init__(self, lake: Lake, run: Run, as_of: datetime | None = None):
        self.lake = lake
        self.run = run
        self.as_of = to_utc(as_of or run.at)
        self.draft = lake.feeds.log.draft()
        self.scratch = ScratchDir(lake.spark)

    def build(self, table: GoldTable, sources: Sequence[DataFrame]) -> DataFrame:
        """Run the table's data quality checks on its input, then build its rows."""
        if table in gold.DIMENSIONS:
            require_unique(sources[0], table.keys, table.sources[0].name)
        if table is gold.INVENTORY_SUMMARY:
            report = self.lake.log("reports/inventory_status_conflicts")
            batch = report.append(
                marts.inventory_status_conflicts(sources[0]), run_id=self.run.id
            )
            if count := batch.note["rows"]:
                logger.warning(
                    "%d status conflicts; see %s", count, report.folder(batch.number)
                )
        return table.build(sources, self.as_of)

    def rebuild(
        self,
        table: GoldTable,
        before: VersionedTable,
        sources: Sequence[DataFrame],
        mirror_source: VersionedTable | None = None,
    ) -> TableUpdate:
        """Fully refresh the table. Pass ``mirror_source`` if it maps one-to-one to that source."""
        df = self.build(table, sources)
        after = (
            before.copy_from(mirror_source, df)
            if mirror_source
            else before.overwrite(df)
        )
        if before.exists:
            changes_df = change_feed(before.read(), after.read(), table.keys)
        else:
            changes_df = with_columns(after.read(), operation="'INSERT'")
        return TableUpdate(table, before, after, self._write_feed(table, changes_df))

    def refresh(
        self,
        table: GoldTable,
        before: VersionedTable,
        sources: Sequence[VersionedTable],
        scope_df: DataFrame,
    ) -> TableUpdate:
        """Incrementally refresh the units in ``scope_df``, deleting any with no source rows."""
        existing_df, *source_dfs = read_for_keys([before, *sources], scope_df)
        return self._replace(table, before, source_dfs, existing_df)

    def snapshot(
        self, table: GoldTable, before: VersionedTable, source: DataFrame
    ) -> TableUpdate:
        """Overwrite the as-of date partition of a snapshot mart, preserving all other dates."""
        if not before.exists:
            return self.rebuild(table, before, [source])
        partition_df = before.read([f"{table.unit[0]}={self.as_of.date()}"])
        return self._replace(table, before, [source], partition_df)

    def _replace(
        self,
        table: GoldTable,
        before: VersionedTable,
        sources: Sequence[DataFrame],
        old: DataFrame,
    ) -> TableUpdate:
        """Compute the change feed once and apply it to the table, so the two stay consistent."""
        rebuilt_df = self.build(table, sources)
        replaced_df = self.scratch.materialize(old)
        feed = self._write_feed(table, change_feed(replaced_df, rebuilt_df, table.keys))
        after = before if feed.is_empty else before.apply(feed.changes(), replaced_df)
        return TableUpdate(table, before, after, feed, replaced_df)

    def _write_feed(self, table: GoldTable, changes_df: DataFrame) -> ChangeFeed:
        return write_feed(
            changes_df, f"{self.draft}/{table.name}", self.run.id, self.run.at
        )
