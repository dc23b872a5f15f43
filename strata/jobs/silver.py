"""Bronze to Silver: clean new loads, merge them by key and record which keys changed."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from strata.functions.sql import literal
from strata.jobs.run import Run
from strata.lake import Lake
from strata.operators.cleaning import DELETED_FLAG
from strata.operators.frames import with_columns
from strata.operators.manifest import (
    build_manifest,
    affected_parents,
    state_after_each_load,
)
from strata.plans.silver import TABLES, SilverTable
from strata.session import map_concurrently
from strata.sources.schemas import LOADED_AT
from strata.storage.batches import Batch
from strata.storage.catalog import register
from strata.storage.loads import PendingLoads, loads_after
from strata.storage.manifest import Manifest
from strata.storage.tables import VersionedTable

logger = logging.getLogger(__name__)


class SilverResult(NamedTuple):
    """Row and key counts for one table in one run."""

    table_name: str
    rows_read: int
    upserted_keys: int
    deleted_keys: int
    table_rows: int


@dataclass(frozen=True)
class MergeResult:
    """A table's versions before and after merging the ``cleaned`` rows."""

    table: SilverTable
    manifest: Manifest
    run: Run
    cleaned: DataFrame
    before: VersionedTable
    after: VersionedTable


def bronze_to_silver(
    lake: Lake, run: Run, tables: Sequence[SilverTable] = TABLES
) -> list[SilverResult]:
    """Update Silver. Tables succeed or fail independently; a rerun processes what is pending."""
    return map_concurrently(
        lake.spark, lambda table: update_table(lake, table, run), tables
    )


def update_table(lake: Lake, table: SilverTable, run: Run) -> SilverResult:
    """Merge a table's pending Bronze loads, if any, and refresh its catalog entry if stale."""
    counts = 0, 0, 0
    if loads := get_pending_loads(lake, table):
        merge = write_table(lake, table, loads.read(table.required), run)
        metadata = record_changes(merge, {}, loads).note
        counts = loads.count(), metadata["upserted"], metadata["deleted"]
    stored_table = lake.silver(table)
    _register_table(lake, table, stored_table)
    result = SilverResult(table.name, *counts, stored_table.totals.rows)
    logger.info("%s", result)
    return result


def get_pending_loads(lake: Lake, table: SilverTable) -> PendingLoads:
    """Return the Bronze loads not yet merged into ``table``."""
    manifest = lake.manifest(table)
    checkpoint = manifest.progress.get("bronze", {})
    return loads_after(lake.bronze(table.source.name), checkpoint, manifest.log)


def merge_rows(
    lake: Lake,
    table: SilverTable,
    raw_df: DataFrame,
    run: Run,
    progress: Mapping[str, object] | None = None,
) -> MergeResult:
    """Merge raw rows into a table and publish the result along with the reader's ``progress``."""
    merge = write_table(lake, table, raw_df, run)
    record_changes(merge, progress or {})
    _register_table(lake, table, merge.after)
    return merge


def write_table(
    lake: Lake, table: SilverTable, raw_df: DataFrame, run: Run
) -> MergeResult:
    """Rewrite the partitions affected by ``raw_df``, deduplicating existing and new rows by key.

    The result is not visible to readers until ``record_changes`` publishes it. The merge starts
    from the last published version, so an aborted attempt has no effect on the next.
    """
    manifest = lake.manifest(table)
    run = Run(run.id, _next_change_time(manifest.newest_change, run.at))
    cleaned_df = with_columns(
        table.clean(raw_df),
        _run_id=literal(run.id),
        _processed_at=literal(run.at),
        _rows_seen="1L",
    )
    before = lake.silver(table, manifest)
    after = before.merge(cleaned_df, table.winners)
    return MergeResult(table, manifest, run, cleaned_df, before, after)


def record_changes(
    merge: MergeResult,
    progress: Mapping[str, object],
    loads: PendingLoads | None = None,
) -> Batch:
    """Append the merged keys to the manifest, publishing the table version and progress too."""
    table = merge.table
    run_id = literal(merge.run.id)
    changed_at = literal(merge.run.at)
    rewritten_df = merge.after.read(merge.after.differing_from(merge.before))
    changed_df = rewritten_df.filter(f"_processed_at = {changed_at}")
    parents_df = None
    # On the initial load, the parent keys can be read from the table itself.
    if table.parent and merge.before.exists:
        old_df = merge.before.read(merge.before.differing_from(merge.after))
        parents_df = affected_parents(
            merge.cleaned, old_df, table.keys, table.parent
        ).distinct()
    entries_df = build_manifest(changed_df, table.keys, run_id, changed_at)
    return merge.manifest.append(
        entries_df, merge.after.version, progress, parents_df, loads
    )


def purge_rows(lake: Lake, table: SilverTable, condition: str, run: Run) -> int:
    """Move rows matching a SQL condition to ``purged/<table>`` and return their count.

    Use this for rows that no later load can fix, such as rows with a missing key, which would
    fail the quality gate indefinitely. The manifest propagates the deletes to Gold and the
    warehouse.
    """
    manifest = lake.manifest(table)
    purge_log = lake.log(f"purged/{table.name}")
    before = lake.silver(table, manifest)
    batch = purge_log.append(
        before.read().filter(condition), run_id=run.id, condition=condition
    )
    if batch.note["rows"]:
        df = purge_log.read(batch)
        after = before.upsert(df.limit(0), df)
        run_exprs = literal(run.id), literal(
            _next_change_time(manifest.newest_change, run.at)
        )
        entries_df = build_manifest(
            with_columns(df, **{DELETED_FLAG: "1"}), table.keys, *run_exprs
        )
        parents_df = df.select(table.parent).distinct() if table.parent else None
        manifest.append(
            entries_df, after.version, {"last_purge": after.version}, parents_df
        )
        _register_table(lake, table, after)
    return batch.note["rows"]


def backfill_manifest(lake: Lake, table: SilverTable, raw_df: DataFrame) -> None:
    """Backfill the manifest in one pass, as if a run had followed each load in ``raw_df``.

    This lets a consumer start from any past load. The Silver table itself isn't written.
    """
    manifest = lake.manifest(table)
    if manifest.last.number:
        raise FileExistsError(f"{table.name} has a manifest already")
    states_df = state_after_each_load(
        table.clean(raw_df), table.keys, table.order, LOADED_AT
    )
    run_id_expr = f"concat('load-', CAST(unix_micros({LOADED_AT}) AS string))"
    entries_df = build_manifest(states_df, table.keys, run_id_expr, LOADED_AT)
    manifest.append(entries_df, manifest.table_version, progress={})


def _register_table(
    lake: Lake, table: SilverTable, stored_table: VersionedTable
) -> None:
    if lake.database and stored_table.exists:
        register(stored_table, table.name, lake.database)


def _next_change_time(previous: datetime | None, run_time: datetime) -> datetime:
    """Return a strictly increasing timestamp, so clock skew can't make a watermark skip a run."""
    return max(run_time, previous + timedelta(microseconds=1)) if previous else run_time
