"""Lake maintenance: find stale tables and reclaimable storage using only metadata."""

from collections.abc import Iterator
from typing import NamedTuple

from strata.jobs.land import csv_ledger, response_ledger
from strata.jobs.partners import TYPED_CELLS, known_schemas, known_tables
from strata.jobs.silver import get_pending_loads
from strata.lake import Lake
from strata.plans import gold, partners, silver
from strata.plans.gold import GoldTable
from strata.sources.csv_files import CSV_RECORDS_TABLE
from strata.sources.schemas import PARTNER_TABLES, RAW_TABLES
from strata.storage.tables import VersionedTable


class TableStatus(NamedTuple):
    """A table's published version (0 if none) and whether its batch job has pending work."""

    layer: str
    table_name: str
    version: int
    partitions: int
    behind: bool


def get_table_statuses(lake: Lake) -> Iterator[TableStatus]:
    """Yield the status of each Silver and Gold table, followed by that of its warehouse replica."""
    for table in (*silver.TABLES, *gold.TABLES):
        replica = lake.warehouse(table)
        if isinstance(table, GoldTable):
            layer = "gold"
            stored = lake.gold(table)
            stale = _is_gold_stale(lake, table)
            has_lag = bool(lake.feeds.after(table.name, replica.note.get("feed_no", 0)))
        else:
            layer = "silver"
            stored = lake.silver(table)
            stale = bool(get_pending_loads(lake, table))
            has_lag = replica.note.get("source_version", 0) != stored.version
        yield TableStatus(
            layer, table.name, stored.version, len(stored.partitions), stale
        )
        yield TableStatus(
            "warehouse", table.name, replica.version, len(replica.partitions), has_lag
        )


def get_stored_tables(lake: Lake) -> dict[str, VersionedTable]:
    """Return the current version of every batch job table, keyed by lake-relative path."""
    tables = [
        *map(lake.silver, (*silver.TABLES, *partners.TABLES.values())),
        *map(lake.gold, gold.TABLES),
        *map(lake.warehouse, (*silver.TABLES, *gold.TABLES)),
        *(
            getter(lake)
            for getter in (csv_ledger, response_ledger, known_tables, known_schemas)
        ),
    ]
    return {table.log.path.removeprefix(f"{lake.root}/"): table for table in tables}


def find_unused_folders(lake: Lake) -> list[str]:
    """List superseded partitions and orphaned staging folders, which no later run will read.

    Jobs never delete the output of an earlier run. These folders are safe to delete once no job
    is running and all readers have switched to the current versions.
    """
    tables = get_stored_tables(lake).values()
    raw_names = (raw_table.name for raw_table in (*RAW_TABLES, *PARTNER_TABLES))
    bronze_names = {
        CSV_RECORDS_TABLE,
        TYPED_CELLS,
        *raw_names,
    } - lake.bronze_folders.keys()
    logs = [
        *(table.log for table in tables),
        *(
            lake.manifest(table).log
            for table in (*silver.TABLES, *partners.TABLES.values())
        ),
        *map(lake.bronze, bronze_names),
        lake.feeds.log,
    ]
    superseded = (
        f"{folder}/{name}" for table in tables for folder, name in table.superseded()
    )
    return sorted(
        [*superseded, *(path for log in logs for path in log.abandoned_drafts())]
    )


def _is_gold_stale(lake: Lake, table: GoldTable) -> bool:
    watermarks = lake.feeds.state(table.name).get("inputs")
    if watermarks is None:
        return True
    if table.is_mart:
        source = table.sources[0]
        return watermarks[source.name] != lake.gold(source).version or _is_gold_stale(
            lake, source
        )
    return any(
        watermarks.get(source.name) != lake.manifest(source).last.note.get("changed_at")
        for source in table.watches
    )
