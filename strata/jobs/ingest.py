"""First pipeline stage: ingest new data from all configured sources into Bronze."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from strata.files import HadoopFileSystem
from strata.jobs.extract import extract_database, import_loads, saved_watermark
from strata.jobs.land import land_csv_folder, land_response_folder
from strata.jobs.run import Run
from strata.lake import Lake
from strata.operators.frames import summary_frame
from strata.session import map_concurrently
from strata.settings import Settings, SettingsError
from strata.sources.database import (
    SourceTable,
    list_tables,
    load_source_tables,
    read_jdbc,
)
from strata.sources.schemas import PARTNER_TABLES, RAW_TABLES

logger = logging.getLogger(__name__)

# Settings fields that each configure one source.
SOURCES = ("raw_folder", "jdbc", "csv_folder", "response_folder")


def ingest(
    lake: Lake, settings: Settings, run: Run, sources: Collection[str] = ()
) -> int:
    """Ingest new rows from ``sources`` (default: all configured) and return the row count."""
    configured = {source for source in SOURCES if getattr(settings, source)}
    if missing := set(sources) - configured:
        raise SettingsError(f"Not configured: {', '.join(sorted(missing))}")
    selected, rows_landed = sources or configured, 0
    if "raw_folder" in selected:
        rows_landed += import_folder(lake, settings.raw_folder, run)
    if "jdbc" in selected:
        config = load_source_tables(settings.source_tables)
        options = settings.jdbc_options()
        max_connections = settings.jdbc_connections
        rows_landed += extract_over_jdbc(lake, options, max_connections, config, run)
    if "csv_folder" in selected:
        rows_landed += land_csv_folder(lake, settings.csv_folder, run).rows_landed
    if "response_folder" in selected:
        rows_landed += land_response_folder(
            lake, settings.response_folder, run
        ).rows_landed
    return rows_landed


def import_folder(lake: Lake, folder: str, run: Run) -> int:
    """Import new loads from the raw tables stored in ``folder`` as ``<name>.parquet``."""
    paths_by_name = HadoopFileSystem(lake.spark, folder).children(folder)
    source_dfs = {
        table: lake.spark.read.parquet(paths_by_name[table.file_name])
        for table in (*RAW_TABLES, *PARTNER_TABLES)
        if table.file_name in paths_by_name
    }
    if not source_dfs:
        raise FileNotFoundError(f"No raw tables in {folder}")
    return import_loads(lake, source_dfs, run)


def extract_over_jdbc(
    lake: Lake,
    options: Mapping[str, str],
    max_connections: int,
    config: Mapping[str, SourceTable],
    run: Run,
) -> int:
    """Extract a database's configured tables, using up to ``max_connections`` per table.

    The table list is queried from the database. Unconfigured and missing tables are reported and
    skipped without blocking extraction of the others.
    """

    def read_table(table: SourceTable) -> DataFrame:
        lower_bound = table.reads_from(saved_watermark(lake, table))
        return read_jdbc(lake.spark, options, table, lower_bound, max_connections)

    available = _report_table_statuses(
        lake, list_tables(lake.spark, options), config, run
    )
    source_dfs = dict(
        zip(available, map_concurrently(lake.spark, read_table, available.values()))
    )
    return sum(
        extract.rows_extracted
        for extract in extract_database(lake, source_dfs, run, config)
    )


def _report_table_statuses(
    lake: Lake,
    table_names: Collection[str],
    config: Mapping[str, SourceTable],
    run: Run,
) -> dict[str, SourceTable]:
    """Write a status report for all tables and return the configured ones that are available."""
    db_tables = {name.lower() for name in table_names}
    sources = {
        name: table.source.strip('`"[]').lower() for name, table in config.items()
    }
    # Tables in other schemas aren't listed, so assume that schema-qualified tables exist.
    available = {
        name for name, source in sources.items() if source in db_tables or "." in source
    }
    statuses = dict.fromkeys(db_tables, "UNCONFIGURED")
    statuses |= {
        sources[name]: "CONFIGURED" if name in available else "MISSING"
        for name in config
    }
    report_df = summary_frame(
        lake.spark, sorted(statuses.items()), "table_name string, status string"
    )
    lake.log("reports/database_tables").append(report_df, run_id=run.id)
    if skipped := {
        name: status for name, status in statuses.items() if status != "CONFIGURED"
    }:
        logger.warning("Tables that aren't extracted: %s", skipped)
    return {name: table for name, table in config.items() if name in available}
