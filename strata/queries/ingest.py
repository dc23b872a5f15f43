"""Bronze ingestion of database extracts, CSV files and carrier API responses."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import land
from strata.jobs.discover import discover_tables
from strata.jobs.extract import Extract, extract_database, extract_table
from strata.jobs.run import Run
from strata.jobs.silver import update_table
from strata.lake import Lake
from strata.operators.cleaning import keep_latest
from strata.operators.frames import with_columns, summary_frame
from strata.plans import audits, silver
from strata.plans.silver import SilverTable
from strata.queries.history import History
from strata.queries.replay import CUTOFFS, temporary_lake, scratch_lake
from strata.scratch import materialize
from strata.session import map_concurrently
from strata.sources import api_pages, csv_files, csv_lines, schemas
from strata.sources.database import is_new, load_source_tables
from strata.sources.schemas import RawTable

IS_INVENTORY = "endswith(file_path, '/inventory.csv')"


def db_to_bronze(
    spark: SparkSession, folder: str, cutoffs: Sequence[datetime] = CUTOFFS
) -> DataFrame:
    """Extract the database tables at each cutoff and at the end; return one row per run and table.

    The raw tables simulate the source database over time. ``rows_missed`` counts rows skipped by
    the high watermark: those added since the last run with a timestamp at or below it, or null.
    """
    history = History(spark, folder)
    config = load_source_tables()
    tables = [table for table in schemas.RAW_TABLES if table.name in config]
    batches = history.split(cutoffs)
    extracts: dict[str, list[Extract]] = {table.name: [] for table in tables}
    with temporary_lake(spark) as lake:
        for batch in batches:
            snapshots = {
                table.name: history.before(batch.end).raw(table) for table in tables
            }
            for extract in extract_database(lake, snapshots, Run.start(), config):
                extracts[extract.table_name].append(extract)

    def summarize_extracts(table: RawTable) -> list[tuple]:
        runs = extracts[table.name]
        column = config[table.name].incremental_column
        missed_counts_df = history.raw(table).selectExpr(
            *(
                f"count_if({batch.holds} AND ({is_new(column, run.previous_watermark)}) IS NOT TRUE)"
                for batch, run in zip(batches, runs)
            )
        )
        return [
            (
                run_no,
                table.name,
                run.load_type,
                run.rows_extracted,
                rows_missed,
                run.watermark,
            )
            for run_no, (run, rows_missed) in enumerate(
                zip(runs, missed_counts_df.first()), start=1
            )
        ]

    return summary_frame(
        spark,
        [
            row
            for rows in map_concurrently(spark, summarize_extracts, tables)
            for row in rows
        ],
        """run_no int, table_name string, load_type string, rows_extracted bigint,
        rows_missed bigint, watermark timestamp""",
    )


def db_to_bronze_overlap(
    spark: SparkSession,
    folder: str,
    cutoffs: Sequence[datetime] = CUTOFFS,
    overlap: timedelta = timedelta(days=21),
) -> DataFrame:
    """Extract each batch with an ``overlap`` lookback from the watermark and merge it into Silver.

    Return one row per run and table, counting recovered late arrivals and stale Silver keys.
    """
    history = History(spark, folder)
    config = load_source_tables()

    def replay_table(table: SilverTable) -> list[dict]:
        source = replace(config[table.source.name], overlap=overlap)
        rows = []
        for run_no, batch in enumerate(history.split(cutoffs), start=1):
            snapshot_df = history.before(batch.end).raw(table.source)
            run = Run.start()
            extract = extract_table(lake, source, snapshot_df, run)
            update_table(lake, table, run)
            watermark = extract.previous_watermark
            silver_df = lake.read(table)
            audit_df = audits.audit_overlap(
                table, source, watermark, batch.holds, snapshot_df, silver_df
            )
            rows.append(
                {"run_no": run_no} | extract._asdict() | audit_df.first().asDict()
            )
        return rows

    with temporary_lake(spark) as lake:
        tables = [table for table in silver.TABLES if table.source.name in config]
        summaries = map_concurrently(spark, replay_table, tables)
    return summary_frame(
        spark,
        [row for rows in summaries for row in rows],
        """run_no int, table_name string, rows_extracted bigint, rows_recovered bigint,
        rows_missed bigint, watermark timestamp, silver_rows bigint, silver_recovered bigint,
        stale_keys bigint""",
    )


def bronze_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Count late-arriving rows by database table and the ``overlap_days`` needed to recover them."""
    return audits.late_arrivals(History(spark, folder).raw, load_source_tables())


def _prepare_landing(spark: SparkSession, folder: str) -> tuple[Lake, DataFrame]:
    """Return an empty lake and the file listings of all runs."""
    return scratch_lake(spark), History(spark, folder).raw(schemas.FILES)


def files_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the listed CSV files and report whether each listing was loaded, skipped or failed."""
    lake, listings_df = _prepare_landing(spark, folder)
    return land.land_csv(
        lake, csv_lines.from_listings(listings_df), Run.start()
    ).actions


def landed_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Load the listed inventory files through Bronze into Silver and return the current stock."""
    lake, listings_df = _prepare_landing(spark, folder)
    run, table = Run.start(), silver.INVENTORY
    land.land_csv(lake, csv_lines.from_listings(listings_df.filter(IS_INVENTORY)), run)
    land.type_datasets(lake, run)
    update_table(lake, table, run)
    return lake.silver(table).read().select(*table.columns)


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return columns added, removed or retyped between consecutive loaded versions of each CSV."""
    lake, listings_df = _prepare_landing(spark, folder)
    files = csv_lines.from_listings(listings_df)
    run = Run.start()
    loaded_df = land.report_actions(lake, files, run).filter("action = 'LOADED'")
    return land.remember_files(
        lake, loaded_df, csv_files.read_records(files, loaded_df), run
    )


def _typed_inventory(listings_df: DataFrame) -> DataFrame:
    """Read the latest loaded version of each inventory file and cast it to the declared schema."""
    files = csv_lines.from_listings(listings_df.filter(IS_INVENTORY))
    latest_df = keep_latest(
        csv_files.get_initial_load_versions(files), ["file_path"], ["loaded_at"]
    )
    records_df = csv_files.read_records(files, materialize(latest_df))
    return csv_files.cast_records(records_df, schemas.INVENTORY.columns)


def csv_enforce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the current inventory files to their declared types and count cast failures per row."""
    lake, listings_df = _prepare_landing(spark, folder)
    typed_df = materialize(_typed_inventory(listings_df))
    land.report_failed_cells(lake, "inventory", typed_df, Run.start())
    return with_columns(typed_df, failed_cells="size(failures)").drop(
        "loaded_at", "failures"
    )


def csv_failed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cast failure in the current inventory files, with its raw value for repair."""
    return csv_files.get_cast_failures(
        _typed_inventory(History(spark, folder).raw(schemas.FILES))
    )


def api_json_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the listed API responses and report whether each was a valid page."""
    lake, listings_df = _prepare_landing(spark, folder)
    return land.land_responses(lake, listings_df, Run.start()).outcomes


def api_page_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing entries, duplicate entries and empty pages for each paginated API fetch."""
    return api_pages.compute_page_stats(History(spark, folder).raw(schemas.API_PAGES))


def catalog_schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Register the listed files as typed views and return their inferred columns."""
    lake, listings_df = _prepare_landing(spark, folder)
    return discover_tables(
        lake, csv_lines.from_listings(listings_df), listings_df, Run.start()
    )
