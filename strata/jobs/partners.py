"""Track table and schema changes in partner databases, then ingest and standardize their data."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from strata.functions.sql import is_in
from strata.jobs.run import Run
from strata.jobs.silver import merge_rows
from strata.lake import Lake
from strata.operators.cleaning import keep_latest
from strata.operators.frames import empty_frame
from strata.operators.joins import anti_join
from strata.plans import partners
from strata.plans.partners import EXTRACT_KEY, TABLE_KEY
from strata.scratch import ScratchDir
from strata.session import map_concurrently
from strata.sources.database import SourceTable, load_source_tables
from strata.sources.schemas import DB_ROWS, DB_TABLES, LOADED_AT, PARTNER_TABLES
from strata.storage.batches import read_parquet, write_parquet
from strata.storage.layout import Layout
from strata.storage.loads import loads_after
from strata.storage.tables import VersionedTable

logger = logging.getLogger(__name__)

TYPED_CELLS = "partner_cells"

# Hidden subfolder of each typed-cell load, so data and extract markers are published atomically.
LANDED_EXTRACTS = "_extracts/rows"


def known_tables(lake: Lake) -> VersionedTable:
    """Return the state table that records every table a partner database has ever listed."""
    return _state_table(lake, "partner_tables", first_listed="timestamp")


def known_schemas(lake: Lake) -> VersionedTable:
    """Return the state table that records each partner table's latest schema."""
    return _state_table(
        lake, "partner_schemas", loaded_at="timestamp", columns=partners.STRING_MAP_TYPE
    )


def process_partners(
    lake: Lake, run: Run, config: Mapping[str, SourceTable] | None = None
) -> int:
    """Process new table listings and rows from Bronze and return the row count.

    The checkpoint is saved last, so an interrupted run can be retried and at worst duplicates a
    report.
    """
    checkpoint_log = lake.log("ledgers/partner_loads")
    checkpoint = checkpoint_log.last()
    new_loads = {
        table: loads_after(
            lake.bronze(table.name), checkpoint.note.get(table.name, {}), checkpoint_log
        )
        for table in PARTNER_TABLES
    }
    if not any(new_loads.values()):
        return 0
    listings_df, rows_df = (
        (
            loads.read(table.landed_columns)
            if loads
            else empty_frame(lake.spark, table.landed_columns)
        )
        for table, loads in new_loads.items()
    )
    report_tables(lake, listings_df, rows_df, run, config)
    track_schemas(lake, listings_df, run)
    land_extracts(lake, lake.read(DB_TABLES), rows_df, run)
    standardize(lake, rows_df, run)
    staging_dir = checkpoint_log.draft()
    for loads in new_loads.values():
        loads.record(staging_dir)
    checkpoint_log.publish(
        staging_dir,
        checkpoint.number + 1,
        **{t.name: loads.position for t, loads in new_loads.items()},
    )
    return new_loads[DB_ROWS].count()


def report_tables(
    lake: Lake,
    listings_df: DataFrame,
    rows_df: DataFrame,
    run: Run,
    config: Mapping[str, SourceTable] | None = None,
) -> DataFrame:
    """Report how the listed tables compare with the configuration, then update the known tables."""
    config = load_source_tables() if config is None else config
    state_table = known_tables(lake)
    first_seen_df = partners.first_listings(listings_df, state_table.read())
    incremental_columns = {
        table.source: table.incremental_column for table in config.values()
    }
    statuses_df = partners.table_statuses(
        listings_df, rows_df, first_seen_df, incremental_columns
    )
    report_df = _write_report(
        lake, "partner_tables", statuses_df, run, alarming="status != 'CONFIGURED'"
    )
    state_table.overwrite(first_seen_df)
    return report_df


def track_schemas(lake: Lake, listings_df: DataFrame, run: Run) -> DataFrame:
    """Report schema drift in the listed tables, then upsert each table's latest schema."""
    state_table = known_schemas(lake)
    schemas_df = partners.with_schema_map(listings_df)
    drift_df = partners.schema_drift(schemas_df, state_table.read())
    report_df = _write_report(lake, "partner_schema_changes", drift_df, run)
    state_table.merge(schemas_df, lambda df, keys: keep_latest(df, keys, [LOADED_AT]))
    return report_df


def land_extracts(
    lake: Lake, listings_df: DataFrame, rows_df: DataFrame, run: Run
) -> DataFrame:
    """Write extracts not yet ingested to Bronze as typed cells and return the stored cells.

    Invalid values that prevent a column from being cast are reported first.
    """
    bronze = lake.bronze(TYPED_CELLS)
    schemas_df = partners.with_schema_map(listings_df)
    marker_paths = [
        f"{bronze.folder(number)}/{LANDED_EXTRACTS}" for number in bronze.numbers()
    ]
    key_schema = {name: DB_ROWS.landed_columns[name] for name in EXTRACT_KEY}
    new_df = anti_join(rows_df, read_parquet(lake.spark, marker_paths, key_schema))
    invalid_df = _write_report(
        lake,
        "partner_kept_columns",
        partners.find_invalid_cells(new_df, schemas_df),
        run,
    )
    cells_df = partners.cast_cells(new_df, schemas_df, invalid_df)
    staging_dir = bronze.draft()
    metrics = write_parquet(cells_df, staging_dir, rows="count(*)")
    write_parquet(
        new_df.select(*EXTRACT_KEY).distinct(), f"{staging_dir}/{LANDED_EXTRACTS}"
    )
    return bronze.read(
        bronze.publish(
            staging_dir, run_id=run.id, columns=dict(cells_df.dtypes), **metrics
        )
    )


def standardize(lake: Lake, rows_df: DataFrame, run: Run) -> DataFrame:
    """Merge all partners' rows into the standard Silver tables and return the rejected values."""
    with ScratchDir(lake.spark) as scratch:
        selected_df = partners.with_cell_map(
            rows_df.filter(is_in("table_name", partners.TABLES))
        )
        partitioned_df = scratch.materialize(selected_df, partition_by=["table_name"])
        invalid_df = _write_report(
            lake,
            "partner_unfit_values",
            partners.find_standardization_failures(partitioned_df),
            run,
        )

        def merge_table(name: str) -> None:
            merge_rows(
                lake,
                partners.TABLES[name],
                partners.standardize_rows(partitioned_df, name),
                run,
            )

        map_concurrently(lake.spark, merge_table, partners.TABLES)
    return invalid_df


def _state_table(lake: Lake, name: str, **columns: str) -> VersionedTable:
    key_schema = {key: DB_TABLES.columns[key] for key in TABLE_KEY}
    return lake.table(
        f"ledgers/{name}", Layout(tuple(key_schema)), columns=key_schema | columns
    )


def _write_report(
    lake: Lake, name: str, df: DataFrame, run: Run, alarming: str = "true"
) -> DataFrame:
    report_log = lake.log(f"reports/{name}")
    report_df = report_log.keep(df, run_id=run.id)
    if count := report_df.filter(alarming).count():
        logger.warning("%d findings in %s", count, report_log.path)
    return report_df
