"""Catalog the landing zone so that new datasets can be queried by name immediately."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from strata.functions.sql import quote
from strata.jobs.run import Run
from strata.lake import Lake
from strata.operators.frames import aggregate
from strata.scratch import materialize
from strata.sources import csv_files, csv_lines, discovery
from strata.sources.csv_lines import CsvFiles
from strata.sources.landing import list_files, with_content
from strata.storage.catalog import register_view


def discover_folder(lake: Lake, folder: str, run: Run) -> DataFrame:
    """Catalog the CSV and JSON files under ``folder``."""
    files = csv_lines.from_folder(lake.spark, folder, run.at)
    listings_df = with_content(list_files(lake.spark, folder, ".json", run.at))
    return discover_tables(lake, files, listings_df, run)


def discover_tables(
    lake: Lake, files: CsvFiles, listings_df: DataFrame, run: Run
) -> DataFrame:
    """Group CSV ``files`` and JSON files from ``listings_df`` into tables and return their columns.

    Each table is registered as a typed view over a copy of its parseable records.
    """
    lines_df = csv_files.read_records(
        files, materialize(csv_files.get_initial_load_versions(files))
    )
    records_df = discovery.build_table_records(lines_df, listings_df)
    records_log = lake.log("discovered/records")
    columns_log = lake.log("discovered/columns")
    batch = records_log.append(records_df, ["table_name"], run_id=run.id)
    inferred_df = discovery.infer_columns(records_log.read(batch))
    columns_df = columns_log.keep(inferred_df, run_id=run.id)

    fields_expr = "sort_array(collect_list(struct(column_no, file_format, column_name, data_type)))"
    for table in aggregate(
        columns_df, ["table_name"], fields=fields_expr
    ).toLocalIterator():
        folder = quote(
            f"{records_log.folder(batch.number)}/table_name={table.table_name}"
        )
        query = f"SELECT {_select_list(table.fields)} FROM parquet.{folder} WHERE line_no > 0"
        register_view(lake.spark, query, table.table_name, lake.database)
    return columns_df


def _select_list(fields: Sequence[Row]) -> str:
    """Build a SELECT list of typed columns with catalog-safe, case-insensitively unique aliases."""
    exprs_by_alias: dict[str, str] = {}
    for field in fields:
        alias = re.sub("[^a-z0-9_]", "_", field.column_name.lower())
        while not alias or alias in exprs_by_alias:
            alias += f"_{field.column_no}"
        exprs_by_alias[alias] = discovery.typed_value_expr(
            field.file_format, field.column_name, field.data_type
        )
    return ", ".join(
        f"{sql} AS {quote(alias)}" for alias, sql in exprs_by_alias.items()
    )
