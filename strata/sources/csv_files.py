"""Change detection, record parsing and schema inference for landed CSV files.

Each run lists a path once, so a window partitioned by path holds one small row per run and never
the file content.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from strata.functions import csv_text
from strata.functions.sql import array_literal, literal, quote
from strata.operators.frames import aggregate, with_columns, empty_frame
from strata.operators.joins import lookup_join, semi_join, anti_join
from strata.operators.schemas import explode_column_changes
from strata.sources import schemas
from strata.sources.csv_lines import LISTING_KEY, VERSION_KEY, CsvFiles

DATASET_EXPR = "substring_index(left(file_path, length(file_path) - length('.csv')), '/', -1) AS dataset"
PRIOR_LISTINGS_WINDOW = """(PARTITION BY file_path ORDER BY loaded_at
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

# Schema of the ledger, which tracks the last loaded version of each path.
LEDGER_COLUMNS = {
    "file_path": "string",
    "loaded_at": "timestamp",
    "sha256": "string",
    "rows_loaded": "bigint",
    "columns": "map<string,string>",
}

# Bronze table that stores the records of all datasets as strings, partitioned by dataset.
CSV_RECORDS_TABLE = "csv_records"

# Typed Bronze table for each declared dataset, keyed by file name without the extension.
DATASETS = {
    "inventory": schemas.INVENTORY,
    "shipments": schemas.SHIPMENTS,
    "geolocation": schemas.GEOLOCATION,
}


def assign_load_actions(files: CsvFiles, ledger: DataFrame) -> DataFrame:
    """Mark each listed CSV file as LOADED, SKIPPED or FAILED and count the rows loaded from it.

    A file fails if it has no header, an unclosed quote or a line with more fields than the header.
    It is skipped if its hash matches the path's last loaded version: the previous valid listing
    in ``files``, or else the ``ledger`` entry. Versions in the ledger are not parsed again.
    """
    new_lines = files.lines(
        lambda df: anti_join(df, ledger.select("file_path", "sha256"))
    )
    fits_header = f"({csv_text.field_count('line')} <= width) IS TRUE AS fits"
    file_stats = aggregate(
        files.versions.unionByName(
            new_lines.selectExpr(*VERSION_KEY, fits_header), allowMissingColumns=True
        ),
        VERSION_KEY,
        all_fit="bool_and(fits)",
        data_lines="count(fits) - 1",
    )
    ledger_versions = ledger.selectExpr(
        "file_path", "sha256 AS saved", "rows_loaded AS saved_lines"
    )
    validated = with_columns(
        lookup_join(file_stats, ledger_versions, "file_path"),
        sound="(all_fit OR sha256 = saved) IS TRUE",
        data_lines="if(sha256 = saved, saved_lines, data_lines)",
    )
    last_loaded_hash = f"coalesce(last(if(sound, sha256, NULL), true) OVER {PRIOR_LISTINGS_WINDOW}, saved)"
    actions = with_columns(
        validated,
        action=f"""CASE WHEN NOT sound THEN 'FAILED'
            WHEN sha256 = {last_loaded_hash} THEN 'SKIPPED' ELSE 'LOADED' END""",
    )
    rows_loaded = "if(action = 'LOADED', data_lines, 0L) AS rows_loaded"
    return actions.selectExpr(
        *LISTING_KEY, DATASET_EXPR, "sha256", "action", rows_loaded
    )


def get_initial_load_versions(files: CsvFiles) -> DataFrame:
    """Return the file versions marked LOADED when starting from an empty ledger."""
    empty_ledger = empty_frame(files.versions.sparkSession, LEDGER_COLUMNS)
    return assign_load_actions(files, empty_ledger).filter("action = 'LOADED'")


def read_records(files: CsvFiles, selected_versions: DataFrame) -> DataFrame:
    """Parse each line of ``selected_versions`` into a ``record`` map of header names to strings.

    Data lines are numbered from 1. Line 0 represents the header and has null values, so a
    header-only file still exposes its columns. Short lines are padded with nulls. For duplicate
    header names, the first column is used.
    """
    lines = files.lines(
        lambda df: semi_join(df, selected_versions.select(*VERSION_KEY))
    )
    cells = f"if(line_no = 0, array(), {csv_text.fields('line')})"
    # Binding the cells to a lambda variable splits the line once rather than once per column.
    values = f"""transform(array({cells}), cells -> if(size(cells) = width AND size(names) = width,
        cells, transform(places, at -> get(cells, at - 1))))[0]"""
    record = f"map_from_arrays(names, {values}) AS record"
    return lines.selectExpr(*LISTING_KEY, DATASET_EXPR, "line_no", record)


def infer_schemas(records: DataFrame) -> DataFrame:
    """Return one row per file, with ``columns`` mapping each header name to its inferred type."""
    cells = records.selectExpr(*LISTING_KEY, "explode(record) AS (column_name, cell)")
    type_ranks = aggregate(
        cells,
        [*LISTING_KEY, "column_name"],
        type_rank=f"max({csv_text.cell_type_rank('cell')})",
    )
    types = array_literal(csv_text.CELL_TYPES)
    columns = f"map_from_entries(collect_list(struct(column_name, {types}[type_rank])))"
    return aggregate(type_ranks, LISTING_KEY, columns=columns)


def detect_schema_drift(file_schemas: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return column additions, removals and type changes since each path's previous load."""
    joined = lookup_join(
        file_schemas, ledger.selectExpr("file_path", "columns AS saved"), "file_path"
    )
    previous_schema = (
        "coalesce(lag(columns) OVER (PARTITION BY file_path ORDER BY loaded_at), saved)"
    )
    schema_pairs = joined.selectExpr(
        *LISTING_KEY, f"{previous_schema} AS previous", "columns"
    )
    return explode_column_changes(schema_pairs, "previous", "columns")


def cast_records(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Extract the declared ``columns`` from each data line by name and cast them to their types.

    A cell that fails to cast becomes null and is listed in ``failures`` with its raw value.
    """
    cells = {name: f"try_element_at(record, {literal(name)})" for name in columns}
    typed_records = with_columns(
        records.filter("line_no > 0"),
        **{
            name: csv_text.parse_cell(cells[name], data_type)
            for name, data_type in columns.items()
        },
    )
    failure_exprs = [
        f"""if({quote(name)} IS NULL AND trim({cells[name]}) != '',
            named_struct('column_name', {literal(name)}, 'cell', {cells[name]}), NULL)"""
        for name, data_type in columns.items()
        if data_type != "string"
    ]
    failure_array = f"CAST(array({', '.join(failure_exprs)}) AS array<struct<column_name:string,cell:string>>)"
    return typed_records.selectExpr(
        *LISTING_KEY,
        "line_no",
        *map(quote, columns),
        f"array_compact({failure_array}) AS failures",
    )


def get_cast_failures(typed_records: DataFrame) -> DataFrame:
    """Return one row per ``cast_records`` failure, with its file, line, column and raw value."""
    return typed_records.selectExpr(*LISTING_KEY, "line_no", "inline(failures)")
