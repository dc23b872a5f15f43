"""Infer tables and schemas from landing files that have no declared schema."""

from pyspark.sql import DataFrame

from strata.functions import csv_text
from strata.functions.sql import literal, quote
from strata.functions.times import parse_plain_time
from strata.operators.frames import aggregate, with_columns
from strata.scratch import materialize
from strata.sources.csv_lines import LISTING_KEY

COLUMN_KEY = ["table_name", "column_name"]

# Candidate CSV column types in order of preference, each with a predicate that checks whether a
# trimmed cell can be cast losslessly. Cheap checks come first, as most cells fail most predicates.
IS_NUMERIC = "ascii(cell) BETWEEN ascii('-') AND ascii('9')"
CSV_TYPES = {
    "boolean": "length(cell) <= 5 AND cell RLIKE '(?i)^(true|false)$'",
    "bigint": f"{IS_NUMERIC} AND {csv_text.parse_cell('cell', 'bigint')} IS NOT NULL",
    "decimal(18,2)": rf"{IS_NUMERIC} AND cell RLIKE r'^-?[0-9]{{1,16}}+(\.[0-9]{{1,2}})?\z'",
    "double": f"{IS_NUMERIC} AND cell RLIKE r'{csv_text.NUMBER}'",
    "date": f"octet_length(cell) = 10 AND {csv_text.parse_cell('cell', 'date')} IS NOT NULL",
    "timestamp": f"octet_length(cell) = 19 AND {parse_plain_time('cell')} IS NOT NULL",
}

# Matches the variable parts of a file name after punctuation is normalized to underscores: UUIDs,
# numeric or hex tokens (including dates and times), and a token's trailing digits.
SERIAL_PATTERN = (
    "(?<![^_])[0-9a-f]{8}(_[0-9a-f]{4}){3}_[0-9a-f]{12}(?![^_])"
    "|(?<![^_])[a-f]*[0-9][0-9a-ftz]*(?![^_])|[0-9]+(?![^_])"
)


def build_table_records(csv_records: DataFrame, listings: DataFrame) -> DataFrame:
    """Normalize CSV lines and JSON objects to a table name and a column-to-string map.

    Files belong to the same table if their names differ only in case, punctuation, numbers or IDs.
    Numbered files in the same directory with identical columns are grouped regardless of name.
    """
    map_expr = "try_variant_get(try_parse_json(content), '$', 'map<string,variant>')"
    json_records = listings.filter("endswith(file_path, '.json')").selectExpr(
        *LISTING_KEY,
        "1L AS line_no",
        f"transform_values({map_expr}, (name, value) -> to_json(value)) AS record",
    )
    records = csv_records.select(*json_records.columns).union(
        json_records.filter("record IS NOT NULL")
    )
    records = materialize(records)
    return records.join(materialize(_infer_table_names(records)), "file_path")


def _infer_table_names(records: DataFrame) -> DataFrame:
    """Infer the ``table_name`` for each ``file_path``."""
    first_records = records.filter("line_no = 0 OR endswith(file_path, '.json')")
    files = with_columns(
        aggregate(
            first_records,
            ["file_path"],
            columns="max_by(sort_array(map_keys(record)), loaded_at)",
        ),
        folder="regexp_replace(file_path, '/?[^/]*$', '')",
        format="substring_index(file_path, '.', -1)",
        name=_normalize_name(
            "regexp_replace(substring_index(file_path, '/', -1), '[.][a-z]+$', '')"
        ),
    )
    files = with_columns(
        files,
        stem=_strip_serials("name"),
        numbered=f"name RLIKE {literal(SERIAL_PATTERN)}",
    )
    group_keys = ["folder", "format", "columns", "numbered"]
    stem_counts = aggregate(
        files.filter("numbered AND stem IS NOT NULL"),
        [*group_keys, "stem"],
        n="count(*)",
    )
    most_common_stems = aggregate(
        stem_counts, group_keys, usual="min_by(stem, struct(-n, stem))"
    )
    dir_stem_expr = _strip_serials(_normalize_name("substring_index(folder, '/', -1)"))
    table_name_expr = f"concat(format, '_', coalesce(usual, stem, {dir_stem_expr}, 'files')) AS table_name"
    return files.join(most_common_stems, group_keys, "left").selectExpr(
        "file_path", table_name_expr
    )


def _normalize_name(name_expr: str) -> str:
    return f"regexp_replace(lower({name_expr}), '[^a-z0-9]+', '_')"


def _strip_serials(name_expr: str) -> str:
    tokens = f"array_remove(split(regexp_replace({name_expr}, {literal(SERIAL_PATTERN)}, ''), '_'), '')"
    return f"nullif(array_join({tokens}, '_'), '')"


def infer_columns(records: DataFrame) -> DataFrame:
    """Return one row per table and column in ``build_table_records`` output, merged across files.

    ``data_type`` is the narrowest type that fits every value. ``usual_type`` is the narrowest that
    fits 90% of them, exposing numeric and temporal columns that a few bad cells widened to string.
    """
    cells = records.selectExpr(
        "table_name", "line_no", "posexplode(record) AS (position, column_name, cell)"
    )
    columns = _infer_csv_columns(
        cells.filter("startswith(table_name, 'csv_')")
    ).unionByName(_infer_json_columns(cells.filter("startswith(table_name, 'json_')")))
    return columns.selectExpr(
        "table_name",
        "substring_index(table_name, '_', 1) AS file_format",
        "row_number() OVER (PARTITION BY table_name ORDER BY place, column_name) AS column_no",
        "column_name",
        "data_type",
        "usual_type",
        "file_count",
        "value_count",
    )


def _infer_csv_columns(cells: DataFrame) -> DataFrame:
    trimmed_cell = "nullif(trim(cell), '')"
    type_counts = {
        dtype: f"count_if({predicate})" for dtype, predicate in CSV_TYPES.items()
    }
    column_stats = aggregate(
        with_columns(cells, cell=trimmed_cell),
        COLUMN_KEY,
        place="avg(if(line_no = 0, position, NULL))",
        file_count="count_if(line_no = 0)",
        value_count="count(cell)",
        **type_counts,
    )

    def build_type_expr(min_ratio: float) -> str:
        min_count = f"greatest({min_ratio} * value_count, 1)"
        when_clauses = " ".join(
            f"WHEN {quote(dtype)} >= {min_count} THEN '{dtype}'" for dtype in CSV_TYPES
        )
        return f"CASE {when_clauses} ELSE 'string' END"

    return with_columns(
        column_stats, data_type=build_type_expr(1), usual_type=build_type_expr(0.9)
    ).drop(*type_counts)


def _infer_json_columns(cells: DataFrame) -> DataFrame:
    merged_schema = (
        "replace(schema_of_variant_agg(parse_json(cell)), 'OBJECT<', 'STRUCT<')"
    )
    column_stats = aggregate(
        cells,
        COLUMN_KEY,
        place="avg(position)",
        file_count="count(*)",
        value_count="count(nullif(cell, 'null'))",
        data_type=rf"regexp_replace({merged_schema}, r'\bVOID(?=[,>]|\z)', 'STRING')",
    )
    return with_columns(column_stats, usual_type="data_type")


def typed_value_expr(file_format: str, column_name: str, data_type: str) -> str:
    """Build a SQL expression that extracts a discovered column from ``record`` and casts it."""
    cell = f"try_element_at(record, {literal(column_name)})"
    if file_format == "json":
        return f"try_variant_get(parse_json({cell}), '$', {literal(data_type)})"
    return csv_text.parse_cell(cell, data_type)
