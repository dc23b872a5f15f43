"""Transformations for partner shop databases, whose schemas drift between loads.

The inputs are listings (a snapshot of one table's schema in one run) and rows whose values are all
strings. An extract is the set of rows for one database, table and load. Names are matched exactly.
Schemas are handled as data, so the number of Spark jobs doesn't grow with the number of databases.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from strata.functions.exact import parse_strict
from strata.functions.sql import array_literal, literal, map_literal, is_in, quote
from strata.operators.cleaning import is_soft_deleted
from strata.operators.frames import aggregate, with_columns, union_all
from strata.operators.schemas import explode_column_changes
from strata.operators.skew import skew_aware_lookup
from strata.plans import silver
from strata.plans.silver import SilverTable
from strata.sources.schemas import LOADED_AT, RawTable
from strata.storage.layout import Layout

TABLE_KEY = ["db_id", "table_name"]
EXTRACT_KEY = [*TABLE_KEY, LOADED_AT]
STRING_MAP_TYPE = "map<string,string>"

# Maps each landed Spark type to the source database types it covers.
LANDED_TYPES = {
    "bigint": ("bigint", "int", "smallint", "tinyint"),
    "double": ("float", "double", "decimal"),
    "timestamp": ("datetime", "timestamp", "date"),
    "string": ("varchar", "char", "text"),
}

# A table is listed once per run, so each window partition has one row per run.
_RUN_WINDOW = f"OVER (PARTITION BY db_id, table_name ORDER BY {LOADED_AT})"


def _to_partner_table(table: SilverTable) -> SilverTable:
    """Derive a partner table with the same cleaning rules and ``db_id`` added to the key."""
    columns = {
        "db_id": "bigint",
        **table.columns,
        "row_id": "bigint",
        "extras": STRING_MAP_TYPE,
    }
    name = table.name.replace("silver_", "partner_")
    layout = Layout(("db_id", *table.keys))
    return replace(table, name=name, source=RawTable(name, columns), layout=layout)


# Maps each partner table name to the Silver table that defines its standard schema.
STANDARD_TABLES = {
    "customers": silver.CUSTOMERS,
    "sellers": silver.SELLERS,
    "products": silver.PRODUCTS,
    "orders": silver.ORDERS,
    "order_items": silver.ORDER_ITEMS,
    "payments": silver.PAYMENTS,
    "reviews": silver.REVIEWS,
}
TABLES = {name: _to_partner_table(table) for name, table in STANDARD_TABLES.items()}


def with_schema_map(listings: DataFrame) -> DataFrame:
    """Return each listing's extract key and a ``columns`` map of column name to source type."""
    return listings.selectExpr(
        *EXTRACT_KEY, f"{_entries_to_map('column_types')} AS columns"
    )


def with_cell_map(rows: DataFrame) -> DataFrame:
    """Convert ``cells`` to a map of column name to string value."""
    return with_columns(rows, cells=_entries_to_map("cells"))


def schema_drift(schemas: DataFrame, saved_schemas: DataFrame) -> DataFrame:
    """Detect columns added, removed or retyped since a table's previous listing or saved schema.

    Listings no newer than the saved schema have already been compared and are skipped.
    """
    baseline = saved_schemas.selectExpr(
        *TABLE_KEY, f"{LOADED_AT} AS saved_at", "columns AS saved"
    )
    new_schemas = schemas.join(baseline, TABLE_KEY, "left").filter(
        f"({LOADED_AT} <= saved_at) IS NOT TRUE"
    )
    previous_expr = f"coalesce(lag(columns) {_RUN_WINDOW}, saved) AS previous"
    schema_pairs = new_schemas.selectExpr(*EXTRACT_KEY, previous_expr, "columns")
    return explode_column_changes(schema_pairs, "previous", "columns")


def first_listings(listings: DataFrame, saved_state: DataFrame) -> DataFrame:
    """Return each table's earliest listing time across ``listings`` and ``saved_state``."""
    listing_times = listings.selectExpr(*TABLE_KEY, f"{LOADED_AT} AS first_listed")
    return aggregate(
        listing_times.unionByName(saved_state),
        TABLE_KEY,
        first_listed="min(first_listed)",
    )


def table_statuses(
    listings: DataFrame,
    rows: DataFrame,
    first_seen: DataFrame,
    incremental_columns: Mapping[str, str],
) -> DataFrame:
    """Classify tables as CONFIGURED, UNCONFIGURED or MISSING for each database and run."""
    runs = listings.select("db_id", LOADED_AT).distinct()
    expected = with_columns(
        runs, table_name=f"explode({array_literal(incremental_columns)})"
    )
    sources = {"listing": listings, "expected": expected, "row": rows}
    combined = union_all(
        df.selectExpr(*EXTRACT_KEY, f"'{kind}' AS kind") for kind, df in sources.items()
    )
    tables = aggregate(
        combined,
        EXTRACT_KEY,
        listed="bool_or(kind = 'listing')",
        configured="bool_or(kind = 'expected')",
        rows="count_if(kind = 'row')",
    )
    joined = tables.filter("listed OR configured").join(first_seen, TABLE_KEY, "left")
    return joined.selectExpr(
        "db_id",
        LOADED_AT,
        "table_name",
        "if(listed, if(configured, 'CONFIGURED', 'UNCONFIGURED'), 'MISSING') AS status",
        f"try_element_at({map_literal(incremental_columns)}, table_name) AS incremental_column",
        f"listed AND {LOADED_AT} <=> first_listed AS is_new",
        "if(listed, rows, NULL) AS row_count",
    )


def find_invalid_cells(rows: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return the cells that can't be cast to the type declared in their extract's listing."""
    invalid_cells = _parse_cells(rows, schemas).filter("unfit")
    return invalid_cells.select(
        *EXTRACT_KEY, "column_name", "declared_type", "row_id", "value"
    )


def cast_cells(
    rows: DataFrame, schemas: DataFrame, invalid_cells: DataFrame
) -> DataFrame:
    """Cast cells to their declared types and record the outcome as CAST, UNTYPED or KEPT.

    Cells without a supported declared type remain strings (UNTYPED). To avoid data loss, a single
    invalid value leaves its entire column as strings for that extract (KEPT).
    """
    invalid_columns = aggregate(
        invalid_cells, EXTRACT_KEY, kept="collect_set(column_name)"
    )
    cells = with_columns(
        _parse_cells(rows, schemas.join(invalid_columns, EXTRACT_KEY, "left")),
        outcome="""CASE WHEN kind IS NULL THEN 'UNTYPED'
            WHEN array_contains(kept, column_name) THEN 'KEPT' ELSE 'CAST' END""",
    )
    typed_columns = [f"{dtype}_value" for dtype in LANDED_TYPES if dtype != "string"]
    return cells.selectExpr(
        *EXTRACT_KEY,
        "row_id",
        "column_name",
        "outcome",
        "unfit",
        *(f"if(outcome = 'CAST', {name}, NULL) AS {name}" for name in typed_columns),
        "if(outcome = 'CAST', string_value, value) AS string_value",
    )


def standardize_rows(rows: DataFrame, table_name: str) -> DataFrame:
    """Conform one table's ``with_cell_map`` rows to its standard schema, ignoring declared types.

    Missing or invalid values become null. Non-standard columns are preserved in ``extras``.
    """
    columns = STANDARD_TABLES[table_name].columns
    return rows.filter(f"table_name = {literal(table_name)}").selectExpr(
        "db_id",
        *(
            f"{parse_strict(_cell(name), dtype)} AS {quote(name)}"
            for name, dtype in columns.items()
        ),
        "row_id",
        f"map_filter(cells, (name, value) -> NOT {is_in('name', columns)}) AS extras",
        LOADED_AT,
    )


def find_standardization_failures(rows: DataFrame) -> DataFrame:
    """Return the raw values in ``with_cell_map`` rows that ``standardize_rows`` fails to cast."""
    schema_entries = (
        f"{literal(name)}, {map_literal(table.columns)}"
        for name, table in STANDARD_TABLES.items()
    )
    cells = with_columns(
        rows.selectExpr(
            *EXTRACT_KEY, "row_id", "explode(cells) AS (column_name, value)"
        ),
        standard_type=f"try_element_at(map({', '.join(schema_entries)})[table_name], column_name)",
    )
    dtypes = sorted(
        {
            dtype
            for table in STANDARD_TABLES.values()
            for dtype in table.columns.values()
        }
    )
    failure_cases = " ".join(
        f"WHEN '{dtype}' THEN {parse_strict('value', dtype)} IS NULL"
        for dtype in dtypes
    )
    return cells.filter(f"value IS NOT NULL AND CASE standard_type {failure_cases} END")


def profile_silver_table(silver_df: DataFrame, table_name: str) -> DataFrame:
    """Compute row, null and extra-value counts and a numeric control total per database."""
    columns = STANDARD_TABLES[table_name].columns
    numeric_cols = [
        quote(name)
        for name, dtype in columns.items()
        if dtype.startswith(("bigint", "decimal"))
    ]
    row_total = " + ".join(
        f"CAST(coalesce({column}, 0) AS decimal(21,2))" for column in numeric_cols
    )
    return aggregate(
        with_columns(silver_df, table_name=literal(table_name)),
        TABLE_KEY,
        silver_rows="count(*)",
        deleted_rows=f"count_if({is_soft_deleted(silver_df)})",
        null_values=f"sum({' + '.join(f'int({quote(column)} IS NULL)' for column in columns)})",
        extra_values="sum(size(array_compact(map_values(extras))))",
        control_total=f"sum(if(coalesce({', '.join(numeric_cols)}) IS NULL, NULL, {row_total}))",
    )


def _parse_cells(rows: DataFrame, schemas: DataFrame) -> DataFrame:
    """Explode rows into cells and parse each as its landed type, salting very large extracts."""
    join_key_expr = f"concat_ws(':', db_id, unix_micros({LOADED_AT}), table_name)"
    schema_lookup = with_columns(schemas, extract=join_key_expr).drop(*EXTRACT_KEY)
    joined = skew_aware_lookup(
        with_columns(rows, extract=join_key_expr), schema_lookup, "extract", ["row_id"]
    )
    type_map = {name: dtype for dtype, names in LANDED_TYPES.items() for name in names}
    cells = with_cell_map(joined).selectExpr(
        "*", "explode(cells) AS (column_name, value)"
    )
    cells = with_columns(cells, declared_type="try_element_at(columns, column_name)")
    cells = with_columns(
        cells, kind=f"try_element_at({map_literal(type_map)}, lower(declared_type))"
    )
    parse_exprs = {
        f"{dtype}_value": f"if(kind = '{dtype}', {parse_strict('value', dtype)}, NULL)"
        for dtype in LANDED_TYPES
    }
    all_null = " AND ".join(f"{name} IS NULL" for name in parse_exprs)
    is_invalid = f"kind IS NOT NULL AND value IS NOT NULL AND {all_null}"
    return with_columns(with_columns(cells, **parse_exprs), unfit=is_invalid)


def _cell(column_name: str) -> str:
    return f"try_element_at(cells, {literal(column_name)})"


def _entries_to_map(entries: str) -> str:
    """Build a SQL map from (column_name, value) entries, keeping the first per non-null name."""
    valid_entries = (
        f"filter(coalesce({entries}, array()), entry -> entry.column_name IS NOT NULL)"
    )
    is_first = (
        "(entry, at) -> array_position(named.column_name, entry.column_name) = at + 1"
    )
    has_unique_keys = "size(array_distinct(named.column_name)) = size(named)"
    map_expr = (
        f"map_from_entries(if({has_unique_keys}, named, filter(named, {is_first})))"
    )
    return f"transform(array({valid_entries}), named -> {map_expr})[0]"
