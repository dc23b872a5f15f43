"""DuckDB SQL equivalents of the partner database queries."""

from strata.queries.common_sql import CONFIGURED, union, with_ctes
from strata.queries.silver_sql import TABLES, COLUMN_TRANSFORMS
from strata.sources.schemas import RAW_TABLES


def _unnest_unique_entries(table: str, array_column: str, parent_key: str) -> str:
    return f"""SELECT * EXCLUDE (entry, place), entry.* FROM (
            SELECT * EXCLUDE ({array_column}), unnest({array_column}) AS entry,
                generate_subscripts({array_column}, 1) AS place
            FROM {table})
        WHERE entry.column_name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {parent_key}, entry.column_name ORDER BY place) = 1"""


def _strict_try_cast(value: str, data_type: str) -> str:
    if data_type == "string":
        return value
    pattern = {
        "bigint": r"-?\d+(\.0+)?",
        "decimal(18,2)": r"-?\d+(\.\d\d?0*)?",
        "double": r"-?\d+(\.\d+)?",
        "timestamp": r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
    }[data_type]
    cast = f"try_cast(trim({value}, ' ') AS {data_type})"
    in_range = {"double": f"isfinite({cast})", "timestamp": f"year({cast}) > 0"}.get(
        data_type, "true"
    )
    return f"if(regexp_full_match(trim({value}, ' '), '{pattern}') AND {in_range}, {cast}, NULL)"


LISTED_COLUMNS = _unnest_unique_entries(
    "raw_db_tables", "column_types", "db_id, table_name, loaded_at"
)
CELLS = _unnest_unique_entries("raw_db_rows", "cells", "row_id")

DB_SCHEMA_DRIFT = with_ctes(
    """SELECT db_id, table_name, timezone('UTC', loaded_at) AS loaded_at, column_name,
        CASE WHEN a.present IS NULL THEN 'ADDED' WHEN b.present IS NULL THEN 'REMOVED'
            ELSE 'RETYPED' END AS change_type,
        a.data_type AS old_type, b.data_type AS new_type
    FROM earlier a FULL JOIN listed b USING (db_id, table_name, loaded_at, column_name)
    WHERE a.present IS NULL OR b.present IS NULL OR a.data_type IS DISTINCT FROM b.data_type""",
    listed=f"SELECT *, true AS present FROM ({LISTED_COLUMNS})",
    steps="""SELECT db_id, table_name, loaded_at,
            lead(loaded_at) OVER (PARTITION BY db_id, table_name ORDER BY loaded_at) AS next_at
        FROM raw_db_tables""",
    earlier="""SELECT listed.* REPLACE (next_at AS loaded_at)
        FROM listed JOIN steps USING (db_id, table_name, loaded_at) WHERE next_at IS NOT NULL""",
)

DB_TABLE_DISCOVERY = with_ctes(
    """SELECT db_id, timezone('UTC', loaded_at) AS loaded_at, table_name,
        CASE WHEN is_new IS NULL THEN 'MISSING' WHEN configured THEN 'CONFIGURED'
            ELSE 'UNCONFIGURED' END AS status,
        if(configured, if(table_name = 'order_items', 'created_at', 'updated_at'), NULL)
            AS incremental_column,
        coalesce(is_new, false) AS is_new, row_count
    FROM listed FULL JOIN expected USING (db_id, loaded_at, table_name)""",
    listed="""SELECT db_id, loaded_at, table_name,
            loaded_at = min(loaded_at) OVER (PARTITION BY db_id, table_name) AS is_new,
            (SELECT count(*) FROM raw_db_rows r WHERE r.db_id = t.db_id
                AND r.table_name = t.table_name AND r.loaded_at = t.loaded_at) AS row_count
        FROM raw_db_tables t""",
    expected=f"""SELECT *, unnest({list(CONFIGURED)}) AS table_name, true AS configured
        FROM (SELECT DISTINCT db_id, loaded_at FROM raw_db_tables)""",
)

DB_TYPED_LANDING = with_ctes(
    """SELECT row_id, column_name, outcome, unfit,
        if(outcome = 'CAST', whole, NULL) AS bigint_value,
        if(outcome = 'CAST', fraction, NULL) AS double_value,
        if(outcome = 'CAST', moment, NULL) AS timestamp_value,
        if(outcome != 'CAST' OR kind = 'string', value, NULL) AS string_value
    FROM judged""",
    declared=f"""SELECT c.*, CASE
            WHEN lower(data_type) IN ('bigint', 'int', 'smallint', 'tinyint') THEN 'bigint'
            WHEN lower(data_type) IN ('float', 'double', 'decimal') THEN 'double'
            WHEN lower(data_type) IN ('datetime', 'timestamp', 'date') THEN 'timestamp'
            WHEN lower(data_type) IN ('varchar', 'char', 'text') THEN 'string' END AS kind
        FROM ({CELLS}) c
        LEFT JOIN ({LISTED_COLUMNS}) USING (db_id, table_name, loaded_at, column_name)""",
    parsed=f"""SELECT *, if(kind = 'bigint', {_strict_try_cast("value", "bigint")}, NULL) AS whole,
            if(kind = 'double', {_strict_try_cast("value", "double")}, NULL) AS fraction,
            if(kind = 'timestamp', {_strict_try_cast("value", "timestamp")}, NULL) AS moment,
            coalesce(kind != 'string', false) AND value IS NOT NULL
                AND whole IS NULL AND fraction IS NULL AND moment IS NULL AS unfit
        FROM declared""",
    judged="""SELECT *, CASE WHEN kind IS NULL THEN 'UNTYPED'
            WHEN bool_or(unfit) OVER (PARTITION BY db_id, table_name, loaded_at, column_name)
                THEN 'KEPT'
            ELSE 'CAST' END AS outcome
        FROM parsed""",
)


def _standardization_summary(name: str) -> str:
    table = TABLES[f"silver_{name}"]
    schema = next(raw.columns for raw in RAW_TABLES if raw.name == table.raw)
    pivot_exprs = (
        f"any_value(value) FILTER (column_name = '{c}') AS text_{c}" for c in schema
    )
    cast_exprs = (
        f"{_strict_try_cast(f'text_{c}', data_type)} AS {c}"
        for c, data_type in schema.items()
    )
    column_specs = (column.partition(":") for column in table.columns.split())
    cleaning_exprs = (
        f"{COLUMN_TRANSFORMS[transform].replace('@', f'f.{c}')} AS {c}"
        for c, _, transform in column_specs
    )
    cast_failure_count = " + ".join(f"count(text_{c}) - count({c})" for c in schema)
    null_count = " + ".join(f"count(*) - count({c})" for c in schema)
    numeric_columns = (
        c for c, data_type in schema.items() if data_type in ("bigint", "decimal(18,2)")
    )
    sum_exprs = ", ".join(f"sum({c})::DECIMAL(38,2)" for c in numeric_columns)
    return with_ctes(
        f"""SELECT db_id, '{name}' AS table_name, rows_read, unfit_values, s.* EXCLUDE (db_id)
        FROM (SELECT db_id, count(*) AS rows_read, {cast_failure_count} AS unfit_values FROM f GROUP BY db_id)
        JOIN (SELECT db_id, count(*) AS silver_rows,
                count(*) FILTER (is_deleted = 1) AS deleted_rows,
                {null_count} AS null_values, sum(extras)::BIGINT AS extra_values,
                list_sum([{sum_exprs}]) AS control_total
            FROM newest GROUP BY db_id) s USING (db_id)""",
        texts=f"""SELECT row_id, r.db_id, r.loaded_at, {", ".join(pivot_exprs)},
                count(value) FILTER (column_name NOT IN {tuple(schema)}) AS extras
            FROM raw_db_rows r LEFT JOIN ({CELLS}) USING (row_id)
            WHERE r.table_name = '{name}' GROUP BY ALL""",
        f=f"SELECT *, {', '.join(cast_exprs)} FROM texts",
        newest=f"""FROM (SELECT row_id, db_id, loaded_at, extras, {", ".join(cleaning_exprs)} FROM f)
            QUALIFY row_number() OVER (
                PARTITION BY db_id, {table.key} ORDER BY {table.ranking}, row_id DESC) = 1""",
    )


DB_STANDARDIZE_TO_SILVER = union(list(map(_standardization_summary, CONFIGURED)))
