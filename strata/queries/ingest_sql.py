"""DuckDB SQL for the ingestion results."""

from strata.queries.common_sql import CONFIGURED, CUTOFF, FIRST_CUTOFF, union, with_ctes
from strata.queries.silver_sql import SILVER_INVENTORY, TABLES


def _extracts(table: str, watermark_column: str = "updated_at") -> str:
    return with_ctes(
        f"""SELECT run_no, '{table}' AS table_name,
            if(previous IS NULL, 'FULL', 'INCREMENTAL') AS load_type,
            (SELECT count(*) FROM seen
                WHERE first_run <= run_no AND (previous IS NULL OR at_time > previous))
                AS rows_extracted,
            (SELECT count(*) FROM seen
                WHERE first_run = run_no AND coalesce(at_time, previous) <= previous)
                AS rows_missed,
            watermark
        FROM (SELECT *, lag(watermark) OVER (ORDER BY run_no) AS previous FROM runs)""",
        seen=f"""SELECT timezone('UTC', {watermark_column}) AS at_time,
                CASE WHEN timezone('UTC', loaded_at) < '{FIRST_CUTOFF}' THEN 1
                    WHEN timezone('UTC', loaded_at) < '{CUTOFF}' THEN 2 ELSE 3 END AS first_run
            FROM {table}""",
        runs="""SELECT run_no,
                (SELECT max(at_time) FROM seen WHERE first_run <= run_no) AS watermark
            FROM (SELECT unnest([1, 2, 3]) AS run_no)""",
    )


DB_TO_BRONZE = union(
    [
        *map(_extracts, ["raw_customers", "raw_sellers", "raw_products", "raw_orders"]),
        _extracts("raw_order_items", "created_at"),
        *map(_extracts, ["raw_payments", "raw_reviews"]),
    ]
)


def _overlapping_extracts(name: str) -> str:
    table = TABLES[f"silver_{name}"]
    version_column = table.version
    columns = ", ".join(table.names)
    is_latest = f"row_number() OVER (PARTITION BY run_no, {table.key} ORDER BY {table.ranking}) = 1"
    is_extracted = f"previous IS NULL OR coalesce({version_column} > previous - INTERVAL 21 DAYS, false)"
    is_recovered = f"first_run = run_no AND taken AND {version_column} <= previous"

    def count_rows(relation: str, condition: str = "true") -> str:
        return (
            f"(SELECT count(*) FROM {relation} WHERE run_no = r.run_no AND {condition})"
        )

    return with_ctes(
        f"""SELECT run_no, '{table.raw}' AS table_name,
            {count_rows("visible", "taken")} AS rows_extracted,
            {count_rows("visible", is_recovered)} AS rows_recovered,
            {count_rows("visible", "first_run = run_no AND NOT taken")} AS rows_missed, watermark,
            {count_rows("stored")} AS silver_rows, {count_rows("stored", is_recovered)} AS silver_recovered,
            {count_rows("stale")} AS stale_keys
        FROM runs r""",
        seen=f"""SELECT *, row_number() OVER () AS row_no, CASE WHEN loaded_at < '{FIRST_CUTOFF}'
                THEN 1 WHEN loaded_at < '{CUTOFF}' THEN 2 ELSE 3 END AS first_run
            FROM ({table.cleaned})""",
        runs=f"""SELECT run_no,
                (SELECT max({version_column}) FROM seen WHERE first_run <= run_no) AS watermark,
                (SELECT max({version_column}) FROM seen WHERE first_run < run_no) AS previous
            FROM (SELECT unnest([1, 2, 3]) AS run_no)""",
        visible=f"""SELECT *, {is_extracted} AS taken,
                bool_or({is_extracted}) OVER (PARTITION BY row_no ORDER BY run_no) AS landed
            FROM seen JOIN runs ON first_run <= run_no""",
        stored=f"FROM visible WHERE landed QUALIFY {is_latest}",
        stale=f"""(SELECT run_no, {columns} FROM visible QUALIFY {is_latest})
            EXCEPT SELECT run_no, {columns} FROM stored""",
    )


DB_TO_BRONZE_OVERLAP = union(list(map(_overlapping_extracts, CONFIGURED)))


def _late_arrivals(table: str, watermark_column: str = "updated_at") -> str:
    return with_ctes(
        f"""SELECT '{table}' AS table_name,
            (epoch_us(watermark) - epoch_us({watermark_column})) // 86400000000 + 1 AS overlap_days,
            count(*) AS missed_rows
        FROM {table} JOIN loads USING (loaded_at)
        WHERE coalesce({watermark_column}, watermark) <= watermark GROUP BY overlap_days""",
        loads=f"""SELECT loaded_at,
                (SELECT max({watermark_column}) FROM {table} b WHERE b.loaded_at < a.loaded_at) AS watermark
            FROM (SELECT DISTINCT loaded_at FROM {table}) a""",
    )


BRONZE_LATE_ARRIVALS = union(
    [
        *map(
            _late_arrivals,
            ["raw_customers", "raw_sellers", "raw_products", "raw_orders"],
        ),
        _late_arrivals("raw_order_items", "created_at"),
        *map(_late_arrivals, ["raw_payments", "raw_reviews"]),
    ]
)


def _count_delimiters(line: str) -> str:
    """Build a SQL expression that counts the commas outside quoted fields."""
    return f"""length(regexp_replace({line}, '"[^"]*"|[^,]', '', 'g'))"""


def _fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '((?:[^,"]|"[^"]*")*),', 1),
        lambda f: if(regexp_full_match(f, '(?s)".*"'), replace(f[2:-2], '""', '"'), f))"""


CSV_LISTINGS = with_ctes(
    """SELECT *, CASE WHEN NOT sound THEN 'FAILED'
            WHEN sha256 = lag(sha256) OVER (PARTITION BY file_path, sound ORDER BY loaded_at)
                THEN 'SKIPPED'
            ELSE 'LOADED' END AS action
    FROM judged""",
    files=r"""SELECT file_path, timezone('UTC', loaded_at) AS loaded_at,
            regexp_extract(file_path, '([^/]*)\.csv$', 1) AS dataset, sha256(content) AS sha256,
            list_filter(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
                lambda line: line != '') AS lines
        FROM raw_files WHERE ends_with(file_path, '.csv')""",
    judged=f"""SELECT *, len(lines) > 0 AND len(list_filter(lines, lambda line:
            len(regexp_extract_all(line, '"')) % 2 = 1 OR {_count_delimiters("line")} > commas)) = 0 AS sound
        FROM (SELECT *, {_count_delimiters("lines[1]")} AS commas FROM files)""",
)

FILES_TO_BRONZE = f"""SELECT file_path, loaded_at, dataset, sha256, action,
    if(action = 'LOADED', len(lines) - 1, 0) AS rows_loaded FROM ({CSV_LISTINGS})"""

CSV_LINES = f"""SELECT file_path, loaded_at, header, line_no, {_fields("line")} AS cells
    FROM (SELECT file_path, loaded_at, {_fields("lines[1]")} AS header,
            unnest(lines) AS line, unnest(range(len(lines))) AS line_no
        FROM ({CSV_LISTINGS}) WHERE action = 'LOADED')"""

SCHEMA_DRIFT = with_ctes(
    """SELECT file_path, loaded_at, column_name,
        CASE WHEN a.kind IS NULL THEN 'ADDED' WHEN b.kind IS NULL THEN 'REMOVED' ELSE 'RETYPED' END
            AS change_type,
        a.kind AS old_type, b.kind AS new_type
    FROM (SELECT * REPLACE (version_no + 1 AS version_no) FROM kinds) a
        FULL JOIN kinds b USING (file_path, version_no, column_name)
        JOIN (SELECT DISTINCT file_path, version_no, loaded_at FROM numbered)
            USING (file_path, version_no)
    WHERE a.kind IS DISTINCT FROM b.kind""",
    numbered=f"""SELECT *, dense_rank() OVER (PARTITION BY file_path ORDER BY loaded_at)
        AS version_no FROM ({CSV_LINES})""",
    cell_values="""SELECT file_path, version_no, column_name,
            if(line_no > 0, nullif(trim(cells[list_position(header, column_name)], ' '), ''), NULL)
                AS cell
        FROM (SELECT *, unnest(header) AS column_name FROM numbered)""",
    kinds=r"""SELECT file_path, version_no, column_name,
            CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(cell, '-?\d+')) THEN 'integer'
                WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'number'
                ELSE 'text' END AS kind
        FROM cell_values GROUP BY ALL""",
)

INVENTORY_TEXT_COLUMNS = (
    "inventory_id warehouse_id warehouse_city warehouse_state product_id".split()
)
INVENTORY_COUNT_COLUMNS = (
    "available_stock reserved_stock safety_stock reorder_level".split()
)


def _cell(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def _typed_cell(name: str) -> str:
    trimmed_cell = f"trim({_cell(name)}, ' ')"
    if name in INVENTORY_COUNT_COLUMNS:
        return rf"try_cast(regexp_extract({trimmed_cell}, '^(-?\d+)(\.0+)?$', 1) AS BIGINT)"
    if name == "last_updated":
        pattern = r"^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"
        return f"try_cast(regexp_extract({trimmed_cell}, '{pattern}') AS TIMESTAMP)"
    return f"nullif({_cell(name)}, '')"


def _cast_fails(name: str) -> str:
    return f"coalesce(trim({_cell(name)}, ' ') != '' AND {_typed_cell(name)} IS NULL, false)"


INVENTORY_COLUMNS = [
    *INVENTORY_TEXT_COLUMNS,
    *INVENTORY_COUNT_COLUMNS,
    "inventory_status",
    "last_updated",
]
TYPED_COLUMNS = [*INVENTORY_COUNT_COLUMNS, "last_updated"]
TYPED_CELLS = ", ".join(f"{_typed_cell(name)} AS {name}" for name in INVENTORY_COLUMNS)

ALL_INVENTORY_LINES = f"FROM ({CSV_LINES}) WHERE ends_with(file_path, '/inventory.csv')"
INVENTORY_LINES = f"""{ALL_INVENTORY_LINES}
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY file_path) AND line_no > 0"""

LANDED_INVENTORY = with_ctes(
    SILVER_INVENTORY,
    raw_inventory=f"SELECT {TYPED_CELLS}, loaded_at {ALL_INVENTORY_LINES} AND line_no > 0",
)

CSV_ENFORCE_TYPES = f"""SELECT file_path, line_no, {TYPED_CELLS},
    {" + ".join(f"{_cast_fails(name)}::INT" for name in TYPED_COLUMNS)} AS failed_cells
    FROM ({INVENTORY_LINES})"""

CSV_FAILED_CELLS = with_ctes(
    union(
        [
            f"""SELECT file_path, loaded_at, line_no, '{name}' AS column_name, {_cell(name)} AS cell
            FROM inventory WHERE {_cast_fails(name)}"""
            for name in TYPED_COLUMNS
        ]
    ),
    inventory=INVENTORY_LINES,
)

API_PAGE_STATS = with_ctes(
    """SELECT fetch_id, count(*) AS page_count, count(*) FILTER (entries = 0) AS empty_pages,
        sum(entries)::BIGINT AS entries_received,
        sum(if(counts, entries, 0))::BIGINT AS entries_unique,
        max(announced) AS total_records,
        if(total_records < entries_unique, 0, total_records - entries_unique) AS entries_missing
    FROM sized GROUP BY fetch_id""",
    sized="""SELECT fetch_id, pagination.total_records AS announced,
            coalesce(len(data), 0) AS entries,
            pagination.offset IS NOT NULL AND row_number() OVER (
                PARTITION BY fetch_id, pagination.offset ORDER BY entries DESC) = 1 AS counts
        FROM raw_api_pages""",
)
