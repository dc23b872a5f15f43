"""Tests for ingesting CSV files and API responses. All valid and malformed data is synthetic."""

import hashlib
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from strata.jobs.discover import discover_folder
from strata.jobs.run import Run
from strata.jobs.silver import update_table
from strata.lake import Lake
from strata.plans.silver import TRACKING_EVENTS
from strata.queries import ingest, ingest_sql
from strata.sources import api_pages, csv_files, csv_lines, schemas
from tests.support import (
    assert_df_equal,
    at,
    connect_duckdb,
    raw,
    collect_rows,
)

INVENTORY_CSV = "inventory_id,available_stock\nA,1\nB,2\n"
ALWAYS_IN_SPLITS, NEVER_IN_SPLITS = 3, 1 << 20


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def drop(landing_dir, files):
    for name, text in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(text.encode())


def read_bronze_inventory(lake):
    return collect_rows(
        lake.bronze("raw_inventory").read(), "inventory_id", "available_stock"
    )


@pytest.mark.parametrize("size", [4096, NEVER_IN_SPLITS])
def test_split_read_matches_whole_file_read(spark, landing, size):
    lines = [f'{n},"São Zé, {n}"' if n % 7 else f"{n}\r\n" for n in range(1, 2501)]
    name = "a b+c%/x.csv"
    text = "\ufeff\r\nid,city,id\r\n" + "\r\n".join(lines)
    drop(landing, {name: text})
    listing_df = raw(
        spark, schemas.FILES, {"file_path": f"file:{landing}/{name}", "content": text}
    )

    def read_records(files):
        return csv_files.read_records(files, csv_files.get_initial_load_versions(files))

    split_df = read_records(
        csv_lines.from_folder(spark, str(landing), at("2018-05-19"), size)
    )
    assert_df_equal(split_df, read_records(csv_lines.from_listings(listing_df)))
    assert split_df.filter("CAST(record.id AS int) = line_no").count() == 2500


def matches_shape(value, shape):
    """Check parsed JSON against a shape of dicts, one-element lists, ``int`` and ``object``."""
    if value is None or shape is object:
        return True
    if shape is int:
        return type(value) is int and -(2**63) <= value < 2**63
    if isinstance(shape, list):
        return isinstance(value, list) and all(
            matches_shape(element, shape[0]) for element in value
        )
    return isinstance(value, dict) and all(
        matches_shape(value.get(name), shape[name]) for name in shape
    )


def reference_response_summary(text):
    shape = {
        "data": [{"tracking_events": [{}]}],
        "pagination": {"total_records": int, "offset": int},
    }
    try:
        page = json.loads(text, parse_constant=int)
    except ValueError:
        page = None
    if page is None or not matches_shape(page, shape):
        return "CORRUPT", None, None, None, None
    if page.get("data") is None:
        return "NO_DATA", None, None, None, None
    event_count = sum(
        len((entry or {}).get("tracking_events") or ()) for entry in page["data"]
    )
    pagination = page.get("pagination") or {}
    return (
        "LANDED",
        len(page["data"]),
        event_count,
        pagination.get("total_records"),
        pagination.get("offset"),
    )


EDGE_CASE_RESPONSES = [
    "",
    " \n",
    "null",
    "7",
    "{}",
    "<html>Bad gateway</html>",
    '[{"data": []}]',
    '\n{\n  "data": []\n}\n',
    '{"data": []} trailing',
    '{"data": []}{"data": []}',
    '{"data": []},{"data": []}',
    '{"data": []},{"_end": true}]}',
    '{"data": [], "_corrupt_record": "x", "_end": true}',
    '{"data": [{"status": "cut off',
    '{"data": [],}',
    "{'data': []}",
    '{"data": null, "pagination": {"offset": 1}}',
    '{"Data": []}',
    '{"d\\u0061ta": [null, {}, {"tracking_events": [null, {}]}]}',
    '{"data": {}}',
    '{"data": ""}',
    '{"data": [1]}',
    '{"data": [[]]}',
    '{"data": [{"tracking_events": "none"}, {}]}',
    '{"data": [{"tracking_events": [{}, 3]}]}',
    '{"data": [{"status": {"code": [1]}, "carrier": 5, "extra": 1}]}',
    '{"data": [{"status": NaN}]}',
    '{"data": [], "pagination": {"total_records": "3"}}',
    '{"data": [], "pagination": {"offset": 1.5}}',
    '{"data": [], "pagination": {"offset": 99999999999999999999}}',
    '{"pagination": []}',
]


def test_edge_case_responses_match_strict_reference_parser(spark):
    rows = (
        {"file_path": f"{n:02}.json", "content": text}
        for n, text in enumerate(EDGE_CASE_RESPONSES)
    )
    responses_df = api_pages.parse_responses(raw(spark, schemas.FILES, *rows))
    actual = [
        row[2:] for row in collect_rows(api_pages.summarize_responses(responses_df))
    ]
    assert dict(zip(EDGE_CASE_RESPONSES, actual)) == {
        t: reference_response_summary(t) for t in EDGE_CASE_RESPONSES
    }


def test_listed_responses_match_strict_reference_parser(spark, data_dir):
    folder = data_dir / "sf0.1"
    expected = [
        (
            listing["file_path"],
            listing["loaded_at"],
            *reference_response_summary(listing["content"]),
        )
        for listing in pq.read_table(folder / schemas.FILES.file_name).to_pylist()
        if listing["file_path"].endswith(".json")
    ]
    assert collect_rows(ingest.api_json_to_bronze(spark, str(folder))) == sorted(
        expected
    )


def test_discovery_merges_schemas_and_registers_views(spark, lake, landing):
    files = {
        "a/Returns_2018-01.csv": "id,Refund Due,at\n1,2,2018-01-02 03:04:05\n",
        "b/returns-2018-02.csv": "id,Refund Due,why,kg,day,ok\n2,2.5,torn,0.125,2018-02-03,TRUE",
        "c/returns.csv": 'broken\n"',
        "a/rates.json": '{"zone": {"code": 1}}',
        "b/rates.json": '{"zone": {"name": "south"}, "tags": ["x"]}',
    }
    drop(landing, files)
    columns_df = discover_folder(
        Lake(spark, lake.root, database="found"), str(landing), Run.start()
    )
    assert collect_rows(
        columns_df, "table_name", "column_name", "data_type", "file_count"
    ) == [
        ("csv_returns", "Refund Due", "decimal(18,2)", 2),
        ("csv_returns", "at", "timestamp", 1),
        ("csv_returns", "day", "date", 1),
        ("csv_returns", "id", "bigint", 2),
        ("csv_returns", "kg", "double", 1),
        ("csv_returns", "ok", "boolean", 1),
        ("csv_returns", "why", "string", 1),
        ("json_rates", "tags", "ARRAY<STRING>", 1),
        ("json_rates", "zone", "STRUCT<code: BIGINT, name: STRING>", 2),
    ]
    assert collect_rows(spark.table("found.csv_returns"), "id", "refund_due") == [
        (1, 2.0),
        (2, 2.5),
    ]
    assert collect_rows(spark.table("found.json_rates"), "zone.*") == [
        (None, "south"),
        (1, None),
    ]


def test_discovery_groups_numbered_and_id_named_files_by_folder(lake, landing):
    pages = ["1", "2", "page1", "page2", "response-a3f9", "response-b7c1"]
    files = {f"feed/{name}.json": '{"data": []}' for name in pages}
    files |= {
        "feed/rates-7.json": '{"zone": 1}',
        "Day Scans/2018-05-01T10.csv": "id\n1",
    }
    files["Day Scans/0a1b2c3d-abcd-4def-beef-abcdefabcdef.csv"] = "id\n2"
    drop(landing, files)
    columns_df = discover_folder(lake, str(landing), Run.start())
    expected = [("csv_day_scans", 2), ("json_page", 6), ("json_rates", 1)]
    assert collect_rows(columns_df, "table_name", "file_count") == expected


def test_discovered_view_row_count_matches_rows_loaded(spark, odd_folder):
    ingest.catalog_schema_discovery(spark, odd_folder)
    rows_loaded = connect_duckdb(odd_folder).sql(
        f"SELECT sum(rows_loaded) FROM ({ingest_sql.FILES_TO_BRONZE}) WHERE dataset = 'inventory'"
    )
    assert [
        (len(collect_rows(spark.table("csv_inventory"))),)
    ] == rows_loaded.fetchall()


def test_inferred_types_match_declared_schema_despite_malformed_values(spark, data_dir):
    columns_df = ingest.catalog_schema_discovery(spark, str(data_dir / "sf0.01"))
    assert set(collect_rows(columns_df, "table_name", "column_name", "usual_type")) >= {
        (f"csv_{dataset}", *column)
        for dataset, table in csv_files.DATASETS.items()
        for column in table.columns.items()
    }
