"""Fuzzed copies of the raw tables. All malformed text here is synthetic test data."""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from strata.sources.schemas import (
    API_PAGES,
    DB_ROWS,
    DB_TABLES,
    FILES,
    PARTNER_TABLES,
    RAW_TABLES,
)

# Columns that are never null in the source systems.
REQUIRED_COLUMNS = {
    "raw_customers": {"customer_id"},
    "raw_sellers": {"seller_id"},
    "raw_products": {"product_id"},
    "raw_orders": {"order_id"},
    "raw_order_items": {"order_id", "order_item_id"},
    "raw_payments": {"order_id", "payment_sequential"},
    "raw_reviews": {"review_id", "review_pk"},
    "raw_api_pages": {"page_id", "fetch_id"},
    "raw_db_tables": {"db_id", "table_name"},
    "raw_db_rows": {"row_id", "db_id", "table_name"},
}

CSV_TEXTS = [
    "",
    "\ufeff",
    "\r\n\n",
    "inventory_id,available_stock",
    "\ufeffinventory_id,available_stock\r\nA,1\r\n\r\nB, 2.00 \r\n",
    'inventory_id,warehouse_city\n"A","say ""hi"", twice"\n"",\n',
    "available_stock,inventory_id,available_stock\n1.5,A,x\n-3\n",
    "inventory_id,available_stock\nA,9223372036854775808\nB,-9223372036854775808\nC,+1\nD,  \n",
    "inventory_id,last_updated\nA,2018-02-30 00:00:00\nB,2018-05-01\nC, 2018-05-01 10:00:00\n",
    "Inventory_ID, safety_stock,,\nA,1,2,3\n",
    'inventory_id,warehouse_city\nA,"never closed\nB,x\n',
    "inventory_id\nA,surplus\n",
]


def write_fuzzed_tables(source_dir: Path, target_dir: Path, seed: int) -> None:
    """Copy the raw tables, adding one duplicate or fuzzed row per input row to a random load."""
    rng = random.Random(seed)
    for table in (*RAW_TABLES, FILES, *PARTNER_TABLES):
        original = pq.read_table(source_dir / table.file_name)
        rows = original.to_pylist()
        if table is FILES:
            rows += _fuzz_listings(rng)
        else:
            required = REQUIRED_COLUMNS.get(table.name, set()) | {"loaded_at"}
            load_times = sorted({row["loaded_at"] for row in rows})
            rows += [
                _fuzz_fields(rng.choice(rows), rng.choice(rows), rng, required)
                | {"loaded_at": rng.choice(load_times)}
                for _ in rows
            ]
        if table in (API_PAGES, DB_ROWS):
            rows = [
                row | {original.column_names[0]: row_id}
                for row_id, row in enumerate(rows)
            ]
        if table is DB_TABLES:
            rows = list(
                {
                    (r["db_id"], r["table_name"], r["loaded_at"]): r for r in rows
                }.values()
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), target_dir / table.file_name
        )


def write_empty_tables(source_dir: Path, target_dir: Path) -> None:
    """Write an empty copy of each raw table, preserving its schema."""
    for table in (*RAW_TABLES, FILES, *PARTNER_TABLES):
        schema = pq.read_schema(source_dir / table.file_name)
        pq.write_table(schema.empty_table(), target_dir / table.file_name)


def _fuzz_fields(
    row: dict, other_row: dict, rng: random.Random, required: set[str] = frozenset()
) -> dict:
    fuzzed = {
        name: _fuzz_value(value, other_row.get(name), rng)
        for name, value in row.items()
    }
    return fuzzed | {name: row[name] for name in required if fuzzed[name] is None}


def _fuzz_value(value: object, other: object, rng: random.Random) -> object:
    """Return the value, occasionally replaced by null, another row's value or a mutation."""
    draw = rng.random()
    if draw < 0.05:
        return None
    if draw < 0.12 or value is None:
        return other
    if isinstance(value, dict):
        return _fuzz_fields(value, other or {}, rng)
    if isinstance(value, list):
        return [
            _fuzz_value(element, rng.choice(other or value), rng) for element in value
        ]
    if draw < 0.2 and isinstance(value, str):
        return rng.choice([f"  {value} ", f"\t{value}", value.swapcase(), "", " "])
    if draw < 0.2 and isinstance(value, int | Decimal):
        return 1 - value
    if draw < 0.2 and isinstance(value, datetime):
        return value + timedelta(microseconds=rng.randint(-(10**13), 10**13))
    return value


def _fuzz_listings(rng: random.Random) -> list[dict]:
    """Generate listings of edge-case CSV files that change, repeat or revert between loads."""
    load_times = [
        datetime(2018, month, 1, tzinfo=timezone.utc) for month in range(1, 7)
    ]
    return [
        {
            "file_path": f"landing/odd{index}/inventory.csv",
            "modified_at": load_time,
            "content": rng.choice(
                [text, text, CSV_TEXTS[index - 1], CSV_TEXTS[index - 5]]
            ),
            "loaded_at": load_time,
        }
        for index, text in enumerate(CSV_TEXTS)
        for load_time in load_times
    ]
