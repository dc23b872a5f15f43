"""DuckDB SQL for the results of incremental Gold runs, derived by comparing two full builds."""

from strata.queries import gold_sql as gold
from strata.queries import silver_sql as silver
from strata.queries.common_sql import (
    AS_OF,
    CUTOFF,
    before,
    null_safe_equals,
    since,
    union,
    with_ctes,
)


def _increment(table: str) -> str:
    return since(silver.TABLES[table].cleaned)


AFFECTED_ORDER_KEYS = with_ctes(
    """SELECT order_id, bool_or(cause = 1) AS by_order, bool_or(cause = 2) AS by_item,
        bool_or(cause = 3) AS by_payment, bool_or(cause = 4) AS by_review,
        bool_or(cause = 5) AS by_shipment
    FROM mentions WHERE order_id IS NOT NULL GROUP BY order_id""",
    mentions=f"""SELECT order_id, 1 AS cause FROM ({_increment("silver_orders")})
        UNION ALL SELECT order_id, 2 FROM ({_increment("silver_order_items")})
        UNION ALL SELECT order_id, 3 FROM ({_increment("silver_payments")})
        UNION ALL SELECT order_id, 4 FROM ({_increment("silver_reviews")})
        UNION ALL SELECT order_id, 5 FROM ({_increment("silver_shipments")})
        UNION ALL SELECT order_id, 5 FROM ({before(silver.SILVER_SHIPMENTS)}) a
            SEMI JOIN ({_increment("silver_shipments")}) b ON {null_safe_equals("shipment_id")}""",
)

TRACKING_EVENTS_FOR_CHANGES = with_ctes(
    f"""SELECT a.*, NOT EXISTS (FROM b WHERE {null_safe_equals("event_id")}) AS is_new
    FROM a SEMI JOIN news USING (tracking_number)""",
    a=silver.SILVER_TRACKING_EVENTS,
    b=before(silver.SILVER_TRACKING_EVENTS),
    news=_increment("silver_vendor_status"),
)


def _change_feed(table: str, refresh_key: str, affected_keys_sql: str) -> str:
    """Build a table's change feed query for the affected keys, omitting run ID and timestamp."""
    table_sql, key, _ = gold.TABLES[table]
    return with_ctes(
        f"""SELECT a.*, if(EXISTS (FROM b WHERE {null_safe_equals(key)}), 'UPDATE', 'INSERT') AS operation
        FROM a
        UNION ALL BY NAME SELECT {key}, 'DELETE' AS operation FROM b ANTI JOIN a USING ({key})""",
        units=affected_keys_sql,
        a=f"FROM ({table_sql}) SEMI JOIN units USING ({refresh_key})",
        b=f"FROM ({before(table_sql)}) SEMI JOIN units USING ({refresh_key})",
    )


DIM_CUSTOMER_CHANGES = _change_feed(
    "dim_customer", "customer_id", _increment("silver_customers")
)
FACT_SALES_CHANGES = _change_feed("fact_sales", "order_id", AFFECTED_ORDER_KEYS)
FACT_PAYMENTS_CHANGES = _change_feed("fact_payments", "order_id", AFFECTED_ORDER_KEYS)


def _table_changes(name: str) -> str:
    table_sql, key, _ = gold.TABLES[name]
    comparable_sql = f"SELECT COLUMNS(lambda c: NOT regexp_matches(c, '^(average|avg)_')) FROM ({table_sql})"
    return with_ctes(
        f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM b) AS rows_before,
            (SELECT count(*) FROM a ANTI JOIN b ON {null_safe_equals(key)}) AS inserted,
            (SELECT count(*) FROM (FROM a EXCEPT FROM b) a SEMI JOIN b ON {null_safe_equals(key)}) AS changed,
            (SELECT count(*) FROM b ANTI JOIN a ON {null_safe_equals(key)}) AS deleted,
            (SELECT count(*) FROM a) AS rows_after""",
        a=comparable_sql,
        b=before(comparable_sql),
    )


GOLD_TABLE_CHANGES = union([_table_changes(name) for name in gold.TABLES])


def _mart_with_recomputed_flag(
    mart_sql: str, refresh_key: str, source_sql: str, join_key: str, changes_sql: str
) -> str:
    return with_ctes(
        f"SELECT a.*, EXISTS (FROM b WHERE {null_safe_equals(refresh_key)}) AS recomputed FROM a",
        a=mart_sql,
        b=f"""FROM ({union([source_sql, before(source_sql)])}) either
            SEMI JOIN ({changes_sql}) changed ON {null_safe_equals(join_key, "either", "changed")}""",
    )


SALES_DAILY_INCREMENTAL = _mart_with_recomputed_flag(
    gold.FACT_SALES_DAILY,
    "purchase_date",
    gold.FACT_SALES,
    "order_id",
    AFFECTED_ORDER_KEYS,
)

INVENTORY_SUMMARY_INCREMENTAL = _mart_with_recomputed_flag(
    gold.INVENTORY_SUMMARY,
    "warehouse_id, product_id",
    gold.DIM_INVENTORY,
    "inventory_id",
    _increment("silver_inventory"),
)

SHIPMENT_DAILY_INCREMENTAL = union(
    [before(gold.carrier_snapshot(CUTOFF)), gold.carrier_snapshot(AS_OF)]
)
