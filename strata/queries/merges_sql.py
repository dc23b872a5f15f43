"""DuckDB SQL equivalents of the upsert, partition rewrite and key lookup queries."""

from strata.queries.common_sql import before, null_safe_equals, since, with_ctes
from strata.queries.gold_sql import CALENDAR_COLUMNS, exclude_deleted
from strata.queries.silver_sql import SILVER_ORDER_ITEMS, SILVER_ORDERS

UPSERT_WITH_DELETES = with_ctes(
    f"""SELECT *, 'KEPT' AS origin FROM a ANTI JOIN b USING (order_id, order_item_id)
    UNION ALL
    SELECT *, if(EXISTS (FROM a WHERE {null_safe_equals("order_id, order_item_id")}), 'UPDATED', 'INSERTED')
    FROM b WHERE is_deleted IS DISTINCT FROM 1""",
    a=exclude_deleted(before(SILVER_ORDER_ITEMS)),
    b=since(SILVER_ORDER_ITEMS),
)

ORDERS_BY_MONTH = (
    f"SELECT *, {CALENDAR_COLUMNS} FROM ({exclude_deleted(SILVER_ORDERS)})"
)

REPLACE_PARTITIONS = with_ctes(
    """SELECT purchase_year, purchase_month, sum(earlier)::BIGINT AS rows_before,
        sum(later)::BIGINT AS rows_after,
        CASE WHEN rows_before = 0 THEN 'CREATED' WHEN rows_after = 0 THEN 'DROPPED'
            WHEN bool_and(earlier = later) THEN 'UNTOUCHED' ELSE 'REWRITTEN' END AS action
    FROM occurrences GROUP BY purchase_year, purchase_month""",
    states=f"""SELECT *, 0 AS is_new FROM ({before(ORDERS_BY_MONTH)})
        UNION ALL SELECT *, 1 FROM ({ORDERS_BY_MONTH})""",
    occurrences="""SELECT * EXCLUDE (is_new), sum(1 - is_new) AS earlier, sum(is_new) AS later
        FROM states GROUP BY ALL""",
)

ITEMS_OF_CHANGED_ORDERS = with_ctes(
    "SELECT * FROM a SEMI JOIN b USING (order_id)",
    a=SILVER_ORDER_ITEMS,
    b=since(SILVER_ORDERS),
)
