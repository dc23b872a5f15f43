"""DuckDB SQL for the final streaming results, expressed as batch queries over all rows."""

from strata.queries.common_sql import union, with_ctes
from strata.queries.quality_sql import PAYMENT_RULES
from strata.queries.silver_sql import SILVER_ORDERS, TABLES

ORDERS_WITH_RAW_COUNTS = with_ctes(
    "SELECT * FROM a JOIN seen USING (order_id)",
    a=SILVER_ORDERS,
    seen="SELECT trim(order_id, ' ') AS order_id, count(*) AS rows_seen FROM raw_orders GROUP BY 1",
)

TRACKING_EVENT_COUNTS = f"""SELECT event_timestamp::DATE AS event_date, upper(status) AS status,
        count(DISTINCT event_id) AS event_count
    FROM ({TABLES["silver_tracking_events"].cleaned})
    WHERE event_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2"""

PAYMENT_CHECKS_PER_LOAD = with_ctes(
    "SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status FROM counts",
    checked=TABLES["silver_payments"].cleaned,
    counts=union(
        [
            f"""SELECT loaded_at, {rule.names}, count(*) AS rows_checked,
                count(*) FILTER ({rule.offends}) AS violations FROM checked GROUP BY loaded_at"""
            for rule in PAYMENT_RULES
        ]
    ),
)
