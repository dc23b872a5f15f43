"""DuckDB SQL for the Gold star schema."""

from typing import NamedTuple

from strata.queries import silver_sql as silver
from strata.queries.common_sql import AS_OF, union, with_ctes


def exclude_deleted(query: str) -> str:
    return f"SELECT * FROM ({query}) WHERE is_deleted IS DISTINCT FROM 1"


DIM_CUSTOMER = f"""SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
    customer_state, loyalty_points, is_deleted FROM ({exclude_deleted(silver.SILVER_CUSTOMERS)})"""
DIM_PRODUCT = f"""SELECT * EXCLUDE (created_at, updated_at, is_deleted)
    FROM ({exclude_deleted(silver.SILVER_PRODUCTS)})"""
DIM_SELLER = f"""SELECT * EXCLUDE (created_at, updated_at, is_deleted)
    FROM ({exclude_deleted(silver.SILVER_SELLERS)})"""
DIM_INVENTORY = silver.SILVER_INVENTORY

CALENDAR_COLUMNS = """order_purchase_timestamp::DATE AS purchase_date,
    year(order_purchase_timestamp)::INT AS purchase_year,
    month(order_purchase_timestamp)::INT AS purchase_month"""

FACT_SALES = with_ctes(
    f"""SELECT order_id, order_item_id, customer_id, item.product_id, item.seller_id, order_status,
        order_purchase_timestamp, order_approved_at, order_delivered_customer_date,
        order_estimated_delivery_date, shipping_limit_date, price, freight_value, carrier_name,
        shipping_cost, shipment_status, shipped_timestamp, delivered_timestamp, review_score,
        review_creation_date, review_answer_timestamp,
        price::DECIMAL(19, 2) + freight_value AS total_order_value, {CALENDAR_COLUMNS},
        (order_delivered_customer_date::DATE - purchase_date)::INT AS delivery_days,
        (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT
            AS delivery_delay_days,
        CASE WHEN order_delivered_customer_date IS NULL THEN 'Pending'
            WHEN delivery_delay_days > 0 THEN 'Yes' ELSE 'No' END AS late_delivery_flag,
        CASE WHEN review_score IS NULL THEN 'No Review' WHEN review_score >= 4 THEN 'Good'
            WHEN review_score = 3 THEN 'Average' ELSE 'Poor' END AS review_category
    FROM item JOIN purchase USING (order_id)
        LEFT JOIN shipment USING (order_id, order_item_id) LEFT JOIN review USING (order_id)""",
    item=exclude_deleted(silver.SILVER_ORDER_ITEMS),
    purchase=exclude_deleted(silver.SILVER_ORDERS),
    shipment=f"""FROM ({silver.SILVER_SHIPMENTS}) QUALIFY row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY shipped_timestamp DESC NULLS LAST, shipment_id DESC NULLS LAST) = 1""",
    review=f"""FROM ({exclude_deleted(silver.SILVER_REVIEWS)}) QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY review_answer_timestamp DESC NULLS LAST, review_id DESC NULLS LAST) = 1""",
)

FACT_PAYMENTS = with_ctes(
    f"""SELECT order_id, customer_id, payment_type, payment_installments, payment_value,
        order_status, order_purchase_timestamp, {CALENDAR_COLUMNS}
    FROM paid JOIN purchase USING (order_id)""",
    purchase=exclude_deleted(silver.SILVER_ORDERS),
    paid=f"""SELECT order_id,
            coalesce(string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type), '')
                AS payment_type,
            sum(payment_installments)::BIGINT AS payment_installments,
            sum(payment_value) AS payment_value
        FROM ({exclude_deleted(silver.SILVER_PAYMENTS)}) GROUP BY order_id""",
)


def deliveries_as_of(as_of: str) -> str:
    return with_ctes(
        f"""SELECT parcel.*, location AS current_location, event_timestamp AS last_event_timestamp,
            if(upper(parcel.status) = 'DELIVERED', 1, 0) AS is_delivered,
            if(upper(parcel.status) IN ('IN_TRANSIT', 'OUT_FOR_DELIVERY'), 1, 0) AS is_in_transit,
            if(upper(parcel.status) != 'DELIVERED' AND estimated_delivery < '{as_of}', 1, 0)
                AS is_delayed,
            (event_timestamp::DATE - estimated_delivery::DATE)::INT AS delivery_delay_days
        FROM parcel LEFT JOIN last_scan USING (tracking_number)""",
        parcel=silver.SILVER_VENDOR_STATUS,
        last_scan=f"""FROM ({silver.SILVER_TRACKING_EVENTS}) QUALIFY row_number() OVER (
            PARTITION BY tracking_number
            ORDER BY event_timestamp DESC NULLS LAST, event_id DESC NULLS LAST) = 1""",
    )


def carrier_snapshot(as_of: str) -> str:
    return f"""SELECT DATE '{as_of}' AS snapshot_date, carrier,
        count(DISTINCT tracking_number) AS total_shipments,
        sum(is_delivered)::BIGINT AS delivered_shipments,
        sum(is_in_transit)::BIGINT AS in_transit_shipments,
        sum(is_delayed)::BIGINT AS delayed_shipments,
        avg(delivery_delay_days) AS avg_delivery_delay_days
    FROM ({deliveries_as_of(as_of)}) GROUP BY carrier"""


FACT_SHIPMENT_DELIVERY = deliveries_as_of(AS_OF)
SHIPMENT_DELIVERY_DAILY = carrier_snapshot(AS_OF)

FACT_TRACKING_EVENT = f"""SELECT event_id, tracking_number, vendor_shipment_id, status,
    event_timestamp, location, event_timestamp::DATE AS event_date
    FROM ({silver.SILVER_TRACKING_EVENTS})"""

FACT_SALES_DAILY = f"""SELECT purchase_date, purchase_year, purchase_month,
    count(DISTINCT order_id) AS total_orders, count(*) AS total_items_sold,
    sum(total_order_value) AS total_sales, avg(total_order_value) AS average_order_value,
    sum(freight_value) AS total_freight, avg(delivery_days) AS average_delivery_days,
    count(*) FILTER (late_delivery_flag = 'Yes') AS late_deliveries
    FROM ({FACT_SALES}) GROUP BY ALL"""

INVENTORY_SUMMARY = f"""SELECT warehouse_id, warehouse_city, warehouse_state, product_id,
    sum(available_stock)::BIGINT AS total_available_stock,
    sum(reserved_stock)::BIGINT AS total_reserved_stock,
    sum(safety_stock)::BIGINT AS total_safety_stock, max(reorder_level) AS reorder_level,
    min(inventory_status) AS inventory_status, max(last_updated) AS last_updated
    FROM ({DIM_INVENTORY}) GROUP BY ALL"""

INVENTORY_STATUS_CONFLICTS = f"""SELECT warehouse_id, product_id, count(*) AS inventory_ids,
    count(DISTINCT inventory_status) AS status_count, min(inventory_status) AS first_status,
    max(inventory_status) AS last_status
    FROM ({DIM_INVENTORY}) GROUP BY ALL HAVING status_count > 1"""


class Table(NamedTuple):
    """A Gold table definition: its query, key columns and column summed for the control total."""

    rows: str
    key: str
    control: str = "NULL::INT"


TABLES = {
    "dim_customer": Table(DIM_CUSTOMER, "customer_id", "loyalty_points"),
    "dim_product": Table(DIM_PRODUCT, "product_id", "product_weight_g"),
    "dim_seller": Table(DIM_SELLER, "seller_id"),
    "dim_inventory": Table(DIM_INVENTORY, "inventory_id", "available_stock"),
    "fact_sales": Table(FACT_SALES, "order_id, order_item_id", "total_order_value"),
    "fact_payments": Table(FACT_PAYMENTS, "order_id", "payment_value"),
    "fact_shipment_delivery": Table(
        FACT_SHIPMENT_DELIVERY, "tracking_number", "is_delayed"
    ),
    "fact_tracking_event": Table(FACT_TRACKING_EVENT, "event_id"),
    "fact_sales_daily": Table(FACT_SALES_DAILY, "purchase_date", "total_sales"),
    "inventory_summary": Table(
        INVENTORY_SUMMARY,
        "warehouse_id, warehouse_city, warehouse_state, product_id",
        "total_available_stock",
    ),
    "shipment_delivery_daily": Table(
        SHIPMENT_DELIVERY_DAILY, "snapshot_date, carrier", "delayed_shipments"
    ),
}

SILVER_TO_GOLD_FULL = union(
    [
        f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(*) AS feed_inserts,
            sum({table.control})::DECIMAL(38, 2) AS control_total FROM ({table.rows})"""
        for name, table in TABLES.items()
    ]
)
