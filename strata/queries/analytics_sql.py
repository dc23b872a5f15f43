"""DuckDB SQL for the analytics reports with exact (non-approximate) results."""

from strata.queries import gold_sql as gold
from strata.queries import silver_sql as silver
from strata.queries.common_sql import with_ctes

SALES_BY_CATEGORY_STATE = with_ctes(
    """SELECT purchase_year, purchase_month, product_category_name, customer_state,
        count(DISTINCT order_id) AS total_orders, count(*) AS total_items,
        sum(total_order_value) AS total_sales, sum(freight_value) AS total_freight,
        count(*) FILTER (late_delivery_flag = 'Yes') AS late_items
    FROM sales LEFT JOIN products USING (product_id) LEFT JOIN customers USING (customer_id)
    GROUP BY ALL""",
    sales=gold.FACT_SALES,
    products=gold.DIM_PRODUCT,
    customers=gold.DIM_CUSTOMER,
)

TOP_PRODUCTS_BY_CATEGORY = with_ctes(
    """SELECT product_category_name,
        (row_number() OVER (category ORDER BY total_sales DESC, product_id))::INT AS sales_rank,
        product_id, total_items, total_sales,
        total_sales::DOUBLE / nullif(sum(total_sales) OVER category, 0)::DOUBLE AS category_share
    FROM sold WINDOW category AS (PARTITION BY product_category_name) QUALIFY sales_rank <= 10""",
    sold=f"""SELECT product_category_name, product_id, count(*) AS total_items,
            sum(total_order_value) AS total_sales
        FROM ({gold.FACT_SALES}) JOIN ({gold.DIM_PRODUCT}) USING (product_id)
        WHERE total_order_value IS NOT NULL GROUP BY ALL""",
)

SELLER_SCORECARD = with_ctes(
    """SELECT seller_id, seller_state, total_items, total_sales, missed_deadline_items,
        total_orders, late_orders, average_review_score
    FROM by_item JOIN by_order USING (seller_id) LEFT JOIN sellers USING (seller_id)""",
    sales=gold.FACT_SALES,
    sellers=gold.DIM_SELLER,
    by_item="""SELECT seller_id, count(*) AS total_items, sum(total_order_value) AS total_sales,
            count(*) FILTER (shipped_timestamp > shipping_limit_date) AS missed_deadline_items
        FROM sales GROUP BY ALL""",
    by_order="""SELECT seller_id, count(*) AS total_orders,
            count(*) FILTER (late_delivery_flag = 'Yes') AS late_orders,
            avg(review_score) FILTER (review_score BETWEEN 1 AND 5) AS average_review_score
        FROM (SELECT DISTINCT seller_id, order_id, late_delivery_flag, review_score FROM sales)
        GROUP BY ALL""",
)

CUSTOMER_VALUE = with_ctes(
    """SELECT customer_unique_id, customer_ids, loyalty_points, total_orders, total_paid,
        first_purchase_date, last_purchase_date,
        (DATE '2018-09-01' - last_purchase_date)::INT AS recency_days
    FROM people JOIN spending USING (customer_unique_id)""",
    customers=gold.DIM_CUSTOMER,
    paid=f"""FROM ({gold.FACT_PAYMENTS})
        WHERE coalesce(order_status, '') NOT IN ('CANCELED', 'UNAVAILABLE')""",
    people="""SELECT customer_unique_id, count(*) AS customer_ids,
        sum(loyalty_points)::BIGINT AS loyalty_points FROM customers GROUP BY ALL""",
    spending="""SELECT customer_unique_id, count(order_id) AS total_orders,
            coalesce(sum(payment_value), 0) AS total_paid,
            min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date
        FROM customers LEFT JOIN paid USING (customer_id) GROUP BY ALL""",
)

PAYMENTS_VS_SALES = with_ctes(
    """SELECT order_id, coalesce(amount, 0) AS amount_billed,
        coalesce(payment_value, 0) AS amount_paid, amount_paid - amount_billed AS difference,
        CASE WHEN paid.order_id IS NULL THEN 'NO_PAYMENT'
            WHEN billed.order_id IS NULL THEN 'NO_ITEMS'
            WHEN difference > 0 THEN 'OVERPAID' WHEN difference < 0 THEN 'UNDERPAID' END AS finding
    FROM billed FULL JOIN paid USING (order_id) WHERE finding IS NOT NULL""",
    billed=f"SELECT order_id, sum(total_order_value) AS amount FROM ({gold.FACT_SALES}) GROUP BY 1",
    paid=gold.FACT_PAYMENTS,
)

STOCK_COVER = with_ctes(
    """SELECT stock.*, coalesce(units, 0) AS units_shipped,
        available_stock::DOUBLE * 90 / units AS days_of_cover,
        coalesce(available_stock <= reorder_level, false) AS needs_reorder
    FROM stock LEFT JOIN shipped USING (warehouse_id, product_id)""",
    stock=f"""SELECT warehouse_id, product_id, sum(available_stock)::BIGINT AS available_stock,
            max(reorder_level) AS reorder_level
        FROM ({gold.DIM_INVENTORY})
        WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL""",
    shipped=f"""SELECT warehouse_id, product_id, count(*) AS units FROM ({silver.SILVER_SHIPMENTS})
        WHERE shipment_status IN ('SHIPPED', 'DELIVERED')
            AND shipped_timestamp >= '2018-06-03' AND shipped_timestamp < '2018-09-01'
        GROUP BY ALL""",
)

CARRIER_STATUS_RECONCILIATION = with_ctes(
    """SELECT tracking_number, coalesce(sent, 0) AS shipment_count,
        coalesce(delivered, 0) AS delivered_count, upper(status) AS carrier_status,
        CASE WHEN parcel.tracking_number IS NULL THEN 'NOT_AT_CARRIER'
            WHEN shipment_count = 0 THEN 'NOT_AT_WAREHOUSE'
            WHEN carrier_status = 'DELIVERED' AND delivered < sent THEN 'WAREHOUSE_BEHIND'
            WHEN carrier_status IS DISTINCT FROM 'DELIVERED' AND delivered > 0 THEN 'CARRIER_BEHIND'
            ELSE 'AGREE' END AS finding
    FROM shipped FULL JOIN parcel USING (tracking_number) WHERE tracking_number != ''""",
    parcel=silver.SILVER_VENDOR_STATUS,
    shipped=f"""SELECT tracking_number, count(*) AS sent,
            count(*) FILTER (shipment_status = 'DELIVERED') AS delivered
        FROM ({silver.SILVER_SHIPMENTS}) GROUP BY ALL""",
)

TRACKING_STAGE_DURATIONS = with_ctes(
    """SELECT upper(carrier) AS carrier, from_status, to_status, count(*) AS step_count,
        count(DISTINCT tracking_number) AS parcel_count, avg(length) AS average_hours,
        max(length) AS max_hours
    FROM steps LEFT JOIN parcel USING (tracking_number)
    WHERE length IS NOT NULL GROUP BY 1, 2, 3""",
    parcel=silver.SILVER_VENDOR_STATUS,
    steps=f"""SELECT tracking_number, upper(lag(status) OVER scans) AS from_status,
            upper(status) AS to_status,
            (epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER scans)) / 3.6e9
                AS length
        FROM ({silver.SILVER_TRACKING_EVENTS})
        WHERE tracking_number IS NOT NULL AND event_timestamp IS NOT NULL
        WINDOW scans AS (
            PARTITION BY tracking_number ORDER BY event_timestamp, event_id NULLS FIRST)""",
)

FREIGHT_BY_DISTANCE = with_ctes(
    """SELECT (floor(2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2))
            / 250) * 250)::INT AS band_km,
        count(*) AS total_items, count(*) FILTER (late_delivery_flag = 'Yes') AS late_items,
        avg(freight_value) AS average_freight, avg(delivery_days) AS average_delivery_days
    FROM sales LEFT JOIN sellers USING (seller_id) LEFT JOIN customers USING (customer_id)
        LEFT JOIN centres a ON a.zip = seller_zip_code_prefix
        LEFT JOIN centres b ON b.zip = customer_zip_code_prefix
    GROUP BY 1""",
    sales=gold.FACT_SALES,
    sellers=gold.DIM_SELLER,
    customers=gold.DIM_CUSTOMER,
    centres=f"""SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
            avg(geolocation_lng) AS lng
        FROM ({silver.SILVER_GEOLOCATION})
        WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180 GROUP BY 1""",
)

LINKED_ORDER_GROUPS = f"""WITH RECURSIVE
    live_orders AS (SELECT order_id FROM ({gold.exclude_deleted(silver.SILVER_ORDERS)})),
    links AS (
        FROM (SELECT order_id, 1 AS kind, tracking_number AS link FROM ({silver.SILVER_SHIPMENTS})
            UNION SELECT order_id, 2, review_id FROM ({gold.exclude_deleted(silver.SILVER_REVIEWS)}))
        SEMI JOIN live_orders USING (order_id) WHERE link != ''),
    reached AS (
        SELECT order_id, order_id AS origin FROM live_orders
        UNION
        SELECT b.order_id, origin
        FROM reached JOIN links a USING (order_id) JOIN links b USING (kind, link)
        WHERE origin < b.order_id)
    SELECT order_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY order_id"""
