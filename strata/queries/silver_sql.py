"""DuckDB SQL for the Silver tables and their change manifest."""

from typing import NamedTuple

from strata.queries.common_sql import before, null_safe_equals, since, union, with_ctes

ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-](0\d|1[0-8]):[0-5]\d)?)?"

# Cleaning expressions, keyed by the suffix in the column specs below. "@" is the column name.
COLUMN_TRANSFORMS = {
    "": "@",
    "time": "timezone('UTC', @)",
    "text": "trim(@, ' ')",
    "upper": "upper(trim(@, ' '))",
    "title": """array_to_string(list_transform(
        string_split(lower(trim(@, ' ')), ' '), lambda word: upper(word[1]) || word[2:]), ' ')""",
    "zero": "coalesce(@, 0)",
    "parse": rf"""CASE WHEN NOT regexp_full_match(trim(@, ' '), '{ISO_TIMESTAMP_PATTERN}') THEN NULL
        WHEN regexp_matches(@, ':.*[Z+-]')
            THEN timezone('UTC', try_cast(trim(@, ' ') AS TIMESTAMPTZ))
        ELSE try_cast(trim(@, ' ') AS TIMESTAMP) END""",
}


class Table(NamedTuple):
    """A Silver table definition: raw table, key, version and ``name:transform`` column specs."""

    raw: str
    key: str
    version: str
    columns: str
    flattened: str = ""

    @property
    def names(self) -> list[str]:
        return [column.partition(":")[0] for column in self.columns.split()]

    @property
    def deleted(self) -> str:
        return (
            "coalesce(is_deleted = 1, false)" if "is_deleted" in self.names else "false"
        )

    @property
    def ranking(self) -> str:
        return ", ".join(
            f"{c} DESC NULLS LAST" for c in [self.version, "loaded_at", *self.names]
        )

    @property
    def cleaned(self) -> str:
        specs = (
            column.partition(":") for column in f"{self.columns} loaded_at:time".split()
        )
        exprs = (
            f"{COLUMN_TRANSFORMS[transform].replace('@', name)} AS {name}"
            for name, _, transform in specs
        )
        return f"SELECT {', '.join(exprs)} FROM {self.flattened or self.raw}"

    @property
    def current(self) -> str:
        return f"""SELECT {", ".join(self.names)} FROM ({self.cleaned})
            QUALIFY row_number() OVER (PARTITION BY {self.key} ORDER BY {self.ranking}) = 1"""


AUDIT_COLUMNS = "created_at:time updated_at:time is_deleted"
API_ENTRIES = "(SELECT entry.*, loaded_at FROM (SELECT unnest(data) AS entry, * FROM raw_api_pages))"
API_EVENTS = f"""(SELECT vendor_shipment_id, tracking_number, loaded_at, scan.event_id, scan.status,
        scan.timestamp AS event_timestamp, scan.location
    FROM (SELECT unnest(tracking_events) AS scan, * FROM {API_ENTRIES}))"""

TABLES = {
    "silver_customers": Table(
        "raw_customers",
        "customer_id",
        "updated_at",
        f"""customer_id:text customer_unique_id:text customer_zip_code_prefix customer_city:title
        customer_state:upper {AUDIT_COLUMNS} loyalty_points:zero""",
    ),
    "silver_sellers": Table(
        "raw_sellers",
        "seller_id",
        "updated_at",
        f"seller_id:text seller_zip_code_prefix seller_city:title seller_state:upper {AUDIT_COLUMNS}",
    ),
    "silver_products": Table(
        "raw_products",
        "product_id",
        "updated_at",
        f"""product_id:text product_category_name:text product_name_lenght
        product_description_lenght product_photos_qty product_weight_g product_length_cm
        product_height_cm product_width_cm {AUDIT_COLUMNS}""",
    ),
    "silver_orders": Table(
        "raw_orders",
        "order_id",
        "updated_at",
        f"""order_id:text customer_id:text order_status:upper order_purchase_timestamp:time
        order_approved_at:time order_delivered_carrier_date:time
        order_delivered_customer_date:time order_estimated_delivery_date:time {AUDIT_COLUMNS}""",
    ),
    "silver_order_items": Table(
        "raw_order_items",
        "order_id, order_item_id",
        "created_at",
        """order_id:text order_item_id product_id:text seller_id:text shipping_limit_date:time
        price freight_value created_at:time is_deleted""",
    ),
    "silver_payments": Table(
        "raw_payments",
        "order_id, payment_sequential",
        "updated_at",
        f"""order_id:text payment_sequential payment_type:upper payment_installments payment_value
        {AUDIT_COLUMNS}""",
    ),
    "silver_reviews": Table(
        "raw_reviews",
        "review_id, order_id",
        "updated_at",
        f"""review_pk review_id:text order_id:text review_score review_comment_title:text
        review_comment_message:text review_creation_date:time review_answer_timestamp:time
        {AUDIT_COLUMNS}""",
    ),
    "silver_inventory": Table(
        "raw_inventory",
        "inventory_id",
        "last_updated",
        """inventory_id:text warehouse_id:text warehouse_city:title warehouse_state:upper
        product_id:text available_stock reserved_stock safety_stock reorder_level
        inventory_status:upper last_updated:time""",
    ),
    "silver_shipments": Table(
        "raw_shipments",
        "shipment_id",
        "shipped_timestamp",
        """shipment_id:text tracking_number:text order_id:text order_item_id product_id:text
        seller_id:text warehouse_id:text warehouse_city:title warehouse_state:upper
        carrier_name:title shipping_cost shipment_status:upper shipped_timestamp:time
        delivered_timestamp:time""",
    ),
    "silver_geolocation": Table(
        "raw_geolocation",
        "geolocation_zip_code_prefix, geolocation_lat, geolocation_lng",
        "NULL::TIMESTAMP",
        """geolocation_zip_code_prefix geolocation_lat geolocation_lng geolocation_city:title
        geolocation_state:upper""",
    ),
    "silver_vendor_status": Table(
        "raw_api_pages",
        "tracking_number",
        "last_updated",
        """vendor_shipment_id:text tracking_number:text carrier:text status:text
        estimated_delivery:parse last_updated:parse""",
        API_ENTRIES,
    ),
    "silver_tracking_events": Table(
        "raw_api_pages",
        "event_id",
        "event_timestamp",
        """vendor_shipment_id:text tracking_number:text event_id:text status:text
        event_timestamp:parse location:text""",
        API_EVENTS,
    ),
}
GOLD_INPUT_TABLES = [name for name in TABLES if name != "silver_geolocation"]

SILVER_CUSTOMERS = TABLES["silver_customers"].current
SILVER_SELLERS = TABLES["silver_sellers"].current
SILVER_PRODUCTS = TABLES["silver_products"].current
SILVER_ORDERS = TABLES["silver_orders"].current
SILVER_ORDER_ITEMS = TABLES["silver_order_items"].current
SILVER_PAYMENTS = TABLES["silver_payments"].current
SILVER_REVIEWS = TABLES["silver_reviews"].current
SILVER_INVENTORY = TABLES["silver_inventory"].current
SILVER_SHIPMENTS = TABLES["silver_shipments"].current
SILVER_GEOLOCATION = TABLES["silver_geolocation"].current
SILVER_VENDOR_STATUS = TABLES["silver_vendor_status"].current
SILVER_TRACKING_EVENTS = TABLES["silver_tracking_events"].current


def _run_counts_sql(run_no: int, table_name: str) -> str:
    table = TABLES[table_name]
    filter_loads = before if run_no == 1 else since
    return with_ctes(
        f"""SELECT {run_no} AS run_no, '{table_name}' AS table_name,
            (FROM arrivals) AS rows_read,
            count(*) FILTER (NOT {table.deleted}) AS upserted_keys,
            count(*) FILTER ({table.deleted}) AS deleted_keys,
            (SELECT count(*) FROM stored_rows) AS table_rows
        FROM stored_rows a SEMI JOIN incoming b ON {null_safe_equals(table.key)}""",
        arrivals=filter_loads(f"SELECT count(*) FROM {table.raw}"),
        incoming=filter_loads(table.cleaned),
        stored_rows=before(table.current) if run_no == 1 else table.current,
    )


BRONZE_TO_SILVER = union(
    [_run_counts_sql(run_no, name) for run_no in (1, 2) for name in TABLES]
)

SILVER_RESTART = with_ctes(
    """SELECT a.*, manifest_rows, if(is_deleted = 1, 'DELETE', 'UPSERT') AS last_operation
    FROM a JOIN runs USING (order_id)""",
    a=SILVER_ORDERS,
    runs=f"""SELECT order_id, count(DISTINCT loaded_at < '2018-08-01') AS manifest_rows
        FROM ({TABLES["silver_orders"].cleaned}) GROUP BY ALL""",
)


def _manifest_sql(table_name: str) -> str:
    table = TABLES[table_name]
    first_key, second_key = [*table.key.split(", "), "NULL"][:2]
    return with_ctes(
        f"""SELECT '{table_name}' AS table_name, {first_key}::VARCHAR AS key_1, {second_key}::VARCHAR AS key_2,
            changed_at, changed_at::DATE AS change_date,
            if({table.deleted}, 'DELETE', 'UPSERT') AS operation,
            'load-' || epoch_us(changed_at) AS silver_run_id
        FROM known
        QUALIFY row_number() OVER (
            PARTITION BY {table.key}, changed_at ORDER BY {table.ranking}) = 1""",
        a=table.cleaned,
        b=f"SELECT DISTINCT {table.key}, loaded_at AS changed_at FROM a",
        known=f"""SELECT a.*, changed_at
            FROM a JOIN b ON {null_safe_equals(table.key)} AND loaded_at <= changed_at""",
    )


CHANGE_MANIFEST = union([_manifest_sql(name) for name in GOLD_INPUT_TABLES])

MANIFEST_SINCE_WATERMARK = with_ctes(
    """SELECT table_name, coalesce(sum(entries), 0)::BIGINT AS pending_rows,
        count(entries) AS changed_keys, count(*) FILTER (latest = 'DELETE') AS deleted_keys,
        coalesce((SELECT max(newest) FROM pending), TIMESTAMP '2018-07-21') AS next_watermark
    FROM every_table LEFT JOIN pending USING (table_name) GROUP BY table_name""",
    every_table=f"SELECT unnest({GOLD_INPUT_TABLES}) AS table_name",
    pending=f"""SELECT table_name, key_1, key_2, count(*) AS entries, max(changed_at) AS newest,
            arg_max(operation, changed_at) AS latest
        FROM ({CHANGE_MANIFEST}) WHERE changed_at > '2018-07-21' GROUP BY ALL""",
)
