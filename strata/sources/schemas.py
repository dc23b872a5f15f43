"""Schema definitions for the raw tables."""

from dataclasses import dataclass

LOADED_AT = "loaded_at"
DECIMAL = "decimal(18,2)"

# Audit timestamps and soft-delete flag maintained by the shop database.
AUDIT_COLUMNS = {
    "created_at": "timestamp",
    "updated_at": "timestamp",
    "is_deleted": "bigint",
}

TRACKING_EVENT = (
    "struct<event_id:string,status:string,timestamp:string,location:string>"
)
PARCEL_ENTRY = (
    "struct<vendor_shipment_id:string,tracking_number:string,carrier:string,status:string,"
    f"estimated_delivery:string,last_updated:string,tracking_events:array<{TRACKING_EVENT}>>"
)
API_PAGE = {
    "data": f"array<{PARCEL_ENTRY}>",
    "pagination": "struct<total_records:bigint,offset:bigint>",
}


@dataclass(frozen=True, eq=False)
class RawTable:
    """A Bronze table definition: the source ``columns`` followed by the load timestamp."""

    name: str
    columns: dict[str, str]

    @property
    def file_name(self) -> str:
        """The table's file or directory name within the raw data directory."""
        return f"{self.name}.parquet"

    @property
    def landed_columns(self) -> dict[str, str]:
        return self.columns | {LOADED_AT: "timestamp"}


CUSTOMERS = RawTable(
    "raw_customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
        **AUDIT_COLUMNS,
        "loyalty_points": "bigint",
    },
)

SELLERS = RawTable(
    "raw_sellers",
    {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
        **AUDIT_COLUMNS,
    },
)

# The "lenght" misspelling matches the column names in the shop database.
PRODUCTS = RawTable(
    "raw_products",
    {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "bigint",
        "product_description_lenght": "bigint",
        "product_photos_qty": "bigint",
        "product_weight_g": DECIMAL,
        "product_length_cm": DECIMAL,
        "product_height_cm": DECIMAL,
        "product_width_cm": DECIMAL,
        **AUDIT_COLUMNS,
    },
)

ORDERS = RawTable(
    "raw_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp",
        "order_approved_at": "timestamp",
        "order_delivered_carrier_date": "timestamp",
        "order_delivered_customer_date": "timestamp",
        "order_estimated_delivery_date": "timestamp",
        **AUDIT_COLUMNS,
    },
)

ORDER_ITEMS = RawTable(
    "raw_order_items",
    {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp",
        "price": DECIMAL,
        "freight_value": DECIMAL,
        "created_at": "timestamp",
        "is_deleted": "bigint",
    },
)

PAYMENTS = RawTable(
    "raw_payments",
    {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": DECIMAL,
        **AUDIT_COLUMNS,
    },
)

REVIEWS = RawTable(
    "raw_reviews",
    {
        "review_pk": "bigint",
        "review_id": "string",
        "order_id": "string",
        "review_score": "bigint",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "timestamp",
        "review_answer_timestamp": "timestamp",
        **AUDIT_COLUMNS,
    },
)

INVENTORY = RawTable(
    "raw_inventory",
    {
        "inventory_id": "string",
        "warehouse_id": "string",
        "warehouse_city": "string",
        "warehouse_state": "string",
        "product_id": "string",
        "available_stock": "bigint",
        "reserved_stock": "bigint",
        "safety_stock": "bigint",
        "reorder_level": "bigint",
        "inventory_status": "string",
        "last_updated": "timestamp",
    },
)

SHIPMENTS = RawTable(
    "raw_shipments",
    {
        "shipment_id": "string",
        "tracking_number": "string",
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "warehouse_id": "string",
        "warehouse_city": "string",
        "warehouse_state": "string",
        "carrier_name": "string",
        "shipping_cost": DECIMAL,
        "shipment_status": "string",
        "shipped_timestamp": "timestamp",
        "delivered_timestamp": "timestamp",
    },
)

GEOLOCATION = RawTable(
    "raw_geolocation",
    {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
)

API_PAGES = RawTable(
    "raw_api_pages", {"page_id": "bigint", "fetch_id": "bigint", **API_PAGE}
)

# File listings: each row is a snapshot of one landing zone file from one run.
FILES = RawTable(
    "raw_files",
    {"file_path": "string", "modified_at": "timestamp", "content": "string"},
)

# Per-run snapshots of partner shop databases: table schemas, and rows with values as strings.
DB_TABLES = RawTable(
    "raw_db_tables",
    {
        "db_id": "bigint",
        "table_name": "string",
        "column_types": "array<struct<column_name:string,data_type:string>>",
    },
)
DB_ROWS = RawTable(
    "raw_db_rows",
    {
        "row_id": "bigint",
        "db_id": "bigint",
        "table_name": "string",
        "cells": "array<struct<column_name:string,value:string>>",
    },
)
PARTNER_TABLES = (DB_TABLES, DB_ROWS)

RAW_TABLES = (
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
    INVENTORY,
    SHIPMENTS,
    GEOLOCATION,
    API_PAGES,
)
