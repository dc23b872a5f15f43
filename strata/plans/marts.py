"""Data marts that aggregate the fact tables and the inventory dimension."""

from datetime import datetime

from pyspark.sql import DataFrame

from strata.functions.measures import money_mean, money_sum
from strata.functions.sql import to_utc, literal
from strata.operators.frames import aggregate, with_columns

SALES_DAILY_KEY = ("purchase_date", "purchase_year", "purchase_month")
SALES_INPUT_COLUMNS = (
    *SALES_DAILY_KEY,
    "order_id",
    "total_order_value",
    "freight_value",
    "delivery_days",
    "late_delivery_flag",
)
WAREHOUSE_PRODUCT_KEY = ("warehouse_id", "product_id")
INVENTORY_SUMMARY_KEY = (
    "warehouse_id",
    "warehouse_city",
    "warehouse_state",
    "product_id",
)
LATE_ITEM_COUNT = "count_if(late_delivery_flag = 'Yes')"


def sales_daily(sales: DataFrame) -> DataFrame:
    """Aggregate sales and delivery metrics by purchase date. Averages are per item."""
    return aggregate(
        sales.selectExpr(*SALES_INPUT_COLUMNS),
        SALES_DAILY_KEY,
        total_orders="count(DISTINCT order_id)",
        total_items_sold="count(*)",
        total_sales=money_sum("total_order_value"),
        average_order_value=money_mean("total_order_value"),
        total_freight=money_sum("freight_value"),
        average_delivery_days="avg(delivery_days)",
        late_deliveries=LATE_ITEM_COUNT,
    )


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Aggregate stock by warehouse and product, using the minimum status if statuses conflict."""
    return aggregate(
        inventory,
        INVENTORY_SUMMARY_KEY,
        total_available_stock="sum(available_stock)",
        total_reserved_stock="sum(reserved_stock)",
        total_safety_stock="sum(safety_stock)",
        reorder_level="max(reorder_level)",
        inventory_status="min(inventory_status)",
        last_updated="max(last_updated)",
    )


def inventory_status_conflicts(inventory: DataFrame) -> DataFrame:
    """Return the warehouse and product pairs with more than one distinct inventory status."""
    status_counts = aggregate(
        inventory,
        WAREHOUSE_PRODUCT_KEY,
        inventory_ids="count(*)",
        status_count="count(DISTINCT inventory_status)",
        first_status="min(inventory_status)",
        last_status="max(inventory_status)",
    )
    return status_counts.filter("status_count > 1")


def shipment_daily(deliveries: DataFrame, as_of: datetime) -> DataFrame:
    """Build a daily snapshot of delivered, in-transit and delayed shipments per carrier."""
    return aggregate(
        with_columns(deliveries, snapshot_date=literal(to_utc(as_of).date())),
        ["snapshot_date", "carrier"],
        total_shipments="count(tracking_number)",
        delivered_shipments="sum(is_delivered)",
        in_transit_shipments="sum(is_in_transit)",
        delayed_shipments="sum(is_delayed)",
        avg_delivery_delay_days="avg(delivery_delay_days)",
    )
