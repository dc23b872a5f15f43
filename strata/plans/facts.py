"""Star schema dimensions and facts, built from Silver tables and excluding soft-deleted rows."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from strata.functions.measures import money_sum
from strata.functions.sql import literal
from strata.functions.times import days_between, utc_date
from strata.operators.cleaning import DELETED_FLAG, keep_latest, drop_soft_deleted
from strata.operators.frames import aggregate, with_columns
from strata.operators.skew import join_parents

ITEM_KEY = ["order_id", "order_item_id"]

# Columns that the sales fact selects from each source.
ORDER_DETAILS = [
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
ITEM_DETAILS = ["shipping_limit_date", "price", "freight_value"]
SHIPMENT_DETAILS = [
    "carrier_name",
    "shipping_cost",
    "shipment_status",
    "shipped_timestamp",
    "delivered_timestamp",
]
REVIEW_DETAILS = ["review_score", "review_creation_date", "review_answer_timestamp"]

PURCHASE_DATE = utc_date("order_purchase_timestamp")
PURCHASE_CALENDAR = [
    f"{PURCHASE_DATE} AS purchase_date",
    f"year({PURCHASE_DATE}) AS purchase_year",
    f"month({PURCHASE_DATE}) AS purchase_month",
]
DELIVERY_DAYS = days_between(
    "order_purchase_timestamp", "order_delivered_customer_date"
)
DELAY_DAYS = days_between(
    "order_estimated_delivery_date", "order_delivered_customer_date"
)


def make_dimension_plan(*columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a dimension plan that drops soft-deleted Silver rows and selects ``columns``."""
    return lambda df: drop_soft_deleted(df).selectExpr(*columns)


def latest_shipment(shipments: DataFrame) -> DataFrame:
    """Return the latest shipment per order item, so replacements don't double-count a sale."""
    projected = shipments.selectExpr(*ITEM_KEY, "shipment_id", *SHIPMENT_DETAILS)
    return keep_latest(projected, ITEM_KEY, ["shipped_timestamp", "shipment_id"])


def latest_review(reviews: DataFrame) -> DataFrame:
    """Return the most recently answered non-deleted review for each order."""
    projected = drop_soft_deleted(reviews).selectExpr(
        "order_id", "review_id", *REVIEW_DETAILS
    )
    return keep_latest(
        projected, ["order_id"], ["review_answer_timestamp", "review_id"]
    )


def latest_event(events: DataFrame) -> DataFrame:
    """Return the location and timestamp of the latest tracking event for each parcel."""
    projected = events.selectExpr(
        "tracking_number",
        "event_id",
        "location AS current_location",
        "event_timestamp AS last_event_timestamp",
    )
    return keep_latest(
        projected, ["tracking_number"], ["last_event_timestamp", "event_id"]
    )


def fact_sales(
    items: DataFrame,
    orders: DataFrame,
    shipments: DataFrame | None = None,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """Build the sales fact: one row per order item, with shipment, review and delivery measures.

    Soft-deleted items and orders are excluded. Shipments and reviews are joined one-to-one to
    items and orders respectively, so omitting either only removes its columns. Typical orders are
    joined in a single shuffle on ``order_id``; orders with very many items are salted.
    """
    dim_keys = ["product_id", "seller_id"]
    lines = items.selectExpr(*ITEM_KEY, *dim_keys, *ITEM_DETAILS, DELETED_FLAG)
    headers = drop_soft_deleted(orders).selectExpr(
        "order_id", "customer_id", *ORDER_DETAILS
    )
    columns = [*ITEM_KEY, "customer_id", *dim_keys, *ORDER_DETAILS, *ITEM_DETAILS]
    measures = [
        "price + freight_value AS total_order_value",
        *PURCHASE_CALENDAR,
        f"{DELIVERY_DAYS} AS delivery_days",
        f"{DELAY_DAYS} AS delivery_delay_days",
        f"""CASE WHEN order_delivered_customer_date IS NULL THEN 'Pending'
            WHEN {DELAY_DAYS} > 0 THEN 'Yes' ELSE 'No' END AS late_delivery_flag""",
    ]
    if shipments is not None:
        shipments = latest_shipment(shipments).drop("shipment_id")
        columns += SHIPMENT_DETAILS
    if reviews is not None:
        headers = headers.join(latest_review(reviews), "order_id", "left")
        columns += REVIEW_DETAILS
        measures.append(
            """CASE WHEN review_score >= 4 THEN 'Good' WHEN review_score = 3 THEN 'Average'
                WHEN review_score < 3 THEN 'Poor' ELSE 'No Review' END AS review_category"""
        )
    return drop_soft_deleted(
        join_parents(lines, headers, *ITEM_KEY, shipments)
    ).selectExpr(*columns, *measures)


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Aggregate each order's non-deleted payments into sorted distinct payment types and totals."""
    return aggregate(
        drop_soft_deleted(payments),
        ["order_id"],
        payment_type="concat_ws(', ', sort_array(collect_set(payment_type)))",
        payment_installments="sum(payment_installments)",
        payment_value=money_sum("payment_value"),
    )


def fact_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the payments fact: one row per order with payments, ignoring soft-deleted rows."""
    paid_orders = payments_per_order(payments).join(
        drop_soft_deleted(orders), "order_id"
    )
    return paid_orders.selectExpr(
        "order_id",
        "customer_id",
        "payment_type",
        "payment_installments",
        "payment_value",
        "order_status",
        "order_purchase_timestamp",
        *PURCHASE_CALENDAR,
    )


def _is_delayed(as_of: datetime) -> str:
    return f"if(upper(status) != 'DELIVERED' AND estimated_delivery < {literal(as_of)}, 1, 0)"


def fact_shipment_delivery(
    statuses: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per parcel with carrier status, latest event and delay flag at ``as_of``."""
    return statuses.join(latest_event(events), "tracking_number", "left").selectExpr(
        "vendor_shipment_id",
        "tracking_number",
        "carrier",
        "status",
        "estimated_delivery",
        "last_updated",
        "current_location",
        "last_event_timestamp",
        "if(upper(status) = 'DELIVERED', 1, 0) AS is_delivered",
        "if(upper(status) IN ('IN_TRANSIT', 'OUT_FOR_DELIVERY'), 1, 0) AS is_in_transit",
        f"{_is_delayed(as_of)} AS is_delayed",
        f"{days_between('estimated_delivery', 'last_event_timestamp')} AS delivery_delay_days",
    )


def find_stale_deliveries(deliveries: DataFrame, as_of: datetime) -> DataFrame:
    """Return stored rows whose delay flag is stale at ``as_of``, even without a carrier update."""
    return deliveries.filter(f"is_delayed != {_is_delayed(as_of)}")


def fact_tracking_event(events: DataFrame) -> DataFrame:
    """Return one row per carrier tracking event, with its UTC event date."""
    return with_columns(events, event_date=utc_date("event_timestamp")).selectExpr(
        "event_id",
        "tracking_number",
        "vendor_shipment_id",
        "status",
        "event_timestamp",
        "location",
        "event_date",
    )
