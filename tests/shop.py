"""Record factories for a small synthetic marketplace that passes every data quality rule."""

from strata.sources import schemas
from strata.sources.schemas import RawTable
from tests.support import raw

Record = tuple[RawTable, dict]

CREATED_AT = "2018-01-01"
AUDIT_VALUES = {"created_at": CREATED_AT, "updated_at": CREATED_AT, "is_deleted": 0}
WAREHOUSE = {
    "warehouse_id": "W1",
    "warehouse_city": "Vila Nova",
    "warehouse_state": "SP",
}


def shop_id(short_id: str) -> str:
    """Pad a short ID to the shop's 32-character ID length."""
    return short_id.ljust(32, "_")


def parcel_id(short_id: str) -> str:
    return short_id.ljust(17, "_")


def customer(short_id: str = "c1", **overrides: object) -> Record:
    ids = {
        "customer_id": shop_id(short_id),
        "customer_unique_id": shop_id(f"person-{short_id}"),
    }
    address = {
        "customer_zip_code_prefix": 100,
        "customer_city": "Vila Nova",
        "customer_state": "SP",
    }
    return schemas.CUSTOMERS, ids | address | AUDIT_VALUES | overrides


def seller(short_id: str = "s1", **overrides: object) -> Record:
    address = {
        "seller_zip_code_prefix": 100,
        "seller_city": "Vila Nova",
        "seller_state": "SP",
    }
    return (
        schemas.SELLERS,
        {"seller_id": shop_id(short_id)} | address | AUDIT_VALUES | overrides,
    )


def product(short_id: str = "p1", **overrides: object) -> Record:
    row = {
        "product_id": shop_id(short_id),
        "product_category_name": "toys",
        "product_weight_g": "250",
    }
    return schemas.PRODUCTS, row | AUDIT_VALUES | overrides


def order(
    short_id: str, purchased_at: str = "2018-03-01 10:00", **overrides: object
) -> Record:
    row = {
        "order_id": shop_id(short_id),
        "customer_id": shop_id("c1"),
        "order_status": "created",
        "order_purchase_timestamp": purchased_at,
        "order_estimated_delivery_date": "2018-12-01",
    }
    return schemas.ORDERS, row | AUDIT_VALUES | overrides


def _order_line(short_order_id: str, line_number: int) -> dict:
    foreign_keys = {"product_id": shop_id("p1"), "seller_id": shop_id("s1")}
    return {
        "order_id": shop_id(short_order_id),
        "order_item_id": line_number,
    } | foreign_keys


def item(short_order_id: str, line_number: int = 1, **overrides: object) -> Record:
    row = {"shipping_limit_date": "2018-11-01", "price": "10", "freight_value": "2"}
    return (
        schemas.ORDER_ITEMS,
        _order_line(short_order_id, line_number)
        | row
        | {"created_at": CREATED_AT}
        | overrides,
    )


def payment(
    short_order_id: str, sequence_number: int = 1, **overrides: object
) -> Record:
    key = {"order_id": shop_id(short_order_id), "payment_sequential": sequence_number}
    row = {"payment_type": "voucher", "payment_installments": 1, "payment_value": "12"}
    return schemas.PAYMENTS, key | row | AUDIT_VALUES | overrides


def review(
    short_id: str, short_order_id: str, score: int = 5, **overrides: object
) -> Record:
    key = {
        "review_pk": 1,
        "review_id": shop_id(short_id),
        "order_id": shop_id(short_order_id),
    }
    timestamps = {
        "review_creation_date": "2018-04-01",
        "review_answer_timestamp": "2018-04-02",
    }
    return (
        schemas.REVIEWS,
        key | timestamps | {"review_score": score} | AUDIT_VALUES | overrides,
    )


def inventory(short_id: str, units: int = 5, **overrides: object) -> Record:
    ids = {"inventory_id": short_id.ljust(9, "_"), "product_id": shop_id("p1")}
    stock = {
        "available_stock": units,
        "reserved_stock": 1,
        "safety_stock": 1,
        "reorder_level": 2,
    }
    status = {"inventory_status": "in_stock", "last_updated": CREATED_AT}
    return schemas.INVENTORY, ids | WAREHOUSE | stock | status | overrides


def shipment(short_id: str, short_order_id: str, **overrides: object) -> Record:
    row = {
        "shipment_id": short_id.ljust(12, "_"),
        "tracking_number": parcel_id("t1"),
        "carrier_name": "swift post",
        "shipping_cost": "3",
        "shipment_status": "shipped",
        "shipped_timestamp": "2018-03-05",
    }
    return (
        schemas.SHIPMENTS,
        row | _order_line(short_order_id, 1) | WAREHOUSE | overrides,
    )


def geolocation(lat: float = -23.5, lng: float = -46.6) -> Record:
    values = (100, lat, lng, "Vila Nova", "SP")
    return schemas.GEOLOCATION, dict(zip(schemas.GEOLOCATION.columns, values))


def scan(
    event_id: str, timestamp: str, location: str = "depot", status: str = "IN_TRANSIT"
) -> dict:
    return {
        "event_id": event_id,
        "status": status,
        "timestamp": timestamp,
        "location": location,
    }


def api_page(short_parcel_id: str, *events: dict, **overrides: object) -> Record:
    """Build a carrier API page containing a single shipment."""
    entry = {
        "vendor_shipment_id": f"v-{short_parcel_id}",
        "tracking_number": parcel_id(short_parcel_id),
        "carrier": "Swift Post",
        "status": "IN_TRANSIT",
        "estimated_delivery": "2018-06-10",
        "last_updated": "2018-05-01",
        "tracking_events": list(events),
    }
    return schemas.API_PAGES, {"page_id": 1, "fetch_id": 1, "data": [entry | overrides]}


INITIAL_LOAD = [
    customer("c1"),
    customer("c2"),
    seller(),
    product(),
    order("o1"),
    order("o2", "2018-04-02 23:30"),
    item("o1"),
    item("o1", 2),
    item("o2"),
    payment("o1"),
    payment("o2"),
    review("r1", "o1"),
    inventory("i1"),
    inventory("i2"),
    shipment("h1", "o1"),
    geolocation(),
    api_page("t1", scan("e1", "2018-05-01"), scan("e2", "2018-05-02", "hub")),
]
