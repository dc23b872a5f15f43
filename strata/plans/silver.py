"""Silver table definitions: the latest cleaned record per key, including soft-deleted records."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from strata.operators import cleaning
from strata.operators.schemas import conform_to_schema, require_columns
from strata.sources import api_pages, schemas
from strata.sources.schemas import LOADED_AT, RawTable
from strata.storage.layout import Layout

# Metadata stored with each row: its load timestamp (the tiebreaker in later merges), the last run
# whose input contained its key, and the cumulative count of raw rows for that key.
AUDIT_COLUMNS = {
    LOADED_AT: "timestamp",
    "_run_id": "string",
    "_processed_at": "timestamp",
    "_rows_seen": "bigint",
}


@dataclass(frozen=True, eq=False)
class NestedSource:
    """A nested source's flatten function and its output schema after timestamp parsing."""

    flatten: Callable[[DataFrame], DataFrame]
    columns: dict[str, str]


@dataclass(frozen=True, eq=False)
class SilverTable:
    """Cleaning and deduplication rules for a raw table.

    ``parent`` is a non-key column that the Gold layer groups these rows by. Changes to its value
    are also tracked.
    """

    name: str
    source: RawTable
    layout: Layout
    version: str | None
    upper: tuple[str, ...] = ()
    title: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    nested: NestedSource | None = None
    parent: str | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        return self.layout.keys

    @property
    def columns(self) -> dict[str, str]:
        return (self.nested or self.source).columns

    @property
    def stored_columns(self) -> dict[str, str]:
        return self.columns | AUDIT_COLUMNS

    @property
    def order(self) -> tuple[str, ...]:
        """Deduplication order: version, then load time, so late-arriving stale rows are ignored."""
        return (self.version, LOADED_AT) if self.version else (LOADED_AT,)

    @property
    def required(self) -> tuple[str, ...]:
        """The raw columns required for a merge. All other columns are optional."""
        return ("data", LOADED_AT) if self.nested else (*self.keys, *self.order)

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Flatten and standardize all raw rows, preserving new source columns."""
        require_columns(raw_df, self.required)
        if self.nested:
            timestamp_cols = [
                name for name, dtype in self.columns.items() if dtype == "timestamp"
            ]
            df = cleaning.parse_timestamps(
                cleaning.trim_strings(self.nested.flatten(raw_df)), timestamp_cols
            )
        else:
            df = cleaning.trim_strings(
                conform_to_schema(raw_df, self.source.landed_columns)
            )
        df = cleaning.standardize_case(df, self.upper, self.title)
        return cleaning.fill_defaults(df, self.defaults)

    def winners(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Deduplicate stored and incoming rows to the latest per key, merging audit columns."""
        return cleaning.keep_latest(
            df,
            keys,
            self.order,
            _run_id="max_by(_run_id, _processed_at)",
            _processed_at="max(_processed_at)",
            _rows_seen="sum(_rows_seen)",
        )

    def current(self, raw_df: DataFrame) -> DataFrame:
        """Return the latest cleaned record per key, using only ``raw_df``."""
        return cleaning.keep_latest(self.clean(raw_df), self.keys, self.order).drop(
            LOADED_AT
        )


CUSTOMERS = SilverTable(
    "silver_customers",
    schemas.CUSTOMERS,
    Layout(("customer_id",)),
    version="updated_at",
    upper=("customer_state",),
    title=("customer_city",),
    defaults={"loyalty_points": 0},
)

SELLERS = SilverTable(
    "silver_sellers",
    schemas.SELLERS,
    Layout(("seller_id",)),
    version="updated_at",
    upper=("seller_state",),
    title=("seller_city",),
)

PRODUCTS = SilverTable(
    "silver_products", schemas.PRODUCTS, Layout(("product_id",)), version="updated_at"
)

ORDERS = SilverTable(
    "silver_orders",
    schemas.ORDERS,
    Layout(("order_id",)),
    version="updated_at",
    upper=("order_status",),
)

# Items have no update timestamp. Corrections keep created_at, so load time breaks the tie.
ORDER_ITEMS = SilverTable(
    "silver_order_items",
    schemas.ORDER_ITEMS,
    Layout(("order_id", "order_item_id"), bucket_by=("order_id",)),
    version="created_at",
)

PAYMENTS = SilverTable(
    "silver_payments",
    schemas.PAYMENTS,
    Layout(("order_id", "payment_sequential"), bucket_by=("order_id",)),
    version="updated_at",
    upper=("payment_type",),
)

REVIEWS = SilverTable(
    "silver_reviews",
    schemas.REVIEWS,
    Layout(("review_id", "order_id"), bucket_by=("order_id",)),
    version="updated_at",
)

INVENTORY = SilverTable(
    "silver_inventory",
    schemas.INVENTORY,
    Layout(("inventory_id",)),
    version="last_updated",
    upper=("warehouse_state", "inventory_status"),
    title=("warehouse_city",),
)

SHIPMENTS = SilverTable(
    "silver_shipments",
    schemas.SHIPMENTS,
    Layout(("shipment_id",)),
    version="shipped_timestamp",
    upper=("warehouse_state", "shipment_status"),
    title=("warehouse_city", "carrier_name"),
    parent="order_id",
)

GEOLOCATION = SilverTable(
    "silver_geolocation",
    schemas.GEOLOCATION,
    Layout(("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")),
    version=None,
    upper=("geolocation_state",),
    title=("geolocation_city",),
)

VENDOR_STATUS = SilverTable(
    "silver_vendor_status",
    schemas.API_PAGES,
    Layout(("tracking_number",)),
    version="last_updated",
    nested=NestedSource(
        api_pages.extract_parcel_entries,
        {
            "vendor_shipment_id": "string",
            "tracking_number": "string",
            "carrier": "string",
            "status": "string",
            "estimated_delivery": "timestamp",
            "last_updated": "timestamp",
        },
    ),
)

TRACKING_EVENTS = SilverTable(
    "silver_tracking_events",
    schemas.API_PAGES,
    Layout(("event_id",)),
    version="event_timestamp",
    nested=NestedSource(
        api_pages.tracking_events,
        {
            "vendor_shipment_id": "string",
            "tracking_number": "string",
            "event_id": "string",
            "status": "string",
            "event_timestamp": "timestamp",
            "location": "string",
        },
    ),
    parent="tracking_number",
)

FLAT_TABLES = (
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
)
API_TABLES = (VENDOR_STATUS, TRACKING_EVENTS)
TABLES = FLAT_TABLES + API_TABLES


def table_named(name: str) -> SilverTable:
    """Look up a Silver table by name, raising ``ValueError`` if it is unknown."""
    for table in TABLES:
        if table.name == name:
            return table
    raise ValueError(f"Unknown Silver table {name!r}")
