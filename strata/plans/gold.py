"""Gold table definitions, including their sources and incremental rebuild keys."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from strata.plans import facts, marts, silver
from strata.plans.silver import SilverTable
from strata.sources.schemas import AUDIT_COLUMNS, RawTable
from strata.storage.layout import Layout


@dataclass(frozen=True, eq=False)
class GoldTable:
    """A dimension or fact built from Silver tables, or a mart built from one Gold table.

    ``unit`` is the incremental rebuild key and defaults to the table key. Rows depend only on
    source rows with the same ``unit`` values, so each group can be rebuilt independently. Changes
    to the tables in ``watches`` (by default, the sources) trigger a rebuild. A ``timed`` plan also
    takes the as-of time, and ``outdated`` finds stored rows that go stale as that time advances.
    ``control`` is the control total column used to reconcile two copies of the table.
    """

    name: str
    layout: Layout
    sources: tuple["SilverTable | GoldTable", ...]
    plan: Callable[..., DataFrame]
    unit: tuple[str, ...] = ()
    watches: tuple[SilverTable, ...] = ()
    timed: bool = False
    outdated: Callable[[DataFrame, datetime], DataFrame] | None = None
    control: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "unit", self.unit or self.keys)
        object.__setattr__(
            self, "watches", () if self.is_mart else self.watches or self.sources
        )

    @property
    def keys(self) -> tuple[str, ...]:
        return self.layout.keys

    @property
    def is_mart(self) -> bool:
        return isinstance(self.sources[0], GoldTable)

    @property
    def origin(self) -> RawTable:
        """The upstream raw table that primarily determines this table's size."""
        return self.sources[0].origin if self.is_mart else self.sources[0].source

    def build(self, sources: Sequence[DataFrame], as_of: datetime | None) -> DataFrame:
        return self.plan(*sources, as_of) if self.timed else self.plan(*sources)


# A change in any of these tables rebuilds the affected order's sales and payments facts.
ORDER_TABLES = (
    silver.ORDERS,
    silver.ORDER_ITEMS,
    silver.PAYMENTS,
    silver.REVIEWS,
    silver.SHIPMENTS,
)


def _dimension(
    name: str,
    source: SilverTable,
    control: str | None = None,
    extra_columns: Sequence[str] = (),
) -> GoldTable:
    attributes = (column for column in source.columns if column not in AUDIT_COLUMNS)
    plan = facts.make_dimension_plan(*attributes, *extra_columns)
    return GoldTable(name, source.layout, (source,), plan, control=control)


DIM_CUSTOMER = _dimension(
    "dim_customer", silver.CUSTOMERS, "loyalty_points", ["is_deleted"]
)
DIM_PRODUCT = _dimension("dim_product", silver.PRODUCTS, "product_weight_g")
DIM_SELLER = _dimension("dim_seller", silver.SELLERS)
DIM_INVENTORY = _dimension("dim_inventory", silver.INVENTORY, "available_stock")

FACT_SALES = GoldTable(
    "fact_sales",
    replace(silver.ORDER_ITEMS.layout, month_of="purchase_date"),
    (silver.ORDER_ITEMS, silver.ORDERS, silver.SHIPMENTS, silver.REVIEWS),
    facts.fact_sales,
    unit=("order_id",),
    watches=ORDER_TABLES,
    control="total_order_value",
)

FACT_PAYMENTS = GoldTable(
    "fact_payments",
    replace(silver.ORDERS.layout, month_of="purchase_date"),
    (silver.PAYMENTS, silver.ORDERS),
    facts.fact_payments,
    watches=ORDER_TABLES,
    control="payment_value",
)

FACT_SHIPMENT_DELIVERY = GoldTable(
    "fact_shipment_delivery",
    silver.VENDOR_STATUS.layout,
    (silver.VENDOR_STATUS, silver.TRACKING_EVENTS),
    facts.fact_shipment_delivery,
    timed=True,
    outdated=facts.find_stale_deliveries,
    control="is_delayed",
)

FACT_TRACKING_EVENT = GoldTable(
    "fact_tracking_event",
    replace(silver.TRACKING_EVENTS.layout, month_of="event_date"),
    (silver.TRACKING_EVENTS,),
    facts.fact_tracking_event,
)

FACT_SALES_DAILY = GoldTable(
    "fact_sales_daily",
    Layout(marts.SALES_DAILY_KEY, partition_by=("purchase_year", "purchase_month")),
    (FACT_SALES,),
    marts.sales_daily,
    unit=("purchase_date",),
    control="total_sales",
)

INVENTORY_SUMMARY = GoldTable(
    "inventory_summary",
    Layout(marts.INVENTORY_SUMMARY_KEY, bucket_by=marts.WAREHOUSE_PRODUCT_KEY),
    (DIM_INVENTORY,),
    marts.inventory_summary,
    unit=marts.WAREHOUSE_PRODUCT_KEY,
    control="total_available_stock",
)

SHIPMENT_DELIVERY_DAILY = GoldTable(
    "shipment_delivery_daily",
    Layout(("snapshot_date", "carrier"), partition_by=("snapshot_date",)),
    (FACT_SHIPMENT_DELIVERY,),
    marts.shipment_daily,
    unit=("snapshot_date",),
    timed=True,
    control="delayed_shipments",
)

DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, DIM_INVENTORY)
FACTS = (FACT_SALES, FACT_PAYMENTS, FACT_SHIPMENT_DELIVERY, FACT_TRACKING_EVENT)
MARTS = (FACT_SALES_DAILY, INVENTORY_SUMMARY, SHIPMENT_DELIVERY_DAILY)
TABLES = DIMENSIONS + FACTS + MARTS


def silver_inputs(tables: Iterable[GoldTable] = TABLES) -> list[SilverTable]:
    """Return the Silver tables that the given Gold tables read or watch for changes."""
    return list(dict.fromkeys(source for table in tables for source in table.watches))


def with_sources(tables: Iterable[GoldTable]) -> list[GoldTable]:
    """Return the given tables plus the source tables of any marts, without duplicates."""
    selected = set(tables)
    selected |= {table.sources[0] for table in selected if table.is_mart}
    return [table for table in TABLES if table in selected]


def get_table(name: str) -> GoldTable:
    """Look up a Gold table by name, raising ``ValueError`` if it is unknown."""
    for table in TABLES:
        if table.name == name:
            return table
    raise ValueError(f"Unknown Gold table {name!r}")
