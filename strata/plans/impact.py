"""Downstream impact analysis for new Bronze rows, computed before the pipeline runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from strata.functions.sql import literal
from strata.operators.frames import aggregate, with_columns, union_all
from strata.operators.joins import null_safe_join
from strata.operators.manifest import affected_parents
from strata.operators.skew import skew_aware_lookup
from strata.plans import silver
from strata.plans.silver import SilverTable

CAUSE_COLUMNS = {
    silver.ORDERS: "by_order",
    silver.ORDER_ITEMS: "by_item",
    silver.PAYMENTS: "by_payment",
    silver.REVIEWS: "by_review",
    silver.SHIPMENTS: "by_shipment",
}


def affected_orders(
    increments: Mapping[SilverTable, DataFrame], shipments: DataFrame
) -> DataFrame:
    """Return the orders whose facts are invalidated by new raw rows, with a flag for each cause.

    ``shipments`` is the Silver shipments table before the increment. It is needed because a
    reassigned shipment also affects its previous order.
    """

    def get_order_ids(table: SilverTable) -> DataFrame:
        df = table.clean(increments[table])
        if table is silver.SHIPMENTS:
            df = affected_parents(df, shipments, table.keys, "order_id")
        return df.selectExpr("order_id", f"{literal(CAUSE_COLUMNS[table])} AS cause")

    order_causes = union_all(map(get_order_ids, CAUSE_COLUMNS)).filter(
        "order_id IS NOT NULL"
    )
    flags = {
        cause: f"bool_or(cause = {literal(cause)})" for cause in CAUSE_COLUMNS.values()
    }
    return aggregate(order_causes, ["order_id"], **flags)


def events_of_changed_parcels(
    new_pages: DataFrame, events: DataFrame, previous_events: DataFrame
) -> DataFrame:
    """Return the full tracking history of each parcel in ``new_pages``, flagging new events."""
    parcels = (
        silver.VENDOR_STATUS.clean(new_pages)
        .select("tracking_number")
        .dropna()
        .distinct()
    )
    known_ids = with_columns(previous_events.select("event_id"), known="true")
    flagged = skew_aware_lookup(
        events, with_columns(parcels, news="true"), "tracking_number", ["event_id"]
    )
    history = null_safe_join(
        flagged.filter("news").select(*events.columns), known_ids, ["event_id"], "left"
    )
    return history.selectExpr("l.*", "known IS NULL AS is_new")
