"""Reports on stock, carriers and freight."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from strata.functions.measures import great_circle_km, money_mean
from strata.functions.sql import literal
from strata.functions.times import hours_between
from strata.operators.frames import aggregate, with_columns
from strata.operators.joins import lookup_join
from strata.operators.sequences import with_previous_row
from strata.operators.skew import skew_aware_lookup, find_hot_keys, salted_lookup
from strata.plans.facts import ITEM_KEY
from strata.plans.marts import LATE_ITEM_COUNT, WAREHOUSE_PRODUCT_KEY

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def stock_cover(
    inventory: DataFrame, shipments: DataFrame, as_of: datetime, days: int = 90
) -> DataFrame:
    """Compute days of cover per warehouse and product from shipments in the last ``days`` days."""
    stock = aggregate(
        inventory.dropna(subset=WAREHOUSE_PRODUCT_KEY),
        WAREHOUSE_PRODUCT_KEY,
        available_stock="sum(available_stock)",
        reorder_level="max(reorder_level)",
    )
    recent_shipments = shipments.filter(f"""shipment_status IN ('SHIPPED', 'DELIVERED')
        AND shipped_timestamp >= {literal(as_of - timedelta(days=days))}
        AND shipped_timestamp < {literal(as_of)}""")
    units_shipped = aggregate(recent_shipments, WAREHOUSE_PRODUCT_KEY, units="count(*)")
    return stock.join(units_shipped, list(WAREHOUSE_PRODUCT_KEY), "left").selectExpr(
        *WAREHOUSE_PRODUCT_KEY,
        "available_stock",
        "reorder_level",
        "coalesce(units, 0) AS units_shipped",
        f"CAST(available_stock AS double) * {days} / units AS days_of_cover",
        "(available_stock <= reorder_level) IS TRUE AS needs_reorder",
    )


def carrier_reconciliation(shipments: DataFrame, statuses: DataFrame) -> DataFrame:
    """Reconcile warehouse and carrier delivery statuses by tracking number."""
    warehouse_counts = aggregate(
        shipments.filter("tracking_number != ''"),
        ["tracking_number"],
        sent="count(*)",
        delivered="count_if(shipment_status = 'DELIVERED')",
    )
    carrier_statuses = statuses.filter("tracking_number != ''").selectExpr(
        "tracking_number", "upper(status) AS carrier_status", "true AS known"
    )
    return warehouse_counts.join(
        carrier_statuses, "tracking_number", "full"
    ).selectExpr(
        "tracking_number",
        "coalesce(sent, 0) AS shipment_count",
        "coalesce(delivered, 0) AS delivered_count",
        "carrier_status",
        """CASE WHEN known IS NULL THEN 'NOT_AT_CARRIER'
            WHEN sent IS NULL THEN 'NOT_AT_WAREHOUSE'
            WHEN carrier_status = 'DELIVERED' THEN if(delivered < sent, 'WAREHOUSE_BEHIND', 'AGREE')
            ELSE if(delivered > 0, 'CARRIER_BEHIND', 'AGREE') END AS finding""",
    )


def stage_durations(events: DataFrame, statuses: DataFrame) -> DataFrame:
    """Aggregate the time between consecutive tracking events by carrier and status transition."""
    valid_events = events.dropna(
        subset=["tracking_number", "event_timestamp"]
    ).selectExpr(
        "tracking_number", "event_timestamp", "event_id", "upper(status) AS status"
    )
    lagged_events = with_previous_row(
        valid_events,
        ["tracking_number"],
        ["event_timestamp", "event_id"],
        ["status", "event_timestamp"],
    )
    transitions = lagged_events.filter("previous IS NOT NULL").selectExpr(
        "tracking_number",
        "previous.status AS from_status",
        "status AS to_status",
        f"{hours_between('previous.event_timestamp', 'event_timestamp')} AS hours",
    )
    parcel_durations = aggregate(
        transitions,
        ["tracking_number", "from_status", "to_status"],
        steps="count(*)",
        total_hours="sum(hours)",
        longest="max(hours)",
    )
    carriers = statuses.selectExpr("tracking_number", "upper(carrier) AS carrier")
    return aggregate(
        lookup_join(parcel_durations, carriers, "tracking_number"),
        ["carrier", "from_status", "to_status"],
        step_count="sum(steps)",
        parcel_count="count(*)",
        average_hours="sum(total_hours) / sum(steps)",
        max_hours="max(longest)",
    )


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Compute the centroid of each zip prefix, ignoring out-of-range coordinates."""
    valid_points = geolocation.filter(
        "geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180"
    ).withColumnRenamed("geolocation_zip_code_prefix", "zip")
    return aggregate(
        valid_points, ["zip"], lat="avg(geolocation_lat)", lng="avg(geolocation_lng)"
    )


def freight_by_distance(
    sales: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    geolocation: DataFrame,
    band_km: int = 250,
    popular: Mapping[str, list] | None = None,
) -> DataFrame:
    """Aggregate freight and delivery time by seller-to-customer distance band.

    ``popular`` maps join columns to hot keys to salt; by default they are detected from ``sales``.
    """
    popular = popular or find_hot_keys(sales, "seller_id", "customer_id")
    centroids = zip_centroids(geolocation)
    for entity, dimension in (("seller", sellers), ("customer", customers)):
        zip_codes = dimension.selectExpr(
            f"{entity}_id", f"{entity}_zip_code_prefix AS zip"
        )
        coordinates = skew_aware_lookup(
            zip_codes, centroids, "zip", [f"{entity}_id"]
        ).selectExpr(f"{entity}_id", f"lat AS {entity}_lat", f"lng AS {entity}_lng")
        sales = salted_lookup(
            sales, coordinates, f"{entity}_id", popular[f"{entity}_id"], ITEM_KEY
        )
    distance = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    return aggregate(
        with_columns(
            sales, band_km=f"CAST(floor({distance} / {band_km}) * {band_km} AS int)"
        ),
        ["band_km"],
        total_items="count(*)",
        late_items=LATE_ITEM_COUNT,
        average_freight=money_mean("freight_value"),
        average_delivery_days="avg(delivery_days)",
    )


def delivery_percentiles(shipments: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 transit hours per carrier and warehouse with mergeable sketches."""
    delivered = shipments.filter(
        "shipment_status = 'DELIVERED' AND delivered_timestamp >= shipped_timestamp"
    )
    transit_hours = hours_between("shipped_timestamp", "delivered_timestamp")
    route_stats = aggregate(
        delivered,
        ["carrier_name", "warehouse_id"],
        shipment_count="count(*)",
        hours=f"percentile_approx({transit_hours}, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    quantiles = with_columns(
        route_stats, p50_hours="hours[0]", p90_hours="hours[1]", p99_hours="hours[2]"
    )
    return quantiles.drop("hours")
