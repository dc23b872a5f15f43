"""Analytics queries over the star schema."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold, lateness, logistics, sales, silver
from strata.queries.history import History
from strata.queries.replay import AS_OF

TRAINING_CUTOFF = datetime(2018, 5, 1, tzinfo=timezone.utc)


def sales_by_category_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales, freight and late deliveries by product category and customer state."""
    history = History(spark, folder)
    return sales.sales_by_category_state(
        history.sales(),
        history.gold(gold.DIM_PRODUCT),
        history.gold(gold.DIM_CUSTOMER),
        history.popular_ids("product_id", "customer_id"),
    )


def top_products_by_category(
    spark: SparkSession, folder: str, top_n: int = 10
) -> DataFrame:
    """Return the best-selling products per category, with their share of category sales."""
    history = History(spark, folder)
    return sales.top_products(history.sales(), history.gold(gold.DIM_PRODUCT), top_n)


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, missed shipping deadlines, late deliveries and review scores per seller."""
    history = History(spark, folder)
    return sales.seller_scorecard(
        history.gold(gold.FACT_SALES), history.gold(gold.DIM_SELLER)
    )


def customer_value(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per ``customer_unique_id``."""
    history = History(spark, folder)
    return sales.customer_value(
        history.gold(gold.DIM_CUSTOMER), history.gold(gold.FACT_PAYMENTS), as_of
    )


def payments_vs_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose payments don't reconcile with their items."""
    history = History(spark, folder)
    return sales.payments_vs_sales(history.sales(), history.gold(gold.FACT_PAYMENTS))


def approx_monthly_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers and products per month and overall."""
    return sales.monthly_buyers(History(spark, folder).sales())


def linked_order_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group orders linked by tracking number or review ID so that split purchases count once."""
    history = History(spark, folder)
    tables = (silver.ORDERS, silver.SHIPMENTS, silver.REVIEWS)
    return sales.linked_order_groups(*map(history.silver, tables))


def stock_cover(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return days of cover and a reorder flag per warehouse and product."""
    history = History(spark, folder)
    return logistics.stock_cover(
        history.gold(gold.DIM_INVENTORY), history.silver(silver.SHIPMENTS), as_of
    )


def carrier_status_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile warehouse shipment records with carrier API statuses by tracking number."""
    history = History(spark, folder)
    return logistics.carrier_reconciliation(
        history.silver(silver.SHIPMENTS), history.silver(silver.VENDOR_STATUS)
    )


def tracking_stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the time between consecutive tracking events by carrier and status transition."""
    history = History(spark, folder)
    return logistics.stage_durations(
        history.gold(gold.FACT_TRACKING_EVENT), history.silver(silver.VENDOR_STATUS)
    )


def freight_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate freight and delivery time by seller-to-customer distance band."""
    history = History(spark, folder)
    return logistics.freight_by_distance(
        history.sales(),
        history.gold(gold.DIM_SELLER),
        history.gold(gold.DIM_CUSTOMER),
        history.silver(silver.GEOLOCATION),
        popular=history.popular_ids("seller_id", "customer_id"),
    )


def approx_delivery_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per carrier and warehouse."""
    return logistics.delivery_percentiles(
        History(spark, folder).silver(silver.SHIPMENTS)
    )


def late_delivery_model(
    spark: SparkSession, folder: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict late-delivery probability for orders purchased at or after ``training_cutoff``."""
    history = History(spark, folder)
    features = lateness.order_features(
        history.silver(silver.ORDERS),
        history.gold(gold.DIM_CUSTOMER),
        history.silver(silver.SHIPMENTS),
        history.popular_ids("customer_id"),
    )
    return lateness.predict_lateness(features, training_cutoff)
