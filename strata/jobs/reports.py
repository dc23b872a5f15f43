"""Generate reports from a lake's published tables."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from strata.jobs.run import Run
from strata.lake import Lake
from strata.plans import audits, gold_checks, lateness, logistics, marts, sales
from strata.plans.gold import (
    DIM_CUSTOMER,
    DIM_INVENTORY,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_PAYMENTS,
    FACT_SALES,
    FACT_TRACKING_EVENT,
    GoldTable,
)
from strata.plans.silver import (
    FLAT_TABLES,
    GEOLOCATION,
    ORDERS,
    REVIEWS,
    SHIPMENTS,
    VENDOR_STATUS,
    SilverTable,
)
from strata.sources import api_pages
from strata.sources.schemas import API_PAGES, RawTable

# The late delivery model scores orders in this lookback window and trains on older ones.
SCORING_PERIOD = timedelta(days=90)

Reader = Callable[[RawTable | SilverTable | GoldTable], DataFrame]


class Report(NamedTuple):
    """A report's plan function and its input tables.

    If ``inputs`` is empty, the plan receives a table reader instead. If ``timed`` is set, it also
    receives the as-of timestamp.
    """

    plan: Callable[..., DataFrame]
    inputs: tuple[RawTable | SilverTable | GoldTable, ...] = ()
    timed: bool = False


def _late_deliveries(read: Reader, as_of: datetime) -> DataFrame:
    features_df = lateness.order_features(
        read(ORDERS), read(DIM_CUSTOMER), read(SHIPMENTS)
    )
    return lateness.predict_lateness(features_df, as_of - SCORING_PERIOD)


def _duplicate_keys(read: Reader) -> DataFrame:
    return audits.duplicate_keys({table: read(table.source) for table in FLAT_TABLES})


REPORTS = {
    "sales_by_category_state": Report(
        sales.sales_by_category_state, (FACT_SALES, DIM_PRODUCT, DIM_CUSTOMER)
    ),
    "top_products_by_category": Report(sales.top_products, (FACT_SALES, DIM_PRODUCT)),
    "seller_scorecard": Report(sales.seller_scorecard, (FACT_SALES, DIM_SELLER)),
    "customer_value": Report(
        sales.customer_value, (DIM_CUSTOMER, FACT_PAYMENTS), timed=True
    ),
    "payments_vs_sales": Report(sales.payments_vs_sales, (FACT_SALES, FACT_PAYMENTS)),
    "approx_monthly_buyers": Report(sales.monthly_buyers, (FACT_SALES,)),
    "linked_order_groups": Report(
        sales.linked_order_groups, (ORDERS, SHIPMENTS, REVIEWS)
    ),
    "sales_profile_counts": Report(audits.sales_profile, (FACT_SALES,)),
    "stock_cover": Report(
        logistics.stock_cover, (DIM_INVENTORY, SHIPMENTS), timed=True
    ),
    "inventory_status_conflicts": Report(
        marts.inventory_status_conflicts, (DIM_INVENTORY,)
    ),
    "carrier_status_reconciliation": Report(
        logistics.carrier_reconciliation, (SHIPMENTS, VENDOR_STATUS)
    ),
    "tracking_stage_durations": Report(
        logistics.stage_durations, (FACT_TRACKING_EVENT, VENDOR_STATUS)
    ),
    "freight_by_distance": Report(
        logistics.freight_by_distance,
        (FACT_SALES, DIM_SELLER, DIM_CUSTOMER, GEOLOCATION),
    ),
    "approx_delivery_percentiles": Report(logistics.delivery_percentiles, (SHIPMENTS,)),
    "late_delivery_model": Report(_late_deliveries, timed=True),
    "api_page_stats": Report(api_pages.compute_page_stats, (API_PAGES,)),
    "bronze_duplicate_keys": Report(_duplicate_keys),
    "layer_row_counts": Report(audits.reconcile_row_counts),
    "gold_unknown_ids": Report(gold_checks.unknown_ids),
}


def write_report(
    lake: Lake, name: str, run: Run, as_of: datetime | None = None
) -> DataFrame:
    """Append the named report to ``reports/<name>`` as a new batch and return the written rows."""
    report = REPORTS[name]
    inputs = [lake.read(table) for table in report.inputs] or [cache(lake.read)]
    report_df = (
        report.plan(*inputs, as_of or run.at) if report.timed else report.plan(*inputs)
    )
    return lake.log(f"reports/{name}").keep(report_df, run_id=run.id)
