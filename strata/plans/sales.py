"""Sales reports built on the star schema."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from strata.functions.measures import money_sum
from strata.functions.sql import to_utc, literal, is_in
from strata.operators.cleaning import drop_soft_deleted
from strata.operators.components import connected_components, shared_value_edges
from strata.operators.frames import aggregate, with_columns
from strata.operators.joins import null_safe_join, lookup_join, semi_join
from strata.operators.skew import skew_aware_lookup, find_hot_keys, salted_lookup
from strata.plans.facts import ITEM_KEY
from strata.plans.marts import LATE_ITEM_COUNT
from strata.scratch import materialize

UNFULFILLED_STATUSES = ("CANCELED", "UNAVAILABLE")

# 2^14 registers give a standard error below 1% in a HyperLogLog sketch of about 8 KB.
SKETCH_BITS = 14


def sales_by_category_state(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    popular: Mapping[str, list] | None = None,
) -> DataFrame:
    """Aggregate monthly sales by product category and customer state, grouping unknowns as null.

    ``popular`` maps join columns to hot keys to salt; by default they are detected from ``sales``.
    """
    dimensions = {
        "product_id": products.select("product_id", "product_category_name"),
        "customer_id": customers.select("customer_id", "customer_state"),
    }
    popular = popular or find_hot_keys(sales, *dimensions)
    for join_key, dimension in dimensions.items():
        sales = salted_lookup(sales, dimension, join_key, popular[join_key], ITEM_KEY)
    return aggregate(
        sales,
        ["purchase_year", "purchase_month", "product_category_name", "customer_state"],
        total_orders="count(DISTINCT order_id)",
        total_items="count(*)",
        total_sales=money_sum("total_order_value"),
        total_freight=money_sum("freight_value"),
        late_items=LATE_ITEM_COUNT,
    )


def top_products(sales: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by sales per category, with their share of category sales.

    Spark applies the rank limit in each task before the shuffle, so large categories are safe.
    """
    product_sales = aggregate(
        sales.filter("total_order_value IS NOT NULL"),
        ["product_id"],
        total_items="count(*)",
        total_sales=money_sum("total_order_value"),
    ).join(products.select("product_id", "product_category_name"), "product_id")
    product_sales = materialize(product_sales)
    rank_expr = """row_number() OVER (
        PARTITION BY product_category_name ORDER BY total_sales DESC, product_id)"""
    top_ranked = with_columns(product_sales, sales_rank=rank_expr).filter(
        f"sales_rank <= {count}"
    )
    category_totals = aggregate(
        product_sales, ["product_category_name"], category_sales="sum(total_sales)"
    )
    return null_safe_join(
        top_ranked, category_totals, ["product_category_name"], "inner"
    ).selectExpr(
        "l.product_category_name",
        "sales_rank",
        "product_id",
        "total_items",
        "total_sales",
        "try_divide(CAST(total_sales AS double), CAST(category_sales AS double)) AS category_share",
    )


def seller_scorecard(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Aggregate sales, missed shipping deadlines, late orders and review scores per seller.

    Lateness and review score are order-level metrics, so they count once per order, not per item.
    """
    seller_orders = aggregate(
        sales.filter("seller_id IS NOT NULL"),
        ["seller_id", "order_id"],
        items="count(*)",
        sales="sum(total_order_value)",
        missed="count_if(shipped_timestamp > shipping_limit_date)",
        late="bool_or(late_delivery_flag = 'Yes')",
        score="max(if(review_score BETWEEN 1 AND 5, review_score, NULL))",
    )
    measures = {
        "total_items": "sum(items)",
        "total_sales": money_sum("sales"),
        "missed_deadline_items": "sum(missed)",
        "total_orders": "count(*)",
        "late_orders": "count_if(late)",
        "average_review_score": "avg(score)",
    }
    metrics = aggregate(seller_orders, ["seller_id"], **measures)
    return metrics.join(sellers, "seller_id", "left").select(
        "seller_id", "seller_state", *measures
    )


def customer_value(
    customers: DataFrame, payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per ``customer_unique_id``."""
    payment_totals = aggregate(
        payments.filter(f"({is_in('order_status', UNFULFILLED_STATUSES)}) IS NOT TRUE"),
        ["customer_id"],
        orders="count(*)",
        paid="sum(payment_value)",
        first_date="min(purchase_date)",
        last_date="max(purchase_date)",
    )
    customer_totals = aggregate(
        customers.filter("customer_unique_id IS NOT NULL").join(
            payment_totals, "customer_id", "left"
        ),
        ["customer_unique_id"],
        customer_ids="count(*)",
        loyalty_points="sum(loyalty_points)",
        total_orders="coalesce(sum(orders), 0)",
        total_paid=money_sum("coalesce(paid, 0)"),
        first_purchase_date="min(first_date)",
        last_purchase_date="max(last_date)",
    )
    as_of_date = literal(to_utc(as_of).date())
    return with_columns(
        customer_totals, recency_days=f"datediff({as_of_date}, last_purchase_date)"
    )


def payments_vs_sales(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders with no payments, no items, or a mismatch between paid and billed amounts."""
    billed = sales.selectExpr(
        "order_id", "true AS is_item", "total_order_value AS amount"
    )
    paid = payments.selectExpr(
        "order_id", "false AS is_item", "payment_value AS amount"
    )
    order_totals = aggregate(
        billed.union(paid),
        ["order_id"],
        amount_billed=money_sum("if(is_item, coalesce(amount, 0), 0)"),
        amount_paid=money_sum("if(is_item, 0, coalesce(amount, 0))"),
        has_items="bool_or(is_item)",
        has_payments="bool_or(NOT is_item)",
    )
    findings = order_totals.selectExpr(
        "order_id",
        "amount_billed",
        "amount_paid",
        "CAST(amount_paid - amount_billed AS decimal(38,2)) AS difference",
        """CASE WHEN NOT has_payments THEN 'NO_PAYMENT'
            WHEN NOT has_items THEN 'NO_ITEMS'
            WHEN amount_paid > amount_billed THEN 'OVERPAID'
            WHEN amount_paid < amount_billed THEN 'UNDERPAID' END AS finding""",
    )
    return findings.filter("finding IS NOT NULL")


def monthly_buyers(sales: DataFrame) -> DataFrame:
    """Estimate distinct customers and products per month and overall (period ``ALL``).

    The overall row merges the monthly HyperLogLog sketches, as distinct counts aren't additive.
    """

    def build_sketch_expr(column: str) -> str:
        # Hash the IDs first: sketches ignore empty strings, which are valid IDs here.
        return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"

    valid_sales = sales.filter("purchase_date IS NOT NULL")
    monthly_sketches = aggregate(
        valid_sales,
        ["purchase_year", "purchase_month"],
        items="count(*)",
        customers=build_sketch_expr("customer_id"),
        products=build_sketch_expr("product_id"),
    )
    month_expr = "format_string('%04d-%02d', purchase_year, purchase_month)"
    periods = monthly_sketches.selectExpr(
        f"explode(array({month_expr}, 'ALL')) AS period", "*"
    )
    overall = sales.sparkSession.sql("SELECT 'ALL' AS period")
    return aggregate(
        periods.unionByName(overall, allowMissingColumns=True),
        ["period"],
        total_items="coalesce(sum(items), 0)",
        distinct_customers="hll_sketch_estimate(hll_union_agg(customers, true))",
        distinct_products="hll_sketch_estimate(hll_union_agg(products, true))",
    )


def linked_order_groups(
    orders: DataFrame, shipments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Group non-deleted orders into connected components by shared tracking number or review ID."""
    order_ids = materialize(drop_soft_deleted(orders).select("order_id"))

    def extract_links(df: DataFrame, column: str) -> DataFrame:
        non_empty = df.filter(f"{column} != ''")
        return non_empty.selectExpr(
            "order_id", f"concat('{column}:', {column}) AS link"
        )

    links = extract_links(shipments, "tracking_number").union(
        extract_links(drop_soft_deleted(reviews), "review_id")
    )
    links = materialize(semi_join(links, order_ids))
    components = connected_components(shared_value_edges(links, "order_id", "link"))
    sizes = aggregate(components, ["root"], members="count(*) + 1")
    non_root_nodes = skew_aware_lookup(components, sizes, "root", ["node"]).select(
        "node", "root", "members"
    )
    nodes = non_root_nodes.union(sizes.select("root", "root", "members"))
    return lookup_join(
        order_ids, nodes.withColumnRenamed("node", "order_id"), "order_id"
    ).selectExpr(
        "order_id",
        "coalesce(root, order_id) AS group_id",
        "coalesce(members, 1) AS group_size",
    )
