"""DuckDB SQL equivalents of the data quality checks and audits, with one count per check."""

from dataclasses import dataclass

from strata.queries import gold_sql as gold
from strata.queries import silver_sql as silver
from strata.queries.common_sql import null_safe_equals, union, with_ctes

# The codes of Brazil's 26 states and its federal district.
STATES = (
    "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO"
)


@dataclass(frozen=True)
class RowRule:
    """A row-level quality rule. ``offends`` is the SQL predicate that matches violating rows."""

    rule: str
    subject: str
    severity: str
    offends: str

    @property
    def names(self) -> str:
        return f"'{self.rule}' AS rule, '{self.subject}' AS subject, '{self.severity}' AS severity"

    def count(self, relation: str = "checked") -> str:
        return f"SELECT {self.names}, count(*) AS actual FROM {relation} WHERE {self.offends}"


def _count_check(rule: str, subject: str, severity: str, relation: str) -> str:
    return RowRule(rule, subject, severity, "true").count(relation)


def _column_rules(
    rule: str, severity: str, columns: str, violation_expr: str
) -> list[RowRule]:
    """Build one rule per column, replacing ``@`` in ``violation_expr`` with the column name."""
    return [
        RowRule(rule, name, severity, violation_expr.replace("@", name))
        for name in columns.split()
    ]


def _in_clause(values: str) -> str:
    return "IN (" + ", ".join(f"'{value}'" for value in values.split()) + ")"


def _unique(key: str) -> str:
    duplicates_sql = f"(SELECT 1 FROM checked GROUP BY {key} HAVING count(*) > 1)"
    return _count_check("unique", "key", "CRITICAL", duplicates_sql)


def _not_null(columns: str, severity: str = "CRITICAL") -> list[RowRule]:
    return _column_rules("not_null", severity, columns, "@ IS NULL")


def _length(columns: str, expected_length: int = 32) -> list[RowRule]:
    return _column_rules("length", "ERROR", columns, f"length(@) != {expected_length}")


def _allowed(column: str, values: str) -> list[RowRule]:
    return _column_rules("allowed", "ERROR", column, f"@ NOT {_in_clause(values)}")


def _range(columns: str, violation_expr: str = "@ < 0") -> list[RowRule]:
    return _column_rules("range", "ERROR", columns, violation_expr)


def _required_when(columns: str, status_column: str, values: str) -> list[RowRule]:
    return _column_rules(
        "required",
        "WARNING",
        columns,
        f"@ IS NULL AND {status_column} {_in_clause(values)}",
    )


def _time_order(
    columns: str, violation_expr: str, severity: str = "WARNING"
) -> list[RowRule]:
    return _column_rules("time_order", severity, columns, violation_expr)


def _silver_checks(table_name: str, *rule_groups: list[RowRule]) -> str:
    table = silver.TABLES[table_name]
    return with_ctes(
        """SELECT rule, subject, severity, actual AS violations,
            if(actual = 0, 'PASS', 'FAIL') AS status FROM counts""",
        checked=table.current,
        counts=union(
            [
                _unique(table.key),
                *(rule.count() for rules in rule_groups for rule in rules),
            ]
        ),
    )


VALIDATE_CUSTOMERS = _silver_checks(
    "silver_customers",
    _not_null("customer_id customer_unique_id customer_city customer_state"),
    _length("customer_id"),
    _allowed("customer_state", STATES),
    _range("loyalty_points"),
)

VALIDATE_SELLERS = _silver_checks(
    "silver_sellers",
    _not_null("seller_id seller_zip_code_prefix seller_city seller_state"),
    _length("seller_id"),
    _allowed("seller_state", STATES),
    _range("seller_zip_code_prefix"),
)

VALIDATE_PRODUCTS = _silver_checks(
    "silver_products",
    _not_null("product_id"),
    _not_null("product_category_name", "WARNING"),
    _length("product_id"),
    _column_rules("greater_than", "ERROR", "product_name_lenght", "@ <= 0"),
    _range("product_photos_qty", "@ < 1"),
    _range(
        """product_description_lenght product_weight_g product_length_cm product_height_cm
        product_width_cm"""
    ),
)

ORDER_RULES = [
    *_not_null(
        "order_id customer_id order_status order_purchase_timestamp order_estimated_delivery_date"
    ),
    *_length("order_id"),
    *_allowed(
        "order_status",
        "CREATED APPROVED INVOICED PROCESSING SHIPPED DELIVERED CANCELED UNAVAILABLE",
    ),
    *_required_when(
        "order_delivered_customer_date order_delivered_carrier_date",
        "order_status",
        "DELIVERED",
    ),
    *_required_when(
        "order_approved_at",
        "order_status",
        "APPROVED INVOICED PROCESSING SHIPPED DELIVERED",
    ),
    *_time_order(
        "order_approved_at order_estimated_delivery_date",
        "@ < order_purchase_timestamp",
    ),
    *_time_order(
        "order_delivered_carrier_date",
        "@ < order_approved_at AND order_status IN ('SHIPPED', 'DELIVERED')",
    ),
    *_time_order(
        "order_delivered_customer_date",
        "@ < order_delivered_carrier_date AND order_status = 'DELIVERED'",
    ),
]
VALIDATE_ORDERS = _silver_checks("silver_orders", ORDER_RULES)

VALIDATE_ORDER_ITEMS = _silver_checks(
    "silver_order_items",
    _not_null(
        "order_id order_item_id product_id seller_id shipping_limit_date price freight_value"
    ),
    _length("order_id product_id seller_id"),
    _range("price freight_value"),
    _range("order_item_id", "@ < 1"),
)

PAYMENT_RULES = [
    *_not_null(
        "order_id payment_sequential payment_type payment_installments payment_value"
    ),
    *_length("order_id"),
    *_allowed("payment_type", "CREDIT_CARD BOLETO VOUCHER DEBIT_CARD NOT_DEFINED"),
    *_range("payment_sequential", "@ < 1"),
    *_range("payment_installments payment_value"),
]
VALIDATE_PAYMENTS = _silver_checks("silver_payments", PAYMENT_RULES)

VALIDATE_REVIEWS = _silver_checks(
    "silver_reviews",
    _not_null(
        "review_id order_id review_score review_creation_date review_answer_timestamp"
    ),
    _length("review_id order_id"),
    _range("review_score", "@ NOT BETWEEN 1 AND 5"),
    _time_order("review_answer_timestamp", "@ < review_creation_date", "ERROR"),
)

VALIDATE_INVENTORY = _silver_checks(
    "silver_inventory",
    _not_null(
        """inventory_id warehouse_id warehouse_city warehouse_state product_id available_stock
        reserved_stock safety_stock reorder_level inventory_status"""
    ),
    _not_null("last_updated", "WARNING"),
    _length("inventory_id", 9),
    _length("product_id"),
    _allowed("warehouse_state", STATES),
    _allowed("inventory_status", "IN_STOCK LOW_STOCK OUT_OF_STOCK DISCONTINUED"),
    _range("available_stock reserved_stock safety_stock reorder_level"),
)

VALIDATE_SHIPMENTS = _silver_checks(
    "silver_shipments",
    _not_null(
        """shipment_id tracking_number order_id order_item_id product_id seller_id warehouse_id
        warehouse_city warehouse_state carrier_name shipping_cost shipment_status"""
    ),
    _length("shipment_id", 12),
    _length("tracking_number", 17),
    _length("product_id seller_id"),
    _allowed("warehouse_state", STATES),
    _allowed("shipment_status", "PACKED SHIPPED DELIVERED CANCELLED"),
    _range("shipping_cost"),
    _required_when("shipped_timestamp", "shipment_status", "SHIPPED DELIVERED"),
    _required_when("delivered_timestamp", "shipment_status", "DELIVERED"),
    _time_order("delivered_timestamp", "@ < shipped_timestamp"),
)

VALIDATE_GEOLOCATION = _silver_checks(
    "silver_geolocation",
    _not_null(" ".join(silver.TABLES["silver_geolocation"].names)),
    _allowed("geolocation_state", STATES),
    _range("geolocation_zip_code_prefix"),
    _range("geolocation_lat", "@ NOT BETWEEN -90 AND 90"),
    _range("geolocation_lng", "@ NOT BETWEEN -180 AND 180"),
)


def _with_quality_gate(check_queries: list[str], blocking_severities: str) -> str:
    return f"""SELECT *, status = 'FAIL' AND severity {_in_clause(blocking_severities)} AS blocking,
        if(bool_or(blocking) OVER (), 'STOP', 'GO') AS gate FROM ({union(check_queries)})"""


SILVER_CHECKS = {
    "silver_customers": VALIDATE_CUSTOMERS,
    "silver_sellers": VALIDATE_SELLERS,
    "silver_products": VALIDATE_PRODUCTS,
    "silver_orders": VALIDATE_ORDERS,
    "silver_order_items": VALIDATE_ORDER_ITEMS,
    "silver_payments": VALIDATE_PAYMENTS,
    "silver_reviews": VALIDATE_REVIEWS,
    "silver_inventory": VALIDATE_INVENTORY,
    "silver_shipments": VALIDATE_SHIPMENTS,
    "silver_geolocation": VALIDATE_GEOLOCATION,
}

VALIDATE_SILVER = _with_quality_gate(
    [
        f"SELECT '{name}' AS table_name, * FROM ({sql})"
        for name, sql in SILVER_CHECKS.items()
    ],
    "CRITICAL",
)

ORDER_QUARANTINE = with_ctes(
    """SELECT order_id, order_status, updated_at,
        string_agg(rule || ':' || subject, ',' ORDER BY rule || ':' || subject) AS failed_rules,
        count(*)::INT AS failed_count, min(severity) AS worst_severity
    FROM offences GROUP BY ALL""",
    checked=silver.SILVER_ORDERS,
    offences=union(
        [f"SELECT *, {r.names} FROM checked WHERE {r.offends}" for r in ORDER_RULES]
    ),
)


def _gold_checks(table_name: str, count_queries: list[str], **extra_ctes: str) -> str:
    return with_ctes(
        f"""SELECT '{table_name}' AS table_name, *,
            if((actual > 0) = (rule = 'non_empty'), 'PASS', 'FAIL') AS status FROM counts""",
        checked=gold.TABLES[table_name].rows,
        **extra_ctes,
        counts=union(count_queries),
    )


def _structure_checks(
    table_name: str, required_columns: str = "", key: str = ""
) -> str:
    non_empty_check = _count_check("non_empty", "rows", "CRITICAL", "checked")
    null_checks = [rule.count() for rule in _not_null(required_columns)]
    return _gold_checks(
        table_name,
        [non_empty_check, _unique(key or gold.TABLES[table_name].key), *null_checks],
    )


VALIDATE_GOLD_STRUCTURE = union(
    [
        _structure_checks("dim_customer", "customer_id"),
        _structure_checks("dim_product", "product_id"),
        _structure_checks("dim_seller", "seller_id"),
        _structure_checks("dim_inventory", "inventory_id warehouse_id product_id"),
        _structure_checks(
            "fact_sales",
            "order_id customer_id product_id seller_id purchase_year purchase_month",
        ),
        _structure_checks(
            "fact_payments",
            "order_id customer_id payment_type purchase_year purchase_month",
        ),
        _structure_checks("fact_sales_daily"),
        _structure_checks("inventory_summary", key="warehouse_id, product_id"),
    ]
)

SALES_RULES = [
    *_range("total_order_value delivery_days"),
    *_range("purchase_year", "@ NOT BETWEEN 2016 AND 2018"),
    *_column_rules("allowed", "ERROR", "review_score", "@ NOT IN (1, 2, 3, 4, 5)"),
    *_column_rules(
        "allowed", "WARNING", "late_delivery_flag", "@ NOT IN ('Yes', 'No', 'Pending')"
    ),
    *_column_rules(
        "allowed",
        "WARNING",
        "review_category",
        "@ NOT IN ('Good', 'Average', 'Poor', 'No Review')",
    ),
]

VALIDATE_GOLD_RULES = union(
    [
        _gold_checks("fact_sales", [rule.count() for rule in SALES_RULES]),
        _gold_checks(
            "fact_payments", [rule.count() for rule in _range("payment_value")]
        ),
    ]
)


def _reconcile_totals(mart: str, detail_sql: str, **expected_totals: str) -> str:
    comparisons = [
        f"""SELECT '{column}' AS subject,
            (SELECT coalesce({total_expr}, 0) FROM detail)::DECIMAL(38, 2) AS expected,
            (SELECT coalesce(sum({column}), 0) FROM mart)::DECIMAL(38, 2) AS actual"""
        for column, total_expr in expected_totals.items()
    ]
    return with_ctes(
        f"""SELECT '{mart}' AS table_name, 'reconcile' AS rule, subject, 'CRITICAL' AS severity,
            expected, actual, if(expected = actual, 'PASS', 'FAIL') AS status FROM compared""",
        mart=gold.TABLES[mart].rows,
        detail=detail_sql,
        compared=union(comparisons),
    )


VALIDATE_GOLD_TOTALS = union(
    [
        _reconcile_totals(
            "fact_sales_daily",
            gold.FACT_SALES,
            total_sales="sum(total_order_value)",
            total_orders="count(DISTINCT order_id)",
            total_items_sold="count(*)",
            total_freight="sum(freight_value)",
            late_deliveries="count(*) FILTER (late_delivery_flag = 'Yes')",
        ),
        _reconcile_totals(
            "inventory_summary",
            gold.DIM_INVENTORY,
            total_available_stock="sum(available_stock)",
            total_reserved_stock="sum(reserved_stock)",
            total_safety_stock="sum(safety_stock)",
        ),
    ]
)


def _foreign_key_check(
    fact: str, foreign_key: str, parent_sql: str, severity: str = "CRITICAL"
) -> str:
    count_query = _count_check(
        "reference",
        foreign_key,
        severity,
        f"checked ANTI JOIN parent USING ({foreign_key})",
    )
    return _gold_checks(fact, [count_query], parent=parent_sql)


VALIDATE_GOLD_REFERENCES = union(
    [
        _foreign_key_check("fact_sales", "customer_id", gold.DIM_CUSTOMER),
        _foreign_key_check("fact_sales", "product_id", gold.DIM_PRODUCT),
        _foreign_key_check("fact_sales", "seller_id", gold.DIM_SELLER),
        _foreign_key_check("fact_payments", "customer_id", gold.DIM_CUSTOMER),
        _foreign_key_check("fact_payments", "order_id", gold.FACT_SALES, "WARNING"),
    ]
)


def _unknown_ids(fact: str, foreign_key: str, parent: str) -> str:
    return with_ctes(
        f"""SELECT '{fact}' AS table_name, '{foreign_key}' AS column_name, '{parent}' AS missing_from,
            {foreign_key} AS unknown_id, count(*) AS fact_rows
        FROM fact ANTI JOIN parent USING ({foreign_key}) GROUP BY {foreign_key}""",
        fact=gold.TABLES[fact].rows,
        parent=gold.TABLES[parent].rows,
    )


GOLD_UNKNOWN_IDS = union(
    [
        _unknown_ids("fact_sales", "customer_id", "dim_customer"),
        _unknown_ids("fact_sales", "product_id", "dim_product"),
        _unknown_ids("fact_sales", "seller_id", "dim_seller"),
        _unknown_ids("fact_payments", "customer_id", "dim_customer"),
        _unknown_ids("fact_payments", "order_id", "fact_sales"),
    ]
)

VALIDATE_GOLD = _with_quality_gate(
    [
        f"""SELECT table_name, rule, subject, severity, actual::DECIMAL(38, 2) AS actual, status
        FROM ({checks})"""
        for checks in (
            VALIDATE_GOLD_STRUCTURE,
            VALIDATE_GOLD_RULES,
            VALIDATE_GOLD_TOTALS,
            VALIDATE_GOLD_REFERENCES,
        )
    ],
    "CRITICAL ERROR",
)


def _duplicates(table: silver.Table) -> str:
    return with_ctes(
        f"""SELECT '{table.raw}' AS table_name,
            (SELECT count(*) FROM per_key WHERE copies > 1) AS duplicate_keys,
            (SELECT coalesce(max(copies), 0) FROM per_key) AS max_rows_per_key,
            (SELECT count(*) FROM a) - (SELECT count(*) FROM b) AS exact_repeats,
            (SELECT count(*) FROM conflicts) AS conflicting_keys,
            (SELECT count(*) FROM a SEMI JOIN b ON {null_safe_equals(table.key)}
                AND b.loaded_at < a.loaded_at AND b.ranked > a.ranked) AS late_rows""",
        a=f"SELECT *, coalesce({table.version}, '-infinity') AS ranked FROM ({table.cleaned})",
        b="SELECT DISTINCT * FROM a",
        per_key=f"SELECT count(*) AS copies FROM a GROUP BY {table.key}",
        conflicts=f"""SELECT DISTINCT {table.key} FROM b
            GROUP BY {table.key}, ranked, loaded_at HAVING count(*) > 1""",
    )


BRONZE_DUPLICATE_KEYS = union(
    [_duplicates(silver.TABLES[name]) for name in SILVER_CHECKS]
)


def _reconcile_table_rows(
    gold_name: str, silver_name: str, orphan_count_sql: str = "SELECT 0::BIGINT"
) -> str:
    table = silver.TABLES[silver_name]
    counts_sql = f"""SELECT '{gold_name}' AS gold_table,
            (SELECT count(*) FROM {table.raw}) AS bronze_rows, count(*) AS silver_rows,
            count(*) FILTER ({table.deleted}) AS deleted_rows, ({orphan_count_sql}) AS orphan_rows,
            (SELECT count(*) FROM ({gold.TABLES[gold_name].rows})) AS gold_rows
        FROM ({table.current})"""
    return f"""SELECT *, if(gold_rows = silver_rows - deleted_rows - orphan_rows, 'PASS', 'FAIL')
        AS status FROM ({counts_sql})"""


ORPHAN_ITEMS = f"""SELECT count(*) FROM ({gold.exclude_deleted(silver.SILVER_ORDER_ITEMS)})
    ANTI JOIN ({gold.exclude_deleted(silver.SILVER_ORDERS)}) USING (order_id)"""

LAYER_ROW_COUNTS = union(
    [
        _reconcile_table_rows("dim_customer", "silver_customers"),
        _reconcile_table_rows("dim_product", "silver_products"),
        _reconcile_table_rows("dim_seller", "silver_sellers"),
        _reconcile_table_rows("dim_inventory", "silver_inventory"),
        _reconcile_table_rows("fact_sales", "silver_order_items", ORPHAN_ITEMS),
    ]
)

SALES_PROFILE_COUNTS = f"""SELECT count(*) AS sales_rows,
    count(*) FILTER (late_delivery_flag = 'Pending') AS pending_rows,
    count(*) FILTER (review_category = 'No Review') AS no_review_rows,
    count(DISTINCT order_id) AS sales_orders,
    count(DISTINCT order_id) FILTER (late_delivery_flag = 'Pending') AS pending_orders,
    count(DISTINCT order_id) FILTER (review_category = 'No Review') AS no_review_orders
    FROM ({gold.FACT_SALES})"""
