"""Data quality queries: Silver and Gold validation, quality gates and cross-layer audits."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from strata.functions.sql import literal
from strata.jobs import validate as job
from strata.jobs.run import Run
from strata.operators.frames import union_all
from strata.operators.quality import validate
from strata.plans import audits, gold, gold_checks, silver, silver_rules
from strata.plans.gold import GoldTable
from strata.plans.silver import SilverTable
from strata.queries.history import History
from strata.queries.replay import scratch_lake
from strata.scratch import materialize
from strata.session import map_concurrently
from strata.sources.schemas import RawTable

CHECK_COLUMNS = ("rule", "subject", "severity")


def _silver_results(spark: SparkSession, folder: str, table: SilverTable) -> DataFrame:
    results_df = validate(
        History(spark, folder).silver(table), silver_rules.RULES[table]
    )
    return results_df.selectExpr(*CHECK_COLUMNS, "actual AS violations", "status")


def validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Validate Silver customers: keys, required values, ID length, states and loyalty points."""
    return _silver_results(spark, folder, silver.CUSTOMERS)


def validate_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Validate Silver sellers: keys, required values, ID length, state codes and zip prefixes."""
    return _silver_results(spark, folder, silver.SELLERS)


def validate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Validate Silver products: keys, categories, ID length and measurements."""
    return _silver_results(spark, folder, silver.PRODUCTS)


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Validate Silver orders: keys, required values, statuses and timestamp presence and order."""
    return _silver_results(spark, folder, silver.ORDERS)


def validate_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Validate Silver order items: keys, required values, ID lengths, amounts and item numbers."""
    return _silver_results(spark, folder, silver.ORDER_ITEMS)


def validate_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Validate Silver payments: keys, required values, ID length, payment types and amounts."""
    return _silver_results(spark, folder, silver.PAYMENTS)


def validate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Validate Silver reviews: keys, required values, ID lengths, scores and answer timestamps."""
    return _silver_results(spark, folder, silver.REVIEWS)


def validate_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Validate Silver inventory: keys, required values, ID lengths, codes and stock levels."""
    return _silver_results(spark, folder, silver.INVENTORY)


def validate_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Validate Silver shipments: keys, required values, ID lengths, codes, costs and timestamps."""
    return _silver_results(spark, folder, silver.SHIPMENTS)


def validate_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate Silver geolocation: uniqueness, required values, state codes and coordinates."""
    return _silver_results(spark, folder, silver.GEOLOCATION)


def validate_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Run all Silver checks, write the report and return each result with the gate decision."""
    history = History(spark, folder)
    lake = scratch_lake(spark)
    results_df = job.validate_silver(lake, Run.start(), history.silver).results
    violations_expr = "CAST(actual AS bigint) AS violations"
    return results_df.selectExpr(
        "table_name", *CHECK_COLUMNS, violations_expr, "status", "blocking", "gate"
    )


def order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid Silver orders and return them with their failed rules."""
    history = History(spark, folder)
    orders = silver.ORDERS
    lake = scratch_lake(spark)
    return job.quarantine(lake, orders, history.silver(orders), Run.start()).select(
        "order_id",
        "order_status",
        "updated_at",
        "failed_rules",
        "failed_count",
        "worst_severity",
    )


def _star_schema(history: History, reviews: bool = False) -> gold_checks.Reader:
    """Return a Gold table reader. The sales fact omits shipments because no check uses them."""

    @cache
    def read_table(table: GoldTable) -> DataFrame:
        if table.is_mart:
            return table.build([read_table(table.sources[0])], None)
        return (
            history.sales(reviews=reviews)
            if table is gold.FACT_SALES
            else history.gold(table)
        )

    return read_table


def _gold_results(
    results: Mapping[GoldTable, DataFrame], metric_columns: Sequence[str]
) -> DataFrame:
    return union_all(
        df.selectExpr(
            f"{literal(table.name)} AS table_name",
            *CHECK_COLUMNS,
            *metric_columns,
            "status",
        )
        for table, df in results.items()
    )


def validate_gold_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Check that Gold tables are non-empty, with unique keys and no nulls in required columns."""
    read_table = _star_schema(History(spark, folder))
    rules = gold_checks.load_gold_rules().structure
    return _gold_results(
        {t: validate(read_table(t), rules[t]) for t in rules}, ["actual"]
    )


def validate_gold_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check the sales and payments facts against the configured ranges and allowed values."""
    read_table = _star_schema(History(spark, folder), reviews=True)
    rules = gold_checks.load_gold_rules().business
    return _gold_results(
        {t: validate(read_table(t), rules[t]) for t in rules}, ["actual"]
    )


def validate_gold_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile mart totals against their source tables."""
    read_table = _star_schema(History(spark, folder))
    results = {
        mart: gold_checks.check_totals(mart, read_table) for mart in gold_checks.TOTALS
    }
    return _gold_results(results, ["expected", "actual"])


def validate_gold_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count fact rows that reference a missing customer, product, seller or order."""
    read_table = _star_schema(History(spark, folder))
    results = {
        fact: gold_checks.check_foreign_keys(fact, read_table)
        for fact in gold_checks.FOREIGN_KEYS
    }
    return _gold_results(results, ["actual"])


def gold_unknown_ids(spark: SparkSession, folder: str) -> DataFrame:
    """List each unmatched customer, product, seller or order ID with its fact row count."""
    return gold_checks.unknown_ids(_star_schema(History(spark, folder)))


def validate_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Run all Gold checks, write the report and return each result with the gate decision."""
    history = History(spark, folder)
    read_table = _star_schema(history, reviews=True)

    def materialize_table(table: GoldTable) -> DataFrame:
        """Materialize a table for reuse across checks, dropping unused timestamps from facts."""
        df = read_table(table)
        timestamp_columns = [
            name for name, data_type in df.dtypes if data_type == "timestamp"
        ]
        return materialize(df.drop(*timestamp_columns) if table in gold.FACTS else df)

    shared_tables = [*gold.DIMENSIONS, *gold_checks.FOREIGN_KEYS]
    table_dfs = dict(
        zip(shared_tables, map_concurrently(spark, materialize_table, shared_tables))
    )
    table_dfs |= {
        mart: mart.build([table_dfs[mart.sources[0]]], None)
        for mart in gold_checks.TOTALS
    }
    lake = scratch_lake(spark)
    return job.validate_gold(lake, Run.start(), read=table_dfs.get).results.drop(
        "expectation"
    )


def bronze_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every flat Bronze table for duplicate, conflicting and late-arriving rows."""
    history = History(spark, folder)
    return audits.duplicate_keys(
        {table: history.raw(table.source) for table in silver.FLAT_TABLES}
    )


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts from Bronze through Silver to the dimensions and the sales fact."""
    history = History(spark, folder)
    readers = {
        RawTable: history.raw,
        SilverTable: history.silver,
        GoldTable: _star_schema(history),
    }
    return audits.reconcile_row_counts(lambda table: readers[type(table)](table))


def sales_profile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and orders in the sales fact that are undelivered or have no review."""
    return audits.sales_profile(History(spark, folder).sales(reviews=True))
