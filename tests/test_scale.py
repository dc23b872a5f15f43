"""Tests for query plans under data skew (one key holds a third of the rows) and for predicate pushdown."""

import re

import pytest

from strata.operators.cleaning import keep_latest
from strata.operators.frames import with_columns
from strata.operators.joins import lookup_join, semi_join
from strata.operators.schemas import conform_to_schema
from strata.operators.sequences import with_previous_row
from strata.operators.skew import find_hot_keys, salted_lookup
from strata.plans import facts, sales, silver
from strata.queries.analytics import tracking_stage_durations
from strata.queries.analytics_sql import TRACKING_STAGE_DURATIONS
from strata.queries.gold import silver_to_gold_full
from strata.queries.gold_sql import SILVER_TO_GOLD_FULL
from strata.queries.history import History
from strata.scratch import materialize
from strata.sources import csv_files, csv_lines, schemas
from strata.storage import tables
from tests.support import (
    assert_matches_sql,
    at,
    connect_duckdb,
    simulate_shuffle_loss,
    get_physical_plan,
    collect_rows,
    override_spark_conf,
)

NUM_ROWS = 90_000
UNIQUE_KEY_EXPR = "md5(CAST(id AS string))"
SKEWED_KEY_EXPR = "md5(if(id % 3 = 0, 'hot', CAST(id AS string)))"

# Lower Spark's size thresholds so that this small dataset behaves like a large table.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def generate(spark):
    """Yield a factory that builds the current rows of a Silver table from SQL expressions over ``id``."""

    def build_current_rows(table, **columns):
        df = with_columns(spark.range(NUM_ROWS, numPartitions=8), **columns).drop("id")
        return table.current(
            materialize(conform_to_schema(df, table.source.landed_columns))
        )

    with override_spark_conf(spark, LARGE_SCALE_CONF):
        yield build_current_rows


def get_executed_plan(df):
    df.toArrow()
    return get_physical_plan(df)


def largest_task_share(df):
    partition_ids = (
        with_columns(df, task="spark_partition_id()").toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_deduplication_uses_partial_aggregation_before_shuffle(spark):
    df = spark.range(NUM_ROWS).selectExpr(f"{SKEWED_KEY_EXPR} AS key", "id AS version")
    plan = get_physical_plan(keep_latest(df, ["key"], ["version"]))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")


def test_fact_sales_distributes_skewed_order_without_aqe(spark, generate):
    items_df = generate(
        silver.ORDER_ITEMS,
        order_id=SKEWED_KEY_EXPR,
        order_item_id="id",
        product_id=UNIQUE_KEY_EXPR,
    )
    sales_df = facts.fact_sales(
        items_df,
        generate(silver.ORDERS, order_id=SKEWED_KEY_EXPR),
        generate(
            silver.SHIPMENTS,
            shipment_id=UNIQUE_KEY_EXPR,
            order_id=SKEWED_KEY_EXPR,
            order_item_id="id",
        ),
        generate(silver.REVIEWS, review_id=UNIQUE_KEY_EXPR, order_id=SKEWED_KEY_EXPR),
    )
    with override_spark_conf(spark, AQE_DISABLED_CONF):
        assert largest_task_share(sales_df) < 0.1
    assert sales_df.count() == NUM_ROWS


def test_salted_lookup_distributes_hot_and_null_keys_without_aqe(spark, generate):
    sales_df = spark.range(NUM_ROWS).selectExpr(
        "id", f"if(id % 3 = 1, NULL, {SKEWED_KEY_EXPR}) AS product_id"
    )
    products_df = generate(silver.PRODUCTS, product_id=SKEWED_KEY_EXPR)
    hot_keys = find_hot_keys(sales_df, "product_id")["product_id"]
    with override_spark_conf(spark, AQE_DISABLED_CONF):
        joined_df = salted_lookup(sales_df, products_df, "product_id", hot_keys, ["id"])
        assert largest_task_share(joined_df) < 0.1


def test_find_hot_keys_detects_two_percent_key_and_ignores_rare_keys(spark):
    sales_df = spark.range(NUM_ROWS).selectExpr(
        f"if(id % 50 = 0, 'hot', {UNIQUE_KEY_EXPR}) AS product_id"
    )
    assert find_hot_keys(sales_df, "product_id") == {"product_id": ["hot"]}


def test_aqe_skew_join_applies_to_joins_with_deduplicated_tables(spark, generate):
    sales_df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        UNIQUE_KEY_EXPR, f"{SKEWED_KEY_EXPR} AS product_id"
    )
    products_df = generate(silver.PRODUCTS, product_id=SKEWED_KEY_EXPR)
    assert "skew=true" in get_executed_plan(
        lookup_join(sales_df, products_df, "product_id")
    )
    assert "skew=true" in get_executed_plan(
        semi_join(sales_df, products_df.select("product_id"))
    )


def test_overwrite_and_upsert_split_skewed_bucket_across_tasks(lake, generate):
    items_df = generate(
        silver.ORDER_ITEMS,
        order_id=SKEWED_KEY_EXPR,
        order_item_id="id",
        seller_id=UNIQUE_KEY_EXPR,
    )
    initial_table = lake.silver(silver.ORDER_ITEMS).overwrite(items_df)
    for table in (
        initial_table,
        initial_table.upsert(items_df.where("order_item_id < 100")),
    ):
        file_counts_df = (
            table.read().selectExpr("input_file_name() AS file").groupBy("file").count()
        )
        rows_per_file = [count for (count,) in collect_rows(file_counts_df, "count")]
        assert sum(rows_per_file) == NUM_ROWS
        assert max(rows_per_file) < NUM_ROWS / 10


def test_upsert_shuffles_existing_rows_once(lake, generate, monkeypatch):
    geolocation_df = materialize(generate(silver.GEOLOCATION, geolocation_lat="id"))
    table = lake.silver(silver.GEOLOCATION).overwrite(geolocation_df)
    plans = []
    monkeypatch.setattr(
        tables, "write_parquet", lambda df, *_: plans.append(get_physical_plan(df))
    )
    table.upsert(geolocation_df)
    assert re.findall(r"Exchange (\w+)", *plans) == ["rangepartitioning"]


def test_long_event_history_is_distributed_across_tasks(spark):
    events_df = spark.range(NUM_ROWS).selectExpr(
        f"{SKEWED_KEY_EXPR} AS parcel", f"{UNIQUE_KEY_EXPR} AS step"
    )
    with override_spark_conf(spark, LARGE_SCALE_CONF):
        steps_df = with_previous_row(events_df, ["parcel"], ["step"], ["step"]).where(
            "previous IS NOT NULL"
        )
        assert largest_task_share(steps_df) < 0.3
        assert "SinglePartition" not in get_physical_plan(steps_df)


def test_top_products_applies_partial_group_limit_before_shuffle(spark, data_dir):
    history = History(spark, str(data_dir / "sf0.001"))
    plan = get_physical_plan(
        sales.top_products(history.sales(), history.silver(silver.PRODUCTS))
    )
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_load_time_filter_is_pushed_down_and_nested_fields_are_pruned(spark, data_dir):
    recent_history = History(spark, str(data_dir / "sf0.001")).since(at("2018-08-01"))
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        scan = get_physical_plan(recent_history.silver(silver.VENDOR_STATUS)).partition(
            "PushedFilters"
        )[2]
    assert "GreaterThanOrEqual(loaded_at" in scan
    assert "pagination" not in scan
    assert "tracking_events" not in scan


def test_csv_files_are_filtered_before_lines_are_exploded(spark, data_dir):
    files = csv_lines.from_listings(
        History(spark, str(data_dir / "sf0.001")).raw(schemas.FILES)
    )
    plan = get_physical_plan(
        csv_files.read_records(files, materialize(files.versions.limit(1)))
    )
    assert plan.rindex("Generate") < plan.index("LeftSemi")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (silver_to_gold_full, SILVER_TO_GOLD_FULL),
        (tracking_stage_durations, TRACKING_STAGE_DURATIONS),
    ],
    ids=["observed counts", "ordered slices"],
)
def test_results_are_correct_after_shuffle_output_loss(spark, odd_folder, query, sql):
    with simulate_shuffle_loss(spark) as lost_outputs:
        assert_matches_sql(query(spark, odd_folder), connect_duckdb(odd_folder), sql)
    assert len(lost_outputs) > 5
