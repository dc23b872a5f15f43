"""Tests for the number of bytes the jobs shuffle and write. All test data is synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from strata.jobs.run import Run
from strata.jobs.silver import bronze_to_silver, merge_rows
from strata.operators import key_filter
from strata.operators.changes import effective_changes, feed_effect
from strata.operators.frames import with_columns
from strata.operators.manifest import affected_parents
from strata.operators.schemas import conform_to_schema
from strata.operators.skew import ROWS_PER_SALT_BUCKET, join_parents
from strata.plans import facts, gold, silver
from strata.scratch import materialize
from strata.storage.layout import Layout
from strata.storage.tables import SPARE_FILES
from tests.support import (
    make_df,
    capture_write_plans,
    collect_rows,
    assert_max_shuffle_bytes,
)

NUM_ROWS = 20_000
UNIQUE_KEY_EXPR = "md5(string(id))"
# Size in bytes of one column of MD5 IDs, which compress poorly in a shuffle.
ID_COLUMN_BYTES = 32 * NUM_ROWS


@pytest.fixture
def notes(spark, lake):
    df = spark.range(NUM_ROWS).selectExpr(
        f"{UNIQUE_KEY_EXPR} AS key", "id", "md5(string(-id)) AS note"
    )
    return lake.table("notes", Layout(("key",))).overwrite(df)


def test_upsert_shuffles_only_candidate_rows(spark, notes):
    updates_df = materialize(
        notes.read().filter("id < 100").selectExpr("key", "id", "'new' AS note")
    )
    with assert_max_shuffle_bytes(spark, ID_COLUMN_BYTES / 4):
        updated = notes.upsert(updates_df, notes.read().filter("id = 100"))
    assert collect_rows(updated.read()) == collect_rows(
        updates_df.union(notes.read().filter("id > 100"))
    )


def test_repeated_upserts_keep_file_count_bounded(spark, lake):
    schema = "id int, month int"
    layout = Layout(("id", "month"), partition_by=("month",))
    table = lake.table("t", layout).overwrite(make_df(spark, schema, (-2, 1), (-1, 1)))
    for row_id in range(SPARE_FILES + 2):
        table = table.upsert(make_df(spark, schema, (row_id, 1)))
        assert len(table.read().inputFiles()) <= SPARE_FILES + 1
    assert table.totals.rows == SPARE_FILES + 4


@pytest.mark.parametrize("blocks", [1, key_filter.BLOCKS])
@pytest.mark.parametrize("kind", ["double", "float"])
def test_key_filter_has_no_false_negatives_and_preserves_all_rows(
    spark, monkeypatch, blocks, kind
):
    monkeypatch.setattr(key_filter, "BLOCKS", blocks)
    values = [None, -0.0, float("nan"), *map(float, range(1, 200))]
    df = make_df(spark, "id int, key double", *enumerate(values))
    keys_df = make_df(spark, f"key {kind}", *zip([None, 0.0, 0.0, *values[2:100]]))
    candidates, unmatched = (
        collect_rows(split_df, "id")
        for split_df in key_filter.split_candidates(df, keys_df)
    )
    assert candidates[:100] == list(zip(range(100)))
    assert sorted(candidates + unmatched) == collect_rows(df, "id")


def test_key_lookup_shuffles_only_candidate_rows(spark, notes):
    with assert_max_shuffle_bytes(spark, ID_COLUMN_BYTES / 4):
        matched_ids = collect_rows(
            notes.read_for(spark.range(100).selectExpr(f"{UNIQUE_KEY_EXPR} AS key")),
            "id",
        )
    assert matched_ids == list(zip(range(100)))


def generate_raw_rows(spark, table, **columns):
    """Generate raw rows for a Silver table from SQL expressions over ``id``."""
    df = with_columns(spark.range(NUM_ROWS, numPartitions=2), **columns).drop("id")
    return materialize(conform_to_schema(df, table.source.landed_columns))


@pytest.fixture
def sellers(spark):
    return generate_raw_rows(spark, silver.SELLERS, seller_id=UNIQUE_KEY_EXPR)


def test_id_columns_are_compressed_on_disk(notes):
    for df in (notes.read(), materialize(notes.read())):
        size_bytes = sum(
            Path(urlparse(file).path).stat().st_size for file in df.inputFiles()
        )
        assert size_bytes < 1.5 * ID_COLUMN_BYTES


def test_feed_effect_counts_changes_without_full_table_shuffle(spark, notes):
    operation_expr = "if(id < 9, 'DELETE', 'UPDATE')"
    feed_df = with_columns(
        notes.read().filter("id < 100"), note="'new'", operation=operation_expr
    )
    with assert_max_shuffle_bytes(spark, ID_COLUMN_BYTES / 4):
        assert collect_rows(feed_effect(notes.read(), feed_df, ["key"], ["note"])) == [
            (91, 9)
        ]


def test_new_silver_rows_are_shuffled_once(spark, lake, sellers):
    with assert_max_shuffle_bytes(
        spark, 1.8 * ID_COLUMN_BYTES
    ), capture_write_plans() as plans:
        merge_result = merge_rows(lake, silver.SELLERS, sellers, Run.start())
    assert plans[0].count("Exchange") == 1
    assert merge_result.after.totals.rows == NUM_ROWS


def test_hot_key_duplicates_are_aggregated_before_shuffle(spark, lake):
    duplicates_df = generate_raw_rows(
        spark, silver.SELLERS, seller_city=UNIQUE_KEY_EXPR
    )
    with assert_max_shuffle_bytes(spark, ID_COLUMN_BYTES / 20):
        merge_result = merge_rows(lake, silver.SELLERS, duplicates_df, Run.start())
    assert collect_rows(merge_result.after.read(), "seller_id", "_rows_seen") == [
        (None, NUM_ROWS)
    ]


def test_fact_sales_shuffles_non_skewed_orders_and_items_once(spark):
    item_exprs = {
        "order_id": UNIQUE_KEY_EXPR,
        "order_item_id": "1",
        "product_id": "md5(string(-id))",
    }
    items_df = generate_raw_rows(spark, silver.ORDER_ITEMS, **item_exprs)
    orders_df = generate_raw_rows(
        spark, silver.ORDERS, order_id=UNIQUE_KEY_EXPR, customer_id="md5(string(~id))"
    )
    shipments_df = generate_raw_rows(
        spark, silver.SHIPMENTS, **item_exprs, carrier_name="'Post'"
    ).limit(10)
    with assert_max_shuffle_bytes(spark, 6.5 * ID_COLUMN_BYTES):
        sales_df = materialize(
            facts.fact_sales(items_df, orders_df, materialize(shipments_df))
        )
    assert collect_rows(sales_df, "count(*)", "count(carrier_name)") == [(NUM_ROWS, 10)]


def test_join_parents_matches_unsalted_join_at_boundary_positions(spark):
    positions = [
        None,
        -1,
        0,
        1,
        ROWS_PER_SALT_BUCKET - 1,
        ROWS_PER_SALT_BUCKET,
        ROWS_PER_SALT_BUCKET + 1,
    ]
    child_rows = [(key, position) for key in (None, 1, 2, 3) for position in positions]
    children_df = make_df(spark, "key int, position bigint", *child_rows)
    parents_df = make_df(
        spark, "key int, name string", (None, "none"), (1, "one"), (2, "two")
    )
    detail_keys_df = children_df.filter(
        f"key = 1 AND NOT position % {ROWS_PER_SALT_BUCKET} <=> 1"
    )
    details_df = with_columns(detail_keys_df, detail="coalesce(position, 7)")
    expected_df = children_df.join(details_df, ["key", "position"], "left").join(
        parents_df, "key"
    )
    joined_df = join_parents(children_df, parents_df, "key", "position", details_df)
    assert collect_rows(joined_df, *expected_df.columns) == collect_rows(expected_df)


def test_change_detection_does_not_shuffle_new_keys(spark, notes):
    existing_df = materialize(notes.read().filter("id < 100"))
    operation_expr = "if(id IN (0, 100), 'DELETE', 'UPDATE')"
    feed_df = with_columns(
        notes.read(), note="if(id < 10, 'new', note)", operation=operation_expr
    )
    with assert_max_shuffle_bytes(spark, ID_COLUMN_BYTES / 4):
        changes_df = materialize(
            effective_changes(existing_df, feed_df, ["key"], ["key"])
        )
    assert collect_rows(changes_df, "count(old)", "count(new)") == [
        (10, NUM_ROWS - 101 + 9)
    ]


def test_affected_parents_avoids_full_table_shuffle(spark, notes):
    reparented_df = spark.range(10).selectExpr(
        f"{UNIQUE_KEY_EXPR} AS key", "id + 10 AS id"
    )
    with assert_max_shuffle_bytes(spark, ID_COLUMN_BYTES / 4):
        parent_ids = collect_rows(
            affected_parents(reparented_df, notes.read(), ["key"], "id")
        )
    assert parent_ids == list(zip(range(20)))
