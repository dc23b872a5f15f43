"""Tests for the cleaning, merge and graph operators on small DataFrames."""

import random
from itertools import groupby, pairwise

import pytest

from strata.operators import changes, cleaning, schemas
from strata.operators.components import connected_components, shared_value_edges
from strata.operators.joins import lookup_join, semi_join, anti_join
from strata.operators.manifest import net_operations, state_after_each_load
from strata.operators.sequences import with_previous_row
from strata.operators.skew import join_parents, find_hot_keys, salted_lookup
from tests.support import assert_df_equal, make_df, collect_rows, override_spark_conf

KEY_VALUE_SCHEMA = "key string, value int"


def test_cleaning_trims_only_spaces_standardizes_case_and_fills_defaults(spark):
    df = make_df(
        spark,
        "city string, state string, points int",
        ("  SÃO JOSÉ-DO  rio ", " sp", None),
        ("\tvila\u00a0nova", "  ", 3),
    )
    cleaned_df = cleaning.standardize_case(
        cleaning.trim_strings(df), ["state", "absent"], ["city"]
    )
    assert collect_rows(
        cleaning.fill_defaults(cleaned_df, {"points": 0, "absent": 1})
    ) == [
        ("\tvila\u00a0nova", "", 3),
        ("São José-do  Rio", "SP", 0),
    ]


def test_drop_soft_deleted_removes_only_rows_with_flag_one(spark):
    df = make_df(spark, "key int, is_deleted int", (1, 0), (2, 1), (3, None), (4, 2))
    assert collect_rows(cleaning.drop_soft_deleted(df), "key") == [(1,), (3,), (4,)]
    assert cleaning.drop_soft_deleted(df.drop("is_deleted")).count() == 4


def test_keep_latest_orders_by_version_and_breaks_ties_by_value(spark):
    rows = [
        ("a", "z", 1),
        ("a", "b", 2),
        ("a", "c", 2),
        ("a", None, 2),
        ("a", "z", None),
    ]
    rows += [(None, "p", None), (None, "q", None), ("b", None, None)]
    for ordering in (rows, rows[::-1]):
        versions_df = make_df(spark, "key string, value string, version int", *ordering)
        latest_df = cleaning.keep_latest(
            versions_df, ["key"], ["version"], seen="count(*)"
        )
        assert collect_rows(latest_df) == [
            (None, "q", None, 2),
            ("a", "c", 2, 5),
            ("b", None, None, 1),
        ]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(schemas.MissingColumnsError, match="part, version"):
        cleaning.keep_latest(
            make_df(spark, KEY_VALUE_SCHEMA), ["key", "part"], ["version"]
        )


def test_semi_and_anti_joins_are_null_safe_but_lookup_join_is_not(spark):
    df = make_df(spark, KEY_VALUE_SCHEMA, ("a", 1), ("b", 2), (None, 3))
    lookup_df = make_df(
        spark, "key string, name string", ("a", "first"), (None, "none")
    )
    keys_df = lookup_df.select("key").union(lookup_df.select("key"))
    assert collect_rows(semi_join(df, keys_df)) == [(None, 3), ("a", 1)]
    assert collect_rows(anti_join(df, keys_df)) == [("b", 2)]
    joined_rows = collect_rows(lookup_join(df, lookup_df, "key"))
    assert joined_rows == [(None, 3, None), ("a", 1, "first"), ("b", 2, None)]


def test_salted_join_matches_unsalted_join(spark):
    positions = [None, -(2**63), -1, 0, 1023, 1024, 1025, 10**6, 2**63 - 1]
    rows = [(key, position) for key in ("a", "orphan", None) for position in positions]
    child_df = make_df(
        spark, "key string, position bigint", *rows, ("b", 1), ("c", 5000)
    )
    parent_df = make_df(
        spark,
        KEY_VALUE_SCHEMA,
        ("a", 1),
        ("b", 2),
        ("c", 3),
        ("childless", 4),
        (None, 5),
    )
    assert_df_equal(
        join_parents(child_df, parent_df, "key", "position"),
        child_df.join(parent_df, "key"),
    )


def test_salted_lookup_matches_unsalted_lookup(spark):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 'hot', nullif(hex(id), 'A')) AS key", "id"
    )
    lookup_df = make_df(
        spark, KEY_VALUE_SCHEMA, ("hot", 1), ("1", 2), ("unused", 3), (None, 4)
    )
    hot_keys = find_hot_keys(df, "key")["key"]
    assert "hot" in hot_keys
    assert len(hot_keys) <= 20
    for keys_to_salt in (hot_keys, [], ["unused", None]):
        assert_df_equal(
            salted_lookup(df, lookup_df, "key", keys_to_salt, ["id"]),
            lookup_join(df, lookup_df, "key"),
        )


def test_union_preserves_values_of_added_and_retyped_columns(spark):
    old_df = make_df(spark, "code int, gone int", (1, 5))
    new_df = make_df(spark, "added int, code string", (6, "A-1"))
    assert collect_rows(schemas.union_with_schema_evolution(old_df, new_df)) == [
        ("1", 5, None),
        ("A-1", None, 6),
    ]
    assert schemas.column_changes(dict(old_df.dtypes), dict(new_df.dtypes)) == [
        ("code", "RETYPED", "int", "string"),
        ("gone", "REMOVED", "int", None),
        ("added", "ADDED", None, "int"),
    ]


@pytest.mark.parametrize("skip_unchanged", [False, True])
def test_applying_change_feed_reproduces_new_snapshot(spark, skip_unchanged):
    old_df = make_df(spark, KEY_VALUE_SCHEMA, (None, 1), ("gone", 2), ("same", None))
    new_df = make_df(spark, KEY_VALUE_SCHEMA, (None, None), ("new", 3), ("same", None))
    feed_df = changes.change_feed(old_df, new_df, ["key"], skip_unchanged)
    expected = [(None, None, "UPDATE"), ("gone", None, "DELETE"), ("new", 3, "INSERT")]
    assert collect_rows(feed_df) == expected + (
        [] if skip_unchanged else [("same", None, "UPDATE")]
    )
    upserts_df, deletes_df = changes.split_feed(feed_df, ["key"])
    assert_df_equal(
        changes.upsert_rows(old_df, upserts_df, ["key"], deletes_df), new_df
    )
    assert collect_rows(changes.feed_effect(old_df, feed_df, ["key"], ["value"])) == [
        (1, 1)
    ]


def test_net_changes_keeps_latest_run_for_duplicate_and_out_of_order_changes(spark):
    feed_df = make_df(
        spark,
        f"{KEY_VALUE_SCHEMA}, operation string, run int",
        ("a", 3, "INSERT", 3),
        ("a", None, "DELETE", 2),
        ("b", None, "DELETE", 3),
        ("b", 9, "UPDATE", 2),
        ("b", 9, "UPDATE", 2),
    )
    net_df = changes.net_changes(feed_df, ["key"], "run")
    assert collect_rows(net_df, "key", "operation") == [
        ("a", "INSERT"),
        ("b", "DELETE"),
    ]


def test_key_stays_deleted_after_late_arriving_stale_row_until_restored(spark):
    history = [("a", 1, 0, 1), ("a", 2, 1, 2), ("a", 1, 0, 3), ("a", 3, 0, 4)]
    df = make_df(spark, "key string, version int, is_deleted int, load int", *history)
    states_df = state_after_each_load(df, ["key"], ["version", "load"], "load")
    assert collect_rows(states_df, "load", "is_deleted") == [
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 0),
    ]
    operation_expr = "if(is_deleted = 1, 'DELETE', 'UPSERT') AS operation"
    manifest_df = states_df.selectExpr("key", "load AS changed_at", operation_expr)
    assert collect_rows(net_operations(manifest_df, ["key"])) == [("a", 4, "UPSERT", 4)]


def test_with_previous_row_crosses_partition_boundaries(spark):
    rng = random.Random(3)
    keys = ["hot"] * 12 + [None, *"abcxyz"]
    rows = [(rng.choice(keys), step) for step in range(400)] + [("alone", 0)]
    expected = set()
    for key, group_rows in groupby(
        sorted(rows, key=lambda row: str(row[0])), lambda row: row[0]
    ):
        steps = [None, *(step for _, step in group_rows)]
        expected |= {(key, step, previous) for previous, step in pairwise(steps)}
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        events_df = make_df(spark, "name string, step int", *rows)
        lagged_df = with_previous_row(events_df, ["name"], ["step"], ["step"])
        actual = collect_rows(lagged_df, "name", "step", "previous.step AS previous")
    assert len(actual) == len(rows)
    assert set(actual) == expected


def test_connected_components_match_naive_set_merging(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    links = [
        (node, f"chain{n}") for n, pair in enumerate(pairwise(chain)) for node in pair
    ]
    links += [(rng.randrange(200, 400), f"v{rng.randrange(150)}") for _ in range(250)]
    links += [(node, "hub") for node in range(400, 500)] * 2
    components = []
    for value in {value for _, value in links}:
        nodes = {node for node, link_value in links if link_value == value}
        merged = nodes.union(
            *(component for component in components if component & nodes)
        )
        components = [
            component for component in components if not component & nodes
        ] + [merged]
    expected = sorted(
        (node, min(c)) for c in components for node in c if node != min(c)
    )
    edges_df = shared_value_edges(
        make_df(spark, "item int, value string", *links), "item", "value"
    )
    assert edges_df.count() < len(links)
    assert collect_rows(connected_components(edges_df)) == expected
