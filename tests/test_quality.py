"""Tests for data quality rules, validation reports and quality gates."""

import csv
import math
from pathlib import Path

import pytest
from strata.operators import quality
from strata.operators.quality import ERROR
from strata.plans import gold, silver
from strata.queries.quality import validate_gold
from tests.support import at, make_df, get_physical_plan, raw, collect_rows

SENT = quality.RuleCondition("status", ("SENT",))


@pytest.fixture
def parcels(spark):
    return make_df(
        spark,
        "id string, status string, weight double, packed int, sent int",
        ("ab", "SENT", 1.0, 1, 1),
        ("ab", "SENT", 0.0, 2, 1),
        ("ab", "LOST", math.nan, 2, 1),
        ("", "SENT", 10.0, 1, None),
        (None, None, None, None, None),
        (None, "PACKED", -1.0, 1, None),
    )


def test_validate_evaluates_all_rule_types_in_one_scan(parcels):
    expected = {
        quality.unique(["id"]): (2, "FAIL"),
        quality.non_empty(): (6, "PASS"),
        quality.row_count(5): (6, "FAIL"),
        quality.not_null("id"): (2, "FAIL"),
        quality.has_length("id", 2): (1, "FAIL"),
        quality.allowed_values("status", ["PACKED", "SENT"]): (1, "FAIL"),
        quality.in_range("weight", 0, 10): (2, "FAIL"),
        quality.in_range("packed"): (0, "PASS"),
        quality.greater_than("weight", 0): (2, "FAIL"),
        quality.required("sent", SENT): (1, "FAIL"),
        quality.time_order("sent", "packed", SENT): (1, "FAIL"),
    }
    results_df = quality.validate(parcels, list(expected))
    actual = {
        (row.rule, row.subject): (row.actual, row.status)
        for row in results_df.collect()
    }
    assert actual == {
        (rule.kind, rule.subject): result for rule, result in expected.items()
    }
    assert get_physical_plan(results_df).count("Scan") == 1


def test_invalid_rows_include_failed_rules_and_worst_severity(parcels):
    rules = [
        quality.unique(["id"]),
        quality.required("sent", SENT),
        quality.has_length("id", 2),
    ]
    invalid_df = quality.find_invalid_rows(parcels, rules)
    assert collect_rows(
        invalid_df, "id", "failed_rules", "failed_count", "worst_severity"
    ) == [("", "length:id,required:sent", 2, ERROR)]
    assert quality.find_invalid_rows(parcels, rules[:1]).isEmpty()


def test_each_row_with_null_or_unmatched_foreign_key_counts_as_orphan(spark, parcels):
    parent_df = make_df(spark, "id string", ("",), ("",), (None,), ("unused",))
    foreign_keys = [quality.ForeignKey("id", "labels", parent_df)]
    assert collect_rows(
        quality.check_foreign_keys(parcels, foreign_keys), "actual", "status"
    ) == [(5, "FAIL")]
    assert collect_rows(quality.unknown_ids(parcels, foreign_keys), "id", "uses") == [
        (None, 2),
        ("ab", 3),
    ]


def test_reconciliation_detects_one_cent_difference(spark):
    summary_df = make_df(spark, "lines int, amount double", (2, 3.01))
    detail_df = make_df(spark, "price double", (1.0,), (2.0,))
    results_df = quality.reconcile(
        summary_df, detail_df, {"lines": "count(*)", "amount": "sum(price)"}
    )
    assert collect_rows(results_df, "subject", "status") == [
        ("amount", "FAIL"),
        ("lines", "PASS"),
    ]


def read_report_rows(report_dir):
    (path,) = Path(report_dir).rglob("*.csv")
    with path.open(newline="") as csv_file:
        return list(csv.DictReader(csv_file))
