"""Tests for the partner database jobs. All valid and malformed values are synthetic."""

from decimal import Decimal

import pytest
from strata.functions.exact import parse_strict
from strata.jobs import partners as job
from strata.jobs.run import Run
from strata.plans.partners import TABLES
from strata.sources.schemas import DB_ROWS, DB_TABLES
from tests.support import at, make_df, raw, reopen_lake, collect_rows


def listing(table: str, db_id: int = 1, **column_types: str | None):
    columns = [
        {"column_name": name, "data_type": dtype}
        for name, dtype in column_types.items()
    ]
    return DB_TABLES, {"db_id": db_id, "table_name": table, "column_types": columns}


def payment(row_id: int, db_id: int = 1, **values: str | None):
    cells = [{"column_name": name, "value": value} for name, value in values.items()]
    return DB_ROWS, {
        "row_id": row_id,
        "db_id": db_id,
        "table_name": "payments",
        "cells": cells,
    }


@pytest.mark.parametrize(
    ("kind", "fitting", "unfit"),
    [
        (
            "bigint",
            {" -3.00 ": -3, str(-(2**63)): -(2**63)},
            ["3.5", "+3", "3.", str(2**63), ""],
        ),
        (
            "decimal(18,2)",
            {"1.230": Decimal("1.23"), "100": 100},
            ["1.239", "12,50", "1" * 17],
        ),
        ("double", {"0.1": 0.1, "007": 7.0}, ["1e3", "NaN", "9" * 400, "\t1"]),
        (
            "timestamp",
            {"0001-01-02": at("0001-01-02")},
            ["0000-00-00", "2018-01-01 24:00:00"],
        ),
    ],
)
def test_parse_strict_accepts_only_lossless_casts(spark, kind, fitting, unfit):
    df = make_df(spark, "text string", *zip([*fitting, *unfit]))
    parsed = collect_rows(df, "text", parse_strict("text", kind))
    assert dict(parsed) == fitting | dict.fromkeys(unfit)


def test_schema_is_retained_when_table_is_missing_from_listing(spark, lake):
    def track_changes(load_date, *listings):
        listings_df = raw(
            spark, DB_TABLES, *(row | {"loaded_at": load_date} for _, row in listings)
        )
        changes_df = job.track_schemas(reopen_lake(lake), listings_df, Run.start())
        return collect_rows(changes_df, "column_name", "change_type")

    assert len(track_changes("2018-06-01", listing("gifts", id="int", note=None))) == 2
    assert track_changes("2018-06-02", listing("orders")) == []
    updated_listing = listing("gifts", ID="int", note="text")
    expected = [("ID", "ADDED"), ("id", "REMOVED"), ("note", "RETYPED")]
    assert track_changes("2018-06-03", updated_listing) == expected
    assert track_changes("2018-06-03", updated_listing) == []
