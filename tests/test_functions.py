"""Edge-case tests for column expressions."""

import math
from datetime import date

import pytest

from strata.functions import csv_text
from strata.functions.hashing import hash_bucket, fingerprint
from strata.functions.measures import EARTH_RADIUS_KM, great_circle_km
from strata.functions.sql import literal, quote
from strata.functions.times import parse_iso_time, utc_date
from tests.support import at, make_df, collect_rows


def evaluate_expr(spark, expression, inputs):
    """Evaluate an expression over the ``text`` column and map each input to its result."""
    return dict(
        collect_rows(make_df(spark, "text string", *zip(inputs)), "text", expression)
    )


def test_iso_timestamps_are_parsed_strictly_as_utc(spark):
    valid = {
        "2018-03-04": at("2018-03-04"),
        "2018-03-04 05:06:07": at("2018-03-04 05:06:07"),
        "2018-03-04T05:06:07.25Z": at("2018-03-04 05:06:07.25"),
        "2018-03-04T23:00:00-03:00": at("2018-03-05 02:00"),
        "2018-03-04T05:06:07.123456789+05:30": at("2018-03-03 23:36:07.123456"),
    }
    invalid = ["", "2018", "now", "2018-3-4", "2018-02-30", "2018-03-04T24:00:00", None]
    expected = valid | dict.fromkeys([*invalid, "2018-03-04 05:06", "2018-03-04\n"])
    assert evaluate_expr(spark, parse_iso_time("text"), expected) == expected


def test_utc_date_is_correct_before_and_after_epoch(spark):
    expected = {
        "2018-03-04 01:00:00": date(2018, 3, 4),
        "1969-12-31 23:59:59.5": date(1969, 12, 31),
    }
    assert evaluate_expr(spark, utc_date(parse_iso_time("text")), expected) == expected


def test_sql_identifiers_and_literals_round_trip(spark):
    values = ["it's", "back\\slash\\", "two\nlines", "${spark.app.name}", 7, -0.1, True]
    values += [date(2018, 1, 2), at("2018-01-02 03:04:05.000006"), math.inf]
    columns = [
        f"{literal(value)} AS {quote(f'a.`b` {n}')}" for n, value in enumerate(values)
    ]
    df = spark.range(1).selectExpr(*columns)
    assert collect_rows(df) == [tuple(values)]
    assert df.columns[0] == "a.`b` 0"


def test_fields_split_at_commas_outside_quotes(spark):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        'mid"dle, too",x': ['mid"dle, too"', "x"],
        '"' + "x," * 100_000 + '"': ["x," * 100_000],
    }
    assert evaluate_expr(spark, csv_text.fields("text"), expected) == expected
    counts = {line: len(fields) for line, fields in expected.items()} | {
        'a,"open': None
    }
    assert evaluate_expr(spark, csv_text.field_count("text"), counts) == counts


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            "bigint",
            {
                " 12.00 ": 12,
                "-007": -7,
                "1.5": None,
                "+1": None,
                "9" * 19: None,
                "": None,
            },
        ),
        ("double", {"-23.5": -23.5, "1e-3": 0.001, "12f": None, "NaN": None}),
        (
            "timestamp",
            {" 2018-01-02 03:04:05": at("2018-01-02 03:04:05"), "2018-01-02": None},
        ),
        ("string", {" a ": " a ", "": None}),
    ],
)
def test_parse_cell_casts_or_returns_null(spark, kind, expected):
    assert evaluate_expr(spark, csv_text.parse_cell("text", kind), expected) == expected


def test_hash_buckets_are_uniform_and_independent_of_input_type(spark):
    keys_df = spark.range(32_000).selectExpr("id AS wide", "CAST(id AS int) AS narrow")
    buckets_df = keys_df.selectExpr(
        *(f"{hash_bucket({n: 'bigint'}, 32)} AS {n}" for n in keys_df.columns)
    )
    counts = collect_rows(buckets_df.groupBy("wide", "narrow").count())
    assert counts == [(n, n, pytest.approx(1000, rel=0.15)) for n in range(32)]


def test_fingerprint_distinguishes_null_positions(spark):
    df = make_df(
        spark, "a string, b string", ("x", None), (None, "x"), ("x", ""), ("x", None)
    )
    assert len(set(collect_rows(df, fingerprint(dict(df.dtypes))))) == 3


def test_great_circle_km_handles_identical_antipodal_and_null_points(spark):
    pairs = [
        (1, 10.0, 20.0, 10.0, 20.0),
        (2, 12.0, 0.0, -12.0, 180.0),
        (3, None, 0.0, 1.0, 1.0),
    ]
    points_df = make_df(spark, "n int, a double, b double, c double, d double", *pairs)
    distances = dict(collect_rows(points_df, "n", great_circle_km("a", "b", "c", "d")))
    assert distances == {1: 0, 2: pytest.approx(math.pi * EARTH_RADIUS_KM), 3: None}
