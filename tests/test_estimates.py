"""Tests for sketch accuracy against exact values and for the lateness model on held-out orders."""

import math

import pytest

from strata.operators.frames import with_columns
from strata.plans import lateness, sales
from strata.queries import analytics, gold_sql, silver_sql
from tests.support import at, connect_duckdb, make_df, collect_rows

CUTOFF = at("2018-05-01")


def test_approx_monthly_buyers_are_close_to_exact_counts(spark, odd_folder):
    exact = connect_duckdb(odd_folder).sql(
        f"""SELECT coalesce(period, 'ALL'), count(*), count(DISTINCT customer_id),
            count(DISTINCT product_id)
        FROM (SELECT *, strftime(purchase_date, '%Y-%m') AS period FROM ({gold_sql.FACT_SALES}))
        WHERE period IS NOT NULL GROUP BY ROLLUP (period) ORDER BY 1"""
    )
    estimated = collect_rows(analytics.approx_monthly_buyers(spark, odd_folder))
    for actual, expected in zip(estimated, exact.fetchall(), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_overall_buyer_count_deduplicates_across_months(spark):
    sales_df = spark.range(600_000).selectExpr(
        "2018 AS purchase_year",
        "CAST(id DIV 300000 + 1 AS int) AS purchase_month",
        "make_date(2018, id DIV 300000 + 1, 1) AS purchase_date",
        "CAST(id % 400000 AS string) AS customer_id",
        "if(id % 2 = 0, '', NULL) AS product_id",
    )
    assert collect_rows(sales.monthly_buyers(sales_df)) == [
        ("2018-01", 300_000, pytest.approx(300_000, rel=0.03), 1),
        ("2018-02", 300_000, pytest.approx(300_000, rel=0.03), 1),
        ("ALL", 600_000, pytest.approx(400_000, rel=0.03), 1),
    ]
    assert collect_rows(sales.monthly_buyers(sales_df.limit(0))) == [("ALL", 0, 0, 0)]


def test_delivery_percentiles_are_within_rank_tolerance(spark, odd_folder):
    groups = connect_duckdb(odd_folder).sql(f"""SELECT carrier_name, warehouse_id,
            list_sort(list((epoch_us(delivered_timestamp) - epoch_us(shipped_timestamp)) / 3.6e9))
        FROM ({silver_sql.SILVER_SHIPMENTS})
        WHERE shipment_status = 'DELIVERED' AND delivered_timestamp >= shipped_timestamp
        GROUP BY ALL""")
    durations = {
        (carrier, warehouse): hours for carrier, warehouse, hours in groups.fetchall()
    }
    estimated = collect_rows(analytics.approx_delivery_percentiles(spark, odd_folder))
    assert len(estimated) == len(durations)
    for carrier, warehouse, count, *quantiles in estimated:
        hours = durations[carrier, warehouse]
        assert count == len(hours)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_model_meets_auc_and_calibration_thresholds_on_holdout(spark, data_dir, scale):
    scored_pdf = analytics.late_delivery_model(spark, str(data_dir / scale)).toPandas()
    assert scored_pdf.order_id.is_unique
    assert scored_pdf.late_probability.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna()
    late_ranks = labelled_pdf.late_probability.rank()[labelled_pdf.is_late == 1]
    on_time_count = len(labelled_pdf) - len(late_ranks)
    auc = (late_ranks.mean() - (len(late_ranks) + 1) / 2) / on_time_count
    assert auc >= 0.75
    assert labelled_pdf.late_probability.mean() == pytest.approx(
        labelled_pdf.is_late.mean(), abs=0.07
    )


def make_features(spark, *orders):
    """Build a feature DataFrame from (order ID, purchase/delivery date, carrier, label) tuples."""
    schema = """order_id string, purchased timestamp, delivered timestamp, carrier string,
        is_late int, promised double, within_state double, customer_state string,
        warehouse string"""
    rows = [
        (order_id, at(day), at(day), *rest, 0.0, 0.0, "", "W1")
        for order_id, day, *rest in orders
    ]
    return make_df(spark, schema, *rows)


def test_holdout_labels_do_not_leak_into_predictions(spark):
    train_rows = [
        (f"o{n}", "2018-01-01", "slow" if n % 2 else "fast", n % 2) for n in range(20)
    ]
    holdout_rows = [("a", "2018-06-01", "fast", 0), ("b", "2018-06-01", "new", None)]
    orders_df = make_features(
        spark, *train_rows, *holdout_rows, ("c", "2018-06-01", "slow", 1)
    )
    flipped_df = with_columns(
        orders_df, is_late="if(length(order_id) = 1, 1 - is_late, is_late)"
    )
    scores, flipped_scores = (
        [score for _, _, score in collect_rows(lateness.predict_lateness(df, CUTOFF))]
        for df in (orders_df, flipped_df)
    )
    assert scores == pytest.approx(flipped_scores)
    assert scores[0] < scores[1] < scores[2]


@pytest.mark.parametrize(
    ("past", "chance"), [([], 1 / 2), ([("o1", "2018-01-01", "fast", 0)], 1 / 3)]
)
def test_model_handles_empty_or_single_class_training_data(spark, past, chance):
    orders_df = make_features(spark, *past, ("a", "2018-06-01", "fast", None))
    assert collect_rows(lateness.predict_lateness(orders_df, CUTOFF)) == [
        ("a", None, chance)
    ]
