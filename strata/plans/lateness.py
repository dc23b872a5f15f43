"""Predicting which orders will miss their estimated delivery date."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import unwrap_udt

from strata.functions.sql import literal
from strata.functions.times import days_between
from strata.operators.cleaning import drop_soft_deleted
from strata.operators.frames import aggregate, with_columns
from strata.operators.skew import find_hot_keys, salted_lookup
from strata.plans.facts import DELAY_DAYS
from strata.scratch import materialize

CATEGORIES = ["customer_state", "carrier", "warehouse"]
FEATURES = ["promised", "within_state", *CATEGORIES]

# Categories are hashed, so the model has this many weights however many values turn up.
NUM_HASHED_FEATURES = 1 << 12

# The prior spread of a weight. A carrier or state seen a few times stays close to the average.
PRIOR_VARIANCE = 1.0

# The promise enters as a logarithm, since transit times vary by factors. It is centred on two
# weeks and stretched, so that the prior hardly holds back its one well-determined weight.
PROMISED_DAYS = days_between(
    "order_purchase_timestamp", "order_estimated_delivery_date"
)
SCALED_PROMISED_DAYS = f"3 * ln(least(greatest({PROMISED_DAYS}, 1), 90) / 14)"


def order_features(
    orders: DataFrame,
    customers: DataFrame,
    shipments: DataFrame,
    popular: Mapping[str, list] | None = None,
) -> DataFrame:
    """Each live, dated order with ``is_late`` and what is known about it before it arrives.

    An order that is split over several carriers or warehouses is described by the first of each.
    The ``popular`` customers are salted. By default a scan of ``orders`` finds them.
    """
    routes = aggregate(
        shipments,
        ["order_id"],
        carrier="min(carrier_name)",
        warehouse="min(warehouse_id)",
        only_state="if(min(warehouse_state) = max(warehouse_state), min(warehouse_state), NULL)",
    )
    dated = drop_soft_deleted(orders).dropna(
        subset=["order_purchase_timestamp", "order_estimated_delivery_date"]
    )
    states = customers.select("customer_id", "customer_state")
    regulars = (popular or find_hot_keys(orders, "customer_id"))["customer_id"]
    routed = dated.join(routes, "order_id", "left")
    return salted_lookup(
        routed, states, "customer_id", regulars, ["order_id"]
    ).selectExpr(
        "order_id",
        "order_purchase_timestamp AS purchased",
        "order_delivered_customer_date AS delivered",
        f"CAST({DELAY_DAYS} > 0 AS int) AS is_late",
        f"{SCALED_PROMISED_DAYS} AS promised",
        "if(only_state = customer_state, 1D, 0D) AS within_state",
        *(f"coalesce({name}, '') AS {name}" for name in CATEGORIES),
    )


def predict_lateness(features: DataFrame, cutoff: datetime) -> DataFrame:
    """Learn from orders completed before ``cutoff`` and score those purchased from then on.

    Without both late and punctual examples, every order gets the smoothed late share.
    """
    features = materialize(features)
    limit = literal(cutoff)
    completed = features.filter(f"purchased < {limit} AND delivered < {limit}")
    # Orders that look alike become one weighted example, so the optimizer's passes stay short.
    training = materialize(
        aggregate(completed, [*FEATURES, "is_late"], orders="count(*)")
    )
    upcoming = features.filter(f"purchased >= {limit}")
    totals = aggregate(training, examples="sum(orders)", late="sum(orders * is_late)")
    examples, late = totals.fillna(0).first()
    if 0 < late < examples:
        hasher = FeatureHasher(
            inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASHED_FEATURES
        )
        regression = LogisticRegression(
            labelCol="is_late",
            weightCol="orders",
            regParam=1 / (PRIOR_VARIANCE * examples),
            standardization=False,
            tol=1e-4,
        )
        scored = _score(
            hasher.transform(upcoming), regression.fit(hasher.transform(training))
        )
    else:
        scored = with_columns(
            upcoming, late_probability=f"{late + 1}D / {examples + 2}"
        )
    return scored.select("order_id", "is_late", "late_probability")


def _score(hashed: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Apply the weights as an expression.

    ``model.transform`` would ship the model with its training summary and, through that, the
    session, which can't be serialized once it has observed metrics.
    """
    weights = ", ".join(
        f"{float(weight)!r}D" for weight in model.coefficients.toArray()
    )
    terms = f"zip_with(features.indices, features.values, (at, x) -> array({weights})[at] * x)"
    margin = f"aggregate({terms}, {model.intercept!r}D, (total, term) -> total + term)"
    vectors = hashed.withColumn("features", unwrap_udt("features"))
    return with_columns(vectors, late_probability=f"1 / (1 + exp(-{margin}))")
