"""Tests for model quality on holdout data and for data leakage."""

import math
import random
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.made_up import on
from tests.support import assert_matches_sql, discover_queries, rows_of, run_sql
from tierhouse.analytics.lifecycle import (
    absorption_probabilities,
    outcome_probabilities,
)
from tierhouse.learning import queries
from tierhouse.learning.anomalies import customer_month_anomalies
from tierhouse.learning.cancellation import cancellation_scores
from tierhouse.learning.classifier import evaluate_holdout, score_with_logistic_model
from tierhouse.learning.forecast import evaluate_forecast, revenue_forecast
from tierhouse.learning.repeat_purchase import repeat_purchase_scores
from tierhouse.learning.scorecard import read_model_metrics
from tierhouse.learning.segments import customer_segments
from tierhouse.plans.silver import current_customers, current_orders
from tierhouse.plans.sql import CUSTOMERS, ORDERS
from tierhouse.sources.landing import RAW_CUSTOMERS, RAW_ORDERS
from tierhouse.sources.literals import literal_table

QUARTER = on("04-01"), on("06-30")

# Maps each model to its prediction column and the reference SQL for the remaining columns.
EXPECTED_SQL = {
    "customer_segments": (
        "segment",
        f"""
        SELECT customer_id, DATE '2024-06-30' - max(order_date) AS recency_days,
            count(*) AS order_count, greatest(sum(amount), 0) AS revenue
        FROM {ORDERS} WHERE order_date <= DATE '2024-06-30' GROUP BY 1
        """,
    ),
    "repeat_purchase_model": (
        "score",
        f"""
        SELECT customer_id, bool_or(order_date BETWEEN '2024-04-01' AND '2024-06-30') AS bought
        FROM {ORDERS} GROUP BY 1 HAVING min(order_date) < DATE '2024-04-01'
        """,
    ),
    "cancellation_risk_model": (
        "score",
        f"""
        SELECT order_id, (status_code = 'ANNULE') IS TRUE AS cancelled
        FROM {ORDERS} WHERE order_date >= DATE '2024-04-01'
        """,
    ),
    "revenue_forecast": (
        "forecast",
        f"""
        SELECT country, d::date AS forecast_date,
            coalesce(sum(amount) FILTER (order_date = d), 0) AS actual
        FROM (
            SELECT *, unnest(range(DATE '2024-06-03', DATE '2024-07-01', INTERVAL 1 DAY)) AS d
            FROM {ORDERS} LEFT JOIN {CUSTOMERS} USING (customer_id)
        )
        GROUP BY 1, 2 HAVING min(order_date) < DATE '2024-06-03'
        """,
    ),
}


def run_and_validate_query(spark, data_dir, name):
    prediction_column, expected_sql = EXPECTED_SQL[name]
    result = getattr(queries, name)(spark, data_dir)
    assert_matches_sql(result, data_dir, expected_sql, [prediction_column])
    assert all(math.isfinite(value) for (value,) in rows_of(result, prediction_column))
    return result


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_predictions_are_finite_on_edge_case_tables(spark, request, name, tables):
    run_and_validate_query(spark, request.getfixturevalue(tables), name)


def test_segments_are_compact_and_converged(spark, medium):
    result = run_and_validate_query(spark, medium, "customer_segments").drop(
        "customer_id"
    )
    data = np.array(result.collect(), dtype=float)
    log_features = np.log1p(data[:, :3])
    segments = data[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_centroid == segments).mean() >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_identical_buyers_share_one_segment(spark):
    buyers = spark.range(3).selectExpr(
        "4 AS recency_days", "1 AS order_count", "0 AS revenue"
    )
    assert rows_of(customer_segments(buyers), "segment") == [(0,)] * 3


@pytest.mark.parametrize(
    ("name", "label", "least_area", "calibration"),
    [
        ("repeat_purchase_model", "bought", 0.8, 0.08),
        ("cancellation_risk_model", "cancelled", 0.6, 0.04),
    ],
)
def test_holdout_auc_and_calibration(
    spark, medium, name, label, least_area, calibration
):
    result = run_and_validate_query(spark, medium, name)
    scores, labels = np.array(rows_of(result, "score", label)).T
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    auc = (np.sign(margins).mean() + 1) / 2
    assert 0 <= scores.min() and scores.max() <= 1
    assert auc >= least_area
    assert abs(scores.mean() - labels.mean()) <= calibration
    assert evaluate_holdout(result, label).area_under_roc == pytest.approx(
        auc, abs=0.001
    )


def test_holdout_labels_do_not_leak_into_scores(spark, small):
    orders = current_orders(RAW_ORDERS.read(spark, small))
    customers = current_customers(RAW_CUSTOMERS.read(spark, small))
    is_holdout = F.col("order_date") >= QUARTER[0]
    relabeled_orders = orders.withColumn(
        "status_code", F.when(is_holdout, "ANNULE").otherwise(F.col("status_code"))
    )

    def get_scores(df):
        return {row[0]: row.score for row in df.collect()}

    assert get_scores(
        repeat_purchase_scores(orders.filter(~is_holdout), *QUARTER)
    ) == pytest.approx(get_scores(repeat_purchase_scores(orders, *QUARTER)))
    assert get_scores(
        cancellation_scores(relabeled_orders, customers, QUARTER[0])
    ) == pytest.approx(get_scores(cancellation_scores(orders, customers, QUARTER[0])))


@pytest.mark.parametrize("outcome", [False, True])
def test_single_class_training_data_predicts_that_class(spark, outcome):
    df = spark.range(5).withColumn("happened", F.lit(outcome))
    scored_df = score_with_logistic_model(df, df, "happened", ["id"])
    assert rows_of(scored_df, "score") == [(float(outcome),)] * 5


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    forecast_start = on("06-03")

    def get_base_revenue(day, scale):
        return scale * (30 if day.weekday() < 5 else 10)

    rows = []
    for offset in range(-70, 28):
        day = forecast_start + timedelta(days=offset)
        factor = 9 if offset == -3 or offset >= 0 else 1
        rows += [
            (scale, day, Decimal(factor * get_base_revenue(day, scale)))
            for scale in (1, 2)
        ]
    orders = literal_table(
        spark, rows, "customer_id int, order_date date, amount decimal(18,2)"
    )
    customers = literal_table(spark, [(2, "FR")], "customer_id int, country string")

    forecasts = revenue_forecast(orders, customers, forecast_start)
    results = forecasts.collect()
    assert len(results) == 2 * 28
    for row in results:
        assert row.forecast == pytest.approx(
            get_base_revenue(row.forecast_date, 2 if row.country else 1)
        )
    expected_error = 8 * sum(row.forecast for row in results)
    assert evaluate_forecast(forecasts).forecast == pytest.approx(expected_error)


@pytest.mark.parametrize(("tables", "most"), [("medium", 1.0), ("large", 0.9)])
def test_forecast_outperforms_mean_baseline(spark, request, tables, most):
    data_dir = request.getfixturevalue(tables)
    _, baseline = run_sql(
        data_dir,
        f"""
        SELECT country, sum(amount) / 28 FROM {ORDERS} LEFT JOIN {CUSTOMERS} USING (customer_id)
        WHERE order_date BETWEEN '2024-05-06' AND '2024-06-02' GROUP BY 1
        """,
    )
    rows = run_and_validate_query(spark, data_dir, "revenue_forecast").collect()
    error = sum(abs(row.forecast - float(row.actual)) for row in rows)
    baseline_error = sum(
        abs(dict(baseline).get(row.country, 0) - float(row.actual)) for row in rows
    )
    assert error < most * baseline_error
    assert get_latest_metrics(spark, "revenue_forecast")["forecast"] == pytest.approx(
        error
    )


def get_latest_metrics(spark, model, path=None):
    metrics = (
        read_model_metrics(spark, path)
        .filter(F.col("model") == model)
        .orderBy("measured_at")
    )
    return dict(metrics.select("measure", "value").collect())


@pytest.mark.parametrize("model", ["repeat_purchase", "cancellation_risk"])
def test_classifier_saves_holdout_metrics(spark, small, tmp_path, model):
    query = getattr(queries, f"{model}_model")
    scores = rows_of(query(spark, small, scorecard=str(tmp_path)), "score")
    metrics = get_latest_metrics(spark, model, str(tmp_path))
    assert metrics["rows"] == len(scores) and 0 < metrics["area_under_roc"] <= 1
    assert metrics["mean_score"] == pytest.approx(np.mean(scores))


def test_every_model_is_tested():
    assert discover_queries(queries).keys() == {
        *EXPECTED_SQL,
        "customer_month_anomalies",
    }


def test_outcome_probabilities_handles_many_statuses(spark):
    statuses = spark.range(1500).selectExpr(
        "string(id) AS status_code", "id < 2 AS is_terminal"
    )
    transitions = [("5", "0"), ("5", "1"), ("5", "1"), ("5", "1"), ("7", "5")]
    transitions = literal_table(
        spark, transitions, "from_status string, to_status string"
    )
    probabilities = rows_of(outcome_probabilities(transitions, statuses))
    assert len(probabilities) == 1498 * 2
    expected = [
        (status, *outcome) for status in "57" for outcome in (("0", 0.25), ("1", 0.75))
    ]
    assert [row for row in probabilities if row[2]] == expected


def test_flags_injected_anomalies_but_not_stable_high_volume_customer(spark):
    rng = random.Random(2)
    metrics = {
        (customer, month): [
            rng.randint(2, 4),
            rng.randint(40, 90),
            int(rng.random() < 0.3),
        ]
        for customer in range(100)
        for month in range(1, 13)
    }
    for month in range(1, 13):
        metrics[0, month] = [900 + month, 60, 90]
    expected = {(1, 3): "orders", (2, 4): "basket", (3, 5): "cancellations"}
    metrics |= {
        (1, 3): [60, 60, 4],
        (2, 4): [3, 9000, 0],
        (3, 5): [4, 60, 4],
        (4, 6): [3, None, 0],
    }

    monthly_df = literal_table(
        spark,
        [
            (customer, on(f"{month:02}-01"), *row)
            for (customer, month), row in metrics.items()
        ],
        "customer_id int, month_start date, order_count int, avg_basket int, cancelled_count int",
    )
    scored = customer_month_anomalies(monthly_df).collect()
    assert len(scored) == len(metrics)
    anomalies = (row for row in scored if row.is_anomaly)
    actual = {
        (row.customer_id, row.month_start.month): row.unusual_trait for row in anomalies
    }
    assert actual == expected


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_customer_month_anomaly_rate_is_low(spark, request, tables):
    rows = queries.customer_month_anomalies(
        spark, request.getfixturevalue(tables)
    ).collect()
    assert all(math.isfinite(row.anomaly_score) for row in rows)
    assert sum(row.is_anomaly for row in rows) <= 0.03 * len(rows)


def test_absorption_probability_is_zero_for_closed_cycles_and_dead_ends():
    # State 0 transitions to the closed cycle 1-2, the dead end 3, or the terminal state 4.
    counts = np.zeros((5, 5))
    counts[0, [1, 3, 4]] = 1, 1, 2
    counts[1, 2] = counts[2, 1] = counts[4, 0] = 1
    probabilities = absorption_probabilities(counts, terminal=np.arange(5) == 4)
    assert probabilities[:4, 4].tolist() == [0.5, 0, 0, 0]


@pytest.fixture
def observing(spark):
    session = spark.newSession()
    observation = Observation()
    session.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    return session


def test_repeat_purchase_scoring_in_session_with_observed_metrics(observing):
    # Customers with even IDs order every month; those with odd IDs only in the first month.
    orders = observing.range(240).filter("id % 2 = 0 OR id < 20")
    orders = orders.selectExpr(
        "id % 20 AS customer_id",
        "add_months(DATE '2023-07-05', int(id DIV 20)) AS order_date",
    )
    scored = repeat_purchase_scores(orders, *QUARTER).collect()
    assert len(scored) == 20 and all((row.score > 0.5) == row.bought for row in scored)


def test_cancellation_scoring_in_session_with_observed_metrics(observing):
    orders = observing.range(240).selectExpr(
        "id AS order_id",
        "id % 20 AS customer_id",
        "add_months(DATE '2023-07-05', int(id DIV 20)) AS order_date",
        "CAST(10 AS decimal(18,2)) AS amount",
        "if(id % 2 = 0, 'ANNULE', 'LIVRE') AS status_code",
    )
    customers = observing.range(20).selectExpr(
        "id customer_id", "if(id % 2 = 0, 'A', 'B') country"
    )
    scored = cancellation_scores(orders, customers, QUARTER[0]).collect()
    assert len(scored) == 60 and all(
        (row.score > 0.5) == row.cancelled for row in scored
    )
