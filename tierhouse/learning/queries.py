"""Predefined models trained on the landing tables in `data_dir`.

Predictive models hold out the most recent period, return actuals alongside predictions, and append
their holdout metrics to the table at `scorecard`; see `scorecard.read_model_metrics`.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.analytics.customers import recency_frequency_revenue
from tierhouse.learning import anomalies, forecast, segments
from tierhouse.learning.cancellation import cancellation_scores
from tierhouse.learning.classifier import evaluate_holdout
from tierhouse.learning.repeat_purchase import repeat_purchase_scores
from tierhouse.learning.scorecard import record_model_metrics
from tierhouse.plans.gold import customer_monthly
from tierhouse.plans.silver import current_customers, current_orders
from tierhouse.run import REPORT_DATE
from tierhouse.sources.landing import RAW_CUSTOMERS, RAW_ORDERS


def _quarter_start(day: date) -> date:
    return date(day.year, day.month - (day.month - 1) % 3, 1)


def customer_segments(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue."""
    orders = current_orders(RAW_ORDERS.read(spark, data_dir), through="amount")
    rfm = recency_frequency_revenue(orders.filter(F.col("order_date") <= today), today)
    return segments.customer_segments(
        rfm.withColumn("revenue", F.expr("greatest(revenue, 0)"))
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    scorecard: str | None = None,
) -> DataFrame:
    """Predict which customers order again in the current quarter from their order history."""
    orders = current_orders(RAW_ORDERS.read(spark, data_dir), through="order_date")
    scored = repeat_purchase_scores(orders, _quarter_start(today), today)
    record_model_metrics(
        spark, "repeat_purchase", evaluate_holdout(scored, "bought"), scorecard
    )
    return scored


def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    scorecard: str | None = None,
) -> DataFrame:
    """Predict order cancellations in the current quarter, training on earlier orders."""
    scored = cancellation_scores(
        current_orders(RAW_ORDERS.read(spark, data_dir)),
        current_customers(RAW_CUSTOMERS.read(spark, data_dir)),
        _quarter_start(today),
    )
    record_model_metrics(
        spark, "cancellation_risk", evaluate_holdout(scored, "cancelled"), scorecard
    )
    return scored


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    scorecard: str | None = None,
) -> DataFrame:
    """Forecast each country's daily revenue for the last four weeks from the preceding weeks."""
    forecasts = forecast.revenue_forecast(
        current_orders(RAW_ORDERS.read(spark, data_dir), through="amount"),
        current_customers(RAW_CUSTOMERS.read(spark, data_dir)),
        first_day=today - timedelta(days=27),
        days=28,
    )
    record_model_metrics(
        spark, "revenue_forecast", forecast.evaluate_forecast(forecasts), scorecard
    )
    return forecasts.drop("flat")


def customer_month_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer-month and flag anomalies across orders, basket and cancellations."""
    monthly = customer_monthly(
        current_orders(RAW_ORDERS.read(spark, data_dir)),
        current_customers(RAW_CUSTOMERS.read(spark, data_dir)),
    )
    return anomalies.customer_month_anomalies(monthly)
