"""Predefined reports computed from the landing tables in `data_dir` without persisting the layers.

The underlying functions take DataFrames, so they can also run against a stored warehouse.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.analytics import customers, lifecycle, sales, sketches
from tierhouse.functions.text import mask_email
from tierhouse.plans.gold import customer_monthly, daily_sales
from tierhouse.plans.silver import (
    clean_customers,
    clean_orders,
    current_customers,
    current_orders,
    get_latest_matching_orders,
)
from tierhouse.plans.warehouse import Warehouse
from tierhouse.run import REPORT_DATE
from tierhouse.sources.landing import RAW_CUSTOMERS, RAW_ORDERS, STATUS_LIST


def _read_current_orders(
    spark: SparkSession, data_dir: str, through: str = "status_code"
) -> DataFrame:
    return current_orders(RAW_ORDERS.read(spark, data_dir), through)


def _build_customer_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    customers_df = current_customers(RAW_CUSTOMERS.read(spark, data_dir))
    return customer_monthly(_read_current_orders(spark, data_dir), customers_df)


def _read_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_customers(RAW_CUSTOMERS.read(spark, data_dir))


def revenue_trend(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return dashboard metrics for the last 30 days: orders, revenue, basket and cancellations."""
    is_recent = F.col("order_date") >= today - timedelta(days=sales.TREND_DAYS)
    orders = get_latest_matching_orders(
        clean_orders(RAW_ORDERS.read(spark, data_dir)), is_recent
    )
    return sales.revenue_trend(daily_sales(orders), today)


def sales_moving_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trailing one-week, four-week and month-to-date revenue, and year-over-year growth."""
    return sales.moving_trend(daily_sales(_read_current_orders(spark, data_dir)))


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose orders, revenue or cancellation rate deviate sharply from recent weeks."""
    return sales.daily_anomalies(daily_sales(_read_current_orders(spark, data_dir)))


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten customers by revenue per country and month."""
    return sales.top_customers_by_country(_build_customer_monthly(spark, data_dir))


def country_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, buyers and revenue by country and month, with subtotals and a grand total."""
    return sales.country_rollup(_build_customer_monthly(spark, data_dir))


def sales_by_country_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly revenue to each customer's country at the time of the order."""
    return sales.sales_by_country_at_order_time(
        _read_current_orders(spark, data_dir, through="amount"),
        _read_customer_versions(spark, data_dir),
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each month's corrections restate the revenue of past order months."""
    return lifecycle.revenue_restatement(RAW_ORDERS.read(spark, data_dir))


def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and duration of each status transition in the order funnel."""
    statuses = STATUS_LIST.read(spark, data_dir)
    transitions = lifecycle.status_transitions(
        RAW_ORDERS.read(spark, data_dir), statuses
    )
    return lifecycle.transition_times(transitions)


def order_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an open order ends as delivered, cancelled or returned."""
    statuses = STATUS_LIST.read(spark, data_dir)
    transitions = lifecycle.status_transitions(
        RAW_ORDERS.read(spark, data_dir), statuses
    )
    return lifecycle.outcome_probabilities(transitions, statuses)


def open_order_backlog(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Reconstruct the end-of-day open order count and amount for each day of the year to date."""
    versions = RAW_ORDERS.read(spark, data_dir)
    statuses = STATUS_LIST.read(spark, data_dir)
    return lifecycle.open_order_backlog(
        versions, statuses, date(today.year, 1, 1), today
    )


def active_customers(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """List the customers who ordered in the last 12 months, with a pseudonymised email."""
    customers_df = current_customers(RAW_CUSTOMERS.read(spark, data_dir))
    active_df = customers.active_customers(
        customers_df, _read_current_orders(spark, data_dir, "order_date"), today
    )
    masked_email = mask_email("email").alias("email_masked")
    return active_df.select("customer_id", masked_email, "country", "updated_at")


def customer_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's lifetime revenue, basket, purchase frequency and cancellation rate."""
    return customers.customer_loyalty(_build_customer_monthly(spark, data_dir))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Score each buyer in the customer table from 1 to 5 on recency, frequency and revenue."""
    buyers = customers.recency_frequency_revenue(
        _read_current_orders(spark, data_dir, "amount"), today
    )
    customer_ids = RAW_CUSTOMERS.read(spark, data_dir).select("customer_id").distinct()
    return customers.rfm_scores(buyers.join(customer_ids, "customer_id"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of each monthly cohort that orders in each subsequent month."""
    return customers.cohort_retention(_build_customer_monthly(spark, data_dir))


def customer_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 customer history with one validity interval per attribute change."""
    return customers.history_intervals(_read_customer_versions(spark, data_dir))


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that have ever shared an email address, directly or transitively."""
    return customers.duplicate_clusters(_read_customer_versions(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily buyer sketches and merge them to estimate distinct buyers over longer periods."""
    table = Warehouse.scratch(spark)[sketches.DAILY_BUYER_SKETCHES]
    table.full_refresh(
        sketches.daily_buyer_sketches(
            _read_current_orders(spark, data_dir, "order_date")
        )
    )
    return sketches.estimate_distinct_buyers(table.read())


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of basket value per month."""
    return sketches.estimate_basket_quantiles(
        _read_current_orders(spark, data_dir, "amount")
    )
