"""Predefined queries that reconcile the landing tables in `data_dir` with the legacy tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.migration import acceptance, compare
from tierhouse.migration.baseline import BASELINE_ORDERS, BASELINE_SALES, Baseline
from tierhouse.plans.silver import filter_valid_orders, current_orders
from tierhouse.run import REPORT_DATE
from tierhouse.sources.landing import RAW_CUSTOMERS, RAW_ORDERS


def _revenue_gaps(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    orders = current_orders(RAW_ORDERS.read(spark, data_dir), through="amount")
    candidate = orders.selectExpr("order_date AS date_ref", "amount AS revenue")
    baseline_sales = BASELINE_SALES.read(spark, data_dir)
    return compare.compare_aggregates(
        baseline_sales, candidate, ["date_ref"], "revenue", how=how
    )


def compare_volumes(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Compare today's row and distinct key counts between the legacy order table and Silver."""
    baseline_today = BASELINE_ORDERS.read(spark, data_dir).filter(
        F.col("date_partition") == today
    )
    # Skip earlier versions, since they cannot supersede a version updated today.
    versions = RAW_ORDERS.read(spark, data_dir).filter(F.col("updated_at") >= today)
    orders = current_orders(versions, through="updated_at")
    candidate_today = orders.filter(F.to_date("updated_at") == today)
    return compare.compare_volumes(baseline_today, candidate_today, "order_id")


def compare_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates on which revenue differs from the legacy system's by more than 0.01%."""
    return _revenue_gaps(spark, data_dir, "inner")


def compare_aggregates_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `compare_aggregates`, but also check dates missing on one side or with baseline <= 0."""
    return _revenue_gaps(spark, data_dir, "full")


def compare_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that are missing on one side, duplicated or in different date partitions."""
    versions = RAW_ORDERS.read(spark, data_dir)
    candidate = filter_valid_orders(versions).withColumn(
        "date_partition", F.to_date("updated_at")
    )
    return compare.compare_keys(
        BASELINE_ORDERS.read(spark, data_dir),
        candidate,
        versions,
        "order_id",
        "date_partition",
    )


def acceptance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the migration against its four thresholds, reporting pass, investigate or block."""
    versions = RAW_ORDERS.read(spark, data_dir)
    return acceptance.acceptance_report(
        Baseline.read(spark, data_dir),
        versions,
        current_orders(versions, through="amount"),
        RAW_CUSTOMERS.read(spark, data_dir),
    )


def parallel_run_signoff(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Check the year-to-date parallel run and flag streaks of five passing business days."""
    orders = current_orders(RAW_ORDERS.read(spark, data_dir), through="amount")
    return acceptance.parallel_run_signoff(
        Baseline.read(spark, data_dir), orders, date(today.year, 1, 1), today
    )
