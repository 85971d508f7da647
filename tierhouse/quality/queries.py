"""Predefined quality checks on the landing tables in `data_dir` and the output of a full load."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.migration.baseline import BASELINE_SALES
from tierhouse.operators.cleanse import conform_types
from tierhouse.operators.partitions import Grain, add_month_partitions, trailing_months
from tierhouse.operators.stacking import union_with_label
from tierhouse.plans.build import dry_run
from tierhouse.plans.silver import filter_valid_orders, clean_customers, current_orders
from tierhouse.plans.warehouse import Warehouse
from tierhouse.quality import checks, rules, suite
from tierhouse.run import REPORT_DATE, RunContext
from tierhouse.sources.landing import RAW_CUSTOMERS, RAW_ORDERS, STATUS_LIST, Landing


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each default check on a dry run of a full load."""
    return suite.quality_report(dry_run(Landing.read(spark, data_dir), RunContext()))


def quarantine_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order rows that a strict Silver load rejects, with the reason for each."""
    table = Warehouse.scratch(spark)[rules.REJECTED_ORDERS]
    table.full_refresh(
        rules.rejected_orders(RAW_ORDERS.read(spark, data_dir).drop("landed_at"))
    )
    return table.read()


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current orders that violate a not-null rule, with the name of the null column."""
    orders = current_orders(RAW_ORDERS.read(spark, data_dir))
    violations = checks.check_not_null(
        orders, "order_id", "customer_id", "amount", "status_code", "updated_at"
    )
    return violations.select(
        "order_id", "column_name", "customer_id", "order_date", "updated_at"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate order keys, both across the whole table and within each `updated_at` day."""
    orders = RAW_ORDERS.read(spark, data_dir).withColumn(
        "partition_date", F.to_date("updated_at")
    )
    duplicates_by_scope = {
        "day": checks.check_unique(orders, ["order_id"], within=["partition_date"]),
        "table": checks.check_unique(orders, ["order_id"]),
    }
    return union_with_label(duplicates_by_scope, "scope")


def check_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order rows whose `customer_id` is null or missing from the raw customers."""
    orders = RAW_ORDERS.read(spark, data_dir).select(
        "order_id", "customer_id", "updated_at"
    )
    return checks.check_orphan_keys(
        orders, "customer_id", RAW_CUSTOMERS.read(spark, data_dir)
    )


def check_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the aggregate periods that have no matching orders, for three comparisons.

    The first compares order dates with `updated_at` days. The other two compare the legacy
    system's postings with order dates, by day and by month.
    """
    orders = current_orders(RAW_ORDERS.read(spark, data_dir), through="order_date")
    days = orders.select("order_date").distinct()
    postings = BASELINE_SALES.read(spark, data_dir)
    coverage_gaps = {
        "daily_vs_modified": checks.check_coverage(
            days, "order_date", orders, "updated_at"
        ),
        "baseline_day": checks.check_coverage(postings, "date_ref", days, "order_date"),
        "baseline_month": checks.check_coverage(
            postings, "date_ref", days, "order_date", Grain.MONTH
        ),
    }
    return union_with_label(coverage_gaps, "binding")


def check_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check Silver's key rejection rates: orders against 5% and 1%, customers against 2%."""
    orders = RAW_ORDERS.read(spark, data_dir)
    customers = RAW_CUSTOMERS.read(spark, data_dir)
    rates = {
        "silver_orders": checks.rejection_rate(
            filter_valid_orders(orders), "order_id", orders, 5, 1
        ),
        "silver_customers": checks.rejection_rate(
            clean_customers(customers), "customer_id", customers, 2
        ),
    }
    return conform_types(
        union_with_label(rates, "table_name"),
        {"max_pct": "int", "loss_pct": "decimal(5,2)"},
    )


def check_partition_not_empty(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """List the empty months among the last 12 of Bronze and Silver, and the last 36 of Gold."""
    raw_orders = RAW_ORDERS.read(spark, data_dir)
    orders = current_orders(raw_orders, through="order_date")
    expectations = {
        "bronze_orders": (add_month_partitions(raw_orders, "updated_at"), 12),
        "silver_orders": (add_month_partitions(orders, "updated_at"), 12),
        "gold_daily_sales": (add_month_partitions(orders, "order_date"), 36),
    }
    empty_months = {
        name: checks.check_partition_not_empty(df, trailing_months(today, month_count))
        for name, (df, month_count) in expectations.items()
    }
    return union_with_label(empty_months, "table_name")


def check_order_date_immutable(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose business date differs between versions."""
    return rules.find_changed_business_dates(
        RAW_ORDERS.read(spark, data_dir), "order_id", "order_date"
    )


def unknown_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List status codes missing from the lookup table, with counts and first/last seen times."""
    return rules.find_unknown_status_codes(
        RAW_ORDERS.read(spark, data_dir), STATUS_LIST.read(spark, data_dir)
    )


def forbidden_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cancellations that occur after delivery, which are source system errors."""
    violations = rules.find_forbidden_transitions(RAW_ORDERS.read(spark, data_dir))
    return violations.selectExpr(
        "order_id", "to_at AS cancelled_at", "from_at AS delivered_at"
    )
