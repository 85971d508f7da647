"""Queries that apply each generic operator to the landing tables in `data_dir`.

Use them to inspect the effect of a single load step. Where a step needs a target table, the rows
that landed before today are used as the target.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions import text
from tierhouse.functions.numbers import AMOUNT_TYPE
from tierhouse.operators import cleanse, incremental, partitions, versions
from tierhouse.operators.stacking import union_with_label
from tierhouse.plans.bronze import refresh_bronze
from tierhouse.plans.silver import filter_valid_orders, clean_customers, current_orders
from tierhouse.plans.warehouse import Warehouse, bronze_table
from tierhouse.run import REPORT_DATE, RunContext
from tierhouse.sources.landing import (
    EVENTS,
    RAW_CUSTOMERS,
    RAW_ORDERS,
    STATUS_LIST,
    landed_before,
)


def stamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add audit columns (load timestamp and run ID) for a new run to every customer row."""
    return cleanse.stamp_audit(RAW_CUSTOMERS.read(spark, data_dir), RunContext())


def day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the Bronze day partition columns, derived from `updated_at`, to each order row."""
    return partitions.add_day_partitions(RAW_ORDERS.read(spark, data_dir), "updated_at")


def month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the Gold month partition columns, derived from `order_date`, to each order row."""
    return partitions.add_month_partitions(
        RAW_ORDERS.read(spark, data_dir), "order_date"
    )


def reject_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop order rows with a missing customer ID or amount."""
    return cleanse.reject_incomplete(
        RAW_ORDERS.read(spark, data_dir), ["customer_id", "amount"]
    )


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw amount alongside its parsed numeric value."""
    amounts = RAW_ORDERS.read(spark, data_dir).selectExpr(
        "order_id", "amount AS amount_text", "amount"
    )
    return cleanse.conform_types(amounts, {"amount": AMOUNT_TYPE})


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and upper-case the name and country of every customer row."""
    normalized_cols = (
        text.normalize_text(column).alias(column) for column in ("name", "country")
    )
    return RAW_CUSTOMERS.read(spark, data_dir).select("customer_id", *normalized_cols)


def normalize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lower-case the email of every customer row."""
    customers = RAW_CUSTOMERS.read(spark, data_dir)
    return customers.select("customer_id", text.normalize_email("email").alias("email"))


def mask_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the email of every customer row."""
    customers = RAW_CUSTOMERS.read(spark, data_dir)
    return customers.select(
        "customer_id", text.mask_email("email").alias("email_masked")
    )


def trailing_days(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return the order rows updated on or after the date seven days before `today`."""
    return partitions.filter_trailing_days(
        RAW_ORDERS.read(spark, data_dir), "updated_at", 7, today
    )


def select_partition(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Write orders to a day-partitioned Bronze table and read back only the current month."""
    table = Warehouse.scratch(spark)[bronze_table("landed_orders", RAW_ORDERS.columns)]
    refresh_bronze(RAW_ORDERS.read(spark, data_dir), table, RunContext())
    month_df = partitions.select_partition(table.read(), today.year, today.month)
    return month_df.drop(*cleanse.AUDIT_COLUMNS)


def enrich_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw status alongside its normalised code and its label."""
    orders = RAW_ORDERS.read(spark, data_dir).select("order_id", "status")
    statuses = STATUS_LIST.read(spark, data_dir)
    return cleanse.enrich_lookup(
        orders, statuses, "status", "status_code", "status_label"
    )


def join_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join current orders to each customer's current name and country."""
    raw_orders = RAW_ORDERS.read(spark, data_dir)
    orders = current_orders(raw_orders, through="amount")
    customers = clean_customers(RAW_CUSTOMERS.read(spark, data_dir)).drop("landed_at")
    joined = versions.join_current_dimension(
        orders, customers, "customer_id", keys_like=raw_orders
    )
    return joined.drop("email")


def high_watermark(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return, for each landing table, the watermark from which today's run resumes."""
    watermarks = {
        source.name: landed_before(source.read(spark, data_dir), today).agg(
            incremental.high_watermark("updated_at").alias("watermark")
        )
        for source in (RAW_ORDERS, RAW_CUSTOMERS)
    }
    return union_with_label(watermarks, "table_name")


def incremental_slice(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return the order rows selected by today's incremental run.

    Rows flagged `before_watermark` are needed only because whole day partitions are overwritten.
    """
    orders = RAW_ORDERS.read(spark, data_dir)
    target = landed_before(orders, today)
    watermark = target.agg(incremental.high_watermark("updated_at")).scalar()
    return (
        incremental.incremental_slice(orders, target)
        .withColumn("watermark", watermark)
        .withColumn("before_watermark", F.expr("updated_at < watermark"))
        .withColumn("is_new", F.col("landed_at") >= today)
        .drop("landed_at")
    )


def open_months(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return the order rows dated in months that are still open as of `today`."""
    orders = RAW_ORDERS.read(spark, data_dir)
    return incremental.open_months(
        orders, landed_before(orders, today), "order_date", "order_date"
    )


def affected_business_partitions(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return all rows for order dates with a recent change, so those partitions can be rebuilt."""
    orders = RAW_ORDERS.read(spark, data_dir)
    affected = incremental.affected_partitions(
        orders, landed_before(orders, today), "order_date"
    )
    return partitions.add_day_partitions(affected.drop("landed_at"), "order_date")


def changed_months(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """List the business months that Gold must recompute because an order or a customer changed."""
    orders = filter_valid_orders(RAW_ORDERS.read(spark, data_dir))
    customers = clean_customers(RAW_CUSTOMERS.read(spark, data_dir))

    def get_changed_keys(df: DataFrame, key: str) -> DataFrame:
        return incremental.incremental_slice(df, landed_before(df, today)).select(key)

    changed_keys = {
        "changed_orders": get_changed_keys(orders, "order_id"),
        "changed_customers": get_changed_keys(customers, "customer_id"),
    }
    return incremental.changed_months(orders, "order_date", changed_keys)


def latest_event_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each user and event type."""
    events = EVENTS.read(spark, data_dir)
    return versions.deduplicate_latest(
        events,
        ["user_id", "event_type"],
        "ts",
        tie_breakers=["event_id", "value", "props"],
    )


def first_seen_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the date of each customer's earliest version as a stable partition date."""
    customers = RAW_CUSTOMERS.read(spark, data_dir).drop("landed_at")
    first_seen_df = versions.first_seen_date(customers, ["customer_id"])
    return partitions.add_day_partitions(first_seen_df, "first_seen_date")
