"""Gold layer: aggregated sales metrics.

Revenue and average basket include orders of every status, even cancelled ones. Orders with an
unparseable amount are counted but excluded from sums and means. Periods without orders have no row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import month_start, timestamp_literal
from tierhouse.functions.numbers import TOTAL_TYPE, rounded_mean, rounded_percent
from tierhouse.operators.partitions import Grain, add_month_partitions
from tierhouse.plans.silver import latest_customers, latest_orders
from tierhouse.run import RunContext

# Status codes referenced by the metrics and business rules.
VALIDATED = "VALIDE"
DELIVERED = "LIVRE"
CANCELLED = "ANNULE"

# Order date and customer: the finest grain that the metrics need.
CUSTOMER_DAY_KEYS = ("order_date", "customer_id")


def compute_order_measures(
    orders: DataFrame, validated: str = VALIDATED, cancelled: str = CANCELLED
) -> DataFrame:
    """Compute each current order's additive, reversible contribution to its customer-day totals.

    Each monetary measure has a count of non-null values, to distinguish a null sum from 0.
    """
    status = F.col("status_code")
    amount = F.col("amount")
    validated_amount = F.when(status == validated, amount).otherwise(0)
    return orders.select(
        *CUSTOMER_DAY_KEYS,
        F.lit(1).alias("order_count"),
        amount.alias("revenue"),
        amount.isNotNull().cast("int").alias("revenue_terms"),
        validated_amount.alias("validated_revenue"),
        validated_amount.isNotNull().cast("int").alias("validated_revenue_terms"),
        status.eqNullSafe(cancelled).cast("int").alias("cancelled_count"),
    )


def sum_by_customer_day(measures: DataFrame) -> DataFrame:
    """Sum measures by order date and customer."""
    sum_exprs = (
        f"CAST(zeroifnull(sum({name})) AS {TOTAL_TYPE if name.endswith('revenue') else 'bigint'}) {name}"
        for name in measures.columns
        if name not in CUSTOMER_DAY_KEYS
    )
    return measures.groupBy(*CUSTOMER_DAY_KEYS).agg(*map(F.expr, sum_exprs))


def aggregate_customer_days(
    orders: DataFrame, validated: str = VALIDATED, cancelled: str = CANCELLED
) -> DataFrame:
    """Aggregate current orders by date and customer; `buyers` is 1 for a non-null customer."""
    customer_days = sum_by_customer_day(
        compute_order_measures(orders, validated, cancelled)
    )
    return customer_days.withColumn("buyers", F.isnotnull("customer_id").cast("bigint"))


def daily_sales(
    orders: DataFrame, validated: str = VALIDATED, cancelled: str = CANCELLED
) -> DataFrame:
    """Aggregate current orders by order date.

    Pre-aggregates by date and customer to avoid skew, so no single task handles all the orders of
    a high-volume day or customer.
    """
    return daily_totals(aggregate_customer_days(orders, validated, cancelled))


def daily_totals(days: DataFrame) -> DataFrame:
    """Compute daily sales from `aggregate_customer_days` output and any signed corrections."""
    order_count = F.sum("order_count")
    cancelled_count = F.sum("cancelled_count")
    totals = days.groupBy("order_date").agg(
        order_count.alias("order_count"),
        F.sum("buyers").alias("customer_count"),
        _sum_money("revenue"),
        _average_basket(),
        _sum_money("validated_revenue"),
        cancelled_count.alias("cancelled_count"),
        rounded_percent(cancelled_count, order_count).alias("cancellation_pct"),
    )
    return totals.filter("order_count > 0")


def customer_monthly(
    orders: DataFrame, customers: DataFrame, cancelled: str = CANCELLED
) -> DataFrame:
    """Aggregate current orders by month and customer, dropping those with no current customer."""
    return aggregate_monthly_totals(
        compute_order_measures(orders, cancelled=cancelled), customers
    )


def aggregate_monthly_totals(measures: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly customer metrics. Each row of `measures` must cover at least one order.

    Aggregating before the join avoids skew: even the largest customer has one row per month.
    """
    metrics = measures.groupBy(
        "customer_id", month_start("order_date").alias("month_start")
    ).agg(
        F.sum("order_count").alias("order_count"),
        _sum_money("revenue"),
        _average_basket(),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("cancelled_count").alias("cancelled_count"),
    )
    customer_attributes = customers.selectExpr(
        "customer_id", "name AS customer_name", "country"
    )
    return customer_attributes.join(metrics, "customer_id")


def _sum_money(measure: str) -> Column:
    return (
        F.when(F.sum(f"{measure}_terms") > 0, F.sum(measure))
        .cast(TOTAL_TYPE)
        .alias(measure)
    )


def _average_basket() -> Column:
    return rounded_mean(F.sum("revenue"), F.sum("revenue_terms")).alias("avg_basket")


def add_gold_columns(df: DataFrame, date_column: str, run: RunContext) -> DataFrame:
    """Add the load timestamp and month partition columns of a stored Gold table."""
    timestamped_df = df.withColumn("_loaded_at", timestamp_literal(run.loaded_at))
    return add_month_partitions(timestamped_df, date_column)


def drop_gold_columns(df: DataFrame) -> DataFrame:
    """Drop the columns added by `add_gold_columns`."""
    return df.drop("_loaded_at", *Grain.MONTH.columns)


def gold_daily_sales(silver_orders: DataFrame, run: RunContext) -> DataFrame:
    """Build the Gold daily sales rows from the latest version of each Silver order."""
    return add_gold_columns(
        daily_sales(latest_orders(silver_orders)), "order_date", run
    )


def gold_customer_monthly(
    silver_orders: DataFrame, silver_customers: DataFrame, run: RunContext
) -> DataFrame:
    """Build the Gold monthly rows from the latest version of each Silver order and customer."""
    metrics = customer_monthly(
        latest_orders(silver_orders), latest_customers(silver_customers)
    )
    return add_gold_columns(metrics, "month_start", run)
