"""Recent load summaries and reconciliation checks between layers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import month_start
from tierhouse.functions.numbers import GRAND_TOTAL_TYPE, sum_or_zero
from tierhouse.operators.joins import having_keys
from tierhouse.operators.partitions import Grain, select_partition, filter_trailing_days

_DAY_PARTITION_COLUMNS = Grain.DAY.columns


def recent_loads(
    bronze: DataFrame, as_of: date, days: int = 1, load_time: str = "_loaded_at"
) -> DataFrame:
    """Count rows per day partition loaded since the start of the day `days` before `as_of`."""
    return (
        filter_trailing_days(bronze, load_time, days, as_of)
        .groupBy(*_DAY_PARTITION_COLUMNS)
        .agg(F.count("*").alias("row_count"), F.max(load_time).alias("last_loaded_at"))
        .orderBy(*_DAY_PARTITION_COLUMNS)
    )


def layer_key_delta(
    bronze: DataFrame, silver: DataFrame, key: str, as_of: date
) -> DataFrame:
    """Count distinct keys per Bronze day partition in the month of `as_of`.

    Keys found in any Silver partition count as `silver_keys`, and the rest as `rejected_keys`.
    """
    bronze_keys = select_partition(bronze, as_of.year, as_of.month).select(
        *_DAY_PARTITION_COLUMNS, key
    )
    silver_keys = (
        having_keys(silver.select(key), bronze_keys.select(key))
        .toDF("_kept")
        .distinct()
    )
    return (
        bronze_keys.distinct()
        .join(silver_keys, F.col(key) == F.col("_kept"), "left")
        .groupBy(*_DAY_PARTITION_COLUMNS)
        .agg(F.count(key).alias("bronze_keys"), F.count("_kept").alias("silver_keys"))
        .withColumn("rejected_keys", F.expr("bronze_keys - silver_keys"))
        .orderBy(*_DAY_PARTITION_COLUMNS)
    )


def reconcile_gold_totals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return daily and monthly Gold totals per month, and the gap caused by unknown customers."""
    customer_totals = orders.groupBy(
        month_start("order_date").alias("month_start"), "customer_id"
    ).agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"))
    known_customers = customers.selectExpr("customer_id", "true AS known").distinct()
    return (
        customer_totals.join(known_customers, "customer_id", "left")
        .groupBy("month_start")
        .agg(
            F.sum("orders").alias("daily_orders"),
            sum_or_zero("revenue", GRAND_TOTAL_TYPE).alias("daily_revenue"),
            F.expr("sum(if(known, orders, 0)) AS monthly_orders"),
            sum_or_zero(F.expr("if(known, revenue, 0)"), GRAND_TOTAL_TYPE).alias(
                "monthly_revenue"
            ),
            F.expr("count_if(known IS NULL) AS unknown_customers"),
            sum_or_zero(F.expr("if(known, 0, revenue)"), GRAND_TOTAL_TYPE).alias(
                "unknown_revenue"
            ),
        )
    )
