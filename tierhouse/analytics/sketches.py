"""Approximate metrics that are non-additive across periods, computed from mergeable sketches."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import month_start
from tierhouse.functions.numbers import AMOUNT_TYPE
from tierhouse.functions.sketches import distinct_sketch, merge_salt
from tierhouse.operators.cleanse import reject_incomplete
from tierhouse.operators.partitions import Grain, add_month_partitions
from tierhouse.sources.table import TableSpec

DAILY_BUYER_SKETCHES = TableSpec(
    "daily_buyer_sketches",
    "order_date date, order_count bigint, buyers binary",
    layer="gold",
    time_column="order_date",
    grain=Grain.MONTH,
    description="Per order date, the orders and a HyperLogLog sketch of their buyers",
)

# A KLL sketch of this size has a normalised rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 16_384


def daily_buyer_sketches(orders_df: DataFrame) -> DataFrame:
    """Build `DAILY_BUYER_SKETCHES` from current orders with a non-null order date."""
    return add_month_partitions(
        reject_incomplete(orders_df, ["order_date"])
        .groupBy("order_date", merge_salt())
        .agg(
            F.count("*").alias("orders"), distinct_sketch("customer_id").alias("sketch")
        )
        .groupBy("order_date")
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_union_agg("sketch").alias("buyers"),
        ),
        "order_date",
    )


def estimate_distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, monthly, yearly and all-time distinct buyers from daily sketches."""
    periods_df = sketches_df.selectExpr(
        """
        stack(4,
            'day', order_date,
            'month', trunc(order_date, 'month'),
            'year', trunc(order_date, 'year'),
            'all', NULL
        ) AS (grain, period_start)
        """,
        "order_count",
        "buyers",
    )
    return periods_df.groupBy("grain", "period_start").agg(
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
    )


def estimate_basket_quantiles(
    orders_df: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of non-null amounts per order month, as columns such as `p50`.

    The sketch stores integer cents, so every estimate is an amount present in the input.
    """
    cents = (F.col("amount") * 100).cast("bigint")

    def estimate_percentile(percentile: int) -> Column:
        estimate = F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100))
        return (estimate * Decimal("0.01")).cast(AMOUNT_TYPE).alias(f"p{percentile}")

    return (
        reject_incomplete(orders_df, ["order_date", "amount"])
        .groupBy(month_start("order_date").alias("month_start"), merge_salt())
        .agg(
            F.count("*").alias("orders"),
            F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("month_start")
        .agg(
            F.sum("orders").alias("order_count"),
            F.kll_merge_agg_bigint("sketch").alias("sketch"),
        )
        .select("month_start", "order_count", *map(estimate_percentile, percentiles))
    )
