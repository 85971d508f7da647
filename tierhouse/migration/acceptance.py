"""Acceptance checks for the cutover from the legacy system to the warehouse."""

from dataclasses import astuple, dataclass
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.numbers import TOTAL_TYPE, sum_or_zero
from tierhouse.migration.baseline import Baseline
from tierhouse.operators.stacking import union_with_label
from tierhouse.sources.landing import RAW_ORDERS
from tierhouse.sources.literals import literal_table


@dataclass(frozen=True)
class Threshold:
    """An indicator passes if its gap is zero or below `limit_pct`; otherwise `action` applies."""

    indicator: str
    limit_pct: Decimal
    action: str


# Migration acceptance thresholds, as a percentage of the legacy system's value.
BRONZE_ROWS = Threshold("bronze_rows", Decimal(0), "block")
SILVER_ROWS = Threshold("silver_rows", Decimal("0.5"), "investigate")
DISTINCT_CUSTOMERS = Threshold("distinct_customers", Decimal(0), "block")
DAILY_REVENUE = Threshold("daily_revenue", Decimal("0.01"), "investigate")
THRESHOLDS = (BRONZE_ROWS, SILVER_ROWS, DISTINCT_CUSTOMERS, DAILY_REVENUE)

# Number of consecutive business days that must pass the checks before cutover.
SIGNOFF_DAYS = 5


def gap_pct(baseline: Column, candidate: Column) -> Column:
    """The unrounded gap in percent of the baseline; against a zero baseline, 0 or 100."""
    return (
        F.when(baseline == candidate, 0.0)
        .when(baseline == 0, 100.0)
        .otherwise(
            F.abs((baseline - candidate).cast("double") * 100 / baseline.cast("double"))
        )
    )


def is_within_threshold(
    baseline: Column, candidate: Column, limit_pct: Column | Decimal
) -> Column:
    """Check whether the gap is zero or below `limit_pct`, using exact decimal arithmetic."""
    difference = F.abs(baseline - candidate)
    return (difference == 0) | (difference * 100 < F.abs(baseline) * limit_pct)


def acceptance_report(
    baseline: Baseline,
    bronze_orders: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Return the maximum `gap_pct`, `breaches` and `verdict` for each of the four indicators.

    `orders` must hold the current orders. Revenue is compared for every date present on either
    side; the three counts are compared as overall totals.
    """

    def select_metric(
        df: DataFrame, threshold: Threshold, value_sql: str, day_sql: str = "NULL"
    ) -> DataFrame:
        indicator = f"'{threshold.indicator}' AS indicator"
        return df.selectExpr(
            indicator, f"date({day_sql}) AS day", f"{value_sql} AS value"
        )

    loads = baseline.loads.filter(F.col("source_table") == RAW_ORDERS.name)
    baseline_metrics = (
        select_metric(loads, BRONZE_ROWS, "sum(row_count)"),
        select_metric(baseline.orders, SILVER_ROWS, "count(*)"),
        select_metric(
            baseline.customers, DISTINCT_CUSTOMERS, "count(DISTINCT customer_id)"
        ),
        select_metric(baseline.sales, DAILY_REVENUE, "revenue", day_sql="date_ref"),
    )
    daily_totals = orders.groupBy("order_date").agg(
        F.expr("count(*) orders"), F.expr("sum(amount) total")
    )
    candidate_metrics = (
        select_metric(bronze_orders, BRONZE_ROWS, "count(*)"),
        select_metric(customers, DISTINCT_CUSTOMERS, "count(DISTINCT customer_id)"),
        # Derive both metrics from one plan branch so the current orders are computed only once.
        daily_totals.selectExpr(
            f"stack(2, '{SILVER_ROWS.indicator}', NULL, CAST(orders AS {TOTAL_TYPE}),"
            f" '{DAILY_REVENUE.indicator}', order_date, total)"
        ),
    )
    sides = {
        "old": reduce(DataFrame.union, baseline_metrics),
        "new": reduce(DataFrame.union, candidate_metrics),
    }
    comparisons = (
        union_with_label(sides, "side")
        .filter(F.isnotnull("day") | (F.col("indicator") != DAILY_REVENUE.indicator))
        .groupBy("indicator", "day")
        .agg(
            *(
                sum_or_zero(F.expr(f"if(side = '{side}', value, 0)")).alias(side)
                for side in sides
            )
        )
    )
    thresholds = literal_table(
        orders.sparkSession,
        map(astuple, THRESHOLDS),
        "indicator string, limit_pct decimal(7,4), action string",
    )
    baseline_value = F.col("old")
    candidate_value = F.col("new")
    return (
        thresholds.join(comparisons, "indicator", "left")
        .groupBy("indicator", "action")
        .agg(
            F.zeroifnull(F.max(gap_pct(baseline_value, candidate_value))).alias(
                "gap_pct"
            ),
            F.count_if(
                ~is_within_threshold(
                    baseline_value, candidate_value, F.col("limit_pct")
                )
            ).alias("breaches"),
        )
        .selectExpr(
            "indicator",
            "gap_pct",
            "breaches",
            "if(breaches = 0, 'pass', action) verdict",
        )
    )


def parallel_run_signoff(
    baseline: Baseline, orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Check order volume and revenue for each business day (Monday to Friday) of the parallel run.

    `streak` counts consecutive passing business days, and `ready` is true where the streak is
    long enough for cutover.
    """
    candidate = orders.selectExpr(
        "stack(2, to_date(updated_at), 1, NULL, order_date, 0, amount)"
        " AS (business_date, new_rows, new_revenue)"
    )
    sides = {
        "orders": baseline.orders.selectExpr(
            "date_partition AS business_date", "1 AS old_rows"
        ),
        "sales": baseline.sales.selectExpr(
            "date_ref AS business_date", "revenue AS old_revenue"
        ),
        "candidate": candidate,
        "calendar": orders.sparkSession.range(1).select(
            F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias(
                "business_date"
            )
        ),
    }
    business_date = F.col("business_date")
    volumes = sum_or_zero("old_rows"), sum_or_zero("new_rows")
    revenues = sum_or_zero("old_revenue"), sum_or_zero("new_revenue")
    passed = is_within_threshold(*volumes, SILVER_ROWS.limit_pct) & is_within_threshold(
        *revenues, DAILY_REVENUE.limit_pct
    )
    daily_results = (
        union_with_label(sides, "side")
        .filter(
            business_date.between(start_date, end_date) & (F.weekday(business_date) < 5)
        )
        .groupBy(business_date)
        .agg(
            gap_pct(*volumes).alias("volume_gap_pct"),
            gap_pct(*revenues).alias("revenue_gap_pct"),
            passed.alias("passed"),
        )
    )

    # An unpartitioned window is safe here: there is only one row per day of the parallel run.
    date_window = Window.orderBy(business_date)
    last_failure = F.max(F.expr("if(passed, 0, _number)")).over(date_window)
    return (
        daily_results.withColumn("_number", F.row_number().over(date_window))
        .withColumn("streak", F.col("_number") - last_failure)
        .withColumn("ready", F.col("streak") >= SIGNOFF_DAYS)
        .drop("_number")
    )
