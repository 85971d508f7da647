"""Reports on sales over time and by country."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.dates import month_start
from tierhouse.functions.numbers import (
    GRAND_TOTAL_TYPE,
    TOTAL_TYPE,
    percent_of_positive_total,
)
from tierhouse.operators.cleanse import reject_incomplete
from tierhouse.operators.joins import null_safe_join
from tierhouse.operators.partitions import filter_trailing_days
from tierhouse.plans.silver import deduplicate_customer_versions

TREND_DAYS = 30

# A 52-week lag aligns year-over-year comparisons on the same weekday.
_YOY_LAG_DAYS = 364


def revenue_trend(
    daily_df: DataFrame, as_of: date, days: int = TREND_DAYS
) -> DataFrame:
    """Return daily sales metrics for the dashboard, starting `days` days before `as_of`."""
    return (
        filter_trailing_days(daily_df, "order_date", days, as_of)
        .select(
            "order_date", "order_count", "revenue", "avg_basket", "cancellation_pct"
        )
        .orderBy("order_date")
    )


def moving_trend(daily_df: DataFrame) -> DataFrame:
    """Compute 7-day, 28-day and month-to-date revenue and year-over-year growth for each date.

    Rolling windows span calendar days, so days without orders count as zero revenue.
    """
    valid_df = reject_incomplete(daily_df, ["order_date"])
    # Explode each day's revenue into one row per date whose metrics depend on it.
    exploded_df = valid_df.select(
        "order_date",
        F.zeroifnull("revenue").alias("amount"),
        F.explode(F.array_append(F.sequence(F.lit(0), F.lit(27)), _YOY_LAG_DAYS)).alias(
            "age"
        ),
    )
    trend_df = exploded_df.groupBy(
        F.date_add("order_date", "age").alias("order_date")
    ).agg(
        F.expr("max(amount) FILTER (WHERE age = 0) AS revenue"),
        F.expr("sum(amount) FILTER (WHERE age < 7) AS revenue_7d"),
        F.expr("sum(amount) FILTER (WHERE age < 28) AS revenue_28d"),
        F.expr(f"max(amount) FILTER (WHERE age = {_YOY_LAG_DAYS}) AS year_ago_revenue"),
    )
    mtd_window = Window.partitionBy(month_start("order_date")).orderBy("order_date")
    year_ago = F.col("year_ago_revenue")
    return trend_df.filter("revenue IS NOT NULL").select(
        "order_date",
        "revenue",
        "revenue_7d",
        "revenue_28d",
        F.sum("revenue").over(mtd_window).alias("month_to_date"),
        year_ago,
        percent_of_positive_total(F.col("revenue") - year_ago, year_ago).alias(
            "growth_pct"
        ),
    )


def daily_anomalies(
    daily_df: DataFrame,
    lookback_weeks: int = 12,
    min_weeks: int = 8,
    max_z_score: float = 3,
) -> DataFrame:
    """Return z-score outliers in daily order count, revenue and cancellation rate.

    The baseline is the same weekday over the previous `lookback_weeks` weeks, excluding days
    without orders. It must have at least `min_weeks` observations and non-zero variance.
    """
    metrics = ("order_count", "revenue", "cancellation_pct")
    observations_df = (
        reject_incomplete(daily_df, ["order_date"])
        .selectExpr(
            "order_date", *(f"double(zeroifnull({name})) AS {name}" for name in metrics)
        )
        .unpivot("order_date", metrics, "metric", "observed")
    )
    baseline_window = (
        Window.partitionBy("metric", F.weekday("order_date"))
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-7 * lookback_weeks, -1)
    )
    expected = F.avg("observed").over(baseline_window)
    has_variance = F.min("observed").over(baseline_window) < F.max("observed").over(
        baseline_window
    )
    z_score = F.when(
        has_variance & (F.count("observed").over(baseline_window) >= min_weeks),
        (F.col("observed") - expected)
        / F.stddev_samp("observed").over(baseline_window),
    )
    scored_df = observations_df.withColumns({"expected": expected, "z_score": z_score})
    return scored_df.filter(F.round(F.abs("z_score"), 6) > max_z_score)


def top_customers_by_country(monthly_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top customers by revenue per month and country, with their revenue share.

    Spark keeps only `top_n` rows per group in each task before the shuffle, so a skewed country
    is never fully sorted in a single partition.
    """
    group_keys = ["month_start", "country"]
    valid_df = reject_incomplete(monthly_df, ["month_start", "revenue"])
    rank_window = Window.partitionBy(group_keys).orderBy(
        F.desc("revenue"), "customer_id"
    )
    top_customers_df = valid_df.withColumn(
        "position", F.row_number().over(rank_window)
    ).filter(F.col("position") <= top_n)
    totals_df = valid_df.groupBy(group_keys).agg(F.sum("revenue").alias("total"))
    share = percent_of_positive_total(F.col("revenue"), F.col("total")).alias(
        "share_pct"
    )
    return null_safe_join(top_customers_df, totals_df, group_keys).select(
        *group_keys, "position", "customer_id", "customer_name", "revenue", share
    )


def country_rollup(monthly_df: DataFrame) -> DataFrame:
    """Aggregate monthly customer metrics by country and month, with subtotals and a grand total.

    Each customer has one country and one row per month, which avoids a distinct count of buyers:
    count rows within a month, and count only each customer's first month across months.
    """
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    country_month_df = (
        reject_incomplete(monthly_df, ["month_start"])
        .withColumn("is_new", F.col("month_start") == first_month)
        .groupBy("country", "month_start")
        .agg(
            F.count("*").alias("buyers"),
            F.count_if("is_new").alias("new_buyers"),
            *(
                F.sum(name).alias(name)
                for name in ("order_count", "revenue", "cancelled_count")
            ),
        )
    )
    levels = F.lit(["country_month", "country", "month", "total"])
    totals_df = country_month_df.cube("country", "month_start").agg(
        F.get(levels, F.grouping_id().cast("int")).alias("level"),
        F.sum("order_count").alias("order_count"),
        F.expr(
            "if(grouping(month_start) = 0, sum(buyers), sum(new_buyers)) AS customer_count"
        ),
        F.sum("revenue").cast(GRAND_TOTAL_TYPE).alias("revenue"),
        F.sum("cancelled_count").alias("cancelled_count"),
    )
    return totals_df.selectExpr("level", "* EXCEPT (level)")


def sales_by_country_at_order_time(
    orders_df: DataFrame, customer_versions_df: DataFrame
) -> DataFrame:
    """Aggregate current orders by month and the customer's country as of the order date.

    The country comes from the latest cleaned version updated on or before the order date, falling
    back to the earliest version. `moved_orders` counts orders whose customer's current country
    is different.

    Both inputs are pre-aggregated to one row per customer and day and then unioned. This bounds
    each window partition by the number of days and avoids join fan-out.
    """
    country_version = F.struct("updated_at", "country")
    daily_changes_df = (
        deduplicate_customer_versions(customer_versions_df)
        .groupBy("customer_id", F.to_date("updated_at").alias("day"))
        .agg(
            F.min(country_version).alias("opening"),
            F.max(country_version).alias("closing"),
        )
    )
    daily_orders_df = (
        reject_incomplete(orders_df, ["order_date"])
        .groupBy("customer_id", F.col("order_date").alias("day"))
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))
    )

    customer_window = Window.partitionBy("customer_id")
    # An ordered window's default frame includes all rows of the same day, so same-day changes apply.
    last_change = F.max("closing").over(customer_window.orderBy("day"))
    at_order = F.coalesce(last_change, F.min("opening").over(customer_window))
    return (
        daily_orders_df.unionByName(daily_changes_df, allowMissingColumns=True)
        .withColumns(
            {"at_order": at_order, "at_present": F.max("closing").over(customer_window)}
        )
        .filter("orders IS NOT NULL AND at_order IS NOT NULL")
        .groupBy(
            month_start("day").alias("month_start"),
            F.expr("at_order.country AS country"),
        )
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("amount").cast(TOTAL_TYPE).alias("revenue"),
            F.expr(
                "sum(if(at_order.country <=> at_present.country, 0, orders)) AS moved_orders"
            ),
        )
    )
