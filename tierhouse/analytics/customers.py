"""Customer reports: activity, loyalty, history and duplicate accounts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.numbers import (
    GRAND_TOTAL_TYPE,
    rounded_mean,
    rounded_percent,
    sum_or_zero,
)
from tierhouse.functions.text import is_email_address
from tierhouse.operators.cleanse import reject_incomplete
from tierhouse.operators.components import connected_components
from tierhouse.operators.intervals import build_state_intervals
from tierhouse.operators.joins import salted_join
from tierhouse.operators.ranks import rank_distinct_values
from tierhouse.plans.silver import deduplicate_customer_versions
from tierhouse.scratch import cut_lineage


def active_customers(
    customers: DataFrame, orders: DataFrame, as_of: date, lookback_months: int = 12
) -> DataFrame:
    """Return customers with an order of any status in the `lookback_months` ending on `as_of`."""
    start_date = F.add_months(F.date_add(F.lit(as_of), 1), -lookback_months)
    recent_orders = orders.filter(F.col("order_date").between(start_date, as_of))
    return customers.join(
        recent_orders.select("customer_id").distinct(), "customer_id", "left_semi"
    )


def customer_loyalty(monthly_metrics: DataFrame) -> DataFrame:
    """Aggregate monthly metrics into lifetime metrics per customer, excluding null months.

    Ratios are computed from the totals to avoid averaging monthly averages.
    """
    order_count = F.sum("order_count")
    active_months = F.count("*")
    revenue = F.sum("revenue")
    return (
        reject_incomplete(monthly_metrics, ["month_start"])
        .groupBy("customer_id")
        .agg(
            order_count.alias("order_count"),
            active_months.alias("active_months"),
            revenue.alias("revenue"),
            rounded_mean(revenue, order_count).alias("avg_basket"),
            rounded_mean(order_count, active_months).alias("orders_per_month"),
            rounded_percent(F.sum("cancelled_count"), order_count).alias(
                "cancellation_pct"
            ),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        )
    )


def recency_frequency_revenue(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute recency in days, order count and revenue per customer, excluding null order dates."""
    return (
        reject_incomplete(orders, ["order_date"])
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("order_count"),
            sum_or_zero("amount").alias("revenue"),
        )
    )


def rfm_scores(buyers: DataFrame, levels: int = 5) -> DataFrame:
    """Score each metric from `recency_frequency_revenue` on a scale of 1 to `levels`.

    The score is 1 + floor(`levels` * fraction of buyers with a strictly worse value), so ties get
    the same score. Instead of ranking every buyer, this collects the exact lower threshold of
    each score and compares buyers against that small set of thresholds.
    """
    buyers = cut_lineage(buyers)
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "revenue_score": F.col("revenue"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    thresholds = (
        rank_distinct_values(metric_values, ["measure"], "merit", bucket_width=1000)
        .groupBy("measure", F.expr(f"1 + {levels} * smaller DIV group_size AS score"))
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def build_score_column(metric: str) -> Column:
        score = F.lit(1)
        for threshold in sorted(row for row in thresholds if row.measure == metric):
            score = F.when(
                metrics[metric] >= threshold.merit, threshold.score
            ).otherwise(score)
        return score

    return buyers.withColumns(
        {metric: build_score_column(metric) for metric in metrics}
    )


def cohort_retention(monthly_metrics: DataFrame) -> DataFrame:
    """Compute customer retention and revenue by first-order month and months elapsed since then."""
    cohort_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    months_since = F.months_between("month_start", "cohort_month").cast("int")
    activity = (
        reject_incomplete(monthly_metrics, ["month_start"])
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active"),
            sum_or_zero("revenue", GRAND_TOTAL_TYPE).alias("revenue"),
        )
    )
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        F.col("active").alias("active_customers"),
        rounded_percent(F.col("active"), cohort_size).alias("retention_pct"),
        "revenue",
    )


def history_intervals(customer_versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from cleaned customer versions, one row per attribute change."""
    tracked_columns = ["name", "email", "country"]
    versions = deduplicate_customer_versions(customer_versions)
    return build_state_intervals(
        versions, ["customer_id"], "updated_at", tracked_columns
    ).selectExpr(
        "customer_id",
        "int(version_number) AS version_number",
        *tracked_columns,
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def duplicate_clusters(customer_versions: DataFrame) -> DataFrame:
    """Cluster accounts that have ever shared an email address, directly or transitively.

    Expects cleaned versions. Each account is assigned its cluster's minimum customer ID and
    size. Accounts sharing an email are linked only to the lowest ID among them, so the edge count
    stays linear rather than quadratic, even for a placeholder email used by millions.
    """
    customer_emails = customer_versions.filter(is_email_address("email")).select(
        "email", "customer_id"
    )
    shared_emails = (
        customer_emails.groupBy("email")
        .agg(
            F.min("customer_id").alias("first_user"),
            F.max("customer_id").alias("last_user"),
        )
        .filter("first_user < last_user")
    )
    edges = salted_join(customer_emails, shared_emails, ["email"])
    non_root_members = connected_components(edges, "customer_id", "first_user").toDF(
        "customer_id", "cluster_id"
    )

    members = (
        customer_versions.select("customer_id")
        .distinct()
        .join(non_root_members, "customer_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))
    )
    sizes = non_root_members.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members_with_size = salted_join(
        members, sizes, ["cluster_id"], "left", keys_like=non_root_members
    )
    return members_with_size.fillna({"cluster_size": 1})
