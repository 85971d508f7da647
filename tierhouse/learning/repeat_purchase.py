"""Repeat purchase prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.learning.classifier import score_with_logistic_model
from tierhouse.scratch import cut_lineage

# Aggregates over a customer's orders before a cutoff, where `age` is the days from order to cutoff.
_FEATURES = {
    "recency": "min(age)",
    "tenure": "max(age)",
    "orders": "count(age)",
    "orders_last_quarter": "count_if(age <= 91)",
    "orders_last_half": "count_if(age <= 182)",
    "orders_last_year": "count_if(age <= 365)",
    "orders_overdue": "try_divide(count(age) * min(age), max(age))",
}


def repeat_purchase_scores(
    orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each prior buyer's purchase probability (`score`) and label (`bought`) for the period.

    The model is trained on the period of equal length just before `first_day`, with features as of
    that period's start. No data from `first_day` onward leaks into features or training labels.
    """
    period_days = (last_day - first_day).days + 1
    cutoffs = F.lit([first_day - timedelta(days=period_days), first_day])
    days_to_cutoff = F.datediff("cutoff", "order_date")
    snapshots = cut_lineage(
        orders.withColumn("cutoff", F.explode(cutoffs))
        .withColumn("age", F.when(days_to_cutoff > 0, days_to_cutoff))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.bool_or(days_to_cutoff.between(1 - period_days, 0)).alias("bought"),
            *(
                F.expr(f"log1p({feature}) AS {name}")
                for name, feature in _FEATURES.items()
            ),
        )
        .filter("recency IS NOT NULL")
    )
    is_train = F.col("cutoff") < first_day
    scored = score_with_logistic_model(
        snapshots.filter(is_train),
        snapshots.filter(~is_train),
        "bought",
        list(_FEATURES),
    )
    return scored.select("customer_id", "score", "bought")
