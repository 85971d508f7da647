"""Cancellation prediction for new orders."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.dates import month_start
from tierhouse.learning.classifier import score_with_logistic_model
from tierhouse.operators.cleanse import reject_incomplete
from tierhouse.operators.joins import salted_join
from tierhouse.plans.gold import CANCELLED
from tierhouse.scratch import cut_lineage

_FEATURES = {
    "size": "log1p(greatest(amount, 0))",
    "without_price": "double((amount > 0) IS NOT TRUE)",
    # Smooth each customer's history with a prior of one cancellation in ten orders.
    "past_log_odds": "ln((past_cancelled + 1) / (past_orders - past_cancelled + 9))",
}


def cancellation_scores(
    orders_df: DataFrame, customers_df: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the cancellation probability (`score`) of each order dated on or after `cutoff`.

    The model is trained on earlier orders, using the order amount and the customer's country and
    cancellation history from prior months. Labels of scored orders never leak into the features.
    """
    order_date = F.col("order_date")
    period = F.when(order_date >= cutoff, cutoff).otherwise(month_start(order_date))
    labelled_df = reject_incomplete(orders_df, ["order_date"]).select(
        "order_id",
        "customer_id",
        "amount",
        period.alias("period"),
        F.col("status_code").eqNullSafe(CANCELLED).alias("cancelled"),
    )
    labelled_df = cut_lineage(labelled_df)

    join_keys = ["customer_id", "period"]
    history_window = Window.partitionBy("customer_id").orderBy("period")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    history_df = (
        labelled_df.groupBy(join_keys)
        .agg(
            F.count("*").alias("orders"), F.count_if("cancelled").alias("cancellations")
        )
        .select(
            *join_keys,
            F.zeroifnull(F.sum("orders").over(history_window)).alias("past_orders"),
            F.zeroifnull(F.sum("cancellations").over(history_window)).alias(
                "past_cancelled"
            ),
        )
        .join(customers_df.select("customer_id", "country"), "customer_id", "left")
    )
    features_df = cut_lineage(
        salted_join(labelled_df, history_df, join_keys).selectExpr(
            "order_id",
            "period",
            "cancelled",
            "country",
            *(f"{feature} AS {name}" for name, feature in _FEATURES.items()),
        )
    )
    is_train = F.col("period") < cutoff
    scored_df = score_with_logistic_model(
        features_df.filter(is_train),
        features_df.filter(~is_train),
        "cancelled",
        list(_FEATURES),
        ["country"],
    )
    return scored_df.select("order_id", "score", "cancelled")
