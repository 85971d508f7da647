"""Anomaly detection on monthly order count, basket size and cancellations per customer."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.operators.cleanse import reject_incomplete
from tierhouse.scratch import cut_lineage

_FEATURES = {
    "orders": "ln(order_count)",
    "basket": "sign(avg_basket) * log1p(abs(avg_basket))",
    # Smooth the rate by adding 2 to the denominator, so a single cancellation is not an outlier.
    "cancellations": "cancelled_count / (order_count + 2)",
}

# Mahalanobis distance exceeded by 1 in 10,000 samples from a trivariate normal distribution.
MAX_DISTANCE = 4.594


def customer_month_anomalies(
    monthly_df: DataFrame, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Compute an anomaly score for each customer-month with a non-null `month_start`.

    Each feature is compared with its mean over the customer's other months, smoothed with the
    global mean as one pseudo-observation. Consistently large accounts therefore score as normal,
    and new customers are compared with the global mean. `anomaly_score` is the Mahalanobis distance
    of the deviations under their estimated covariance. For flagged rows, `unusual_trait` names the
    feature with the largest standardised deviation.
    """
    valid_df = cut_lineage(
        reject_incomplete(monthly_df, ["month_start"]).select(
            "customer_id", "month_start", "order_count", "avg_basket", "cancelled_count"
        )
    )
    features = [F.expr(feature) for feature in _FEATURES.values()]
    means = valid_df.agg(
        *(F.zeroifnull(F.avg(feature)) for feature in features)
    ).first()

    def get_deviation(feature: Column, mean: float) -> Column:
        window = Window.partitionBy("customer_id")
        others_sum = F.sum(feature).over(window) - feature
        return F.zeroifnull(
            feature - F.try_divide(others_sum + mean, F.count(feature).over(window))
        )

    deviations_df = valid_df.withColumns(
        dict(zip(_FEATURES, map(get_deviation, features, means)))
    )
    covariance = _covariance(deviations_df, list(_FEATURES))
    precision = np.linalg.pinv(covariance, hermitian=True)

    squared_distance = " + ".join(
        f"{precision[i, j]:.17e} * {feature_i} * {feature_j}"
        for i, feature_i in enumerate(_FEATURES)
        for j, feature_j in enumerate(_FEATURES)
    )
    feature_scores = (
        F.struct(
            F.try_divide(F.pow(name, 2), F.lit(variance)), F.lit(name).alias("trait")
        )
        for name, variance in zip(_FEATURES, covariance.diagonal().tolist())
    )
    return (
        deviations_df.withColumn(
            "anomaly_score", F.expr(f"sqrt(greatest({squared_distance}, 0))")
        )
        .withColumn("is_anomaly", F.col("anomaly_score") > max_distance)
        .withColumn(
            "unusual_trait",
            F.when(F.col("is_anomaly"), F.greatest(*feature_scores)["trait"]),
        )
        .drop(*_FEATURES)
    )


def _covariance(df: DataFrame, columns: list[str]) -> np.ndarray:
    exprs = (
        f"zeroifnull(covar_pop({col_a}, {col_b}))"
        for col_a in columns
        for col_b in columns
    )
    return np.reshape(df.selectExpr(*exprs).first(), (len(columns), len(columns)))
