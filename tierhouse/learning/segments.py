"""Customer segmentation by recency, frequency and revenue (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.scratch import cut_lineage
from tierhouse.session import run_concurrently

_RFM_COLUMNS = ("recency_days", "order_count", "revenue")


def customer_segments(
    rfm: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Add a k-means `segment` column. Recency, order count and revenue must be non-negative.

    Features are log-transformed and standardised so that neither their scale nor a single outlier
    dominates the clustering. K-means can converge to a poor local optimum, so the lowest-cost
    model from `num_runs` seeded runs is used.
    """
    rfm = cut_lineage(rfm)
    log_features = [F.log1p(name) for name in _RFM_COLUMNS]
    row_count, means, stddevs = rfm.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if row_count == 0:
        return rfm.withColumn("segment", F.lit(0))

    scaled_features = (
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs, strict=True)
    )
    features_df = rfm.withColumn("features", array_to_vector(F.array(*scaled_features)))

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=num_segments, seed=seed, maxIter=60, tol=0.01, predictionCol="segment"
        )
        return k_means.fit(features_df)

    models = run_concurrently(rfm.sparkSession, fit, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
