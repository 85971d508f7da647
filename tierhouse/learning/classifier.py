"""Logistic regression training, scoring and holdout evaluation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hash categorical values into a fixed number of buckets so dirty data cannot inflate the model.
_CATEGORY_HASH_BUCKETS = 256
_SCORE_BINS = 10_000


def score_with_logistic_model(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit a logistic regression on `train_df` and add its probability to `scoring_df` as `score`.

    `label_col` must be boolean and numeric features must not be null. If `train_df` is empty,
    every score is 0.5.
    """
    if train_df.isEmpty():
        return scoring_df.withColumn("score", F.lit(0.5))

    stages, input_cols = [], list(numeric_cols)
    if categorical_cols:
        stages.append(
            FeatureHasher(
                numFeatures=_CATEGORY_HASH_BUCKETS,
                inputCols=categorical_cols,
                outputCol="_hashed",
            )
        )
        input_cols.append("_hashed")
    stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))

    def add_features(df: DataFrame) -> DataFrame:
        for stage in stages:
            df = stage.transform(df)
        return df

    examples_df = add_features(train_df).select(
        "features", F.col(label_col).cast("double")
    )
    lr = LogisticRegression(
        labelCol=label_col, family="binomial", regParam=0.001, tol=1e-4
    )
    features_df = add_features(scoring_df).withColumn(
        "features", vector_to_array("features")
    )
    return features_df.select(
        *scoring_df.columns, _probability(lr.fit(examples_df)).alias("score")
    )


def _probability(model: LogisticRegressionModel) -> Column:
    """Compute the positive-class probability from the `features` array column.

    `model.transform` would serialise the training summary, including the session, to every task.
    That fails once the session has used an `Observation`, so only the weights are sent.
    """
    weights = enumerate(model.coefficients.toArray().tolist())
    terms = [F.col("features")[index] * weight for index, weight in weights if weight]
    margin = F.aggregate(
        F.array(F.lit(model.intercept), *terms), F.lit(0.0), lambda acc, x: acc + x
    )
    return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class HoldoutMetrics:
    """Evaluation metrics for a holdout set. Undefined metrics are `None`."""

    rows: int
    area_under_roc: float | None
    mean_score: float | None
    positive_share: float | None


def evaluate_holdout(scored_df: DataFrame, label_col: str) -> HoldoutMetrics:
    """Evaluate `score` against the boolean `label_col` using a 10,000-bin score histogram."""
    histogram = (
        scored_df.groupBy(F.floor(F.col("score") * _SCORE_BINS))
        .agg(F.count("*"), F.count_if(label_col), F.sum("score"))
        .collect()
    )
    if not histogram:
        return HoldoutMetrics(0, None, None, None)
    _, bin_counts, positives, score_sums = np.array(sorted(histogram), dtype=float).T
    negatives = bin_counts - positives
    row_count = bin_counts.sum()
    total_pairs = positives.sum() * negatives.sum()
    concordant_pairs = positives @ (negatives.cumsum() - negatives / 2)
    return HoldoutMetrics(
        rows=int(row_count),
        area_under_roc=float(concordant_pairs / total_pairs) if total_pairs else None,
        mean_score=float(score_sums.sum() / row_count),
        positive_share=float(positives.sum() / row_count),
    )
