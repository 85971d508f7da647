"""Collect bounded training samples and fit small models to them."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.batches import map_texts
from tierhouse.llm.columns import deterministic_uniform, text_or_empty


def balanced_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to `max_rows` rows, roughly balanced by non-null `label` as class sizes allow.

    Rows are selected and ordered by their uniform `draw` column, so the sample does not depend on
    how the table is partitioned.
    """
    df = df.filter("label IS NOT NULL")
    label_counts = dict(df.groupBy("label").count().collect())
    if label_counts:
        fractions = [
            max_rows / len(label_counts) / count for count in label_counts.values()
        ]
        fraction_by_label = F.map_from_arrays(
            F.lit(list(label_counts)), F.lit(fractions)
        )
        df = df.filter(F.col("draw") < fraction_by_label[F.col("label")])
    return df.orderBy("draw", *df.columns).limit(max_rows).toArrow()


def sample_labelled_features(
    docs: DataFrame,
    labels: DataFrame,
    extract_features: Callable[[bytes], np.ndarray],
    max_rows: int,
    seed: int,
) -> tuple[list, np.ndarray]:
    """Return the labels and feature matrix for a `balanced_sample` of labelled documents.

    Sampling uses only ids, so features are extracted just for sampled texts and no text is shuffled.
    """
    labelled_ids = labels.select("doc_id", "label").distinct()
    labelled_ids = labelled_ids.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    draw = deterministic_uniform("doc_id", F.lit(seed))
    sample = balanced_sample(labelled_ids.withColumn("draw", draw), max_rows)
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(docs.sparkSession.createDataFrame(sample)), "doc_id")
        .select(
            "doc_id",
            "label",
            map_texts(extract_features, text_or_empty(), "array<float>").alias("x"),
        )
        .groupBy("doc_id", "label")
        .agg(F.min("x").alias("x"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    return examples["label"].to_pylist(), np.array(examples["x"].to_numpy().tolist())


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to class probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on extreme values."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression to soft targets, weighting rows by `counts`."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        row_losses = np.logaddexp(0, logits) - targets * logits
        return counts @ row_losses + penalty / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = logistic(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + penalty * weights
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def adam(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update parameters in place with Adam (Kingma and Ba, 2015), decaying `rate` linearly to 0."""
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            parameters, compute_gradients(), moments, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad * grad - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
