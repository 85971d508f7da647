"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tierhouse.llm.batches import map_texts
from tierhouse.llm.columns import sigmoid, text_or_empty
from tierhouse.llm.fitting import adam, sample_labelled_features, logistic
from tierhouse.llm.text_stats import compute_text_counts
from tierhouse.scratch import cut_lineage

PASS_SCORE = 0.3

_WORD_BUCKETS = 1024
_PAIRS_PER_ROW = 8
_FEATURE_LIMIT = 6.0
_BINS_PER_UNIT = 32
_QUANTILES = 1000


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_training_rows: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `strength`, `score` from 0 to 1 and `predicted` label.

    `labels` has `doc_id` and a `quality` of 0 or 1. Training pairs positives with negatives from
    at most `max_training_rows` labelled documents. One document is preferred over another with
    probability sigmoid(difference of strengths). Strength is linear in features of the text alone:
    text statistics and a hashed bag of words.

    The threshold is the `reject_share` quantile of all document strengths, and defaults to the
    quantile that best fits all labels. A strength at the threshold scores `PASS_SCORE`, and
    documents at or above it are predicted positive. Identical texts always get identical scores.

    Null and empty texts are scored like any other. Null and conflicting labels are ignored.
    Ranking requires examples of both classes; without them, every document scores 0 if all
    examples are negative, and 0.5 otherwise.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"), F.max("quality").alias("best")
        )
        .filter("label = best")
    )
    targets, features = sample_labelled_features(
        docs, valid_labels, _extract_features, max_training_rows, seed
    )
    is_positive = np.array(targets) == 1
    if is_positive.any() and not is_positive.all():
        predict_strength = _fit_strength(
            features, *sample_preference_pairs(is_positive, seed)
        )
        strength = map_texts(predict_strength, text_or_empty(), "double").alias(
            "strength"
        )
        strengths_df = cut_lineage(docs.select("doc_id", strength))
        threshold = _quantile_threshold(strengths_df, valid_labels, reject_share)
        score = sigmoid(
            F.col("strength") - threshold + math.log(PASS_SCORE / (1 - PASS_SCORE))
        )
    else:
        strengths_df = docs.select("doc_id", F.lit(0.0).alias("strength"))
        score = F.lit(0.5 if is_positive.all() else 0.0)
    return strengths_df.withColumns(
        {"score": score, "predicted": (score >= PASS_SCORE).cast("int")}
    )


def sample_preference_pairs(
    is_positive: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return aligned winner and loser row indices, with every row appearing in several pairs."""
    rng = np.random.default_rng(seed)
    winners = np.flatnonzero(is_positive)
    losers = np.flatnonzero(~is_positive)
    n_pairs = _PAIRS_PER_ROW * max(len(winners), len(losers))
    return np.resize(winners, n_pairs), rng.permutation(np.resize(losers, n_pairs))


def fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    """Fit weights that minimise logistic loss on the feature differences of preference pairs.

    The differences are never materialised: a pair's margin is the difference of its two strengths.
    """
    weights = np.zeros(features.shape[1], features.dtype)

    def compute_gradients() -> list[np.ndarray]:
        strengths = features @ weights
        errors = logistic(strengths[losers] - strengths[winners]) / _PAIRS_PER_ROW
        neg_error, pos_error = (
            np.bincount(idx, errors, len(features)) for idx in (losers, winners)
        )
        return [(neg_error - pos_error).astype(features.dtype) @ features + weights]

    adam([weights], compute_gradients, steps=300, rate=0.1)
    return weights


def _extract_features(text: bytes) -> np.ndarray:
    """Return the square roots of the hashed term frequencies, followed by the text statistics."""
    counts = compute_text_counts(text)
    n_words = counts.n_words or 1
    hashes = np.fromiter(
        map(xxh3_64_intdigest, text.lower().split()), np.uint64, counts.n_words
    )
    bucket_counts = np.bincount(
        hashes.view(np.int64) % _WORD_BUCKETS, minlength=_WORD_BUCKETS
    )
    word_stats = counts.n_distinct_words / n_words, *np.log(
        [n_words, n_words / (counts.n_lines or 1)]
    )
    statistics = [*counts.ratios().values(), *word_stats]
    return np.concatenate(
        [np.sqrt(bucket_counts / n_words), statistics], dtype=np.float32
    )


def _fit_strength(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> Callable[[bytes], float]:
    """Fit the model and return a function that maps a text to its strength.

    Statistics are used as both signed and absolute z-scores, since either extreme can be bad.
    """
    centres = np.median(features[:, _WORD_BUCKETS:][winners], axis=0)
    scales = np.maximum(features[:, _WORD_BUCKETS:].std(axis=0), 0.05)

    def transform_features(rows: np.ndarray) -> np.ndarray:
        z_scores = (rows[..., _WORD_BUCKETS:] - centres) / scales
        z_scores = z_scores.clip(-_FEATURE_LIMIT, _FEATURE_LIMIT)
        # The word features have unit norm; scale them to carry as much weight as the statistics.
        word_features = rows[..., :_WORD_BUCKETS] * math.sqrt(2 * len(centres))
        return np.concatenate([word_features, z_scores, np.abs(z_scores)], axis=-1)

    weights = fit_bradley_terry(transform_features(features), winners, losers)
    return lambda text: float(transform_features(_extract_features(text)) @ weights)


def _quantile_threshold(
    strengths_df: DataFrame, labels: DataFrame, reject_share: float | None
) -> float:
    """Select the strength threshold from exact histograms. Bounded features bound the bin count."""
    bin_ = F.floor(F.col("strength") * _BINS_PER_UNIT).alias("bin")
    bins, counts = np.array(sorted(strengths_df.groupBy(bin_).count().collect())).T
    cdf = np.concatenate([[0], np.cumsum(counts)]) / counts.sum()
    # A quantile that falls between two non-empty bins is placed at the midpoint of the gap.
    edges = np.concatenate(
        [bins[:1] - 1, (bins[:-1] + bins[1:] + 1) // 2, bins[-1:] + 2]
    )
    probs = (
        np.linspace(0, 1, _QUANTILES + 1)
        if reject_share is None
        else np.array([reject_share])
    )
    thresholds = edges[np.abs(cdf - probs[:, None]).argmin(axis=1)]

    labelled_df = strengths_df.distinct().join(labels, "doc_id")
    label_bins, y_true, n_docs = np.array(
        labelled_df.groupBy(bin_, "label").count().collect()
    ).T
    is_error = (label_bins >= thresholds[:, None]) != (y_true == 1)
    # False negatives cost more than false positives, in the ratio implied by PASS_SCORE.
    false_neg = is_error @ (n_docs * y_true)
    false_pos = is_error @ (n_docs * (1 - y_true))
    costs = (1 - PASS_SCORE) * false_neg + PASS_SCORE * false_pos
    best = thresholds[costs == costs.min()]
    return (
        float(best[np.abs(best - (best[0] + best[-1]) / 2).argmin()]) / _BINS_PER_UNIT
    )
