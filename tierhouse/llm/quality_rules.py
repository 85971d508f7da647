"""Quality rules: fixed thresholds, then robust outlier detection per language and source.

The outlier model is the minimum covariance determinant (MCD): the mean and covariance of a group's
most concentrated subset, found by the concentration steps of Rousseeuw and Van Driessen (1999).
"""

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.batches import map_texts
from tierhouse.llm.columns import text_or_empty
from tierhouse.llm.text_stats import compute_text_counts
from tierhouse.llm.workspace import MaterializedTable, Workspace

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Minimum standard deviation per statistic. Most good texts have no digits, symbols or duplicate
# lines, so without this floor a single occurrence would give an infinite distance.
TOLERANCES = {
    "word_length": 0.05,
    "short_words": 0.04,
    "symbols": 0.04,
    "punctuation": 0.04,
    "capitals": 0.04,
    "digits": 0.1,
    "duplicate_lines": 0.25,
    "repeat_words": 0.25,
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MODEL_SCHEMA = "key binary, centre array<double>, whitening array<double>, log_det double, gain double"
_BINS_PER_DOUBLING = 8
# Quantise values to multiples of 1/256, so sums are exact in any order and medians use little memory.
_GRID = 256


def apply_quality_rules(
    docs: DataFrame,
    group_cols: tuple[str, ...] = ("lang", "source"),
    max_distance: float = 5.0,
    support: float = 0.75,
) -> DataFrame:
    """Return each row's `doc_id`, text counts, `base_failed` and `kept` flags, and `distance`.

    A text fails the base rules if it has fewer than `MIN_WORDS` words (including null and empty
    texts) or over `MAX_REPEAT_PERCENT` percent repeated words. The remaining texts are used to fit
    their group's model, and are kept if their Mahalanobis distance is at most `max_distance`. Null
    is a valid group value, and rows are not deduplicated. `distance` is null if the base rules fail.
    """
    key = F.unhex(
        F.sha2(F.to_json(F.struct(F.lit(0).alias("_"), *group_cols)), 256)
    ).alias("key")
    fields = "".join(f"{name}: bigint, " for name in _COUNT_COLUMNS)
    metrics = map_texts(
        _compute_text_metrics, text_or_empty(), f"struct<{fields}x: array<double>>"
    ).alias("figures")
    fail_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    metrics_df = docs.select("doc_id", key, metrics).select(
        "doc_id", "key", "figures.*"
    )
    with Workspace(docs.sparkSession, "quality-rules") as workspace:
        flagged_df = workspace.store(
            metrics_df.withColumn("base_failed", F.expr(fail_condition))
        ).rows
        tolerances = list(TOLERANCES.values())
        models = fit_robust_models(
            workspace, flagged_df.filter("NOT base_failed"), tolerances, support
        )
        scored_df = flagged_df.join(
            _as_lookup(models, len(tolerances)), "key", "left"
        ).withColumn(
            "distance",
            F.when(~F.col("base_failed"), F.sqrt(_squared_distance(len(tolerances)))),
        )
        is_inlier = F.coalesce(F.col("distance") <= max_distance, F.lit(False)).alias(
            "kept"
        )
        return workspace.keep(
            scored_df.select(
                "doc_id", *_COUNT_COLUMNS, "base_failed", is_inlier, "distance"
            )
        ).rows


def _compute_text_metrics(text: bytes) -> tuple:
    counts = compute_text_counts(text)
    ratios = counts.ratios()
    features = [round(ratios[name] * _GRID) / _GRID for name in TOLERANCES]
    return *(getattr(counts, name) for name in _COUNT_COLUMNS), features


def fit_robust_models(
    workspace: Workspace,
    points: DataFrame,
    tolerances: list[float],
    support: float,
    prior_rows: float = 10,
    max_steps: int = 30,
) -> MaterializedTable:
    """Fit a `centre` and `whitening` matrix per `key` to the densest `support` fraction of `x`.

    Each step bins the points by distance under the current model and sums their moments, so a task
    receives one row per bin regardless of group size. The model is refitted on the nearest bins
    until the determinants stop decreasing. Each group is shrunk towards the global medians and
    scales with a weight of `prior_rows` points, so that small groups can be scored too.
    """
    n_dims = len(tolerances)
    feature_cols = [F.col("x")[i] for i in range(n_dims)]
    quartiles = points.agg(
        *(F.percentile(col, [0.25, 0.5, 0.75]) for col in feature_cols)
    ).first()
    q1, medians, q3 = np.array([values or [0, 0, 0] for values in quartiles], float).T
    scales = (q3 - q1) / (2 * NormalDist().inv_cdf(0.75))
    step = _ConcentrationStep(
        support, medians, scales, np.array(tolerances), prior_rows
    )

    models = workspace.store(
        points.groupBy("key").agg(
            F.array(*map(F.median, feature_cols)).alias("centre"),
            F.lit(np.diag(1 / np.hypot(scales, tolerances)).ravel().tolist()).alias(
                "whitening"
            ),
            F.lit(float("inf")).alias("log_det"),
        )
    )
    products = [
        f"x[{i}] * x[{j}]" for i, j in zip(*np.tril_indices(n_dims), strict=True)
    ]
    terms = ["1D", *(f"x[{i}]" for i in range(n_dims)), *products]
    moments = F.expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias(
        "moments"
    )
    bin_ = F.floor(F.log2(_squared_distance(n_dims) + 0.01) * _BINS_PER_DOUBLING).alias(
        "bin"
    )
    for _ in range(max_steps):
        joined_df = points.join(_as_lookup(models, n_dims), "key")
        bins_df = joined_df.groupBy("key", "log_det", bin_).agg(moments)
        refit_df = bins_df.groupBy("key").applyInArrow(
            lambda bins: step.refit(bins), _MODEL_SCHEMA
        )
        models = workspace.store(refit_df, gain=F.max("gain"))
        if (models.figures["gain"] or 0) < 0.01:
            break
    return models


@dataclass(frozen=True)
class _ConcentrationStep:
    support: float
    prior_centre: np.ndarray
    prior_spreads: np.ndarray
    tolerances: np.ndarray
    prior_rows: float

    def refit(self, bins: pa.Table) -> pa.Table:
        """Refit one group's model. The bin at the support boundary gets a fractional weight."""
        n_dims = len(self.tolerances)
        moments = np.array(bins.sort_by("bin")["moments"].to_pylist())
        counts = moments[:, 0]
        # Prior rows count towards the support, so a small group may trim up to half of its rows.
        n_rows = counts.sum()
        n_support = max(
            self.support * (n_rows + self.prior_rows) - self.prior_rows, n_rows / 2
        )
        means = (
            ((n_support - np.cumsum(counts)) / counts + 1).clip(0, 1)
            @ moments[:, 1:]
            / n_support
        )
        centre = means[:n_dims]
        products = np.zeros((n_dims, n_dims))
        tril_idx = np.tril_indices(n_dims)
        products[tril_idx] = products[tril_idx[::-1]] = means[n_dims:]
        cov = (products - np.outer(centre, centre)) * _consistency_factor(
            n_support / n_rows, n_dims
        )

        weight = n_support / (n_support + self.prior_rows)
        centre = weight * centre + (1 - weight) * self.prior_centre
        cov = weight * cov + np.diag(
            (1 - weight) * self.prior_spreads**2 + self.tolerances**2
        )
        log_det = np.linalg.slogdet(cov).logabsdet
        return pa.table(
            {
                "key": bins["key"][:1],
                "centre": [centre],
                "whitening": [np.linalg.inv(np.linalg.cholesky(cov)).ravel()],
                "log_det": [log_det],
                "gain": [bins["log_det"][0].as_py() - log_det],
            }
        )


def _consistency_factor(support: float, n_dims: int) -> float:
    """Return the factor that corrects the underestimated covariance of a trimmed normal sample.

    Uses the Wilson-Hilferty approximation: the cube root of a chi-squared variable is near normal.
    """
    if support >= 1:
        return 1.0

    def wilson_hilferty(dof: int) -> NormalDist:
        return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5) * dof ** (1 / 3)

    return support / wilson_hilferty(n_dims + 2).cdf(
        wilson_hilferty(n_dims).inv_cdf(support)
    )


def _as_lookup(models: MaterializedTable, n_dims: int) -> DataFrame:
    return models.lookup(row_bytes=128 + 8 * n_dims * (n_dims + 1))


def _squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `x` for a lower triangular `whitening` matrix."""
    components = (
        " + ".join(f"whitening[{i * n_dims + j}] * offset[{j}]" for j in range(i + 1))
        for i in range(n_dims)
    )
    offset = f"array({', '.join(f'x[{i}] - centre[{i}]' for i in range(n_dims))})"
    sum_of_squares = " + ".join(f"pow({component}, 2)" for component in components)
    return F.expr(f"transform(array({offset}), offset -> {sum_of_squares})[0]")
