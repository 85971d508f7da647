"""Corpus resampling to target domain weights, using soft domain assignments."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.batches import map_texts
from tierhouse.llm.columns import let, total, deterministic_uniform, text_or_empty
from tierhouse.llm.fitting import adam, sample_labelled_features, softmax
from tierhouse.llm.workspace import Workspace

UNLABELLED = "unlabelled"

_FEATURE_BITS = 9


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression that predicts `domains` from a text's byte bigrams."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each domain."""
        return softmax(features @ self.weights + self.bias)


def train_domain_classifier(
    docs: DataFrame,
    domain_labels: DataFrame,
    max_training_rows: int = 4000,
    seed: int = 0,
) -> DomainClassifier:
    """Train a domain classifier on at most `max_training_rows` labelled documents.

    `domain_labels` maps some `doc_id`s to a `domain`, which can be any label, such as a source,
    language or topic. Null domains are ignored. If no document is labelled, the classifier has the
    single domain `UNLABELLED`.
    """
    labels = domain_labels.select(
        "doc_id", F.col("domain").cast("string").alias("label")
    )
    names, features = sample_labelled_features(
        docs, labels, _byte_bigram_features, max_training_rows, seed
    )
    domains, class_ids = np.unique(names or [UNLABELLED], return_inverse=True)
    model = DomainClassifier(
        domains.tolist(),
        np.zeros((1 << _FEATURE_BITS, len(domains))),
        np.zeros(len(domains)),
    )
    if len(domains) > 1:
        features, one_hot = features.astype(float), np.eye(len(domains))[class_ids]

        def compute_gradients() -> list[np.ndarray]:
            d_logits = (model.posteriors(features) - one_hot) / len(one_hot)
            return [features.T @ d_logits + 1e-5 * model.weights, d_logits.sum(axis=0)]

        adam([model.weights, model.bias], compute_gradients, steps=200, rate=0.3)
    return model


def mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add `n_tokens`, per-domain `posteriors`, sampling `rate` and number of `copies` to each row.

    Tokens are split on ASCII whitespace. A document's expected contribution to each domain is
    rate x n_tokens x posterior. Rates are bounded by 0 and `max_rate` and fitted so that the domain
    totals best match the `targets` weights in a mix of `budget` times the corpus token count.
    `copies` is the rate after seeded stochastic rounding, so it is reproducible and unbiased.

    Domains without a target keep their share, and the others split the remainder by weight. Targets
    for domains unknown to the classifier are ignored. Null or empty texts have no tokens and a rate
    of 0. Duplicate rows are each counted and get the same result.
    """
    if min([budget, max_rate, *targets.values()]) < 0:
        raise ValueError(
            "the budget, the largest rate and the target weights cannot be negative"
        )

    def compute_stats(text: bytes) -> tuple[int, np.ndarray]:
        return len(text.split()), classifier.posteriors(_byte_bigram_features(text))

    stats = map_texts(
        compute_stats, text_or_empty(), "struct<n_tokens: bigint, p: array<double>>"
    )
    with Workspace(docs.sparkSession, "mixing") as workspace:
        doc_stats = workspace.store(docs.select(stats.alias("member"))).rows
        descent = _fit_rates(doc_stats, classifier.domains, targets, budget, max_rate)

    with_rates = docs.withColumns(
        {
            "n_tokens": stats["n_tokens"],
            "posteriors": F.map_from_arrays(F.lit(classifier.domains), stats["p"]),
            "rate": F.when(stats["n_tokens"] > 0, descent.rate(stats["p"])).otherwise(
                0.0
            ),
        }
    )
    uniform_draw = deterministic_uniform("doc_id", text_or_empty(), F.lit(seed))
    return with_rates.withColumn(
        "copies", F.floor(F.col("rate") + uniform_draw).cast("int")
    )


def resample_documents(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    **options: float,
) -> DataFrame:
    """Resample the corpus, emitting each row unchanged `copies` times (see `mixing_rates`)."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    with_rates = mixing_rates(packed, classifier, targets, **options)
    return with_rates.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


@dataclass(frozen=True)
class _Descent:
    """A sequence of projected gradient descent steps from a shared initial rate.

    A document's gradient is the dot product of its posteriors with one vector per step. These
    vectors determine every rate, which avoids rewriting a table of rates between steps.
    """

    start: float
    max_rate: float
    steps: tuple[list[float], ...] = ()

    def then(self, step: np.ndarray) -> "_Descent":
        return _Descent(self.start, self.max_rate, (*self.steps, step.tolist()))

    def rate(self, posteriors: Column) -> Column:
        if not self.steps:
            return F.lit(self.start)
        vectors = (
            f"array({', '.join(f'{value!r}D' for value in step)})"
            for step in self.steps
        )
        steps = F.expr(f"array({', '.join(vectors)})")

        def replay_steps(probs: Column) -> Column:
            def apply_step(rate: Column, step: Column) -> Column:
                new_rate = rate - total(
                    probs[n] * step[n] for n in range(len(self.steps[0]))
                )
                return F.least(F.greatest(new_rate, F.lit(0.0)), F.lit(self.max_rate))

            return F.aggregate(steps, F.lit(self.start), apply_step)

        return let(posteriors, replay_steps)


def _fit_rates(
    doc_stats: DataFrame,
    domains: list[str],
    targets: Mapping[str, float],
    budget: float,
    max_rate: float,
    max_steps: int = 60,
) -> _Descent:
    """Fit rates that minimise the squared errors of the domain totals, each divided by domain size.

    With token-weighted distances between rates, a step size of 1 is always safe. Larger steps use
    the Barzilai-Borwein method and backtrack if the loss does not improve. Each step runs a single
    aggregation that returns one total per domain.
    """
    tokens = F.col("member.n_tokens")
    posteriors = F.col("member.p")

    def evaluate_rates(
        descent: _Descent, previous: _Descent
    ) -> tuple[np.ndarray, float]:
        with_rates = doc_stats.withColumn("rate", descent.rate(posteriors))
        totals = (
            F.sum(F.col("rate") * tokens * posteriors[n]) for n in range(len(domains))
        )
        sq_change = F.sum(tokens * F.pow(F.col("rate") - previous.rate(posteriors), 2))
        *sums, sq_distance = (
            value or 0.0 for value in with_rates.agg(*totals, sq_change).first()
        )
        return np.array(sums), sq_distance

    unit_rates = _Descent(1.0, 1.0)
    available, _ = evaluate_rates(unit_rates, unit_rates)
    descent = _Descent(float(min(budget, max_rate)), float(max_rate))
    if not available.any():
        return descent
    target_totals = budget * _target_tokens(available, domains, targets)
    domain_sizes = np.maximum(available, 1.0)

    def loss(errors: np.ndarray) -> float:
        return errors @ (errors / domain_sizes) / available.sum()

    errors, step_size = descent.start * available - target_totals, 1.0
    for _ in range(max_steps):
        if loss(errors) < 1e-7:
            break
        trial = descent.then(step_size * errors / domain_sizes)
        totals, sq_distance = evaluate_rates(trial, descent)
        new_errors = totals - target_totals
        if loss(new_errors) < (1 - 1e-4) * loss(errors):
            step_size = max(
                1.0, sq_distance / available.sum() / loss(new_errors - errors)
            )
            descent, errors = trial, new_errors
        elif step_size > 1:
            step_size = max(1.0, step_size / 8)
        else:
            break
    return descent


def _target_tokens(
    available: np.ndarray, domains: list[str], targets: Mapping[str, float]
) -> np.ndarray:
    targeted = np.array([domain in targets for domain in domains])
    weights = np.array([targets.get(domain, 0.0) for domain in domains], float)
    return np.where(
        targeted, available[targeted].sum() * weights / (weights.sum() or 1), available
    )


def _byte_bigram_features(text: bytes) -> np.ndarray:
    """Return the square roots of the relative frequencies of a text's hashed byte bigrams."""
    codes = np.frombuffer(text, np.uint8).astype(np.uint16)
    hashed = (codes[:-1] << 8 | codes[1:]) * np.uint16(40503) >> (16 - _FEATURE_BITS)
    counts = np.bincount(hashed, minlength=1 << _FEATURE_BITS)
    return np.sqrt(counts / max(len(hashed), 1), dtype=np.float32)
