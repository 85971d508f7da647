"""Weakly supervised PII detection using only DataFrame operations.

Patterns generate candidate spans. Regex, gazetteer and context labelers each vote on a span or
abstain. Expectation-maximisation estimates their accuracies from their agreement, which turns the
votes into soft labels for a logistic classifier over the votes, PII kind and context features.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.columns import let, sigmoid, text_or_empty
from tierhouse.llm.fitting import fit_logistic, logistic
from tierhouse.llm.pii_patterns import (
    RECOGNIZERS,
    NON_PII_CUES,
    PII_KINDS,
    PatternRecognizer,
    prefilter_flags,
)

LABELERS = ("regex", "gazetteer", "context")
FEATURES = (*LABELERS, "no_vote", "assigned", "opens_sentence", *PII_KINDS)

_CONTEXT_CHARS = 40
# Prior on labeler accuracy: 8 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies and one classifier weight per entry in `FEATURES`."""

    reliabilities: dict[str, float]
    weights: list[float]


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train the classifier on all candidate spans in the corpus, without manual labels.

    Spark counts the spans for each feature combination. There are under a thousand combinations,
    and these counts are sufficient to fit both the label model and the classifier.
    """
    spans = docs.select(F.explode(_candidate_spans(text_or_empty())).alias("span"))
    rows = sorted(spans.groupBy("span.features").count().collect())
    # Add a pseudo-span per labeler and one with no vote, so labelers that never vote get a weight.
    pseudo_spans = np.eye(len(FEATURES))[: len(LABELERS) + 1]
    features = np.array([*pseudo_spans, *(row["features"] for row in rows)])
    counts = np.array(
        [_PRIOR_VOTES] * len(pseudo_spans) + [row["count"] for row in rows], float
    )

    votes = features[:, : len(LABELERS)]
    accuracies = estimate_labeler_accuracies(votes, counts)
    soft_labels = _posteriors(votes, accuracies) * votes.any(axis=1)
    weights = fit_logistic(features, soft_labels, counts, penalty=0.1)
    return SpanClassifier(
        dict(zip(LABELERS, accuracies.tolist(), strict=True)), weights.tolist()
    )


def estimate_labeler_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeler accuracies by EM from count-weighted votes of 1, -1 or 0 (abstain).

    Assumes that labelers make independent errors and are better than chance.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    # Ignore single-vote rows: they are consistent with any accuracy and only slow convergence.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    for _ in range(1000):
        pii_probs = _posteriors(votes, accuracies)[:, None]
        correct = counts @ ((votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs))
        estimate = (
            (correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES)
        ).clip(0.55, 1)
        delta = np.abs(estimate - accuracies).max()
        accuracies = estimate
        if delta < 1e-9:
            break
    return accuracies


def _posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    return logistic(votes @ np.log(accuracies / (1 - accuracies)))


def detect_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add a `spans` column with the PII in each full text, sorted by kind and then start offset.

    Each span has a `kind`, a `start` and exclusive `end` in code points, the classifier's
    `probability`, and a `base` flag marking valid email addresses, IP addresses, card numbers and
    international phone numbers. Base spans are always reported; other candidates need a
    probability above 0.5. Spans of different kinds may overlap. Null or empty texts have no
    spans. Does not trigger a shuffle.
    """
    weights = F.lit(classifier.weights)

    def score_span(span: Column) -> Column:
        terms = F.zip_with(
            span["features"], weights, lambda value, weight: value * weight
        )
        probability = sigmoid(
            F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        )
        fields = (span[name].alias(name) for name in ("kind", "start", "end", "base"))
        return F.struct(*fields, probability.alias("probability"))

    scored = F.transform(_candidate_spans(text_or_empty()), score_span)
    accepted = F.filter(scored, lambda span: span["base"] | (span["probability"] > 0.5))
    pii_spans = F.transform(
        F.sort_array(accepted),
        lambda span: span.withField("kind", F.lit([*PII_KINDS])[span["kind"]]),
    )
    return docs.withColumn("spans", pii_spans)


def _candidate_spans(text: Column) -> Column:
    """Return candidate spans as structs of `kind` index, `start`, `end`, `base` and `features`."""

    def run_recognizers(flags: Column) -> Column:
        spans = (
            F.when(flags[rec.clue], _match_spans(text, rec)) for rec in RECOGNIZERS
        )
        return F.flatten(F.array_compact(F.array(*spans)))

    return let(prefilter_flags(text), run_recognizers)


def _match_spans(text: Column, recognizer: PatternRecognizer) -> Column:
    """Return a recognizer's spans, or null. Offsets are prefix sums of gap and match lengths."""

    def locate_spans(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )

        def build_span(end: Column, i: Column) -> Column:
            prefix = F.right(gaps[i], F.lit(_CONTEXT_CHARS))
            features = let(
                prefix, lambda context: _features(matches[i], context, recognizer)
            )
            return F.struct(
                F.lit(PII_KINDS.index(recognizer.kind)).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                F.lit(recognizer.base).alias("base"),
                features.alias("features"),
            )

        spans = F.transform(_prefix_sums(lengths, F.size(matches)), build_span)
        return (
            F.filter(spans, lambda span: span["features"][0] > 0)
            if recognizer.base
            else spans
        )

    def locate_if_matched(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        return F.when(
            F.size(matches) > 0, let(gaps, lambda bound: locate_spans(matches, bound))
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_if_matched
    )


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums by stride doubling, which avoids copying the array once per element."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(count).cast("int")), values, scan_step
    )


def _features(
    span: Column, left_context: Column, recognizer: PatternRecognizer
) -> Column:
    """Build the `FEATURES` vector from a span and the text preceding it."""

    def follows_cue(cues: str) -> Column:
        cue_pattern = (
            rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$"
        )
        return left_context.rlike(cue_pattern).cast("int")

    votes = F.array(
        F.coalesce(recognizer.well_formed(span).cast("int") * 2 - 1, F.lit(0)),
        F.when(span.rlike(recognizer.placeholder), -1)
        .when(span.rlike(recognizer.listed), 1)
        .otherwise(0),
        follows_cue(recognizer.cues) - follows_cue(NON_PII_CUES),
    )
    extra_features = F.array(
        left_context.rlike(r"""[:=]\s*["']?$""").cast("int"),
        left_context.rlike(r"(^|[.!?\n])\s*$").cast("int"),
        *(F.lit(int(kind == recognizer.kind)) for kind in PII_KINDS),
    )

    def assemble_features(bound_votes: Column) -> Column:
        no_vote = F.forall(bound_votes, lambda vote: vote == 0).cast("int")
        return F.concat(bound_votes, F.array(no_vote), extra_features)

    return let(votes, assemble_features)
