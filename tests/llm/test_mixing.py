"""Test domain mixing by comparing each domain's expected token share with its target."""

import json
import random
from collections import Counter

import pytest

from tests.llm.corpus import SYLLABLES, documents, edge_case_rows, generate_text
from tests.support import rows_of
from tierhouse.llm import queries
from tierhouse.llm.mixing import (
    UNLABELLED,
    resample_documents,
    mixing_rates,
    train_domain_classifier,
)


@pytest.fixture(scope="module")
def blended(spark):
    """Return single-domain documents from three sources and as many 50/50 two-domain documents."""
    rng, domains = random.Random(9), list(SYLLABLES)
    single_domain = [
        (generate_text(rng, rng.randint(50, 150), d), d)
        for d in [*domains, "aa", "aa"] * 40
    ]
    mixed_texts = [
        "\n".join(generate_text(rng, 50, d) for d in rng.sample(domains, 2))
        for _ in single_domain
    ]
    rows = single_domain + [(text, None) for text in mixed_texts]
    return documents(
        spark, [(i, text, None, source) for i, (text, source) in enumerate(rows)]
    )


@pytest.fixture(scope="module")
def classifier(blended):
    return train_domain_classifier(
        blended, blended.selectExpr("doc_id", "source AS domain")
    )


def expected_shares(rows, parse_posteriors=dict, rated=True):
    """Return each domain's expected token count as a fraction of all tokens in the corpus."""
    shares = Counter()
    total_tokens = sum(row.n_tokens for row in rows)
    for row in rows:
        for domain, probability in parse_posteriors(row.posteriors).items():
            shares[domain] += (
                (row.rate if rated else 1) * row.n_tokens * probability / total_tokens
            )
    return dict(shares)


def test_query_meets_mix_targets(spark, medium):
    rows = queries.domain_mixing(spark, medium).collect()
    assert expected_shares(rows, json.loads) == pytest.approx(
        queries.MIX_TARGETS, abs=0.001
    )
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies for row in rows) == pytest.approx(
        sum(row.rate for row in rows), rel=0.05
    )


def test_soft_assignments_meet_targets_and_preserve_unlisted_domain_shares(
    blended, classifier
):
    rows = mixing_rates(
        blended, classifier, {"aa": 1, "bb": 4, "absent": 5}, budget=0.5
    ).collect()
    assert sum(max(row.posteriors.values()) < 0.9 for row in rows) > 50
    base_share = expected_shares(rows, rated=False)["cc"]
    expected = {
        "aa": 0.1 * (1 - base_share),
        "bb": 0.4 * (1 - base_share),
        "cc": 0.5 * base_share,
    }
    assert expected_shares(rows) == pytest.approx(expected, abs=0.001)


def test_infeasible_target_samples_domain_at_max_rate(blended, classifier):
    rates_df = mixing_rates(
        blended, classifier, {"aa": 0, "bb": 0, "cc": 1}, max_rate=1
    )
    single_domain_df = rates_df.filter("source IS NOT NULL")
    assert set(rows_of(single_domain_df, "source", "rate")) == {
        ("aa", 0),
        ("bb", 0),
        ("cc", 1),
    }


def test_handles_edge_cases_missing_labels_and_empty_input(odd, nothing, classifier):
    untrained = train_domain_classifier(
        odd, nothing.selectExpr("doc_id", "lang AS domain")
    )
    assert untrained.domains == [UNLABELLED]
    upsampled_df = resample_documents(odd, untrained, {"aa": 1}, budget=2)
    nonblank_rows = [row for row in edge_case_rows() if (row[1] or "").encode().split()]
    assert upsampled_df.dtypes == odd.dtypes and upsampled_df.count() == 2 * len(
        nonblank_rows
    )

    trained = train_domain_classifier(odd, odd.selectExpr("doc_id", "lang AS domain"))
    rows = mixing_rates(odd, trained, {"aa": 1, "bb": 1}, budget=0.01).collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.rate <= 4 for row in rows
    )
    assert resample_documents(nothing, classifier, {"aa": 1}).count() == 0
