"""Test the gradients and held-out accuracy of the byte-level language identification network."""

import random
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import rows_of
from tierhouse.llm import queries
from tierhouse.llm.language_id import (
    split_into_windows,
    identify_language,
    filter_by_language_score,
    train_language_network,
    init_network,
)


@pytest.fixture(scope="module")
def network(odd):
    return train_language_network(odd, max_windows=300, steps=150)


def test_predicts_language_of_held_out_documents(spark, medium):
    true_langs = {row["doc_id"]: row["lang"] for row in read_table_rows(medium)}
    rows = queries.language_id(spark, medium).collect()
    correct = [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(true_langs) and all(0 <= row.score <= 1 for row in rows)
    assert len(correct) > 100 and np.mean(correct) > 0.97


def test_prediction_uses_full_text_not_just_prefix(spark, network):
    rng = random.Random(7)
    text = generate_text(rng, 500, "aa") + generate_text(rng, 1500, "bb")
    row = identify_language(documents(spark, [(1, text)]), network).first()
    assert row.lang_pred == "bb" and 0.6 < row.score < 0.9


def test_handles_edge_cases_and_empty_input(odd, nothing, network):
    rows = identify_language(odd, network).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)

    filtered_df = filter_by_language_score(odd, network)
    assert filtered_df.dtypes == odd.dtypes and filtered_df.count() == sum(
        row.score > 0.5 for row in rows
    )
    assert identify_language(nothing, network).count() == 0
    untrained = train_language_network(nothing)
    assert set(rows_of(identify_language(odd, untrained), "lang_pred", "score")) == {
        ("und", 0)
    }
    assert filter_by_language_score(odd, untrained).count() == sum(
        row.score > 0 for row in rows
    )


def test_training_is_independent_of_partitioning(odd, network):
    retrained = train_language_network(odd.repartition(7), max_windows=300, steps=150)
    assert np.array_equal(retrained.filters, network.filters)


def test_gradients_match_finite_differences():
    initial = init_network(["a", "b"], np.random.default_rng(0))
    float64_params = {
        k: np.float64(v) for k, v in vars(initial).items() if k != "languages"
    }
    network = replace(initial, **float64_params)
    windows = split_into_windows([b"kalo mita", b"schung bert"])[0]
    classes = np.array([0, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[[0, 1], classes]).mean()

    gradients = network.gradients(windows, classes)
    for param, grad in zip(network.parameters, gradients, strict=True):
        max_idx = np.abs(grad).argmax()
        base_loss = compute_loss()
        param.flat[max_idx] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            grad.flat[max_idx], rel=1e-3
        )
