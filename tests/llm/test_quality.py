"""Test the pairwise quality ranker and the outlier detection rules."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents, edge_case_rows, generate_text, read_table_rows
from tests.support import assert_matches_sql, rows_of
from tierhouse.llm import queries, sql
from tierhouse.llm.quality_ranker import fit_bradley_terry, score_quality
from tierhouse.llm.quality_rules import apply_quality_rules, fit_robust_models
from tierhouse.llm.workspace import Workspace
from tierhouse.sources.literals import literal_table

LABELS_SCHEMA = "doc_id bigint, quality int"


def read_quality_labels(data_dir):
    return {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }


def test_predicts_held_out_labels_without_leakage(spark, medium, tmp_path):
    labels = read_quality_labels(medium)
    rows = rows_of(queries.quality_ranking(spark, medium))
    correct = [row[3] == labels[row[0]] for row in rows if row[1] and row[0] in labels]
    assert len(correct) > 50 and np.mean(correct) > 0.97
    assert all(
        0 <= score <= 1 and label == (score >= 0.3) for _, _, score, label, _ in rows
    )

    flipped = [
        label ^ (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, label in labels.items()
    ]
    flipped_table = pa.table({"doc_id": list(labels), "quality": flipped})
    pq.write_table(flipped_table, tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(read_table_rows(medium)), tmp_path / "documents.parquet"
    )
    assert rows_of(queries.quality_ranking(spark, str(tmp_path))) == rows


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    features, (left, right) = rng.normal(size=(500, 3)), rng.integers(
        500, size=(2, 40_000)
    )
    wins = rng.logistic(size=len(left)) < (features[left] - features[right]) @ weights
    fitted = fit_bradley_terry(
        features, np.where(wins, left, right), np.where(wins, right, left)
    )
    assert fitted == pytest.approx(weights, abs=0.1)


def test_ranker_learns_lexical_features(spark):
    rng = random.Random(10)
    rows = [
        (i, generate_text(rng, 100) + [" cheap", " study"][i % 2] * 2)
        for i in range(600)
    ]
    labels = literal_table(spark, [(i, i % 2) for i in range(400)], LABELS_SCHEMA)
    held_out = (
        score_quality(documents(spark, rows), labels).filter("doc_id >= 400").collect()
    )
    assert np.mean([row.predicted == row.doc_id % 2 for row in held_out]) > 0.95


def test_reject_share_controls_rejection_rate(spark, medium):
    docs, labels = (
        queries.read_table(spark, medium, name) for name in ("documents", "labels")
    )
    predicted = rows_of(score_quality(docs, labels, reject_share=0.4), "predicted")
    assert np.mean(predicted) == pytest.approx(0.6, abs=0.02)


def test_ranker_handles_edge_cases_dirty_labels_and_empty_input(spark, odd, nothing):
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, None),
        (3, 0),
        (3, 1),
        (None, 0),
        (100, 0),
        (104, 0),
    ]
    labels = literal_table(spark, label_rows, LABELS_SCHEMA)
    rows = score_quality(odd, labels).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert scores[101] == scores[102] < 0.3 <= scores[0] == scores[111]

    assert set(rows_of(score_quality(odd, labels.limit(0)), "score")) == {(0.5,)}
    assert set(rows_of(score_quality(odd, labels.filter("quality = 0")), "score")) == {
        (0.0,)
    }
    assert score_quality(nothing, labels).count() == 0


def test_rules_match_reference_sql_and_reject_low_quality_documents(spark, medium):
    result = queries.quality_rules(spark, medium)
    labels = read_quality_labels(medium)
    assert_matches_sql(result, medium, sql.BASE_QUALITY_RULES, ["kept", "distance"])
    rows = result.collect()
    assert not any(row.kept for row in rows if row.base_failed)

    def get_pass_rate(label):
        return np.mean(
            [
                r.kept
                for r in rows
                if labels.get(r.doc_id) == label and not r.base_failed
            ]
        )

    assert get_pass_rate(1) > 0.98 and get_pass_rate(0) < 0.05


def test_detects_outliers_per_source(spark):
    rng = random.Random(8)
    rows = [(i, generate_text(rng, 120), "aa", "books") for i in range(200)]
    rows += [
        (i, generate_text(rng, 120).replace(" ", "| "), "aa", "tables")
        for i in range(200, 400)
    ]
    rows += [(400, rows[0][1], "aa", "tables"), (401, rows[200][1], "aa", "books")]
    rejected_df = apply_quality_rules(documents(spark, rows)).filter("NOT kept")
    assert rows_of(rejected_df, "doc_id") == [(400,), (401,)]


def test_robust_fit_tolerates_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    points = rng.multivariate_normal([3, -2], covariance, 5000)
    points[:1000] += [8, -8]
    rows = [(b"k", x) for x in points.tolist()]
    points_df = literal_table(spark, rows, "key binary, x array<double>")
    with Workspace(spark, "robust") as workspace:
        model = fit_robust_models(
            workspace, points_df, [0.01, 0.01], support=0.75
        ).rows.first()
    whitening = np.reshape(model.whitening, (2, 2))
    scatter = np.linalg.inv(whitening.T @ whitening)
    assert model.centre == pytest.approx([3, -2], abs=0.1)
    assert scatter / scatter[0, 0] == pytest.approx(covariance, abs=0.08)


def test_rules_handle_edge_cases_and_empty_input(odd, nothing, tmp_path):
    result = apply_quality_rules(odd)
    assert (
        rows_of(result.filter("doc_id = 200 OR doc_id IS NULL"), "kept")
        == [(True,)] * 5
    )
    unique_id_rows = [row[:2] for row in edge_case_rows() if row[0] not in (200, None)]
    table = pa.table(list(zip(*unique_id_rows, strict=True)), ["doc_id", "text"])
    pq.write_table(table, tmp_path / "documents.parquet")
    unique_id_df = result.filter("doc_id != 200")
    assert_matches_sql(
        unique_id_df, tmp_path, sql.BASE_QUALITY_RULES, ["kept", "distance"]
    )
    assert apply_quality_rules(nothing).count() == 0
