"""Test PII detection. All addresses, numbers, keys and names here are synthetic."""

import hashlib
import random
import re

import numpy as np

from tests.llm.corpus import documents, edge_case_rows, read_table_rows
from tests.support import get_physical_plan
from tierhouse.llm import queries
from tierhouse.llm.pii import (
    estimate_labeler_accuracies,
    detect_pii,
    train_span_classifier,
)


def digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(match)))
    )
    return (
        13 <= len(digits(match)) <= 19
        and sum(sum(divmod(d, 10)) for d in luhn_terms) % 10 == 0
    )


BASE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(docs):
    pii_df = detect_pii(docs, train_span_classifier(docs))
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(pii_df))
    return pii_df.select("text", "spans").collect()


def test_base_spans_match_reference_regexes_on_edge_cases(spark):
    rng = random.Random(6)
    fragments = [
        *"a@.+-_ ()019é😀\n",
        *["a@b.co", "10.0.0.1", "256", "00000000000000000000007", "9" * 25, ".1.2.3"],
        *[
            "4111 1111 1111 1111",
            "378282246310005",
            "+33 6 12 34 56 78",
            "+1 (212) 555-0100",
        ],
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    texts += [
        "a@b.c " * 3000,
        "1 " * 100_000,
        "+1" + "." * 100_000,
        "a@b" + ".c" * 100_000,
    ]
    for text, spans in collect_spans(documents(spark, enumerate(texts))):
        assert [span[:3] for span in spans if span.base] == base_spans(text), repr(text)


def test_query_reports_base_spans_and_ignores_plain_prose(spark, medium):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, medium).collect()
    }
    for doc in read_table_rows(medium):
        row, spans = rows_by_id.pop(doc["doc_id"]), base_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", doc["text"])
    assert not rows_by_id


def test_labeler_votes_detect_spans_missed_by_base_patterns(spark):
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    cases = {
        "Please call (212) 555-0100 today": [("phone", "(212) 555-0100")],
        "Your order 104 220 3301 is here": [],
        "her ssn is 219-09-9999.": [("ssn", "219-09-9999")],
        f'token = "{key}"': [("secret", key)],
        f"fixed in commit {key}": [],
        "Dear Maria Quintano, ask Dr. Okoro": [
            ("name", "Maria Quintano"),
            ("name", "Dr. Okoro"),
        ],
        "He lives at 12 Old Mill Road now": [("address", "12 Old Mill Road")],
        "The Great Plains lie west of Lake Erie": [],
    }
    actual = {
        text: [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in collect_spans(documents(spark, enumerate(cases)))
    }
    assert actual == cases


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.65])
    labels = rng.choice([-1, 1], (20_000, 1))
    correct = rng.random((20_000, 3)) < accuracies
    voted = rng.random((20_000, 3)) < 0.7
    votes, counts = np.unique(
        np.where(correct, labels, -labels) * voted, axis=0, return_counts=True
    )
    assert np.abs(estimate_labeler_accuracies(votes, counts) - accuracies).max() < 0.02


def test_finds_no_spans_in_edge_cases_long_runs_or_empty_input(spark, odd, nothing):
    assert [spans for _, spans in collect_spans(odd)] == [[]] * len(edge_case_rows())
    runs = ["a" * 500_000 + " @", "7" * 500_000, "A" + "a" * 500_000 + " 1"]
    assert [spans for _, spans in collect_spans(documents(spark, enumerate(runs)))] == [
        []
    ] * 3
    assert collect_spans(nothing) == []
