"""Test chunk-based exact deduplication against direct text comparison."""

import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import assert_matches_sql, sort_rows, rows_of
from tierhouse.llm import queries, sql
from tierhouse.llm.exact_dedup import content_defined_chunks, exact_duplicates


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").encode().lower()].append((doc_id,))
    return sort_rows(
        (
            doc_id,
            sort_rows(ids)[-1][0],
            len(ids),
            i == len(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for i, (doc_id,) in enumerate(sort_rows(ids), 1)
    )


def test_query_matches_reference_sql(spark, medium):
    assert_matches_sql(queries.exact_dedup(spark, medium), medium, sql.EXACT_DUPLICATES)


def test_handles_edge_cases_and_empty_input(odd, nothing):
    assert rows_of(exact_duplicates(odd, chunk_bytes=32)) == expected_duplicate_groups(
        edge_case_rows()
    )
    assert exact_duplicates(nothing).count() == 0


def test_chunking_is_lossless_and_stable_under_insertion():
    text = generate_text(random.Random(1), 5000).encode()
    chunks = content_defined_chunks(text, 256)
    assert b"".join(chunks) == text and len(chunks) > 50
    assert len(set(chunks) - set(content_defined_chunks(b"shifted " + text, 256))) <= 2
    assert max(map(len, content_defined_chunks(b"a" * 100_000, 256))) <= 8 * 256


def test_hash_collisions_are_resolved_or_raise(spark):
    rows = [(i, f"text {i % 20}") for i in range(30)]
    assert rows_of(
        exact_duplicates(documents(spark, rows), id_bytes=1)
    ) == expected_duplicate_groups(rows)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        ValueError, match="apart"
    ):
        patch.setattr("tierhouse.llm.exact_dedup._SALTS", 2)
        exact_duplicates(
            documents(spark, [(i, str(i)) for i in range(257)]), id_bytes=1
        )
