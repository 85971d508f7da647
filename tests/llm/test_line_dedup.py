"""Test fuzzy line deduplication against brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    components,
    documents,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import sort_rows, get_physical_plan, rows_of
from tierhouse.llm import line_dedup, queries
from tierhouse.llm.line_dedup import band_keys, remove_repeated_lines
from tierhouse.llm.workspace import Workspace
from tierhouse.sources.literals import literal_table

WHITESPACE = " \t\r\f\v"
RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def brute_force_line_dedup(rows):
    docs = sorted({row[:2] for row in rows}, key=lambda doc: (doc[0] is None, doc[0]))
    lines = [
        (doc, pos, line.strip(WHITESPACE))
        for doc in docs
        for pos, line in enumerate((doc[1] or "").split("\n"))
        if line.strip(WHITESPACE)
    ]
    shingle_sets = [
        {line[i : i + 9] for i in range(max(len(line) - 8, 1))} for *_, line in lines
    ]
    labels = components(shingle_sets, Fraction(4, 5))
    duplicates = {line[:2] for i, line in enumerate(lines) if labels[i] != i}

    def build_expected_row(doc):
        if doc[1] is None:
            return *doc, 0, 0
        doc_lines = doc[1].split("\n")
        kept_lines = [
            line for pos, line in enumerate(doc_lines) if (doc, pos) not in duplicates
        ]
        return (
            doc[0],
            "\n".join(kept_lines),
            len(doc_lines),
            len(doc_lines) - len(kept_lines),
        )

    return sort_rows(build_expected_row(row[:2]) for row in rows)


def test_query_matches_brute_force(spark, small):
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(small)]
    result = queries.line_dedup(spark, small)
    assert rows_of(result) == brute_force_line_dedup(rows)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))


def test_removes_transitive_duplicates_and_keeps_partial_overlaps(spark):
    rng = random.Random(2)
    words = generate_text(rng, 400, "cc").split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 120, 3)]
    partial = " ".join(words[:70] + words[300:330])
    rows = [
        (7, "\n".join([chain[20], "", f"  {chain[20]}\r", partial])),
        (8, "\n".join(chain)),
    ]
    result = rows_of(remove_repeated_lines(documents(spark, rows)), *RESULT_COLUMNS)
    assert result == [(7, f"{chain[20]}\n\n{partial}", 4, 1), (8, "", 40, 40)]


def test_handles_edge_cases_and_empty_input(odd, nothing):
    result = remove_repeated_lines(odd)
    assert result.columns == odd.columns
    assert rows_of(result, *RESULT_COLUMNS) == brute_force_line_dedup(edge_case_rows())
    assert remove_repeated_lines(nothing).count() == 0


def test_lsh_banding_has_high_recall_at_threshold(spark):
    rng, lines = random.Random(4), []
    for i in range(2000):
        n_shingles = rng.choice([50, 100, 400])
        text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé😀", k=n_shingles + 8))
        lines += [
            (2 * i, 1, text[n_shingles // 10 :]),
            (2 * i + 1, 1, text[: -n_shingles // 10]),
        ]
    lines_df = literal_table(spark, lines, "node int, weight int, text string")
    keys = {
        row.node: set(row.buckets) for row in band_keys(lines_df, 9, 10, 4).collect()
    }
    assert (
        sum(bool(keys[node] & keys[node + 1]) for node in range(0, 4000, 2)) / 2000
        > 0.98
    )


def test_short_lines_with_disjoint_shingles_share_no_buckets(spark):
    rng = random.Random(5)
    texts = {
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 20)))
        for _ in range(2000)
    }
    lines = [(node, 1, text) for node, text in enumerate(sorted(texts))]
    lines_df = literal_table(spark, lines, "node int, weight int, text string")
    keys = [
        key for row in band_keys(lines_df, 9, 10, 4).collect() for key in row.buckets
    ]
    assert len(set(keys)) == 10 * len(texts)


@pytest.mark.parametrize(("bands", "band_rows"), [(1, 1), (10, 4), (23, 3)])
def test_buckets_depend_only_on_shingle_set(spark, bands, band_rows):
    phrase = "the quick brown fox jumps over a lazy dog "
    lines = [(start, 1, (phrase * (3 + start))[start:]) for start in range(12)]
    lines_df = literal_table(spark, lines, "node int, weight int, text string")
    keys = {
        tuple(row.buckets) for row in band_keys(lines_df, 9, bands, band_rows).collect()
    }
    assert [len(buckets) for buckets in keys] == [bands]


def test_repeated_shingles_count_once_and_threshold_is_inclusive(spark):
    rng = random.Random(6)
    boundary, below = (
        "".join(rng.choices("abcdefghijklmnop", k=108)) for _ in range(2)
    )
    texts = [
        "la di da, " * 3,
        "la di da, " * 50,
        boundary,
        boundary[:-20],
        below,
        below[:-21],
    ]
    result = remove_repeated_lines(documents(spark, list(enumerate(texts))))
    assert rows_of(result, "doc_id", "n_removed") == list(enumerate([0, 1, 0, 1, 0, 0]))


def test_groups_shingles_by_long_keys_and_disables_dictionary_encoding(
    spark, monkeypatch
):
    plans = []
    encodings = set()
    original_store = Workspace.store

    def spy_store(workspace, df, **kwargs):
        plans.append(get_physical_plan(df))
        stored = original_store(workspace, df, **kwargs)
        for file in stored.rows.inputFiles():
            for row_group in pq.read_metadata(urlparse(file).path).to_dict()[
                "row_groups"
            ]:
                encodings.update(
                    *(column["encodings"] for column in row_group["columns"])
                )
        return stored

    monkeypatch.setattr(Workspace, "store", spy_store)
    line = "".join(random.Random(7).choices("abcdefghijklmnop", k=200))
    result = remove_repeated_lines(
        documents(spark, [(1, line), (2, f"{line[:-3]}\n" * 50)])
    )
    assert rows_of(result, "doc_id", "n_removed") == [(1, 0), (2, 50)]
    (keys,) = re.findall(
        r"keys=\[([^]]*)\], functions=\[partial_min\(least", "\n".join(plans)
    )
    assert all(key.endswith("L") for key in keys.split(", "))
    assert encodings and not any("DICTIONARY" in encoding for encoding in encodings)


def test_buckets_are_independent_of_shingles_per_row(spark, monkeypatch):
    rng = random.Random(8)
    lines = [
        (size, 1, "".join(rng.choices("abcdefghé😀", k=size))) for size in range(1, 120)
    ]
    lines_df = literal_table(spark, lines, "node int, weight int, text string")
    keys = rows_of(band_keys(lines_df, 9, 10, 4))
    monkeypatch.setattr(line_dedup, "_SHINGLES_PER_ROW", 8)
    assert rows_of(band_keys(lines_df, 9, 10, 4)) == keys
