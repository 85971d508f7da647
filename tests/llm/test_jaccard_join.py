"""Test the partition-based Jaccard similarity join against brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpus import (
    components,
    documents,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import sort_rows, rows_of
from tierhouse.llm import buckets, queries
from tierhouse.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tierhouse.llm.partition_signatures import Shingler
from tierhouse.llm.union_find import UnionFind
from tierhouse.llm.workspace import Workspace
from tierhouse.sources.literals import literal_table


def brute_force_components(rows, shingle_size, threshold):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1))
        return {tuple(words[i : i + shingle_size]) for i in starts if words}

    shingle_sets = [get_shingles(text) for _, text, *_ in rows]
    labels = components(shingle_sets, Fraction(str(threshold)))
    results = []
    for row, shingles, label in zip(rows, shingle_sets, labels, strict=True):
        ids = [
            doc[0]
            for doc, doc_label in zip(rows, labels, strict=True)
            if doc_label == label
        ]
        min_id = min((id_ for id_ in ids if id_ is not None), default=None)
        results.append((row[0], len(shingles), min_id, len(ids)))
    return sort_rows(results)


def generate_near_duplicates(seed):
    """Generate texts of varying lengths, with edited variants on both sides of any threshold."""
    rng, texts = random.Random(seed), []
    for size in (2, 5, 9, 13, 19, 28, 42, 62, 92, 200):
        variants = [generate_text(rng, size).split()]
        for _ in range(120 if size == 62 else 18):
            words = list(rng.choice([variants[0], rng.choice(variants)]))
            for _ in range(rng.randint(1, 1 + size // 20)):
                pos = rng.choice([len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randrange(2)] = generate_text(
                    rng, rng.randrange(4)
                ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_query_matches_brute_force(spark, medium):
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(medium)]
    assert rows_of(queries.jaccard_join(spark, medium)) == brute_force_components(
        rows, 3, 0.9
    )


def test_clusters_near_threshold_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr("tierhouse.llm.workspace.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("tierhouse.llm.workspace.MAX_FILTER_WORDS", 1)
    monkeypatch.setattr("tierhouse.llm.buckets._BLOCK_MEMBERS", 8)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = generate_near_duplicates(1)
    assert rows_of(
        jaccard_components(documents(session, rows), 3, 0.8)
    ) == brute_force_components(rows, 3, 0.8)


def test_near_duplicates_are_not_recompared_in_every_shared_bucket(spark, monkeypatch):
    rng = random.Random(5)
    rows = []
    member_counts = []
    remaining_pairs = buckets._remaining_pairs
    base_words = generate_text(rng, 150).split()
    for doc_id in range(200):
        words = list(base_words)
        for edit in range(1 + doc_id % 3):
            words[rng.randrange(len(words))] = f"w{doc_id}x{edit}"
        rows.append((doc_id, " ".join(words)))

    def spy_remaining_pairs(workspace, members, *args):
        member_counts.append(members.count())
        return remaining_pairs(workspace, members, *args)

    monkeypatch.setattr(buckets, "_remaining_pairs", spy_remaining_pairs)
    assert rows_of(
        jaccard_components(documents(spark, rows), 3, 0.9)
    ) == brute_force_components(rows, 3, 0.9)
    assert 0 < sum(member_counts) < 15 * len(rows)


def test_handles_edge_cases_and_empty_input(odd, nothing):
    expected = brute_force_components(edge_case_rows(), 5, 0.8)
    assert rows_of(jaccard_components(odd)) == expected
    assert jaccard_components(nothing).count() == 0

    deduped_df = drop_near_duplicates(odd)
    assert deduped_df.dtypes == odd.dtypes
    assert deduped_df.count() == round(sum(1 / size for *_, size in expected))
    assert {row.doc_id for row in deduped_df.collect()} == {
        min_id for _, _, min_id, _ in expected
    }


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (5, 8, 9, 10)]
)
def test_no_false_negatives_for_any_probe_allocation(threshold):
    shingler = Shingler(1, threshold)
    rng = np.random.default_rng(0)
    for _ in range(400):
        union = rng.integers(-(2**63), 2**63, rng.integers(1, 150))
        diff_size = int(len(union) * (1 - threshold))
        offset = rng.integers(diff_size // 2 + 1)
        larger, smaller = union[offset:], union[: len(union) - diff_size + offset]
        index = {
            key for part in shingler.partitions(smaller) for key in part.index_keys()
        }

        can_miss = []
        for part in shingler.partitions(larger):
            hits = {
                probe[:2]: not index.isdisjoint(probe[2]) for probe in part.probes(True)
            }
            n_misses = sum(not hits[i, 1] and not hits[i, level] for i, level in hits)
            can_miss.append(n_misses >= part.probes_needed)
        assert not all(can_miss)


def test_union_find_merges_long_chains_and_stars_incrementally(spark):
    shuffled = random.Random(3).sample(range(1000, 1200), 200)
    chains = [(i, i + 1) for i in range(100)] + list(
        zip(shuffled, shuffled[1:], strict=False)
    )
    with Workspace(spark, "forest") as workspace:
        union_find = UnionFind(workspace)
        for edges in (chains, [(999, i) for i in (*range(500, 600), 1199)]):
            union_find.union(literal_table(spark, edges, "one bigint, other bigint"))
        roots = dict(union_find.find(spark.range(1200), "id", "root").collect())
    expected_roots = dict.fromkeys(range(101), 0)
    expected_roots |= dict.fromkeys([*range(500, 600), *range(999, 1200)], 500)
    assert roots == {node: expected_roots.get(node, node) for node in range(1200)}
