"""Cluster similar sets from candidate buckets without materializing every pair in a bucket."""

from fractions import Fraction
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.union_find import UnionFind
from tierhouse.llm.workspace import MaterializedTable, Workspace

PARITY_WORDS = 32

_BLOCK_MEMBERS = 512
_CROWDED_MEMBERS = 16


class Shingling(Protocol):
    """A strategy for converting texts to sets, with the Jaccard threshold for linking two sets."""

    threshold: Fraction

    def sketch(self, texts: DataFrame) -> DataFrame:
        """Compute the set `size` and a `parity` bitmap of `PARITY_WORDS` longs for each `node`.

        Each element of the set built from `text` flips one parity bit, selected by its hash.
        """

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Add a `similar` flag based on the exact Jaccard similarity of texts `a` and `b`."""


def as_threshold(similarity: float) -> Fraction:
    """Convert a similarity to an exact fraction, so rounding cannot drop pairs at the threshold."""
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    return Fraction(similarity).limit_denominator(10_000)


def cluster_buckets(
    work: Workspace, members: MaterializedTable, texts: DataFrame, sets: Shingling
) -> UnionFind:
    """Union all similar node pairs that share a bucket, one as a probe and the other as indexed.

    `members` has `bucket`, `node`, the flags `probes` and `indexed`, and a `weight` measuring how
    representative the node is; `texts` has the `text` of each `node`.

    Each member is first compared only with its bucket's leader, the member of highest weight. This
    clusters any group of near-duplicates in a linear number of comparisons. `_remaining_pairs`
    then searches the other members for pairs the first pass missed, so no link is lost.
    """
    union_find = UnionFind(work)
    if not members.count:
        return union_find
    texts = work.store(
        members.prefilter(texts, "node").select("node", "text").distinct()
    ).rows
    max_weight_node = F.max(F.struct("weight", "node"))["node"].alias("other")
    leaders = work.store(members.rows.groupBy("bucket").agg(max_weight_node)).rows
    non_leaders = work.store(
        members.rows.join(leaders, "bucket").filter("node != other")
    ).rows
    union_find.union(
        _verify_candidate_pairs(
            work, non_leaders.selectExpr("node AS one", "other"), texts, sets
        )
    )
    members_with_roots = union_find.find(
        _merge_hot_buckets(work, non_leaders), "node", "root"
    )
    candidate_pairs = _remaining_pairs(work, members_with_roots, texts, sets)
    if candidate_pairs is not None:
        union_find.union(_verify_candidate_pairs(work, candidate_pairs, texts, sets))
    return union_find


def _verify_candidate_pairs(
    work: Workspace, pairs: DataFrame, texts: DataFrame, sets: Shingling
) -> DataFrame:
    """Deduplicate the node pairs (`one`, `other`) and return those that meet the threshold."""
    text_pairs = pairs.distinct().join(texts.toDF("other", "b"), "other")
    text_pairs = text_pairs.join(texts.toDF("one", "a"), "one")
    return work.store(
        sets.compare(text_pairs).select("one", "other", "similar")
    ).rows.filter("similar")


def _merge_hot_buckets(work: Workspace, members: DataFrame) -> DataFrame:
    """Merge hot buckets with the same leader (`other`) when that reduces the number of pairs.

    Near-duplicates share most of their buckets and would be paired again in each. A row's `probes`
    and `indexed` become arrays of its original buckets, so the candidate set is unchanged.
    """
    roles = ("probes", "indexed")
    role_arrays = (f"if({role}, array(bucket), array()) AS {role}" for role in roles)
    unmerged = members.selectExpr("bucket", "node", *role_arrays)
    bucket_sizes = members.groupBy("bucket", "other").count()
    hot_buckets = work.store(bucket_sizes.filter(F.col("count") >= _CROWDED_MEMBERS))
    if not hot_buckets.count:
        return unmerged
    pair_counts = hot_buckets.rows.groupBy("other").agg(
        F.min("bucket").alias("pool"), F.sum(F.pow("count", 2)).alias("pairs")
    )
    hot_members = members.join(hot_buckets.lookup(), "bucket", "left_semi")
    merged_sizes = hot_members.groupBy("other").agg(
        F.count_distinct("node").alias("nodes")
    )
    merge_targets = pair_counts.join(merged_sizes, "other").filter(
        "pow(nodes, 2) < pairs"
    )
    bucket_mapping = work.store(
        hot_buckets.rows.join(merge_targets, "other").select("bucket", "pool")
    ).lookup()
    role_aggs = (F.collect_list(F.when(F.col(role), F.col("bucket"))) for role in roles)
    merged = (
        members.join(bucket_mapping, "bucket").groupBy("pool", "node").agg(*role_aggs)
    )
    return work.store(
        unmerged.join(bucket_mapping, "bucket", "left_anti").union(merged)
    ).rows


def _remaining_pairs(
    work: Workspace, members: DataFrame, texts: DataFrame, sets: Shingling
) -> DataFrame | None:
    """Return cross-cluster candidate pairs within each bucket, or None if no bucket spans clusters.

    Only members outside their bucket's largest cluster form the left side of the join, which emits
    only pairs that pass `_may_be_similar`. Large buckets are split into blocks that run in separate
    tasks to limit skew.
    """
    cluster_sizes = members.groupBy("bucket", "root").count()
    mixed_buckets = work.store(
        cluster_sizes.groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            F.ceil(F.sum("count") / _BLOCK_MEMBERS).alias("blocks"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    if not mixed_buckets.count:
        return None
    candidates = work.store(members.join(mixed_buckets.lookup(), "bucket"))
    sketches = work.store(sets.sketch(candidates.prefilter(texts, "node")))
    with_sketches = candidates.rows.join(sketches.lookup(64 + 8 * PARITY_WORDS), "node")
    parity_cols = (
        F.expr(f"coalesce(parity[{n}], 0) AS word{n}") for n in range(PARITY_WORDS)
    )
    member_struct = F.struct("node", "root", "probes", "indexed", "size", *parity_cols)
    left_df = with_sketches.filter("root != largest").select(
        "bucket",
        F.expr("explode(sequence(0L, blocks - 1)) AS block"),
        member_struct.alias("a"),
    )
    right_df = with_sketches.select(
        "bucket",
        F.expr("pmod(xxhash64(node), blocks) AS block"),
        F.expr("root = largest AS inside"),
        member_struct.alias("b"),
    )
    is_candidate_pair = F.expr(
        "(inside OR a.root < b.root)"
        " AND (arrays_overlap(a.probes, b.indexed) OR arrays_overlap(b.probes, a.indexed))"
    )
    pairs = left_df.join(right_df, ["bucket", "block"]).filter(
        _may_be_similar(sets.threshold) & is_candidate_pair
    )
    return pairs.selectExpr(
        "least(a.node, b.node) AS one", "greatest(a.node, b.node) AS other"
    )


def _may_be_similar(threshold: Fraction) -> Column:
    """Build a similarity prefilter with no false negatives.

    The size difference and the parity Hamming distance are lower bounds on the size of the
    symmetric difference.
    """
    numerator, denominator = threshold.as_integer_ratio()
    hamming_distance = " + ".join(
        f"bit_count(a.word{n} ^ b.word{n})" for n in range(PARITY_WORDS)
    )
    max_diff = (
        f"{denominator - numerator}L * (a.size + b.size) DIV {denominator + numerator}"
    )
    return F.expr(
        f"abs(a.size - b.size) <= {max_diff} AND {hamming_distance} <= {max_diff}"
    )
