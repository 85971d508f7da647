"""Exact document self-join on the Jaccard similarity of word shingles.

See `partition_signatures` for the candidate filter. Most sets have enough unique segments to rule
out any match; only the remaining sets select probes and go through verification.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.llm.batches import map_texts
from tierhouse.llm.buckets import PARITY_WORDS, as_threshold, cluster_buckets
from tierhouse.llm.columns import evaluate_once, content_digest, text_or_empty
from tierhouse.llm.partition_signatures import Shingler
from tierhouse.llm.union_find import UnionFind
from tierhouse.llm.workspace import MaterializedTable, Workspace


def jaccard_components(
    docs: DataFrame, words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. A text's shingle set holds its
    distinct n-grams of `words` words; a shorter text is a single shingle. Two rows match if the
    Jaccard similarity of their sets is at least `similarity`. Each connected component of matches
    is identified by its minimum `doc_id`, and its size is its row count. No match is missed.

    Null texts and texts without words never match. Duplicate rows match like any other exact
    copies. Null ids are included, but a component id is null only if all of its ids are null.
    """
    with Workspace(docs.sparkSession, "jaccard-join") as workspace:
        components = _assign_components(
            workspace, docs, Shingler(words, as_threshold(similarity))
        )
        return workspace.keep(
            components.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "if(first IS NULL, doc_id, first.doc_id) AS component_id",
                "coalesce(members, 1L) AS component_size",
            )
        ).rows


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep exactly one row, unchanged, with the minimum id in each of the `jaccard_components`."""
    with Workspace(docs.sparkSession, "jaccard-join") as workspace:
        components = _assign_components(
            workspace, docs, Shingler(words, as_threshold(similarity))
        )
        duplicates = workspace.keep(
            components.filter("first IS NOT NULL")
            .groupBy(
                F.col("doc_id").alias("judged_id"), F.col("node").alias("judged_node")
            )
            .agg(
                F.expr(
                    "bool_or(doc_id <=> first.doc_id AND node = first.node) AS stays"
                ),
                F.count("*").alias("repeats"),
            )
            .filter("NOT stays OR repeats > 1"),
            repeated=F.bool_or("stays"),
        )
    keyed_docs = docs.select(
        "doc_id",
        content_digest(text_or_empty()).alias("node"),
        F.struct("*").alias("row"),
    )
    join_cond = F.expr("doc_id <=> judged_id AND node = judged_node")
    deduplicated = keyed_docs.join(duplicates.lookup(), join_cond, "left_anti")
    if duplicates.figures["repeated"]:
        tied_rows = keyed_docs.join(
            duplicates.lookup(), join_cond & F.col("stays"), "left_semi"
        )
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("doc_id", "node").agg(canonical_row)
        )
    return deduplicated.select("row.*")


def _assign_components(
    workspace: Workspace, docs: DataFrame, shingler: Shingler
) -> DataFrame:
    """Return each row's `doc_id`, `node` and `size`, with its component's `first` and `members`.

    The component columns are null for unmatched rows. A node is the digest of a text, so exact
    duplicates share a node from the start.
    """
    node = content_digest(text_or_empty()).alias("node")
    texts = docs.select(evaluate_once("doc_id", text_or_empty().alias("text"), node))
    partitions = workspace.store(_partition_shingles(texts, shingler)).rows
    probe_nodes = workspace.store(_find_probe_nodes(workspace, partitions))
    union_find = UnionFind(workspace)
    if probe_nodes.count:
        members = _build_bucket_members(workspace, texts, probe_nodes, shingler)
        union_find = cluster_buckets(workspace, members, texts, _WordShingles(shingler))

    rows = union_find.find(partitions.filter("home"), "node", "root")
    rows = rows.select(
        "doc_id", "node", "size", F.expr("if(size > 0, root, NULL) AS root")
    )
    components = rows.groupBy("root").agg(
        F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "node")).alias(
            "first"
        ),
        F.count("*").alias("members"),
    )
    return rows.join(
        workspace.store(components.filter("members > 1")).lookup(128), "root", "left"
    )


def _partition_shingles(texts: DataFrame, shingler: Shingler) -> DataFrame:
    """Return one row per text and size band, with the keys of its non-empty `subsets`.

    Exactly one row per text is flagged as `home`.
    """

    def partition_text(text: bytes) -> list[tuple]:
        shingles = shingler.hashed_set(text)
        size = len(shingles)
        return [
            (
                size,
                part.band,
                part.band >= size,
                part.probes_needed,
                part.filled_subsets(),
            )
            for part in shingler.partitions(shingles)
        ] or [(0, 0, True, 0, [])]

    fields = (
        "size: bigint, band: bigint, home: boolean, needed: int, subsets: array<bigint>"
    )
    bands = map_texts(partition_text, F.col("text"), f"array<struct<{fields}>>")
    partitions = texts.select("doc_id", "node", F.inline(bands))
    return partitions.withColumn("row", F.monotonically_increasing_id())


def _find_probe_nodes(workspace: Workspace, partitions: DataFrame) -> DataFrame:
    """Return each `node` and `band` with too few unique subsets to rule out a match.

    `deep` is set if the cheapest subsets are insufficient or would yield more candidates than the
    set has shingles, which makes it worth costing the one-deletion neighbourhoods too. `weight` is
    highest for the set that overlaps most with other sets.
    """
    duplicates = partitions.groupBy("node", "band").agg(
        F.min("row").alias("first"), F.count("*").alias("copies")
    )
    duplicates = workspace.store(duplicates.filter("copies > 1"))
    deduplicated = partitions.join(duplicates.lookup(), ["node", "band"], "left")
    deduplicated = deduplicated.filter("first IS NULL OR row = first").selectExpr(
        "node", "band", "size", "size(subsets) - needed AS spare", "subsets"
    )
    entries = deduplicated.withColumn("key", F.explode("subsets")).drop("subsets")
    shared_keys = workspace.store(entries.groupBy("key").count().filter("count > 1"))
    overlaps = (
        shared_keys.prefilter(entries, "key")
        .join(shared_keys.lookup(40), "key")
        .drop("key")
    )
    underfilled = deduplicated.filter("spare < 0").drop("subsets")
    costs = (
        overlaps.unionByName(underfilled, allowMissingColumns=True)
        .groupBy("node", "band", "size", "spare")
        .agg(F.sort_array(F.collect_list(F.col("count") - 1)).alias("costs"))
        .filter("size(costs) > spare")
    )
    min_cost = (
        "aggregate(slice(costs, 1, size(costs) - spare), 0L, (sum, cost) -> sum + cost)"
    )
    return costs.selectExpr(
        "node",
        "band",
        f"spare < 0 OR {min_cost} > size AS deep",
        "aggregate(costs, 0L, (sum, cost) -> sum + cost) AS weight",
    )


def _build_bucket_members(
    workspace: Workspace,
    texts: DataFrame,
    probe_nodes: MaterializedTable,
    shingler: Shingler,
) -> MaterializedTable:
    """Compute probe costs from the inverted index and build a bucket for each selected key."""
    candidate_probes = workspace.store(
        _generate_candidate_probes(texts, probe_nodes, shingler)
    )

    def compute_index_keys(text: bytes) -> np.ndarray:
        shingles = shingler.hashed_set(text)
        keys = (part.index_keys() for part in shingler.partitions(shingles))
        return np.concatenate([shingles[:0], *keys])

    keys = map_texts(compute_index_keys, F.col("text"), "array<bigint>")
    index = texts.select("node", F.explode(keys).alias("key"))
    postings = workspace.store(candidate_probes.prefilter(index, "key").distinct())
    posting_counts = workspace.store(postings.rows.groupBy("key").count())

    # Exclude self-matches from the cost: they occur at level 1 but not at level 2.
    probe_costs = candidate_probes.rows.join(
        posting_counts.lookup(40), "key", "left"
    ).withColumn("cost", F.expr("coalesce(count, 0) - if(level = 1, 1, 0)"))
    selected = workspace.store(_select_cheapest_probes(probe_costs))
    matches = selected.prefilter(postings.rows, "key").join(
        selected.rows, "key", "left_semi"
    )
    roles = selected.rows.selectExpr("key", "node", "true AS probes").union(
        matches.selectExpr("key", "node", "false")
    )
    members = roles.groupBy(F.col("key").alias("bucket"), "node").agg(
        F.bool_or("probes").alias("probes"),
        F.bool_or(~F.col("probes")).alias("indexed"),
    )
    weights = probe_nodes.rows.groupBy("node").agg(F.max("weight").alias("weight"))
    return workspace.store(members.join(weights, "node", "left"))


def _generate_candidate_probes(
    texts: DataFrame, probe_nodes: MaterializedTable, shingler: Shingler
) -> DataFrame:
    """Return one row per key of every candidate probe for `probe_nodes`."""
    fields = [("needed", pa.int32()), ("segment", pa.int32()), ("level", pa.int32())]
    return_type = pa.list_(pa.struct([*fields, ("keys", pa.list_(pa.int64()))]))

    def build_probes(text: pa.Scalar, band: pa.Scalar, deep: pa.Scalar) -> pa.Array:
        parts = shingler.partitions(shingler.hashed_set(text.as_py()))
        part = next(part for part in parts if part.band == band.as_py())
        probes = [(part.probes_needed, *probe) for probe in part.probes(deep.as_py())]
        return pa.array([probes], return_type)

    @F.arrow_udf(
        "array<struct<needed: int, segment: int, level: int, keys: array<bigint>>>"
    )
    def build_probes_udf(texts: pa.Array, bands: pa.Array, deep: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(build_probes, texts, bands, deep)))

    queries = (
        probe_nodes.prefilter(texts, "node")
        .groupBy("node")
        .agg(F.first("text").alias("text"))
    )
    candidate_probes = queries.join(probe_nodes.lookup(), "node").select(
        "node",
        "band",
        F.inline(build_probes_udf(F.col("text").cast("binary"), "band", "deep")),
    )
    return candidate_probes.withColumn("key", F.explode("keys")).drop("keys")


def _select_cheapest_probes(probe_costs: DataFrame) -> DataFrame:
    """Greedily select each node's cheapest probes and return the `key`s that match another set.

    A segment's level-2 probe requires its level-1 probe, so it is never ranked ahead of it.
    """
    probes = probe_costs.groupBy("node", "band", "needed", "segment", "level").agg(
        F.sum("cost").alias("cost"),
        F.expr("collect_list(if(cost > 0, key, NULL)) AS keys"),
    )
    level_window = Window.partitionBy("node", "band", "segment").orderBy("level")
    rank_window = Window.partitionBy("node", "band").orderBy(
        "price", "level", "segment"
    )
    ranked = probes.repartition("node", "band").withColumn(
        "price", F.max("cost").over(level_window)
    )
    ranked = ranked.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter("rank <= needed").select(
        "node", F.explode("keys").alias("key")
    )


@dataclass(frozen=True)
class _WordShingles:
    """Adapter that applies a `Shingler` to DataFrame columns."""

    shingler: Shingler

    @property
    def threshold(self) -> Fraction:
        return self.shingler.threshold

    def sketch(self, texts: DataFrame) -> DataFrame:
        shingler = self.shingler

        def sketch_text(text: bytes) -> tuple[int, np.ndarray]:
            shingles = shingler.hashed_set(text)
            bin_counts = np.bincount(
                shingles % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS
            )
            return len(shingles), np.packbits(bin_counts & 1).view(np.int64)

        sketch = map_texts(
            sketch_text, F.col("text"), "struct<size: bigint, parity: array<bigint>>"
        )
        return texts.select("node", sketch.alias("sketch")).select("node", "sketch.*")

    def compare(self, pairs: DataFrame) -> DataFrame:
        shingler = self.shingler

        @F.arrow_udf("boolean")
        def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            to_shingles = lru_cache(4)(shingler.exact_set)
            texts = zip(left_texts, right_texts, strict=True)
            return pa.array(
                [
                    shingler.similar(to_shingles(a.as_py()), to_shingles(b.as_py()))
                    for a, b in texts
                ]
            )

        return pairs.withColumn(
            "similar", is_similar(F.expr("binary(a)"), F.expr("binary(b)"))
        )
