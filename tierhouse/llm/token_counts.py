"""Token counting, cached per text and tokenizer."""

import hashlib
import json
import os
from functools import partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tierhouse.llm.batches import SliceFunction, map_slices
from tierhouse.llm.columns import content_digest, text_or_empty
from tierhouse.llm.pieces import (
    TOKENIZER_SLICE_BYTES,
    split_distinct_pieces,
    iter_piece_batches,
    splits_at_spaces,
)
from tierhouse.llm.workspace import MaterializedTable, Workspace
from tierhouse.sources.folders import glob_paths
from tierhouse.sources.literals import literal_table

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer: str | Path,
    cache_dir: str,
    content: Column | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `was_cached` for each row.

    `tokenizer` is a `tokenizers` .json or a sentencepiece .model file; no special tokens are
    added. `content` is the normalised text to count. It defaults to the text column, and nulls
    are treated as empty strings.

    `cache_dir` stores counts keyed by content digest, with one partition per tokenizer version.
    Digests are joined against the cache, one document is encoded per cache miss, and the new
    counts are appended. A rerun can at worst append a duplicate count, which is harmless. Empty
    texts have zero tokens, and duplicate input rows are preserved.
    """
    spark = docs.sparkSession
    model = Path(tokenizer).read_bytes()
    library = "sentencepiece" if Path(tokenizer).suffix == ".model" else "tokenizers"
    tokenizer_hash = hashlib.sha256(
        f"{library} {version(library)} ".encode() + model
    ).hexdigest()
    partition_path = f"{cache_dir.rstrip('/')}/tokenizer={tokenizer_hash}"

    def read_cached_counts() -> DataFrame:
        if not glob_paths(spark, partition_path):
            return literal_table(spark, [], _CACHE_SCHEMA)
        return spark.read.schema(_CACHE_SCHEMA).parquet(partition_path)

    content = text_or_empty() if content is None else F.coalesce(content, F.lit(""))
    texts = docs.select("doc_id", content.alias("text"))
    texts = texts.withColumn("digest", content_digest(F.col("text")))
    with Workspace(spark, "token-counts") as workspace:
        n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
        digests = workspace.store(texts.select("doc_id", "digest", n_bytes)).rows
        first_docs = digests.groupBy("digest", "doc_id").count()
        first_docs = first_docs.groupBy("digest").agg(
            F.min(F.struct("count", "doc_id")).alias("first")
        )
        misses = workspace.store(
            first_docs.join(read_cached_counts(), "digest", "left_anti"),
            most_repeats=F.max("first.count"),
        )
        if misses.count:
            _encode_cache_misses(texts, misses, library, model).write.mode(
                "append"
            ).parquet(partition_path)
        counts = workspace.store(
            read_cached_counts().join(first_docs, "digest", "left_semi").distinct()
        )
        doc_counts = digests.join(counts.lookup(), "digest").join(
            misses.lookup(), "digest", "left"
        )
        was_cached = F.isnull("first").alias("was_cached")
        return workspace.keep(
            doc_counts.select("doc_id", "n_bytes", "n_tokens", was_cached)
        ).rows


def _encode_cache_misses(
    texts: DataFrame, misses: MaterializedTable, library: str, model: bytes
) -> DataFrame:
    """Count tokens once per cache miss. Only rows with the same id and text need deduplicating."""
    miss_lookup = misses.lookup().withColumnRenamed("digest", "missed")
    is_first = F.expr("digest = missed AND doc_id <=> first.doc_id")
    first_docs = texts.join(
        miss_lookup, is_first & F.expr("first.count = 1"), "left_semi"
    )
    if misses.figures["most_repeats"] > 1:
        duplicates = texts.join(
            miss_lookup, is_first & F.expr("first.count > 1"), "left_semi"
        )
        first_docs = first_docs.union(duplicates.distinct())
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)
    make_counter = (
        _sentencepiece_counter if library == "sentencepiece" else _json_counter
    )
    text_bytes = F.col("text").cast("binary")
    n_tokens = map_slices(
        lambda: make_counter(broadcast_model.value),
        text_bytes,
        "bigint",
        TOKENIZER_SLICE_BYTES,
    )
    return first_docs.select("digest", n_tokens.alias("n_tokens"))


def _json_counter(model: bytes) -> SliceFunction:
    # Each Spark task has one core, but by default the library starts a thread per machine core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return partial(_count_by_pieces, tokenizer, splits_at_spaces(json.loads(model)))


def _count_by_pieces(
    tokenizer: Tokenizer, at_spaces: bool, texts: pa.Array
) -> pa.Array:
    pieces, indices, offsets = split_distinct_pieces(texts, at_spaces)
    token_counts = []
    for batch in iter_piece_batches(pieces):
        token_counts += map(
            len, tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        )
    prefix_sums = np.concatenate(
        [[0], np.cumsum(np.array(token_counts, np.int64)[indices.to_numpy()])]
    )
    return pa.array(np.diff(prefix_sums[offsets]))


def _sentencepiece_counter(model: bytes) -> SliceFunction:
    tokenizer = SentencePieceProcessor(model_proto=model)
    return lambda texts: pa.array(
        [len(tokenizer.encode(text)) for text in texts.to_pylist()], pa.int64()
    )
