"""Exact deduplication by comparing manifests of content-defined chunks."""

import hashlib
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.batches import map_texts
from tierhouse.llm.columns import text_or_empty
from tierhouse.llm.workspace import MaterializedTable, Workspace

_SALTS = 16
# One random 16-bit number per byte value, for the rolling hash.
_GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(512), "<u2")


def exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1024, id_bytes: int = 16
) -> DataFrame:
    """Group texts that are identical after lower-casing A-Z, and mark one row per group to keep.

    Returns each row's `doc_id`, the `keep_id` (the largest in its group), the `group_size`, a
    `kept` flag, and the `text_sha256` of its normalised text.

    Texts are split into content-defined chunks of about `chunk_bytes`. A text's manifest (the
    `recipe` column) is the ordered list of its chunk ids, each `id_bytes` long. Once the ids are
    verified to be collision-free, equal manifests guarantee equal texts. Documents are never
    shuffled; each task shuffles only one copy of each repeated chunk.

    Null and empty texts form one group. Exactly one row per group is kept, even among fully
    duplicated rows. A null `doc_id` ranks below any other.
    """
    with Workspace(docs.sparkSession, "exact-dedup") as work:
        manifests = _write_chunk_manifests(work, docs, chunk_bytes, id_bytes).rows
        groups = manifests.groupBy("recipe").agg(
            F.max(F.struct("doc_id", "row")).alias("keeper"), F.count("*").alias("size")
        )
        duplicate_groups = work.store(
            groups.filter("size > 1"), chunks=F.avg(F.size("recipe"))
        )
        row_bytes = 64 + (duplicate_groups.figures["chunks"] or 0) * (id_bytes + 16)
        result = manifests.join(
            duplicate_groups.lookup(row_bytes), "recipe", "left"
        ).selectExpr(
            "doc_id",
            "if(size IS NULL, doc_id, keeper.doc_id) AS keep_id",
            "coalesce(size, 1L) AS group_size",
            "size IS NULL OR row = keeper.row AS kept",
            "lower(hex(sha256)) AS text_sha256",
        )
        return work.keep(result).rows


def content_defined_chunks(data: bytes, chunk_bytes: int) -> list[bytes]:
    """Split where the 16-byte rolling gear hash is small, so edits shift only nearby boundaries.

    All chunks except the last range from a quarter of `chunk_bytes` to about `8 * chunk_bytes`.
    """
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    min_size = max(1, chunk_bytes // 4)
    max_size = 8 * chunk_bytes
    boundaries = [0]
    for end in [
        *(np.flatnonzero(hashes <= 0xFFFF // chunk_bytes) + 1).tolist(),
        len(data),
    ]:
        boundaries += range(boundaries[-1] + max_size, end, max_size)
        if end - boundaries[-1] >= (min_size if end < len(data) else 1):
            boundaries.append(end)
    return [data[start:end] for start, end in pairwise(boundaries)]


def _write_chunk_manifests(
    work: Workspace, docs: DataFrame, chunk_bytes: int, id_bytes: int
) -> MaterializedTable:
    """Write each row's chunk manifest, using the first salt that causes no chunk id collisions."""
    for salt in range(_SALTS):
        chunker = _Chunker(chunk_bytes, id_bytes, salt)
        manifest_col = map_texts(
            chunker.describe,
            text_or_empty(),
            "struct<sha256: binary, recipe: array<binary>>",
        )
        manifests = work.store(
            docs.select("doc_id", manifest_col.alias("text")).select(
                "doc_id", F.monotonically_increasing_id().alias("row"), "text.*"
            )
        )
        id_counts = (
            manifests.rows.select(F.explode("recipe").alias("id")).groupBy("id").count()
        )
        repeated_ids = work.store(id_counts.filter("count > 1").select("id"))
        chunks_col = map_texts(
            chunker.chunks, text_or_empty(), "array<struct<id: binary, chunk: binary>>"
        )
        chunks = repeated_ids.prefilter(docs.select(F.inline(chunks_col)), "id")
        if not chunks.distinct().groupBy("id").count().filter("count > 1").count():
            return manifests
    raise ValueError(f"identifiers of {id_bytes} bytes cannot tell these chunks apart")


class _Chunker:
    """Splits normalised text into chunks and identifies each by a salted hash."""

    def __init__(self, chunk_bytes: int, id_bytes: int, salt: int):
        self._chunk_bytes = chunk_bytes
        self._naming = {"digest_size": id_bytes, "salt": bytes([salt])}

    def chunks(self, text: bytes) -> list[tuple[bytes, bytes]]:
        chunks = content_defined_chunks(text.lower(), self._chunk_bytes)
        return [
            (hashlib.blake2b(chunk, **self._naming).digest(), chunk) for chunk in chunks
        ]

    def describe(self, text: bytes) -> tuple[bytes, list[bytes]]:
        return hashlib.sha256(text.lower()).digest(), [
            id_ for id_, _ in self.chunks(text)
        ]
