"""Output file layout and shuffle avoidance on write.

Writes shuffle only to produce well-sized files. Rows that are already read in large enough chunks
are flagged `IN_PLACE` and skip that shuffle. The flag never affects the stored data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from tierhouse.sources.literals import literal_table
from tierhouse.sources.origins import get_file_metadata

IN_PLACE = "_in_place"

MIN_FILE_BYTES = 256 << 10
MIN_CHUNK_ROWS = 10_000
MAX_CHUNKS_PER_FILE = 32
MAX_CHUNKS = 100_000


def zstd_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer using fast Zstandard, for smaller files than Spark's default."""
    writer = df.write.option("compression", "zstd")
    return writer.option("parquet.compression.codec.zstd.level", 1)


def mark_large_files(existing_df: DataFrame) -> DataFrame:
    """Flag rows in files too large to need compaction. Assumes rows stay in their partitions."""
    file_metadata = get_file_metadata(existing_df)
    is_large = (
        F.lit(False)
        if file_metadata is None
        else file_metadata["file_size"] >= MIN_FILE_BYTES
    )
    return existing_df.withColumn(IN_PLACE, is_large)


def mark_large_chunks(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Flag rows in large chunks, where a chunk is the rows sharing an input file and a partition.

    A first pass counts the rows per chunk, so no input order is assumed. Rows in small chunks, or
    outside the `MAX_CHUNKS` largest, are not flagged and get shuffled.
    """
    file_metadata = get_file_metadata(df)
    if file_metadata is None:
        return df
    with_file_df = df.withColumn("_file", F.xxhash64(file_metadata["file_path"]))
    chunk_id = F.xxhash64("_file", *partition_cols)
    file_fraction = F.col("count") / F.sum("count").over(Window.partitionBy("_file"))
    counts_df = (
        with_file_df.groupBy("_file", *partition_cols)
        .count()
        .withColumn("share", file_fraction)
    )
    large_df = counts_df.filter(
        f"count >= {MIN_CHUNK_ROWS} AND share * {MAX_CHUNKS_PER_FILE} >= 1"
    )
    largest_chunk_ids = (
        large_df.orderBy(F.desc("count")).select(chunk_id).take(MAX_CHUNKS)
    )
    if not largest_chunk_ids:
        return df
    chunk_ids_df = literal_table(
        df.sparkSession, set(largest_chunk_ids), "_piece bigint"
    )
    joined_df = with_file_df.join(
        F.broadcast(chunk_ids_df), chunk_id == F.col("_piece"), "left"
    )
    return joined_df.select(*df.columns, F.isnotnull("_piece").alias(IN_PLACE))
