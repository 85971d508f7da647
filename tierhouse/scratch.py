"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tierhouse.sources.folders import own_folder
from tierhouse.sources.layout import zstd_parquet_writer

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    A local session without one falls back to a temporary directory, deleted when Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return _local_temp_dir()


@cache
def _local_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tierhouse-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for a query's intermediate tables."""
    return f"{get_shared_dir(spark).rstrip('/')}/{label}-{uuid4().hex}"


def temp_working_dir(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary path in the shared directory, deleted on exit."""
    return own_folder(spark, f"{get_shared_dir(spark).rstrip('/')}/{label}")


def cut_lineage(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Truncate lineage by materializing `rows` to shared storage, which survives executor loss.

    Writes Parquet because `DataFrame.checkpoint` would propagate the original plan's size
    estimate, which grows in iterative joins until planning stalls. For short-lived results, pass
    a `temp_working_dir` path as `folder`.
    """
    spark = rows.sparkSession
    path = f"{folder}/{uuid4().hex}" if folder else new_scratch_path(spark, "step")
    zstd_parquet_writer(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
