"""Spark session setup and concurrent execution of independent jobs.

The library's results never depend on session settings; those set here only affect performance.
"""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# In local mode, runtime is dominated by per-file and per-job overhead rather than data volume.
_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Preserves write parallelism when a small table has many partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Without its native library, Hadoop spawns a process for every local file it creates.
    "spark.driver.defaultJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK",
    # Vectored reads help on object stores, but only add thread handoffs on a local disk.
    "spark.hadoop.parquet.hadoop.vectored.io.enabled": "false",
}


def local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, applying `settings` on top of the defaults."""
    resource_conf = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tierhouse")
    spark = builder.config(
        map={**_LOCAL_SETTINGS, **resource_conf, **(settings or {})}
    ).getOrCreate()
    # Checksum sidecar files would double the number of local files created.
    fs_class = spark._jvm.org.apache.hadoop.fs.FileSystem
    fs_class.getLocal(spark._jsc.hadoopConfiguration()).setWriteChecksum(False)
    return spark


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item concurrently, so straggler tasks overlap with other jobs' work.

    Every job runs to completion even if another fails; the first error is raised afterwards.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
