"""Intermediate tables in the shared scratch directory, with size-aware join helpers."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.joins import bloom_join
from tierhouse.scratch import new_scratch_path, temp_working_dir

MAX_BROADCAST_BYTES = 24 << 20
MAX_FILTER_WORDS = 1 << 19


@dataclass(frozen=True)
class MaterializedTable:
    """A stored table with its row count and the metrics (`figures`) observed during the write.

    It survives executor loss. Because it is read as a plain scan, adaptive query execution can
    also split skewed join keys, which Spark cannot do directly after an aggregation.
    """

    rows: DataFrame
    count: int
    figures: dict

    def lookup(self, row_bytes: float = 64) -> DataFrame:
        """Return the table for use in a join, with a broadcast hint if it is small enough."""
        can_broadcast = self.count * row_bytes <= MAX_BROADCAST_BYTES
        return F.broadcast(self.rows) if can_broadcast else self.rows

    def prefilter(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Filter `rows` to those whose keys may be in this table, without shuffling them.

        Uses a Bloom filter of at most `MAX_FILTER_WORDS` words. All matching rows are kept, but
        false positives increase as the filter fills up, so follow this with an exact match. Key
        types must be the same on both sides.
        """
        n_words = min(self.count // 2 + 1, MAX_FILTER_WORDS)
        return bloom_join(rows, self.rows, F.xxhash64(*keys), n_words)


class Workspace:
    """A temporary directory for an operator's intermediate tables, deleted on context exit.

    Set `dictionaries=False` to write tables of hashes faster, as they do not benefit from Parquet
    dictionary encoding.
    """

    def __init__(self, spark: SparkSession, label: str, dictionaries: bool = True):
        self.spark = spark
        self._options = {} if dictionaries else {"parquet.enable.dictionary": "false"}
        self._lifetime = temp_working_dir(spark, label)
        self._tables = 0

    def __enter__(self) -> Self:
        self._folder = self._lifetime.__enter__()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._lifetime.__exit__(*exc_info)

    def store(self, rows: DataFrame, **metrics: Column) -> MaterializedTable:
        """Write `rows` eagerly, computing the row count and any `metrics` in the same pass."""
        self._tables += 1
        return self._write(rows, f"{self._folder}/{self._tables}", metrics)

    def keep(self, rows: DataFrame, **metrics: Column) -> MaterializedTable:
        """Like `store`, but write to a shared scratch path that survives workspace cleanup."""
        return self._write(rows, new_scratch_path(self.spark, "result"), metrics)

    def _write(
        self, rows: DataFrame, path: str, metrics: dict[str, Column]
    ) -> MaterializedTable:
        observation = Observation()
        aggregates = (metric.alias(name) for name, metric in metrics.items())
        observed_df = rows.observe(
            observation, F.count("*").alias("count"), *aggregates
        )
        observed_df.write.options(**self._options).parquet(path)
        metric_values = observation.get
        stored_df = self.spark.read.schema(rows.schema).parquet(path)
        return MaterializedTable(stored_df, metric_values.pop("count"), metric_values)
