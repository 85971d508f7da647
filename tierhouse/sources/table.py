"""Date-partitioned Parquet tables with partition-level overwrites.

Each table assumes a single writer. Failed or retried tasks never leave visible output, but Parquet
writes are not atomic across partitions: a job that fails during commit must be rerun.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from hashlib import sha256
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tierhouse.functions.dates import is_in_dates
from tierhouse.operators.partitions import Grain, Period, with_partitions
from tierhouse.sources.folders import (
    list_input_files,
    glob_paths,
    move_matching,
    own_folder,
    write_text,
)
from tierhouse.sources.layout import IN_PLACE, zstd_parquet_writer
from tierhouse.sources.literals import literal_table

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DATE_PARTITION_PATTERN = re.compile(r"/year=(\d+)/month=(\d+)(?:/day=(\d+))?$")
# Where Spark's file sink logs the files of committed micro-batches.
_COMMIT_LOG = "_spark_metadata"
# Marker file in a truncated partition's directory; remains until the partition is overwritten.
_EMPTIED_MARKER = "_emptied"


class SchemaDriftError(ValueError):
    """The incoming schema does not match the table schema. Nothing was written."""


class ProtectedTableError(RuntimeError):
    """A full refresh was attempted on a non-empty protected table. Nothing was written."""


class StreamedTableError(RuntimeError):
    """A batch write was attempted on a streaming sink table. Nothing was written."""


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    Attributes:
        name: The table name, also used as its directory name.
        columns: The DDL schema, with optional comments, excluding partition columns.
        layer: The warehouse layer, which determines the parent directory and catalog database.
        time_column: The date or timestamp column to partition by; `None` if unpartitioned.
        grain: The partition granularity.
        description: The comment shown in the catalog.
        protected: Whether to reject a full refresh once the table has data.
    """

    name: str
    columns: str
    layer: str | None = None
    time_column: str | None = None
    grain: Grain = Grain.DAY
    description: str = ""
    protected: bool = False

    @property
    def partition_columns(self) -> tuple[str, ...]:
        """The partition column names; empty for an unpartitioned table."""
        return self.grain.columns if self.time_column else ()

    @property
    def all_columns(self) -> str:
        """The DDL for the declared columns followed by the partition columns."""
        partition_col_defs = (
            f"{col} int COMMENT 'The {col} of {self.time_column}'"
            for col in self.partition_columns
        )
        return ", ".join([self.columns.strip(), *partition_col_defs])

    @cached_property
    def schema(self) -> StructType:
        """The full schema, with partition columns last. Parsing it requires an active session."""
        return StructType.fromDDL(self.all_columns)

    def folder_names(self, period: Period) -> list[str]:
        """Return a partition's path segments, such as `year=2024` and `month=3`."""
        return [
            f"{col}={getattr(period, col) if period else NULL_PARTITION}"
            for col in self.partition_columns
        ]

    def under(self, spark: SparkSession, root: str) -> "Table":
        """Return the table located at `<root>/<layer>/<name>`."""
        path = "/".join(
            filter(None, [root.rstrip("/"), (self.layer or "").strip(), self.name])
        )
        return Table(spark, path, self)


@dataclass(frozen=True)
class Table:
    """A table definition bound to a storage path, which may not exist yet."""

    spark: SparkSession
    path: str
    spec: TableSpec

    @property
    def name(self) -> str:
        """The table name."""
        return self.spec.name

    @property
    def schema(self) -> StructType:
        """The declared schema."""
        return self.spec.schema

    def with_partitions(self, df: DataFrame) -> DataFrame:
        """Add this table's partition columns to `df`."""
        return with_partitions(df, self.spec.time_column, self.spec.grain)

    def exists(self) -> bool:
        """Return whether the table exists in storage, even if it is empty."""
        return bool(glob_paths(self.spark, self.path))

    def is_streamed(self) -> bool:
        """Return whether the table is a streaming sink, whose commit log lists its valid files."""
        return bool(glob_paths(self.spark, f"{self.path}/{_COMMIT_LOG}"))

    def require_batch_writes(self) -> None:
        """Raise for a streaming sink, where replacing files would invalidate the commit log."""
        if self.is_streamed():
            raise StreamedTableError(
                f"{self.name} belongs to a stream; batch jobs cannot write it"
            )

    def location(self) -> str:
        """Return the table's absolute URI, for tools with a different working directory."""
        matches = glob_paths(self.spark, self.path)
        if not matches:
            raise FileNotFoundError(f"{self.name} has not been built at {self.path}")
        return matches[0]

    def periods(self) -> set[Period]:
        """Return the partitions in storage. Lists only directories, never data files."""
        return set(
            map(_parse_partition_period, glob_paths(self.spark, self._any_folder()))
        )

    def filled_periods(self) -> set[Period]:
        """Return the non-empty partitions. Only previously truncated ones are scanned."""
        markers = glob_paths(self.spark, f"{self._any_folder()}/{_EMPTIED_MARKER}")
        truncated = {
            _parse_partition_period(marker.rpartition("/")[0]) for marker in markers
        }
        if truncated:
            non_empty_df = (
                self.read(truncated)
                .selectExpr(self.spec.grain.first_day_sql)
                .distinct()
            )
            truncated -= {period for (period,) in non_empty_df.collect()}
        return self.periods() - truncated

    def read(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read the table, or list and read only the given partitions. Missing data reads as empty."""
        return self._select(periods, self._rows_in)

    def read_since(self, start_date: date) -> DataFrame:
        """Read the partitions that start on or after `start_date`."""
        return self.read(
            [period for period in self.periods() if period and period >= start_date]
        )

    def newest_partition(self, until: date | None = None) -> DataFrame | None:
        """Read the latest non-empty partition, or return `None` if the table is empty.

        The null partition and partitions that start after `until` sort as the oldest.
        """

        def sort_key(period: Period) -> date:
            return period if period and period <= (until or date.max) else date.min

        for period in sorted(self.periods(), key=sort_key, reverse=True):
            partition_df = self._rows_in([self._folder(period)])
            if not partition_df.isEmpty():
                return partition_df
        return None

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows."""
        if self.spec.partition_columns:
            return self.newest_partition() is None
        return self.read().isEmpty()

    def files(self, periods: Collection[Period] | None = None) -> DataFrame:
        """List each data file's `path`, `modificationTime`, `length` and partition without opening it."""
        return self._select(periods, self._files_in)

    def stamps(self, periods: Collection[Period] | None = None) -> dict[Period, str]:
        """Return a fingerprint per partition that changes whenever the partition is written.

        Fingerprints hash the file names, which are unique to each write. No Spark job is triggered.
        """
        digests = defaultdict(sha256)
        for path in sorted(list_input_files(self.read(periods))):
            folder, _, file_name = path.rpartition("/")
            digests[_parse_partition_period(folder)].update(file_name.encode())
        selected_periods = (
            digests.keys() if periods is None else digests.keys() & periods
        )
        return {period: digests[period].hexdigest()[:32] for period in selected_periods}

    def full_refresh(self, df: DataFrame) -> None:
        """Overwrite the entire table, removing all previous contents.

        The new data is written to a staging directory first, so the old data survives if that fails.
        """
        self.require_batch_writes()
        if self.spec.protected and not self.is_empty():
            raise ProtectedTableError(f"{self.name} is protected from a full refresh")
        self._require_columns(df, self.schema)
        with own_folder(self.spark, f"{self.path}.new") as staging_dir:
            replace(self, path=staging_dir)._write(df, "static")
            if self.exists():
                # An empty partitioned overwrite clears the table without writing a data file.
                empty_writer = literal_table(
                    self.spark, [], "part int, value int"
                ).write
                empty_writer.option("partitionOverwriteMode", "static").parquet(
                    self.path, mode="overwrite", partitionBy="part"
                )
            move_matching(self.spark, staging_dir, "[!_.]*", self.path)
            write_text(self.spark, f"{self.path}/_SUCCESS", "")

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, leaving existing files untouched."""
        self.require_batch_writes()
        self._require_columns(df, self.schema)
        writer = zstd_parquet_writer(self.arrange_for_writing(df))
        writer.parquet(
            self.path, mode="append", partitionBy=self.spec.partition_columns
        )

    def overwrite_partitions(
        self, df: DataFrame, covering: Collection[Period] = ()
    ) -> None:
        """Overwrite the partitions present in `df`, leaving all others untouched.

        `covering` lists partitions that `df` fully replaces. Any that receive no rows are
        truncated, whereas a dynamic overwrite alone would leave their stale rows in place.

        Columns are matched by name. Any other difference from the declared or stored schema
        raises `SchemaDriftError`.
        """
        if not self.spec.partition_columns:
            raise ValueError(f"{self.name} has no partitions; use full_refresh")
        self.require_batch_writes()
        self._require_columns(df, self.schema)
        existing_periods = self.periods()
        self._require_columns(df, self._stored_columns(existing_periods))
        old_fingerprints = (
            self.stamps(covering) if existing_periods.intersection(covering) else {}
        )
        self._write(df, "dynamic")
        if old_fingerprints:
            not_rewritten = (
                old_fingerprints.items() & self.stamps(old_fingerprints.keys()).items()
            )
            for period, _ in not_rewritten:
                self._empty_partition(period)

    def arrange_for_writing(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so small partitions get one file and large ones are split across tasks.

        Rows flagged `IN_PLACE` skip the shuffle; see `layout`.
        """
        if IN_PLACE in df.columns:
            is_in_place = F.col(IN_PLACE).eqNullSafe(True)
            shuffled_df = self.arrange_for_writing(
                df.filter(~is_in_place).drop(IN_PLACE)
            )
            return df.filter(is_in_place).select(self.schema.names).union(shuffled_df)
        df = df.select(self.schema.names)
        partition_cols = self.spec.partition_columns
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            return df.hint("rebalance", *partition_cols)
        # Spark ignores the rebalance hint without AQE, which stateful streaming queries disable.
        # Hashing the input partition ID spreads exact duplicates across tasks.
        return df.repartitionByRange(
            *partition_cols, F.xxhash64(*df.columns, F.spark_partition_id())
        )

    def _rows_in(self, paths: list[str]) -> DataFrame:
        if not paths:
            return literal_table(self.spark, [], self.schema)
        return self.spark.read.load(paths, "parquet", self.schema, basePath=self.path)

    def _files_in(self, paths: list[str]) -> DataFrame:
        partition_ddl = "".join(f", {col} int" for col in self.spec.partition_columns)
        schema = (
            f"path string, modificationTime timestamp, length bigint{partition_ddl}"
        )
        empty_df = literal_table(self.spark, [], schema)
        if not paths:
            return empty_df
        # Spark infers partition columns from file paths, so they are missing if there are no files.
        files_df = self.spark.read.load(paths, "binaryFile", basePath=self.path)
        return empty_df.unionByName(files_df, allowMissingColumns=True).select(
            empty_df.columns
        )

    def _select(
        self, periods: Collection[Period] | None, load: Callable[[list[str]], DataFrame]
    ) -> DataFrame:
        root_paths = [self.path] if self.exists() else []
        if periods is None:
            return load(root_paths)
        # Partition paths avoid a full listing, but Spark only finds a commit log from the root.
        paths = root_paths if self.is_streamed() else self._folders_of(periods)
        return load(paths).filter(is_in_dates(self.spec.grain.first_day_sql, periods))

    def _folders_of(self, periods: Collection[Period]) -> list[str]:
        """Return the fewest existing directories that cover the given partitions and no others."""

        def iter_prefixes(period: Period) -> Iterator[str]:
            return accumulate(
                [self.path, *self.spec.folder_names(period)], "{}/{}".format
            )

        existing = self.periods()
        excluded = {
            path
            for other in existing.difference(periods)
            for path in iter_prefixes(other)
        }
        topmost_dirs = (
            next(path for path in iter_prefixes(period) if path not in excluded)
            for period in existing.intersection(periods)
        )
        return sorted(set(topmost_dirs))

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = zstd_parquet_writer(self.arrange_for_writing(df))
        writer = writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.path, partitionBy=self.spec.partition_columns)

    def _empty_partition(self, period: Period) -> None:
        empty_df = literal_table(self.spark, [], self.spec.columns)
        empty_df.write.parquet(self._folder(period), mode="overwrite")
        write_text(self.spark, f"{self._folder(period)}/{_EMPTIED_MARKER}", "")

    def _any_folder(self) -> str:
        return "/".join([self.path, *(f"{col}=*" for col in self.spec.grain.columns)])

    def _folder(self, period: Period) -> str:
        return "/".join([self.path, *self.spec.folder_names(period)])

    def _stored_columns(
        self, existing_periods: Collection[Period]
    ) -> list[StructField]:
        """Infer the stored schema from one data file, or use the declared schema if none exists."""
        for period in existing_periods:
            if files := glob_paths(self.spark, f"{self._folder(period)}/*.parquet"):
                file_schema = self.spark.read.parquet(files[0]).schema
                return [
                    *file_schema,
                    *(self.schema[col] for col in self.spec.partition_columns),
                ]
        return self.schema.fields

    def _require_columns(
        self, df: DataFrame, expected_fields: Iterable[StructField]
    ) -> None:
        expected = {
            field.name: field.dataType.simpleString() for field in expected_fields
        }
        actual = {name: sql_type for name, sql_type in df.dtypes if name != IN_PLACE}
        mismatches = [f"{name} is missing" for name in expected if name not in actual]
        for name, sql_type in actual.items():
            if name not in expected:
                mismatches.append(f"{name} is not one of its columns")
            elif sql_type != expected[name]:
                mismatches.append(f"{name} is {sql_type} instead of {expected[name]}")
        if mismatches:
            raise SchemaDriftError(
                f"refusing to write {self.name}: {'; '.join(mismatches)}"
            )


def _parse_partition_period(folder: str) -> Period:
    if match := _DATE_PARTITION_PATTERN.search(folder):
        year, month, day = match.groups(default="1")
        return date(int(year), int(month), int(day))
    return None
