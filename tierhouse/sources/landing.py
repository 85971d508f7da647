"""The landing zone: raw data from source systems, read with explicit schemas."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.functions.dates import timestamp_literal
from tierhouse.operators.cleanse import conform_types
from tierhouse.sources.origins import get_file_modification_time


def read_source(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet path or, if the location has no slash, a catalog table.

    If a schema is given, only its columns are read and schema inference is skipped.
    """
    if "/" in location:
        return (spark.read.schema(schema) if schema else spark.read).parquet(location)
    df = spark.table(location)
    if schema is None:
        return df
    col_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    return conform_types(df.select(*col_types), col_types)


@dataclass(frozen=True)
class Source:
    """A source table's name and DDL schema."""

    name: str
    columns: str

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read `<folder>/<name>.parquet`, which may be a single file or a directory."""
        return read_source(spark, f"{folder}/{self.name}.parquet", self.columns)

    def stream(
        self, spark: SparkSession, path: str, batch_bytes: int = 512 * 2**30
    ) -> DataFrame:
        """Stream Parquet files from `path`, splitting any backlog into bounded micro-batches."""
        reader = spark.readStream.schema(self.columns).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(path)


RAW_ORDERS = Source(
    "raw_orders",
    "order_id bigint, customer_id bigint, order_date date, amount string, status string,"
    " updated_at timestamp_ntz, landed_at timestamp_ntz",
)
RAW_CUSTOMERS = Source(
    "raw_customers",
    "customer_id bigint, name string, email string, country string,"
    " updated_at timestamp_ntz, landed_at timestamp_ntz",
)
STATUS_LIST = Source(
    "order_statuses",
    "status_code string, status_label string, is_terminal boolean, step int",
)
EVENTS = Source(
    "events",
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,"
    " props string",
)


def landed_before(df: DataFrame, cutoff: date | datetime) -> DataFrame:
    """Filter to rows that landed before `cutoff`, as a load at that time would have seen."""
    return df.filter(F.col("landed_at") < timestamp_literal(cutoff))


def filter_with_file_pruning(df: DataFrame, condition: Column) -> DataFrame:
    """Filter source rows, pruning files by modification time.

    Spark does not use Parquet statistics for `timestamp_ntz` columns, so a plain filter on one
    scans every column of the full history. A first pass reads only the condition's columns to find
    the modification time range covering all matches. The result is the same as a plain filter.
    """
    file_mtime = get_file_modification_time(df)
    if file_mtime is None:
        return df.filter(condition)
    min_mtime, max_mtime = (
        df.filter(condition).agg(F.min(file_mtime), F.max(file_mtime)).first()
    )
    return df.filter(condition & file_mtime.between(min_mtime, max_mtime))


@dataclass(frozen=True)
class Landing:
    """The warehouse inputs, backed by a function that maps each source to a DataFrame.

    Sources are loaded lazily, so a run of only the Silver or Gold layer never lists the landing
    files.
    """

    rows_of: Callable[[Source], DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Read every source from one directory."""
        return cls(cache(lambda source: source.read(spark, folder)))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Self:
        """Read each source from the table or view of the same name in a catalog database."""

        def read_table(source: Source) -> DataFrame:
            table_name = f"{database}.{source.name}"
            # The session's cached file listing may be missing newly landed files.
            spark.catalog.refreshTable(table_name)
            return read_source(spark, table_name, source.columns)

        return cls(cache(read_table))

    @property
    def orders(self) -> DataFrame:
        """The raw order versions."""
        return self.rows_of(RAW_ORDERS)

    @property
    def customers(self) -> DataFrame:
        """The raw customer versions."""
        return self.rows_of(RAW_CUSTOMERS)

    @property
    def statuses(self) -> DataFrame:
        """The order status lookup table."""
        return self.rows_of(STATUS_LIST)

    def replacing(self, overridden_source: Source, df: DataFrame) -> "Landing":
        """Return a copy with one source overridden by `df`."""
        return Landing(
            lambda source: df if source == overridden_source else self.rows_of(source)
        )

    def as_of(self, cutoff: date | datetime) -> "Landing":
        """Return a snapshot as of `cutoff`, to replay a past run or pin a current run's inputs."""

        def read_snapshot(source: Source) -> DataFrame:
            df = self.rows_of(source)
            return df if source == STATUS_LIST else landed_before(df, cutoff)

        return Landing(read_snapshot)
