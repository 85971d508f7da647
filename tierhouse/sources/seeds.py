"""Seeds: manually maintained CSV files loaded as lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.sources.table import Table

# RFC 4180: quotes are doubled inside quoted fields, which may span lines; whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_seed(spark: SparkSession, csv_path: str, schema: str) -> DataFrame:
    """Read a CSV file with a header, failing if the header or a value does not match the schema."""
    # Override nullValue, or quoted empty fields would be read as null just like unquoted ones.
    reader = spark.read.options(
        **CSV_DIALECT, nullValue="\0", mode="FAILFAST", enforceSchema=False
    )
    return reader.schema(schema).csv(csv_path)


def load_seed(csv_path: str, table: Table) -> None:
    """Fully refresh an unpartitioned table from a CSV file. An invalid file leaves it unchanged."""
    table.full_refresh(read_seed(table.spark, csv_path, table.spec.columns))
