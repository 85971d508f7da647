"""Input file metadata from a DataFrame's plan. Used only to optimize; never affects results."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW_LEVEL_PLAN_NODES = {"Relation", "SubqueryAlias", "Project", "Filter"}


def get_file_modification_time(df: DataFrame) -> Column | None:
    """Return each row's file modification time in microseconds, or `None` if not a direct scan."""
    file_metadata = get_file_metadata(df)
    return (
        None
        if file_metadata is None
        else F.unix_micros(file_metadata["file_modification_time"])
    )


def get_file_metadata(df: DataFrame) -> Column | None:
    """Return the file `_metadata` column, or `None` if `df` is not a direct file scan.

    Spark also exposes the column after joins and deduplication, where it can be null or arbitrary.
    """
    plan = df._jdf.queryExecution().analyzed().toString()
    if not _ROW_LEVEL_PLAN_NODES.issuperset(
        re.findall(r"^\W*(\w+)", plan, re.MULTILINE)
    ):
        return None
    try:
        return df.metadataColumn("_metadata")
    except AnalysisException:
        return None
