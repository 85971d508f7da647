"""Row-level cleansing transformations for landing tables. None of them shuffles."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import timestamp_literal
from tierhouse.functions.numbers import parse_decimal
from tierhouse.functions.text import normalize_text
from tierhouse.operators.joins import join_lookup
from tierhouse.run import RunContext

AUDIT_COLUMNS = ("_loaded_at", "_run_id")


def stamp_audit(df: DataFrame, run: RunContext) -> DataFrame:
    """Add the run's load time and ID as the audit columns `_loaded_at` and `_run_id`."""
    return df.withColumns(
        {"_loaded_at": timestamp_literal(run.loaded_at), "_run_id": F.lit(run.run_id)}
    )


def reject_incomplete(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column. Unlike `dropna`, this keeps NaN."""
    if not required_columns:
        return df
    return df.filter(reduce(and_, map(F.isnotnull, required_columns)))


def conform_types(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to SQL types. Values that cannot be cast become null; no rows are dropped."""
    source_types = dict(df.dtypes)

    def cast_column(name: str, sql_type: str) -> Column:
        if source_types.get(name) == "string" and sql_type.lower().startswith(
            "decimal"
        ):
            return parse_decimal(F.col(name), sql_type)
        return F.col(name).try_cast(sql_type)

    return df.withColumns(
        {
            name: cast_column(name, target_type)
            for name, target_type in target_types.items()
            if source_types.get(name) != target_type
        }
    )


def enrich_lookup(
    df: DataFrame, lookup: DataFrame, column: str, key: str, label: str
) -> DataFrame:
    """Normalise `column` into the join key `key` and add `label` from the lookup table.

    Unmatched rows fall back to the original value of `column` as their label.
    """
    normalized_df = df.withColumn(key, normalize_text(column))
    enriched_df = join_lookup(normalized_df, lookup.select(key, label), key, "left")
    return enriched_df.withColumn(label, F.coalesce(label, column))
