"""Operators for versioned tables, which have one row per key and version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.joins import salted_join


def deduplicate_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str = "updated_at",
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the latest row per key, ranked descending by `order_column`, then `tie_breakers`.

    Nulls rank lowest, and null keys are grouped like any other key. By default all remaining
    columns break ties, left to right, so the result is independent of the input order.

    Uses an aggregate rather than a ranking window: partial aggregation reduces each task's rows
    to one per key before the shuffle, however many versions or duplicates a key has.
    """
    other_cols = [name for name in df.columns if name not in (*keys, order_column)]
    sort_cols = [order_column, *(other_cols if tie_breakers is None else tie_breakers)]
    extra_cols = [name for name in other_cols if name not in sort_cols]
    sort_key = F.struct(*sort_cols)
    latest = (
        F.max_by(F.struct(*sort_cols, *extra_cols), sort_key)
        if extra_cols
        else F.max(sort_key)
    )
    return (
        df.groupBy(*keys)
        .agg(latest.alias("_latest"))
        .select([name if name in keys else f"_latest.{name}" for name in df.columns])
    )


def first_seen_date(
    df: DataFrame, keys: Sequence[str], time_column: str = "updated_at"
) -> DataFrame:
    """Add `first_seen_date`, the date of each key's earliest version.

    It serves as a stable partition date for entities that have no business date. Rows with a
    null key form one group.
    """
    first_seen_df = df.groupBy(*keys).agg(
        F.to_date(F.min(time_column)).alias("first_seen_date")
    )
    return salted_join(df, first_seen_df, keys, match_nulls=True)


def join_current_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    order_column: str = "updated_at",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Inner join facts to the latest dimension version per key, dropping unmatched facts.

    Pass `keys_like` to avoid computing the facts twice; see `salted_join`.
    """
    current_dimension = deduplicate_latest(dimension, [join_key], order_column).drop(
        order_column
    )
    return salted_join(facts, current_dimension, [join_key], keys_like=keys_like)
