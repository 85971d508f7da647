"""Watermarks and filters that select the source rows to reprocess in an incremental load."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import month_start, timestamp_literal
from tierhouse.operators.joins import null_safe_join
from tierhouse.operators.partitions import Grain, Period, filter_since
from tierhouse.operators.stacking import union_with_label
from tierhouse.run import DEFAULT_LOOKBACK_DAYS

# High watermark for a table that is empty or has only null dates.
DEFAULT_WATERMARK = datetime(1900, 1, 1)


def high_watermark(
    column: Column | str, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> Column:
    """Aggregate a date or timestamp column to its maximum value minus the lookback."""
    max_timestamp = F.coalesce(
        F.max(column).cast("timestamp_ntz"), timestamp_literal(DEFAULT_WATERMARK)
    )
    return max_timestamp - F.lit(timedelta(days=lookback_days))


def get_cutoff_date(
    target: DataFrame, column: str, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> date:
    """Return the first date to reprocess: the target's latest date minus the lookback."""
    return target.agg(F.to_date(high_watermark(column, lookback_days))).first()[0]


def incremental_slice(
    source: DataFrame,
    target: DataFrame | None,
    column: str = "updated_at",
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    align: Grain | None = Grain.DAY,
) -> DataFrame:
    """Return source rows at or after the target's high watermark, or all rows without a target.

    The watermark is truncated to the start of its day or month. Partitions are overwritten in
    full, so starting mid-partition would lose the earlier rows. `align=None` keeps the time of
    day and is safe only for reading.
    """
    if target is None:
        return source
    if align is None:
        watermark = target.agg(high_watermark(column, lookback_days)).first()[0]
        return source.filter(F.col(column) >= timestamp_literal(watermark))
    return filter_since(
        source, column, align.floor(get_cutoff_date(target, column, lookback_days))
    )


def open_months(
    source: DataFrame,
    target: DataFrame | None,
    date_column: str,
    target_column: str,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Return full months of source rows from the target's latest business date minus lookback."""
    if target is None:
        return source
    start_date = Grain.MONTH.floor(
        get_cutoff_date(target, target_column, lookback_days)
    )
    return filter_since(source, date_column, start_date)


def affected_partitions(
    source: DataFrame,
    target: DataFrame | None,
    date_column: str,
    time_column: str = "updated_at",
    grain: Grain = Grain.DAY,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Return all source rows in the business date partitions that contain a recent change.

    These are the rows needed to rebuild those partitions. Null dates are never affected.
    """
    if target is None:
        return source
    period = grain.period_of(date_column)
    changed_df = incremental_slice(source, target, time_column, lookback_days)
    # Safe to broadcast: at most one row per calendar day, regardless of source size.
    affected_periods = F.broadcast(
        changed_df.select(period.alias("_period")).distinct()
    )
    return source.join(affected_periods, period == F.col("_period"), "left_semi")


def changed_months(
    versions: DataFrame, date_column: str, changed_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """List the business months that contain any version of a changed key.

    `changed_keys` maps each output column name to a DataFrame of keys whose columns must exist
    in `versions`. The result has `month_start` and a changed key count for each name. All
    versions are considered, so a key whose date moved to another month appears in both months.
    """

    def get_key_months(keys: DataFrame) -> DataFrame:
        # Deduplicate by key and month so that a hot key cannot skew the join.
        key_months = versions.select(
            *keys.columns, month_start(date_column).alias("month_start")
        )
        return null_safe_join(
            key_months.distinct(), keys.distinct(), keys.columns, "left_semi"
        )

    affected_df = union_with_label(
        {name: get_key_months(keys) for name, keys in changed_keys.items()}, "_kind"
    )
    return affected_df.groupBy("month_start").agg(
        *(F.count_if(F.col("_kind") == name).alias(name) for name in changed_keys)
    )


def collect_distinct_months(df: DataFrame, date_column: str) -> set[Period]:
    """Collect the distinct months to the driver. The result is small: one value per month."""
    return {row[0] for row in df.select(month_start(date_column)).distinct().collect()}
