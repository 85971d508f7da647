"""Build validity intervals (SCD Type 2) from a version history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierhouse.functions.dates import hour_start


def build_state_intervals(
    versions: DataFrame,
    keys: Sequence[str],
    time_column: str,
    state_columns: Sequence[str],
) -> DataFrame:
    """Merge each key's consecutive versions with equal `state_columns` into one interval.

    `versions` must be unique by key and timestamp, with no null timestamps. The result has the
    keys, the state columns, `version_number` (from 1), `valid_from`, and the next interval's start
    and state as `valid_to` and the struct `next_state`, both null for the last interval.

    A window partitioned only by key would sort a hot key's entire history in one task. Instead,
    versions are bucketed by hour and merged within each bucket. Only a bucket's boundary rows
    (its first two intervals and its last) are compared across hours, so for any key a task
    processes at most one hour of history or three rows per hour.
    """
    valid_from = F.col("valid_from")
    position = F.col("_position")
    next_interval = F.lead(F.struct("valid_from", "_state"))

    def is_state_unchanged(window: WindowSpec) -> Column:
        return F.lag("_state").over(window).eqNullSafe(F.col("_state"))

    hour_window = Window.partitionBy(*keys, "_hour").orderBy(valid_from)
    hourly_intervals = (
        versions.select(
            *keys,
            F.col(time_column).alias("valid_from"),
            hour_start(time_column).alias("_hour"),
            F.struct(*state_columns).alias("_state"),
        )
        .withColumn("_repeat", is_state_unchanged(hour_window))
        .filter("NOT _repeat")
        .withColumns(
            {
                "_position": F.row_number().over(hour_window),
                "_next": next_interval.over(hour_window),
            }
        )
    )

    # Include an hour's second interval because its first may merge into the previous hour's last.
    is_boundary = (position <= 2) | F.isnull("_next")
    boundary_window = Window.partitionBy(*keys, "_inner_hour").orderBy(valid_from)
    running_interval_count = F.sum(F.greatest(position - 2, F.lit(1))).over(
        boundary_window
    )
    merged_intervals = (
        hourly_intervals.withColumn("_inner_hour", F.when(~is_boundary, F.col("_hour")))
        .withColumn("_repeat", (position == 1) & is_state_unchanged(boundary_window))
        .filter("NOT _repeat")
        .withColumns(
            {
                "_offset": F.when(
                    F.isnull("_inner_hour"), running_interval_count - position
                ),
                "_next": F.coalesce("_next", next_interval.over(boundary_window)),
            }
        )
    )

    offset = F.max("_offset").over(Window.partitionBy(*keys, "_hour"))
    return merged_intervals.select(
        *keys,
        (offset + position).alias("version_number"),
        "_state.*",
        valid_from,
        F.col("_next.valid_from").alias("valid_to"),
        F.col("_next._state").alias("next_state"),
    )
