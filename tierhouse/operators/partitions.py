"""Date partition columns and date range filters."""

from datetime import date, timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import month_start

# A partition is identified by its start date. Rows with a null date belong to partition `None`.
Period = date | None

_DATE_PARTS = {"year": F.year, "month": F.month, "day": F.dayofmonth}


class Grain(Enum):
    """Date partition granularity. Each member's value lists its partition columns."""

    DAY = ("year", "month", "day")
    MONTH = ("year", "month")

    @property
    def columns(self) -> tuple[str, ...]:
        """The partition columns, outermost first."""
        return self.value

    @property
    def first_day_sql(self) -> str:
        """SQL for the period's start date, using only partition columns to allow pruning."""
        return (
            "make_date(year, month, day)"
            if self is Grain.DAY
            else "make_date(year, month, 1)"
        )

    def floor(self, day: date) -> date:
        """Return the start date of the period containing `day`."""
        return day if self is Grain.DAY else day.replace(day=1)

    def period_of(self, column: Column | str) -> Column:
        """Truncate a date or timestamp column to the start date of its period."""
        return F.to_date(column) if self is Grain.DAY else month_start(column)


def trailing_months(end_date: date, count: int) -> list[date]:
    """Return the start dates of the `count` months ending with `end_date`'s month, oldest first."""
    end_index = end_date.year * 12 + end_date.month
    return [
        date(index // 12, index % 12 + 1, 1)
        for index in range(end_index - count, end_index)
    ]


def with_partitions(df: DataFrame, column: str, grain: Grain) -> DataFrame:
    """Derive the partition columns for `grain` from a date or timestamp column."""
    return df.withColumns({part: _DATE_PARTS[part](column) for part in grain.columns})


def add_day_partitions(df: DataFrame, column: str = "updated_at") -> DataFrame:
    """Add `year`, `month` and `day` derived from `column`; all are null where it is null."""
    return with_partitions(df, column, Grain.DAY)


def add_month_partitions(df: DataFrame, column: str = "updated_at") -> DataFrame:
    """Add `year` and `month` derived from `column`; both are null where it is null."""
    return with_partitions(df, column, Grain.MONTH)


def select_partition(
    df: DataFrame, year: int, month: int, day: int | None = None
) -> DataFrame:
    """Filter to one month or day, using the partition columns to allow partition pruning."""
    month_df = df.filter((F.col("year") == year) & (F.col("month") == month))
    return month_df if day is None else month_df.filter(F.col("day") == day)


def filter_since(df: DataFrame, column: str, start_date: date) -> DataFrame:
    """Keep rows whose date or timestamp is on or after `start_date`. Nulls are excluded."""
    return df.filter(F.col(column) >= start_date)


def filter_trailing_days(
    df: DataFrame, column: str, days: int, as_of: date
) -> DataFrame:
    """Keep rows dated on or after `as_of` minus `days` days, with no upper bound."""
    return filter_since(df, column, as_of - timedelta(days=days))
