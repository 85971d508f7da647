"""Date and time expressions. With `timestamp_ntz` inputs, none depend on the session time zone."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(moment: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal (midnight for dates). `F.lit` would apply the local zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the UTC start time of the query or current micro-batch as `timestamp_ntz`."""
    since_epoch = F.unix_micros(F.current_timestamp()) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )
    return timestamp_literal(date(1970, 1, 1)) + since_epoch


def month_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(moment, "month")


def hour_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would shift times that fall in a DST gap."""
    return F.to_date(moment).cast("timestamp_ntz") + F.hour(moment) * F.expr(
        "INTERVAL 1 HOUR"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two timestamps, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def is_in_dates(date_expr: str, dates: Collection[date | None]) -> Column:
    """Check whether a SQL date expression is in `dates` (`None` matches null). Never returns null."""
    in_list = (
        ", ".join(f"DATE '{day}'" for day in sorted(filter(None, dates))) or "NULL"
    )
    return F.expr(
        f"coalesce({date_expr} IN ({in_list}), {date_expr} IS NULL AND {None in dates})"
    )
