"""Data quality checks. Each check returns its violations; an empty result means it passed."""

from collections.abc import Collection, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.numbers import exact_percent
from tierhouse.operators.cleanse import reject_incomplete
from tierhouse.operators.joins import salted_join
from tierhouse.operators.partitions import Grain
from tierhouse.sources.literals import literal_table

# SQL expressions for what each row of `count_rows_by_key` contributes to each total.
KEY_TOTALS = {
    "source_keys": "int(key IS NOT NULL AND parent_count > 0)",
    "target_keys": "int(key IS NOT NULL AND row_count > 0)",
    "orphan_rows": "if(key IS NULL OR parent_count = 0, row_count, 0)",
}


def check_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per checked column that is null, naming that column in `column_name`."""
    null_columns = F.array(*(F.when(F.isnull(name), name) for name in columns))
    any_null = " OR ".join(f"`{name}` IS NULL" for name in columns)
    return rows.filter(any_null).withColumn(
        "column_name", F.explode(F.array_compact(null_columns))
    )


def check_unique(
    rows: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate non-null keys with their `row_count`.

    If `within` is given, keys only need to be unique within each group of those columns.
    """
    counts = reject_incomplete(rows, keys).groupBy(*keys, *within).count()
    return counts.filter("count > 1").withColumnRenamed("count", "row_count")


def check_orphan_keys(rows: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    """Return the rows whose key is null or missing from the parent table."""
    return salted_join(rows, parent.select(key).distinct(), [key], "left_anti")


def count_rows_by_key(rows: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    """Return the `row_count` and `parent_count` of each `key` in either table, including null.

    This lets a single aggregation serve both the orphan key and rejection rate checks.
    """
    combined = rows.select(key, F.lit(1), F.lit(0)).union(
        parent.select(key, F.lit(0), F.lit(1))
    )
    key_counts = (
        combined.toDF("key", "own", "parent").groupBy("key").sum("own", "parent")
    )
    return key_counts.toDF("key", "row_count", "parent_count")


def summarize_key_counts(key_counts: DataFrame, weight: str = "1") -> DataFrame:
    """Aggregate per-key counts into totals of distinct non-null keys per table and orphan rows."""
    sums = (
        f"zeroifnull(sum({weight} * {expr})) AS {name}"
        for name, expr in KEY_TOTALS.items()
    )
    return key_counts.selectExpr(*sums)


def rejection_rate(
    rows: DataFrame, key: str, source: DataFrame, *thresholds: float
) -> DataFrame:
    """Compute the percentage of distinct non-null source keys lost, with one row per threshold.

    Thresholds are percentages. `failed` is true if the unrounded loss is strictly above `max_pct`.
    An empty source and an increase in the key count both pass.
    """
    counts = summarize_key_counts(count_rows_by_key(rows, key, source)).select(
        "source_keys", "target_keys"
    )
    lost_keys = F.expr("source_keys - target_keys")
    max_pct = F.explode(F.lit([Decimal(str(threshold)) for threshold in thresholds]))
    return counts.select(max_pct.alias("max_pct"), "*").withColumns(
        {
            "loss_pct": exact_percent(lost_keys, "source_keys", places=2),
            "failed": lost_keys * 100 > F.expr("max_pct * source_keys"),
        }
    )


def check_rejection_rate(
    rows: DataFrame, key: str, source: DataFrame, max_pct: float = 5
) -> DataFrame:
    """Return one row if more than `max_pct` percent of the source's keys were lost."""
    return rejection_rate(rows, key, source, max_pct).filter("failed").drop("failed")


def check_coverage(
    aggregate: DataFrame,
    column: str,
    detail: DataFrame,
    detail_column: str,
    grain: Grain = Grain.DAY,
) -> DataFrame:
    """Return the periods of an aggregate table that have no matching detail rows.

    The result has `period_start` and the period's number of `aggregate_rows`. A null period never
    matches. To find periods missing from the aggregate, swap the two tables.
    """
    periods = aggregate.groupBy(grain.period_of(column).alias("period_start")).agg(
        F.count("*").alias("aggregate_rows")
    )
    detail_periods = detail.select(
        grain.period_of(detail_column).alias("period_start")
    ).distinct()
    return periods.join(detail_periods, "period_start", "left_anti")


def check_partition_not_empty(rows: DataFrame, months: Collection[date]) -> DataFrame:
    """Return the `year` and `month` of each expected month that has no rows.

    Only partition columns are used, so checking a stored table reads only its file footers.
    """
    expected_months = literal_table(
        rows.sparkSession,
        [(month.year, month.month) for month in months],
        "year int, month int",
    )
    year_filter = F.col("year").isin(sorted({month.year for month in months}))
    actual_months = rows.filter(year_filter).select("year", "month").distinct()
    return expected_months.join(actual_months, ["year", "month"], "left_anti")
