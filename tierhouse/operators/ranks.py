"""Exact ranks and medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.operators.joins import null_safe_join


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bucket_width: int
) -> DataFrame:
    """Rank the distinct non-null numeric values within each group.

    Returns one row per group and value, with the value's row count (`occurrences`), the number of
    rows with a smaller value (`smaller`) and the group's non-null row count (`group_size`).

    Values are counted first, then the counts are summed within buckets of `bucket_width`. Only a
    group's bucket totals are shuffled to a single task, so task sizes depend on the range and
    resolution of the values rather than the row count.
    """
    bucket_keys = [*group_cols, "_bucket"]
    prior_rows = (Window.unboundedPreceding, -1)
    value_counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("occurrences"))
        .withColumn("_bucket", F.floor(F.col(value_col) / bucket_width))
    )
    window = Window.partitionBy(*group_cols)
    bucket_totals = (
        value_counts.groupBy(*bucket_keys)
        .agg(F.sum("occurrences").alias("_size"))
        .select(
            *bucket_keys,
            F.sum("_size")
            .over(window.orderBy("_bucket").rowsBetween(*prior_rows))
            .alias("_below"),
            F.sum("_size").over(window).alias("group_size"),
        )
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys).orderBy(value_col).rowsBetween(*prior_rows)
    )
    smaller_count = F.zeroifnull("_below") + F.zeroifnull(
        F.sum("occurrences").over(bucket_window)
    )
    return null_safe_join(value_counts, bucket_totals, bucket_keys).select(
        *group_cols,
        value_col,
        "occurrences",
        smaller_count.alias("smaller"),
        "group_size",
    )


def mean_and_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bucket_width: int
) -> DataFrame:
    """Compute the `count`, `mean` and exact `median` of each group's non-null values.

    Spark's built-in `median` holds all distinct values of a group in one task's memory. This counts
    values per bucket of `bucket_width` and ranks only those in each group's one or two middle
    buckets. These buckets are broadcast, so the grouping columns must have low cardinality.
    """
    bucketed_df = df.filter(F.isnotnull(value_col)).select(
        *group_cols,
        value_col,
        F.floor(F.col(value_col) / bucket_width).alias("_bucket"),
    )
    window = Window.partitionBy(*group_cols)
    median_buckets = (
        bucketed_df.groupBy(*group_cols, "_bucket")
        .agg(F.count("*").alias("_size"), F.sum(value_col).alias("_sum"))
        .select(
            *group_cols,
            "_bucket",
            "_size",
            (F.sum("_size").over(window.orderBy("_bucket")) - F.col("_size")).alias(
                "_below"
            ),
            F.sum("_size").over(window).alias("count"),
            F.sum("_sum").over(window).cast("double").alias("_total"),
        )
        .filter("count BETWEEN 2 * _below AND 2 * (_below + _size)")
    )
    candidates = (
        null_safe_join(
            bucketed_df, F.broadcast(median_buckets), [*group_cols, "_bucket"]
        )
        .groupBy(*group_cols, value_col, "_below", "count", "_total")
        .agg(F.count("*").alias("_equal"))
    )
    rank = F.min("_below").over(window) + F.sum("_equal").over(
        window.orderBy(value_col)
    )
    lower_median = F.min(F.when(F.expr("2 * _rank >= count"), F.col(value_col)))
    upper_median = F.min(F.when(F.expr("2 * _rank > count"), F.col(value_col)))
    return (
        candidates.withColumn("_rank", rank)
        .groupBy(*group_cols, "count")
        .agg(
            F.max(F.expr("_total / count")).alias("mean"),
            ((lower_median + upper_median).cast("double") / 2).alias("median"),
        )
    )
