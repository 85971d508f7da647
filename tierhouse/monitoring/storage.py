"""Table storage profiles and rewrite cost estimates for alternative partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.dates import month_start
from tierhouse.functions.numbers import rounded_percent
from tierhouse.functions.sketches import distinct_sketch, merge_salt
from tierhouse.operators.cleanse import reject_incomplete
from tierhouse.operators.partitions import Grain
from tierhouse.sources.literals import literal_table
from tierhouse.sources.table import Table


def partition_profile(table: Table) -> DataFrame:
    """Report each partition's row count, percentage of total rows, file count and size in bytes.

    No column data is read: row counts come from file footers and sizes from the file listing.
    """
    partition_columns = table.spec.partition_columns
    row_counts = (
        table.read().groupBy(*partition_columns).agg(F.count("*").alias("rows"))
    )
    file_sizes = table.files().select(*partition_columns, "length")
    return (
        row_counts.unionByName(file_sizes, allowMissingColumns=True)
        .groupBy(*partition_columns)
        .agg(
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            F.count("length").alias("file_count"),
            F.sum("length").alias("byte_count"),
        )
        .withColumn(
            "row_pct", F.col("row_count") * 100 / row_counts.agg(F.sum("rows")).scalar()
        )
        .select(*partition_columns, "row_count", "row_pct", "file_count", "byte_count")
    )


def rewrite_cost_profile(
    versions: DataFrame,
    date_column: str = "order_date",
    time_column: str = "updated_at",
) -> DataFrame:
    """Measure the rewrite cost per change date for a table partitioned by business date.

    An `amplification` near 1 favours that single-version layout. A high value favours a
    multi-version table partitioned by update date.
    """
    change_counts = (
        reject_incomplete(versions, [date_column, time_column])
        .groupBy(F.to_date(time_column).alias("change_date"), date_column)
        .agg(F.count("*").alias("rows"))
    )
    cumulative_window = Window.partitionBy(date_column).orderBy("change_date")
    return (
        change_counts.withColumn("held", F.sum("rows").over(cumulative_window))
        .groupBy("change_date")
        .agg(
            F.sum("rows").alias("changed_rows"),
            F.count("*").alias("dates_touched"),
            F.count_distinct(month_start(date_column)).alias("months_touched"),
            F.datediff("change_date", F.min(date_column)).alias("max_age_days"),
            F.sum("held").alias("rows_to_reload"),
        )
        .withColumn("amplification", F.expr("rows_to_reload / changed_rows"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column in a single scan."""

    def build_column_stats(name: str) -> Column:
        # Hash the values because sketches accept only integers and strings, and skip empty strings.
        value_hash = F.when(F.isnotnull(name), F.xxhash64(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("rows"),
            F.count_if(F.isnull(name)).alias("nulls"),
            distinct_sketch(value_hash).alias("sketch"),
        )

    # Union in the column names so that an empty table still produces one row per column.
    column_names_df = literal_table(
        df.sparkSession, zip(df.columns), "column_name string"
    )
    return (
        df.groupBy(merge_salt())
        .agg(F.array(*map(build_column_stats, df.columns)).alias("summaries"))
        .select(F.inline("summaries"))
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            F.zeroifnull(F.sum("nulls")).alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def count_superseded_versions(silver: DataFrame, key: str) -> DataFrame:
    """Count total and superseded rows in each daily partition of a multi-version table.

    Superseded rows add cost to every read, so their percentage indicates when a full refresh is
    due. Each key must occur at most once per day, as in Silver.
    """
    partition_date = F.expr(Grain.DAY.first_day_sql)
    all_versions = silver.select(
        partition_date.alias("stored_on"), F.lit(1).alias("rows")
    )
    latest_versions = (
        silver.groupBy(key)
        .agg(F.max(partition_date).alias("stored_on"))
        .select("stored_on", F.lit(-1))
    )
    return (
        all_versions.union(latest_versions)
        .groupBy("stored_on")
        .agg(
            F.expr("count_if(rows > 0) AS row_count"),
            F.sum("rows").alias("superseded_rows"),
        )
        .withColumn(
            "superseded_pct", rounded_percent(F.col("superseded_rows"), "row_count")
        )
    )
