"""Reports on late-arriving data and the rows missed by a lookback window on `updated_at`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.operators.incremental import high_watermark
from tierhouse.operators.joins import salted_join
from tierhouse.run import DEFAULT_LOOKBACK_DAYS
from tierhouse.scratch import cut_lineage


def watermark_health(
    df: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Return a single-row summary of the high watermark of `df`.

    A single future-dated row can move the cutoff past all real data, so later runs silently load
    nothing; this is reported as `stalled`. `safe_cutoff_date` ignores rows whose `updated_at` is
    after their `landed_at`.
    """
    valid_updated_at = F.expr("if(updated_at <= landed_at, updated_at, NULL)")
    return df.agg(
        high_watermark("updated_at", 0).alias("latest_updated_at"),
        F.to_date(high_watermark("updated_at", lookback_days)).alias("cutoff_date"),
        F.to_date(high_watermark(valid_updated_at, lookback_days)).alias(
            "safe_cutoff_date"
        ),
        F.max("landed_at").alias("latest_landed_at"),
        F.expr("count_if(updated_at > landed_at) AS ahead_rows"),
        F.expr("count_if(updated_at IS NULL) AS undated_rows"),
    ).withColumn("stalled", F.expr("(cutoff_date > to_date(latest_landed_at)) IS TRUE"))


def late_arrival_profile(df: DataFrame, group_column: str) -> DataFrame:
    """Count rows by group and calendar-day delay, with the percentage such a lookback covers."""
    delays = df.groupBy(
        group_column, F.datediff("landed_at", "updated_at").alias("delay_days")
    ).agg(F.count("*").alias("row_count"))
    dated_count = F.sum(F.expr("if(delay_days IS NULL, NULL, row_count)"))
    group_window = Window.partitionBy(group_column)
    covered_pct = (
        dated_count.over(group_window.orderBy(F.asc_nulls_first("delay_days")))
        * 100
        / dated_count.over(group_window)
    )
    return delays.withColumn("covered_pct", covered_pct)


def find_missed_late_rows(
    df: DataFrame, key: str, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Return the rows that an incremental run after each calendar day would never load.

    Adds `high_date` (the watermark the run started from), `needed_lookback` and `superseded`.
    A superseded row has a later version with the same key, so missing it is harmless.
    """
    landed = df.withColumn("_night", F.to_date("landed_at"))
    prior_days_window = Window.orderBy("_night").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per calendar day, so neither the window nor the broadcast grows with data volume.
    watermarks = (
        landed.groupBy("_night")
        .agg(F.to_date(F.max("updated_at")).alias("newest"))
        .select("_night", F.max("newest").over(prior_days_window).alias("high_date"))
        .filter("high_date IS NOT NULL")
    )
    missed_rows = cut_lineage(
        landed.join(F.broadcast(watermarks), "_night")
        .withColumn("needed_lookback", F.datediff("high_date", "updated_at"))
        .filter(F.isnull("updated_at") | (F.col("needed_lookback") > lookback_days))
    )
    latest_updates = df.groupBy(key).agg(F.max("updated_at").alias("_newest"))
    return (
        salted_join(missed_rows, latest_updates, [key], "left")
        .withColumn("superseded", F.expr("(_newest > updated_at) IS TRUE"))
        .drop("_night", "_newest")
    )
