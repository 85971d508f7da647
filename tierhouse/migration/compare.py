"""Reconcile two tables by row counts, aggregates and individual keys."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.numbers import exact_percent
from tierhouse.operators.cleanse import reject_incomplete
from tierhouse.operators.stacking import union_with_label


def compare_volumes(baseline: DataFrame, candidate: DataFrame, key: str) -> DataFrame:
    """Return one row per side with its row count and number of distinct non-null keys."""
    count_exprs = F.count("*").alias("row_count"), F.count_distinct(key).alias(
        "distinct_keys"
    )
    return union_with_label(
        {
            "baseline": baseline.agg(*count_exprs),
            "candidate": candidate.agg(*count_exprs),
        },
        "source",
    )


def compare_aggregates(
    baseline: DataFrame,
    candidate: DataFrame,
    keys: Sequence[str],
    measure: str,
    tolerance_pct: float = 0.01,
    how: str = "inner",
) -> DataFrame:
    """Sum a decimal measure per key on both sides; return the gaps above tolerance, largest first.

    `gap_pct` is relative to the baseline and rounded to 4 decimal places before the tolerance
    check. Rows with a null key are ignored.

    With `how="inner"`, a key is checked only if both sides have a sum and the baseline sum is
    positive. `how="full"` also returns sums present on only one side, and gaps against a zero or
    negative baseline.
    """
    if how not in ("inner", "full"):
        raise ValueError(f"how must be 'inner' or 'full', got {how!r}")

    def sum_by_key(df: DataFrame, side: str) -> DataFrame:
        total = F.sum(measure).alias(f"{side}_{measure}")
        return reject_incomplete(df, keys).groupBy(*keys).agg(total)

    baseline_total = F.col(f"baseline_{measure}")
    candidate_total = F.col(f"candidate_{measure}")
    gaps = (
        sum_by_key(baseline, "baseline")
        .join(sum_by_key(candidate, "candidate"), list(keys), how)
        .withColumn("absolute_gap", F.abs(baseline_total - candidate_total))
        .withColumn(
            "gap_pct", exact_percent(F.col("absolute_gap"), baseline_total, places=4)
        )
    )
    gap_pct = F.col("gap_pct")
    tolerance = Decimal(str(tolerance_pct))
    if how == "inner":
        is_mismatch = gap_pct > tolerance
    else:
        is_mismatch = F.coalesce(
            F.abs(gap_pct) > tolerance, ~baseline_total.eqNullSafe(candidate_total)
        )
    return gaps.filter(is_mismatch).orderBy(gap_pct.desc(), *keys)


def compare_keys(
    baseline: DataFrame,
    candidate: DataFrame,
    source: DataFrame,
    key: str,
    date_column: str,
) -> DataFrame:
    """Return the non-null keys that differ between two tables, with the first matching finding.

    `date_column` holds each key's date in both tables; `source` is the input the candidate was
    built from. The findings are `only_candidate`, `rejected` (in the baseline and the source, but
    not the candidate), `only_baseline`, `repeated` (duplicated in the baseline) and `other_day`.

    The three tables are unioned and aggregated instead of joined, so duplicate keys cannot fan out.
    """
    sides = {
        "baseline": baseline.select(key, F.col(date_column).alias("baseline_date")),
        "candidate": candidate.select(key, F.col(date_column).alias("candidate_date")),
        "source": source.select(key),
    }
    key_summary = (
        reject_incomplete(union_with_label(sides, "side"), [key])
        .groupBy(key)
        .agg(
            F.expr("count_if(side = 'baseline') AS baseline_rows"),
            F.expr("bool_or(side = 'candidate') AS in_candidate"),
            F.expr("bool_or(side = 'source') AS in_source"),
            F.max("baseline_date").alias("baseline_date"),
            F.max("candidate_date").alias("candidate_date"),
        )
    )
    finding = F.expr("""
        CASE
            WHEN baseline_rows = 0 THEN if(in_candidate, 'only_candidate', NULL)
            WHEN NOT in_candidate THEN if(in_source, 'rejected', 'only_baseline')
            WHEN baseline_rows > 1 THEN 'repeated'
            WHEN baseline_date IS DISTINCT FROM candidate_date THEN 'other_day'
        END AS finding
        """)
    classified_keys = key_summary.select(
        key, finding, "baseline_rows", "baseline_date", "candidate_date"
    )
    return classified_keys.filter("finding IS NOT NULL")
