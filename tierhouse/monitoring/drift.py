"""Detect drift between nightly runs and a full refresh that requires a backfill or rebuild."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import is_in_dates
from tierhouse.operators.cleanse import AUDIT_COLUMNS
from tierhouse.operators.joins import having_keys
from tierhouse.operators.partitions import Grain
from tierhouse.operators.stacking import union_with_label
from tierhouse.operators.versions import deduplicate_latest
from tierhouse.plans.build import dry_run
from tierhouse.plans.silver import read_current_rows
from tierhouse.plans.warehouse import SILVER_CUSTOMERS, SILVER_ORDERS, TABLES, Warehouse
from tierhouse.run import RunContext
from tierhouse.scratch import cut_lineage, temp_working_dir
from tierhouse.session import run_concurrently
from tierhouse.sources.landing import Landing
from tierhouse.sources.literals import literal_table

# Key column of each table that intentionally retains superseded versions.
_VERSIONED_TABLE_KEYS = {
    SILVER_ORDERS.name: "order_id",
    SILVER_CUSTOMERS.name: "customer_id",
}
_BUCKET_ROWS = 128
_ROW_COUNT_EXPRS = (
    "count_if(_stored) AS stored_rows",
    "count_if(NOT _stored) AS expected_rows",
)


def audit_drift(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Compute `partition_drift` against a full refresh for every Bronze, Silver and Gold table.

    Load times, run ids and superseded Silver versions are ignored. If a table does not exist, all
    its rows are reported as missing. Stored tables are not modified.
    """
    with temp_working_dir(warehouse.spark, "audit") as folder:
        expected = dry_run(landing, RunContext(), folder)

        def compute_table_drift(table_name: str) -> DataFrame:
            table = warehouse[TABLES[table_name]]
            if key := _VERSIONED_TABLE_KEYS.get(table_name):
                stored = read_current_rows(
                    table, key, partial(_latest_without_audit, key)
                )
            else:
                stored = table.read().drop(*AUDIT_COLUMNS)
            return partition_drift(
                stored, expected[table_name], table.spec.grain, folder
            )

        drift_reports = run_concurrently(warehouse.spark, compute_table_drift, expected)
        return cut_lineage(
            union_with_label(
                dict(zip(expected, drift_reports, strict=True)), "table_name"
            )
        )


def _latest_without_audit(key: str, versions: DataFrame) -> DataFrame:
    return deduplicate_latest(versions.drop(*AUDIT_COLUMNS), [key])


def partition_drift(
    stored: DataFrame, expected: DataFrame, grain: Grain, folder: str | None = None
) -> DataFrame:
    """Count `stored_rows`, `expected_rows`, `missing_rows` and `surplus_rows` per partition.

    Rows are compared on all columns of `stored`, so a stale row is surplus and its replacement is
    missing. The comparison is null-safe and counts duplicates.

    The first pass sums 64-bit row hashes on each side without shuffling the rows. Partitions
    whose counts or checksums differ are hashed into small buckets on the first column, and the
    bucket checksums are written to `folder` (by default, the shared scratch directory). Only
    mismatched buckets are compared row by row, so a few drifted rows do not cause whole
    partitions to be shuffled.
    """
    spark = stored.sparkSession
    partition_columns = grain.columns
    columns = stored.columns
    combined = stored.withColumn("_stored", F.lit(True)).union(
        expected.select(*columns, F.lit(False))
    )
    partition_checks = _compare_checksums(
        combined, columns, partition_columns
    ).withColumn("period", F.expr(grain.first_day_sql))
    # Safe to collect: there is only one row per date partition.
    partition_results = partition_checks.collect()
    mismatched_periods = {
        row.period: row.expected_rows for row in partition_results if not row.agrees
    }

    # The bucket count is a multiple of the shuffle partition count, so data already partitioned by
    # the bucketing key keeps each bucket co-located.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mean_rows = sum(mismatched_periods.values()) // max(len(mismatched_periods), 1)
    bucket = F.pmod(
        F.hash(columns[0]),
        shuffle_partitions * (mean_rows // (_BUCKET_ROWS * shuffle_partitions) + 1),
    )
    combined = combined.filter(
        is_in_dates(grain.first_day_sql, mismatched_periods)
    ).withColumn("_bucket", bucket)
    bucket_checks = cut_lineage(
        _compare_checksums(combined, columns, [*partition_columns, "_bucket"]), folder
    )

    rows_to_compare = having_keys(
        combined,
        bucket_checks.filter("NOT agrees").select(*partition_columns, "_bucket"),
    )
    summary_columns = (*partition_columns, "stored_rows", "expected_rows")
    row_counts = (
        rows_to_compare.groupBy(*columns)
        .agg(*map(F.expr, _ROW_COUNT_EXPRS))
        .select(*summary_columns)
    )
    for checks in (
        literal_table(spark, partition_results, partition_checks.schema),
        bucket_checks,
    ):
        row_counts = row_counts.union(checks.filter("agrees").select(*summary_columns))
    return row_counts.groupBy(*partition_columns).agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.sum("expected_rows").alias("expected_rows"),
        F.expr("sum(greatest(expected_rows - stored_rows, 0)) AS missing_rows"),
        F.expr("sum(greatest(stored_rows - expected_rows, 0)) AS surplus_rows"),
    )


def _compare_checksums(
    combined: DataFrame, columns: Sequence[str], group_columns: Sequence[str]
) -> DataFrame:
    """Return both sides' row counts per group, with `agrees` true if counts and checksums match."""
    # Spark's hash skips nulls, so add null flags to detect a value moving to an adjacent column.
    hashed = combined.withColumn("_hash", F.xxhash64(*columns, *map(F.isnull, columns)))
    hash_halves = ("_hash >> 32", f"_hash & {2**32 - 1}")
    checksums_match = " AND ".join(
        f"try_sum(if(_stored, 1, -1) * ({half})) <=> 0" for half in hash_halves
    )
    checks = hashed.groupBy(*group_columns).agg(
        *map(F.expr, _ROW_COUNT_EXPRS), F.expr(checksums_match).alias("agrees")
    )
    return checks.withColumn("agrees", F.expr("agrees AND stored_rows = expected_rows"))
