"""Upserts into a table with one row per key, implemented without `MERGE`."""

import json
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.joins import having_keys, null_safe_join
from tierhouse.operators.partitions import Period
from tierhouse.operators.versions import deduplicate_latest
from tierhouse.scratch import cached
from tierhouse.sources.folders import move_matching, read_text, write_text
from tierhouse.sources.layout import zstd_parquet_writer, mark_large_files
from tierhouse.sources.table import Table

# Relative to the table directory; the leading underscore hides them from readers.
_STAGED_LATEST_DIR = "_staged/winners"
_STAGED_UNCHANGED_DIR = "_staged/carried"
_REPLACE_MANIFEST = "_staged/to_replace.json"
_MOVE_MANIFEST = "_staged/to_move.txt"


def upsert(
    table: Table, source_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> None:
    """Upsert each key's latest version by `order_by`, keeping the existing row on a tie.

    Only partitions affected by an insert or update are rewritten, so replaying the same input
    leaves the table unchanged. A key whose date changed moves to its new partition, and key
    matching is null-safe. `source_df` has the table's columns, excluding partition columns.

    The key columns act as an index: they are all that is read from partitions with no incoming key.
    Only incoming rows are ranked, and unchanged rows in a rewritten partition are written once.
    """
    _commit_staged(table)
    incoming_df = deduplicate_latest(source_df, keys, order_by[0], order_by[1:])
    if not table.periods():
        table.overwrite_partitions(table.with_partitions(incoming_df))
        return

    rank = F.struct(*order_by)
    period = table.spec.grain.period_of(table.spec.time_column)
    with cached(incoming_df):
        filter_by_keys = partial(
            having_keys, keys=incoming_df.select(*keys), count=incoming_df.count()
        )
        index_df = table.read().select(
            *keys, F.expr(f"{table.spec.grain.first_day_sql} AS _period")
        )
        matched_periods = _collect_periods(filter_by_keys(index_df).select("_period"))
        existing_df = filter_by_keys(table.read(matched_periods)).select(
            *keys, rank.alias("_stored_rank"), period.alias("_stored_period")
        )
        is_new = F.isnull("_stored_rank")
        joined_df = null_safe_join(incoming_df, existing_df, keys, "left")
        changes_df = joined_df.filter(is_new | (rank > F.col("_stored_rank")))
        old_period = F.when(is_new, period).otherwise(F.col("_stored_period"))
        periods = F.array(period, old_period).alias("_touched")
        changes_df = changes_df.select(
            *source_df.columns, periods, is_new.alias("_new")
        )
        zstd_parquet_writer(changes_df).parquet(
            f"{table.path}/{_STAGED_LATEST_DIR}", mode="overwrite"
        )

    staged_df = table.spark.read.schema(changes_df.schema).parquet(
        f"{table.path}/{_STAGED_LATEST_DIR}"
    )
    if affected_periods := _collect_periods(staged_df.select(F.explode("_touched"))):
        updated_keys_df = staged_df.filter("NOT _new").select(*keys)
        unchanged_df = having_keys(
            mark_large_files(table.read(affected_periods)), updated_keys_df, "left_anti"
        )
        writer = zstd_parquet_writer(table.arrange_for_writing(unchanged_df))
        writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet(
            f"{table.path}/{_STAGED_UNCHANGED_DIR}",
            "overwrite",
            table.spec.partition_columns,
        )
        periods_json = json.dumps(list(affected_periods), default=date.isoformat)
        write_text(table.spark, f"{table.path}/{_REPLACE_MANIFEST}", periods_json)
        _commit_staged(table)


def _collect_periods(periods_df: DataFrame) -> set[Period]:
    return {period for (period,) in periods_df.distinct().collect()}


def _commit_staged(table: Table) -> None:
    """Overwrite affected partitions with the staged changes, then move unchanged rows back in.

    An overwrite deletes a partition before moving in its replacement, so all rows are staged first.
    Two manifests track commit progress; if the application crashes, the next upsert completes it.
    """
    spark = table.spark
    replace_manifest = f"{table.path}/{_REPLACE_MANIFEST}"
    move_manifest = f"{table.path}/{_MOVE_MANIFEST}"
    if periods_json := read_text(spark, replace_manifest):
        periods = {
            period and date.fromisoformat(period) for period in json.loads(periods_json)
        }
        # Duplicate keys in the target table fan out in the join, so deduplicate the staged rows.
        staged_df = spark.read.schema(table.spec.columns).parquet(
            f"{table.path}/{_STAGED_LATEST_DIR}"
        )
        table.overwrite_partitions(
            table.with_partitions(staged_df.distinct()), covering=periods
        )
        write_text(
            spark, move_manifest, "*/" * len(table.spec.partition_columns) + "*.parquet"
        )
        write_text(spark, replace_manifest, "")
    if file_pattern := read_text(spark, move_manifest):
        move_matching(
            spark, f"{table.path}/{_STAGED_UNCHANGED_DIR}", file_pattern, table.path
        )
        write_text(spark, move_manifest, "")
