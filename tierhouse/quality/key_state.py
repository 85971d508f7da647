"""Incrementally maintain the key totals of two stored tables from their rewritten partitions.

A state table holds signed row counts per key and partition. When partitions are rewritten, only
keys whose counts changed are re-aggregated, before and after the change, and the delta is applied
to the totals. The result always matches a full recount.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import is_in_dates
from tierhouse.operators.joins import having_keys
from tierhouse.operators.partitions import Period
from tierhouse.quality.checks import summarize_key_counts
from tierhouse.scratch import cached
from tierhouse.sources.layout import IN_PLACE
from tierhouse.sources.literals import literal_table
from tierhouse.sources.progress import (
    update_progress,
    read_progress,
    commit_progress,
    unprocessed_partitions,
)
from tierhouse.sources.table import Table, TableSpec

_COUNT_COLUMNS = ("row_count", "parent_count")


def running_key_totals(table: Table, key: str, parent: Table, root: str) -> DataFrame:
    """Incrementally compute `summarize_key_counts` for a partitioned table and its parent.

    The state table is stored under `root`.
    """
    columns_ddl = f"key {table.schema[key].dataType.simpleString()}, period date"
    columns_ddl += "".join(f", {name} bigint" for name in _COUNT_COLUMNS)
    spec = TableSpec(
        f"{key}_of_{table.name}_in_{parent.name}", columns_ddl, layer="state"
    )
    state = spec.under(table.spark, root)

    def build_entries(periods: Collection[Period] | None) -> DataFrame:
        child_df = table.read(periods).selectExpr(
            key, table.spec.grain.first_day_sql, "1L", "0L"
        )
        parent_df = parent.read(periods).selectExpr(
            key, parent.spec.grain.first_day_sql, "0L", "1L"
        )
        return child_df.union(parent_df).toDF(*state.schema.names)

    stamps = {table.name: table.stamps(), parent.name: parent.stamps()}
    totals = read_progress(state).get("totals")
    if totals is None:
        state.full_refresh(build_entries(None).withColumn(IN_PLACE, F.lit(True)))
        totals = summarize_key_counts(_sum_counts(state.read(), "key")).first().asDict()
    elif changed_periods := set().union(
        *unprocessed_partitions(state, stamps).values()
    ):
        # Invalidate the totals so that a crash before the commit triggers a full recount next run.
        update_progress(state, totals=None)
        deltas = _replace_entries(
            state, changed_periods, build_entries(changed_periods)
        )
        totals = {name: total + deltas[name] for name, total in totals.items()}
    commit_progress(state, stamps, totals=totals)
    return literal_table(
        table.spark, [totals.values()], ", ".join(f"{n} bigint" for n in totals)
    )


def _replace_entries(
    state: Table, periods: set[Period], entries: DataFrame
) -> dict[str, int]:
    """Update the stored counts for `periods` to match `entries` and return each total's delta."""
    state_df = state.read()
    retractions = state_df.filter(is_in_dates("period", periods))
    retractions = retractions.withColumns(
        {name: -F.col(name) for name in _COUNT_COLUMNS}
    )
    differences = _sum_counts(entries.union(retractions), "key", "period")
    with cached(differences.filter("row_count != 0 OR parent_count != 0")) as changes:
        # Stored counts contribute to the old (-1) and new (1) totals; changes only to the new.
        previous_counts = having_keys(state_df, changes.select("key"))
        signed_counts = previous_counts.withColumn("sign", F.explode(F.lit([-1, 1])))
        signed_counts = signed_counts.union(changes.withColumn("sign", F.lit(1)))
        deltas = (
            summarize_key_counts(
                _sum_counts(signed_counts, "key", "sign"), weight="sign"
            )
            .first()
            .asDict()
        )
        state.append(changes)
    return deltas


def _sum_counts(entries: DataFrame, *group_by: str) -> DataFrame:
    return entries.groupBy(*group_by).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
