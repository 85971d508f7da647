"""Bronze layer: raw copies of landing tables. A new source only needs a table spec."""

import logging
from calendar import monthrange
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import timestamp_literal
from tierhouse.operators.cleanse import AUDIT_COLUMNS, conform_types, stamp_audit
from tierhouse.operators.partitions import Grain, with_partitions
from tierhouse.plans.resume import load, get_resume_point
from tierhouse.run import RunContext
from tierhouse.sources.landing import filter_with_file_pruning
from tierhouse.sources.layout import mark_large_chunks
from tierhouse.sources.table import Table, TableSpec

log = logging.getLogger(__name__)


def bronze_rows(source_df: DataFrame, spec: TableSpec, run: RunContext) -> DataFrame:
    """Select and cast the source columns in the schema, then add audit and partition columns."""
    generated_cols = (*AUDIT_COLUMNS, *spec.partition_columns)
    column_types = {
        column.name: column.dataType.simpleString()
        for column in spec.schema
        if column.name not in generated_cols
    }
    typed_df = conform_types(source_df.select(*column_types), column_types)
    return with_partitions(stamp_audit(typed_df, run), spec.time_column, spec.grain)


def refresh_bronze(source_df: DataFrame, table: Table, run: RunContext) -> date | None:
    """Fully load an empty table; on later runs, overwrite the partitions in the lookback window.

    Incremental runs miss rows that arrive after the lookback window or have a null timestamp.
    A wider lookback, a backfill or a full refresh recovers them.

    A future-dated row stalls the load by pushing the cutoff past the run date, or past the landing
    time of every row read. Returns the cutoff date in that case, else None; see
    `RunContext.horizon`.
    """
    cutoff_date = get_resume_point(table, run)
    if cutoff_date is not None:
        source_df = filter_with_file_pruning(
            source_df, F.col(table.spec.time_column) >= cutoff_date
        )
    bronze_df = bronze_rows(source_df, table.spec, run)
    if cutoff_date is None:
        bronze_df = mark_large_chunks(bronze_df, table.spec.partition_columns)
    load(table, bronze_df, cutoff_date)
    if cutoff_date is None or not _is_watermark_stalled(cutoff_date, source_df, run):
        return None
    log.warning(
        "%s is stalled: it skips all rows dated before %s", table.name, cutoff_date
    )
    return cutoff_date


def _is_watermark_stalled(
    cutoff_date: date, batch_df: DataFrame, run: RunContext
) -> bool:
    if cutoff_date > run.loaded_at.date():
        return True
    landed_since_cutoff = F.col("landed_at") >= cutoff_date
    return (
        "landed_at" in batch_df.columns
        and batch_df.filter(landed_since_cutoff).isEmpty()
    )


def backfill(
    source_df: DataFrame,
    table: Table,
    run: RunContext,
    year: int,
    month: int,
    day: int | None = None,
) -> list[date]:
    """Reload one month or day and return the reloaded dates. Other partitions are unchanged."""
    table.require_batch_writes()
    if day is not None and table.spec.grain is not Grain.DAY:
        raise ValueError(
            f"reloading one day would erase the rest of its month in {table.name}"
        )
    day_numbers = range(1, monthrange(year, month)[1] + 1) if day is None else [day]
    days = [date(year, month, day_number) for day_number in day_numbers]
    in_period = F.col(table.spec.time_column).between(
        days[0], timestamp_literal(datetime.combine(days[-1], time.max))
    )
    backfill_df = filter_with_file_pruning(source_df, in_period)
    table.overwrite_partitions(bronze_rows(backfill_df, table.spec, run))
    return days
