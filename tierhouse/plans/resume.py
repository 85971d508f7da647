"""Resume points and shared write logic for incremental tables."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.incremental import get_cutoff_date
from tierhouse.run import RunContext
from tierhouse.sources.folders import read_text, write_text
from tierhouse.sources.table import Table

log = logging.getLogger(__name__)

FULL_LOAD = "everything"


def should_full_refresh(table: Table, run: RunContext) -> bool:
    """Return whether the run requests a full refresh and the table allows one."""
    return run.full_refresh and not table.spec.protected


def get_incremental_start_date(df: DataFrame, column: str, run: RunContext) -> date:
    """Return the high-water mark date minus the lookback, ignoring rows past the run's horizon."""
    within_horizon = df.filter(F.to_date(column) <= run.horizon) if run.horizon else df
    return get_cutoff_date(within_horizon, column, run.lookback_days)


def get_resume_point(table: Table, run: RunContext) -> date | None:
    """Return the start date of the first partition to reload, or `None` for a full load.

    Only the table's latest partition is read to find it.
    """
    resume_marker = read_resume_marker(table)
    if should_full_refresh(table, run) or resume_marker == FULL_LOAD:
        return None
    latest_partition = table.newest_partition(until=run.horizon)
    if latest_partition is None:
        return None
    first_day = table.spec.grain.floor(
        get_incremental_start_date(latest_partition, table.spec.time_column, run)
    )
    return (
        min(first_day, date.fromisoformat(resume_marker))
        if resume_marker
        else first_day
    )


def read_resume_marker(table: Table) -> str:
    """Return an interrupted load's start date or `FULL_LOAD`; an empty string if there is none."""
    return read_text(table.spark, _resume_marker_path(table))


def load(table: Table, df: DataFrame, first_day: date | None) -> None:
    """Write `df` as a full load, or as a partition overwrite from `first_day` onwards."""
    log.info(
        "%s: loading %s", table.name, f"from {first_day}" if first_day else FULL_LOAD
    )
    with loading(table, first_day):
        if first_day is None and not table.spec.protected:
            table.full_refresh(df)
        else:
            table.overwrite_partitions(df)


@contextmanager
def loading(table: Table, first_day: date | None = None) -> Iterator[None]:
    """Mark a table as incomplete, entirely or from `first_day` onwards, until the block succeeds.

    An application that crashes mid-commit can leave some partitions written and others missing,
    which advances the high-water mark too far. A marker file next to the table therefore blocks
    checks and downstream layers, and tells the next run where to resume.
    """
    table.require_batch_writes()
    write_text(table.spark, _resume_marker_path(table), str(first_day or FULL_LOAD))
    yield
    write_text(table.spark, _resume_marker_path(table), "")


def _resume_marker_path(table: Table) -> str:
    return f"{table.path}.resume"
