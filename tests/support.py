"""Test helpers for comparing results and inspecting query plans and data files."""

import inspect
import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb


def rows_of(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows):
    def sort_key(value):
        if isinstance(value, float):
            return True, math.inf if math.isnan(value) else float(f"{value:.7g}")
        return value is not None, value

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def run_sql(data_dir, statement):
    """Run DuckDB SQL on the tables in `data_dir` and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(statement)
        return result.columns, sort_rows(result.fetchall())


def assert_matches_sql(df, data_dir, statement, ignored_columns=()):
    """Assert that the DataFrame, excluding `ignored_columns`, matches the SQL result."""
    columns, expected = run_sql(data_dir, statement)
    assert [name for name in df.columns if name not in ignored_columns] == columns
    actual = rows_of(df, *columns)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _same(got, wanted):
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def discover_queries(module):
    """Return a module's public functions that take a session and a data directory, by name."""
    return {
        name: query
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__
        and name[0] != "_"
        and list(inspect.signature(query).parameters)[1:2] in (["data_dir"], ["sf_dir"])
    }


def pair_queries_with_sql(query_module, sql_module, tested_apart=()):
    """Pair each query not in `tested_apart` with its matching SQL constant, which must exist."""
    return {
        name: (query, getattr(sql_module, name.upper()))
        for name, query in discover_queries(query_module).items()
        if name not in tested_apart
    }


@contextmanager
def stage_totals(spark):
    """Yield a counter of rows shuffled and written by jobs in the block, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark quickly evicts skipped stages from the status store, so their info may be missing.
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage_data = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            shuffled=stage_data.shuffleWriteRecords(),
            written=stage_data.outputRecords(),
        )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def list_partition_files(table):
    """Return a table's data file names, grouped by partition directory."""
    files_by_partition = {}
    for path in Path(table.path).rglob("*.parquet"):
        partition = path.parent.relative_to(table.path).as_posix()
        if not partition.startswith("_"):
            files_by_partition.setdefault(partition, set()).add(path.name)
    return files_by_partition


def get_rewritten_partitions(before, table):
    """Return the partitions whose files changed since a `list_partition_files` snapshot."""
    after = list_partition_files(table)
    return sorted(
        partition
        for partition in before | after
        if before.get(partition) != after.get(partition)
    )


@contextmanager
def started_ahead(request, test, job):
    """Submit `job(name)` to a thread pool for each selected test case and yield the futures.

    Queries on small tables mostly wait on tiny Spark jobs, so running them concurrently is much faster.
    """
    case_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if getattr(item, "function", None) is test
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(job, name) for name in dict.fromkeys(case_names)}
        pool.shutdown(cancel_futures=True)
