"""Store the rows that fail data quality checks in one table for incident investigation."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.plans.build import offending_rows, run_checks
from tierhouse.plans.warehouse import Warehouse
from tierhouse.quality.suite import DEFAULT_CHECKS, Check, CheckResult
from tierhouse.session import run_concurrently
from tierhouse.sources.table import TableSpec

FAILED_ROWS = TableSpec(
    "failed_check_rows",
    """
    table_name string COMMENT 'The table that failed',
    check_name string COMMENT 'The kind of rule that it broke',
    column_name string COMMENT 'The checked column',
    order_id bigint COMMENT 'Of the offending row, if its table has one',
    customer_id bigint COMMENT 'Of the offending row, if its table has one',
    business_date date COMMENT 'Order date or month of the offending row, or the repeated date',
    updated_at timestamp_ntz COMMENT 'Of the offending row, if its table has one',
    source_keys bigint COMMENT 'For a rejection rate: distinct keys in the source',
    target_keys bigint COMMENT 'For a rejection rate: distinct keys in the table',
    loss_pct decimal(5,2) COMMENT 'For a rejection rate: keys lost per 100',
    max_pct decimal(5,2) COMMENT 'For a rejection rate: the loss that is allowed'
    """,
    layer="quality",
    description="One row per failure that a check counted when it last ran",
)


def store_failed_rows(
    warehouse: Warehouse, checks: Sequence[Check] = DEFAULT_CHECKS
) -> list[CheckResult]:
    """Run the given checks on the stored tables and write their violations to `FAILED_ROWS`.

    Each check writes one row per failure, so a row appears once for every check it fails. A check's
    previous rows are replaced; rows from checks that did not run are retained. Only failed checks
    read their tables a second time. Returns the results of all the given checks.
    """
    table = warehouse[FAILED_ROWS]
    results = run_checks(warehouse, checks)
    failed = {result[:3] for result in results if not result.passed}

    def get_failed_rows(check: Check) -> DataFrame:
        return _to_failed_rows(offending_rows(warehouse, check), check)

    failed_dfs = run_concurrently(
        warehouse.spark, get_failed_rows, (c for c in checks if c.label in failed)
    )
    retained_df = table.read().filter(
        ~reduce(or_, map(_matches_check, checks), F.lit(False))
    )
    table.full_refresh(reduce(DataFrame.union, failed_dfs, retained_df))
    return results


def _matches_check(check: Check) -> Column:
    return F.array("table_name", "check_name", "column_name") == F.lit(
        list(check.label)
    )


def _to_failed_rows(violations: DataFrame, check: Check) -> DataFrame:
    """Conform a check's violations to the `FAILED_ROWS` schema, setting missing columns to null."""
    values = {name: F.col(name) for name in violations.columns}
    values["business_date"] = values.get("order_date", values.get("month_start"))
    values |= {
        "table_name": check.table,
        "check_name": check.name,
        "column_name": check.column,
    }
    columns = (
        F.lit(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in FAILED_ROWS.schema
    )
    return violations.select(*columns)
