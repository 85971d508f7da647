"""Declarative checks per table and column, and functions to run them and report the results."""

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from tierhouse.operators.joins import having_keys
from tierhouse.operators.partitions import Grain
from tierhouse.quality.checks import (
    check_coverage,
    check_orphan_keys,
    check_partition_not_empty,
    check_rejection_rate,
    check_unique,
    count_rows_by_key,
    summarize_key_counts,
)
from tierhouse.session import run_concurrently
from tierhouse.sources.literals import literal_table


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column of a table.

    Attributes:
        table: The table to validate.
        name: The check type shown in the report.
        column: The column shown in the report.
        failures: The SQL aggregate that counts failures, such as `count_if(amount < 0)`.
        evidence: Builds the DataFrame that `failures` is evaluated on, given the table followed by
            `others`. If omitted, the table itself is used. Checks with the same input tables and
            `evidence` share a single scan.
        others: Additional tables passed to `evidence`.
        offenders: Builds the violating rows from the same tables. Only needed if they are neither
            the full output of `evidence` nor the rows matched by a `count_if` predicate.
    """

    table: str
    name: str
    column: str
    failures: str
    evidence: Callable[..., DataFrame] | None = None
    others: tuple[str, ...] = ()
    offenders: Callable[..., DataFrame] | None = None

    @property
    def label(self) -> tuple[str, str, str]:
        """The (table, name, column) tuple that identifies the check in reports."""
        return self.table, self.name, self.column

    @property
    def reads(self) -> tuple[str, ...]:
        """The names of the check's input tables."""
        return (self.table, *self.others)

    def offending_rows(self, *tables: DataFrame) -> DataFrame:
        """Return the check's violations, given the tables listed in `reads`; empty if it passes."""
        if self.offenders:
            return self.offenders(*tables)
        rows = self.evidence(*tables) if self.evidence else tables[0]
        if count_if_match := re.fullmatch(
            r"count_if\((.*)\)", self.failures, re.DOTALL
        ):
            return rows.filter(count_if_match[1])
        if not self.evidence:
            raise ValueError(f"the check {self.name} does not say which rows offend")
        return rows


class CheckResult(NamedTuple):
    """The result of one check."""

    table_name: str
    check_name: str
    column_name: str
    failures: int
    passed: bool


def not_null(table: str, *columns: str) -> list[Check]:
    """Build one check per column that counts its null values."""
    return [
        Check(table, "not_null", name, f"count_if(`{name}` IS NULL)")
        for name in columns
    ]


def unique(table: str, column: str, within: Sequence[str] = ()) -> Check:
    """Build a check that counts the distinct non-null values that have duplicates."""
    return Check(
        table,
        "unique",
        column,
        "count(*)",
        lambda rows: check_unique(rows, [column], within),
    )


@dataclass(frozen=True)
class KeyTotals:
    """The `evidence` for key checks. Compares by value, so checks on the same key share a scan."""

    key: str

    def __call__(self, rows: DataFrame, parent: DataFrame) -> DataFrame:
        return summarize_key_counts(count_rows_by_key(rows, self.key, parent))


def orphan_keys(table: str, column: str, parent: str) -> Check:
    """Build a check that counts the rows whose key is null or missing from the parent table."""

    def find_orphans(rows: DataFrame, parent_df: DataFrame) -> DataFrame:
        return check_orphan_keys(rows, column, parent_df)

    failures_sql = "sum(orphan_rows)"
    return Check(
        table,
        "orphan_keys",
        column,
        failures_sql,
        KeyTotals(column),
        (parent,),
        find_orphans,
    )


def rejection_rate(table: str, column: str, source: str, max_pct: float = 5) -> Check:
    """Build a check that counts 1 if over `max_pct` percent of distinct source keys were lost."""

    def find_violations(rows: DataFrame, source_df: DataFrame) -> DataFrame:
        return check_rejection_rate(rows, column, source_df, max_pct)

    failures_sql = (
        f"count_if((source_keys - target_keys) * 100 > {max_pct} * source_keys)"
    )
    return Check(
        table,
        "rejection_rate",
        column,
        failures_sql,
        KeyTotals(column),
        (source,),
        find_violations,
    )


def coverage(
    table: str, column: str, detail: str, detail_column: str, grain: Grain
) -> Check:
    """Build a check that counts the aggregate rows whose period is null or has no detail rows."""

    def find_gaps(rows: DataFrame, detail_df: DataFrame) -> DataFrame:
        return check_coverage(rows, column, detail_df, detail_column, grain)

    def find_violations(rows: DataFrame, detail_df: DataFrame) -> DataFrame:
        uncovered_periods = find_gaps(rows, detail_df).selectExpr(
            "period_start AS _period"
        )
        rows_with_period = rows.withColumn("_period", grain.period_of(column))
        return having_keys(rows_with_period, uncovered_periods).drop("_period")

    return Check(
        table,
        "coverage",
        column,
        "sum(aggregate_rows)",
        find_gaps,
        (detail,),
        find_violations,
    )


def partitions_not_empty(table: str, months: Collection[date]) -> Check:
    """Build a check that counts the expected months with no rows."""

    def find_empty_months(rows: DataFrame) -> DataFrame:
        return check_partition_not_empty(rows, months)

    return Check(table, "partition_not_empty", "month", "count(*)", find_empty_months)


DEFAULT_CHECKS: tuple[Check, ...] = (
    *not_null("bronze_orders", "order_id", "updated_at", "year", "month", "day"),
    *not_null("bronze_customers", "customer_id", "updated_at"),
    *not_null(
        "silver_orders",
        "order_id",
        "customer_id",
        "amount",
        "status_code",
        "updated_at",
    ),
    orphan_keys("silver_orders", "order_id", parent="bronze_orders"),
    rejection_rate("silver_orders", "order_id", source="bronze_orders", max_pct=5),
    *not_null("silver_customers", "customer_id", "email_masked", "updated_at"),
    orphan_keys("silver_customers", "customer_id", parent="bronze_customers"),
    rejection_rate(
        "silver_customers", "customer_id", source="bronze_customers", max_pct=2
    ),
    *not_null("gold_daily_sales", "order_date", "order_count", "revenue"),
    unique("gold_daily_sales", "order_date"),
    coverage(
        "gold_daily_sales", "order_date", "silver_orders", "order_date", Grain.DAY
    ),
    *not_null("gold_customer_monthly", "customer_id", "month_start"),
    orphan_keys("gold_customer_monthly", "customer_id", parent="silver_customers"),
    coverage(
        "gold_customer_monthly",
        "month_start",
        "silver_orders",
        "order_date",
        Grain.MONTH,
    ),
)


def select_checks(
    tables: Collection[str], checks: Sequence[Check] = DEFAULT_CHECKS
) -> list[Check]:
    """Return the checks declared on the given tables, such as those of one layer."""
    return [check for check in checks if check.table in tables]


def evaluate_checks(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> list[CheckResult]:
    """Run checks on DataFrames keyed by table name. A failed check does not stop the others."""
    groups = defaultdict(list)
    for check in checks:
        groups[check.reads, check.evidence].append(check)

    def count_failures(group: list[Check]) -> list[CheckResult]:
        transform = group[0].evidence
        inputs = [tables[name] for name in group[0].reads]
        rows = transform(*inputs) if transform else inputs[0]
        counts = rows.selectExpr(
            *(f"zeroifnull({check.failures})" for check in group)
        ).first()
        return [
            CheckResult(check.table, check.name, check.column, failures, failures == 0)
            for check, failures in zip(group, counts, strict=True)
        ]

    if not checks:
        return []
    results = run_concurrently(
        tables[checks[0].table].sparkSession, count_failures, groups.values()
    )
    return [result for group_results in results for result in group_results]


def quality_report(
    tables: Mapping[str, DataFrame], checks: Sequence[Check] = DEFAULT_CHECKS
) -> DataFrame:
    """Run `evaluate_checks` and return the results as a DataFrame with one row per check."""
    return literal_table(
        next(iter(tables.values())).sparkSession,
        evaluate_checks(tables, checks),
        "table_name string, check_name string, column_name string, failures bigint, passed boolean",
    )
