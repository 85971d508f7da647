"""Orchestrate initial and incremental builds: status lookup, Bronze, Silver, Gold and checks."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame

from tierhouse.plans.bronze import bronze_rows, refresh_bronze
from tierhouse.plans.gold import add_gold_columns, customer_monthly, daily_sales
from tierhouse.plans.gold_refresh import GoldScope, refresh_gold
from tierhouse.plans.resume import load
from tierhouse.plans.silver import (
    backfill_silver,
    refresh_silver,
    silver_customers,
    silver_orders,
)
from tierhouse.plans.warehouse import (
    BRONZE_CUSTOMERS,
    BRONZE_ORDERS,
    GOLD_CUSTOMER_MONTHLY,
    GOLD_DAILY_SALES,
    LAYERS,
    ORDER_STATUSES,
    TABLE_DEPENDENCIES,
    SILVER_CUSTOMERS,
    SILVER_ORDERS,
    TABLES,
    Warehouse,
)
from tierhouse.quality.key_state import running_key_totals
from tierhouse.quality.suite import (
    DEFAULT_CHECKS,
    Check,
    KeyTotals,
    CheckResult,
    select_checks,
    evaluate_checks,
)
from tierhouse.run import RunContext
from tierhouse.scratch import cut_lineage
from tierhouse.session import run_concurrently
from tierhouse.sources.catalog import Environment
from tierhouse.sources.landing import Landing
from tierhouse.sources.table import TableSpec

log = logging.getLogger(__name__)


@dataclass
class BuildReport:
    """Summary of a build.

    Attributes:
        built: The tables written, whether or not they passed their checks.
        skipped: The tables skipped by the quality gate.
        checks: The result of every check that ran.
        stalled: The cutoff date of each table whose load is stalled by a future-dated row.
    """

    built: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    checks: list[CheckResult] = field(default_factory=list)
    stalled: dict[str, date] = field(default_factory=dict)

    def failures(self, table: str | None = None) -> list[CheckResult]:
        """Return the failed checks for `table`, or for all tables by default."""
        return [
            check
            for check in self.checks
            if not check.passed and table in (None, check.table_name)
        ]

    def outcome(self, table: str) -> str:
        """Return the table's status: `skipped`, `failed` or `passed`."""
        if table in self.skipped:
            return "skipped"
        return "failed" if self.failures(table) else "passed"


def select_tables(
    names: Collection[str] | None = None, upstream: bool = False
) -> list[TableSpec]:
    """Resolve table or layer names to table specs in build order; None selects all tables.

    `upstream` also includes their direct and transitive dependencies.
    """
    if names is None:
        return list(TABLE_DEPENDENCIES)
    if unknown := set(names) - {*TABLES, *LAYERS}:
        raise ValueError(f"unknown tables or layers: {sorted(unknown)}")
    selected = {
        spec for spec in TABLE_DEPENDENCIES if spec.name in names or spec.layer in names
    }
    for spec in reversed(TABLE_DEPENDENCIES) if upstream else ():
        if spec in selected:
            selected.update(TABLE_DEPENDENCIES[spec])
    return [spec for spec in TABLE_DEPENDENCIES if spec in selected]


def build(
    landing: Landing,
    warehouse: Warehouse,
    run: RunContext,
    tables: Sequence[TableSpec] = tuple(TABLE_DEPENDENCIES),
    checks: Sequence[Check] = DEFAULT_CHECKS,
    gate: bool = False,
    gold_scope: GoldScope = GoldScope.CHANGED_MONTHS,
    environment: Environment | None = None,
) -> BuildReport:
    """Refresh each layer from the stored upstream layer, then run the data quality checks.

    Builds are idempotent: every table resumes from its stored state, so an interrupted run can be
    restarted, and a rerun does not change any metric. Failed checks are logged and reported; they
    do not raise.

    Args:
        landing: The source tables.
        warehouse: The target warehouse.
        run: The run's ID, load timestamp, lookback and full-refresh flag.
        tables: The tables to refresh; see `select_tables`.
        checks: The checks to run on those tables.
        gate: Check each layer as soon as it is written, and skip every table downstream of a failed
            or skipped one. A failed table is retained for debugging.
        gold_scope: Which Gold months an incremental run recomputes.
        environment: The environment in which to update each written table's catalog entry.
    """
    # A missing input would read as empty, and a full refresh from it would wipe a valid table.
    inputs = {
        source for spec in tables for source in TABLE_DEPENDENCIES[spec]
    }.difference(tables)
    warehouse.require(inputs)

    report = BuildReport()
    for layer in LAYERS:
        ready_specs = []
        for spec in (spec for spec in tables if spec.layer == layer):
            if all(
                report.outcome(source.name) == "passed"
                for source in TABLE_DEPENDENCIES[spec]
            ):
                ready_specs.append(spec)
            else:
                log.warning(
                    "skipping %s: a table that it reads did not pass", spec.name
                )
                report.skipped.append(spec.name)
        if ready_specs:
            names = [spec.name for spec in ready_specs]
            log.info("run %s: refreshing %s", run.run_id, ", ".join(names))
            report.stalled |= _refresh_layer(
                landing, warehouse, run, ready_specs, gold_scope
            )
            report.built += names
            for spec in ready_specs if environment else ():
                environment.publish_table(warehouse[spec], run)
            if gate:
                report.checks += run_checks(
                    warehouse, select_checks(names, checks), keep_state=True
                )
    if not gate:
        report.checks += run_checks(
            warehouse, select_checks(report.built, checks), keep_state=True
        )
    return report


def run_checks(
    warehouse: Warehouse,
    checks: Sequence[Check] = DEFAULT_CHECKS,
    keep_state: bool = False,
    environment: Environment | None = None,
) -> list[CheckResult]:
    """Run checks on the stored tables, log failures and return all results.

    With `keep_state`, key checks against Bronze persist counts in the warehouse and shuffle only
    the keys in rewritten day partitions. Their results still cover the full tables. With an
    `environment`, the tables are read by their catalog names in that environment.
    """
    specs = {TABLES[name] for check in checks for name in check.reads}
    warehouse.require(specs)
    read_table = (
        environment.read if environment else lambda spec: warehouse[spec].read()
    )
    dfs = {spec.name: read_table(spec) for spec in specs}
    results = evaluate_checks(
        dfs, _with_incremental_key_checks(warehouse, checks) if keep_state else checks
    )
    for table, check, column, failures, passed in results:
        if not passed:
            log.warning(
                "check %s on %s.%s has %d failures", check, table, column, failures
            )
    return results


def _with_incremental_key_checks(
    warehouse: Warehouse, checks: Sequence[Check]
) -> list[Check]:
    @cache
    def make_key_totals_fn(
        key: str, table: str, parent: str
    ) -> Callable[..., DataFrame]:
        child_table = warehouse[TABLES[table]]
        parent_table = warehouse[TABLES[parent]]
        return lambda *_dfs: running_key_totals(
            child_table, key, parent_table, warehouse.root
        )

    def make_incremental(check: Check) -> Check:
        if (
            isinstance(check.evidence, KeyTotals)
            and TABLES[check.others[0]].layer == "bronze"
        ):
            return replace(
                check, evidence=make_key_totals_fn(check.evidence.key, *check.reads)
            )
        return check

    return list(map(make_incremental, checks))


def offending_rows(warehouse: Warehouse, check: Check) -> DataFrame:
    """Return the rows that fail a check on the stored tables; empty if it passes."""
    specs = [TABLES[name] for name in check.reads]
    warehouse.require(specs)
    return check.offending_rows(*(warehouse[spec].read() for spec in specs))


def propagate_backfill(
    warehouse: Warehouse, bronze: TableSpec, days: Collection[date]
) -> None:
    """Reprocess Silver for the days that `backfill` reloaded in a Bronze table."""
    silver = next(
        spec for spec, sources in TABLE_DEPENDENCIES.items() if bronze in sources
    )
    warehouse.require([silver, *TABLE_DEPENDENCIES[silver]])
    backfill_silver(
        warehouse[bronze],
        warehouse[silver],
        _get_silver_transform(warehouse, silver),
        days,
    )


def dry_run(
    landing: Landing, run: RunContext, folder: str | None = None
) -> dict[str, DataFrame]:
    """Return the output of a full load, keyed by table name, without touching a warehouse.

    Silver and Gold are materialised in the shared folder or a working `folder` for repeated reads.
    """
    spark = landing.orders.sparkSession
    materialize = partial(cut_lineage, folder=folder)
    bronze_orders = bronze_rows(landing.orders, BRONZE_ORDERS, run)
    bronze_customers = bronze_rows(landing.customers, BRONZE_CUSTOMERS, run)
    silver_dfs = silver_orders(bronze_orders, landing.statuses), silver_customers(
        bronze_customers
    )
    orders, customers = run_concurrently(spark, materialize, silver_dfs)
    gold_dfs = (
        add_gold_columns(daily_sales(orders), GOLD_DAILY_SALES.time_column, run),
        add_gold_columns(
            customer_monthly(orders, customers), GOLD_CUSTOMER_MONTHLY.time_column, run
        ),
    )
    daily_df, monthly_df = run_concurrently(spark, materialize, gold_dfs)
    return {
        BRONZE_ORDERS.name: bronze_orders,
        BRONZE_CUSTOMERS.name: bronze_customers,
        SILVER_ORDERS.name: orders,
        SILVER_CUSTOMERS.name: customers,
        GOLD_DAILY_SALES.name: daily_df,
        GOLD_CUSTOMER_MONTHLY.name: monthly_df,
    }


def _refresh_layer(
    landing: Landing,
    warehouse: Warehouse,
    run: RunContext,
    specs: list[TableSpec],
    scope: GoldScope,
) -> dict[str, date]:
    """Refresh the given tables of one layer and return the cutoff date of each stalled table."""
    if specs[0].layer == "gold":
        refresh_gold(warehouse, specs, run, scope)
        return {}
    cutoffs = run_concurrently(
        warehouse.spark, partial(_refresh_table, landing, warehouse, run), specs
    )
    return {
        spec.name: cutoff for spec, cutoff in zip(specs, cutoffs, strict=True) if cutoff
    }


def _refresh_table(
    landing: Landing, warehouse: Warehouse, run: RunContext, spec: TableSpec
) -> date | None:
    table = warehouse[spec]
    if spec == BRONZE_ORDERS:
        return refresh_bronze(landing.orders, table, run)
    if spec == BRONZE_CUSTOMERS:
        return refresh_bronze(landing.customers, table, run)
    if spec == ORDER_STATUSES:
        load(table, landing.statuses, first_day=None)
    elif spec in (SILVER_ORDERS, SILVER_CUSTOMERS):
        refresh_silver(
            warehouse[TABLE_DEPENDENCIES[spec][0]],
            table,
            _get_silver_transform(warehouse, spec),
            run,
        )
    else:
        raise ValueError(f"no job loads {spec.name}")
    return None


def _get_silver_transform(
    warehouse: Warehouse, spec: TableSpec
) -> Callable[[DataFrame], DataFrame]:
    """Return the Bronze-to-Silver transform for a Silver table."""
    if spec == SILVER_CUSTOMERS:
        return silver_customers
    return partial(silver_orders, statuses=warehouse[ORDER_STATUSES].read())
