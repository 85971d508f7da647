"""The batch jobs as commands, for whatever starts them each night."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import SparkSession

from tierhouse.monitoring.drift import audit_drift
from tierhouse.monitoring.stored import build_load_review
from tierhouse.plans.bronze import backfill
from tierhouse.plans.build import (
    build,
    propagate_backfill,
    offending_rows,
    run_checks,
    select_tables,
)
from tierhouse.plans.gold_refresh import GoldScope
from tierhouse.plans.publish import publish
from tierhouse.plans.warehouse import (
    BRONZE_CUSTOMERS,
    BRONZE_ORDERS,
    LAYERS,
    TABLES,
    Warehouse,
)
from tierhouse.quality.failures import store_failed_rows
from tierhouse.quality.suite import select_checks
from tierhouse.run import DEFAULT_LOOKBACK_DAYS, RunContext
from tierhouse.session import local_session
from tierhouse.sources.catalog import Environment
from tierhouse.sources.landing import RAW_CUSTOMERS, RAW_ORDERS, STATUS_LIST, Landing
from tierhouse.sources.seeds import read_seed

# Start at 3 to stay distinct from uncaught exceptions (1) and argparse errors (2).
EXIT_CHECKS_FAILED = 3
EXIT_LOAD_STALLED = 4
EXIT_DRIFT_DETECTED = 5

# Reports have one row per date, and an initial load covers the full history.
_MAX_REPORT_LINES = 20_000
_BRONZE_SOURCES = {BRONZE_ORDERS.name: RAW_ORDERS, BRONZE_CUSTOMERS.name: RAW_CUSTOMERS}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierhouse").setLevel(logging.INFO)
    spark = (
        local_session(options.local)
        if options.local
        else SparkSession.builder.getOrCreate()
    )
    run = RunContext(options.run_id) if options.run_id else RunContext()
    return options.command(Warehouse(spark, options.root), run, options)


def _read_landing(spark: SparkSession, options: argparse.Namespace) -> Landing:
    if options.landing_database:
        return Landing.from_catalog(spark, options.landing_database)
    return Landing.read(spark, options.landing)


def _build(warehouse: Warehouse, run: RunContext, options: argparse.Namespace) -> int:
    landing = _read_landing(warehouse.spark, options)
    if options.seed:
        seed_df = read_seed(warehouse.spark, options.seed, STATUS_LIST.columns)
        landing = landing.replacing(STATUS_LIST, seed_df)
    report = build(
        landing.as_of(options.as_of) if options.as_of else landing,
        replace(warehouse, protected=options.protect),
        replace(
            run,
            lookback_days=options.lookback_days,
            full_refresh=options.full_refresh,
            horizon=options.horizon,
        ),
        select_tables(options.select, options.upstream),
        gate=options.gate,
        gold_scope=options.gold_scope,
        environment=options.publish and Environment(warehouse.spark, options.publish),
    )
    for table in report.built:
        print(f"{table}: written, {len(report.failures(table))} of its checks failed")
    for table in report.skipped:
        print(f"{table}: skipped")
    for table, cutoff in report.stalled.items():
        print(
            f"{table}: stalled, as it reads only rows dated from {cutoff}; give a --horizon"
        )
    if report.stalled:
        return EXIT_LOAD_STALLED
    return EXIT_CHECKS_FAILED if report.failures() else 0


def _backfill(
    warehouse: Warehouse, run: RunContext, options: argparse.Namespace
) -> int:
    source_df = _read_landing(warehouse.spark, options).rows_of(
        _BRONZE_SOURCES[options.table]
    )
    spec = TABLES[options.table]
    days = backfill(
        source_df, warehouse[spec], run, options.year, options.month, options.day
    )
    if options.through_silver:
        propagate_backfill(warehouse, spec, days)
    return 0


def _check(warehouse: Warehouse, _run: RunContext, options: argparse.Namespace) -> int:
    checks = select_checks([spec.name for spec in select_tables(options.select)])
    results = (store_failed_rows if options.store else run_checks)(warehouse, checks)
    failed_labels = {result[:3] for result in results if not result.passed}
    for check in checks if options.show else ():
        if check.label in failed_labels:
            print(f"{check.name} on {check.table}.{check.column}:")
            offending_rows(warehouse, check).show(options.show)
    print(f"{len(checks) - len(failed_labels)} of {len(checks)} checks passed")
    return EXIT_CHECKS_FAILED if failed_labels else 0


def _monitor(warehouse: Warehouse, run: RunContext, options: argparse.Namespace) -> int:
    review_df = build_load_review(warehouse, options.today or run.loaded_at.date())
    review_df.show(_MAX_REPORT_LINES, truncate=False)
    return 0


def _audit(warehouse: Warehouse, _run: RunContext, options: argparse.Namespace) -> int:
    audit_df = audit_drift(_read_landing(warehouse.spark, options), warehouse)
    drifted_df = audit_df.filter("missing_rows + surplus_rows > 0")
    if drifted_count := drifted_df.count():
        drifted_df.orderBy(*audit_df.columns).show(_MAX_REPORT_LINES, truncate=False)
    print(f"{drifted_count} of {audit_df.count()} partitions differ from a full load")
    return EXIT_DRIFT_DETECTED if drifted_count else 0


def _publish(warehouse: Warehouse, run: RunContext, options: argparse.Namespace) -> int:
    environment = Environment(warehouse.spark, options.environment)
    print(*publish(warehouse, environment, run), sep="\n")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--root", required=True, help="folder of the stored tables")
    common.add_argument(
        "--run-id", help="identifier to stamp on rows; random by default"
    )
    common.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    landing = argparse.ArgumentParser(add_help=False)
    source_group = landing.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landing", help="folder of the landing tables")
    source_group.add_argument(
        "--landing-database", help="catalog database of the landing tables"
    )
    selection = argparse.ArgumentParser(add_help=False)
    selection.add_argument(
        "--select",
        nargs="+",
        choices=[*LAYERS, *TABLES],
        metavar="NAME",
        help="layers or tables",
    )

    parser = argparse.ArgumentParser(prog="tierhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    cmd = subparsers.add_parser(
        "build",
        parents=[common, landing, selection],
        help="refresh and check the tables",
    )
    cmd.set_defaults(command=_build)
    cmd.add_argument(
        "--upstream", action="store_true", help="add what the selection reads"
    )
    cmd.add_argument(
        "--seed", metavar="CSV", help="take the status list from this file"
    )
    cmd.add_argument(
        "--full-refresh", action="store_true", help="rebuild instead of resuming"
    )
    cmd.add_argument(
        "--protect", nargs="+", default=(), metavar="TABLE", help="never rebuild"
    )
    cmd.add_argument(
        "--publish", metavar="ENVIRONMENT", help="keep its catalog entries current"
    )
    cmd.add_argument(
        "--gate", action="store_true", help="skip tables that read a failed one"
    )
    cmd.add_argument(
        "--lookback-days",
        type=int,
        default=DEFAULT_LOOKBACK_DAYS,
        help="days to read again",
    )
    cmd.add_argument(
        "--horizon", type=date.fromisoformat, help="last date that may move a cutoff"
    )
    cmd.add_argument(
        "--as-of", type=datetime.fromisoformat, help="see only rows landed before"
    )
    cmd.add_argument(
        "--gold-scope",
        type=GoldScope,
        choices=list(GoldScope),
        default=GoldScope.CHANGED_MONTHS,
        help="which Gold months to recompute",
    )

    cmd = subparsers.add_parser(
        "backfill", parents=[common, landing], help="reload a month or a day of Bronze"
    )
    cmd.set_defaults(command=_backfill)
    cmd.add_argument("table", choices=_BRONZE_SOURCES)
    cmd.add_argument("year", type=int)
    cmd.add_argument("month", type=int)
    cmd.add_argument("day", type=int, nargs="?")
    cmd.add_argument(
        "--through-silver", action="store_true", help="redo these Silver days too"
    )

    cmd = subparsers.add_parser(
        "check", parents=[common, selection], help="check the stored tables"
    )
    cmd.set_defaults(command=_check)
    cmd.add_argument(
        "--show", type=int, metavar="ROWS", help="print so many offenders per check"
    )
    cmd.add_argument(
        "--store", action="store_true", help="keep all offenders in a table"
    )

    cmd = subparsers.add_parser(
        "audit",
        parents=[common, landing],
        help="find partitions that differ from a full load",
    )
    cmd.set_defaults(command=_audit)

    cmd = subparsers.add_parser(
        "monitor", parents=[common], help="report on recent loads and sales"
    )
    cmd.set_defaults(command=_monitor)
    cmd.add_argument("--today", type=date.fromisoformat, help="the day to report on")

    cmd = subparsers.add_parser(
        "publish", parents=[common], help="name the tables in the catalog"
    )
    cmd.set_defaults(command=_publish)
    cmd.add_argument("environment", help="prefix of the databases, such as dev or prod")
    return parser
