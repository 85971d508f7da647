"""Predefined loads. Each builds tables from the landing tables in `data_dir` and reads them back.

Tables are written to a new directory under `spark.checkpoint.dir`. Incremental loads replay the
last three nightly runs using the rows' landing times: the first two runs see the rows that landed
before yesterday and before today respectively, and the third sees all rows.
"""

from collections.abc import Iterator
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.dates import timestamp_literal
from tierhouse.functions.numbers import GRAND_TOTAL_TYPE
from tierhouse.monitoring.storage import count_superseded_versions
from tierhouse.operators.cleanse import AUDIT_COLUMNS, reject_incomplete
from tierhouse.operators.partitions import Grain
from tierhouse.operators.stacking import union_with_label
from tierhouse.plans import gold
from tierhouse.plans.bronze import backfill, refresh_bronze
from tierhouse.plans.build import build, propagate_backfill, select_tables
from tierhouse.plans.gold_refresh import GoldScope
from tierhouse.plans.publish import publish
from tierhouse.plans.silver import (
    clean_customers,
    clean_orders,
    upsert_silver_by_business_date,
)
from tierhouse.plans.warehouse import (
    BRONZE_CUSTOMERS,
    BRONZE_ORDERS,
    CURRENT_ORDERS,
    GOLD_CUSTOMER_MONTHLY,
    GOLD_DAILY_SALES,
    MONEY_COLUMNS,
    SILVER_CUSTOMERS,
    SILVER_ORDERS,
    Warehouse,
    bronze_table,
)
from tierhouse.quality.rules import rejection_reason
from tierhouse.run import REPORT_DATE, RunContext
from tierhouse.session import run_concurrently
from tierhouse.sources.catalog import Environment, describe_published
from tierhouse.sources.landing import (
    EVENTS,
    RAW_CUSTOMERS,
    RAW_ORDERS,
    Landing,
    landed_before,
)
from tierhouse.sources.literals import literal_table
from tierhouse.sources.table import TableSpec


def iter_nightly_runs(
    landing: Landing, today: date = REPORT_DATE
) -> Iterator[tuple[Landing, RunContext]]:
    """Yield the landing snapshot and run context for each of `run_1`, `run_2` and `run_3`."""
    yield landing.as_of(today - timedelta(days=1)), RunContext("run_1")
    yield landing.as_of(today), RunContext("run_2")
    yield landing, RunContext("run_3")


def _run_full_load(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Run a full load of one table and its upstream dependencies; return the stored table."""
    warehouse = Warehouse.scratch(spark)
    tables = select_tables([spec.name], upstream=True)
    build(Landing.read(spark, data_dir), warehouse, RunContext(), tables, checks=())
    return warehouse[spec].read()


def _replay_nightly_runs(
    spark: SparkSession,
    data_dir: str,
    name: str,
    scope: GoldScope = GoldScope.CHANGED_MONTHS,
) -> tuple[Warehouse, list[RunContext]]:
    """Replay the last three nightly runs for a table or layer and its upstream dependencies."""
    warehouse = Warehouse.scratch(spark)
    tables = select_tables([name], upstream=True)
    runs = []
    for landing, run in iter_nightly_runs(Landing.read(spark, data_dir)):
        build(landing, warehouse, run, tables, checks=(), gold_scope=scope)
        runs.append(run)
    return warehouse, runs


def full_refresh_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and check all tables; return row counts and monetary totals per table and month."""
    warehouse = Warehouse.scratch(spark)
    build(Landing.read(spark, data_dir), warehouse, RunContext(full_refresh=True))

    def read_amounts(spec: TableSpec) -> DataFrame:
        df = warehouse[spec].read()
        return df.selectExpr(
            *spec.partition_columns, f"{MONEY_COLUMNS.get(spec, 'NULL')} AS money"
        )

    combined = union_with_label(
        {spec.name: read_amounts(spec) for spec in select_tables()}, "table_name"
    )
    return combined.groupBy("table_name", *Grain.MONTH.columns).agg(
        F.count("*").alias("row_count"),
        F.sum("money").cast(GRAND_TOTAL_TYPE).alias("total"),
    )


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every raw order version into Bronze, partitioned by modification date."""
    return _run_full_load(spark, data_dir, BRONZE_ORDERS)


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every raw customer version into Bronze, partitioned by modification date."""
    return _run_full_load(spark, data_dir, BRONZE_CUSTOMERS)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest valid version of each order, with conformed types and a status label."""
    return _run_full_load(spark, data_dir, SILVER_ORDERS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest version of each customer, normalised and with a masked email."""
    return _run_full_load(spark, data_dir, SILVER_CUSTOMERS)


def gold_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily sales directly from the raw orders, using the latest version of each."""
    table = Warehouse.scratch(spark)[GOLD_DAILY_SALES]
    table.full_refresh(
        gold.gold_daily_sales(
            clean_orders(RAW_ORDERS.read(spark, data_dir)), RunContext()
        )
    )
    return table.read()


def gold_customer_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly customer metrics directly from the raw orders and customers."""
    orders = clean_orders(RAW_ORDERS.read(spark, data_dir))
    customers = clean_customers(RAW_CUSTOMERS.read(spark, data_dir))
    table = Warehouse.scratch(spark)[GOLD_CUSTOMER_MONTHLY]
    table.full_refresh(gold.gold_customer_monthly(orders, customers, RunContext()))
    return table.read()


def build_with_check_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a quality-gated build on raw and on validated orders; report each table's outcome."""
    landing = Landing.read(spark, data_dir)
    complete_orders = reject_incomplete(landing.orders, landing.orders.columns)
    scenarios = {
        "raw": landing,
        "screened": landing.replacing(
            RAW_ORDERS, complete_orders.filter(rejection_reason().isNull())
        ),
    }

    def run_scenario(scenario: str) -> list[tuple]:
        warehouse = Warehouse.scratch(spark)
        report = build(scenarios[scenario], warehouse, RunContext(), gate=True)

        def summarize_table(spec: TableSpec) -> tuple:
            if spec.name in report.skipped:
                return scenario, spec.name, "skipped", None, None
            row_count = warehouse[spec].read().count()
            failed_checks = len(report.failures(spec.name))
            return (
                scenario,
                spec.name,
                report.outcome(spec.name),
                row_count,
                failed_checks,
            )

        return run_concurrently(
            spark, summarize_table, select_tables(["bronze", "silver", "gold"])
        )

    return literal_table(
        spark,
        [
            row
            for rows in run_concurrently(spark, run_scenario, scenarios)
            for row in rows
        ],
        "scenario string, table_name string, outcome string, row_count bigint, failed_checks int",
    )


def publish_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a full load to the `dev` environment and list the resulting catalog entries."""
    warehouse = Warehouse.scratch(spark)
    run = RunContext()
    build(Landing.read(spark, data_dir), warehouse, run, checks=())
    environment = Environment(spark, "dev", database_root=f"{warehouse.root}/catalog")
    return describe_published(spark, publish(warehouse, environment, run))


def nightly_incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay three nightly runs, including their checks; return the stored daily sales."""
    warehouse = Warehouse.scratch(spark)
    for landing, run in iter_nightly_runs(Landing.read(spark, data_dir)):
        build(landing, warehouse, run)
    return gold.drop_gold_columns(warehouse[GOLD_DAILY_SALES].read())


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the third nightly run before Gold and restart it; return the stored monthly metrics."""
    warehouse = Warehouse.scratch(spark)
    *earlier_runs, (latest_landing, interrupted_run) = iter_nightly_runs(
        Landing.read(spark, data_dir)
    )
    for landing, run in earlier_runs:
        build(landing, warehouse, run, checks=())
    build(
        latest_landing,
        warehouse,
        interrupted_run,
        select_tables(["silver"], upstream=True),
        checks=(),
    )
    build(latest_landing, warehouse, RunContext("restart"), checks=())
    return gold.drop_gold_columns(warehouse[GOLD_CUSTOMER_MONTHLY].read())


def bronze_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Bronze orders over three runs; `_run_id` shows which last wrote each partition."""
    warehouse, _ = _replay_nightly_runs(spark, data_dir, BRONZE_ORDERS.name)
    return warehouse[BRONZE_ORDERS].read()


def bronze_customers_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Bronze customers over three runs, the last with a 7-day lookback for late data."""
    table = Warehouse.scratch(spark)[BRONZE_CUSTOMERS]
    *earlier_runs, (latest_landing, last_run) = iter_nightly_runs(
        Landing.read(spark, data_dir)
    )
    for landing, run in earlier_runs:
        refresh_bronze(landing.customers, table, run)
    refresh_bronze(latest_landing.customers, table, replace(last_run, lookback_days=7))
    return table.read()


def bronze_orders_with_horizon(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Load Bronze orders twice in one day, excluding future dates from the high-water mark."""
    table = Warehouse.scratch(spark)[BRONZE_ORDERS]
    orders = RAW_ORDERS.read(spark, data_dir)
    evening_cutoff = datetime.combine(today, time(21))
    refresh_bronze(
        landed_before(orders, evening_cutoff),
        table,
        RunContext("evening", horizon=today),
    )
    refresh_bronze(orders, table, RunContext("night", horizon=today))
    return table.read().drop("_loaded_at")


def silver_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Silver orders over three runs; superseded versions remain in older partitions."""
    warehouse, _ = _replay_nightly_runs(spark, data_dir, SILVER_ORDERS.name)
    return warehouse[SILVER_ORDERS].read().drop("status_label", *AUDIT_COLUMNS)


def silver_superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the superseded order versions in each Silver partition after three nightly runs."""
    return count_superseded_versions(
        silver_orders_incremental(spark, data_dir), "order_id"
    )


def silver_customers_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Silver customers over three runs; superseded versions remain in older partitions."""
    warehouse, _ = _replay_nightly_runs(spark, data_dir, SILVER_CUSTOMERS.name)
    return warehouse[SILVER_CUSTOMERS].read().drop(*AUDIT_COLUMNS)


def gold_daily_open_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the open months of daily sales; show which run last wrote each date."""
    warehouse, runs = _replay_nightly_runs(
        spark, data_dir, GOLD_DAILY_SALES.name, GoldScope.OPEN_MONTHS
    )
    load_times = F.array(*(timestamp_literal(run.loaded_at) for run in runs))
    run_number = (
        F.array_position(load_times, F.col("_loaded_at"))
        .cast("int")
        .alias("run_number")
    )
    daily_sales = warehouse[GOLD_DAILY_SALES].read()
    return daily_sales.select(
        "order_date", "order_count", "revenue", "cancelled_count", run_number
    )


def gold_monthly_open_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the latest and the previous month of the customer metrics."""
    warehouse, _ = _replay_nightly_runs(
        spark, data_dir, GOLD_CUSTOMER_MONTHLY.name, GoldScope.OPEN_MONTHS
    )
    monthly_metrics = warehouse[GOLD_CUSTOMER_MONTHLY].read()
    return monthly_metrics.select(
        "customer_id",
        "customer_name",
        "country",
        "month_start",
        "order_count",
        "revenue",
    )


def silver_upsert_by_business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders over three runs, keeping one row per order, partitioned by order date."""
    warehouse = Warehouse.scratch(spark)
    bronze = warehouse[BRONZE_ORDERS]
    target = warehouse[CURRENT_ORDERS]
    for landing, run in iter_nightly_runs(Landing.read(spark, data_dir)):
        refresh_bronze(landing.orders, bronze, run)
        upsert_silver_by_business_date(bronze, target, run)
    return target.read()


def silver_layer_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only Silver from stored Bronze after three nightly runs; count its rows per day."""
    warehouse, _ = _replay_nightly_runs(spark, data_dir, "silver")
    silver_specs = select_tables(["silver"])
    build(
        Landing.read(spark, data_dir),
        warehouse,
        RunContext(full_refresh=True),
        silver_specs,
        checks=(),
    )
    combined = union_with_label(
        {spec.name: warehouse[spec].read() for spec in silver_specs}, "table_name"
    )
    return combined.groupBy("table_name", *Grain.DAY.columns).agg(
        F.count("*").alias("row_count")
    )


def onboard_new_source(
    spark: SparkSession, data_dir: str, first_load: date = date(2024, 1, 21)
) -> DataFrame:
    """Define a Bronze table for events and load it with the same job that loads orders."""
    table = Warehouse.scratch(spark)[
        bronze_table("bronze_events", EVENTS.columns, "ts", Grain.DAY)
    ]
    events = EVENTS.read(spark, data_dir)
    historical_events = events.filter(F.isnull("ts") | (F.col("ts") < first_load))
    refresh_bronze(historical_events, table, RunContext("run_1"))
    refresh_bronze(events, table, RunContext("run_2"))
    return table.read().drop("_loaded_at")


def backfill_month(
    spark: SparkSession, data_dir: str, first_load: date = date(2024, 4, 1)
) -> DataFrame:
    """Load Bronze as of a past date, then backfill the preceding month with late-arriving rows."""
    table = Warehouse.scratch(spark)[BRONZE_ORDERS]
    orders = RAW_ORDERS.read(spark, data_dir)
    refresh_bronze(landed_before(orders, first_load), table, RunContext("first"))
    previous_day = first_load - timedelta(days=1)
    backfill(
        orders, table, RunContext("backfill"), previous_day.year, previous_day.month
    )
    return (
        table.read()
        .groupBy(*Grain.DAY.columns)
        .agg(
            F.max("_run_id").alias("run_id"),
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )


def backfill_through_gold(
    spark: SparkSession, data_dir: str, first_load: date = date(2024, 4, 1)
) -> DataFrame:
    """Backfill a Bronze month and propagate it to the affected Silver and Gold partitions."""
    warehouse = Warehouse.scratch(spark)
    landing = Landing.read(spark, data_dir)
    tables = select_tables([GOLD_DAILY_SALES.name], upstream=True)
    build(landing.as_of(first_load), warehouse, RunContext(), tables, checks=())
    previous_day = first_load - timedelta(days=1)
    days = backfill(
        landing.orders,
        warehouse[BRONZE_ORDERS],
        RunContext(),
        previous_day.year,
        previous_day.month,
    )
    propagate_backfill(warehouse, BRONZE_ORDERS, days)
    build(landing, warehouse, RunContext(), [GOLD_DAILY_SALES], checks=())
    return gold.drop_gold_columns(warehouse[GOLD_DAILY_SALES].read())
