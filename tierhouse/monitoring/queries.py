"""Predefined load monitoring reports for the landing tables in `data_dir`."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from tierhouse.monitoring import drift, lateness, loads, storage, stored
from tierhouse.operators.partitions import Grain, add_day_partitions, filter_since
from tierhouse.operators.stacking import union_with_label
from tierhouse.plans.bronze import refresh_bronze
from tierhouse.plans.build import build
from tierhouse.plans.queries import iter_nightly_runs
from tierhouse.plans.silver import filter_valid_orders, current_orders
from tierhouse.plans.warehouse import BRONZE_ORDERS, Warehouse
from tierhouse.run import REPORT_DATE, RunContext
from tierhouse.sources.landing import RAW_CUSTOMERS, RAW_ORDERS, Landing


def _read_raw_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        source.name: source.read(spark, data_dir)
        for source in (RAW_ORDERS, RAW_CUSTOMERS)
    }


def recent_loads(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Report order rows loaded since the start of yesterday and last load time, per update date."""
    bronze = add_day_partitions(RAW_ORDERS.read(spark, data_dir))
    return loads.recent_loads(bronze, today, load_time="landed_at")


def layer_key_delta(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Count the order keys accepted and rejected by Silver for each day of the current month."""
    orders = RAW_ORDERS.read(spark, data_dir)
    recent_orders = filter_since(orders, "updated_at", Grain.MONTH.floor(today))
    return loads.layer_key_delta(
        add_day_partitions(recent_orders),
        filter_valid_orders(orders),
        "order_id",
        today,
    )


def stored_load_review(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Replay the last three nightly runs at 23:59 and report loads, keys and sales by date."""
    warehouse = Warehouse.scratch(spark)
    last_run_at = datetime.combine(today, time(23, 59))
    nightly_runs = iter_nightly_runs(Landing.read(spark, data_dir), today)
    for days_ago, (landing, run) in zip((2, 1, 0), nightly_runs, strict=True):
        build(
            landing,
            warehouse,
            RunContext(run.run_id, last_run_at - timedelta(days=days_ago)),
            checks=(),
        )
    return stored.build_load_review(warehouse, today)


def incremental_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the last three nightly runs and compare each table partition with a full load."""
    warehouse = Warehouse.scratch(spark)
    landing = Landing.read(spark, data_dir)
    for snapshot, run in iter_nightly_runs(landing):
        build(snapshot, warehouse, run, checks=())
    return drift.audit_drift(landing, warehouse)


def gold_totals_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the Gold tables by month. Only daily sales include unknown customers."""
    orders = current_orders(RAW_ORDERS.read(spark, data_dir), through="amount")
    return loads.reconcile_gold_totals(orders, RAW_CUSTOMERS.read(spark, data_dir))


def watermark_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's high watermark and whether a future-dated row has stalled its loads."""
    sources = _read_raw_sources(spark, data_dir).items()
    return union_with_label(
        {name: lateness.watermark_health(df) for name, df in sources}, "table_name"
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's cumulative arrival delay distribution, for sizing the lookback."""
    return lateness.late_arrival_profile(
        union_with_label(_read_raw_sources(spark, data_dir), "table_name"), "table_name"
    )


def missed_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order rows missed by nightly runs and the lookback needed to load each one."""
    orders = RAW_ORDERS.read(spark, data_dir)
    order_timestamps = orders.select(
        "order_id", "order_date", "updated_at", "landed_at"
    )
    return lateness.find_missed_late_rows(order_timestamps, "order_id")


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders into Bronze and report row, file and byte counts per partition."""
    table = Warehouse.scratch(spark)[BRONZE_ORDERS]
    refresh_bronze(RAW_ORDERS.read(spark, data_dir), table, RunContext())
    return storage.partition_profile(table)


def rewrite_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the rewrite cost per change date if Silver were partitioned by order date."""
    return storage.rewrite_cost_profile(RAW_ORDERS.read(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, null and approximate distinct counts for every column of both sources."""
    sources = _read_raw_sources(spark, data_dir).items()
    return union_with_label(
        {name: storage.profile_columns(df) for name, df in sources}, "table_name"
    )
