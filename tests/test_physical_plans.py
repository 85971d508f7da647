"""Tests for the physical plan properties that let the jobs scale to large datasets."""

import os
import re

import pytest
from pyspark.sql import functions as F

from tests.made_up import at, landing, on, make_order, make_orders_df, write_file
from tests.support import get_physical_plan, rows_of, stage_totals
from tierhouse.analytics import queries as analytics
from tierhouse.migration import queries as migration
from tierhouse.monitoring import queries as monitoring
from tierhouse.monitoring.stored import build_daily_reports
from tierhouse.operators import queries as operators
from tierhouse.operators.ranks import mean_and_median
from tierhouse.plans.bronze import refresh_bronze
from tierhouse.plans.build import build, select_tables
from tierhouse.plans.silver import current_orders
from tierhouse.plans.warehouse import BRONZE_ORDERS
from tierhouse.run import RunContext
from tierhouse.sources.landing import (
    RAW_ORDERS,
    filter_with_file_pruning,
    landed_before,
)


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def test_deduplication_partially_aggregates_before_single_shuffle(spark, small):
    plan = get_physical_plan(current_orders(RAW_ORDERS.read(spark, small)))
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan.partition("Exchange")[2]


def test_unneeded_ranking_columns_are_pruned(spark, small):
    plan = get_physical_plan(
        current_orders(RAW_ORDERS.read(spark, small), through="order_date")
    )
    assert "status" not in plan and "landed_at" not in plan


def test_cutoff_filter_is_pushed_down(spark, small):
    plan = get_physical_plan(operators.trailing_days(spark, small))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(updated_at", plan)


def test_file_pruning_skips_old_landing_files_and_keeps_matching_rows(spark, tmp_path):
    # The second batch contains a row dated much later than the surrounding rows.
    batches = [["01-01"], ["01-02", "03-01"], ["01-03"], ["03-02"], [None]]
    for batch_id, days in enumerate(batches):
        path = tmp_path / "raw_orders.parquet" / f"{batch_id}.parquet"
        write_file(path, "raw_orders", [make_order(batch_id, day) for day in days])
        os.utime(path, (1000 + batch_id, 1000 + batch_id))
    landing_df = landed_before(RAW_ORDERS.read(spark, str(tmp_path)), on("12-31"))

    incremental_df = filter_with_file_pruning(
        landing_df, F.col("updated_at") >= on("03-01")
    )
    assert incremental_df.columns == landing_df.columns
    assert sorted(row.order_id for row in incremental_df.collect()) == [1, 3]
    scan = incremental_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 3
    assert filter_with_file_pruning(
        landing_df, F.col("updated_at") >= on("04-01")
    ).isEmpty()


def test_file_pruning_is_not_applied_to_joins(spark, small):
    unmatched_df = spark.range(-3, 0).toDF("order_id")
    joined_df = unmatched_df.join(RAW_ORDERS.read(spark, small), "order_id", "left")
    assert filter_with_file_pruning(joined_df, F.col("order_id") < -1).count() == 2


def test_table_reads_use_partition_pruning_and_predicate_pushdown(spark, warehouse):
    table = warehouse[BRONZE_ORDERS]
    days = ["01-01", "01-02", "01-03"]
    refresh_bronze(
        make_orders_df(spark, [make_order(1, day) for day in days]), table, RunContext()
    )
    recent_df = table.read_since(on("01-02"))
    plan = get_physical_plan(recent_df.where(F.col("order_date") >= on("01-01")))
    assert len(recent_df.inputFiles()) == 2
    assert re.search(r"PartitionFilters: \[[^]]*make_date", plan)
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(order_date", plan)


def test_select_partition_prunes_by_year_and_month(spark, small):
    plan = get_physical_plan(operators.select_partition(spark, small))
    assert re.search(
        r"PartitionFilters: \[[^]]*year#\d+ = 2024[^]]*month#\d+ = 6", plan
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (analytics.revenue_trend, "order_date"),
        (monitoring.layer_key_delta, "updated_at"),
    ],
)
def test_trailing_window_reports_filter_orders_before_shuffle(
    spark, small, query, column
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(query(session, small))
    assert re.search(rf"PushedFilters: \[[^]]*GreaterThanOrEqual\({column}", plan)
    semi_join_subplan = re.split(r"BroadcastHashJoin .* LeftSemi", plan)[1]
    assert "Exchange hashpartitioning" not in semi_join_subplan


def test_median_shuffles_only_values_in_middle_buckets(spark):
    df = spark.range(100_000).selectExpr("id % 2 AS kind", "id AS seconds")
    with stage_totals(spark) as metrics:
        medians = rows_of(mean_and_median(df, ["kind"], "seconds", 500), "median")
    assert medians == [(49_999,), (50_000,)] and metrics["shuffled"] < 3000


def test_daily_reports_read_actual_load_times_and_only_recent_partitions(
    spark, warehouse
):
    specs = select_tables(["gold_daily_sales"], upstream=True)
    orders = [
        make_order(1, "01-15", "01-15"),
        make_order(2, "03-01", "03-01"),
        make_order(3, "03-10", "03-10"),
    ]
    build(
        landing(spark, orders),
        warehouse,
        RunContext(loaded_at=at("03-11")),
        specs,
        checks=(),
    )
    orders += [
        make_order(4, "03-19", "03-19"),
        make_order(5, "03-19", "03-19", amount=None),
    ]
    build(
        landing(spark, orders),
        warehouse,
        RunContext(loaded_at=at("03-20")),
        specs,
        checks=(),
    )

    loads, delta, trend = build_daily_reports(warehouse, on("03-20")).values()
    assert rows_of(loads) == [
        (2024, 3, 10, 1, at("03-20")),
        (2024, 3, 19, 2, at("03-20")),
    ]
    assert rows_of(delta, "day", "rejected_keys") == [(1, 0), (10, 0), (19, 1)]
    assert [row.order_date.day for row in trend.collect()] == [1, 10, 19]
    files_read = [
        path
        for path in delta.inputFiles() + trend.inputFiles()
        if "/silver/" not in path
    ]
    assert files_read and all("month=3" in path for path in files_read)


def test_status_lookup_uses_broadcast_join_without_shuffle(spark, small):
    plan = get_physical_plan(operators.enrich_lookup(spark, small))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_top_customers_applies_group_limit_before_shuffle(spark, small):
    plan = get_physical_plan(analytics.top_customers_by_country(spark, small))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        analytics.top_customers_by_country,
        analytics.status_transition_times,
        analytics.open_order_backlog,
        analytics.sales_by_country_at_order_time,
        analytics.country_sales_rollup,
        migration.parallel_run_signoff,
    ],
)
def test_complex_reports_scan_orders_once_without_python_udfs_or_cross_joins(
    spark, small, query
):
    plan = get_final_plan(query(spark, small))
    assert len(re.findall(r"FileScan parquet \[order_id", plan)) == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_transition_times_use_at_most_seven_shuffles(spark, small):
    plan = get_final_plan(analytics.status_transition_times(spark, small))
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) <= 7
