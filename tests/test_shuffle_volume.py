"""Check that loads and audits shuffle only the rows they need to."""

import pytest
from pyspark.sql import functions as F

from tests.made_up import make_customer, landing, on, make_order, write_file
from tests.support import list_partition_files, rows_of, stage_totals
from tierhouse.monitoring.drift import partition_drift
from tierhouse.monitoring.loads import layer_key_delta
from tierhouse.operators.joins import having_keys
from tierhouse.operators.partitions import Grain
from tierhouse.plans.bronze import refresh_bronze
from tierhouse.plans.build import build, select_tables
from tierhouse.plans.gold_refresh import GoldScope, refresh_gold
from tierhouse.plans.ledger import update_ledger
from tierhouse.plans.warehouse import (
    BRONZE_ORDERS,
    GOLD_CUSTOMER_MONTHLY,
    SILVER_ORDERS,
)
from tierhouse.quality.key_state import running_key_totals
from tierhouse.run import RunContext
from tierhouse.sources.landing import RAW_ORDERS
from tierhouse.sources.table import TableSpec
from tierhouse.sources.upsert import upsert


def test_single_drifted_row_does_not_shuffle_entire_partition(spark):
    expected = spark.range(50_000).selectExpr(
        "id", "id AS value", "2024 AS year", "1 AS month"
    )
    stored = expected.withColumn("value", F.expr("nullif(value, 7)"))
    with stage_totals(spark) as metrics:
        drift = rows_of(partition_drift(stored, expected, Grain.MONTH))
    assert drift == [(2024, 1, 50_000, 50_000, 1, 1)]
    assert metrics["shuffled"] < 5000


def test_full_load_shuffles_only_rows_in_small_partitions(spark, warehouse, tmp_path):
    orders = [make_order(key, "03-10") for key in range(12_000)] + [
        make_order(1, "01-05"),
        make_order(2, None),
    ]
    for name in ("a", "b"):
        write_file(
            tmp_path / "raw_orders.parquet" / f"{name}.parquet", "raw_orders", orders
        )
    table = warehouse[BRONZE_ORDERS]
    with stage_totals(spark) as metrics:
        refresh_bronze(RAW_ORDERS.read(spark, str(tmp_path)), table, RunContext())
    assert rows_of(table.read().groupBy("day").count()) == [
        (None, 2),
        (5, 2),
        (10, 24_000),
    ]
    assert len(list_partition_files(table)["year=2024/month=1/day=5"]) == 1
    assert metrics["shuffled"] < 100


def load_silver(spark, warehouse, orders):
    sources = landing(spark, orders, [make_customer(1, "03-10")])
    build(
        sources,
        warehouse,
        RunContext(),
        select_tables(["silver"], upstream=True),
        checks=(),
    )


def test_initial_run_does_not_deduplicate_silver_again_or_shuffle_keys_twice(
    spark, warehouse
):
    load_silver(spark, warehouse, [make_order(key, "03-10") for key in range(3000)])
    silver = warehouse[SILVER_ORDERS]
    bronze = warehouse[BRONZE_ORDERS]
    with stage_totals(spark) as metrics:
        update_ledger(warehouse)
        key_totals = rows_of(
            running_key_totals(silver, "order_id", bronze, warehouse.root)
        )
    assert key_totals == [(3000, 3000, 0)]
    assert metrics["shuffled"] < 6100


def test_exceeding_broadcast_key_limit_does_not_shuffle_all_of_silver(
    spark, monkeypatch
):
    monkeypatch.setattr("tierhouse.operators.joins.MAX_BROADCAST_KEYS", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    bronze = session.range(-100, 500).selectExpr(
        "id", "2024 AS year", "3 AS month", "1 AS day"
    )
    with stage_totals(spark) as metrics:
        delta = rows_of(
            layer_key_delta(bronze, session.range(100_000), "id", on("03-10"))
        )
    assert delta == [(2024, 3, 1, 600, 500, 100)]
    assert metrics["shuffled"] < 10_000


@pytest.mark.parametrize("words", [1, 30])
def test_saturated_bloom_filter_does_not_affect_results(spark, monkeypatch, words):
    monkeypatch.setattr("tierhouse.operators.joins.MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr("tierhouse.operators.joins.MAX_FILTER_WORDS", words)
    df = spark.range(4000).selectExpr("nullif(id % 2000, 0) AS key")
    keys_df = spark.range(600).selectExpr("int(nullif(id, 0)) AS key")
    assert rows_of(having_keys(df, keys_df)) == rows_of(
        df.filter("key < 600 OR key IS NULL")
    )
    assert rows_of(having_keys(df, keys_df, "left_anti")) == rows_of(
        df.filter("key >= 600")
    )


def test_upsert_does_not_shuffle_unchanged_rows_in_large_files(spark, warehouse):
    spec = TableSpec("marks", "k bigint, version int, d date", time_column="d")
    df = spark.range(60_000).selectExpr(
        "xxhash64(id) k", "1 version", "DATE '2024-01-03' d"
    )
    table = warehouse[spec]
    table.with_partitions(df).coalesce(1).write.parquet(
        table.path, None, spec.partition_columns
    )
    updates_df = df.filter("k = xxhash64(7L)").withColumn("version", F.lit(2))
    with stage_totals(spark) as metrics:
        upsert(table, updates_df, ["k"], ["version", "d"])
    assert rows_of(table.read().groupBy("version").count()) == [(1, 59_999), (2, 1)]
    assert metrics["shuffled"] < 100


def test_single_customer_correction_does_not_shuffle_entire_month(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tierhouse.sources.layout.MIN_FILE_BYTES", 1000)
    orders = [make_order(key, "01-20", customer=key) for key in range(3000)] + [
        make_order(1, "03-10")
    ]
    customers = [make_customer(key, "01-20") for key in range(3000)] + [
        make_customer(1, "03-10")
    ]
    specs = select_tables([GOLD_CUSTOMER_MONTHLY.name], upstream=True)
    build(landing(spark, orders, customers), warehouse, RunContext(), specs, checks=())
    orders.append(make_order(7, "03-11", amount="25", customer=7))
    with stage_totals(spark) as metrics:
        build(
            landing(spark, orders, customers), warehouse, RunContext(), specs, checks=()
        )
    revenue_counts = warehouse[GOLD_CUSTOMER_MONTHLY].read().groupBy("revenue").count()
    assert rows_of(revenue_counts) == [(10, 2999), (25, 1)]
    assert metrics["shuffled"] < 300


def test_initial_open_months_load_does_not_deduplicate_silver_again(spark, warehouse):
    load_silver(spark, warehouse, [make_order(key, "03-10") for key in range(3000)])
    with stage_totals(spark) as metrics:
        refresh_gold(
            warehouse, [GOLD_CUSTOMER_MONTHLY], RunContext(), GoldScope.OPEN_MONTHS
        )
    assert rows_of(warehouse[GOLD_CUSTOMER_MONTHLY].read(), "revenue") == [(30_000,)]
    assert metrics["shuffled"] < 100
