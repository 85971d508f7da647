"""Tests for consecutive build runs on synthetic histories that cover edge cases."""

import random
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from tests.made_up import (
    at,
    make_customer,
    landing,
    on,
    make_order,
    make_orders_df,
    make_statuses_df,
)
from tests.support import (
    list_partition_files,
    get_rewritten_partitions,
    rows_of,
    stage_totals,
)
from tierhouse.operators.partitions import Grain
from tierhouse.plans import gold_refresh
from tierhouse.plans.bronze import backfill, bronze_rows, refresh_bronze
from tierhouse.plans.build import (
    build,
    propagate_backfill,
    dry_run,
    offending_rows,
    run_checks,
    select_tables,
)
from tierhouse.plans.gold import drop_gold_columns
from tierhouse.plans.gold_refresh import GoldScope
from tierhouse.plans.publish import publish
from tierhouse.plans.silver import silver_orders
from tierhouse.plans.warehouse import (
    BRONZE_ORDERS,
    GOLD_CUSTOMER_MONTHLY,
    GOLD_DAILY_SALES,
    ORDER_STATUSES,
    SILVER_ORDERS,
    Warehouse,
)
from tierhouse.quality.suite import DEFAULT_CHECKS
from tierhouse.run import RunContext
from tierhouse.sources.catalog import Environment
from tierhouse.sources.landing import Landing
from tierhouse.sources.table import Table

DAILY_SALES_WITH_UPSTREAM = select_tables(["gold_daily_sales"], upstream=True)
SILVER_WITH_UPSTREAM = select_tables(["silver"], upstream=True)


def run(warehouse, orders, customers=(), tables=tuple(select_tables()), **options):
    sources = landing(warehouse.spark, orders, customers)
    build(sources, warehouse, RunContext(**options), tables, checks=())
    return sources


def orders_per_day(warehouse):
    return rows_of(warehouse[GOLD_DAILY_SALES].read(), "order_date", "order_count")


def assert_gold_equals_a_full_load(warehouse, sources):
    expected = dry_run(sources, RunContext())
    for spec in (GOLD_DAILY_SALES, GOLD_CUSTOMER_MONTHLY):
        actual_df = warehouse[spec].read()
        assert rows_of(drop_gold_columns(actual_df)) == rows_of(
            drop_gold_columns(expected[spec.name])
        )


def test_two_runs_match_manually_computed_results(spark, warehouse):
    orders = [
        make_order(1, "01-15 09:00", "01-15", "100.00", " valide ", 10),
        *[make_order(2, "01-15 10:00", "01-15", "50.005", "ANNULE", 11)] * 2,
        make_order(3, "01-15 11:00", "01-15", "20.00", "VALIDE", None),
        # Updated on the morning of the next run's cutoff day; a noon cutoff would drop this row.
        make_order(4, "03-07 08:00", "03-07", "30.00", "Livre", 10),
        make_order(5, "03-07 18:00", "03-07", "40.00", " Litige ", 10),
        make_order(6, "03-08 09:00", "03-08", "60.00", "SAISI", 99),
        make_order(7, "03-10 12:00", "03-10", "70.00", "VALIDE", 11),
        make_order(8, "03-10 10:00", "03-10", "n/a", "VALIDE", 12),
    ]
    customers = [
        make_customer(10, "01-01", " ann "),
        make_customer(11, "01-02", "Bob", "bob-at-example.org", " be"),
        make_customer(12, "01-03", "chloé", country=None),
        make_customer(None, "01-03"),
    ]
    run(warehouse, orders, customers, run_id="first")
    orders += [
        make_order(1, "03-11 09:00", "01-15", "100.00", "annule", 10),
        make_order(6, "03-11 10:00", "03-08", "65.00", "VALIDE", 99),
        make_order(7, "03-11 11:00", "03-10", None, "ANNULE", 11),
        make_order(9, "03-09 07:00", "03-09", "90.00", None, 12),
    ]
    customers += [make_customer(10, "03-11", country="de")]
    report = build(landing(spark, orders, customers), warehouse, RunContext("second"))

    def format_rows(spec):
        return [
            " ".join(map(str, row))
            for row in rows_of(drop_gold_columns(warehouse[spec].read()))
        ]

    assert format_rows(GOLD_DAILY_SALES) == [
        "2024-01-15 2 2 150.01 75.01 0.00 2 100.00",
        "2024-03-07 2 1 70.00 35.00 0.00 0 0.00",
        "2024-03-08 1 1 65.00 65.00 65.00 0 0.00",
        "2024-03-09 1 1 90.00 90.00 0.00 0 0.00",
        "2024-03-10 2 2 70.00 70.00 70.00 0 0.00",
    ]
    assert format_rows(GOLD_CUSTOMER_MONTHLY) == [
        "10 ANN DE 2024-01-01 1 100.00 100.00 2024-01-15 2024-01-15 1",
        "10 ANN DE 2024-03-01 2 70.00 35.00 2024-03-07 2024-03-07 0",
        "11 BOB BE 2024-01-01 1 50.01 50.01 2024-01-15 2024-01-15 1",
        "11 BOB BE 2024-03-01 1 70.00 70.00 2024-03-10 2024-03-10 0",
        "12 CHLOÉ None 2024-03-01 2 90.00 90.00 2024-03-09 2024-03-10 0",
    ]
    assert warehouse[BRONZE_ORDERS].read().count() == len(orders)
    silver_df = warehouse[SILVER_ORDERS].read().filter("order_id IN (1, 5, 6)")
    assert rows_of(silver_df, "order_id", "status_label", "_run_id") == [
        (1, "Cancelled", "second"),
        (1, 'Paid, or "cleared"', "first"),
        (5, " Litige ", "second"),
        (6, "Entered", "first"),
        (6, 'Paid, or "cleared"', "second"),
    ]
    assert len(report.checks) == 28
    assert sorted(result[:4] for result in report.failures()) == [
        ("bronze_customers", "not_null", "customer_id", 1),
        ("silver_customers", "not_null", "email_masked", 1),
        ("silver_orders", "not_null", "amount", 1),
        ("silver_orders", "not_null", "status_code", 1),
        ("silver_orders", "rejection_rate", "order_id", 1),
    ]

    checks = {
        (check.table, check.name, check.column): check for check in DEFAULT_CHECKS
    }

    def get_violations(*check_key):
        return offending_rows(warehouse, checks[check_key])

    assert rows_of(
        get_violations("silver_orders", "not_null", "amount"), "order_id"
    ) == [(8,)]
    rejection_df = get_violations("silver_orders", "rejection_rate", "order_id")
    assert rows_of(rejection_df, "source_keys", "target_keys") == [(9, 8)]
    assert get_violations("gold_daily_sales", "coverage", "order_date").isEmpty()
    bronze_table = warehouse[BRONZE_ORDERS]
    bronze_table.full_refresh(bronze_table.read().filter("order_id != 5"))
    assert rows_of(
        get_violations("silver_orders", "orphan_keys", "order_id"), "order_id"
    ) == [(5,)]


def test_incremental_run_rewrites_only_affected_partitions(warehouse):
    orders = [
        make_order(1, "01-15", "01-15", customer=1),
        make_order(2, "02-15", "02-15", customer=2),
        make_order(3, "03-15", "03-15", customer=3),
        make_order(4, "04-15", "04-15", customer=1),
        make_order(5, "06-20", "06-20", customer=1),
    ]
    customers = [
        make_customer(1, "01-01"),
        make_customer(2, "01-01"),
        make_customer(9, "06-20"),
    ]
    run(warehouse, orders, customers)
    files_before = {
        spec: list_partition_files(warehouse[spec]) for spec in select_tables()
    }

    # A late correction at the start of the lookback window, a country change and a late-arriving customer.
    orders += [make_order(1, "06-17 00:00", "01-15", amount="11")]
    customers += [make_customer(2, "06-21", country="de"), make_customer(3, "06-21")]
    assert_gold_equals_a_full_load(warehouse, run(warehouse, orders, customers))

    def get_rewritten_values(spec):
        partitions = get_rewritten_partitions(files_before[spec], warehouse[spec])
        return [int(partition.rpartition("=")[2]) for partition in partitions]

    assert (
        get_rewritten_values(BRONZE_ORDERS)
        == get_rewritten_values(SILVER_ORDERS)
        == [17, 20]
    )
    assert get_rewritten_values(GOLD_DAILY_SALES) == [1]
    assert get_rewritten_values(GOLD_CUSTOMER_MONTHLY) == [1, 2, 3]


def test_order_is_removed_from_old_month_even_if_silver_version_is_overwritten(
    warehouse,
):
    # Order 1 is overwritten in its Silver partition; old versions of 2 and 3 remain in older ones.
    orders = [
        make_order(1, "06-20", "01-15"),
        make_order(2, "02-15", "02-15"),
        make_order(3, None, None),
    ]
    run(warehouse, orders, tables=DAILY_SALES_WITH_UPSTREAM)
    orders += [make_order(order_id, "06-20 12:00", "06-01") for order_id in (1, 2, 3)]
    for _ in range(2):
        run(warehouse, orders, tables=DAILY_SALES_WITH_UPSTREAM)
        assert orders_per_day(warehouse) == [(on("06-01"), 3)]


def test_gold_catches_up_after_skipped_failed_and_open_month_runs(
    warehouse, monkeypatch
):
    orders = [
        make_order(1, "01-15", "01-15"),
        make_order(2, "02-15", "02-15"),
        make_order(3, "05-10", "05-10"),
    ]
    run(warehouse, orders, tables=DAILY_SALES_WITH_UPSTREAM)

    orders += [make_order(4, "05-11", "01-15"), make_order(5, "06-20", "06-20")]
    sources = run(warehouse, orders, tables=DAILY_SALES_WITH_UPSTREAM[:-1])
    build(
        sources,
        warehouse,
        RunContext(),
        DAILY_SALES_WITH_UPSTREAM,
        checks=(),
        gold_scope=GoldScope.OPEN_MONTHS,
    )
    assert [count for _, count in orders_per_day(warehouse)] == [1, 1, 1, 1]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(gold_refresh, "daily_totals", lambda _: 1 / 0)
        run(warehouse, orders, tables=[GOLD_DAILY_SALES])
    run(warehouse, orders, tables=[GOLD_DAILY_SALES])
    assert [count for _, count in orders_per_day(warehouse)] == [2, 1, 1, 1]


def test_open_months_refresh_handles_orders_moving_in_or_out(warehouse):
    # Order 2 was placed long before its order date, and order 3 will move from June to January.
    orders = [
        make_order(1, "01-15", "01-15"),
        make_order(2, "02-01", "06-01"),
        make_order(3, "03-01", "06-02"),
    ]
    orders += [make_order(4, "06-20", "06-20")]
    run(warehouse, orders, tables=DAILY_SALES_WITH_UPSTREAM)
    sources = run(
        warehouse,
        [*orders, make_order(3, "06-21", "01-15")],
        tables=DAILY_SALES_WITH_UPSTREAM[:-1],
    )
    build(
        sources,
        warehouse,
        RunContext(),
        [GOLD_DAILY_SALES],
        (),
        gold_scope=GoldScope.OPEN_MONTHS,
    )
    assert orders_per_day(warehouse) == [
        (on(day), 1) for day in ("01-15", "06-01", "06-20")
    ]


def test_random_incremental_runs_within_lookback_match_full_load(warehouse):
    rng, orders, customers = random.Random(11), [], []
    months = [None, *(f"{month:02}-01" for month in range(1, 13))]
    for run_day in (10, 15, 16, 22):
        timestamps = [
            f"06-{run_day - days_late:02} {hour:02}:00"
            for days_late in range(4)
            for hour in (0, 12)
        ]
        orders += [
            make_order(
                rng.choice([None, *range(9)]),
                rng.choice(timestamps),
                rng.choice(months),
                rng.choice([None, "x", "1", "2.5", "4"]),
                rng.choice(["annule", "valide", None]),
                rng.randrange(6),
            )
            for _ in range(7)
        ]
        customers += [
            make_customer(rng.randrange(6), rng.choice(timestamps), str(run_day))
            for _ in range(2)
        ]
        if run_day == 15:
            run(warehouse, orders, customers, SILVER_WITH_UPSTREAM)
        else:
            assert_gold_equals_a_full_load(warehouse, run(warehouse, orders, customers))


def test_full_refresh_preserves_protected_tables_and_propagates_deletes_to_gold(
    warehouse,
):
    retained_order = make_order(1, "06-20", "06-20")
    deleted_order = make_order(2, "01-15", "01-15")
    run(warehouse, [retained_order, deleted_order], tables=DAILY_SALES_WITH_UPSTREAM)

    protected_warehouse = replace(warehouse, protected=["bronze_orders"])
    run(
        protected_warehouse, [retained_order], tables=[BRONZE_ORDERS], full_refresh=True
    )
    assert warehouse[BRONZE_ORDERS].read().count() == 2

    protected_warehouse = replace(warehouse, protected=["gold_daily_sales"])
    run(
        protected_warehouse,
        [retained_order],
        tables=DAILY_SALES_WITH_UPSTREAM,
        full_refresh=True,
    )
    assert orders_per_day(warehouse) == [(on("06-20"), 1)]


def test_incremental_gold_shuffle_does_not_grow_with_history(spark, tmp_path):
    def count_shuffled_rows(history_size):
        warehouse = Warehouse(spark, str(tmp_path / str(history_size)))
        orders = [
            make_order(n, "01-20", f"0{1 + n % 5}-15", customer=n)
            for n in range(history_size)
        ]
        orders += [make_order(-1, "06-20", "06-20")]
        run(warehouse, orders, tables=DAILY_SALES_WITH_UPSTREAM)
        orders += [
            make_order(n, "06-21", f"0{1 + n % 5}-15", "25", customer=n)
            for n in range(20)
        ]
        run(warehouse, orders, tables=DAILY_SALES_WITH_UPSTREAM[:-1])
        with stage_totals(spark) as metrics:
            run(warehouse, [], tables=[GOLD_DAILY_SALES])
        revenue = sum(
            row.revenue for row in warehouse[GOLD_DAILY_SALES].read().collect()
        )
        assert revenue == 10 * (history_size + 1) + 15 * 20
        return metrics["shuffled"]

    assert 20 <= count_shuffled_rows(10_000) <= 1.2 * count_shuffled_rows(1000) < 500


def test_recovers_from_partially_written_ledger_entry(warehouse, monkeypatch):
    orders = [
        make_order(1, "01-15", "01-15"),
        make_order(2, "02-15", "02-15"),
        make_order(3, "06-20", "06-20"),
    ]
    run(warehouse, orders, tables=DAILY_SALES_WITH_UPSTREAM)
    orders += [make_order(1, "06-21", "02-15")]
    original_append = Table.append

    def append_only_january(self, df):
        original_append(self, df.filter("month = 1"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "append", append_only_january)
        run(warehouse, orders, tables=DAILY_SALES_WITH_UPSTREAM)
    run(warehouse, [], tables=[GOLD_DAILY_SALES])
    daily_rows = rows_of(
        warehouse[GOLD_DAILY_SALES].read(), "month", "order_count", "customer_count"
    )
    assert daily_rows == [(2, 2, 1), (6, 1, 1)]


def test_backfill_propagates_to_gold_and_rewrites_only_affected_months(
    spark, warehouse
):
    orders = [
        make_order(1, "03-05", "01-15"),
        make_order(2, "03-06", "02-15"),
        make_order(3, "06-20", "06-20"),
    ]
    run(warehouse, orders, tables=DAILY_SALES_WITH_UPSTREAM)
    files_before = {
        spec: list_partition_files(warehouse[spec])
        for spec in DAILY_SALES_WITH_UPSTREAM
    }

    backfill_df = make_orders_df(
        spark,
        [*orders, make_order(4, "03-07", "02-15"), make_order(3, "03-08", "04-15")],
    )
    backfilled_days = backfill(
        backfill_df, warehouse[BRONZE_ORDERS], RunContext(), 2024, 3
    )
    propagate_backfill(warehouse, BRONZE_ORDERS, backfilled_days)
    run(warehouse, [], tables=[GOLD_DAILY_SALES])
    assert orders_per_day(warehouse) == [
        (on("01-15"), 1),
        (on("02-15"), 2),
        (on("06-20"), 1),
    ]
    assert get_rewritten_partitions(
        files_before[GOLD_DAILY_SALES], warehouse[GOLD_DAILY_SALES]
    ) == ["year=2024/month=2"]
    silver_partitions = get_rewritten_partitions(
        files_before[SILVER_ORDERS], warehouse[SILVER_ORDERS]
    )
    assert all("month=3" in partition for partition in silver_partitions)


def test_failed_full_refresh_leaves_gold_readable_but_marked_incomplete(
    spark, warehouse, monkeypatch
):
    run(warehouse, [make_order(1, "01-15", "01-15")])
    original_daily_totals = gold_refresh.daily_totals

    def failing_daily_totals(df):
        return original_daily_totals(df).filter(
            "assert_true(order_count = 0, 'broken') IS NULL"
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="broken"):
        patch.setattr(gold_refresh, "daily_totals", failing_daily_totals)
        run(warehouse, [], tables=[GOLD_DAILY_SALES], full_refresh=True)
    assert orders_per_day(warehouse) == [(on("01-15"), 1)]
    with pytest.raises(FileNotFoundError, match="build gold_daily_sales under"):
        run_checks(warehouse)
    with pytest.raises(FileNotFoundError, match="build gold_daily_sales under"):
        publish(warehouse, Environment(spark, "unfinished"), RunContext())

    run(warehouse, [], tables=[GOLD_DAILY_SALES])
    warehouse.require([GOLD_DAILY_SALES])


def test_stalled_load_is_reported_until_horizon_is_set(spark, small, warehouse):
    def get_stalled_loads(**options):
        sources = Landing.read(spark, small)
        return build(
            sources, warehouse, RunContext(**options), [BRONZE_ORDERS], checks=()
        ).stalled

    assert get_stalled_loads() == {}
    assert get_stalled_loads(loaded_at=datetime.max)["bronze_orders"] > on("12-31")
    assert get_stalled_loads(horizon=on("06-30")) == {}


def test_quality_gate_skips_only_tables_downstream_of_failure(spark, warehouse):
    sources = landing(
        spark, [make_order(1, "01-15")], [make_customer(1, "01-15", email="no-address")]
    )
    report = build(sources, warehouse, RunContext(), gate=True)
    assert report.outcome("silver_customers") == "failed"
    assert report.outcome("gold_daily_sales") == "passed"
    assert report.skipped == ["gold_customer_monthly"]
    assert [
        spec.name for spec in select_tables() if not warehouse[spec].exists()
    ] == report.skipped


def test_build_fails_when_upstream_tables_are_missing(warehouse):
    with pytest.raises(FileNotFoundError, match="bronze_orders, order_statuses"):
        run(warehouse, [], tables=[SILVER_ORDERS])


def test_selects_tables_by_name_layer_or_dependency():
    assert select_tables(["gold"]) == [GOLD_DAILY_SALES, GOLD_CUSTOMER_MONTHLY]
    assert DAILY_SALES_WITH_UPSTREAM == [
        ORDER_STATUSES,
        BRONZE_ORDERS,
        SILVER_ORDERS,
        GOLD_DAILY_SALES,
    ]
    with pytest.raises(ValueError, match="platinum"):
        select_tables(["platinum"])


def test_strict_silver_falls_back_to_latest_parseable_amount(spark):
    versions_df = make_orders_df(
        spark,
        [make_order(1, "01-15", amount="5"), make_order(1, "01-16", amount="tbd")],
    )
    bronze_df = bronze_rows(versions_df, BRONZE_ORDERS, RunContext())
    statuses_df = make_statuses_df(spark)
    assert rows_of(silver_orders(bronze_df, statuses_df), "amount") == [(None,)]
    assert rows_of(silver_orders(bronze_df, statuses_df, strict=True), "amount") == [
        (Decimal(5),)
    ]


def load_bronze(table, orders, **options):
    refresh_bronze(make_orders_df(table.spark, orders), table, RunContext(**options))
    return [order_id for (order_id,) in rows_of(table.read(), "order_id")]


def test_rows_outside_lookback_load_only_with_wider_window(warehouse):
    table = warehouse[BRONZE_ORDERS]
    orders = [make_order(1, "03-11"), make_order(2, None)]
    assert load_bronze(table, []) == []
    assert load_bronze(table, orders) == [1, 2]
    orders += [make_order(3, "02-20 07:00"), make_order(4, None)]
    assert load_bronze(table, orders, lookback_days=19) == [1, 2]
    assert load_bronze(table, orders, lookback_days=20) == [1, 2, 3]


def test_horizon_unblocks_load_stalled_by_future_date(warehouse):
    table = warehouse[BRONZE_ORDERS]
    orders = [make_order(1, "03-10"), make_order(2, "12-31")]
    load_bronze(table, orders)
    orders += [make_order(3, "03-11")]
    assert load_bronze(table, orders) == [1, 2]
    assert load_bronze(table, orders, horizon=on("03-11")) == [1, 2, 3]


def test_month_partitioned_table_reloads_whole_months(spark, warehouse):
    table = warehouse[replace(BRONZE_ORDERS, grain=Grain.MONTH)]
    orders = [make_order(1, "03-01"), make_order(2, "03-20")]
    load_bronze(table, orders)
    assert load_bronze(table, [*orders, make_order(3, "03-21")]) == [1, 2, 3]
    with pytest.raises(ValueError, match="erase"):
        backfill(make_orders_df(spark, orders), table, RunContext(), 2024, 3, 20)


def test_backfill_reloads_single_day(spark, warehouse):
    table = warehouse[BRONZE_ORDERS]
    load_bronze(table, [make_order(1, "03-20")])
    timestamps = [
        "02-28 23:59:59",
        "02-29 00:00",
        "02-29 23:59:59.999999",
        "03-01 00:00",
    ]
    backfill(
        make_orders_df(spark, [make_order(2, ts) for ts in timestamps]),
        table,
        RunContext(),
        2024,
        2,
        29,
    )
    assert rows_of(table.read(), "updated_at") == [
        (at(ts),) for ts in (*timestamps[1:3], "03-20")
    ]


@pytest.mark.parametrize("protected", [(), ("bronze_orders",)])
def test_load_recovers_from_interrupted_commit(warehouse, monkeypatch, protected):
    table = replace(warehouse, protected=protected)[BRONZE_ORDERS]
    original_write = Table._write

    def commit_only_latest_day(self, df, overwrite_mode):
        original_write(self, df.filter("day = 20"), overwrite_mode)
        raise KeyboardInterrupt

    orders = []
    for month in (1, 2):
        orders += [make_order(month, f"0{month}-01"), make_order(month, f"0{month}-20")]
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Table, "_write", commit_only_latest_day)
            load_bronze(table, orders)
        with pytest.raises(FileNotFoundError, match="bronze_orders"):
            run(warehouse, orders, tables=[ORDER_STATUSES, SILVER_ORDERS])
        assert len(load_bronze(table, orders)) == len(orders)

    files_before = list_partition_files(table)
    load_bronze(table, orders)
    assert get_rewritten_partitions(files_before, table) == ["year=2024/month=2/day=20"]
