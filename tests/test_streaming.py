"""Tests for file-source streams that stop after each input batch and restart from a checkpoint."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import (
    at,
    generate_edge_case_tables,
    make_customer,
    on,
    make_order,
    make_orders_df,
    make_statuses_df,
    write_file,
)
from tests.support import (
    assert_matches_sql,
    list_partition_files,
    get_rewritten_partitions,
    rows_of,
)
from tierhouse.plans import sql
from tierhouse.plans.bronze import backfill, refresh_bronze
from tierhouse.plans.gold import drop_gold_columns
from tierhouse.plans.warehouse import (
    BRONZE_ORDERS,
    GOLD_CUSTOMER_MONTHLY,
    GOLD_DAILY_SALES,
)
from tierhouse.run import RunContext
from tierhouse.sources.landing import RAW_CUSTOMERS, RAW_ORDERS
from tierhouse.sources.table import StreamedTableError
from tierhouse.streaming import alerts, gold
from tierhouse.streaming.bronze import stream_bronze


class StreamHarness:
    def __init__(self, spark, folder):
        self.folder, self.numbers = folder, count()
        self.checkpoint = str(folder / "checkpoint")
        self.deliver()
        self.orders = RAW_ORDERS.stream(spark, str(folder / RAW_ORDERS.name))
        self.customers = RAW_CUSTOMERS.stream(spark, str(folder / RAW_CUSTOMERS.name))

    def deliver(self, orders=(), customers=()):
        for name, rows in ((RAW_ORDERS.name, orders), (RAW_CUSTOMERS.name, customers)):
            (self.folder / name).mkdir(exist_ok=True)
            if rows:
                write_file(
                    self.folder / name / f"{next(self.numbers)}.parquet", name, rows
                )

    def forget_last_commit(self):
        """Simulate a crash just before the last commit so the next start replays that batch."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_bronze_ingests_each_row_exactly_once(inbox, warehouse):
    table = warehouse[BRONZE_ORDERS]

    def run_stream(run_id):
        stream_bronze(
            inbox.orders, table, inbox.checkpoint, RunContext(run_id)
        ).awaitTermination()
        return rows_of(table.read(), "order_id", "month", "_run_id")

    inbox.deliver([make_order(1, "12-31")] * 2)
    run_stream("first")
    inbox.deliver([make_order(2, "01-15"), make_order(3, None)])
    expected = [
        (1, 12, "first"),
        (1, 12, "first"),
        (2, 1, "second"),
        (3, None, "second"),
    ]
    assert run_stream("second") == run_stream("idle") == expected
    inbox.forget_last_commit()
    assert run_stream("replay") == expected


def test_streaming_table_rejects_batch_writes_and_ignores_uncommitted_files(
    inbox, warehouse
):
    table = warehouse[BRONZE_ORDERS]
    orders = [make_order(day, f"01-0{day}") for day in (1, 2, 3)]
    inbox.deliver(orders)
    context = RunContext(loaded_at=at("02-01"))
    stream_bronze(inbox.orders, table, inbox.checkpoint, context).awaitTermination()
    committed_file = next(Path(table.path).glob("*/*/day=1/*.parquet"))
    committed_file.with_name("uncommitted.parquet").write_bytes(
        committed_file.read_bytes()
    )
    assert rows_of(table.read([on("01-01")]), "order_id", "_loaded_at") == [
        (1, at("02-01"))
    ]

    files_before = list_partition_files(table)
    source_df = make_orders_df(table.spark, orders)
    with pytest.raises(StreamedTableError):
        backfill(source_df, table, RunContext(), 2024, 1)
    with pytest.raises(StreamedTableError):
        refresh_bronze(source_df, table, RunContext(full_refresh=True))
    assert get_rewritten_partitions(files_before, table) == []
    warehouse.require([BRONZE_ORDERS])


def test_each_micro_batch_has_its_own_load_timestamp(inbox, warehouse):
    table = warehouse[BRONZE_ORDERS]
    context = RunContext()
    query = stream_bronze(
        inbox.orders, table, inbox.checkpoint, context, every="100 milliseconds"
    )
    for order_id in (1, 2):
        inbox.deliver([make_order(order_id, "01-15")])
        query.processAllAvailable()
    query.stop()
    (_, first_loaded_at), (_, second_loaded_at) = rows_of(
        table.read(), "order_id", "_loaded_at"
    )
    assert (
        context.loaded_at < first_loaded_at < second_loaded_at < RunContext().loaded_at
    )


def test_daily_sales_recovers_from_failure_between_silver_and_gold(
    inbox, warehouse, monkeypatch
):
    table = warehouse[GOLD_DAILY_SALES]

    def run_stream():
        gold.stream_daily_sales(
            inbox.orders, warehouse, inbox.checkpoint
        ).awaitTermination()
        return rows_of(table.read(), "order_date", "revenue")

    inbox.deliver([make_order(1, "01-15", "01-15"), make_order(2, "02-15", "02-15")])
    assert run_stream() == [(on("01-15"), 10), (on("02-15"), 10)]
    files_before = list_partition_files(table)

    inbox.deliver(
        [make_order(1, "03-01", "03-01", "7"), make_order(2, "01-01", "04-01", "99")]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(gold, "daily_sales", lambda _: 1 / 0)
        run_stream()
    expected = [(on("02-15"), 10), (on("03-01"), 7)]
    assert run_stream() == expected
    assert get_rewritten_partitions(files_before, table) == [
        "year=2024/month=1",
        "year=2024/month=3",
    ]

    files_before = list_partition_files(table)
    inbox.forget_last_commit()
    assert (run_stream(), get_rewritten_partitions(files_before, table)) == (
        expected,
        [],
    )


def run_monthly(inbox, warehouse):
    query = gold.stream_customer_monthly(
        inbox.orders, inbox.customers, warehouse, inbox.checkpoint
    )
    query.awaitTermination()
    return drop_gold_columns(warehouse[GOLD_CUSTOMER_MONTHLY].read())


def test_customer_monthly_handles_late_arriving_customers_and_country_changes(
    inbox, warehouse
):
    def run_and_get_countries():
        return [
            row[1]
            for row in rows_of(run_monthly(inbox, warehouse), "month_start", "country")
        ]

    inbox.deliver(
        [make_order(n, "06-01", dated=f"0{n}-15", customer=n % 2) for n in (1, 2, 3)]
    )
    assert run_and_get_countries() == []
    inbox.deliver(customers=[make_customer(0, "01-01"), make_customer(1, "01-01")])
    assert run_and_get_countries() == ["FR", "FR", "FR"]

    table = warehouse[GOLD_CUSTOMER_MONTHLY]
    files_before = list_partition_files(table)
    inbox.deliver(customers=[make_customer(1, "06-01", country="de")])
    assert run_and_get_countries() == ["DE", "FR", "DE"]
    assert get_rewritten_partitions(files_before, table) == [
        "year=2024/month=1",
        "year=2024/month=3",
    ]


def test_out_of_order_edge_case_rows_match_full_load(inbox, warehouse, awkward):
    tables = generate_edge_case_tables()
    for offset in range(3):
        inbox.deliver(
            tables["raw_orders"][offset::3], tables["raw_customers"][offset::3]
        )
        monthly_df = run_monthly(inbox, warehouse)
    assert_matches_sql(monthly_df, awkward, sql.customer_monthly())


def test_late_events_create_and_update_forbidden_transition_alerts(inbox, warehouse):
    table = warehouse[alerts.CANCELLED_AFTER_DELIVERY]

    def process_batch(*versions):
        inbox.deliver(
            [make_order(key, time, status=status) for key, time, status in versions]
        )
        query = alerts.stream_forbidden_transitions(
            inbox.orders, table, inbox.checkpoint
        )
        query.awaitTermination()
        return rows_of(table.read(), "order_id", "delivered_at", "last_cancelled_at")

    assert (
        process_batch(
            (1, "02-10", "annule"), (2, "02-10", "ANNULE"), (None, "02-10", "ANNULE")
        )
        == []
    )
    late_events = (
        (1, "02-05", " livre"),
        (2, "02-10", "LIVRE"),
        (None, "02-05", "LIVRE"),
    )
    assert process_batch(*late_events) == [(1, at("02-05"), at("02-10"))]
    updated_alerts = [(1, at("01-01"), at("03-01"))]
    assert (
        process_batch(
            (1, "01-01", "LIVRE"), (1, "03-01", "ANNULE"), (2, None, "ANNULE")
        )
        == updated_alerts
    )
    inbox.forget_last_commit()
    assert process_batch() == updated_alerts


def test_landing_monitor_updates_past_hours_without_double_counting(
    spark, inbox, warehouse
):
    table = warehouse[alerts.LANDING_HOURS]
    statuses = make_statuses_df(spark)

    def process_batch(*orders):
        inbox.deliver(orders)
        query = alerts.stream_landing_monitor(
            inbox.orders, statuses, table, inbox.checkpoint
        )
        query.awaitTermination()
        return rows_of(table.read().drop("_batch", "year", "month"))

    hour, landed_at = at("03-31 02:00"), "03-31 02:30"
    valid_orders = [make_order(1, "03-28", landed=landed_at)] * 19
    assert process_batch(
        *valid_orders,
        make_order(2, "03-27", amount=None, landed=landed_at),
        make_order(3, "06-30"),
    ) == [
        (hour, 20, 1, 0, 1, False),
        (at("06-30"), 1, 0, 0, 0, False),
    ]
    hourly_metrics = process_batch(
        make_order(4, None, status=None, customer=None, landed=landed_at)
    )
    assert hourly_metrics[0] == (hour, 21, 2, 1, 2, True)
    inbox.forget_last_commit()
    assert process_batch() == hourly_metrics
