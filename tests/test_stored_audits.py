"""Tests for stored warehouse audits: failed rows, drift, the load review and catalog metadata."""

from collections import Counter

from tests.made_up import at, make_customer, landing, on, make_order
from tests.support import (
    list_partition_files,
    get_rewritten_partitions,
    rows_of,
    stage_totals,
)
from tierhouse.cli import EXIT_CHECKS_FAILED, EXIT_DRIFT_DETECTED, main
from tierhouse.monitoring.drift import audit_drift, partition_drift
from tierhouse.monitoring.stored import (
    summarize_catalog_tables,
    build_load_review,
    build_daily_reports,
)
from tierhouse.operators.partitions import Grain
from tierhouse.plans.build import build, select_tables
from tierhouse.plans.publish import LANDING_LAYER, build_environment
from tierhouse.plans.warehouse import (
    BRONZE_ORDERS,
    GOLD_DAILY_SALES,
    SILVER_ORDERS,
    TABLES,
    Warehouse,
)
from tierhouse.quality.failures import FAILED_ROWS, store_failed_rows
from tierhouse.quality.suite import select_checks
from tierhouse.run import RunContext
from tierhouse.sources.catalog import Environment
from tierhouse.sources.landing import RAW_CUSTOMERS, RAW_ORDERS, STATUS_LIST
from tierhouse.sources.literals import literal_table


def list_warehouse_files(warehouse):
    return {
        name: list_partition_files(warehouse[spec]) for name, spec in TABLES.items()
    }


def test_failed_rows_match_failure_counts_and_are_overwritten_per_check(
    spark, warehouse
):
    orders = [
        make_order(1, "03-10"),
        make_order(2, "03-10", "02-20"),
        *[make_order(None, "03-10")] * 2,
    ]
    build(
        landing(spark, orders, [make_customer(1, "03-10")]),
        warehouse,
        RunContext(),
        checks=(),
    )
    silver = warehouse[SILVER_ORDERS]
    daily = warehouse[GOLD_DAILY_SALES]
    silver.full_refresh(silver.read().filter("order_id = 1"))
    daily.full_refresh(daily.read().union(daily.read().filter("month = 2")))
    files_before = list_warehouse_files(warehouse)
    failures_table = warehouse[FAILED_ROWS]

    results = store_failed_rows(warehouse)
    failure_counts = {
        result[:3]: result.failures for result in results if not result.passed
    }
    stored_rows = rows_of(failures_table.read())
    assert Counter(row[:3] for row in stored_rows) == failure_counts
    assert rows_of(
        failures_table.read(), "table_name", "check_name", "business_date", "loss_pct"
    ) == [
        *[("bronze_orders", "not_null", on("01-15"), None)] * 2,
        ("gold_customer_monthly", "coverage", on("02-01"), None),
        *[("gold_daily_sales", "coverage", on("02-20"), None)] * 2,
        ("gold_daily_sales", "unique", on("02-20"), None),
        ("silver_orders", "rejection_rate", None, 50),
    ]
    assert main(["check", "--root", warehouse.root, "--store"]) == EXIT_CHECKS_FAILED
    assert rows_of(failures_table.read()) == stored_rows
    assert list_warehouse_files(warehouse) == files_before

    daily.full_refresh(daily.read().filter("month = 1"))
    store_failed_rows(warehouse, select_checks([daily.name]))
    assert rows_of(failures_table.read()) == [
        row for row in stored_rows if row[0] != daily.name
    ]


def test_drift_counts_duplicates_and_detects_swapped_column_values(spark):
    def make_df(*rows):
        return literal_table(spark, rows, "a string, b string, year int, month int")

    duplicate_row = ("x", "y", 2024, 1)
    null_row = (None, None, None, None)
    stored_df = make_df(
        duplicate_row, ("x", None, 2024, 2), ("x", "y", 2024, 3), null_row
    )
    expected_df = make_df(
        duplicate_row, duplicate_row, duplicate_row, (None, "x", 2024, 2), null_row
    )
    assert rows_of(partition_drift(stored_df, expected_df, Grain.MONTH)) == [
        (None, None, 1, 1, 0, 0),
        (2024, 1, 1, 3, 2, 0),
        (2024, 2, 1, 1, 1, 1),
        (2024, 3, 1, 0, 0, 1),
    ]


def test_drift_does_not_shuffle_matching_partitions(spark):
    expected_df = spark.range(50_000).selectExpr(
        "id", "2024 AS year", "if(id < 10, 1, 2) AS month"
    )
    with stage_totals(spark) as metrics:
        drift = rows_of(
            partition_drift(expected_df.filter("id > 0"), expected_df, Grain.MONTH)
        )
    assert drift == [(2024, 1, 9, 10, 1, 0), (2024, 2, 49_990, 49_990, 0, 0)]
    assert metrics["shuffled"] < 100


def test_audit_reports_missing_tables_and_is_read_only(spark, warehouse):
    sources = landing(
        spark,
        [make_order(1, "03-10"), make_order(2, "03-10")],
        [make_customer(1, "03-10")],
    )
    build(sources, warehouse, RunContext(), select_tables(["bronze"]), checks=())
    files_before = list_warehouse_files(warehouse)
    assert rows_of(
        audit_drift(sources, warehouse), "table_name", "day", "missing_rows"
    ) == [
        ("bronze_customers", 10, 0),
        ("bronze_orders", 10, 0),
        ("gold_customer_monthly", None, 1),
        ("gold_daily_sales", None, 1),
        ("silver_customers", 10, 1),
        ("silver_orders", 10, 2),
    ]
    assert list_warehouse_files(warehouse) == files_before


def test_load_review_joins_reports_by_date_and_is_read_only(spark, warehouse):
    orders = [make_order(1, "02-01", "02-20"), make_order(2, "03-10", amount=None)]
    tables = select_tables([GOLD_DAILY_SALES.name], upstream=True)
    build(
        landing(spark, orders, ()),
        warehouse,
        RunContext(loaded_at=at("03-11")),
        tables,
        checks=(),
    )
    files_before = list_warehouse_files(warehouse)
    review_df = build_load_review(warehouse, on("03-12"))
    actual = review_df.select(
        "report_date", "row_count", "rejected_keys", "order_count"
    ).collect()
    assert actual == [
        (on("02-01"), 1, None, None),
        (on("02-20"), None, None, 1),
        (on("03-10"), 1, 1, None),
    ]
    assert list_warehouse_files(warehouse) == files_before
    input_files = build_daily_reports(warehouse, on("03-12"))[
        "layer_key_delta"
    ].inputFiles()
    assert {
        "month=3" in path for path in input_files if BRONZE_ORDERS.name in path
    } == {True}


def test_catalog_lists_exactly_the_non_empty_partitions(spark, tmp_path, capsys):
    environment = Environment(spark, "nights", database_root=str(tmp_path))
    warehouse = Warehouse(spark, environment.folder)
    table_name = "nights_gold.gold_daily_sales"
    database = environment.create_database(LANDING_LAYER)
    initial_data = landing(
        spark,
        [make_order(1, "03-10"), make_order(2, "01-05", None)],
        [make_customer(1, "03-10")],
    )
    for source in (RAW_ORDERS, RAW_CUSTOMERS, STATUS_LIST):
        path = str(tmp_path / source.name)
        initial_data.rows_of(source).write.saveAsTable(
            f"{database}.{source.name}", path=path
        )

    def append_orders(*orders):
        # Write directly to the table location, bypassing the catalog as an external writer would.
        landing(spark, orders, ()).orders.write.parquet(
            str(tmp_path / "raw_orders"), "append"
        )

    def get_catalog_months():
        summary_df = summarize_catalog_tables(environment).filter(
            f"qualified_name = '{table_name}'"
        )
        return rows_of(summary_df, "month", "row_count", "partition_count")

    report = build_environment(environment, RunContext())
    assert len(report.checks) == 28 and report.failures(GOLD_DAILY_SALES.name)
    assert get_catalog_months() == [(None, 1, 1), (1, 1, 1)]
    # This property would be lost if the catalog table were dropped and recreated.
    spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES (steward = 'sales')")

    files_before = list_partition_files(warehouse[GOLD_DAILY_SALES])
    append_orders(make_order(1, "03-11", "02-15"))
    build_environment(environment, RunContext())
    assert get_catalog_months() == [(None, 1, 1), (2, 1, 1)]
    rewritten = get_rewritten_partitions(files_before, warehouse[GOLD_DAILY_SALES])
    assert rewritten == ["year=2024/month=1", "year=2024/month=2"]
    audit_args = ["audit", "--root", warehouse.root, "--landing-database", database]
    assert main(audit_args) == 0

    append_orders(
        make_order(1, "03-12", "01-15"), make_order(3, "02-01", landed="03-12")
    )
    build_environment(environment, RunContext())
    assert get_catalog_months() == [(None, 1, 1), (1, 1, 1)]
    assert "steward" in dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())
    assert main(audit_args) == EXIT_DRIFT_DETECTED
    assert "4 of " in capsys.readouterr().out
