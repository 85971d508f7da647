"""Boundary tests for data quality checks and migration comparisons."""

import random
from datetime import timedelta
from decimal import Decimal

from tests.made_up import at, on, make_order, make_orders_df, write_tables
from tests.support import rows_of, stage_totals
from tierhouse.migration import queries as migration
from tierhouse.migration.compare import compare_aggregates
from tierhouse.operators.partitions import Grain, add_month_partitions
from tierhouse.quality import suite
from tierhouse.quality.checks import (
    check_rejection_rate,
    count_rows_by_key,
    summarize_key_counts,
)
from tierhouse.quality.key_state import running_key_totals
from tierhouse.quality.rules import find_forbidden_transitions
from tierhouse.sources.literals import literal_table
from tierhouse.sources.table import TableSpec


def test_each_check_type_counts_failures(spark):
    child_rows = [
        (1, on("01-05")),
        (1, on("01-06")),
        (7, on("02-01")),
        (7, on("02-01")),
        (None, None),
    ]
    parent_rows = [(1, on("01-05")), (2, None), (3, None), (4, None), (None, None)]
    tables = {
        "child": add_month_partitions(
            literal_table(spark, child_rows, "k int, d date"), "d"
        ),
        "parent": literal_table(spark, parent_rows, "k int, d date"),
    }
    expected = [
        (*suite.not_null("child", "k"), 1),
        (suite.Check("child", "small", "k", "count_if(k > 5)"), 2),
        (suite.unique("child", "k"), 2),
        (suite.unique("child", "k", within=["d"]), 1),
        (suite.orphan_keys("child", "k", "parent"), 3),
        (suite.rejection_rate("child", "k", "parent", max_pct=49.9), 1),
        (suite.rejection_rate("child", "k", "parent", max_pct=50), 0),
        (suite.coverage("child", "d", "parent", "d", Grain.DAY), 4),
        (suite.coverage("child", "d", "parent", "d", Grain.MONTH), 3),
        (suite.partitions_not_empty("child", [on("02-01"), on("03-01")]), 1),
    ]
    results = suite.evaluate_checks(tables, [check for check, _ in expected])
    assert results == [
        (check.table, check.name, check.column, count, count == 0)
        for check, count in expected
    ]


def test_rejection_rate_fails_only_strictly_above_threshold(spark):
    def get_violations(target_count, source_count, **options):
        target_df = spark.range(target_count)
        source_df = spark.range(source_count)
        return rows_of(check_rejection_rate(target_df, "id", source_df, **options))

    assert (
        get_violations(95, 100)
        == get_violations(3, 0)
        == get_violations(200, 100)
        == []
    )
    assert get_violations(94_999, 100_000) == [(5, 100_000, 94_999, Decimal("5.00"))]
    assert get_violations(997, 1000, max_pct=0.3) == []


def test_forbidden_transitions_are_configurable(spark):
    history_df = make_orders_df(
        spark,
        [
            make_order(1, "01-01", status="annule"),
            make_order(1, "01-02", status="LIVRE"),
            make_order(1, "01-03", status=" saisi"),
            make_order(2, "01-01", status="LIVRE"),
            make_order(2, "01-01", status="SAISI"),
        ],
    )
    assert rows_of(
        find_forbidden_transitions(
            history_df, [("ANNULE", "SAISI"), ("LIVRE", "SAISI")]
        )
    ) == [
        (1, "ANNULE", at("01-01"), "SAISI", at("01-03")),
        (1, "LIVRE", at("01-02"), "SAISI", at("01-03")),
    ]


def test_full_comparison_finds_mismatches_missed_by_inner(spark):
    revenue_by_case = {
        "at the limit": ("10000", "10001"),
        "above it": ("10000", "10001.01"),
        "zero baseline": ("0", "5"),
        "both zero": ("0", "0"),
        "negative baseline": ("-10", "5"),
        "only baseline": ("5", None),
        "only candidate": (None, "5"),
    }
    baseline_df, candidate_df = (
        literal_table(
            spark,
            [
                (case, Decimal(pair[side]))
                for case, pair in revenue_by_case.items()
                if pair[side]
            ],
            "k string, revenue decimal(18,2)",
        )
        for side in (0, 1)
    )

    def get_mismatched_keys(how):
        mismatches_df = compare_aggregates(
            baseline_df, candidate_df, ["k"], "revenue", how=how
        )
        return {row.k for row in mismatches_df.collect()}

    assert get_mismatched_keys("inner") == {"above it"}
    assert get_mismatched_keys("full") == revenue_by_case.keys() - {
        "at the limit",
        "both zero",
    }


def test_difference_at_threshold_fails_acceptance_and_resets_streak(spark, tmp_path):
    monday = on("01-08")
    data_dir = write_tables(
        tmp_path,
        {
            "raw_orders": [make_order(1, "01-08", "01-08", amount="10001")],
            "baseline_orders": [(1, monday)],
            "baseline_sales": [(monday, Decimal(10000))],
            "baseline_loads": [(1, "raw_orders", at("01-08"), 1)],
            "baseline_customers": [(1, monday)],
        },
    )
    assert rows_of(migration.acceptance_report(spark, data_dir)) == [
        ("bronze_rows", 0, 0, "pass"),
        ("daily_revenue", 0.01, 1, "investigate"),
        ("distinct_customers", 100, 1, "block"),
        ("silver_rows", 0, 0, "pass"),
    ]
    signoff_df = migration.parallel_run_signoff(
        spark, data_dir, today=monday + timedelta(days=7)
    )
    daily_rows = rows_of(signoff_df, "business_date", "streak", "ready")
    assert [streak for _, streak, _ in daily_rows] == [1, 2, 3, 4, 5, 0, 1, 2, 3, 4, 5]
    assert [day for day, _, ready in daily_rows if ready] == [on("01-05"), on("01-15")]


def test_running_key_totals_match_full_scan_and_shuffle_only_rewritten_partitions(
    spark, warehouse
):
    table, parent = (
        warehouse[TableSpec(name, "k int, d date", time_column="d")] for name in "ab"
    )
    old_date = on("01-01")
    recent_dates = [on("06-01"), on("06-02"), None]
    rng = random.Random(3)

    def write_partitions(target, data, days):
        data = target.with_partitions(literal_table(spark, data, target.spec.columns))
        target.overwrite_partitions(data, covering=days)

    write_partitions(table, [(k, old_date) for k in range(8, 5000)], [])
    write_partitions(parent, [(k, old_date) for k in range(5, 4990)], [])
    for run_index in range(4):
        for target in (table, parent)[run_index % 2 :]:
            keys = rng.choices([None, *range(10), 4995], k=6)
            write_partitions(
                target,
                [(k, rng.choice(recent_dates)) for k in keys],
                recent_dates[run_index % 3 :],
            )
        with stage_totals(spark) as metrics:
            running_totals = running_key_totals(
                table, "k", parent, warehouse.root
            ).first()
        assert (
            running_totals
            == summarize_key_counts(
                count_rows_by_key(table.read(), "k", parent.read())
            ).first()
        )
        assert (metrics["shuffled"] < 200) == (run_index > 0)
