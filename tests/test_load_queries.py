"""Compare each load query with its reference SQL on real and edge-case datasets."""

from pathlib import Path

import duckdb
import pytest

from tests.support import (
    assert_matches_sql,
    rows_of,
    run_sql,
    started_ahead,
    pair_queries_with_sql,
)
from tierhouse.plans import queries, sql
from tierhouse.plans.build import select_tables
from tierhouse.plans.warehouse import TABLE_DEPENDENCIES
from tierhouse.quality.sql import QUALITY_REPORT

QUERIES = pair_queries_with_sql(queries, sql, tested_apart=["build_with_check_gates"])
AUDIT_COLUMNS = ["_loaded_at", "_run_id"]
IGNORED_COLUMNS = {
    "bronze_orders": AUDIT_COLUMNS,
    "bronze_customers": AUDIT_COLUMNS,
    "silver_orders": AUDIT_COLUMNS,
    "silver_customers": AUDIT_COLUMNS,
    "gold_daily_sales": ["_loaded_at"],
    "gold_customer_monthly": ["_loaded_at"],
    "bronze_orders_incremental": ["_loaded_at"],
    "bronze_customers_catch_up": ["_loaded_at"],
    "publish_catalog_tables": ["run_id", "description"],
}


@pytest.fixture(scope="module", params=["small", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    def run_load(name):
        return QUERIES[name][0](spark, data_dir)

    with started_ahead(request, test_load_matches_its_sql, run_load) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_load_matches_its_sql(results, data_dir, name):
    result_df = results[name].result()
    ignored_columns = IGNORED_COLUMNS.get(name, [])
    assert_matches_sql(result_df, data_dir, QUERIES[name][1], ignored_columns)
    if ignored_columns:
        assert all(
            all(row) for row in rows_of(result_df.select(ignored_columns).distinct())
        )


def expected_gate_outcomes(data_dir):
    """Derive each table's expected quality gate outcome from the full-refresh and quality SQL."""
    failed_checks_sql = (
        f"SELECT table_name, sum(NOT passed) FROM ({QUALITY_REPORT}) GROUP BY 1"
    )
    row_counts_sql = (
        f"SELECT table_name, sum(row_count) FROM ({sql.FULL_REFRESH_BUILD}) GROUP BY 1"
    )
    failure_counts, row_counts = (
        dict(run_sql(data_dir, statement)[1])
        for statement in (failed_checks_sql, row_counts_sql)
    )
    outcomes, blocked_tables = {}, set()
    for spec in select_tables(["bronze", "silver", "gold"]):
        if blocked_tables.intersection(TABLE_DEPENDENCIES[spec]):
            outcomes[spec.name] = "skipped", None, None
        else:
            status = "failed" if failure_counts[spec.name] else "passed"
            outcomes[spec.name] = (
                status,
                row_counts[spec.name],
                failure_counts[spec.name],
            )
        if outcomes[spec.name][0] != "passed":
            blocked_tables.add(spec)
    return outcomes


def test_quality_gates_block_invalid_orders_and_pass_valid_orders(
    spark, small, tmp_path
):
    for filename in ("raw_customers.parquet", "order_statuses.parquet"):
        (tmp_path / filename).symlink_to(Path(small, filename))
    duckdb.sql(
        f"FROM '{small}/raw_orders.parquet'"
        f" WHERE COLUMNS(*) IS NOT NULL AND {sql.PARSED_AMOUNT} IS NOT NULL"
    ).write_parquet(str(tmp_path / "raw_orders.parquet"))
    expected = {
        "raw": expected_gate_outcomes(small),
        "screened": expected_gate_outcomes(tmp_path),
    }
    assert [outcomes["gold_daily_sales"][0] for outcomes in expected.values()] == [
        "skipped",
        "passed",
    ]

    rows = rows_of(queries.build_with_check_gates(spark, small))
    assert len(rows) == 12
    assert rows == sorted(
        (scenario, table, *outcome)
        for scenario, outcomes in expected.items()
        for table, outcome in outcomes.items()
    )
