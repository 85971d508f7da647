"""Compare report, check and operator queries with reference SQL on real, edge-case and empty data."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql, started_ahead, pair_queries_with_sql

PACKAGES = ("operators", "quality", "monitoring", "migration", "analytics")
# Approximate queries have no exact expected result; test_sketches.py checks their error bounds.
APPROXIMATE_QUERIES = (
    "approx_column_profile",
    "approx_distinct_customers",
    "approx_basket_quantiles",
)
QUERIES = {
    name: pair
    for package in PACKAGES
    for name, pair in pair_queries_with_sql(
        import_module(f"tierhouse.{package}.queries"),
        import_module(f"tierhouse.{package}.sql"),
        tested_apart=APPROXIMATE_QUERIES,
    ).items()
}
IGNORED_COLUMNS = {
    "partition_profile": ["file_count", "byte_count"],
    "stamp_audit": ["_loaded_at", "_run_id"],
}


@pytest.fixture(scope="module", params=["small", "awkward", "empty"])
def comparisons(spark, request):
    data_dir = request.getfixturevalue(request.param)

    def compare_with_sql(name):
        query, reference_sql = QUERIES[name]
        assert_matches_sql(
            query(spark, data_dir),
            data_dir,
            reference_sql,
            IGNORED_COLUMNS.get(name, []),
        )

    with started_ahead(
        request, test_query_matches_its_sql, compare_with_sql
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    ("name", "sort_key"),
    [
        ("revenue_trend", lambda row: row.order_date),
        ("layer_key_delta", lambda row: row.day),
        ("recent_loads", lambda row: (row.year or 0, row.month, row.day)),
        ("compare_aggregates", lambda row: -row.gap_pct),
    ],
)
def test_report_is_sorted(spark, small, name, sort_key):
    rows = QUERIES[name][0](spark, small).collect()
    assert len(rows) > 1
    assert rows == sorted(rows, key=sort_key)


def test_audit_columns_are_constant_within_a_run(spark, small):
    [audit_values] = (
        QUERIES["stamp_audit"][0](spark, small)["_loaded_at", "_run_id"]
        .distinct()
        .collect()
    )
    assert all(audit_values)
