"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tests.made_up import COLUMNS
from tests.support import rows_of, run_sql
from tierhouse.analytics import queries
from tierhouse.analytics.sketches import (
    estimate_basket_quantiles,
    daily_buyer_sketches,
    estimate_distinct_buyers,
)
from tierhouse.monitoring.queries import approx_column_profile
from tierhouse.plans.sql import ORDERS, month_start_sql


@pytest.fixture(params=["medium", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_last_column_is_close(df, data_dir, expected_sql):
    _, exact_rows = run_sql(data_dir, expected_sql)
    assert rows_of(df) == [
        (*row, pytest.approx(count, rel=0.03)) for *row, count in exact_rows
    ]


def test_distinct_buyers_are_estimated_for_every_period(spark, data_dir):
    periods = {
        grain: f"date_trunc('{grain}', order_date)"
        for grain in ("day", "month", "year")
    }
    expected_sql = " UNION ALL ".join(f"""
        SELECT '{grain}', {period}::date, count(*), count(DISTINCT customer_id)
        FROM {ORDERS} WHERE order_date IS NOT NULL GROUP BY 2
        """ for grain, period in {**periods, "all": "NULL"}.items())
    estimates = queries.approx_distinct_customers(spark, data_dir)
    assert_last_column_is_close(estimates, data_dir, expected_sql)


def test_every_landing_column_is_profiled(spark, data_dir):
    expected_sql = " UNION ALL ".join(f"""
        SELECT '{table}', '{name}', count(*), count(*) - count({name}), count(DISTINCT {name})
        FROM {table}
        """ for table in ("raw_orders", "raw_customers") for name in COLUMNS[table])
    assert_last_column_is_close(
        approx_column_profile(spark, data_dir), data_dir, expected_sql
    )


def test_basket_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    _, months = run_sql(
        data_dir,
        f"""
        SELECT {month_start_sql("order_date")}, list(amount ORDER BY amount) FROM {ORDERS}
        WHERE order_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1
        """,
    )
    estimates = rows_of(queries.approx_basket_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (month, len(amounts)) for month, amounts in months
    ]
    for (_, count, *quantiles), (_, amounts) in zip(estimates, months, strict=True):
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert min_rank - 1 <= probability * count <= max_rank + 1


def test_sketches_remain_accurate_after_compression(spark):
    size = 500_000
    base = Decimal("9999999990000000.01")
    orders = spark.range(size).selectExpr(
        "date_add(DATE '2024-01-01', int(id % 31)) AS order_date",
        "id DIV 2 AS customer_id",
        f"CAST({base} + id * 7919 % {size} AS decimal(18,2)) AS amount",
    )
    overall = (
        estimate_distinct_buyers(daily_buyer_sketches(orders))
        .filter("grain = 'all'")
        .first()
    )
    assert overall.approx_customers == pytest.approx(size / 2, rel=0.03)

    ranks = [
        estimate - base for estimate in estimate_basket_quantiles(orders).first()[2:]
    ]
    assert all(rank == int(rank) for rank in ranks)
    assert [int(rank) / size for rank in ranks] == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.001
    )
