"""DuckDB SQL reference implementations of the reconciliation queries, used by the tests."""

from tierhouse.plans.sql import ORDERS, divide_half_up


def _gap_pct_sql(baseline: str, candidate: str) -> str:
    return f"""CASE
        WHEN {baseline} = {candidate} THEN 0
        WHEN {baseline} = 0 THEN 100
        ELSE (100 * abs({baseline} - {candidate}))::double / abs({baseline})::double
    END"""


_DAILY_REVENUES = f"""(
    SELECT date_ref, baseline_revenue, candidate_revenue,
        abs(baseline_revenue - candidate_revenue) AS absolute_gap,
        {divide_half_up("100 * absolute_gap", "baseline_revenue", places=4)} AS gap_pct
    FROM (SELECT date_ref, sum(revenue) AS baseline_revenue FROM baseline_sales GROUP BY 1)
    FULL JOIN (
        SELECT order_date AS date_ref, sum(amount) AS candidate_revenue FROM {ORDERS} GROUP BY 1
    ) USING (date_ref)
    WHERE date_ref IS NOT NULL
)"""

COMPARE_VOLUMES = f"""
    SELECT 'baseline' AS source, count(*) AS row_count, count(DISTINCT order_id) AS distinct_keys
    FROM baseline_orders WHERE date_partition = DATE '2024-06-30'
    UNION ALL
    SELECT 'candidate', count(*), count(DISTINCT order_id)
    FROM {ORDERS} WHERE updated_at::date = DATE '2024-06-30'
"""

COMPARE_AGGREGATES = f"SELECT * FROM {_DAILY_REVENUES} WHERE gap_pct > 0.01"

COMPARE_AGGREGATES_ALL_DATES = f"""
    SELECT * FROM {_DAILY_REVENUES}
    WHERE abs(gap_pct) > 0.01
        OR (gap_pct IS NULL AND baseline_revenue IS DISTINCT FROM candidate_revenue)
"""

COMPARE_ORDER_KEYS = f"""
    SELECT order_id,
        CASE
            WHEN copies IS NULL THEN 'only_candidate'
            WHEN kept IS NULL AND order_id IN (SELECT order_id FROM raw_orders) THEN 'rejected'
            WHEN kept IS NULL THEN 'only_baseline'
            WHEN copies > 1 THEN 'repeated'
            WHEN baseline_date IS DISTINCT FROM candidate_date THEN 'other_day'
        END AS finding,
        coalesce(copies, 0) AS baseline_rows, baseline_date, candidate_date
    FROM (
        SELECT order_id, count(*) AS copies, max(date_partition) AS baseline_date
        FROM baseline_orders GROUP BY 1
    )
    FULL JOIN (SELECT order_id, true AS kept, updated_at::date AS candidate_date FROM {ORDERS})
        USING (order_id)
    WHERE order_id IS NOT NULL
        AND (copies = 1 AND kept AND baseline_date IS NOT DISTINCT FROM candidate_date) IS NOT TRUE
"""

ACCEPTANCE_REPORT = f"""
    WITH comparisons(indicator, baseline, candidate) AS (
        SELECT 'bronze_rows',
            coalesce(sum(row_count), 0)::decimal(38,2), (SELECT count(*) FROM raw_orders)
        FROM baseline_loads WHERE source_table = 'raw_orders'
        UNION ALL
        SELECT 'silver_rows', count(*), (SELECT count(*) FROM {ORDERS}) FROM baseline_orders
        UNION ALL
        SELECT 'distinct_customers', count(DISTINCT customer_id),
            (SELECT count(DISTINCT customer_id) FROM raw_customers)
        FROM baseline_customers
        UNION ALL
        SELECT 'daily_revenue', coalesce(baseline_revenue, 0), coalesce(candidate_revenue, 0)
        FROM {_DAILY_REVENUES}
    ),
    thresholds(indicator, limit_pct, consequence) AS (
        VALUES ('bronze_rows', 0, 'block'), ('distinct_customers', 0, 'block'),
            ('silver_rows', 0.5, 'investigate'), ('daily_revenue', 0.01, 'investigate')
    )
    SELECT indicator, coalesce(max(gap), 0) AS gap_pct,
        count(*) FILTER (gap > 0 AND gap >= limit_pct) AS breaches,
        CASE WHEN breaches = 0 THEN 'pass' ELSE consequence END AS verdict
    FROM thresholds
    LEFT JOIN (SELECT *, {_gap_pct_sql("baseline", "candidate")} AS gap FROM comparisons) USING (indicator)
    GROUP BY indicator, consequence
"""

PARALLEL_RUN_SIGNOFF = f"""
    WITH figures AS (
        SELECT d::date AS business_date,
            (SELECT count(*) FROM baseline_orders WHERE date_partition = d) AS old_rows,
            (SELECT count(*) FROM {ORDERS} WHERE updated_at::date = d) AS new_rows,
            (SELECT coalesce(sum(revenue), 0) FROM baseline_sales WHERE date_ref = d) AS old_sum,
            (SELECT coalesce(sum(amount), 0) FROM {ORDERS} WHERE order_date = d) AS new_sum
        FROM generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY) days(d)
        WHERE isodow(d) <= 5
    ),
    judged AS (
        SELECT business_date,
            {_gap_pct_sql("old_rows", "new_rows")} AS volume_gap_pct,
            {_gap_pct_sql("old_sum", "new_sum")} AS revenue_gap_pct,
            volume_gap_pct < 0.5 AND revenue_gap_pct < 0.01 AS passed
        FROM figures
    ),
    islands AS (
        SELECT *, count(*) FILTER (NOT passed) OVER (ORDER BY business_date) AS island FROM judged
    )
    SELECT * EXCLUDE (island),
        (count(*) FILTER (passed) OVER (PARTITION BY island ORDER BY business_date))::int AS streak,
        streak >= 5 AS ready
    FROM islands
"""
