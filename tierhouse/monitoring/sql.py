"""DuckDB reference queries used to test the load monitoring reports."""

from tierhouse.plans.sql import (
    ACCEPTED,
    NIGHTS,
    ORDERS,
    day_parts,
    full_load_sql,
    month_start_sql,
)

_RAW_TABLES = ("raw_orders", "raw_customers")

RECENT_LOADS = f"""
    SELECT {day_parts("updated_at")}, count(*) AS row_count, max(landed_at) AS last_loaded_at
    FROM raw_orders WHERE landed_at >= DATE '2024-06-29' GROUP BY ALL
"""

LAYER_KEY_DELTA = f"""
    SELECT {day_parts("updated_at")},
        count(DISTINCT order_id) AS bronze_keys,
        count(DISTINCT order_id) FILTER (kept) AS silver_keys,
        bronze_keys - silver_keys AS rejected_keys
    FROM (
        SELECT *, order_id IN (SELECT order_id FROM raw_orders WHERE {ACCEPTED}) AS kept
        FROM raw_orders
    )
    WHERE {month_start_sql("updated_at")} = DATE '2024-06-01' GROUP BY 1, 2, 3
"""

_INCREMENTAL_TABLE_SQL = full_load_sql("orders_3", "customers_3")

STORED_LOAD_REVIEW = f"""
    WITH {NIGHTS},
    loads AS (
        SELECT updated_at::date AS report_date, count(*) AS row_count,
            max(if(_run_id = 'run_2', DATE '2024-06-29', DATE '2024-06-30')) + TIME '23:59:00'
                AS last_loaded_at
        FROM orders_3 WHERE _run_id != 'run_1' GROUP BY 1
    ),
    delivered AS (
        SELECT updated_at::date AS report_date,
            count(DISTINCT order_id) AS bronze_keys,
            count(DISTINCT order_id) FILTER (kept) AS silver_keys,
            bronze_keys - silver_keys AS rejected_keys
        FROM (
            SELECT *, order_id IN (SELECT order_id FROM orders_3 WHERE {ACCEPTED}) AS kept
            FROM orders_3
        )
        WHERE {month_start_sql("updated_at")} = DATE '2024-06-01' GROUP BY 1
    ),
    trend AS (
        SELECT order_date AS report_date, order_count, revenue, avg_basket, cancellation_pct
        FROM ({_INCREMENTAL_TABLE_SQL["gold_daily_sales"]}) WHERE order_date >= DATE '2024-05-31'
    )
    SELECT * FROM loads FULL JOIN delivered USING (report_date) FULL JOIN trend USING (report_date)
"""


def _drift_sql(table: str, expected_sql: str) -> str:
    return f"""(
        WITH held AS ({_INCREMENTAL_TABLE_SQL[table]}), wanted AS ({expected_sql})
        SELECT '{table}' AS table_name, year, month,
            {"NULL::int" if table.startswith("gold") else "day"} AS day,
            count(*) FILTER (side = 'stored') AS stored_rows,
            count(*) FILTER (side = 'expected') AS expected_rows,
            count(*) FILTER (side = 'missing') AS missing_rows,
            count(*) FILTER (side = 'surplus') AS surplus_rows
        FROM (
            SELECT *, 'stored' AS side FROM held
            UNION ALL SELECT *, 'expected' FROM wanted
            UNION ALL SELECT *, 'missing' FROM (FROM wanted EXCEPT ALL FROM held)
            UNION ALL SELECT *, 'surplus' FROM (FROM held EXCEPT ALL FROM wanted)
        )
        GROUP BY 2, 3, 4
    )"""


INCREMENTAL_DRIFT_AUDIT = f"WITH {NIGHTS} " + " UNION ALL ".join(
    _drift_sql(table, expected_sql) for table, expected_sql in full_load_sql().items()
)

GOLD_TOTALS_BRIDGE = f"""
    SELECT {month_start_sql("order_date")} AS month_start,
        count(*) AS daily_orders,
        coalesce(sum(amount), 0) AS daily_revenue,
        count(*) FILTER (known) AS monthly_orders,
        coalesce(sum(amount) FILTER (known), 0) AS monthly_revenue,
        count(DISTINCT customer_id) FILTER (NOT known) AS unknown_customers,
        coalesce(sum(amount) FILTER (NOT known), 0) AS unknown_revenue
    FROM (
        SELECT *, (customer_id IN (SELECT customer_id FROM raw_customers)) IS TRUE AS known
        FROM {ORDERS}
    )
    GROUP BY 1
"""

WATERMARK_HEALTH = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name,
        coalesce(max(updated_at), TIMESTAMP '1900-01-01') AS latest_updated_at,
        latest_updated_at::date - 3 AS cutoff_date,
        coalesce(max(updated_at) FILTER (updated_at <= landed_at), DATE '1900-01-01')::date - 3
            AS safe_cutoff_date,
        max(landed_at) AS latest_landed_at,
        count(*) FILTER (updated_at > landed_at) AS ahead_rows,
        count(*) FILTER (updated_at IS NULL) AS undated_rows,
        coalesce(cutoff_date > latest_landed_at::date, false) AS stalled
    FROM {table}
    """ for table in _RAW_TABLES)

LATE_ARRIVAL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, delay_days, count(*) AS row_count,
        max(share) FILTER (delay_days IS NOT NULL) * 100 AS covered_pct
    FROM (
        SELECT *, cume_dist() OVER (PARTITION BY delay_days IS NULL ORDER BY delay_days) AS share
        FROM (SELECT (landed_at::date - updated_at::date)::int AS delay_days FROM {table})
    )
    GROUP BY 2
    """ for table in _RAW_TABLES)

MISSED_LATE_ROWS = """
    SELECT order_id, order_date, updated_at, landed_at, high_date,
        (high_date - updated_at::date)::int AS needed_lookback,
        EXISTS (
            SELECT 1 FROM raw_orders later
            WHERE later.order_id = o.order_id AND later.updated_at > o.updated_at
        ) AS superseded
    FROM (
        SELECT *, max(updated_at::date) OVER (
            ORDER BY landed_at::date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS high_date
        FROM raw_orders
    ) o
    WHERE high_date IS NOT NULL AND (updated_at IS NULL OR needed_lookback > 3)
"""

# File counts and sizes are omitted because they depend on the writer.
PARTITION_PROFILE = f"""
    SELECT {day_parts("updated_at")}, count(*) AS row_count,
        100 * count(*) / (SELECT count(*) FROM raw_orders) AS row_pct
    FROM raw_orders GROUP BY 1, 2, 3
"""

REWRITE_COST_PROFILE = f"""
    WITH used AS (
        SELECT updated_at::date AS change_date, order_date FROM raw_orders
        WHERE updated_at IS NOT NULL AND order_date IS NOT NULL
    ),
    reloads AS (
        SELECT touched.change_date, count(*) AS rows_to_reload
        FROM (SELECT DISTINCT * FROM used) touched JOIN used USING (order_date)
        WHERE used.change_date <= touched.change_date GROUP BY 1
    )
    SELECT change_date, count(*) AS changed_rows, count(DISTINCT order_date) AS dates_touched,
        count(DISTINCT {month_start_sql("order_date")}) AS months_touched,
        (change_date - min(order_date))::int AS max_age_days,
        rows_to_reload, rows_to_reload / changed_rows AS amplification
    FROM used JOIN reloads USING (change_date) GROUP BY change_date, rows_to_reload
"""
