"""DuckDB SQL reference implementations of the data quality checks, used by the tests."""

from tierhouse.plans import sql as loads
from tierhouse.plans.sql import (
    ACCEPTED,
    ORDER_COLUMNS,
    ORDERS,
    PARSED_AMOUNT,
    divide_half_up,
    month_start_sql,
)


def _check_result_sql(table: str, check: str, column: str, failures_sql: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{check}' AS check_name, '{column}' AS column_name,
            ({failures_sql})::bigint AS failures
    """


def _not_null_sql(table: str, *columns: str) -> list[str]:
    return [
        _check_result_sql(
            table, "not_null", column, f"SELECT count(*) - count({column}) FROM {table}"
        )
        for column in columns
    ]


def _unmatched_sql(table: str, check: str, column: str, values_sql: str) -> str:
    failures_sql = f"SELECT count(*) FROM {table} WHERE ({column} IN (SELECT {values_sql})) IS NOT TRUE"
    return _check_result_sql(table, check, column, failures_sql)


def _rejection_rate_sql(table: str, key: str, source: str, max_pct: int) -> str:
    target_keys_sql = f"(SELECT count(DISTINCT {key}) FROM {table})"
    failures_sql = f"SELECT 100 * {target_keys_sql} < {100 - max_pct} * count(DISTINCT {key}) FROM {source}"
    return _check_result_sql(table, "rejection_rate", key, failures_sql)


_CHECK_QUERIES = [
    *_not_null_sql("bronze_orders", "order_id", "updated_at", "year", "month", "day"),
    *_not_null_sql("bronze_customers", "customer_id", "updated_at"),
    *_not_null_sql(
        "silver_orders",
        "order_id",
        "customer_id",
        "amount",
        "status_code",
        "updated_at",
    ),
    *_not_null_sql("silver_customers", "customer_id", "email_masked", "updated_at"),
    *_not_null_sql("gold_daily_sales", "order_date", "order_count", "revenue"),
    *_not_null_sql("gold_customer_monthly", "customer_id", "month_start"),
    _check_result_sql(
        "gold_daily_sales",
        "unique",
        "order_date",
        """SELECT count(order_date)
        FROM (SELECT order_date FROM gold_daily_sales GROUP BY 1 HAVING count(*) > 1)""",
    ),
    *(
        _unmatched_sql(table, "orphan_keys", key, f"{key} FROM {parent}")
        for table, key, parent in (
            ("silver_orders", "order_id", "bronze_orders"),
            ("silver_customers", "customer_id", "bronze_customers"),
            ("gold_customer_monthly", "customer_id", "silver_customers"),
        )
    ),
    *(
        _unmatched_sql(table, "coverage", column, f"{period} FROM silver_orders")
        for table, column, period in (
            ("gold_daily_sales", "order_date", "order_date"),
            ("gold_customer_monthly", "month_start", month_start_sql("order_date")),
        )
    ),
    _rejection_rate_sql("silver_orders", "order_id", "bronze_orders", 5),
    _rejection_rate_sql("silver_customers", "customer_id", "bronze_customers", 2),
]

QUALITY_REPORT = f"""
    WITH bronze_orders AS ({loads.BRONZE_ORDERS}),
    bronze_customers AS ({loads.BRONZE_CUSTOMERS}),
    silver_orders AS ({loads.SILVER_ORDERS}),
    silver_customers AS ({loads.SILVER_CUSTOMERS}),
    gold_daily_sales AS ({loads.GOLD_DAILY_SALES}),
    gold_customer_monthly AS ({loads.GOLD_CUSTOMER_MONTHLY})
    SELECT *, failures = 0 AS passed FROM ({" UNION ALL ".join(_CHECK_QUERIES)})
"""

QUARANTINE_REJECTED_ORDERS = f"""
    WITH judged AS (
        SELECT {ORDER_COLUMNS}, CASE
            WHEN customer_id IS NULL THEN 'missing_customer'
            WHEN amount IS NULL THEN 'missing_amount'
            WHEN ({PARSED_AMOUNT}) IS NULL THEN 'unreadable_amount'
        END AS reason
        FROM raw_orders
    )
    SELECT *,
        (order_id IN (SELECT order_id FROM judged WHERE reason IS NULL)) IS TRUE AS order_survives
    FROM judged WHERE reason IS NOT NULL
"""

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""
    SELECT order_id, '{column}' AS column_name, customer_id, order_date, updated_at
    FROM {ORDERS} WHERE {column} IS NULL
    """ for column in ("order_id", "customer_id", "amount", "status_code", "updated_at")
)

CHECK_UNIQUE = """
    SELECT 'day' AS scope, order_id, updated_at::date AS partition_date, count(*) AS row_count
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 2, 3 HAVING count(*) > 1
    UNION ALL
    SELECT 'table', order_id, NULL, count(*)
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

CHECK_ORPHAN_KEYS = """
    SELECT order_id, customer_id, updated_at FROM raw_orders o
    WHERE NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
"""

CHECK_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{comparison}' AS binding, {period} AS period_start, count(*) AS aggregate_rows
    FROM {aggregate}
    WHERE ({period} IN (SELECT {detail_period} FROM {ORDERS})) IS NOT TRUE GROUP BY 2
    """
    for comparison, aggregate, period, detail_period in (
        (
            "daily_vs_modified",
            f"(SELECT DISTINCT order_date FROM {ORDERS})",
            "order_date",
            "updated_at::date",
        ),
        ("baseline_day", "baseline_sales", "date_ref", "order_date"),
        (
            "baseline_month",
            "baseline_sales",
            month_start_sql("date_ref"),
            month_start_sql("order_date"),
        ),
    )
)

CHECK_REJECTION_RATE = f"""
    SELECT *, {divide_half_up("100 * (source_keys - target_keys)", "source_keys")} AS loss_pct,
        100 * (source_keys - target_keys) > max_pct * source_keys AS failed
    FROM (
        SELECT 'silver_orders' AS table_name, unnest([5, 1]) AS max_pct,
            count(DISTINCT order_id) AS source_keys,
            count(DISTINCT order_id) FILTER ({ACCEPTED}) AS target_keys
        FROM raw_orders
        UNION ALL
        SELECT 'silver_customers', 2, count(DISTINCT customer_id), count(DISTINCT customer_id)
        FROM raw_customers
    )
"""

CHECK_PARTITION_NOT_EMPTY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {loads.month_parts("expected")}
    FROM generate_series(DATE '{first_month}', DATE '2024-06-01', INTERVAL 1 MONTH) months(expected)
    WHERE (expected IN (SELECT {month_start_sql(column)} FROM {source})) IS NOT TRUE
    """
    for table, source, column, first_month in (
        ("bronze_orders", "raw_orders", "updated_at", "2023-07-01"),
        ("silver_orders", ORDERS, "updated_at", "2023-07-01"),
        ("gold_daily_sales", ORDERS, "order_date", "2021-07-01"),
    )
)

CHECK_ORDER_DATE_IMMUTABLE = f"""
    SELECT order_id, count(DISTINCT order_date) AS date_count,
        count(DISTINCT {month_start_sql("order_date")}) AS month_count,
        min(order_date) AS earliest_date, max(order_date) AS latest_date
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING date_count > 1
"""

UNKNOWN_STATUS_CODES = """
    SELECT upper(trim(status, ' ')) AS status_code, count(*) AS row_count,
        count(DISTINCT order_id) AS order_count, count(DISTINCT status) AS spelling_count,
        min(updated_at) AS first_seen, max(updated_at) AS last_seen
    FROM raw_orders
    WHERE (upper(trim(status, ' ')) IN (SELECT status_code FROM order_statuses)) IS NOT TRUE
    GROUP BY 1
"""

FORBIDDEN_TRANSITIONS = """
    SELECT order_id, c.updated_at AS cancelled_at, min(d.updated_at) AS delivered_at
    FROM raw_orders c JOIN raw_orders d USING (order_id)
    WHERE upper(trim(c.status, ' ')) = 'ANNULE' AND upper(trim(d.status, ' ')) = 'LIVRE'
        AND d.updated_at < c.updated_at
    GROUP BY 1, 2
"""
