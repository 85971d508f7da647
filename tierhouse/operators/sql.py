"""DuckDB SQL reference implementations of the operator queries, used by the tests."""

from tierhouse.plans.sql import (
    ACCEPTED,
    CUSTOMER_COLUMNS,
    CUSTOMERS,
    ORDER_COLUMNS,
    ORDERS,
    PARSED_AMOUNT,
    cutoff,
    day_parts,
    mask_email_sql,
    month_start_sql,
    month_parts,
)


def _landed_before_today_sql(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE landed_at < DATE '2024-06-30')"


def _watermark_sql(table: str) -> str:
    max_updated_at = "coalesce(max(updated_at), TIMESTAMP '1900-01-01')"
    return f"(SELECT {max_updated_at} - INTERVAL 3 DAY FROM {_landed_before_today_sql(table)})"


STAMP_AUDIT = "SELECT * FROM raw_customers"

DAY_PARTITIONS = f"SELECT *, {day_parts('updated_at')} FROM raw_orders"

MONTH_PARTITIONS = f"SELECT *, {month_parts('order_date')} FROM raw_orders"

REJECT_INCOMPLETE = f"SELECT * FROM raw_orders WHERE {ACCEPTED}"

CONFORM_TYPES = (
    f"SELECT order_id, amount AS amount_text, {PARSED_AMOUNT} AS amount FROM raw_orders"
)

NORMALIZE_TEXT = """
    SELECT customer_id, upper(trim(name, ' ')) AS name, upper(trim(country, ' ')) AS country
    FROM raw_customers
"""

NORMALIZE_EMAIL = (
    "SELECT customer_id, lower(trim(email, ' ')) AS email FROM raw_customers"
)

MASK_EMAIL = f"SELECT customer_id, {mask_email_sql('email')} AS email_masked FROM ({NORMALIZE_EMAIL})"

TRAILING_DAYS = "SELECT * FROM raw_orders WHERE updated_at >= DATE '2024-06-23'"

SELECT_PARTITION = (
    f"{DAY_PARTITIONS} WHERE {month_start_sql('updated_at')} = DATE '2024-06-01'"
)

ENRICH_LOOKUP = """
    SELECT order_id, status, upper(trim(status, ' ')) AS status_code,
        coalesce(s.status_label, status) AS status_label
    FROM raw_orders LEFT JOIN order_statuses s ON s.status_code = upper(trim(status, ' '))
"""

JOIN_CURRENT = f"""
    SELECT order_id, o.updated_at, customer_id, order_date, amount, name, country
    FROM {ORDERS} o JOIN {CUSTOMERS} USING (customer_id)
"""

HIGH_WATERMARK = f"""
    SELECT 'raw_orders' AS table_name, {_watermark_sql("raw_orders")} AS watermark
    UNION ALL SELECT 'raw_customers', {_watermark_sql("raw_customers")}
"""

INCREMENTAL_SLICE = f"""
    SELECT {ORDER_COLUMNS}, watermark, updated_at < watermark AS before_watermark,
        landed_at >= DATE '2024-06-30' AS is_new
    FROM (SELECT *, {_watermark_sql("raw_orders")} AS watermark FROM raw_orders)
    WHERE updated_at >= watermark::date
"""

OPEN_MONTHS = f"""
    SELECT * FROM raw_orders
    WHERE order_date >= {month_start_sql(cutoff(_landed_before_today_sql("raw_orders"), column="order_date"))}
"""

AFFECTED_BUSINESS_PARTITIONS = f"""
    SELECT {ORDER_COLUMNS}, {day_parts("order_date")} FROM raw_orders
    WHERE order_date IN (
        SELECT order_date FROM raw_orders WHERE updated_at >= {cutoff(_landed_before_today_sql("raw_orders"))}
    )
"""

CHANGED_MONTHS = f"""
    WITH valid_orders AS (SELECT * FROM raw_orders WHERE {ACCEPTED}),
    valid_customers AS (SELECT * FROM raw_customers WHERE customer_id IS NOT NULL),
    flagged AS (
        SELECT *,
            max(updated_at) OVER (PARTITION BY order_id)
                >= {cutoff(_landed_before_today_sql("valid_orders"))} AS order_changed,
            customer_id IN (
                SELECT customer_id FROM valid_customers
                WHERE updated_at >= {cutoff(_landed_before_today_sql("valid_customers"))}
            ) AS customer_changed
        FROM valid_orders
    )
    SELECT {month_start_sql("order_date")} AS month_start,
        count(DISTINCT coalesce(order_id::varchar, '')) FILTER (order_changed) AS changed_orders,
        count(DISTINCT customer_id) FILTER (customer_changed) AS changed_customers
    FROM flagged WHERE order_changed OR customer_changed GROUP BY 1
"""

LATEST_EVENT_VERSION = """
    SELECT event_id, ts, user_id, event_type, value, props FROM events
    QUALIFY row_number() OVER (
        PARTITION BY user_id, event_type
        ORDER BY ts DESC NULLS LAST, event_id DESC, value DESC NULLS LAST, props DESC NULLS LAST
    ) = 1
"""

FIRST_SEEN_DATE = f"""
    SELECT *, {day_parts("first_seen_date")}
    FROM (
        SELECT {CUSTOMER_COLUMNS},
            (min(updated_at) OVER (PARTITION BY customer_id))::date AS first_seen_date
        FROM raw_customers
    )
"""
