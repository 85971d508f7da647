"""Reference implementations of the reports in DuckDB SQL, used by the tests."""

from tierhouse.plans.sql import (
    CUSTOMERS,
    ORDERS,
    daily_sales,
    divide_half_up,
    latest_customers,
    latest_orders,
    mask_email_sql,
    month_start_sql,
)

_DAILY_SALES = f"""(
    SELECT * REPLACE (coalesce(revenue, 0) AS revenue) FROM ({daily_sales()})
    WHERE order_date IS NOT NULL
)"""

_KNOWN_ORDERS = f"""(
    SELECT customer_id, name, country, order_date, {month_start_sql("order_date")} AS month_start,
        amount, status_code
    FROM {ORDERS} JOIN {CUSTOMERS} USING (customer_id) WHERE order_date IS NOT NULL
)"""

_DATED_ORDERS = (
    "(SELECT * FROM raw_orders WHERE order_id IS NOT NULL AND updated_at IS NOT NULL)"
)

_CUSTOMER_VERSIONS = latest_customers(
    "(SELECT * FROM raw_customers WHERE updated_at IS NOT NULL)",
    per="customer_id, updated_at",
)

_STATUS_TRANSITIONS = f"""(
    WITH instants AS (
        SELECT order_id, updated_at, status_code, step
        FROM {_DATED_ORDERS} JOIN order_statuses ON status_code = upper(trim(status, ' '))
        QUALIFY row_number() OVER (
            PARTITION BY order_id, updated_at ORDER BY step DESC, status_code DESC
        ) = 1
    ),
    stays AS (
        SELECT * FROM instants
        QUALIFY status_code IS DISTINCT FROM
            lag(status_code) OVER (PARTITION BY order_id ORDER BY updated_at)
    )
    SELECT status_code AS from_status, lead(status_code) OVER w AS to_status,
        lead(step) OVER w < step AS is_backward,
        (epoch_us(lead(updated_at) OVER w) - epoch_us(updated_at)) / 3.6e9 AS duration
    FROM stays WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)
    QUALIFY to_status IS NOT NULL
)"""

REVENUE_TREND = f"""
    SELECT order_date, order_count, revenue, avg_basket, cancellation_pct
    FROM ({daily_sales()}) WHERE order_date >= DATE '2024-05-31'
"""

SALES_MOVING_TREND = f"""
    SELECT d.order_date, d.revenue,
        sum(d.revenue) OVER (ORDER BY d.order_date RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7d,
        sum(d.revenue) OVER (ORDER BY d.order_date RANGE INTERVAL 27 DAY PRECEDING) AS revenue_28d,
        sum(d.revenue) OVER (PARTITION BY {month_start_sql("d.order_date")} ORDER BY d.order_date)
            AS month_to_date,
        ago.revenue AS year_ago_revenue,
        CASE WHEN ago.revenue > 0
            THEN (d.revenue - ago.revenue)::double * 100 / ago.revenue::double
        END AS growth_pct
    FROM {_DAILY_SALES} d LEFT JOIN {_DAILY_SALES} ago ON ago.order_date = d.order_date - 364
"""

DAILY_SALES_ANOMALIES = f"""
    WITH metrics AS (
        SELECT order_date,
            unnest(['order_count', 'revenue', 'cancellation_pct']) AS metric,
            unnest([order_count::double, revenue::double, cancellation_pct::double]) AS observed
        FROM {_DAILY_SALES}
    )
    SELECT d.order_date, metric, d.observed, avg(past.observed) AS expected,
        (d.observed - expected) / stddev_samp(past.observed) AS z_score
    FROM metrics d JOIN metrics past USING (metric)
    WHERE d.order_date - past.order_date IN (7, 14, 21, 28, 35, 42, 49, 56, 63, 70, 77, 84)
    GROUP BY 1, 2, 3
    HAVING count(*) >= 8 AND count(DISTINCT past.observed) > 1 AND round(abs(z_score), 6) > 3
"""

TOP_CUSTOMERS_BY_COUNTRY = f"""
    SELECT month_start, country,
        (row_number() OVER (w ORDER BY revenue DESC, customer_id))::int AS position,
        customer_id, name AS customer_name, revenue,
        CASE WHEN sum(revenue) OVER w > 0
            THEN revenue::double * 100 / (sum(revenue) OVER w)::double
        END AS share_pct
    FROM (
        SELECT month_start, country, customer_id, name, sum(amount) AS revenue
        FROM {_KNOWN_ORDERS} WHERE amount IS NOT NULL GROUP BY ALL
    )
    WINDOW w AS (PARTITION BY month_start, country)
    QUALIFY position <= 10
"""

COUNTRY_SALES_ROLLUP = f"""
    SELECT
        ['country_month', 'country', 'month', 'total'][1 + grouping(country, month_start)] AS level,
        country, month_start, count(*) AS order_count,
        count(DISTINCT customer_id) AS customer_count, sum(amount) AS revenue,
        count(*) FILTER (status_code = 'ANNULE') AS cancelled_count
    FROM {_KNOWN_ORDERS} GROUP BY CUBE (country, month_start) HAVING count(*) > 0
"""

SALES_BY_COUNTRY_AT_ORDER_TIME = f"""
    WITH placed AS (
        SELECT order_id, order_date, amount,
            CASE WHEN min(v.updated_at)::date <= order_date
                THEN arg_max_null(country, v.updated_at) FILTER (v.updated_at::date <= order_date)
                ELSE arg_min_null(country, v.updated_at)
            END AS at_order,
            arg_max_null(country, v.updated_at) AS at_present
        FROM {ORDERS} JOIN {_CUSTOMER_VERSIONS} v USING (customer_id)
        WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
    )
    SELECT {month_start_sql("order_date")} AS month_start, at_order AS country,
        count(*) AS order_count, sum(amount) AS revenue,
        count(*) FILTER (at_order IS DISTINCT FROM at_present) AS moved_orders
    FROM placed GROUP BY 1, 2
"""

REVENUE_RESTATEMENT = f"""
    WITH states AS (
        SELECT {month_start_sql("order_date")} AS order_month, {month_start_sql("updated_at")} AS change_month,
            coalesce(amount, 0) AS amount, order_id
        FROM {latest_orders(_DATED_ORDERS, per="order_id, " + month_start_sql("updated_at"))}
    ),
    entries AS (
        SELECT order_month, change_month, 1 AS orders, amount FROM states
        UNION ALL
        SELECT lag(order_month) OVER w, change_month, -1, -lag(amount) OVER w
        FROM states WINDOW w AS (PARTITION BY order_id ORDER BY change_month)
        QUALIFY row_number() OVER w > 1
    )
    SELECT order_month, change_month, sum(orders)::bigint AS net_orders, sum(amount) AS net_revenue
    FROM entries GROUP BY 1, 2
"""

STATUS_TRANSITION_TIMES = f"""
    SELECT from_status, to_status, count(*) AS move_count, avg(duration) AS mean_hours,
        median(duration) AS median_hours, is_backward
    FROM {_STATUS_TRANSITIONS} GROUP BY ALL
"""

# Runs the Markov chain for 500 steps, leaving a residual probability far below the test tolerance.
ORDER_OUTCOME_PROBABILITIES = f"""
    WITH RECURSIVE chances AS MATERIALIZED (
        SELECT from_status, to_status,
            count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS chance
        FROM {_STATUS_TRANSITIONS}
        WHERE from_status IN (SELECT status_code FROM order_statuses WHERE NOT is_terminal)
        GROUP BY 1, 2
    ),
    walks(origin, reached, mass, length) AS (
        SELECT status_code, status_code, 1::double, 0 FROM order_statuses
        UNION ALL
        SELECT origin, to_status, sum(mass * chance), length + 1
        FROM walks JOIN chances ON from_status = reached WHERE length < 500 GROUP BY ALL
    )
    SELECT a.status_code AS from_status, b.status_code AS outcome,
        coalesce(sum(mass), 0) AS probability
    FROM order_statuses a JOIN order_statuses b ON b.is_terminal AND NOT a.is_terminal
    LEFT JOIN walks ON origin = a.status_code AND reached = b.status_code
    GROUP BY 1, 2
"""

OPEN_ORDER_BACKLOG = f"""
    WITH states AS (
        SELECT status_code, amount, updated_at::date AS since,
            lead(updated_at::date, 1, 'infinity') OVER (PARTITION BY order_id ORDER BY updated_at)
                AS replaced_on
        FROM {latest_orders(_DATED_ORDERS, per="order_id, updated_at")}
    )
    SELECT d::date AS as_of_date, status_code, count(*) AS open_orders,
        coalesce(sum(amount), 0) AS open_amount
    FROM states JOIN order_statuses USING (status_code)
    JOIN generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY) days(d)
        ON since <= d::date AND d::date < replaced_on
    WHERE NOT is_terminal GROUP BY 1, 2
"""

ACTIVE_CUSTOMERS = f"""
    SELECT customer_id, {mask_email_sql("email")} AS email_masked, country, updated_at FROM {CUSTOMERS}
    WHERE customer_id IN (
        SELECT customer_id FROM {ORDERS}
        WHERE order_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'
    )
"""

CUSTOMER_LOYALTY = f"""
    SELECT customer_id, count(*) AS order_count, count(DISTINCT month_start) AS active_months,
        sum(amount) AS revenue,
        {divide_half_up("revenue", "order_count")} AS avg_basket,
        {divide_half_up("order_count", "active_months")} AS orders_per_month,
        {divide_half_up("100 * count(*) FILTER (status_code = 'ANNULE')", "order_count")}
            AS cancellation_pct,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM {_KNOWN_ORDERS} GROUP BY 1
"""


def _rfm_score_sql(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::int"


CUSTOMER_RFM_SCORES = f"""
    SELECT *, {_rfm_score_sql("recency_days DESC")} AS recency_score,
        {_rfm_score_sql("order_count")} AS frequency_score, {_rfm_score_sql("revenue")} AS revenue_score
    FROM (
        SELECT customer_id, (DATE '2024-06-30' - max(order_date))::int AS recency_days,
            count(*) AS order_count, coalesce(sum(amount), 0) AS revenue
        FROM {_KNOWN_ORDERS} GROUP BY 1
    )
"""

COHORT_RETENTION = f"""
    WITH cohorts AS (
        SELECT customer_id, min(month_start) AS cohort_month,
            count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
        FROM {_KNOWN_ORDERS} GROUP BY 1
    )
    SELECT cohort_month, date_diff('month', cohort_month, month_start)::int AS months_since,
        cohort_size, count(DISTINCT customer_id) AS active_customers,
        {divide_half_up("100 * active_customers", "cohort_size")} AS retention_pct,
        coalesce(sum(amount), 0) AS revenue
    FROM {_KNOWN_ORDERS} JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3
"""

CUSTOMER_HISTORY_INTERVALS = f"""
    WITH openings AS (
        SELECT * FROM {_CUSTOMER_VERSIONS}
        QUALIFY [name, email, country] IS DISTINCT FROM
            lag([name, email, country]) OVER (PARTITION BY customer_id ORDER BY updated_at)
    )
    SELECT customer_id, (row_number() OVER w)::int AS version_number, name, email, country,
        updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
        valid_to IS NULL AS is_current
    FROM openings WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
"""

DUPLICATE_CUSTOMER_CLUSTERS = """
    WITH RECURSIVE uses AS (
        SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address FROM raw_customers
        WHERE customer_id IS NOT NULL AND regexp_full_match(trim(email, ' '), '[^@]+@[^@]+')
    ),
    spokes AS (
        SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY address) AS b FROM uses
    ),
    links AS MATERIALIZED (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
    reach(customer_id, origin) AS (
        SELECT customer_id, customer_id FROM raw_customers WHERE customer_id IS NOT NULL
        UNION
        SELECT b, origin FROM reach JOIN links ON a = customer_id WHERE origin < b
    )
    SELECT customer_id, min(origin) AS cluster_id,
        count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reach GROUP BY 1
"""
