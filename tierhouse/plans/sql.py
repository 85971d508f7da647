"""Reference DuckDB SQL over the landing tables, used by the tests to verify each load.

The functions and the first constants are building blocks shared with the other packages' SQL.
"""

from collections.abc import Callable

PARSED_AMOUNT = r"""
    CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    THEN try_cast(amount AS decimal(18,2)) END
"""
ACCEPTED = "customer_id IS NOT NULL AND amount IS NOT NULL"
ORDER_COLUMNS = "order_id, customer_id, order_date, amount, status, updated_at"
CUSTOMER_COLUMNS = "customer_id, name, email, country, updated_at"


def month_start_sql(column: str) -> str:
    """Return SQL that truncates `column` to the first day of its month."""
    return f"date_trunc('month', {column})::date"


def month_parts(column: str) -> str:
    """Return SQL that extracts `year` and `month` from `column`."""
    return f"year({column})::int AS year, month({column})::int AS month"


def day_parts(column: str) -> str:
    """Return SQL that extracts `year`, `month` and `day` from `column`."""
    return f"{month_parts(column)}, day({column})::int AS day"


def divide_half_up(numerator: str, denominator: str, places: int = 2) -> str:
    """Return SQL that divides two values and rounds half up, using integer arithmetic.

    Both operands must have at most 2 decimal places.
    """
    dividend = f"(({numerator}) * 100)::hugeint * {10**places}"
    divisor = f"nullif((({denominator}) * 100)::hugeint, 0)"
    magnitude = f"((2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"((sign({dividend}) * sign({divisor}) * {magnitude})::decimal(30,0) * {10**-places:.{places}f})"


def mask_email_sql(email: str) -> str:
    """Return SQL that masks a cleaned email by hashing its local part."""
    return f"md5(string_split({email}, '@')[1]) || '@' || string_split({email}, '@')[2]"


def order_versions(source: str = "raw_orders") -> str:
    """Return a subquery for all valid order versions, cleaned."""
    return f"""(
        SELECT * REPLACE ({PARSED_AMOUNT} AS amount), upper(trim(status, ' ')) AS status_code
        FROM (SELECT * FROM {source} WHERE {ACCEPTED})
    )"""


def latest_orders(source: str = "raw_orders", per: str = "order_id") -> str:
    """Return a subquery for the latest cleaned version of each order."""
    return f"""(
        SELECT * FROM {order_versions(source)}
        QUALIFY row_number() OVER (
            PARTITION BY {per}
            ORDER BY updated_at DESC NULLS LAST, customer_id DESC, order_date DESC NULLS LAST,
                amount DESC NULLS LAST, status_code DESC NULLS LAST, status DESC
        ) = 1
    )"""


def latest_customers(source: str = "raw_customers", per: str = "customer_id") -> str:
    """Return a subquery for the latest cleaned version of each customer."""
    return f"""(
        SELECT * FROM (
            SELECT * REPLACE (
                upper(trim(name, ' ')) AS name,
                lower(trim(email, ' ')) AS email,
                upper(trim(country, ' ')) AS country
            )
            FROM {source} WHERE customer_id IS NOT NULL
        )
        QUALIFY row_number() OVER (
            PARTITION BY {per}
            ORDER BY updated_at DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
                country DESC NULLS LAST
        ) = 1
    )"""


ORDERS = latest_orders()
CUSTOMERS = latest_customers()


def daily_sales(orders: str = ORDERS) -> str:
    """Return a query that aggregates deduplicated orders into daily sales metrics."""
    return f"""
        SELECT order_date,
            count(*) AS order_count,
            count(DISTINCT customer_id) AS customer_count,
            sum(amount) AS revenue,
            {divide_half_up("sum(amount)", "count(amount)")} AS avg_basket,
            sum(CASE WHEN status_code = 'VALIDE' THEN amount ELSE 0 END) AS validated_revenue,
            count(*) FILTER (status_code = 'ANNULE') AS cancelled_count,
            {divide_half_up("100 * cancelled_count", "order_count")} AS cancellation_pct
        FROM {orders} GROUP BY order_date
    """


def customer_monthly(orders: str = ORDERS, customers: str = CUSTOMERS) -> str:
    """Return a query for monthly customer metrics over deduplicated orders and customers."""
    return f"""
        SELECT customer_id, name AS customer_name, country, {month_start_sql("order_date")} AS month_start,
            count(*) AS order_count,
            sum(amount) AS revenue,
            {divide_half_up("sum(amount)", "count(amount)")} AS avg_basket,
            min(order_date) AS first_order_date,
            max(order_date) AS last_order_date,
            count(*) FILTER (status_code = 'ANNULE') AS cancelled_count
        FROM {orders} JOIN {customers} USING (customer_id) GROUP BY 1, 2, 3, 4
    """


def cutoff(table: str, lookback: int = 3, column: str = "updated_at") -> str:
    """Return a scalar subquery for the high-water mark date of `table` minus `lookback` days."""
    return f"(SELECT coalesce(max({column})::date, DATE '1900-01-01') - {lookback} FROM {table})"


def _nightly_bronze_ctes(source: str, name: str, last_lookback: int = 3) -> str:
    """Return CTEs `<name>_1` to `<name>_3`: a Bronze table after each nightly run."""

    def build_run_cte(run_number: int, landed_filter: str, lookback: int) -> str:
        previous_cte = f"{name}_{run_number - 1}"
        reload_filter = f"updated_at >= {cutoff(previous_cte, lookback)}"
        return f"""{name}_{run_number} AS (
            SELECT * FROM {previous_cte} WHERE ({reload_filter}) IS NOT TRUE
            UNION ALL SELECT *, 'run_{run_number}' FROM {source} WHERE {landed_filter} AND {reload_filter}
        )"""

    return f"""
        {name}_1 AS (
            SELECT *, 'run_1' AS _run_id FROM {source} WHERE landed_at < DATE '2024-06-29'
        ),
        {build_run_cte(2, "landed_at < DATE '2024-06-30'", 3)},
        {build_run_cte(3, "true", last_lookback)}
    """


def _partition_overwrite_ctes(
    initial_query: str, increments: dict[int, str], partition_expr: str
) -> str:
    """Return CTEs `stored_<n>`: a table after each nightly run's partition overwrite."""
    ctes = [f"stored_1 AS ({initial_query})"]
    for night, query in increments.items():
        ctes.append(f"""
            new_{night} AS ({query}),
            stored_{night} AS (
                SELECT * FROM stored_{night - 1}
                WHERE ({partition_expr} IN (SELECT {partition_expr} FROM new_{night})) IS NOT TRUE
                UNION ALL SELECT * FROM new_{night}
            )
        """)
    return ", ".join(ctes)


NIGHTS = f"""
    {_nightly_bronze_ctes("raw_orders", "orders")}, {_nightly_bronze_ctes("raw_customers", "customers")}
"""


def nightly_silver_ctes(bronze: str, deduplicate: Callable[[str], str]) -> str:
    """Return CTEs `stored_<n>`: a Silver table after each run in `NIGHTS`."""

    def build_increment_query(night: int) -> str:
        start_date = cutoff(f"stored_{night - 1}")
        return deduplicate(
            f"(SELECT * FROM {bronze}_{night} WHERE updated_at >= {start_date})"
        )

    return _partition_overwrite_ctes(
        deduplicate(f"{bronze}_1"),
        {n: build_increment_query(n) for n in (2, 3)},
        "updated_at::date",
    )


def _nightly_open_month_ctes(
    build_metrics_query: Callable[[int], str], column: str
) -> str:
    def build_run_query(night: int) -> str:
        return f"SELECT *, {night} AS run_number FROM ({build_metrics_query(night)})"

    def build_increment_query(night: int) -> str:
        start_date = month_start_sql(cutoff(f"stored_{night - 1}", column=column))
        return f"{build_run_query(night)} WHERE {column} >= {start_date}"

    return _partition_overwrite_ctes(
        build_run_query(1),
        {n: build_increment_query(n) for n in (2, 3)},
        month_start_sql(column),
    )


def _daily_sales_after_run(night: int) -> str:
    return daily_sales(latest_orders(f"orders_{night}"))


def _customer_monthly_after_run(night: int) -> str:
    return customer_monthly(
        latest_orders(f"orders_{night}"), latest_customers(f"customers_{night}")
    )


_SILVER_CUSTOMER_COLUMNS = f"""
    customer_id, name, email, {mask_email_sql("email")} AS email_masked, country, updated_at,
    {day_parts("updated_at")}
"""


def full_load_sql(
    orders: str = "raw_orders", customers: str = "raw_customers"
) -> dict[str, str]:
    """Return each table's full-load query over the given raw sources, keyed by table name.

    The load timestamp and generated run id differ between runs, so the queries omit them.
    """
    partition_columns = day_parts("updated_at")
    current_orders = latest_orders(orders)
    current_customers = latest_customers(customers)
    daily_query = daily_sales(current_orders)
    monthly_query = customer_monthly(current_orders, current_customers)
    return {
        "bronze_orders": f"SELECT {ORDER_COLUMNS}, {partition_columns} FROM {orders}",
        "bronze_customers": f"SELECT {CUSTOMER_COLUMNS}, {partition_columns} FROM {customers}",
        "silver_orders": f"""
            SELECT order_id, customer_id, order_date, amount, status_code,
                coalesce(status_label, status) AS status_label, updated_at, {partition_columns}
            FROM {current_orders} LEFT JOIN order_statuses USING (status_code)
        """,
        "silver_customers": f"SELECT {_SILVER_CUSTOMER_COLUMNS} FROM {current_customers}",
        "gold_daily_sales": f"SELECT *, {month_parts('order_date')} FROM ({daily_query})",
        "gold_customer_monthly": f"SELECT *, {month_parts('month_start')} FROM ({monthly_query})",
    }


BRONZE_ORDERS = full_load_sql()["bronze_orders"]
BRONZE_CUSTOMERS = full_load_sql()["bronze_customers"]
SILVER_ORDERS = full_load_sql()["silver_orders"]
SILVER_CUSTOMERS = full_load_sql()["silver_customers"]
GOLD_DAILY_SALES = full_load_sql()["gold_daily_sales"]
GOLD_CUSTOMER_MONTHLY = full_load_sql()["gold_customer_monthly"]

FULL_REFRESH_BUILD = f"""
    SELECT table_name, year, month, count(*) AS row_count, sum(money) AS total
    FROM (
        SELECT 'silver_orders' AS table_name, year, month, amount AS money FROM ({SILVER_ORDERS})
        UNION ALL SELECT 'order_statuses', NULL, NULL, NULL FROM order_statuses
        UNION ALL SELECT 'bronze_orders', year, month, NULL FROM ({BRONZE_ORDERS})
        UNION ALL SELECT 'bronze_customers', year, month, NULL FROM ({BRONZE_CUSTOMERS})
        UNION ALL SELECT 'silver_customers', year, month, NULL FROM ({SILVER_CUSTOMERS})
        UNION ALL SELECT 'gold_daily_sales', year, month, revenue FROM ({GOLD_DAILY_SALES})
        UNION ALL
        SELECT 'gold_customer_monthly', year, month, revenue FROM ({GOLD_CUSTOMER_MONTHLY})
    )
    GROUP BY ALL
"""

PUBLISH_CATALOG_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{database}.{name}' AS qualified_name, '{kind}' AS kind, '{partition_columns}' AS partition_columns,
        count(*) AS row_count, '{name}' AS model
    FROM ({query})
    """
    for database, name, kind, partition_columns, query in (
        (
            "dev_referentiel",
            "order_statuses",
            "table",
            "",
            "SELECT * FROM order_statuses",
        ),
        ("dev_bronze", "bronze_orders", "table", "year,month,day", BRONZE_ORDERS),
        ("dev_bronze", "bronze_customers", "table", "year,month,day", BRONZE_CUSTOMERS),
        ("dev_silver", "silver_orders", "table", "year,month,day", SILVER_ORDERS),
        ("dev_silver", "silver_customers", "table", "year,month,day", SILVER_CUSTOMERS),
        ("dev_gold", "gold_daily_sales", "table", "year,month", GOLD_DAILY_SALES),
        (
            "dev_gold",
            "gold_customer_monthly",
            "table",
            "year,month",
            GOLD_CUSTOMER_MONTHLY,
        ),
        ("dev", "masked_customers", "view", "", SILVER_CUSTOMERS),
    )
)

NIGHTLY_INCREMENTAL_BUILD = f"WITH {NIGHTS} {_daily_sales_after_run(3)}"

RESTART_AFTER_STOP = f"WITH {NIGHTS} {_customer_monthly_after_run(3)}"

BRONZE_ORDERS_INCREMENTAL = f"""
    WITH {NIGHTS} SELECT {ORDER_COLUMNS}, _run_id, {day_parts("updated_at")} FROM orders_3
"""

BRONZE_CUSTOMERS_CATCH_UP = f"""
    WITH {_nightly_bronze_ctes("raw_customers", "customers", last_lookback=7)}
    SELECT {CUSTOMER_COLUMNS}, _run_id, {day_parts("updated_at")} FROM customers_3
"""

SILVER_ORDERS_INCREMENTAL = f"""
    WITH {NIGHTS}, {nightly_silver_ctes("orders", latest_orders)}
    SELECT order_id, customer_id, order_date, amount, status_code, updated_at,
        {day_parts("updated_at")}
    FROM stored_3
"""

SILVER_CUSTOMERS_INCREMENTAL = f"""
    WITH {NIGHTS}, {nightly_silver_ctes("customers", latest_customers)}
    SELECT {_SILVER_CUSTOMER_COLUMNS} FROM stored_3
"""

GOLD_DAILY_OPEN_MONTHS = f"""
    WITH {NIGHTS}, {_nightly_open_month_ctes(_daily_sales_after_run, "order_date")}
    SELECT order_date, order_count, revenue, cancelled_count, run_number FROM stored_3
"""

GOLD_MONTHLY_OPEN_MONTHS = f"""
    WITH {NIGHTS}, {_nightly_open_month_ctes(_customer_monthly_after_run, "month_start")}
    SELECT customer_id, customer_name, country, month_start, order_count, revenue FROM stored_3
"""

SILVER_UPSERT_BY_BUSINESS_DATE = f"""
    WITH {NIGHTS}
    SELECT order_id, customer_id, order_date, amount, status_code, updated_at,
        {day_parts("order_date")}
    FROM {latest_orders("orders_3")}
"""

SILVER_LAYER_REBUILD = f"""
    WITH {NIGHTS}
    SELECT table_name, {day_parts("updated_at")}, count(*) AS row_count
    FROM (
        SELECT 'silver_orders' AS table_name, updated_at FROM {latest_orders("orders_3")}
        UNION ALL SELECT 'silver_customers', updated_at FROM {latest_customers("customers_3")}
    )
    GROUP BY ALL
"""

ONBOARD_NEW_SOURCE = f"""
    WITH history AS (SELECT * FROM events WHERE ts < DATE '2024-01-21')
    SELECT event_id, ts, user_id, event_type, value, props,
        CASE WHEN ts >= {cutoff("history", column="ts")} THEN 'run_2' ELSE 'run_1' END AS _run_id,
        {day_parts("ts")}
    FROM events
"""

BACKFILL_MONTH = f"""
    SELECT {day_parts("updated_at")}, run_id,
        count(*) AS row_count, count(DISTINCT order_id) AS order_count
    FROM (
        SELECT *, CASE
            WHEN {month_start_sql("updated_at")} = DATE '2024-03-01' THEN 'backfill'
            WHEN landed_at < DATE '2024-04-01' THEN 'first'
        END AS run_id
        FROM raw_orders
    )
    WHERE run_id IS NOT NULL GROUP BY ALL
"""

_BACKFILLED = f"""(
    SELECT * FROM raw_orders
    WHERE landed_at < DATE '2024-04-01' OR {month_start_sql("updated_at")} = DATE '2024-03-01'
)"""

BACKFILL_THROUGH_GOLD = daily_sales(latest_orders(_BACKFILLED))

BRONZE_ORDERS_WITH_HORIZON = f"""
    WITH trusted AS (
        SELECT * FROM raw_orders
        WHERE landed_at < TIMESTAMP '2024-06-30 21:00' AND updated_at::date <= DATE '2024-06-30'
    )
    SELECT {ORDER_COLUMNS}, _run_id, {day_parts("updated_at")}
    FROM (
        SELECT *, CASE
            WHEN updated_at >= {cutoff("trusted")} THEN 'night'
            WHEN landed_at < TIMESTAMP '2024-06-30 21:00' THEN 'evening'
        END AS _run_id
        FROM raw_orders
    )
    WHERE _run_id IS NOT NULL
"""

SILVER_SUPERSEDED_VERSIONS = f"""
    SELECT updated_at::date AS stored_on, count(*) AS row_count,
        count(*) FILTER (place > 1) AS superseded_rows,
        {divide_half_up("100 * superseded_rows", "row_count")} AS superseded_pct
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST) AS place
        FROM ({SILVER_ORDERS_INCREMENTAL})
    )
    GROUP BY 1
"""
