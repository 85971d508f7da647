"""Warehouse table definitions.

The tables use three time columns. `order_date` is the business date, by which Gold is aggregated.
`updated_at` orders the versions of a key, drives incremental loads and partitions Bronze and
Silver. `_loaded_at` is for auditing only.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import SparkSession

from tierhouse.operators.partitions import Grain
from tierhouse.plans.resume import read_resume_marker
from tierhouse.scratch import new_scratch_path
from tierhouse.sources.table import Table, TableSpec

_AUDIT_COLUMNS_DDL = """
    _loaded_at timestamp_ntz COMMENT 'When the row was loaded into Bronze',
    _run_id string COMMENT 'The run that loaded the row into Bronze'
"""


def bronze_table(
    name: str,
    columns_ddl: str,
    time_column: str = "updated_at",
    grain: Grain = Grain.DAY,
    description: str = "",
) -> TableSpec:
    """Build a Bronze table spec from the given source columns plus the audit columns."""
    return TableSpec(
        name,
        f"{columns_ddl}, {_AUDIT_COLUMNS_DDL}",
        "bronze",
        time_column,
        grain,
        description,
    )


ORDER_STATUSES = TableSpec(
    "order_statuses",
    """
    status_code string COMMENT 'Unique, in upper case',
    status_label string COMMENT 'Text for reports',
    is_terminal boolean COMMENT 'Whether the status is meant to close an order',
    step int COMMENT 'Position in the usual course of an order'
    """,
    layer="referentiel",
    description="The hand-kept list of order statuses",
)

BRONZE_ORDERS = bronze_table(
    "bronze_orders",
    """
    order_id bigint COMMENT 'Repeats for every version of an order',
    customer_id bigint COMMENT 'The buyer; may be null or unknown',
    order_date date COMMENT 'Business date of the order',
    amount string COMMENT 'Euros before tax, as delivered',
    status string COMMENT 'Status code, as delivered',
    updated_at timestamp_ntz COMMENT 'When the source changed the order'
    """,
    description="Every delivered order version, unchanged",
)

BRONZE_CUSTOMERS = bronze_table(
    "bronze_customers",
    """
    customer_id bigint COMMENT 'Repeats for every version of a customer',
    name string COMMENT 'Name, as delivered; personal data',
    email string COMMENT 'Email, as delivered; personal data',
    country string COMMENT 'Country code or label, as delivered',
    updated_at timestamp_ntz COMMENT 'When the source changed the customer'
    """,
    description="Every delivered customer version, unchanged",
)

SILVER_ORDERS = TableSpec(
    "silver_orders",
    f"""
    order_id bigint COMMENT 'Unique within a day, not across the table',
    customer_id bigint COMMENT 'The buyer; never null, may be unknown',
    order_date date COMMENT 'Business date of the order',
    amount decimal(18,2) COMMENT 'Euros before tax; null if the delivered text was unreadable',
    status_code string COMMENT 'Trimmed, upper-case status',
    status_label string COMMENT 'Label from the status list, else the delivered status',
    updated_at timestamp_ntz COMMENT 'The greatest marks the current version',
    {_AUDIT_COLUMNS_DDL}
    """,
    layer="silver",
    time_column="updated_at",
    description="Cleaned orders; superseded versions stay in their day until a full refresh",
)

SILVER_CUSTOMERS = TableSpec(
    "silver_customers",
    f"""
    customer_id bigint COMMENT 'Unique within a day, not across the table',
    name string COMMENT 'Trimmed, upper-case name; personal data',
    email string COMMENT 'Trimmed, lower-case email; personal data',
    email_masked string COMMENT 'The email with its local part hashed',
    country string COMMENT 'Trimmed, upper-case country code or label',
    updated_at timestamp_ntz COMMENT 'The greatest marks the current version',
    {_AUDIT_COLUMNS_DDL}
    """,
    layer="silver",
    time_column="updated_at",
    description="Cleaned customers; superseded versions stay in their day until a full refresh",
)

GOLD_DAILY_SALES = TableSpec(
    "gold_daily_sales",
    """
    order_date date COMMENT 'Business date',
    order_count bigint COMMENT 'Orders of all statuses',
    customer_count bigint COMMENT 'Distinct buyers; cannot be added across days',
    revenue decimal(28,2) COMMENT 'Euros before tax, cancelled orders included',
    avg_basket decimal(18,2) COMMENT 'Mean of the readable amounts',
    validated_revenue decimal(28,2) COMMENT 'Revenue of the orders now in the validated status',
    cancelled_count bigint COMMENT 'Cancelled orders; returns do not count',
    cancellation_pct decimal(5,2) COMMENT 'Cancelled orders per 100 orders',
    _loaded_at timestamp_ntz COMMENT 'When the row was last computed'
    """,
    layer="gold",
    time_column="order_date",
    grain=Grain.MONTH,
    description="Sales per order date, counting each order once in its latest state",
)

GOLD_CUSTOMER_MONTHLY = TableSpec(
    "gold_customer_monthly",
    """
    customer_id bigint COMMENT 'A known customer',
    customer_name string COMMENT 'Current name; personal data',
    country string COMMENT 'Current country, not the one at order time',
    month_start date COMMENT 'First day of the order month',
    order_count bigint COMMENT 'Orders of all statuses',
    revenue decimal(28,2) COMMENT 'Euros before tax, cancelled orders included',
    avg_basket decimal(18,2) COMMENT 'Mean of the readable amounts',
    first_order_date date COMMENT 'Earliest order date in the month',
    last_order_date date COMMENT 'Latest order date in the month',
    cancelled_count bigint COMMENT 'Cancelled orders; returns do not count',
    _loaded_at timestamp_ntz COMMENT 'When the row was last computed'
    """,
    layer="gold",
    time_column="month_start",
    grain=Grain.MONTH,
    description="Sales per known customer and order month",
)

# Tables in build order, each mapped to its upstream dependencies.
TABLE_DEPENDENCIES = {
    ORDER_STATUSES: (),
    BRONZE_ORDERS: (),
    BRONZE_CUSTOMERS: (),
    SILVER_ORDERS: (BRONZE_ORDERS, ORDER_STATUSES),
    SILVER_CUSTOMERS: (BRONZE_CUSTOMERS,),
    GOLD_DAILY_SALES: (SILVER_ORDERS,),
    GOLD_CUSTOMER_MONTHLY: (SILVER_ORDERS, SILVER_CUSTOMERS),
}
TABLES = {spec.name: spec for spec in TABLE_DEPENDENCIES}
LAYERS = tuple(dict.fromkeys(spec.layer for spec in TABLE_DEPENDENCIES))
# The monetary column used to reconcile each table.
MONEY_COLUMNS = {
    SILVER_ORDERS: "amount",
    GOLD_DAILY_SALES: "revenue",
    GOLD_CUSTOMER_MONTHLY: "revenue",
}

SALES_LEDGER = TableSpec(
    "sales_ledger",
    "order_date date, customer_id bigint, order_count bigint, revenue decimal(28,2),"
    " revenue_terms bigint, validated_revenue decimal(28,2), validated_revenue_terms bigint,"
    " cancelled_count bigint, buyers bigint, entry int",
    layer="state",
    time_column="order_date",
    grain=Grain.MONTH,
    description="Signed sales per date and customer, which both Gold tables are summed from",
)

# Alternatives to the Silver tables with one row per key, maintained by upserts. Readers do not need
# to deduplicate, but every late correction rewrites an old partition.
CURRENT_ORDERS = TableSpec(
    "current_orders",
    "order_id bigint, customer_id bigint, order_date date, amount decimal(18,2),"
    " status_code string, updated_at timestamp_ntz",
    layer="silver",
    time_column="order_date",
    description="The latest version of each order, by order date",
)

CURRENT_CUSTOMERS = TableSpec(
    "current_customers",
    "customer_id bigint, name string, email string, country string, updated_at timestamp_ntz",
    layer="silver",
    time_column="updated_at",
    grain=Grain.MONTH,
    description="The latest version of each customer",
)


@dataclass(frozen=True)
class Warehouse:
    """The warehouse tables stored under one root directory.

    `protected` names tables that are loaded incrementally even during a full refresh.
    """

    spark: SparkSession
    root: str
    protected: Collection[str] = ()

    def __post_init__(self) -> None:
        partitioned = {name for name, spec in TABLES.items() if spec.partition_columns}
        if unknown := set(self.protected) - partitioned:
            raise ValueError(
                f"cannot protect {sorted(unknown)}; choose from {sorted(partitioned)}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec.name in self.protected:
            spec = replace(spec, protected=True)
        return spec.under(self.spark, self.root)

    def require(self, specs: Collection[TableSpec]) -> None:
        """Raise `FileNotFoundError` if any given table is missing or has an unfinished load."""
        tables = (self[spec] for spec in specs)
        missing = [
            table.name
            for table in tables
            if not table.exists() or read_resume_marker(table)
        ]
        if missing:
            raise FileNotFoundError(
                f"build {', '.join(sorted(missing))} under {self.root} first"
            )
