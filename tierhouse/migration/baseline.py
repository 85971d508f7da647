"""Legacy system tables, used as the baseline for validating the warehouse (the candidate)."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tierhouse.sources.landing import Source

BASELINE_LOADS = Source(
    "baseline_loads",
    "load_id bigint, source_table string, loaded_at timestamp_ntz, row_count bigint",
)
BASELINE_ORDERS = Source("baseline_orders", "order_id bigint, date_partition date")
BASELINE_CUSTOMERS = Source(
    "baseline_customers", "customer_id bigint, date_partition date"
)
BASELINE_SALES = Source("baseline_sales", "date_ref date, revenue decimal(18,2)")


@dataclass(frozen=True)
class Baseline:
    """The legacy system's load log, order keys, customer keys and revenue postings."""

    loads: DataFrame
    orders: DataFrame
    customers: DataFrame
    sales: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Read all four baseline tables from `folder`."""
        sources = (BASELINE_LOADS, BASELINE_ORDERS, BASELINE_CUSTOMERS, BASELINE_SALES)
        return cls(*(source.read(spark, folder) for source in sources))
