"""Incremental Gold updates from change streams, via deduplicated Silver tables.

Late and out-of-order records are always processed. If a micro-batch is replayed after a failure,
the Silver upsert is idempotent and Gold resumes from its own committed progress.
Each job must be the only writer to its warehouse.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierhouse.operators.incremental import changed_months, collect_distinct_months
from tierhouse.operators.partitions import Grain
from tierhouse.operators.stacking import union_with_label
from tierhouse.plans.gold import add_gold_columns, customer_monthly, daily_sales
from tierhouse.plans.silver import upsert_customers, upsert_orders
from tierhouse.plans.warehouse import (
    CURRENT_CUSTOMERS,
    CURRENT_ORDERS,
    GOLD_CUSTOMER_MONTHLY,
    GOLD_DAILY_SALES,
    Warehouse,
)
from tierhouse.run import RunContext
from tierhouse.session import run_concurrently
from tierhouse.sources.progress import commit_progress, unprocessed_partitions
from tierhouse.sources.table import Table
from tierhouse.streaming.sink import start

# Partitioned like Gold, so each rewritten partition maps to one Gold month to recompute.
ORDERS_BY_MONTH = replace(
    CURRENT_ORDERS, name="current_orders_by_month", grain=Grain.MONTH
)


def stream_daily_sales(
    orders: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update daily sales from a stream of raw orders."""
    writer = orders.writeStream.foreachBatch(
        lambda batch_df, _: update_daily_sales(batch_df, warehouse)
    )
    return start(writer, checkpoint, every)


def stream_customer_monthly(
    orders: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update monthly customer metrics from streams of raw orders and customers.

    The two streams run as one query, so that Gold has one writer and one checkpoint.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        update_customer_monthly(
            batch_df.filter("feed = 'orders'"),
            batch_df.filter("feed = 'customers'"),
            warehouse,
        )

    feeds = union_with_label({"orders": orders, "customers": customers}, "feed")
    return start(feeds.writeStream.foreachBatch(process_batch), checkpoint, every)


def update_daily_sales(orders: DataFrame, warehouse: Warehouse) -> None:
    """Upsert a batch of raw orders into Silver and refresh daily sales. Replays are idempotent."""
    silver_orders = warehouse[ORDERS_BY_MONTH]
    upsert_orders(orders, silver_orders)
    _recompute_changed_months(warehouse[GOLD_DAILY_SALES], silver_orders, daily_sales)


def update_customer_monthly(
    orders: DataFrame, customers: DataFrame, warehouse: Warehouse
) -> None:
    """Upsert raw orders and customers, then refresh Gold. Replays leave the metrics unchanged."""
    silver_orders = warehouse[ORDERS_BY_MONTH]
    silver_customers = warehouse[CURRENT_CUSTOMERS]
    upserts = partial(upsert_orders, orders, silver_orders), partial(
        upsert_customers, customers, silver_customers
    )
    run_concurrently(warehouse.spark, call, upserts)
    _recompute_changed_months(
        warehouse[GOLD_CUSTOMER_MONTHLY],
        silver_orders,
        lambda current_orders: customer_monthly(
            current_orders, silver_customers.read()
        ),
        changed_customers=customers.select("customer_id"),
    )


def _recompute_changed_months(
    gold: Table,
    silver: Table,
    aggregate: Callable[[DataFrame], DataFrame],
    changed_customers: DataFrame | None = None,
) -> None:
    """Recompute Gold for months rewritten in Silver or containing orders from changed customers."""
    partition_versions = silver.stamps()
    months = unprocessed_partitions(gold, {silver.name: partition_versions})[
        silver.name
    ]
    if changed_customers is not None and (
        unchanged_months := partition_versions.keys() - months
    ):
        affected_months = changed_months(
            silver.read(unchanged_months), "order_date", {"buyers": changed_customers}
        )
        months |= collect_distinct_months(affected_months, "month_start")
    if months:
        rows = add_gold_columns(
            aggregate(silver.read(months)), gold.spec.time_column, RunContext()
        )
        gold.overwrite_partitions(rows, covering=months)
        commit_progress(gold, {silver.name: partition_versions})
