"""The sales ledger: aggregates of the current orders per date and customer, stored as deltas.

The ledger keeps the cost of a nightly run proportional to the changed data. A run deduplicates
only the orders of the affected (customer, date) keys, and appends the delta between their new
measures and the ledger's totals. Deltas are always computed against the stored rows, so a
duplicated or partially written entry is corrected.
"""

import logging
from collections.abc import Collection
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.cleanse import reject_incomplete
from tierhouse.operators.joins import having_keys
from tierhouse.operators.partitions import Grain, Period
from tierhouse.plans.gold import (
    CUSTOMER_DAY_KEYS,
    aggregate_customer_days,
    sum_by_customer_day,
)
from tierhouse.plans.silver import (
    REQUIRED_ORDER_COLUMNS,
    read_current_rows,
    latest_orders,
)
from tierhouse.plans.warehouse import (
    BRONZE_ORDERS,
    SALES_LEDGER,
    SILVER_ORDERS,
    Warehouse,
)
from tierhouse.scratch import cached
from tierhouse.sources.progress import (
    read_progress,
    commit_progress,
    unprocessed_partitions,
)

log = logging.getLogger(__name__)


class LedgerPosition(NamedTuple):
    """A ledger version: the id of its last rebuild (`edition`) and its latest `entry` number."""

    edition: str = ""
    entry: int = 0


def update_ledger(warehouse: Warehouse, rebuild: bool = False) -> LedgerPosition:
    """Update the ledger from the Silver partitions written since its last entry."""
    ledger = warehouse[SALES_LEDGER]
    silver = warehouse[SILVER_ORDERS]
    partition_stamps = silver.stamps()
    changed_days = unprocessed_partitions(ledger, {silver.name: partition_stamps})[
        silver.name
    ]
    position = LedgerPosition(*read_progress(ledger).get("position", ()))

    # A Silver rebuild may have removed orders, whose (customer, date) keys can no longer be found.
    if rebuild or changed_days >= partition_stamps.keys():
        log.info("%s: booking all orders", ledger.name)
        position = LedgerPosition(uuid4().hex)
        initial_totals = aggregate_customer_days(
            read_current_rows(silver, "order_id", latest_orders)
        )
        ledger.full_refresh(
            ledger.with_partitions(initial_totals.withColumn("entry", F.lit(0)))
        )
    elif changed_days:
        log.info(
            "%s: booking the changes of %d Silver days", ledger.name, len(changed_days)
        )
        position = position._replace(entry=position.entry + 1)
        _write_ledger_changes(warehouse, changed_days, position.entry)
    commit_progress(ledger, {silver.name: partition_stamps}, position=position)
    return position


def compute_net_balances(entries: DataFrame) -> DataFrame:
    """Sum ledger entries per customer and date, keeping the keys with at least one order.

    A customer's row count is bounded by the number of dates, so a single repartition by customer
    can be reused by downstream steps.
    """
    measures = entries.drop("entry", *Grain.MONTH.columns).repartition("customer_id")
    return sum_by_customer_day(measures).filter("order_count > 0")


def _write_ledger_changes(
    warehouse: Warehouse, days: Collection[Period], entry: int
) -> None:
    ledger = warehouse[SALES_LEDGER]
    silver = warehouse[SILVER_ORDERS]
    versions = silver.read()
    silver_rows = having_keys(versions, silver.read(days).select("order_id"))
    # Overwriting a partition drops its superseded versions from Silver. Bronze still has them.
    bronze_rows = reject_incomplete(
        warehouse[BRONZE_ORDERS].read(days), REQUIRED_ORDER_COLUMNS
    )
    keys = silver_rows.select(*CUSTOMER_DAY_KEYS).union(
        bronze_rows.select(*CUSTOMER_DAY_KEYS)
    )
    with cached(keys.distinct()) as affected_keys:
        filter_affected = partial(
            having_keys, keys=affected_keys, count=affected_keys.count()
        )
        with cached(filter_affected(versions).select("order_id")) as candidate_ids:
            new_totals = aggregate_customer_days(
                latest_orders(having_keys(versions, candidate_ids))
            )
            measures = [
                name for name in new_totals.columns if name not in CUSTOMER_DAY_KEYS
            ]
            reversals = ledger.read().selectExpr(
                *CUSTOMER_DAY_KEYS, *(f"-{name}" for name in measures)
            )
            deltas = sum_by_customer_day(filter_affected(new_totals.union(reversals)))
            nonzero_deltas = deltas.filter(
                " OR ".join(f"{name} != 0" for name in measures)
            )
            ledger.append(
                ledger.with_partitions(nonzero_deltas.withColumn("entry", F.lit(entry)))
            )
