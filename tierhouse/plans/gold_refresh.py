"""Detect and recompute stale Gold rows."""

import logging
from collections.abc import Collection, Sequence
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import month_start
from tierhouse.operators.incremental import collect_distinct_months
from tierhouse.operators.joins import having_keys
from tierhouse.operators.partitions import Period
from tierhouse.plans.gold import (
    add_gold_columns,
    aggregate_customer_days,
    daily_totals,
    aggregate_monthly_totals,
)
from tierhouse.plans.ledger import LedgerPosition, compute_net_balances, update_ledger
from tierhouse.plans.resume import load, loading, get_resume_point, read_resume_marker
from tierhouse.plans.silver import (
    read_current_rows,
    latest_customers,
    latest_orders,
    get_latest_matching_orders,
)
from tierhouse.plans.warehouse import (
    GOLD_DAILY_SALES,
    SALES_LEDGER,
    SILVER_CUSTOMERS,
    SILVER_ORDERS,
    Warehouse,
)
from tierhouse.run import RunContext
from tierhouse.scratch import cached
from tierhouse.session import run_concurrently
from tierhouse.sources.layout import IN_PLACE, mark_large_files
from tierhouse.sources.progress import (
    update_progress,
    read_progress,
    commit_progress,
    unprocessed_partitions,
)
from tierhouse.sources.table import TableSpec

log = logging.getLogger(__name__)


class GoldScope(StrEnum):
    """Which months an incremental run recomputes."""

    CHANGED_MONTHS = "changed_months"
    OPEN_MONTHS = "open_months"


def refresh_gold(
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    run: RunContext,
    scope: GoldScope = GoldScope.CHANGED_MONTHS,
) -> None:
    """Refresh Gold tables from the stored Silver tables.

    `CHANGED_MONTHS` corrects every month affected by a changed order or customer, however old, so
    the result matches a full refresh. `OPEN_MONTHS` recomputes only the latest months and leaves
    closed months as published.
    """
    if GoldScope(scope) is GoldScope.OPEN_MONTHS:
        run_concurrently(
            warehouse.spark, partial(_refresh_open_months, warehouse, run), specs
        )
    else:
        position = update_ledger(warehouse, rebuild=run.full_refresh)
        run_concurrently(
            warehouse.spark,
            partial(_apply_ledger_changes, warehouse, run, position),
            specs,
        )


def _build_gold_rows(
    warehouse: Warehouse,
    run: RunContext,
    spec: TableSpec,
    days: DataFrame,
    corrected: bool = True,
) -> DataFrame:
    """Build Gold rows from customer-day measures.

    `corrected` indicates that `days` includes signed correction entries, which must be netted.
    """
    if spec == GOLD_DAILY_SALES:
        metrics = daily_totals(days)
    else:
        customers = read_current_rows(
            warehouse[SILVER_CUSTOMERS], "customer_id", latest_customers
        )
        net_measures = (
            compute_net_balances(days) if corrected else days.repartition("customer_id")
        )
        metrics = aggregate_monthly_totals(net_measures, customers)
    return add_gold_columns(metrics, spec.time_column, run)


def _refresh_open_months(
    warehouse: Warehouse, run: RunContext, spec: TableSpec
) -> None:
    table = warehouse[spec]
    silver_table = warehouse[SILVER_ORDERS]
    cutoff_date = get_resume_point(table, run)
    if cutoff_date is None:
        orders = read_current_rows(silver_table, "order_id", latest_orders)
    else:
        orders = get_latest_matching_orders(
            silver_table.read(), F.col("order_date") >= cutoff_date
        )
        # Reset the position: open and closed months will no longer reflect the same ledger state.
        update_progress(table, position=LedgerPosition())
    gold_df = _build_gold_rows(
        warehouse, run, spec, aggregate_customer_days(orders), corrected=False
    )
    load(table, gold_df, cutoff_date)


def _apply_ledger_changes(
    warehouse: Warehouse, run: RunContext, position: LedgerPosition, spec: TableSpec
) -> None:
    """Apply unprocessed ledger entries and customer changes to a Gold table."""
    table = warehouse[spec]
    ledger = warehouse[SALES_LEDGER]
    last_position = LedgerPosition(*read_progress(table).get("position", ()))
    partition_versions = (
        {} if spec == GOLD_DAILY_SALES else warehouse[SILVER_CUSTOMERS].stamps()
    )
    input_versions = {SILVER_CUSTOMERS.name: partition_versions}
    changed_days = unprocessed_partitions(table, input_versions)[SILVER_CUSTOMERS.name]
    # A customer table rebuild may have deleted keys, which cannot be detected incrementally.
    customers_rebuilt = changed_days and changed_days >= partition_versions.keys()
    needs_rebuild = (
        last_position.edition != position.edition
        or customers_rebuilt
        or read_resume_marker(table)
    )

    entries = ledger.read()
    new_entries = entries.filter(F.col("entry") > last_position.entry)
    with loading(table):
        if needs_rebuild:
            log.info("%s: computing every month", spec.name)
            gold_df = _build_gold_rows(
                warehouse, run, spec, entries, corrected=position.entry > 0
            )
            if table.spec.protected:
                table.overwrite_partitions(gold_df, covering=table.periods())
            else:
                table.full_refresh(gold_df)
        elif spec != GOLD_DAILY_SALES:
            _recompute_changed_customers(
                warehouse, run, spec, new_entries, changed_days
            )
        elif months := collect_distinct_months(new_entries, "order_date"):
            log.info("%s: recomputing %d months", spec.name, len(months))
            gold_df = _build_gold_rows(warehouse, run, spec, ledger.read(months))
            table.overwrite_partitions(gold_df, covering=months)
        commit_progress(table, input_versions, position=position)


def _recompute_changed_customers(
    warehouse: Warehouse,
    run: RunContext,
    spec: TableSpec,
    new_entries: DataFrame,
    days: Collection[Period],
) -> None:
    """Recompute customers with new ledger entries or a version in the Silver partitions `days`.

    Other rows in the affected months are rewritten unchanged, and shuffled only to compact
    small files.
    """
    table = warehouse[spec]
    ledger = warehouse[SALES_LEDGER]
    customers = warehouse[SILVER_CUSTOMERS]
    updated_ids = customers.read(days).select("customer_id")
    with cached(
        new_entries.union(having_keys(ledger.read(), updated_ids))
    ) as affected_df:
        if month_counts := dict(
            affected_df.groupBy(month_start("order_date")).count().collect()
        ):
            months = set(month_counts)
            affected_ids = affected_df.select("customer_id")
            log.info("%s: correcting %d months", spec.name, len(months))
            filter_affected = partial(
                having_keys, keys=affected_ids, count=sum(month_counts.values())
            )
            metrics = aggregate_monthly_totals(
                compute_net_balances(filter_affected(ledger.read(months))),
                latest_customers(filter_affected(customers.read())),
            )
            unchanged_df = filter_affected(
                mark_large_files(table.read(months)), how="left_anti"
            )
            recomputed_df = add_gold_columns(metrics, spec.time_column, run).withColumn(
                IN_PLACE, F.lit(False)
            )
            table.overwrite_partitions(
                unchanged_df.unionByName(recomputed_df), covering=months
            )
