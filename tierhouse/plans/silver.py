"""Silver: cleaned orders and customers.

Invalid rows are dropped before deduplication, so if the latest version of a record is invalid,
the previous valid version stays current.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.numbers import AMOUNT_TYPE
from tierhouse.functions.text import mask_email, normalize_email, normalize_text
from tierhouse.operators.cleanse import (
    AUDIT_COLUMNS,
    conform_types,
    enrich_lookup,
    reject_incomplete,
)
from tierhouse.operators.incremental import DEFAULT_WATERMARK
from tierhouse.operators.joins import having_keys
from tierhouse.operators.partitions import Period, add_day_partitions
from tierhouse.operators.versions import deduplicate_latest
from tierhouse.plans.resume import (
    FULL_LOAD,
    load,
    loading,
    should_full_refresh,
    get_resume_point,
    read_resume_marker,
)
from tierhouse.plans.warehouse import SILVER_CUSTOMERS, SILVER_ORDERS
from tierhouse.run import RunContext
from tierhouse.sources.progress import (
    update_progress,
    read_progress,
    commit_progress,
    unprocessed_partitions,
)
from tierhouse.sources.table import Table
from tierhouse.sources.upsert import upsert

REQUIRED_ORDER_COLUMNS = ("customer_id", "amount")

# The current version of a key is the one that sorts highest by these columns, left to right.
ORDER_RANKING = ("updated_at", "customer_id", "order_date", "amount", "status_code")
CUSTOMER_RANKING = ("updated_at", "name", "email", "country")


def filter_valid_orders(versions: DataFrame, strict: bool = False) -> DataFrame:
    """Drop raw order rows with a missing customer id or amount, and cast the amount.

    An unparseable amount becomes null. Its row is kept unless `strict` is set.
    """
    typed = conform_types(
        reject_incomplete(versions, REQUIRED_ORDER_COLUMNS), {"amount": AMOUNT_TYPE}
    )
    return reject_incomplete(typed, ["amount"]) if strict else typed


def clean_orders(versions: DataFrame) -> DataFrame:
    """Return all valid order versions with a normalised `status_code`."""
    return filter_valid_orders(versions).withColumn(
        "status_code", normalize_text("status")
    )


def clean_customers(versions: DataFrame) -> DataFrame:
    """Drop customer versions without an id, and normalise name, email and country."""
    return reject_incomplete(versions, ["customer_id"]).withColumns(
        {
            "name": normalize_text("name"),
            "email": normalize_email("email"),
            "country": normalize_text("country"),
        }
    )


def latest_orders(
    cleaned: DataFrame, through: str = "status_code", per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each order; `per` adds columns to the deduplication key.

    The result has the keys and the ranking columns up to and including `through`. Later ranking
    columns only break ties, so callers that do not need them avoid reading and shuffling them.
    """
    keys = ["order_id", *per]
    ranking_columns = ORDER_RANKING[: ORDER_RANKING.index(through) + 1]
    return deduplicate_latest(cleaned.select(*keys, *ranking_columns), keys)


def get_latest_matching_orders(cleaned: DataFrame, condition: Column) -> DataFrame:
    """Return the current orders that match `condition`.

    Only orders with at least one matching version are deduplicated. All of their versions must be
    ranked, since a non-matching one may be the latest.
    """
    candidates = having_keys(cleaned, cleaned.filter(condition).select("order_id"))
    return latest_orders(candidates).filter(condition)


def latest_customers(cleaned: DataFrame) -> DataFrame:
    """Return the latest version of each customer."""
    return deduplicate_latest(
        cleaned.select("customer_id", *CUSTOMER_RANKING), ["customer_id"]
    )


def deduplicate_customer_versions(cleaned: DataFrame) -> DataFrame:
    """Keep one version of each customer per non-null `updated_at`."""
    timestamped = reject_incomplete(cleaned, ["updated_at"]).select(
        "customer_id", *CUSTOMER_RANKING
    )
    return deduplicate_latest(
        timestamped, ["customer_id", "updated_at"], order_column="name"
    )


def current_orders(versions: DataFrame, through: str = "status_code") -> DataFrame:
    """Clean raw order rows and deduplicate them to one row per order."""
    return latest_orders(clean_orders(versions), through)


def current_customers(versions: DataFrame) -> DataFrame:
    """Clean raw customer rows and deduplicate them to one row per customer."""
    return latest_customers(clean_customers(versions))


def silver_orders(
    bronze: DataFrame, statuses: DataFrame, strict: bool = False
) -> DataFrame:
    """Transform Bronze orders into Silver rows: one version per order, with its status label."""
    enriched = enrich_lookup(
        filter_valid_orders(bronze, strict),
        statuses,
        "status",
        "status_code",
        "status_label",
    )
    versions = enriched.select(
        "order_id", *ORDER_RANKING, "status_label", *AUDIT_COLUMNS
    )
    return add_day_partitions(deduplicate_latest(versions, ["order_id"])).select(
        SILVER_ORDERS.schema.names
    )


def silver_customers(bronze: DataFrame) -> DataFrame:
    """Transform Bronze customers into Silver rows: one per customer, with a masked email."""
    versions = clean_customers(bronze).select(
        "customer_id", *CUSTOMER_RANKING, *AUDIT_COLUMNS
    )
    masked = deduplicate_latest(versions, ["customer_id"]).withColumn(
        "email_masked", mask_email("email")
    )
    return add_day_partitions(masked).select(SILVER_CUSTOMERS.schema.names)


def refresh_silver(
    bronze: Table,
    silver: Table,
    transform: Callable[[DataFrame], DataFrame],
    run: RunContext,
) -> None:
    """Refresh a multi-version Silver table from the Bronze partitions in Silver's lookback window.

    Older partitions are never rewritten, even when one of their keys changes, so the cost scales
    with the size of the increment. They may contain superseded versions, so readers must
    deduplicate to the latest. `transform` must return one row per key.
    """
    first_day = get_resume_point(silver, run)
    batch = bronze.read() if first_day is None else bronze.read_since(first_day)
    load(silver, transform(batch), first_day)
    if first_day is None and not silver.spec.protected:
        commit_progress(silver, {silver.name: silver.stamps()})


def read_current_rows(
    silver: Table, key: str, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read a Silver table, applying `deduplicate` only to keys that may have multiple versions.

    A full load writes one row per key and records its files in the progress state. A key can
    therefore have multiple versions only if one of them is in a partition written since then.
    Without that state, the whole table is deduplicated.
    """
    versions = silver.read()
    partition_stamps = silver.stamps()
    changed_days = unprocessed_partitions(silver, {silver.name: partition_stamps})[
        silver.name
    ]
    if changed_days >= partition_stamps.keys():
        return deduplicate(versions)
    columns = deduplicate(versions).columns
    if not changed_days:
        return versions.select(columns)
    changed_keys = silver.read(changed_days).select(key)
    join_changed_keys = partial(
        having_keys, versions, changed_keys, count=changed_keys.count()
    )
    return (
        join_changed_keys("left_anti")
        .select(columns)
        .union(deduplicate(join_changed_keys("left_semi")))
    )


def backfill_silver(
    bronze: Table,
    silver: Table,
    transform: Callable[[DataFrame], DataFrame],
    days: Collection[Period],
) -> None:
    """Rebuild the Silver partitions that were backfilled in Bronze. Gold updates on its next run.

    Days after Silver's latest partition are left to its next run, because writing them here would
    advance its high-water mark.
    """
    latest_day = get_resume_point(silver, RunContext(lookback_days=0))
    if days := [day for day in days if latest_day and day <= latest_day]:
        with loading(silver, min(days)):
            silver.overwrite_partitions(transform(bronze.read(days)), covering=days)


def upsert_orders(versions: DataFrame, table: Table) -> None:
    """Clean raw order rows and upsert them into a table with one row per order."""
    cleaned = clean_orders(versions).select("order_id", *ORDER_RANKING)
    upsert(table, cleaned, ["order_id"], ORDER_RANKING)


def upsert_customers(versions: DataFrame, table: Table) -> None:
    """Clean raw customer rows and upsert them into a table with one row per customer."""
    cleaned = clean_customers(versions).select("customer_id", *CUSTOMER_RANKING)
    upsert(table, cleaned, ["customer_id"], CUSTOMER_RANKING)


def upsert_silver_by_business_date(
    bronze: Table, target: Table, run: RunContext
) -> None:
    """Upsert Bronze orders into `target`, rewriting only the order date partitions that changed.

    The table is not partitioned by modification date, so the ingested modification dates are
    recorded in its progress state. This avoids a table scan to find the high-water mark.
    """
    processed_days = set(
        map(date.fromisoformat, read_progress(target).get("modification_days", []))
    )
    if (
        should_full_refresh(target, run)
        or read_resume_marker(target) == FULL_LOAD
        or not processed_days
    ):
        batch, processed_days = bronze.read(), set()
        load(target, target.with_partitions(current_orders(batch)), first_day=None)
    else:
        within_horizon = (
            day for day in processed_days if day <= (run.horizon or date.max)
        )
        watermark = max(within_horizon, default=DEFAULT_WATERMARK.date())
        batch = bronze.read_since(watermark - timedelta(days=run.lookback_days))
        upsert_orders(batch, target)
    batch_days = (
        filter_valid_orders(batch)
        .select(F.to_date("updated_at"))
        .dropna()
        .distinct()
        .collect()
    )
    update_progress(
        target,
        modification_days=sorted(processed_days.union(day for (day,) in batch_days)),
    )
