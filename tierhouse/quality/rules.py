"""Business rules for raw orders. They read Bronze because Silver keeps only partial history."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import month_start
from tierhouse.functions.numbers import parse_decimal
from tierhouse.functions.text import normalize_text
from tierhouse.operators.cleanse import reject_incomplete
from tierhouse.operators.joins import join_lookup, salted_join
from tierhouse.plans.gold import CANCELLED, DELIVERED
from tierhouse.sources.table import TableSpec

# (earlier, later) status pairs that must not occur in an order's history.
FORBIDDEN_TRANSITIONS = ((DELIVERED, CANCELLED),)

REJECTED_ORDERS = TableSpec(
    "rejected_orders",
    "order_id bigint, customer_id bigint, order_date date, amount string, status string,"
    " updated_at timestamp_ntz, reason string, order_survives boolean",
    layer="quarantine",
    description="Delivered order rows that a strict Silver load rejects, with the reason",
)


def rejection_reason() -> Column:
    """Return the reason a strict Silver load rejects a raw order row, or null if it is valid."""
    return (
        F.when(F.isnull("customer_id"), "missing_customer")
        .when(F.isnull("amount"), "missing_amount")
        .when(parse_decimal(F.col("amount")).isNull(), "unreadable_amount")
    )


def rejected_orders(versions: DataFrame) -> DataFrame:
    """Return rejected rows with their `reason`; `order_survives` flags orders with a valid row."""
    validated = versions.withColumn("reason", rejection_reason())
    valid_ids = validated.filter("reason IS NULL").selectExpr(
        "order_id", "true AS order_survives"
    )
    rejected = salted_join(
        validated.filter("reason IS NOT NULL"),
        valid_ids.distinct(),
        ["order_id"],
        "left",
    )
    return rejected.fillna({"order_survives": False})


def find_changed_business_dates(
    versions: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Return the keys whose business date differs between versions, ignoring nulls."""
    dates = reject_incomplete(versions, [key, date_column]).select(key, date_column)
    # Each set holds at most one entry per calendar day and is partially aggregated before the
    # shuffle.
    dates_by_key = dates.groupBy(key).agg(F.collect_set(date_column).alias("dates"))
    months = F.array_distinct(F.transform("dates", month_start))
    return dates_by_key.filter("size(dates) > 1").select(
        key,
        F.size("dates").cast("bigint").alias("date_count"),
        F.size(months).cast("bigint").alias("month_count"),
        F.array_min("dates").alias("earliest_date"),
        F.array_max("dates").alias("latest_date"),
    )


def find_unknown_status_codes(versions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Summarize the normalized status codes missing from `statuses`, including null and empty."""
    normalized = versions.withColumn("status_code", normalize_text("status"))
    unmatched = join_lookup(normalized, statuses, "status_code", "left_anti")
    return unmatched.groupBy("status_code").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("status").alias("spelling_count"),
        F.min("updated_at").alias("first_seen"),
        F.max("updated_at").alias("last_seen"),
    )


def find_forbidden_transitions(
    history: DataFrame,
    transitions: Collection[tuple[str, str]] = FORBIDDEN_TRANSITIONS,
    key: str = "order_id",
    status_column: str = "status",
    time_column: str = "updated_at",
) -> DataFrame:
    """Find every forbidden status transition in each key's history.

    `transitions` lists normalized (earlier, later) status pairs. The later status must have a
    strictly greater timestamp, and other statuses may occur in between. The result has the key,
    `from_status` with its earliest timestamp `from_at`, `to_status` and `to_at`.
    """
    versions = reject_incomplete(history, [key, time_column]).select(
        key,
        normalize_text(status_column).alias("status"),
        F.col(time_column).alias("at"),
    )
    status = F.col("status")
    first_seen = (
        versions.filter(status.isin([earlier for earlier, _ in transitions]))
        .groupBy(key, status.alias("from_status"))
        .agg(F.min("at").alias("from_at"))
    )
    from_statuses = F.array(
        *(F.when(status == later, earlier) for earlier, later in transitions)
    )
    candidates = versions.filter(
        status.isin([later for _, later in transitions])
    ).select(
        key,
        F.explode(F.array_compact(from_statuses)).alias("from_status"),
        status.alias("to_status"),
        F.col("at").alias("to_at"),
    )
    return (
        salted_join(candidates, first_seen, [key, "from_status"])
        .filter("from_at < to_at")
        .select(key, "from_status", "from_at", "to_status", "to_at")
        .distinct()
    )
