"""Order version history reports: status funnel, open order backlog and revenue restatements."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.dates import month_start, seconds_between
from tierhouse.functions.numbers import GRAND_TOTAL_TYPE, sum_or_zero
from tierhouse.functions.text import normalize_text
from tierhouse.operators.cleanse import reject_incomplete
from tierhouse.operators.intervals import build_state_intervals
from tierhouse.operators.joins import join_lookup
from tierhouse.operators.ranks import mean_and_median
from tierhouse.operators.versions import deduplicate_latest
from tierhouse.plans.silver import clean_orders, latest_orders
from tierhouse.sources.literals import literal_table


def status_transitions(versions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return each order's transitions between statuses in the `statuses` lookup table.

    Consecutive versions with the same status form one interval, and `seconds` is the time from its
    start to the start of the next. Timestamp ties resolve to the status with the highest step.
    """
    normalized = reject_incomplete(versions, ["order_id", "updated_at"]).select(
        "order_id", "updated_at", normalize_text("status").alias("status_code")
    )
    matched = join_lookup(
        normalized, statuses.select("status_code", "step"), "status_code"
    )
    deduplicated = deduplicate_latest(
        matched, ["order_id", "updated_at"], order_column="step"
    )
    intervals = build_state_intervals(
        deduplicated, ["order_id"], "updated_at", ["status_code", "step"]
    )
    return intervals.filter("valid_to IS NOT NULL").select(
        "order_id",
        F.expr("status_code AS from_status"),
        F.expr("next_state.status_code AS to_status"),
        F.expr("next_state.step < step AS is_backward"),
        seconds_between(F.col("valid_from"), F.col("valid_to")).alias("seconds"),
    )


def transition_times(transitions: DataFrame) -> DataFrame:
    """Compute the transition count and exact mean and median duration for each status pair."""
    group_keys = ["from_status", "to_status"]
    return mean_and_median(
        transitions, [*group_keys, "is_backward"], "seconds", bucket_width=60
    ).selectExpr(
        *group_keys,
        "count AS move_count",
        "mean / 3600 AS mean_hours",
        "median / 3600 AS median_hours",
        "is_backward",
    )


def outcome_probabilities(transitions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Compute the probability that an order in each open status ends in each terminal status.

    Observed transitions are modeled as an absorbing Markov chain. Spark aggregates the counts, so
    the driver solves at most one equation per observed status. Any other status in the manually
    maintained lookup table has no incoming or outgoing transitions.
    """
    is_terminal = dict(statuses.select("status_code", "is_terminal").collect())
    transition_counts = (
        transitions.groupBy("from_status", "to_status").count().collect()
    )
    observed = sorted({status for row in transition_counts for status in row[:2]})
    index = {status: position for position, status in enumerate(observed)}

    # The last row and column represent all unobserved statuses.
    counts = np.zeros((len(observed) + 1, len(observed) + 1))
    for from_status, to_status, count in transition_counts:
        counts[index[from_status], index[to_status]] = count
    probs = absorption_probabilities(
        counts, np.array([*map(is_terminal.get, observed), False], dtype=bool)
    )

    outcomes = [status for status in is_terminal if is_terminal[status]]
    rows = [
        (
            from_status,
            outcome,
            float(probs[index.get(from_status, -1), index.get(outcome, -1)]),
        )
        for from_status in is_terminal
        if not is_terminal[from_status]
        for outcome in outcomes
    ]
    schema = "from_status string, outcome string, probability double"
    return literal_table(transitions.sparkSession, rows, schema)


def absorption_probabilities(counts: np.ndarray, terminal: np.ndarray) -> np.ndarray:
    """Compute P(absorbed in state j | start in state i) from a square transition count matrix."""
    # States that cannot reach a terminal state keep a probability of 0; a closed cycle among them
    # would make the system singular.
    reaches_terminal = terminal
    while (
        (expanded := reaches_terminal | counts[:, reaches_terminal].any(axis=1))
        != reaches_terminal
    ).any():
        reaches_terminal = expanded
    transient = reaches_terminal & ~terminal

    transition_probs = counts[transient] / counts[transient].sum(axis=1, keepdims=True)
    absorption_probs = np.zeros_like(counts)
    absorption_probs[np.ix_(transient, terminal)] = np.linalg.solve(
        np.eye(len(transition_probs)) - transition_probs[:, transient],
        transition_probs[:, terminal],
    )
    return absorption_probs.clip(0, 1)


def _build_ledger(versions: DataFrame, period: Column, through: str) -> DataFrame:
    """Post each order's latest state per period, with a reversal in the period of its next state.

    Each entry has the state's columns, the posting period `booked_in`, and signed `net_orders`
    and `net_amount` values. Keeping one state per period bounds each order's window partition by
    the number of periods, regardless of how many versions it has.
    """
    cleaned = clean_orders(reject_incomplete(versions, ["order_id", "updated_at"]))
    states = latest_orders(
        cleaned.withColumn("period", period), through, per=["period"]
    )
    next_period = F.lead("period").over(
        Window.partitionBy("order_id").orderBy("period")
    )
    entries_expr = "stack(2, period, 1, amount, next_period, -1, -amount)"
    return (
        states.withColumn("next_period", next_period)
        .selectExpr("*", f"{entries_expr} AS (booked_in, net_orders, net_amount)")
        .filter("booked_in IS NOT NULL")
    )


def revenue_restatement(versions: DataFrame) -> DataFrame:
    """Compute the net change in order count and revenue by order month and change month."""
    return (
        _build_ledger(versions, month_start("updated_at"), through="amount")
        .groupBy(month_start("order_date").alias("order_month"), "booked_in")
        .agg(F.sum("net_orders"), sum_or_zero("net_amount"))
        .toDF("order_month", "change_month", "net_orders", "net_revenue")
    )


def open_order_backlog(
    versions: DataFrame, statuses: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the end-of-day order count and amount per open status for each day in a date range.

    Each change increments one status and decrements another. Only the running balances are
    exploded by day, which avoids generating a row per order per day.
    """
    if start_date > end_date:
        raise ValueError(
            f"the period ends ({end_date}) before it starts ({start_date})"
        )
    change_date = F.to_date("updated_at")
    entries = _build_ledger(
        versions.filter(change_date <= end_date),
        F.greatest(change_date, F.lit(start_date)),
        through="status_code",
    )
    daily_deltas = (
        join_lookup(
            entries, statuses.filter("NOT is_terminal"), "status_code", "left_semi"
        )
        .groupBy("status_code", "booked_in")
        .agg(
            F.sum("net_orders").alias("orders"),
            sum_or_zero("net_amount").alias("amount"),
        )
    )

    status_window = Window.partitionBy("status_code").orderBy("booked_in")
    valid_through = F.coalesce(
        F.date_sub(F.lead("booked_in").over(status_window), 1), F.lit(end_date)
    )
    balances = daily_deltas.select(
        F.sequence("booked_in", valid_through).alias("days"),
        "status_code",
        F.sum("orders").over(status_window).alias("open_orders"),
        F.sum("amount").over(status_window).cast(GRAND_TOTAL_TYPE).alias("open_amount"),
    )
    return balances.filter("open_orders > 0").selectExpr(
        "explode(days) AS as_of_date", "status_code", "open_orders", "open_amount"
    )
