"""Streaming data quality alerts for the order feed.

Both jobs aggregate in Spark's state store without a watermark, so late data is never dropped. They
upsert only the groups updated in each micro-batch and use the batch ID as the version, which makes
replays idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.dates import hour_start
from tierhouse.functions.text import normalize_text
from tierhouse.operators.cleanse import reject_incomplete
from tierhouse.operators.joins import join_lookup
from tierhouse.operators.partitions import Grain
from tierhouse.plans.gold import CANCELLED, DELIVERED
from tierhouse.run import DEFAULT_LOOKBACK_DAYS
from tierhouse.scratch import cached
from tierhouse.sources.literals import literal_table
from tierhouse.sources.table import Table, TableSpec
from tierhouse.sources.upsert import upsert
from tierhouse.streaming.sink import query_settings, start

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

CANCELLED_AFTER_DELIVERY = TableSpec(
    "cancelled_after_delivery",
    "order_id bigint, delivered_at timestamp_ntz, last_cancelled_at timestamp_ntz, _batch bigint",
    layer="alerts",
    time_column="last_cancelled_at",
    grain=Grain.MONTH,
    description="Orders that the source cancelled after delivering them",
)

LANDING_HOURS = TableSpec(
    "landing_hours",
    "hour_start timestamp_ntz, row_count bigint, rejected_rows bigint,"
    " unknown_status_rows bigint, late_rows bigint, alert boolean, _batch bigint",
    layer="alerts",
    time_column="hour_start",
    grain=Grain.MONTH,
    description="Volume and defects of the order feed per hour of landing",
)


def stream_forbidden_transitions(
    orders: DataFrame, table: Table, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Write an alert in the micro-batch that detects an order cancelled after delivery.

    The two events may arrive out of order. State holds two timestamps per delivered or cancelled
    order, so it uses RocksDB instead of the heap unless the session sets a state store provider.
    """
    status = normalize_text("status")
    updated_at = F.col("updated_at")
    alerts = (
        reject_incomplete(orders, ["order_id", "updated_at"])
        .filter(status.isin(DELIVERED, CANCELLED))
        .groupBy("order_id")
        .agg(
            F.min(F.when(status == DELIVERED, updated_at)).alias("delivered_at"),
            F.max(F.when(status == CANCELLED, updated_at)).alias("last_cancelled_at"),
        )
        .filter("last_cancelled_at > delivered_at")
    )
    spark = orders.sparkSession
    with query_settings(
        spark, {_STATE_STORE_CONF: spark.conf.get(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)}
    ):
        return _start_update_stream(alerts, "order_id", table, checkpoint, every)


def stream_landing_monitor(
    orders: DataFrame,
    statuses: DataFrame,
    table: Table,
    checkpoint: str,
    every: str | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    max_rejected_pct: float = 5,
) -> StreamingQuery:
    """Count total, rejected, unknown-status and late rows per landing hour.

    A row is late if a batch load with this lookback could miss it. An hour's `alert` flag is set
    when more than `max_rejected_pct` percent of its rows have a null customer ID or amount.
    """
    normalized_orders = orders.withColumn("status_code", normalize_text("status"))
    is_late = F.isnull("updated_at") | (
        F.datediff("landed_at", "updated_at") > lookback_days
    )
    hourly_metrics = (
        join_lookup(
            normalized_orders,
            statuses.selectExpr("status_code", "true listed"),
            "status_code",
            "left",
        )
        .groupBy(hour_start("landed_at").alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(customer_id IS NULL OR amount IS NULL) AS rejected_rows"),
            F.expr("count_if(listed IS NULL) AS unknown_status_rows"),
            F.count_if(is_late).alias("late_rows"),
        )
        .withColumn(
            "alert",
            F.col("rejected_rows") * 100 > F.col("row_count") * max_rejected_pct,
        )
    )
    # State holds one row per hour regardless of volume, so a few state partitions are enough.
    with query_settings(orders.sparkSession, {"spark.sql.shuffle.partitions": "4"}):
        return _start_update_stream(
            hourly_metrics, "hour_start", table, checkpoint, every
        )


def _start_update_stream(
    aggregates: DataFrame, key: str, table: Table, checkpoint: str, every: str | None
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.selectExpr("*", f"{batch_id}L AS _batch")) as updates:
            # count() consumes the whole micro-batch, so every partition commits its state.
            if updates.count():
                # The union moves the rows from the streaming session, where adaptive query
                # execution is disabled, into the table's session.
                versioned_rows = literal_table(
                    table.spark, [], table.spec.columns
                ).unionByName(updates)
                upsert(table, versioned_rows, [key], ["_batch"])

    return start(
        aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch),
        checkpoint,
        every,
    )
