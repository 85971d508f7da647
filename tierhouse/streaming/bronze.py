"""Streaming file ingestion into the Bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.dates import utc_now
from tierhouse.plans.bronze import bronze_rows
from tierhouse.run import RunContext
from tierhouse.sources.table import Table
from tierhouse.streaming.sink import start


def stream_bronze(
    source: DataFrame,
    table: Table,
    checkpoint: str,
    run: RunContext,
    every: str | None = None,
) -> StreamingQuery:
    """Append each source row to a Bronze table exactly once, even if it is late or undated.

    Spark's file sink records committed files in a metadata log inside the table directory, and all
    reads use that log. This stream must therefore be the only writer, and the table rejects batch
    writes. `_loaded_at` is the micro-batch timestamp unless the run overrides the clock.
    """
    rows = bronze_rows(source, table.spec, run)
    if run.live_clock:
        rows = rows.withColumn("_loaded_at", utc_now())
    rows = table.arrange_for_writing(rows)
    writer = rows.writeStream.format("parquet").partitionBy(
        *table.spec.partition_columns
    )
    return start(writer.option("path", table.path), checkpoint, every)
