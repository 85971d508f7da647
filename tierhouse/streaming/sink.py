"""Helpers for configuring and starting streaming queries."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_session_conf_lock = Lock()


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start or resume a query from its checkpoint, which must be on shared storage.

    By default the query processes all available data and stops, which suits scheduled jobs. With a
    trigger interval such as `every="5 minutes"`, it keeps running.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


@contextmanager
def query_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for a query started in the block, and restore them on exit.

    The state store has no per-query options; a query copies the session config when it starts.
    """
    with _session_conf_lock, ExitStack() as stack:
        for name, value in settings.items():
            if (previous := spark.conf.get(name, None)) is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous)
            spark.conf.set(name, value)
        yield
