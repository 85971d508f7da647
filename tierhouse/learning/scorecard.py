"""A small table that tracks each model's holdout metrics across runs."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tierhouse.functions.dates import utc_now
from tierhouse.scratch import get_shared_dir
from tierhouse.sources.literals import literal_table


def record_model_metrics(
    spark: SparkSession, model_name: str, metrics: object, path: str | None
) -> None:
    """Append a dataclass of metrics to the table at `path`, by default in the shared directory."""
    metrics_df = literal_table(
        spark, asdict(metrics).items(), "measure string, value double"
    )
    timestamped_df = metrics_df.coalesce(1).withColumn("measured_at", utc_now())
    timestamped_df.write.parquet(
        f"{path or _default_path(spark)}/model={model_name}", mode="append"
    )


def read_model_metrics(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read all recorded metrics, with columns `measure`, `value`, `measured_at` and `model`."""
    return spark.read.parquet(path or _default_path(spark))


def _default_path(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark).rstrip('/')}/model_quality"
