"""Column expressions for building and merging sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MERGE_SALT_BUCKETS = 256


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate integers to a mergeable HyperLogLog sketch: at most 16 KB, 0.8% standard error."""
    return F.hll_sketch_agg(column, lgConfigK=14)


def merge_salt() -> Column:
    """Return a salt column for two-stage sketch aggregation.

    Each input task builds a partial sketch per group, which adds up to gigabytes with a million
    tasks. Merging per salt bucket first means the final task receives only one sketch per bucket.
    """
    return (F.spark_partition_id() % MERGE_SALT_BUCKETS).alias("_lane")
