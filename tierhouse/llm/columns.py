"""Column expressions shared by several operators."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def content_digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256, for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash columns to a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def evaluate_once(*columns: Column | str) -> Column:
    """Evaluate columns once per input row in a `select` that precedes an `explode`.

    Spark's generated code would otherwise recompute them for every exploded row.
    """
    return F.inline(F.array(F.struct(*columns)))


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, columns)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
