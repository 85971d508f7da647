"""Decimal parsing and ratios. Ratios are rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
GRAND_TOTAL_TYPE = "decimal(38,2)"

# Match digits with optional surrounding spaces, sign, decimal point and exponent.
_MANTISSA_PATTERN = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_PLAIN_NUMBER_PATTERN = _MANTISSA_PATTERN + r" *+\z"
_SCIENTIFIC_NUMBER_PATTERN = _MANTISSA_PATTERN + r"[eE]([+-]?\d++) *+\z"
_MAX_DECIMAL_DIGITS = 38


def parse_decimal(text: Column, decimal_type: str = AMOUNT_TYPE) -> Column:
    """Parse a string as a decimal, returning null on invalid input or overflow.

    Input is validated with regexes first, because a failed cast costs a JVM exception per row.
    Casting a huge exponent can take minutes, so values outside the range of every decimal type
    are resolved from their magnitude alone: 0 on underflow and null on overflow.
    """

    def count_digits(pattern: str) -> Column:
        return F.length(F.regexp_extract(text, pattern, 1))

    exponent = F.regexp_extract(text, _SCIENTIFIC_NUMBER_PATTERN, 1).try_cast("double")
    magnitude = (
        exponent
        + count_digits(r"\A[ +-]*+0*+(\d*+)")
        - count_digits(r"\A[ +-]*+0*+\.(0*+)")
    )
    rounds_to_zero = ~text.rlike(r"\A[^eE1-9]*+[1-9]") | (
        magnitude < -_MAX_DECIMAL_DIGITS
    )
    return (
        F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text)
        .when(~text.rlike(_SCIENTIFIC_NUMBER_PATTERN), None)
        .when(rounds_to_zero, "0")
        .when(magnitude <= _MAX_DECIMAL_DIGITS, text)
        .try_cast(decimal_type)
    )


def sum_or_zero(column: Column | str, decimal_type: str = TOTAL_TYPE) -> Column:
    """Sum a decimal column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(decimal_type)


def rounded_mean(total: Column, count: Column | str) -> Column:
    """Return `total / count` rounded to 2 decimal places, or null if `count` is 0.

    Spark's `avg` keeps only six decimal places, so double rounding can be off by a cent.
    This division keeps twelve before rounding.
    """
    return F.try_divide(total.cast(TOTAL_TYPE), count).cast(AMOUNT_TYPE)


def rounded_percent(part: Column, total: Column | str) -> Column:
    """Return a count as a percentage of `total` to 2 decimal places, or null if `total` is 0."""
    return F.try_divide((part * 100).cast("decimal(20,0)"), total).cast("decimal(5,2)")


def exact_percent(part: Column, total: Column | str, places: int) -> Column:
    """Return `100 * part / total` to `places` decimal places (at most 5), or null if `total` is 0.

    Supports decimals of any precision. Spark rounds high-precision division to six places, so the
    remainder is subtracted first to truncate at `places + 1` and avoid double rounding.
    """
    if not 0 <= places <= 5:
        raise ValueError(f"places must be between 0 and 5, got {places}")
    scale_factor = Decimal(10) ** (places + 1)
    scaled = part * F.lit(100 * scale_factor)
    truncated = F.try_divide(scaled - F.try_mod(scaled, total), total)
    return (truncated * F.lit(1 / scale_factor)).cast(f"decimal(38,{places})")


def percent_of_positive_total(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null unless `total` is positive."""
    return F.when(total > 0, part.cast("double") * 100 / total.cast("double"))
