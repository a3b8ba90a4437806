"""Numeric parsing for feed text, and arithmetic helpers shared by the result tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNT_PATTERN = r"\A *\d{1,9} *\z"
_PERCENT_PATTERN = r"\A *\d{1,9}(?:\.\d+)? *\z"


def readable_count(text: Column) -> Column:
    """Parse one to nine digits as a bigint. Return null for anything else, such as `n/a`, `1,204` or `-1`."""
    return F.when(text.rlike(_COUNT_PATTERN), text.try_cast("bigint"))


def readable_percent(text: Column) -> Column:
    """Parse a percentage as a double. Like `readable_count`, but allows a fractional part."""
    return F.when(text.rlike(_PERCENT_PATTERN), text.try_cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def false_if_null(flag: Column | str) -> Column:
    return F.coalesce(flag, F.lit(False))


def sum_votes_where(condition: Column) -> Column:
    """Sum `votes` over the rows that match the condition. Return 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, F.col("votes"))))


def two_decimal_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, rounding half up to two decimal places. Return null if `denominator` is 0.

    Rounding uses integer arithmetic, so floating-point error can't round a tie such as 29/200 the wrong way.
    """
    hundredths = F.call_function(
        "div", 200 * numerator + denominator, 2 * F.nullifzero(denominator)
    )
    return hundredths / 100
