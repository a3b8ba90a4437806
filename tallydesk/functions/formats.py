"""Number formatting for print output. All formatters propagate nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_thousands(count: Column | str) -> Column:
    """Format a count with thousands separators, e.g. 1204 as `1,204`."""
    return F.format_number(count, 0)


def whole(value: Column) -> Column:
    """Round to the nearest integer using half-even rounding."""
    return F.rint(value).try_cast("bigint")


def whole_percent(fraction: Column) -> Column:
    """Format a fraction as an integer percentage, e.g. 0.125 as `12%`."""
    return F.concat(whole(100 * fraction).cast("string"), F.lit("%"))


def tenths_percent(fraction: Column) -> Column:
    """Format as a one-decimal percentage, e.g. 0.48 as `48.0%`. Use `0%` below 1% and `100%` at or above 100%."""
    percent = F.bround(100 * fraction, 1)
    return (
        F.when(percent < 1, "0%")
        .when(percent >= 100, "100%")
        .otherwise(F.concat(percent.cast("string"), F.lit("%")))
    )


def dash_if_zero(count: Column) -> Column:
    return F.when(count == 0, "-").otherwise(count.cast("string"))


def text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. Return null if any column is null."""
    return F.concat(
        *[
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        ]
    )
