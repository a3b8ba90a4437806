"""Timestamp helpers. Values are UTC stored as `timestamp_ntz`, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydesk.election import NEWSROOM_ZONE

_WIRE_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}Z\z"


def timestamp_literal(moment: datetime | None) -> Column:
    """Convert a naive UTC datetime to a literal column, casting from a string to avoid time zone conversion."""
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


def update_time(lastupdated: Column) -> Column:
    """Parse a wire timestamp such as `2020-11-04T03:15:09.123Z`. Return null if it is malformed or invalid."""
    return F.when(
        lastupdated.rlike(_WIRE_TIMESTAMP_PATTERN),
        F.rtrim(lastupdated, F.lit("Z")).try_cast("timestamp_ntz"),
    )


def newsroom_time(moment: Column, zone: str = NEWSROOM_ZONE) -> Column:
    """A UTC time on the newsroom's clock, like `Nov  3, 08:05 PM`."""
    local_time = F.convert_timezone(F.lit("UTC"), F.lit(zone), moment)
    hour = F.hour(local_time)
    formatted = F.format_string(
        "%s %2d, %02d:%02d %s",
        F.monthname(local_time),
        F.dayofmonth(local_time),
        (hour + 11) % 12 + 1,
        F.minute(local_time),
        F.when(hour < 12, "AM").otherwise("PM"),
    )
    return F.when(moment.isNotNull(), formatted)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def period_index(moment: Column, minutes: int) -> Column:
    """Return the index of the `minutes`-long period containing the timestamp, counted from the Unix epoch."""
    epoch_seconds = (moment - timestamp_literal(datetime(1970, 1, 1))).cast(
        "decimal(20,6)"
    )
    return F.floor(epoch_seconds / (60 * minutes)).cast("bigint")


def ceil_to_period(moment: Column, minutes: int) -> Column:
    """Return the first period boundary at or after the timestamp, with periods aligned to the Unix epoch."""
    return moment + F.pmod(
        -epoch_micros(moment), F.lit(minutes * 60 * 10**6)
    ) * F.expr("INTERVAL 1 MICROSECOND")


def epoch_micros(moment: Column | str) -> Column:
    return F.timestamp_diff(
        "MICROSECOND", timestamp_literal(datetime(1970, 1, 1)), moment
    )


def format_file_timestamp(moment: Column) -> Column:
    """Format a timestamp for a file name, e.g. `20201104T031509`, including any fractional seconds."""
    return F.translate(moment.cast("string"), " -:", "T")


def run_label(moment: datetime) -> str:
    """Format a print run's time to the minute for directory and file names, e.g. `20201104-14-35`."""
    return moment.strftime("%Y%m%d-%H-%M")
