"""Time expressions for TIMESTAMP_NTZ values interpreted as UTC.

`from_unixtime`, `date_format` and `date_trunc` are avoided because they use the session time
zone, which would make game keys depend on where a job runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    floor,
    lpad,
    month,
    overlay,
    timestamp_add,
    trunc,
    year,
)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp."""
    return timestamp_add("SECOND", seconds, _epoch())


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, rounded down to the second."""
    return from_epoch_seconds(floor(millis / 1000))


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return timestamp_add("MICROSECOND", micros, _epoch())


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole epoch seconds."""
    return (timestamp - _epoch()).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return ((timestamp - _epoch()).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(timestamp.cast("date"), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the calendar months from `start` to `end`, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def format_timestamp(timestamp: Column, twelve_hour_clock: bool = False) -> Column:
    """Format a whole-second timestamp as `yyyy-MM-dd HH:mm:ss`.

    Legacy warehouses used a 12-hour clock without AM or PM; `twelve_hour_clock` reproduces that
    format and therefore their game keys.
    """
    text = timestamp.cast("string")
    if not twelve_hour_clock:
        return text
    hour = (F.hour(timestamp) + 11) % 12 + 1
    return overlay(text, lpad(hour.cast("string"), 2, "0"), len("yyyy-MM-dd ") + 1)


def format_date(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd`."""
    return timestamp.cast("date").cast("string")
