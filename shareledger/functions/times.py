"""Expressions for timezone-naive ledger timestamps (TIMESTAMP_NTZ).

Several Spark datetime functions convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches string formats that can be parsed as timestamps without losing information.
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6}0*)?)?)?"

_EPOCH = date(1970, 1, 1)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal, treating a date as midnight on that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def midnight(value: datetime) -> datetime:
    """Truncate a datetime to the start of its day."""
    return datetime.combine(value.date(), time.min)


def day_of(column: Column | str) -> Column:
    """Extract the date from a timestamp."""
    return F.to_date(column)


def month_start(column: Column | str) -> Column:
    """Return the first day of a timestamp's calendar month."""
    return F.trunc(day_of(column), "month")


def business_day_index(day: Column) -> Column:
    """Return a sequential Monday-to-Friday day index. Weekends map to the following Monday."""
    days_since_base_monday = F.unix_date(day) + 3
    return F.floor(days_since_base_monday / 7) * 5 + F.least(
        F.pmod(days_since_base_monday, 7), F.lit(5)
    )


def time_bucket(column: Column | str, minutes: int) -> Column:
    """Return the index of a timestamp's `minutes`-wide bucket, counted from the Unix epoch."""
    day_start_minutes = F.unix_date(day_of(column)).cast("long") * 1440
    return F.floor(
        (day_start_minutes + F.hour(column) * 60 + F.minute(column)) / minutes
    )


def to_micros(column: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    elapsed = (
        F.col(column) if isinstance(column, str) else column
    ) - timestamp_ntz_literal(_EPOCH)
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("long")


def from_micros(column: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    micros = F.col(column) if isinstance(column, str) else column
    return timestamp_ntz_literal(_EPOCH) + F.lit(timedelta(microseconds=1)) * micros


def to_second_text(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)
