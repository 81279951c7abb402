"""Date and time arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.scalars import field

MICROS_PER_SECOND = 1_000_000
EPOCH = date(1970, 1, 1)


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return field(timestamp).cast("date")


def start_of_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def month_number(day: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return F.year(day) * 12 + F.month(day)


def start_of_day(day: date) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal for midnight at the start of ``day``."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def hours_interval(hours: int) -> Column:
    """Return an interval literal for the given number of hours."""
    return F.expr(f"INTERVAL {hours:d} HOURS")


def epoch_micros(timestamp: Column | str) -> Column:
    """Return microseconds since the Unix epoch, independent of the session time zone."""
    seconds = (field(timestamp) - start_of_day(EPOCH)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def to_instant(timestamp: Column | str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to an instant (``TIMESTAMP_LTZ``), which watermarks require."""
    return F.timestamp_micros(epoch_micros(timestamp))


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert an instant (``TIMESTAMP_LTZ``) to a UTC ``TIMESTAMP_NTZ``."""
    seconds = F.unix_micros(field(instant)).cast("decimal(18,0)") / MICROS_PER_SECOND
    return start_of_day(EPOCH) + F.make_dt_interval(secs=seconds)
