"""UTC calendar arithmetic that doesn't depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from roster_analytics.functions.numbers import floor_divide


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def period_start(instant: Column, duration: timedelta) -> Column:
    """Truncate `instant` to the start of its period, with periods aligned to the Unix epoch."""
    epoch_us = F.unix_micros(instant)
    return F.timestamp_micros(
        epoch_us - F.pmod(epoch_us, F.lit(to_microseconds(duration)))
    )


def utc_date(instant: Column) -> Column:
    """Return the date of `instant` in UTC."""
    one_day = timedelta(days=1)
    days = floor_divide(
        F.unix_micros(period_start(instant, one_day)), to_microseconds(one_day)
    )
    return F.date_from_unix_date(days.cast("int"))
