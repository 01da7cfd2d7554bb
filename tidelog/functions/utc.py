"""Date/time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Return the timestamp exactly `duration` after `ts`."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def interval_index(ts: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned interval of length `duration` containing `ts`.

    Timestamps before the epoch have negative indices.
    """
    if duration <= timedelta(0):
        raise ValueError(f"an interval must be longer than zero, not {duration}")
    ts_micros = F.unix_micros(ts)
    interval_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", ts_micros - F.pmod(ts_micros, interval_micros), interval_micros
    )


def interval_start(ts: Column | str, duration: timedelta) -> Column:
    """Return the inclusive start of the interval of length `duration` containing `ts`."""
    return F.timestamp_micros(interval_index(ts, duration) * to_micros(duration))


def to_utc_date(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return F.date_from_unix_date(interval_index(ts, DAY).cast("int"))


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of `ts`, from 0 to 23."""
    return F.pmod(interval_index(ts, HOUR), F.lit(24)).cast("int")
