"""Date arithmetic relative to an explicit run date, independent of the system clock."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadrank.domain import DateRange, RunDates

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def in_date_range(column: str, dates: RunDates) -> Column:
    """Build a date predicate on the raw column, allowing partition and row group pruning."""
    date_range = DateRange.of(dates)
    return F.col(column).between(date_range.first, date_range.last)


def explode_date_range(dates: RunDates) -> Column:
    """Explode each input row into one row per date in the range."""
    date_range = DateRange.of(dates)
    return F.explode(F.sequence(F.lit(date_range.first), F.lit(date_range.last)))


def elapsed_days(start: Column, as_of: date | datetime) -> Column:
    """Return the days from a date, timestamp or ISO string to ``as_of``.

    Counts calendar days if ``as_of`` is a date, or complete 24-hour periods if it is a naive
    ``datetime``. The result is negative if ``start`` is after ``as_of``.
    """
    if not isinstance(as_of, datetime):
        return F.datediff(F.lit(as_of), start).cast("long")
    end = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", start.cast("timestamp_ntz"), end)
    return F.floor(micros / MICROS_PER_DAY)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    """Return the timestamp at 00:00 UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)
