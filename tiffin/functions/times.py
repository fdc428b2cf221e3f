"""Calendar fields and durations.

Calendar fields are derived from epoch time, so they are UTC regardless of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    dayofmonth,
    dayofweek,
    floor,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    year,
)

from tiffin.functions import ColumnOrName

CALENDAR_COLUMNS = ("year", "month", "day", "hour")

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def _periods_since_epoch(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Return the number of whole periods since the epoch."""
    return floor(unix_seconds(timestamp) / (period // SECOND))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_periods_since_epoch(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(_periods_since_epoch(timestamp, HOUR), 24).cast("int")


def utc_weekday(timestamp: ColumnOrName) -> Column:
    """Return the UTC day of the week, from 1 for Sunday to 7 for Saturday."""
    return dayofweek(utc_date(timestamp))


def calendar_columns(timestamp: ColumnOrName = "timestamp") -> dict[str, Column]:
    """Return UTC year, month, day and hour columns by name. All are null for a null timestamp."""
    date = utc_date(timestamp)
    return dict(
        zip(
            CALENDAR_COLUMNS,
            (year(date), month(date), dayofmonth(date), utc_hour(timestamp)),
        )
    )


def truncate_to_week(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def period_start(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``period`` since the epoch."""
    return timestamp_seconds(
        _periods_since_epoch(timestamp, period) * (period // SECOND)
    )


def shift_timestamp(timestamp: ColumnOrName, delta: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + delta // timedelta.resolution)


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the fractional duration from ``start`` to ``end`` in ``unit``; negative if reversed."""
    return (unix_micros(end) - unix_micros(start)) / (unit // timedelta.resolution)


def clock_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the minutes from ``start`` to ``end``, with both truncated to whole seconds."""
    return (unix_seconds(end) - unix_seconds(start)) / 60
