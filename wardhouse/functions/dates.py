"""Date keys and date arithmetic in wall-clock time, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    datediff,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    month,
    to_date,
    trunc,
    unix_date,
    year,
)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def date_key(timestamp: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return year(timestamp) * 10000 + month(timestamp) * 100 + dayofmonth(timestamp)


def time_key(timestamp: Column | str) -> Column:
    """Return the time as an HHmm integer key, rounded down to 15 minutes: 14:44 gives 1430."""
    minute = F.minute(timestamp)
    return hour(timestamp) * 100 + minute - minute % 15


def date_key_to_date(date_key_col: str) -> Column:
    """Convert a yyyyMMdd key column to a date."""
    return expr(
        f"make_date({date_key_col} div 10000, {date_key_col} div 100 % 100, {date_key_col} % 100)"
    )


def date_key_to_month_start(date_key_col: str) -> Column:
    """Convert a yyyyMMdd key column to the first day of its month."""
    return expr(f"make_date({date_key_col} div 10000, {date_key_col} div 100 % 100, 1)")


def keys_to_epoch_minutes(date_key_col: str, time_key_col: Column) -> Column:
    """Convert a yyyyMMdd date key and an HHmm time key to minutes since the Unix epoch."""
    return (
        unix_date(date_key_to_date(date_key_col)).cast("long") * 1440
        + floor(time_key_col / 100) * 60
        + time_key_col % 100
    )


def epoch_minutes_to_timestamp(minutes: Column) -> Column:
    """Convert epoch minutes, as returned by `keys_to_epoch_minutes`, to a timestamp."""
    return timestamp_literal(datetime(1970, 1, 1)) + expr("INTERVAL 1 MINUTE") * minutes


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def second_before(timestamp: Column) -> Column:
    """Subtract one second, giving the inclusive end of a version whose successor starts at ``timestamp``."""
    return timestamp - expr("INTERVAL 1 SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def day_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Count the day boundaries between two timestamps, which is how length of stay is measured."""
    return datediff(end, start)


def hour_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries between two timestamps: 22:59 to 23:10 gives 1."""
    return (
        day_boundaries_between(start, end).cast("long") * 24 + hour(end) - hour(start)
    )


def minute_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries between two timestamps."""
    return hour_boundaries_between(start, end) * 60 + F.minute(end) - F.minute(start)


def age_in_year(date_of_birth: Column | str, as_of: date) -> Column:
    """Return the age reached during the year of ``as_of``, whether or not the birthday has passed."""
    return lit(as_of.year) - year(date_of_birth)


def weekday_name(day: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return date_format(day, "EEEE")
