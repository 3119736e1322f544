"""Generated date and time dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    dayofyear,
    expr,
    format_string,
    lit,
    month,
    quarter,
    weekofyear,
    year,
)

from wardhouse.defaults import CALENDAR_PERIOD
from wardhouse.functions.bands import part_of_day, shift_name
from wardhouse.functions.dates import date_key, weekday_name
from wardhouse.model import DIM_DATE
from wardhouse.periods import Period
from wardhouse.sources.store import TableStore

SUNDAY, SATURDAY = 1, 7


def read_calendar_period(warehouse: TableStore) -> Period:
    """Return the period covered by the date dimension, or the default if the table is missing or empty."""
    if not warehouse.has(DIM_DATE):
        return CALENDAR_PERIOD
    min_date, max_date = (
        warehouse.read(DIM_DATE)
        .agg(F.min("full_date"), F.max("full_date"))
        .collect()[0]
    )
    return Period(min_date, max_date) if min_date else CALENDAR_PERIOD


def build_date_dimension(spark: SparkSession, period: Period) -> DataFrame:
    """Generate one row per day. ``day_of_week`` starts at 1 for Sunday; week numbers follow ISO 8601."""
    day = date_add(lit(period.first), col("id").cast("int"))
    return spark.range(period.days, numPartitions=1).select(
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        weekday_name(day).alias("day_name"),
        dayofweek(day).alias("day_of_week"),
        dayofmonth(day).alias("day_of_month"),
        dayofyear(day).alias("day_of_year"),
        weekofyear(day).alias("week_of_year"),
        date_format(day, "MMMM").alias("month_name"),
        month(day).alias("month_of_year"),
        quarter(day).alias("quarter"),
        year(day).alias("year"),
        dayofweek(day).isin(SATURDAY, SUNDAY).alias("is_weekend"),
    )


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """Generate one row per 15-minute interval of the day (96 rows)."""
    hour = expr("int(id div 60)")
    minute = expr("int(id % 60)")
    return spark.range(0, 24 * 60, 15, numPartitions=1).select(
        (hour * 100 + minute).alias("time_key"),
        format_string("%02d:%02d:00", hour, minute).alias("full_time"),
        hour.alias("hour"),
        minute.alias("minute"),
        part_of_day(hour).alias("hour_description"),
        shift_name(hour).alias("shift"),
    )
