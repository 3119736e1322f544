"""Forecasting daily admissions."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from wardhouse.functions.dates import date_key_to_date
from wardhouse.functions.measures import count_sum
from wardhouse.periods import Period
from wardhouse.reports.star import with_department

# Weight of each week of history relative to the following week.
WEEKLY_DECAY = 0.8

# Pseudocount added to each weekday's total to smooth the weekly seasonality of small departments.
_PRIOR_ADMISSIONS = 10


def forecast_department_admissions(
    stays_df: DataFrame, doctors_df: DataFrame, history: Period, horizon_days: int
) -> DataFrame:
    """Forecast each department's admissions for the days after ``history``, alongside the actual counts.

    The forecast is an exponentially weighted daily level times the department's day-of-week factor.
    Weights are constant within each week, so seasonality doesn't bias the level. Both components
    are computed from sums, and all departments are fitted in one aggregation.
    """
    full_period = Period(history.first, history.last + timedelta(days=horizon_days))
    admissions_df = stays_df.where(full_period.holds_key("admission_date_key")).select(
        "doctor_key", "admission_date_key"
    )
    daily_df = (
        with_department(admissions_df, doctors_df)
        .groupBy(
            "department",
            datediff(date_key_to_date("admission_date_key"), lit(history.last)).alias(
                "ahead"
            ),
        )
        .agg(count("*").alias("admissions"))
    )
    days_ahead = col("ahead")
    weekday = pmod("ahead", lit(7))
    past_admissions = when(days_ahead <= 0, col("admissions"))
    total_weight = sum(WEEKLY_DECAY ** (lag // 7) for lag in range(history.days))
    weekday_counts = Counter(-lag % 7 for lag in range(history.days))
    weekday_means = [
        (count_sum(when(weekday == day, past_admissions)) + _PRIOR_ADMISSIONS)
        / max(weekday_counts[day], 1)
        for day in range(7)
    ]
    fitted_df = daily_df.groupBy("department").agg(
        (
            F.sum(past_admissions * F.pow(WEEKLY_DECAY, floor(-days_ahead / 7)))
            / total_weight
        ).alias("level"),
        array(*weekday_means).alias("by_weekday"),
        (sum(weekday_means) / 7).alias("any_weekday"),
        map_from_entries(
            collect_list(when(days_ahead > 0, struct(days_ahead, "admissions")))
        ).alias("actual"),
    )
    horizon_df = fitted_df.where("level IS NOT NULL").withColumn(
        "ahead", explode(sequence(lit(1), lit(horizon_days)))
    )
    forecast = col("level") * get("by_weekday", weekday) / col("any_weekday")
    return horizon_df.select(
        "department",
        date_add(lit(history.last), days_ahead).alias("forecast_date"),
        coalesce(try_element_at("actual", days_ahead), lit(0)).alias(
            "actual_admissions"
        ),
        F.round(forecast, 4).alias("forecast_admissions"),
    )
