"""Metrics for the daily, department and doctor summary tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    posexplode,
    when,
)

from wardhouse.functions.bands import satisfaction_score
from wardhouse.functions.dates import (
    date_key,
    date_key_to_date,
    date_key_to_month_start,
)
from wardhouse.functions.measures import (
    count_sum,
    mean,
    money_sum,
    money_sum_or_zero,
    rounded_mean,
)
from wardhouse.model import MEAN_TYPE, SCORE_TYPE, TOTAL_TYPE
from wardhouse.operators.rows import union_all
from wardhouse.periods import Period, to_date_key
from wardhouse.reports.star import stay_weight, with_department, with_procedure_totals
from wardhouse.sources.calendars import build_date_dimension

# The summary table assumes a fixed readmission rate. See `reports.patients` for the actual rate.
ASSUMED_READMISSION_RATE = Decimal("0.05")

_ADMITTED, _LOADED, _DISCHARGED = range(3)
_CUMULATIVE_COUNTS = ("open", "nights", "measured", "priced", "procedures")


def stay_totals(
    stays: DataFrame, procedures: DataFrame, once_per_stay: bool = False
) -> DataFrame:
    """Aggregate stays by admission date, discharge date and load date."""
    weight = stay_weight(once_per_stay)

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(when(condition, weight))

    return (
        with_procedure_totals(stays, procedures)
        .groupBy(
            "admission_date_key",
            "discharge_date_key",
            date_key("created_date").alias("loaded_key"),
        )
        .agg(
            F.sum(weight).alias("stays"),
            weighted_count_if(col("admission_type") == "Emergency").alias(
                "emergencies"
            ),
            weighted_count_if(col("admission_type") == "Elective").alias("electives"),
            F.sum(weight * col("length_of_stay_days")).alias("nights"),
            weighted_count_if(col("length_of_stay_days").isNotNull()).alias("measured"),
            F.sum(weight * col("treatment_cost")).alias("revenue"),
            weighted_count_if(col("treatment_cost").isNotNull()).alias("priced"),
            F.sum("procedures").alias("procedures"),
        )
    )


def compute_daily_metrics(totals: DataFrame, period: Period) -> DataFrame:
    """Compute hospital metrics for each day in ``period`` from the `stay_totals` of admissions up to that day.

    Admissions are counted by load date and discharges by discharge date. Occupancy (stays that are
    currently open), average length of stay, revenue and procedures are cumulative. Any period takes
    a single pass: each stay is exploded into at most three events, which feed daily and running totals.
    """
    admission_date_key = col("admission_date_key")
    discharge_date_key = col("discharge_date_key")
    stay_groups = totals.where(
        admission_date_key <= to_date_key(period.last)
    ).withColumn("open", when(discharge_date_key.isNull(), col("stays")))
    event_date_keys = array(
        greatest(admission_date_key, lit(to_date_key(period.first))),
        col("loaded_key"),
        discharge_date_key,
    )
    events = stay_groups.select(
        "*", posexplode(event_date_keys).alias("booking", "date_key")
    )
    events = events.where(
        (col("date_key") >= admission_date_key) & period.holds_key("date_key")
    )

    def metric_for_event(event_type: int, metric: str) -> Column:
        return when(col("booking") == event_type, col(metric))

    daily_totals = (
        union_all(
            [
                events,
                build_date_dimension(totals.sparkSession, period).select("date_key"),
            ]
        )
        .groupBy("date_key")
        .agg(
            count_sum(metric_for_event(_LOADED, "stays")).alias("total_admissions"),
            count_sum(metric_for_event(_LOADED, "emergencies")).alias(
                "emergency_admissions"
            ),
            count_sum(metric_for_event(_LOADED, "electives")).alias(
                "elective_admissions"
            ),
            count_sum(metric_for_event(_DISCHARGED, "stays")).alias("total_discharges"),
            *(
                count_sum(metric_for_event(_ADMITTED, name)).alias(name)
                for name in _CUMULATIVE_COUNTS
            ),
            F.sum(metric_for_event(_ADMITTED, "revenue")).alias("revenue"),
        )
    )

    def running_total(metric: str) -> Column:
        # An unpartitioned window is safe here: there is one row per day regardless of the number of stays.
        return F.sum(metric).over(Window.orderBy("date_key"))

    return daily_totals.select(
        date_key_to_date("date_key").alias("metric_date"),
        "total_admissions",
        "total_discharges",
        running_total("open").alias("current_occupancy"),
        rounded_mean(running_total("nights"), running_total("measured")).alias(
            "average_length_of_stay"
        ),
        when(running_total("priced") > 0, running_total("revenue"))
        .cast(TOTAL_TYPE)
        .alias("total_revenue"),
        running_total("procedures").alias("total_procedures"),
        "emergency_admissions",
        "elective_admissions",
    )


def department_performance(
    stays: DataFrame, doctors: DataFrame, current_only: bool = True
) -> DataFrame:
    """Aggregate metrics by department and admission month, for every month in ``stays``.

    With ``current_only``, stays that reference an expired doctor version are excluded.
    """
    stays_with_month = stays.where("admission_date_key IS NOT NULL").select(
        "doctor_key",
        date_key_to_month_start("admission_date_key").alias("metric_month"),
        "length_of_stay_days",
        "treatment_cost",
    )
    total_nights = F.sum("length_of_stay_days")
    measured_stay_count = count("length_of_stay_days")
    return (
        with_department(stays_with_month, doctors, "inner", current_only)
        .groupBy("department", "metric_month")
        .agg(
            count("*").alias("total_admissions"),
            rounded_mean(total_nights, measured_stay_count).alias(
                "average_length_of_stay"
            ),
            money_sum("treatment_cost").alias("total_revenue"),
            satisfaction_score(mean(total_nights, measured_stay_count)).alias(
                "patient_satisfaction_score"
            ),
            (count("*") * lit(ASSUMED_READMISSION_RATE))
            .cast(MEAN_TYPE)
            .alias("readmission_rate"),
        )
    )


def doctor_productivity(stays: DataFrame, procedures: DataFrame) -> DataFrame:
    """Aggregate patients admitted, procedures performed and revenue by doctor version and month."""
    admission_activity = stays.select(
        "doctor_key",
        date_key_to_month_start("admission_date_key").alias("metric_month"),
        "patient_key",
        col("treatment_cost").alias("revenue"),
    )
    procedure_activity = procedures.select(
        col("performing_doctor_key").alias("doctor_key"),
        date_key_to_month_start("procedure_date_key").alias("metric_month"),
        lit(True).alias("is_procedure"),
        "duration_minutes",
        col("cost").alias("revenue"),
    )
    return (
        union_all([admission_activity, procedure_activity])
        .where("doctor_key IS NOT NULL AND metric_month IS NOT NULL")
        .groupBy("doctor_key", "metric_month")
        .agg(
            count_distinct("patient_key").alias("total_patients"),
            count("is_procedure").alias("total_procedures"),
            money_sum_or_zero("revenue").alias("total_revenue"),
            rounded_mean(F.sum("duration_minutes"), count("duration_minutes")).alias(
                "average_procedure_duration"
            ),
        )
        .withColumn("patient_satisfaction_score", lit(None).cast(SCORE_TYPE))
    )
