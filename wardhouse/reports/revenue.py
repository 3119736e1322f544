"""Revenue by department, procedure and insurer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    count_if,
    desc_nulls_last,
    expr,
    grouping,
    row_number,
    try_divide,
    when,
)

from wardhouse.functions.dates import date_key_to_month_start
from wardhouse.functions.measures import (
    mean,
    money_sum,
    money_sum_or_zero,
    truncated_mean,
)
from wardhouse.operators.joins import lookup_join
from wardhouse.periods import Period, add_months
from wardhouse.reports.star import (
    stay_weight,
    with_department,
    with_patient_and_department,
    with_procedure_totals,
)

DEPARTMENT_WINDOW_MONTHS = 3
PROCEDURE_WINDOW_MONTHS = 6


def department_window(clock: datetime, calendar: Period) -> Period:
    """Return the department report's admission date range as of ``clock``, extending to the end of the calendar."""
    return calendar.since(add_months(clock, -DEPARTMENT_WINDOW_MONTHS))


def procedure_window(clock: datetime, calendar: Period) -> Period:
    """Return the procedure report's date range as of ``clock``, extending to the end of the calendar."""
    return calendar.since(add_months(clock, -PROCEDURE_WINDOW_MONTHS))


def aggregate_revenue_by_department(
    stays: DataFrame,
    procedures: DataFrame,
    doctors: DataFrame,
    admission_period: Period,
    once_per_stay: bool = False,
    current_only: bool = True,
) -> DataFrame:
    """Aggregate patients, admissions and revenue by the admitting doctor's department.

    Args:
        admission_period: include stays admitted in this period, with all their procedures regardless of date.
        once_per_stay: count a stay and its treatment cost once, not once per procedure.
        current_only: exclude stays linked to an expired doctor version.
    """
    period_stays = stays.where(admission_period.holds_key("admission_date_key"))
    period_stays = period_stays.select(
        "admission_key", "patient_key", "doctor_key", "treatment_cost"
    )
    department_stays = with_department(period_stays, doctors, "inner", current_only)
    # Surrogate keys increase with each load, so this lower bound lets the scan skip most older stays' procedures.
    procedures = procedures.where(
        col("admission_key") >= period_stays.agg(F.min("admission_key")).scalar()
    )
    weight = stay_weight(once_per_stay)
    cost = col("treatment_cost")
    return (
        with_procedure_totals(department_stays, procedures)
        .groupBy("department")
        .agg(
            count_distinct("patient_key").alias("unique_patients"),
            F.sum(weight).alias("total_admissions"),
            money_sum(weight * cost).alias("total_revenue"),
            mean(F.sum(weight * cost), F.sum(when(cost.isNotNull(), weight))).alias(
                "avg_revenue_per_admission"
            ),
            money_sum("procedure_cost").alias("procedure_revenue"),
            F.sum("procedures").alias("total_procedures"),
        )
    )


def aggregate_revenue_by_procedure(
    procedures: DataFrame, period: Period, min_count: int = 1
) -> DataFrame:
    """Aggregate volume, revenue, averages and doctors per procedure name and code with at least ``min_count`` rows."""
    avg_duration = truncated_mean(
        F.sum("duration_minutes"), F.count("duration_minutes")
    )
    return (
        procedures.where(period.holds_key("procedure_date_key"))
        .groupBy("procedure_name", "procedure_code")
        .agg(
            F.count("*").alias("procedure_count"),
            money_sum("cost").alias("total_revenue"),
            mean(F.sum("cost"), F.count("cost")).alias("avg_cost"),
            avg_duration.cast("int").alias("avg_duration_minutes"),
            count_distinct("performing_doctor_key").alias("doctors_performing"),
        )
        .where(col("procedure_count") >= min_count)
    )


def get_top_procedures_by_revenue(summary: DataFrame, count: int) -> DataFrame:
    """Rank the top ``count`` rows of `aggregate_revenue_by_procedure` by revenue, breaking ties by name and code."""
    sort_order = [
        desc_nulls_last("total_revenue"),
        asc("procedure_name"),
        asc("procedure_code"),
    ]
    top_procedures = summary.orderBy(*sort_order).limit(count)
    return top_procedures.select(
        row_number().over(Window.orderBy(*sort_order)).alias("revenue_rank"), "*"
    )


def rollup(
    stays: DataFrame, procedures: DataFrame, patients: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Roll up revenue by department, year and month with subtotals and a grand total, counting each stay once."""
    dated_stays = stays.where("admission_date_key IS NOT NULL").selectExpr(
        "admission_key",
        "patient_key",
        "doctor_key",
        "treatment_cost",
        "int(admission_date_key div 10000) AS year",
        "int(admission_date_key div 100 % 100) AS month",
    )
    level = (
        when(grouping("department") == 1, "total")
        .when(grouping("year") == 1, "department")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    measures = {
        "total_admissions": F.count("*"),
        "unique_patients": count_distinct("patient_id"),
        "treatment_revenue": money_sum_or_zero("treatment_cost"),
        "total_procedures": F.sum("procedures"),
        "procedure_revenue": money_sum_or_zero("procedure_cost"),
    }
    return (
        with_procedure_totals(
            with_patient_and_department(dated_stays, patients, doctors), procedures
        )
        .rollup("department", "year", "month")
        .agg(
            level.alias("level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("level", "department", "year", "month", *measures)
    )


def compute_claim_coverage(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Compare claims with treatment cost per insurer and discharge month. A missing claim counts as zero."""
    billed_stays = stays.where(
        "discharge_date_key IS NOT NULL AND treatment_cost IS NOT NULL"
    ).select(
        "patient_key",
        date_key_to_month_start("discharge_date_key").alias("discharge_month"),
        col("treatment_cost").alias("cost"),
        expr("coalesce(insurance_claim_amount, 0.00)").alias("claim"),
    )
    return (
        lookup_join(
            billed_stays,
            patients.select("patient_key", "insurance_provider"),
            "patient_key",
        )
        .groupBy("insurance_provider", "discharge_month")
        .agg(
            F.count("*").alias("stays"),
            money_sum("cost").alias("total_cost"),
            money_sum("claim").alias("total_claimed"),
            try_divide(
                F.sum("claim").cast("double"), F.sum("cost").cast("double")
            ).alias("coverage"),
            count_if(col("claim") > col("cost")).alias("overclaimed_stays"),
        )
    )
