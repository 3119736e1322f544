"""Built-in ML jobs for a warehouse directory. Predictions cover only dates outside the training period."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardhouse.defaults import REPORT_TIME, HISTORY_PERIOD
from wardhouse.learning import demand, segments, stays
from wardhouse.model import DIM_DOCTOR, DIM_PATIENT, FACT_ADMISSION
from wardhouse.periods import Period
from wardhouse.reports.patients import READMISSION_DAYS
from wardhouse.sources.store import read_tables

TRAINING_CUTOFF = date(2024, 3, 1)
FORECAST_HISTORY = Period(HISTORY_PERIOD.first, date(2024, 3, 31))


def predict_length_of_stay(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict length of stay at admission for stays from ``cutoff`` onward, to support room planning."""
    return stays.length_of_stay(
        *read_tables(spark, data_dir, FACT_ADMISSION, DIM_PATIENT, DIM_DOCTOR), cutoff
    )


def expected_treatment_cost(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate the treatment cost of each stay from ``cutoff`` onward and flag billing outliers."""
    return stays.treatment_cost(
        *read_tables(spark, data_dir, FACT_ADMISSION, DIM_PATIENT, DIM_DOCTOR), cutoff
    )


def predict_readmission(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    clock: datetime = REPORT_TIME,
) -> DataFrame:
    """Score readmission risk for each discharge from ``cutoff`` onward whose outcome is known at ``clock``."""
    scoring_period = Period(cutoff, clock.date() - timedelta(days=READMISSION_DAYS))
    return stays.score_readmission_risk(
        *read_tables(spark, data_dir, FACT_ADMISSION, DIM_PATIENT, DIM_DOCTOR),
        scoring_period,
    )


def forecast_daily_admissions(
    spark: SparkSession,
    data_dir: str,
    history: Period = FORECAST_HISTORY,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast each department's daily admissions for the weeks after ``history``."""
    return demand.forecast_department_admissions(
        *read_tables(spark, data_dir, FACT_ADMISSION, DIM_DOCTOR), history, horizon_days
    )


def patient_segments(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_TIME, count: int = 5
) -> DataFrame:
    """Cluster patients by age, number of stays and cost to complement the fixed demographic groups."""
    profiles_df = segments.build_patient_profiles(
        *read_tables(spark, data_dir, DIM_PATIENT, FACT_ADMISSION), clock
    )
    return segments.with_segments(profiles_df, count)
