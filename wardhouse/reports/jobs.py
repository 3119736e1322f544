"""Entry points for running reports against a warehouse directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last

from wardhouse.defaults import REPORT_TIME, HISTORY_PERIOD
from wardhouse.model import (
    DATA_QUALITY_AUDIT,
    DIM_DOCTOR,
    DIM_PATIENT,
    DOCTORS_RAW,
    FACT_ADMISSION,
    FACT_FEEDS,
    FACT_PROCEDURE,
    FEEDS,
    PATIENTS_RAW,
)
from wardhouse.periods import Period
from wardhouse.reports import monitoring, occupancy, patients, revenue
from wardhouse.reports.views import StandardReports
from wardhouse.sources.calendars import (
    read_calendar_period,
    build_date_dimension,
    build_time_dimension,
)
from wardhouse.sources.store import TableStore, read_tables


def load_status_report(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_TIME
) -> DataFrame:
    """Report each feed's last load, its age, and whether it is overdue, failed or stuck."""
    return _open_standard_reports(spark, data_dir, clock).load_status()


def data_quality_summary(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_TIME
) -> DataFrame:
    """Summarize data quality check results for the last seven days."""
    return _open_standard_reports(spark, data_dir, clock).data_quality_summary()


def occupancy_trends(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_TIME
) -> DataFrame:
    """Report daily admissions, open stays and average length of stay from 30 days ago onward, latest first."""
    return (
        _open_standard_reports(spark, data_dir, clock)
        .occupancy_trends()
        .orderBy(desc("full_date"))
    )


def department_revenue(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_TIME
) -> DataFrame:
    """Report three months of patients, admissions and revenue per department, highest revenue first."""
    report = _open_standard_reports(spark, data_dir, clock).department_revenue()
    return report.orderBy(desc_nulls_last("total_revenue"), "department")


def department_revenue_per_stay(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_TIME
) -> DataFrame:
    """Report department revenue, counting each stay once and including stays linked to expired doctor versions."""
    report = _open_standard_reports(spark, data_dir, clock).department_revenue(
        once_per_stay=True, current_only=False
    )
    return report.orderBy(desc_nulls_last("total_revenue"), "department")


def procedure_summary(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = REPORT_TIME,
    min_count: int = 1,
) -> DataFrame:
    """Report six months of volume, revenue, average cost, average duration and doctor count per procedure."""
    return _open_standard_reports(spark, data_dir, clock).procedure_summary(min_count)


def top_procedures(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_TIME, count: int = 10
) -> DataFrame:
    """Rank the top ``count`` procedures by revenue over the last six months."""
    return revenue.get_top_procedures_by_revenue(
        procedure_summary(spark, data_dir, clock), count
    )


def patient_demographics(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_TIME
) -> DataFrame:
    """Report patients, admissions and average cost by gender, age group, state and insurer (current versions only)."""
    return _open_standard_reports(spark, data_dir, clock).patient_demographics()


def demographics_all_versions(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_TIME
) -> DataFrame:
    """Report patient demographics, including stays linked to expired patient versions."""
    return patients.summarize_demographics_across_versions(
        *read_tables(spark, data_dir, DIM_PATIENT, FACT_ADMISSION), clock
    )


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in both dimensions and both fact tables."""
    warehouse = TableStore(spark, data_dir)
    return monitoring.count_table_rows(
        {feed.name.capitalize(): warehouse.read(feed.target) for feed in FEEDS}
    )


def table_preview(
    spark: SparkSession, data_dir: str, rows_per_table: int = 5
) -> DataFrame:
    """Return sample rows from each main table for spot checks."""
    store = TableStore(spark, data_dir)
    tables = (PATIENTS_RAW, DOCTORS_RAW, *(feed.target for feed in FEEDS))
    return monitoring.preview_tables(
        {table.name: store.read(table) for table in tables}, rows_per_table
    )


def quality_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each check's consecutive failures in the audit log into incidents, with their recovery times."""
    return monitoring.find_failure_streaks(
        *read_tables(spark, data_dir, DATA_QUALITY_AUDIT)
    )


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from event time to arrival in staging for stays and procedures, by month."""
    staging = TableStore(spark, data_dir)
    return monitoring.compute_arrival_lag(
        {feed: staging.read(feed.staged) for feed in FACT_FEEDS},
        read_calendar_period(staging),
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by department, year and month with subtotals, counting each stay once."""
    return revenue.rollup(
        *read_tables(
            spark, data_dir, FACT_ADMISSION, FACT_PROCEDURE, DIM_PATIENT, DIM_DOCTOR
        )
    )


def insurer_claim_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare insurance claims with treatment cost per insurer and discharge month."""
    return revenue.compute_claim_coverage(
        *read_tables(spark, data_dir, FACT_ADMISSION, DIM_PATIENT)
    )


def room_occupancy(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Count the stays in each room on each day."""
    return occupancy.compute_daily_room_occupancy(
        *read_tables(spark, data_dir, FACT_ADMISSION), period
    )


def room_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each room's peak number of concurrent stays and when it was first reached."""
    return occupancy.compute_peak_room_occupancy(
        *read_tables(spark, data_dir, FACT_ADMISSION)
    )


def daily_census(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Report daily admissions, discharges and midnight occupancy per department."""
    return occupancy.compute_daily_census(
        *read_tables(spark, data_dir, FACT_ADMISSION, DIM_DOCTOR), period
    )


def admissions_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize admissions by quarter, weekend flag and time of day."""
    warehouse = TableStore(spark, data_dir)
    dim_date = build_date_dimension(spark, read_calendar_period(warehouse))
    return occupancy.summarize_admission_patterns(
        warehouse.read(FACT_ADMISSION), dim_date, build_time_dimension(spark)
    )


def shift_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report admissions, discharges and procedures per department, weekday and shift."""
    return occupancy.compute_shift_workload(
        *read_tables(spark, data_dir, FACT_ADMISSION, FACT_PROCEDURE, DIM_DOCTOR)
    )


def readmission_rate(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_TIME
) -> DataFrame:
    """Report the observed 30-day readmission rate per department and discharge month."""
    tables = read_tables(spark, data_dir, FACT_ADMISSION, DIM_PATIENT, DIM_DOCTOR)
    return patients.compute_readmission_rates(*tables, observed_until=clock.date())


def care_episodes(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_TIME
) -> DataFrame:
    """Merge each patient's overlapping and adjacent stays into episodes of care."""
    return patients.build_care_episodes(
        *read_tables(spark, data_dir, FACT_ADMISSION, DIM_PATIENT),
        open_until=clock.date(),
    )


def approx_unique_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per department and month, then merge them to estimate distinct patients at three rollup levels."""
    sketches = patients.patient_sketches(
        *read_tables(spark, data_dir, FACT_ADMISSION, DIM_PATIENT, DIM_DOCTOR)
    )
    sketch_store = TableStore.scratch(spark, "sketches")
    sketch_store.replace(patients.PATIENT_SKETCHES, sketches)
    return patients.estimate_unique_patients(
        sketch_store.read(patients.PATIENT_SKETCHES)
    )


def _open_standard_reports(
    spark: SparkSession, data_dir: str, clock: datetime
) -> StandardReports:
    return StandardReports(TableStore(spark, data_dir), clock)
