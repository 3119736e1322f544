"""Built-in history jobs for a directory of tables. They write to scratch space, never to the input directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardhouse.defaults import LOAD_TIME, HISTORY_PERIOD
from wardhouse.history import inspection, rebuilding
from wardhouse.model import (
    ADMISSIONS_RAW,
    DIM_DOCTOR,
    DIM_PATIENT,
    DIMENSION_FEEDS,
    FACT_ADMISSION,
    PATIENTS,
    PATIENTS_RAW,
)
from wardhouse.operators.rows import union_with_label
from wardhouse.operators.versions import END, START
from wardhouse.periods import Period
from wardhouse.sources.store import TableStore, read_tables


def patient_version_history(
    spark: SparkSession, data_dir: str, patient_id: str | None = None
) -> DataFrame:
    """Return patient versions numbered chronologically, optionally filtered to one patient."""
    versions_df = TableStore(spark, data_dir).read(DIM_PATIENT)
    if patient_id is not None:
        versions_df = versions_df.where(versions_df.patient_id == patient_id)
    return inspection.number_versions(versions_df, PATIENTS, "phone", "email")


def check_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients and doctors with invalid version history, with counts for each type of violation."""
    read = TableStore(spark, data_dir).read
    invalid_by_table = {
        feed.target.name: inspection.find_invalid_histories(read(feed.target), feed)
        for feed in DIMENSION_FEEDS
    }
    return union_with_label("table_name", invalid_by_table)


def patient_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level differences between staged patients and the dimension, including those the loader ignores."""
    return inspection.find_field_changes(
        *read_tables(spark, data_dir, PATIENTS_RAW, DIM_PATIENT), PATIENTS
    )


def month_end_patient_snapshots(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Count patients by state and insurer as of each month end."""
    patients_df = TableStore(spark, data_dir).read(DIM_PATIENT)
    return inspection.month_end_counts(
        patients_df, PATIENTS, period, "state", "insurance_provider"
    )


def admissions_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's insurer and department as of admission."""
    return inspection.join_versions_at_admission(
        *read_tables(spark, data_dir, FACT_ADMISSION, DIM_PATIENT, DIM_DOCTOR)
    )


def replay_patient_history(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Rebuild and write the patient dimension as if the loader had run after each staged batch."""
    table = DIM_PATIENT.with_columns(version_number="int")
    warehouse = TableStore.scratch(spark, "warehouse")
    staged_df = TableStore(spark, data_dir).read(PATIENTS_RAW)
    warehouse.replace(table, rebuilding.replay_dimension(staged_df, PATIENTS, clock))
    return warehouse.read(table).select(
        "patient_id", "version_number", *PATIENTS.attributes, START, END, "is_current"
    )


def repair_patient_history(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Repair the patient dimension and its stays, and return the mapping from original to surviving keys."""
    return rebuilding.repair_patients(TableStore(spark, data_dir).branch(), clock)


def room_reassignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each stay's room assignment history, which the fact table does not retain."""
    warehouse = TableStore.scratch(spark, "warehouse")
    warehouse.replace(
        rebuilding.ROOM_HISTORY,
        rebuilding.room_history(*read_tables(spark, data_dir, ADMISSIONS_RAW)),
    )
    return warehouse.read(rebuilding.ROOM_HISTORY)
