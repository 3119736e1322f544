"""Predefined ingestion jobs over a directory of tables. They write to scratch space and never modify the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wardhouse.model import (
    ADMISSION_FILE_LINES,
    ADMISSIONS,
    ADMISSIONS_RAW,
    PATIENTS,
    PATIENTS_RAW,
    LOAD_TIMESTAMP,
)
from wardhouse.sources import csv_files
from wardhouse.sources.staging import clean, get_latest_records
from wardhouse.sources.store import TableStore

CLEAN_PATIENTS = PATIENTS.side_table("clean")


def ingest_admission_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landed admission files, quarantine invalid lines and return the staged rows."""
    staging = TableStore.scratch(spark, "staging")
    csv_files.ingest_lines(
        staging, TableStore(spark, data_dir).read(ADMISSION_FILE_LINES), ADMISSIONS
    )
    staged = staging.read(csv_files.landed_table(ADMISSIONS))
    return staged.select(
        "source_file",
        "line_number",
        ADMISSIONS.id,
        *ADMISSIONS.attributes,
        LOAD_TIMESTAMP,
    )


def file_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing, extra and reordered columns of each landed admission file."""
    return csv_files.detect_schema_drift(
        TableStore(spark, data_dir).read(ADMISSION_FILE_LINES), ADMISSIONS
    )


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalized patient feed to the clean zone and return it."""
    clean_zone = TableStore.scratch(spark, "clean")
    clean_zone.replace(
        CLEAN_PATIENTS, clean(TableStore(spark, data_dir).read(PATIENTS_RAW))
    )
    return clean_zone.read(CLEAN_PATIENTS)


def latest_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each admission, along with its source row count."""
    return get_latest_records(
        TableStore(spark, data_dir).read(ADMISSIONS_RAW),
        ADMISSIONS,
        staged_rows=count("*"),
    )
