"""Streaming job entry points. Each replays a folder's feeds into a scratch store and returns the final table.

With ``in_order=False``, deliveries arrive out of order. The results are the same.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardhouse.model import (
    ADMISSIONS,
    DIM_DOCTOR,
    DIM_PATIENT,
    FACT_ADMISSION,
    FACT_PROCEDURE,
    LOAD_TIMESTAMP,
    Table,
)
from wardhouse.sources.calendars import read_calendar_period
from wardhouse.sources.csv_files import ledger_table
from wardhouse.sources.store import TableStore, read_tables
from wardhouse.streaming import facts, monitors
from wardhouse.streaming.files import FileIngest
from wardhouse.streaming.patients import STREAMED_PATIENTS, PatientHistory
from wardhouse.streaming.runner import StreamJob, replay


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest admission files as they arrive and return the per-file ingestion ledger."""
    ledger = _replay_and_read(
        spark, data_dir, FileIngest(), ledger_table(ADMISSIONS), in_order=False
    )
    return ledger.withColumnRenamed("amount", ADMISSIONS.amount)


def stream_patient_history(
    spark: SparkSession, data_dir: str, in_order: bool = True
) -> DataFrame:
    """Maintain the SCD Type 2 patient history from a stream of deliveries and return its versions."""
    return _replay_and_read(
        spark, data_dir, PatientHistory(), STREAMED_PATIENTS, in_order
    )


def stream_admission_upsert(
    spark: SparkSession, data_dir: str, in_order: bool = True
) -> DataFrame:
    """Upsert streamed admissions, looking up keys in the stored dimensions, and return the facts."""
    warehouse = TableStore(spark, data_dir)
    job = facts.AdmissionUpsert(
        warehouse.read(DIM_PATIENT),
        warehouse.read(DIM_DOCTOR),
        read_calendar_period(warehouse),
    )
    stays = _replay_and_read(spark, data_dir, job, facts.STREAMED_STAYS, in_order)
    return stays.drop("diagnosis_code", "diagnosis_description")


def stream_procedure_facts(
    spark: SparkSession, data_dir: str, in_order: bool = True
) -> DataFrame:
    """Insert each new procedure exactly once and return the inserted rows."""
    warehouse = TableStore(spark, data_dir)
    job = facts.ProcedureInsert(
        warehouse.read(DIM_DOCTOR),
        warehouse.read(FACT_PROCEDURE),
        read_calendar_period(warehouse),
    )
    return _replay_and_read(
        spark, data_dir, job, facts.STREAMED_PROCEDURES, in_order
    ).select(
        "procedure_id",
        "admission_id",
        "procedure_date_key",
        "procedure_time_key",
        "performing_doctor_key",
        "procedure_code",
        "procedure_name",
        "duration_minutes",
        "cost",
        LOAD_TIMESTAMP,
    )


def stream_procedure_revenue(
    spark: SparkSession, data_dir: str, in_order: bool = True
) -> DataFrame:
    """Incrementally aggregate daily procedure volume and revenue, applying corrections, and return the totals."""
    job = facts.ProcedureRevenue(read_calendar_period(TableStore(spark, data_dir)))
    return _replay_and_read(
        spark, data_dir, job, facts.PROCEDURE_REVENUE, in_order
    ).drop("priced_count")


def stream_open_stays(
    spark: SparkSession, data_dir: str, in_order: bool = True
) -> DataFrame:
    """Track open stays and return the occupancy per room."""
    return _replay_and_read(
        spark, data_dir, facts.OpenStays(), facts.ROOM_OCCUPANCY, in_order
    )


def stream_null_key_monitor(
    spark: SparkSession, data_dir: str, in_order: bool = True
) -> DataFrame:
    """Check the three audited feeds for null key fields and return the result per feed and load date."""
    return _replay_and_read(
        spark, data_dir, monitors.NullKeyMonitor(), monitors.NULL_KEY_OUTCOMES, in_order
    )


def stream_feed_silence(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 6, 2),
    in_order: bool = True,
) -> DataFrame:
    """Monitor the freshness of the four feeds and return each period in which one was overdue."""
    return _replay_and_read(
        spark,
        data_dir,
        monitors.FeedSilenceMonitor(as_of),
        monitors.FEED_SILENCES,
        in_order,
    )


def stream_orphan_procedures(
    spark: SparkSession, data_dir: str, in_order: bool = True
) -> DataFrame:
    """Match the procedure stream against the admission stream and return procedures with no matching stay."""
    job = monitors.OrphanProcedureMonitor(*read_tables(spark, data_dir, FACT_ADMISSION))
    return _replay_and_read(
        spark, data_dir, job, monitors.ORPHAN_ALERTS, in_order
    ).drop("due_at", "span")


def _replay_and_read(
    spark: SparkSession,
    data_dir: str,
    job: StreamJob,
    output_table: Table,
    in_order: bool,
) -> DataFrame:
    store = TableStore.scratch(spark, job.name)
    replay(job, TableStore(spark, data_dir), store, in_order=in_order)
    return store.read_own(output_table)
