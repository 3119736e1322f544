"""Check via Spark's event log that small loads and micro-batches cost about the same at any table size."""

import json
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.building import (
    MONDAY,
    ON_MONDAY,
    ON_TUESDAY,
    TUESDAY,
    doctor,
    patient,
    procedure,
    stay,
    values,
)
from wardhouse import model
from wardhouse.model import ADMISSIONS_RAW, DOCTORS_RAW, PATIENTS_RAW, PROCEDURES_RAW
from wardhouse.plans.full_load import load_warehouse
from wardhouse.plans.refresh import refresh_days
from wardhouse.sources.store import TableStore
from wardhouse.streaming import facts, monitors
from wardhouse.streaming.patients import PatientHistory

TABLE_SIZES = (200, 2_000)
ROWS_PER_FILE = 25


def measure_row_io(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run ``action`` and return the number of rows its tasks shuffled and wrote."""
    (log_path,) = Path(urlsplit(spark.conf.get("spark.eventLog.dir")).path).glob(
        "local-*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as event_log:
        event_log.seek(0, 2)
        action()
        listener_bus.waitUntilEmpty()
        tasks = [
            json.loads(line)
            for line in event_log
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ]
    metrics = [task["Task Metrics"] for task in tasks if "Task Metrics" in task]
    return Counter(
        shuffled=sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in metrics
        ),
        written=sum(task["Output Metrics"]["Records Written"] for task in metrics),
    )


def assert_bounded_growth(small_io: Counter, large_io: Counter) -> None:
    assert small_io["written"] > 0
    assert large_io["written"] <= small_io["written"] + 2 * ROWS_PER_FILE, (
        small_io,
        large_io,
    )
    assert large_io["shuffled"] <= small_io["shuffled"] + 6 * ROWS_PER_FILE, (
        small_io,
        large_io,
    )


def history(size: int) -> dict[model.Table, list[dict]]:
    ids = [f"{i:05}" for i in range(size)]
    return {
        PATIENTS_RAW: [patient(key) for key in ids],
        DOCTORS_RAW: [doctor(key) for key in ids],
        ADMISSIONS_RAW: [
            stay(
                key, patient_id=key, doctor_id=key, admission_date=datetime(2024, 1, 9)
            )
            for key in ids
        ],
        PROCEDURES_RAW: [
            procedure(key, admission_id=key, performing_doctor_id=key) for key in ids
        ],
    }


# An updated patient, a new doctor, a discharge, and a procedure for an admission at the other end of the key range.
INCREMENTAL_RECORDS = {
    PATIENTS_RAW: [patient("00100", ON_TUESDAY, phone="2")],
    DOCTORS_RAW: [doctor("new", ON_TUESDAY)],
    ADMISSIONS_RAW: [
        stay("00001", ON_TUESDAY, discharge_date=ON_MONDAY, treatment_cost=Decimal(7))
    ],
    PROCEDURES_RAW: [
        procedure(
            "00100a", ON_TUESDAY, admission_id="00199", performing_doctor_id="00100"
        )
    ],
}


@pytest.fixture(scope="module")
def session(spark) -> SparkSession:
    """Create a session with small files and a low broadcast threshold to simulate very large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", ROWS_PER_FILE)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 2_000)
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", 1_000)
    return session


def staged(session: SparkSession, records: dict[model.Table, list[dict]]) -> TableStore:
    staging = TableStore.scratch(session, "staging")
    staging.publish(
        *(staging.write_records(table, rows) for table, rows in records.items())
    )
    return staging


@pytest.fixture(scope="module")
def warehouses(session) -> list[TableStore]:
    stores = [TableStore.scratch(session, "warehouse") for _ in TABLE_SIZES]
    for size, warehouse in zip(TABLE_SIZES, stores):
        load_warehouse(staged(session, history(size)), warehouse, MONDAY)
    return stores


def test_incremental_load_io_is_bounded(session, warehouses):
    def measure_load(base_store: TableStore) -> Counter:
        warehouse = TableStore(session, base_store.location)
        row_io = measure_row_io(
            session,
            lambda: load_warehouse(
                staged(session, INCREMENTAL_RECORDS), warehouse, TUESDAY
            ),
        )
        incremental_metrics = values(warehouse.read(model.DAILY_HOSPITAL_METRICS))
        refresh_days(warehouse, TUESDAY)
        assert (
            values(warehouse.read(model.DAILY_HOSPITAL_METRICS)) == incremental_metrics
            and incremental_metrics[0][3:] != incremental_metrics[1][3:]
        )
        return row_io

    assert_bounded_growth(*map(measure_load, warehouses))


STREAMS = {
    PatientHistory: (),
    facts.AdmissionUpsert: (model.DIM_PATIENT, model.DIM_DOCTOR),
    facts.ProcedureInsert: (model.DIM_DOCTOR, model.FACT_PROCEDURE),
    facts.ProcedureRevenue: (),
    facts.OpenStays: (),
    monitors.OrphanProcedureMonitor: (model.FACT_ADMISSION,),
}


@pytest.mark.parametrize("kind", STREAMS, ids=lambda job_class: job_class.name)
def test_single_row_micro_batch_io_is_bounded(session, warehouses, kind):
    def measure_batch(size: int, warehouse: TableStore) -> Counter:
        job = kind(*map(warehouse.read, STREAMS[kind]))
        store = TableStore.scratch(session, "stream")

        def build_batch(records: dict[model.Table, list[dict]]) -> DataFrame:
            return job.transform(*map(staged(session, records).read, job.inputs))

        initial_records = history(size)
        # Use new procedure IDs with unknown admission IDs so that these streams retain the rows.
        unknown_ids = (
            {"procedure_id": f"{i:05}b", "admission_id": f"{i:05}b"}
            for i in range(size)
        )
        initial_records[PROCEDURES_RAW] = [
            row | ids for row, ids in zip(initial_records[PROCEDURES_RAW], unknown_ids)
        ]
        store.publish(*job.write_batch(store, build_batch(initial_records)))
        return measure_row_io(
            session, lambda: job.write_batch(store, build_batch(INCREMENTAL_RECORDS))
        )

    assert_bounded_growth(*map(measure_batch, TABLE_SIZES, warehouses))
