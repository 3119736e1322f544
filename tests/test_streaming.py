"""Test streaming jobs one micro-batch at a time: late data, corrections, restarts and batch replays."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    ON_MONDAY,
    ON_TUESDAY,
    ON_WEDNESDAY,
    WEDNESDAY,
    create_df,
    patient,
    procedure,
    stay,
    values,
)
from wardhouse import model
from wardhouse.model import ADMISSIONS_RAW, FACT_ADMISSION, PATIENTS_RAW, PROCEDURES_RAW
from wardhouse.operators.versions import START
from wardhouse.sources.csv_files import landed_table
from wardhouse.sources.store import TableStore
from wardhouse.streaming import facts, monitors
from wardhouse.streaming.compaction import STREAM_TABLES, compact_table
from wardhouse.streaming.files import FileIngest
from wardhouse.streaming.patients import (
    PATIENT_STATES,
    STREAMED_PATIENTS,
    PatientHistory,
)
from wardhouse.streaming.runner import StreamJob, start


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands rows, runs a job from its checkpoint until caught up, and returns its store."""

    def run(job, table, *rows) -> TableStore:
        if rows:
            create_df(spark, table, *rows).coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/landing/{table.name}"
            )
        start(
            job,
            f"{tmp_path}/landing",
            TableStore.open_or_create(spark, f"{tmp_path}/store"),
        ).awaitTermination()
        return TableStore(spark, f"{tmp_path}/store")

    return run


def test_late_record_is_merged_into_patient_history_in_order(deliver):
    def run_batch(*rows):
        store = deliver(PatientHistory(), PATIENTS_RAW, *rows)
        return values(store.read(STREAMED_PATIENTS), START, "phone", "is_current")

    assert run_batch(patient("P"), patient("P", ON_WEDNESDAY)) == [
        (ON_MONDAY, "1", True)
    ]
    assert run_batch(patient("P", ON_TUESDAY, phone=None)) == [
        (ON_MONDAY, "1", False),
        (ON_TUESDAY, None, False),
        (ON_WEDNESDAY, "1", True),
    ]
    assert run_batch(patient("P", ON_TUESDAY)) == [(ON_MONDAY, "1", True)]


def test_correction_retracts_revenue_from_original_month(deliver):
    def run_batch(*rows):
        daily_revenue = deliver(facts.ProcedureRevenue(), PROCEDURES_RAW, *rows).read(
            facts.PROCEDURE_REVENUE
        )
        return values(
            daily_revenue,
            "procedure_day",
            "procedure_code",
            "procedure_count",
            "total_revenue",
        )

    assert run_batch(procedure("1", ON_TUESDAY)) == [(date(2024, 3, 2), "X", 1, 10)]
    corrected = procedure(
        "1", ON_WEDNESDAY, procedure_date=datetime(2024, 1, 5), cost=Decimal(7)
    )
    assert run_batch(corrected) == [(date(2024, 1, 5), "X", 1, 7)]
    assert run_batch(procedure("1", ON_MONDAY), corrected | {"procedure_id": "2"}) == [
        (date(2024, 1, 5), "X", 2, 14)
    ]


def test_room_occupancy_tracks_discharged_and_reopened_stay(deliver):
    def run_batch(row):
        store = deliver(facts.OpenStays(), ADMISSIONS_RAW, row)
        return values(store.read(facts.ROOM_OCCUPANCY), "room_number", "open_stays")

    assert run_batch(stay("A")) == [("R1", 1)]
    assert run_batch(stay("A", ON_TUESDAY, discharge_date=ON_TUESDAY)) == []
    assert run_batch(stay("A", ON_WEDNESDAY, room_number="R2")) == [("R2", 1)]


def test_orphan_alert_is_cleared_only_by_admission_within_window(spark, deliver):
    job = monitors.OrphanProcedureMonitor(create_df(spark, FACT_ADMISSION))
    epsilon = timedelta(microseconds=1)
    earliest = ON_MONDAY - timedelta(days=90)
    latest = ON_TUESDAY
    arrivals = {
        "too early": earliest - epsilon,
        "earliest": earliest,
        "latest": latest,
        "too late": latest + epsilon,
    }

    store_before = deliver(
        job, PROCEDURES_RAW, *(procedure(name, admission_id=name) for name in arrivals)
    )
    assert store_before.read(monitors.ORPHAN_ALERTS).count() == 4
    store_after = deliver(
        job, ADMISSIONS_RAW, *(stay(name, stamp) for name, stamp in arrivals.items())
    )
    assert values(store_after.read(monitors.ORPHAN_ALERTS), "procedure_id") == [
        ("too early",),
        ("too late",),
    ]


def test_late_record_splits_feed_gap(deliver):
    def run_batch(*rows):
        store = deliver(monitors.FeedSilenceMonitor(WEDNESDAY), PATIENTS_RAW, *rows)
        return values(
            store.read(monitors.FEED_SILENCES), "next_delivery", "silent_hours"
        )

    assert run_batch(patient("P")) == [(None, 61)]
    assert run_batch(patient("P", ON_WEDNESDAY)) == [(ON_WEDNESDAY, 48)]
    assert run_batch(patient("P", ON_TUESDAY)) == []


def file_lines(name: str, stamp: datetime) -> list[tuple]:
    return [(name, 1, "admission_id", stamp), (name, 2, name, stamp)]


# Job class -> (input table, row factory, output table, record count expression).
CRASH_CASES = {
    FileIngest: (
        model.ADMISSION_FILE_LINES,
        file_lines,
        landed_table(model.ADMISSIONS),
        "count(*)",
    ),
    PatientHistory: (PATIENTS_RAW, patient, PATIENT_STATES, "count(*)"),
    facts.AdmissionUpsert: (
        ADMISSIONS_RAW,
        stay,
        facts.FIRST_LAST_DELIVERIES,
        "count(*)",
    ),
    facts.ProcedureInsert: (
        PROCEDURES_RAW,
        procedure,
        facts.STREAMED_PROCEDURES,
        "count(*)",
    ),
    facts.ProcedureRevenue: (
        PROCEDURES_RAW,
        procedure,
        facts.PROCEDURE_REVENUE,
        "sum(procedure_count)",
    ),
    facts.OpenStays: (ADMISSIONS_RAW, stay, facts.ROOM_OCCUPANCY, "sum(open_stays)"),
    monitors.NullKeyMonitor: (
        PATIENTS_RAW,
        patient,
        monitors.NULL_KEY_OUTCOMES,
        "sum(total_rows)",
    ),
    monitors.FeedSilenceMonitor: (
        PATIENTS_RAW,
        patient,
        monitors.DELIVERY_DAYS,
        "count(*)",
    ),
    monitors.OrphanProcedureMonitor: (
        PROCEDURES_RAW,
        procedure,
        monitors.ORPHAN_ALERTS,
        "count(*)",
    ),
}


def create_stream_job(spark, job_class: type[StreamJob]) -> StreamJob:
    doctors = create_df(
        spark, model.DIM_DOCTOR, {"doctor_key": 1, "doctor_id": "D", "is_current": True}
    )
    constructor_args = {
        facts.AdmissionUpsert: (create_df(spark, model.DIM_PATIENT), doctors),
        facts.ProcedureInsert: (doctors, create_df(spark, model.FACT_PROCEDURE)),
        monitors.FeedSilenceMonitor: (WEDNESDAY,),
        monitors.OrphanProcedureMonitor: (create_df(spark, FACT_ADMISSION),),
    }
    return job_class(*constructor_args.get(job_class, ()))


@pytest.mark.parametrize("kind", StreamJob.__subclasses__(), ids=lambda kind: kind.name)
def test_batches_commit_exactly_once_despite_crashes_before_and_after_publish(
    spark, deliver, monkeypatch, kind
):
    job, (input_table, make_rows, output_table, count_expr), publish = (
        create_stream_job(spark, kind),
        CRASH_CASES[kind],
        TableStore.publish,
    )

    def deliver_record(name: str, stamp: datetime) -> TableStore:
        rows = make_rows(name, stamp)
        return deliver(job, input_table, *(rows if isinstance(rows, list) else [rows]))

    def crash_before_publish(*args, **kwargs):
        raise OSError("power cut")

    def crash_after_publish(*args, **kwargs):
        publish(*args, **kwargs)
        raise OSError("power cut")

    for crash, name, stamp in (
        (crash_before_publish, "P", ON_MONDAY),
        (crash_after_publish, "Q", ON_TUESDAY),
    ):
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patched.setattr(TableStore, "publish", crash)
            deliver_record(name, stamp)
    store = deliver_record("R", ON_WEDNESDAY)
    assert values(store.read(output_table).selectExpr(count_expr)) == [(3,)]

    for stream_table in filter(store.has, STREAM_TABLES):
        compact_table(store, stream_table)
    assert values(store.read(output_table).selectExpr(count_expr)) == [(3,)]
