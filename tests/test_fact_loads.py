"""Tests for incremental loads of the admission and procedure fact tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.building import (
    MONDAY,
    ON_MONDAY,
    ON_TUESDAY,
    ON_WEDNESDAY,
    TUESDAY,
    create_df,
    patient,
    procedure,
    stay,
    values,
)
from wardhouse.defaults import CALENDAR_PERIOD
from wardhouse.model import (
    ADMISSIONS,
    ADMISSIONS_RAW,
    DIM_DOCTOR,
    DIM_PATIENT,
    DOCTORS_RAW,
    FACT_ADMISSION,
    FACT_PROCEDURE,
    LOAD_CONTROL,
    PATIENTS_RAW,
    PROCEDURES,
    PROCEDURES_RAW,
    LOAD_TIMESTAMP,
)
from wardhouse.operators.constraints import ConstraintViolation
from wardhouse.periods import Period
from wardhouse.plans.control import INITIAL_WATERMARK, LoadResult
from wardhouse.plans.facts import load_admissions, load_procedures
from wardhouse.plans.full_load import prepare_warehouse
from wardhouse.plans.late_parents import pending_facts_table, release_late_facts
from wardhouse.plans.rejects import reject_table


@pytest.fixture(autouse=True)
def known_patient_and_doctor(spark, warehouse):
    prepare_warehouse(warehouse, MONDAY, CALENDAR_PERIOD)
    versions = (
        {"patient_key": key, "patient_id": "P", "is_current": key < 3}
        for key in (1, 2, 3)
    )
    warehouse.append(DIM_PATIENT, create_df(spark, DIM_PATIENT, *versions))
    warehouse.append(
        DIM_DOCTOR,
        create_df(
            spark, DIM_DOCTOR, {"doctor_key": 7, "doctor_id": "D", "is_current": True}
        ),
    )


def load_admission_rows(warehouse, run_time, *rows, calendar=CALENDAR_PERIOD):
    return load_admissions(
        warehouse, create_df(warehouse.spark, ADMISSIONS_RAW, *rows), run_time, calendar
    )


def test_correction_reopens_admission_and_rewrites_only_its_month_partition(warehouse):
    discharged = stay("A", discharge_date=datetime(2024, 3, 3, 0, 1))
    january_row = stay("J", admission_date=datetime(2024, 1, 9))
    load_admission_rows(warehouse, MONDAY, discharged, january_row)
    immutable_columns = (
        "patient_key",
        "admission_date_key",
        "admission_time_key",
        "room_number",
    )
    columns = (*immutable_columns, "length_of_stay_days", "treatment_cost")
    assert values(warehouse.read(FACT_ADMISSION, ["202403"]), *columns) == [
        (2, 20240301, 1430, "R1", 2, 100)
    ]
    initial_keys = values(
        warehouse.read(FACT_ADMISSION), "admission_key", "admission_id"
    )
    january_files = warehouse.read(FACT_ADMISSION, ["202401"]).inputFiles()

    correction = stay(
        "A",
        ON_TUESDAY,
        room_number="R2",
        treatment_cost=None,
        patient_id="?",
        admission_date=None,
    )
    result = load_admission_rows(
        warehouse,
        TUESDAY,
        discharged,
        january_row,
        correction,
        *(stay(admission_id, ON_TUESDAY) for admission_id in "XYZ")
    )

    assert result == LoadResult(7, inserted=3, updated=1, months=(date(2024, 3, 1),))
    facts_df = warehouse.read(FACT_ADMISSION)
    assert values(facts_df.where("admission_id = 'A'"), *columns) == [
        (2, 20240301, 1430, "R1", None, None)
    ]
    assert values(facts_df, "admission_key", "admission_id")[:2] == initial_keys
    assert warehouse.read(FACT_ADMISSION, ["202401"]).inputFiles() == january_files


def test_rows_at_or_before_watermark_are_neither_loaded_nor_rejected(warehouse):
    load_admission_rows(warehouse, MONDAY)
    timestamps = {
        "before": ON_MONDAY,
        "at": MONDAY,
        "unstamped": None,
        "after": ON_TUESDAY,
    }
    load_admission_rows(
        warehouse,
        TUESDAY,
        *(stay(admission_id, ts) for admission_id, ts in timestamps.items())
    )
    assert values(warehouse.read(FACT_ADMISSION), "admission_id") == [("after",)]
    assert warehouse.read(reject_table(ADMISSIONS)).isEmpty()


def test_reject_table_stores_full_row_with_first_failure_reason(warehouse):
    load_admission_rows(
        warehouse,
        MONDAY,
        stay(None),
        stay("1", discharge_date=datetime(2099, 12, 31), patient_id="?"),
        stay("2", patient_id="p", doctor_id="?"),
        stay("3", doctor_id=None, admission_date=None),
        stay("4", admission_date=datetime(1900, 1, 1)),
    )
    rejects = values(
        warehouse.read(reject_table(ADMISSIONS)),
        "admission_id",
        "reason",
        "room_number",
    )
    assert [row[1] for row in rejects] == [
        "null_id",
        "bad_discharge_date",
        "no_patient",
        "no_doctor",
        "bad_date",
    ]
    assert {row[2] for row in rejects} == {"R1"} and warehouse.read(
        FACT_ADMISSION
    ).isEmpty()


def test_foreign_key_violation_fails_load_without_committing_facts(warehouse):
    extended_calendar = Period(CALENDAR_PERIOD.first, date(2030, 1, 1))
    with pytest.raises(ConstraintViolation, match="foreign key discharge_date_key"):
        load_admission_rows(
            warehouse,
            MONDAY,
            stay("A", discharge_date=datetime(2029, 1, 1)),
            calendar=extended_calendar,
        )
    control_df = warehouse.read(LOAD_CONTROL, ["admissions"])
    assert values(control_df, "load_status", "last_successful_load") == [
        ("FAILED", INITIAL_WATERMARK)
    ]
    assert not warehouse.has(FACT_ADMISSION)


def test_procedure_load_is_insert_only(spark, warehouse):
    load_admission_rows(warehouse, MONDAY, stay("A"))
    first_batch = [procedure("1"), procedure("orphan", admission_id="?")]
    load_procedures(
        warehouse,
        create_df(spark, PROCEDURES_RAW, *first_batch),
        MONDAY,
        CALENDAR_PERIOD,
    )
    second_batch = [
        procedure(procedure_id, ON_TUESDAY, cost=Decimal(99)) for procedure_id in "12"
    ]
    result = load_procedures(
        warehouse,
        create_df(spark, PROCEDURES_RAW, *first_batch, *second_batch),
        TUESDAY,
        CALENDAR_PERIOD,
    )

    assert result.records_loaded == 1
    facts = values(
        warehouse.read(FACT_PROCEDURE),
        "procedure_key",
        "procedure_id",
        "cost",
        "performing_doctor_key",
    )
    assert [row[1:] for row in facts] == [("1", 10, 7), ("2", 99, 7)]
    assert values(
        warehouse.read(reject_table(PROCEDURES)), "procedure_id", "reason"
    ) == [("orphan", "no_stay")]


def test_early_arriving_admission_is_restaged_once_as_of_patient_arrival(
    spark, staging, warehouse
):
    admissions = [
        stay("A", ON_MONDAY, patient_id="late"),
        stay("A", MONDAY, patient_id="late", room_number="R2"),
        stay("A", ON_WEDNESDAY, patient_id="late", room_number="R3"),
        stay("B", patient_id="never"),
        stay("punctual"),
    ]
    staging.append(ADMISSIONS_RAW, create_df(spark, ADMISSIONS_RAW, *admissions))
    staging.append(PROCEDURES_RAW, create_df(spark, PROCEDURES_RAW, procedure("1")))
    staging.append(
        PATIENTS_RAW, create_df(spark, PATIENTS_RAW, patient("late", ON_TUESDAY))
    )
    staging.append(DOCTORS_RAW, create_df(spark, DOCTORS_RAW))

    release_late_facts(staging, warehouse)
    late_facts_df = release_late_facts(staging, warehouse)

    assert values(late_facts_df, "record_id", "ready_at") == [
        ("1", ON_TUESDAY),
        ("A", ON_TUESDAY),
        ("B", None),
    ]
    staged = values(
        staging.read(ADMISSIONS_RAW).where("admission_id = 'A'"),
        LOAD_TIMESTAMP,
        "room_number",
    )
    assert staged == [
        (ON_MONDAY, "R1"),
        (MONDAY, "R2"),
        (ON_TUESDAY, "R2"),
        (ON_WEDNESDAY, "R3"),
    ]
    assert values(staging.read(PROCEDURES_RAW), LOAD_TIMESTAMP) == [
        (ON_MONDAY,),
        (ON_TUESDAY,),
    ]
    assert values(
        staging.read(pending_facts_table(ADMISSIONS)), "admission_id", "patient_id"
    ) == [("B", "never")]
