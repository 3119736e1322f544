"""Tests for SCD Type 2 and insert-only loads of the patient and doctor dimensions."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.building import (
    MONDAY,
    ON_TUESDAY,
    TUESDAY,
    WEDNESDAY,
    doctor,
    create_df,
    patient,
    values,
)
from wardhouse.model import (
    DIM_DOCTOR,
    DIM_PATIENT,
    DOCTORS,
    DOCTORS_RAW,
    LOAD_CONTROL,
    PATIENTS,
    PATIENTS_RAW,
)
from wardhouse.operators.versions import END, START
from wardhouse.plans.control import ClockBehindWatermark, LoadResult
from wardhouse.plans.dimensions import (
    DOCTOR_CHANGE_RULE,
    INSERT_ONLY_RULE,
    PATIENT_CHANGE_RULE,
    load_dimension,
)
from wardhouse.plans.rejects import reject_table


def load(warehouse, run_time, *rows, rule=PATIENT_CHANGE_RULE):
    return load_dimension(
        warehouse,
        PATIENTS,
        create_df(warehouse.spark, PATIENTS_RAW, *rows),
        run_time,
        rule,
    )


def test_change_expires_current_version_and_rerun_is_idempotent(warehouse):
    load(warehouse, MONDAY, patient("P"), patient("gone"))
    initial_keys = values(warehouse.read(DIM_PATIENT), "patient_key", "patient_id")
    staged = [
        patient("P"),
        patient("P", ON_TUESDAY, phone="2", last_name="Wed"),
        patient("new", None),
        patient(None),
    ]

    assert load(warehouse, TUESDAY, *staged) == LoadResult(2, inserted=1, updated=1)
    assert load(warehouse, WEDNESDAY, *staged) == LoadResult(0, 0)
    assert values(
        warehouse.read(DIM_PATIENT),
        "patient_id",
        START,
        END,
        "is_current",
        "last_name",
        "updated_date",
    ) == [
        ("P", MONDAY, TUESDAY - timedelta(seconds=1), False, "Test", TUESDAY),
        ("P", TUESDAY, None, True, "Wed", TUESDAY),
        ("gone", MONDAY, None, True, "Test", MONDAY),
        ("new", TUESDAY, None, True, "Test", TUESDAY),
    ]
    keys = values(warehouse.read(DIM_PATIENT), "patient_key", "patient_id")
    assert keys[:2] == initial_keys and len(dict(keys)) == 4
    assert values(warehouse.read(reject_table(PATIENTS)), "patient_id", "reason") == [
        (None, "null_id")
    ]
    control_rows = values(warehouse.read(LOAD_CONTROL))
    assert control_rows == [
        ("patients", WEDNESDAY, WEDNESDAY, "SUCCESS", 0, MONDAY, WEDNESDAY)
    ]


@pytest.mark.parametrize(
    "options, changed",
    [
        ({}, ["case", "padded"]),
        ({"null_safe": True}, ["case", "cleared", "filled", "padded"]),
        ({"ignore_case": True}, []),
        ({"null_safe": True, "ignore_case": True}, ["cleared", "filled"]),
    ],
)
def test_change_detection_options(warehouse, options, changed):
    updates = {
        "filled": {"email": "e"},
        "cleared": {"phone": None},
        "case": {"city": "ULM "},
        "padded": {"city": " \tUlm\t"},
        "name": {"first_name": "Z"},
    }
    load(
        warehouse, MONDAY, *(patient(patient_id, city="Ulm") for patient_id in updates)
    )
    staged = (
        patient(patient_id, city="Ulm") | update
        for patient_id, update in updates.items()
    )
    load(warehouse, TUESDAY, *staged, rule=replace(PATIENT_CHANGE_RULE, **options))
    assert [
        patient_id
        for (patient_id,) in values(
            warehouse.read(DIM_PATIENT).where("NOT is_current"), "patient_id"
        )
    ] == changed


def test_expires_duplicate_current_versions_and_skips_ids_without_current_version(
    spark, warehouse
):
    existing = [
        ("twice", "1", True),
        ("twice", "2", True),
        ("expired", "2", False),
        ("unflagged", "2", None),
    ]
    versions = (
        {
            "patient_key": key,
            "patient_id": patient_id,
            "phone": phone,
            "is_current": is_current,
            START: MONDAY,
        }
        for key, (patient_id, phone, is_current) in enumerate(existing)
    )
    warehouse.append(DIM_PATIENT, create_df(spark, DIM_PATIENT, *versions))

    load(warehouse, TUESDAY, patient("twice"), patient("expired"), patient("unflagged"))
    flags = [
        row[1:]
        for row in values(
            warehouse.read(DIM_PATIENT), "patient_key", "patient_id", "is_current"
        )
    ]
    assert flags == [
        ("twice", False),
        ("twice", False),
        ("expired", False),
        ("unflagged", None),
        ("twice", True),
    ]


@pytest.mark.parametrize(
    "rule, versions",
    [
        (INSERT_ONLY_RULE, [(1000, True)]),
        (DOCTOR_CHANGE_RULE, [(1000, False), (2000, True)]),
    ],
)
def test_salary_change_is_stored_only_when_doctor_history_is_tracked(
    spark, warehouse, rule, versions
):
    for run_time, salary in ((MONDAY, 1000), (TUESDAY, 2000)):
        load_dimension(
            warehouse,
            DOCTORS,
            create_df(spark, DOCTORS_RAW, doctor("D", salary=Decimal(salary))),
            run_time,
            rule,
        )
    assert values(warehouse.read(DIM_DOCTOR), "salary", "is_current") == versions


def test_rerun_at_same_timestamp_fails_if_data_changed(warehouse):
    load(warehouse, MONDAY, patient("P"))
    assert load(warehouse, MONDAY, patient("P")) == LoadResult(0, 0)
    with pytest.raises(ClockBehindWatermark):
        load(warehouse, MONDAY, patient("P", phone="2"))
    assert values(warehouse.read(DIM_PATIENT), "phone", END) == [("1", None)]
