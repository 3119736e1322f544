"""Test overlapping stays, double bookings and volume anomalies against hand-calculated results."""

from datetime import date, datetime, timedelta

from tests.building import create_df, patient, values
from wardhouse.model import (
    DIM_DOCTOR,
    DIM_PATIENT,
    FACT_ADMISSION,
    FACT_PROCEDURE,
    PATIENTS_RAW,
)
from wardhouse.quality import deliveries, stays


def test_detects_overlap_with_earlier_open_stay(spark):
    columns = ("admission_key", "patient_key", *FACT_ADMISSION.columns[4:8])
    rows = [
        (1, 1, 20240301, 800, None, None),
        (2, 2, 20240401, 800, 20240401, 1000),
        (3, 2, 20240501, 800, None, None),
        (4, 3, 20240301, 800, 20240302, 800),
        (5, 3, 20240302, 800, 20240303, 800),
        (6, 3, 20240303, 730, 20240304, 800),
    ]
    patients = create_df(spark, DIM_PATIENT, (1, "P"), (2, "P"), (3, "Q"))
    overlaps = stays.find_overlapping_stays(
        create_df(spark, FACT_ADMISSION.only(*columns), *rows), patients
    )
    assert values(overlaps) == [(2, "P", 1, 120), (6, "Q", 5, 30)]


def test_double_bookings_include_null_durations_and_ignore_duplicate_procedures(spark):
    rows = [
        (1, "a", 900, 60),
        (2, "a", 900, 60),
        (3, "b", 930, None),
        (4, "c", 945, 30),
    ]
    rows += [(5, "d", 1015, 0), (6, "e", 1015, 9)]
    columns = (
        "procedure_key",
        "procedure_id",
        "procedure_time_key",
        "duration_minutes",
    )
    common_fields = {"procedure_date_key": 20240301, "performing_doctor_key": 1}
    procedures = create_df(
        spark,
        FACT_PROCEDURE,
        *(dict(zip(columns, row)) | common_fields for row in rows)
    )
    assert values(
        stays.find_double_bookings(procedures, create_df(spark, DIM_DOCTOR, (1, "D")))
    ) == [
        (3, "D", 1, None),
        (4, "D", 1, 15),
    ]


def test_flags_volume_surge_and_stopped_feed_in_any_year(spark):
    timestamps = [
        datetime(2031, 1, 1, 9) + timedelta(days=day)
        for day in [*range(31), 29, 29, 29]
    ]
    staged = create_df(
        spark,
        PATIENTS_RAW,
        *(patient("P", timestamp) for timestamp in [*timestamps, None])
    )
    assert values(deliveries.find_volume_anomalies(staged, today=date(2031, 2, 3))) == [
        (date(2031, 1, 30), 4, 1.0, "surge"),
        (date(2031, 2, 1), 0, 1.0, "drop"),
        (date(2031, 2, 2), 0, 1.0, "drop"),
    ]
