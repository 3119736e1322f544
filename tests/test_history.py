"""Tests for the tables written when dimension history is repaired or replayed."""

from tests.building import MONDAY, TUESDAY, values
from wardhouse.history import inspection, rebuilding
from wardhouse.model import DIM_PATIENT, FACT_ADMISSION, PATIENTS, PATIENTS_RAW
from wardhouse.sources.store import TableStore


def test_repair_removes_gaps_and_overlaps_and_is_idempotent(spark, awkward_dir):
    warehouse = TableStore(spark, awkward_dir).branch()
    original_admissions = values(warehouse.read(FACT_ADMISSION))
    assert not inspection.find_invalid_histories(
        warehouse.read(DIM_PATIENT), PATIENTS
    ).isEmpty()

    key_mapping = dict(
        values(
            rebuilding.repair_patients(warehouse, MONDAY),
            "patient_key",
            "surviving_key",
        )
    )
    repaired_rows = values(warehouse.read(DIM_PATIENT))
    assert (
        inspection.find_invalid_histories(warehouse.read(DIM_PATIENT), PATIENTS)
        .where("overlaps + gaps > 0")
        .isEmpty()
    )
    assert [row[0] for row in repaired_rows] == sorted(set(key_mapping.values()))
    expected_admissions = [
        (*row[:2], key_mapping.get(row[2]), *row[3:]) for row in original_admissions
    ]
    assert values(warehouse.read(FACT_ADMISSION)) == expected_admissions

    rerun_df = rebuilding.repair_patients(warehouse, TUESDAY)
    assert rerun_df.where("patient_key != surviving_key OR stays_moved > 0").isEmpty()
    assert values(warehouse.read(DIM_PATIENT)) == repaired_rows


def test_replayed_dimension_has_unique_keys_and_valid_history(
    spark, sample_data, warehouse
):
    staged_df = TableStore(spark, str(sample_data / "sf0.001")).read(PATIENTS_RAW)
    warehouse.replace(
        DIM_PATIENT, rebuilding.replay_dimension(staged_df, PATIENTS, MONDAY)
    )
    keys = values(warehouse.read(DIM_PATIENT), "patient_key")
    assert len(set(keys)) == len(keys) > 200
    assert inspection.find_invalid_histories(
        warehouse.read(DIM_PATIENT), PATIENTS
    ).isEmpty()
