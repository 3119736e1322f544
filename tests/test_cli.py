"""Tests for the CLI using synthetic input files."""

import pytest

from tests.building import (
    MONDAY,
    ON_TUESDAY,
    TUESDAY,
    WEDNESDAY,
    doctor,
    create_df,
    patient,
    stay,
    values,
)
from wardhouse import cli, model
from wardhouse.model import ADMISSIONS_RAW
from wardhouse.operators.constraints import ConstraintViolation
from wardhouse.sources.store import TableStore
from wardhouse.streaming.facts import ROOM_OCCUPANCY, STAY_LOG


def test_csv_ingest_to_report_end_to_end(spark, tmp_path, capsys):
    csv_by_feed = {
        "patients": "patient_id,first_name,last_name,date_of_birth\nP,Ada,Test,1990-01-31\n",
        "doctors": "department,doctor_id\nCardiology,D\n",
        "admissions": "admission_id,patient_id,doctor_id,admission_date,treatment_cost\n"
        "A,P,D,2024-03-01 10:00:00,100\n",
        "procedures": "procedure_id,admission_id,performing_doctor_id,procedure_date,cost,duration_minutes\r\n"
        "1,A,D,2024-03-02 09:00:00,10.5,30\r\n2,A,D,2024-03-02 11:00:00,20,45\r\n",
    }
    staging, warehouse, report = (
        str(tmp_path / name) for name in ("staging", "warehouse", "report")
    )
    for feed, text in csv_by_feed.items():
        (tmp_path / f"{feed}.csv").write_bytes(text.encode())
        cli.main(
            [
                "ingest",
                feed,
                str(tmp_path / f"{feed}.csv"),
                staging,
                "--clock",
                "2024-03-04 09:00",
            ]
        )
    cli.main(["load", staging, warehouse, "--clock", str(MONDAY)])
    cli.main(["compact", warehouse, "fact_procedure", "202403"])
    cli.main(["refresh", warehouse, "2024-03-01", "2024-03-04"])
    cli.main(
        [
            "sql",
            warehouse,
            "SELECT * FROM v_department_revenue",
            "--clock",
            str(MONDAY),
            "--output",
            report,
        ]
    )
    cli.main(
        ["sql", warehouse, "SELECT average_procedure_duration FROM doctor_productivity"]
    )

    assert values(spark.read.parquet(report)) == [
        ("Cardiology", 1, 2, 200, 100.0, 30.5, 2)
    ]
    stdout = capsys.readouterr().out
    assert "procedures: 2 inserted, 0 updated" in stdout and "37.50" in stdout


def test_stream_processes_landed_files_and_compact_deduplicates_log(
    spark, tmp_path, empty_dir
):
    for day, row in enumerate([stay("A"), stay("A", ON_TUESDAY, room_number="R2")], 1):
        create_df(spark, ADMISSIONS_RAW, row).write.parquet(
            f"{tmp_path}/landing/admissions_raw/{day}"
        )
        cli.main(
            [
                "stream",
                "open_stays",
                f"{tmp_path}/landing",
                empty_dir,
                f"{tmp_path}/board",
            ]
        )
        occupancy_df = TableStore(spark, f"{tmp_path}/board").read(ROOM_OCCUPANCY)
        assert values(occupancy_df, "room_number", "open_stays") == [(f"R{day}", 1)]
    cli.main(["compact", f"{tmp_path}/board", "stay_log"])
    assert values(
        TableStore(spark, f"{tmp_path}/board").read(STAY_LOG),
        "admission_id",
        "room_number",
    ) == [("A", "R2")]


def test_load_options_and_job_arguments(spark, staging, warehouse, capsys):
    def stage_rows(table, *rows):
        staging.append(table, create_df(spark, table, *rows))

    def run_load(run_time, *options):
        cli.main(
            [
                "load",
                staging.location,
                warehouse.location,
                "--clock",
                str(run_time),
                *options,
            ]
        )
        return TableStore(spark, warehouse.location)

    stage_rows(model.PATIENTS_RAW, patient(" other ", city="x" * 101))
    with pytest.raises(ConstraintViolation, match="width of city"):
        run_load(MONDAY, "--enforce-widths", "--feeds", "patients")
    stage_rows(model.DOCTORS_RAW, doctor("D"))
    stage_rows(ADMISSIONS_RAW, stay("A"))
    stage_rows(model.PROCEDURES_RAW)
    assert run_load(MONDAY, "--clean").read(model.FACT_ADMISSION).isEmpty()

    stage_rows(model.PATIENTS_RAW, patient("P", ON_TUESDAY, phone="(5) 5-5"))
    store = run_load(TUESDAY, "--clean", "--retry-late-parents")
    assert values(store.read(model.DIM_PATIENT), "patient_id", "phone") == [
        ("P", "555"),
        ("other", "1"),
    ]
    assert values(store.read(model.FACT_ADMISSION), "admission_id") == [("A",)]

    cli.main(
        ["job", "patient_version_history", warehouse.location, "--patient-id", "P"]
    )
    cli.main(
        ["job", "refresh_daily_metrics", warehouse.location, "--clock", str(WEDNESDAY)]
    )
    stdout = capsys.readouterr().out
    assert "|555" in stdout and "other" not in stdout and "|2024-03-06 " in stdout
    with pytest.raises(SystemExit, match="takes no clock"):
        cli.main(
            [
                "job",
                "patient_version_history",
                warehouse.location,
                "--clock",
                str(WEDNESDAY),
            ]
        )


def test_runs_builtin_job_by_name(spark, awkward_dir, capsys):
    cli.main(["job", "warehouse_row_counts", awkward_dir])
    assert "|Procedures|500" in capsys.readouterr().out
