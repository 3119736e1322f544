"""CSV ingestion, the source database and staging updates. All lines, including malformed ones, are synthetic."""

import csv
import os
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.building import MONDAY, ON_MONDAY, TUESDAY, create_df, patient, values
from tests.comparing import assert_same_rows, connect_duckdb
from wardhouse.model import (
    ADMISSION_FILE_LINES,
    ADMISSIONS,
    ADMISSIONS_RAW,
    PATIENTS,
    PATIENTS_RAW,
    LOAD_TIMESTAMP,
)
from wardhouse.sources import csv_files, jobs
from wardhouse.sources.staging import clean, update_staged_rows, stage_rows
from wardhouse.sources.store import TableStore
from wardhouse.streaming.jobs import stream_file_ingest


def create_file_lines_df(spark, **files):
    """Build a DataFrame of numbered file lines. None marks a missing line and leaves a gap in the numbering."""
    numbered_lines = [
        (name, n, text, MONDAY)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]
    rows = [row for row in numbered_lines if row[2] is not None]
    return create_df(spark, ADMISSION_FILE_LINES, *rows)


def test_lines_are_parsed_using_their_file_header(spark, staging):
    long_text = 'say ""hi"", ' * 20_000
    lines_df = create_file_lines_df(
        spark,
        reordered=[
            ' Room_Number ,"ADMISSION_ID",bed,admission_id',
            " R1 ,A,b,ignored",
            "",
            ',"",,',
        ],
        quoted=[
            "admission_id,room_number,treatment_cost",
            f'"B,1","{long_text}",-12345678.9',
        ],
    )
    csv_files.ingest_lines(staging, lines_df, ADMISSIONS)
    staged_df = staging.read(ADMISSIONS_RAW)
    assert values(
        staged_df,
        "admission_id",
        "room_number",
        "treatment_cost",
        "doctor_id",
        LOAD_TIMESTAMP,
    ) == [
        (None, None, None, None, MONDAY),
        ("A", " R1 ", None, None, MONDAY),
        ("B,1", 'say "hi", ' * 20_000, Decimal("-12345678.90"), None, MONDAY),
    ]


def test_malformed_lines_are_quarantined_and_ingestion_is_idempotent(
    spark, staging, as_if_huge
):
    header = "admission_id,admission_date,treatment_cost"
    lines_by_reason = {
        "broken_quoting": ['"A,,', '"A"x,,', 'A"x,,'],
        "wrong_field_count": ["A,", "A,,,", " "],
        "invalid_admission_date": [
            header,
            "A,2024-02-30 10:00:00,",
            "A,2024-2-3 10:00:00,",
            "A,2024-02-03 24:00:00,",
        ],
        "invalid_treatment_cost": [
            "A,,1.234",
            "A,,123456789",
            "A,, 1",
            "A,,1.",
            "A,,1e3",
            "A,,1\n",
        ],
    }
    malformed_lines = {
        line: reason for reason, lines in lines_by_reason.items() for line in lines
    }
    lines_df = create_file_lines_df(
        spark,
        mixed=[header, *malformed_lines, "A,2024-02-29 23:59:59,7"],
        headless=[None, "B"],
        bare=[header],
    )
    for _ in range(2):
        csv_files.ingest_lines(staging, lines_df, ADMISSIONS)

    quarantined_rows = values(
        staging.read(csv_files.quarantine_table(ADMISSIONS)), "line_text", "reason"
    )
    assert quarantined_rows == sorted([*malformed_lines.items(), ("B", "no_header")])
    assert staging.read(ADMISSIONS_RAW).count() == 1
    assert values(
        staging.read(csv_files.ledger_table(ADMISSIONS)).drop("received_at")
    ) == [
        ("bare", 0, 0, None),
        ("headless", 0, 1, None),
        ("mixed", 1, len(malformed_lines), 7),
    ]


def test_schema_drift(spark):
    columns = [ADMISSIONS.id, *ADMISSIONS.attributes]
    lines_df = create_file_lines_df(
        spark,
        exact=[" , ".join(columns).upper(), "x", "", "y"],
        headless=[None, "x"],
        renamed=[",".join(["zed", *columns[1:-1], "", "bed", "zed"])],
        swapped=[",".join([columns[1], *columns])],
    )
    assert values(csv_files.detect_schema_drift(lines_df, ADMISSIONS)) == [
        ("exact", "", "", False, 2),
        ("headless", ",".join(columns), "", False, 1),
        ("renamed", "admission_id,insurance_claim_amount", "zed,bed", False, 0),
        ("swapped", "", "", True, 0),
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 256)
    for name, count in (("long.csv", 500), ("short.csv", 3)):
        (tmp_path / name).write_text(
            "".join(f"{line_number}\n" for line_number in range(1, count + 1))
        )
    lines = values(
        csv_files.read_lines(spark, str(tmp_path), MONDAY), "line_number", "line_text"
    )
    assert len(lines) == 503 and all(
        str(line_number) == text for line_number, text in lines
    )


def parse_in_python(header: str, line: str) -> list | None:
    """Parse a line into the eleven admission fields with Python's CSV reader, or return None if it is invalid."""
    try:
        columns = header.lower().replace(" ", "").split(",")
        fields = next(csv.reader([line], strict=True))
        record = {
            name: field for name, field in zip(columns, fields, strict=True) if field
        }
        for name in record.keys() & {"admission_date", "discharge_date"}:
            record[name] = datetime.strptime(record[name], "%Y-%m-%d %H:%M:%S")
        for name in record.keys() & {"treatment_cost", "insurance_claim_amount"}:
            if not re.fullmatch(r"-?\d{1,8}(\.\d\d?)?", record[name]):
                return None
            record[name] = Decimal(record[name])
    except (csv.Error, ValueError):
        return None
    return [record.get(name) for name in (ADMISSIONS.id, *ADMISSIONS.attributes)]


def test_batch_and_streaming_ingestion_match_python_csv_reader(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    with connect_duckdb(data_dir) as conn:
        lines = conn.table("admission_file_lines").fetchall()
    headers = {file: text for file, line_number, text, _ in lines if line_number == 1}
    expected_rows = []
    records_by_file = defaultdict(list)
    for file, line_number, text, received_at in lines:
        records_by_file[file, received_at] += (
            [parse_in_python(headers[file], text)] if line_number > 1 and text else []
        )
        if line_number > 1 and text and records_by_file[file, received_at][-1]:
            expected_rows.append(
                (
                    file,
                    line_number,
                    *records_by_file[file, received_at][-1],
                    received_at,
                )
            )

    def compute_file_totals(records):
        costs = [record[-2] for record in records if record and record[-2] is not None]
        return (
            len(records) - records.count(None),
            records.count(None),
            sum(costs) if costs else None,
        )

    assert_same_rows(
        jobs.ingest_admission_files(spark, data_dir).collect(), expected_rows
    )
    expected_ledger = [
        (*file_key, *compute_file_totals(records))
        for file_key, records in records_by_file.items()
    ]
    assert_same_rows(stream_file_ingest(spark, data_dir).collect(), expected_ledger)


def test_staged_rows_get_defaults_and_can_be_updated(spark, staging):
    stage_rows(staging, PATIENTS, create_df(spark, PATIENTS_RAW, patient("P")), TUESDAY)
    stage_rows(
        staging,
        PATIENTS,
        create_df(spark, "phone string, patient_id string", ("5", "Q")),
        TUESDAY,
    )
    update_staged_rows(
        staging, PATIENTS, col("first_name") == "Ada", {"phone": lit("9")}
    )
    staged_rows = values(
        staging.read(PATIENTS_RAW), "patient_id", "first_name", "phone", LOAD_TIMESTAMP
    )
    assert staged_rows == [("P", "Ada", "9", ON_MONDAY), ("Q", None, "5", TUESDAY)]
    with pytest.raises(ValueError, match="no column nickname"):
        stage_rows(
            staging, PATIENTS, create_df(spark, "nickname string", ("x",)), TUESDAY
        )


def test_clean_is_idempotent(spark, awkward_dir):
    cleaned_df = clean(TableStore(spark, awkward_dir).read(PATIENTS_RAW))
    assert values(clean(cleaned_df)) == values(cleaned_df)
