"""Generate small synthetic test tables full of schema-valid edge cases.

Values are sampled from small pools that include boundary values for the jobs under test, so nulls, ties,
duplicates and near matches are common. Keys are skewed: one ID per entity accounts for a third of the rows.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.comparing import INPUT_TABLES
from wardhouse import model
from wardhouse.model import Table
from wardhouse.periods import to_date_key
from wardhouse.sources.tables import to_parquet_bytes

_ROW_COUNTS = {
    model.PATIENTS_RAW: 300,
    model.DOCTORS_RAW: 60,
    model.ADMISSIONS_RAW: 400,
    model.PROCEDURES_RAW: 600,
    model.DIM_PATIENT: 150,
    model.DIM_DOCTOR: 40,
    model.FACT_ADMISSION: 250,
    model.FACT_PROCEDURE: 500,
    model.DATA_QUALITY_AUDIT: 300,
}
_ID_COUNTS = {"patient": 40, "doctor": 12, "admission": 160, "procedure": 500}
_EDGE_CASE_STRINGS = [
    "a",
    "A",
    "a ",
    " a",
    "a\t",
    "",
    " \r\n",
    "é",
    "É",
    "Ж",
    "ｚ",
    "😀",
    "x" * 11,
    "😀" * 10,
    "y" * 600,
]
_VALUES_BY_COLUMN = {
    "first_name": ["Ann", "ann", " Anne\t", "Anna", "Änn", "Bo", "", "Annabelle"],
    "last_name": ["Lee", "LEE", "Le", "Leigh", "Lée", " "],
    "zip_code": ["11111", " 11111", "22222", ""],
    "phone": [
        "+1-555-000-0001",
        "(555) 000 0001",
        "555.000.0002",
        "000-000-0000",
        "12345",
        "none",
        "５５５",
    ],
    "email": [
        "a@example.com",
        " A@EXAMPLE.COM\t",
        "b@example.com",
        "É@example.com",
        " ",
    ],
    "insurance_provider": ["Olvessa Care", "olvessa care", "Other"],
    "admission_type": ["Emergency", "Elective", "EMERGENCY", "Urgent"],
    "department": ["Surgery", "SURGERY", " Surgery", ""],
    "procedure_code": ["P1", "p1", "P2"],
    "room_number": ["R1", "r1", "R2", ""],
    "check_result": ["PASSED", "FAILED", "FAILED", "failed"],
    "table_name": ["patients_raw", "PATIENTS_RAW"],
    "check_name": ["nulls"],
}
_TIMESTAMPS = [
    datetime(2023, 1, 1),
    datetime(2023, 3, 31, 23, 59, 59),
    datetime(2024, 2, 29, 23, 59, 59),
    datetime(2024, 5, 24, 23, 10),
    datetime(2024, 5, 28),
    datetime(2024, 5, 30, 23),
    datetime(2024, 5, 31, 22),
    datetime(2024, 5, 31, 22, 40),
]
_LATER_TIMESTAMPS = [
    datetime(1900, 1, 1),
    datetime(2024, 6, 1, 22),
    datetime(2024, 8, 29, 22),
    datetime(2024, 8, 31, 22),
    datetime(2025, 3, 1),
    datetime(2025, 5, 31, 22),
    datetime(2025, 6, 2),
    datetime(2026, 1, 1),
]
_TIMESTAMP_OFFSETS = [timedelta(0)] * 3 + [
    sign * timedelta(microseconds=micros) for sign in (1, -1) for micros in (1, 10**6)
]
_DATES = [
    date(2023, 1, 1),
    date(2023, 3, 1),
    date(2023, 11, 30),
    date(2023, 12, 1),
    date(2024, 2, 29),
]
_DATES += [
    date(2024, 3, 1),
    date(2024, 3, 10),
    date(2024, 5, 1),
    date(2024, 5, 28),
    date(2025, 12, 31),
]
_AMOUNTS = [
    "0",
    "-5.00",
    "0.01",
    "100.00",
    "100.00",
    "100.00",
    "100.01",
    "150.00",
    "250.55",
    "99999999.99",
]


def write_tables(output_dir: Path, records: dict[Table, list[dict]]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Tables missing from ``records`` are written empty."""
    for table in INPUT_TABLES:
        (output_dir / f"{table.name}.parquet").write_bytes(
            to_parquet_bytes(table, records.get(table, []))
        )
    return str(output_dir)


def generate_edge_case_records(seed: int) -> dict[Table, list[dict]]:
    generator = _RecordGenerator(random.Random(seed))
    records = {
        table: generator.rows(table, num_rows)
        for table, num_rows in _ROW_COUNTS.items()
    }
    feeds = generator.random.sample(
        ["patients", "doctors", "admissions", "procedures", "claims", "rosters"], 5
    )
    control_rows = generator.rows(model.LOAD_CONTROL, len(feeds))
    records[model.LOAD_CONTROL] = [
        {**row, "table_name": feed} for feed, row in zip(feeds, control_rows)
    ]
    return records


class _RecordGenerator:
    def __init__(self, rng: random.Random):
        self.random = rng

    def rows(self, table: Table, num_rows: int) -> list[dict]:
        """Generate rows, about half of which copy an earlier row with up to three columns resampled."""
        samplers = {column: self._drawer(table, column) for column in table.columns}
        rows: list[dict] = []
        for index in range(num_rows):
            if rows and self.random.random() < 0.5:
                resampled_columns = self.random.sample(
                    table.columns, self.random.randrange(3)
                )
                resampled_columns += [
                    column
                    for column in (model.LOAD_TIMESTAMP, "effective_start_date")
                    if column in samplers and index % 3
                ]
                row = {
                    **self.random.choice(rows),
                    **{column: samplers[column]() for column in resampled_columns},
                }
            else:
                row = {column: sampler() for column, sampler in samplers.items()}
            rows.append({**row, table.key: _key(index)} if table.key else row)
        return rows

    def _drawer(self, table: Table, column: str) -> Callable[[], object]:
        null_rate = (
            0
            if column in table.required
            else 0.3 if column.startswith(("discharge", "effective_end")) else 0.1
        )
        return lambda: (
            None if self.random.random() < null_rate else self._value(table, column)
        )

    def _value(self, table: Table, column: str) -> object:
        choice = self.random.choice
        dtype = table.types[column]
        if column in _VALUES_BY_COLUMN:
            return choice(_VALUES_BY_COLUMN[column])
        if column.endswith("date_key"):
            return to_date_key(
                choice(
                    [
                        choice(_DATES),
                        date(2024, 1, 1) + timedelta(days=self.random.randrange(160)),
                    ]
                )
            )
        if column.endswith("time_key"):
            return choice([0, 230, 645, 700, 1445, 1500, 2245, 2300])
        if column in table.parents:
            return _key(self._skewed(_ROW_COUNTS[table.parents[column]]))
        if column.endswith("_id") and dtype == "string":
            entity = column.split("_")[-2]
            cardinality = _ID_COUNTS[entity] * (2 if table.key else 3) // 3
            return f"{entity}-{self._skewed(cardinality)}" + choice([""] * 20 + [" "])
        if column == "load_status":
            return choice(["READY", "RUNNING", "SUCCESS", "FAILED"])
        if dtype == model.TIMESTAMP_TYPE:
            is_staging = model.LOAD_TIMESTAMP in table.declared
            random_timestamp = datetime(2024, 1, 1) + timedelta(
                minutes=self.random.randrange((520 if is_staging else 150) * 1440)
            )
            return choice(
                [
                    random_timestamp,
                    choice(_TIMESTAMPS + _LATER_TIMESTAMPS * is_staging)
                    + choice(_TIMESTAMP_OFFSETS),
                ]
            )
        if dtype == "date":
            return date(
                choice([1900, 1953, 1954, 1973, 1974, 1993, 1994, 2006, 2007, 2030]),
                1,
                1,
            )
        if dtype == model.MONEY_TYPE:
            return Decimal(choice(_AMOUNTS))
        if dtype == "boolean":
            return self.random.random() < 0.7
        return (
            choice(_EDGE_CASE_STRINGS)
            if dtype == "string"
            else choice([-3, -1, 0, 1, 2, 3, 7, 9999])
        )

    def _skewed(self, cardinality: int) -> int:
        return 0 if self.random.random() < 1 / 3 else self.random.randrange(cardinality)


def _key(index: int) -> int:
    """Map a row index to a surrogate key. Keys are non-contiguous and most exceed 32 bits."""
    return index * 3_000_000_007 + 1
