"""The hospital star schema: each table's columns, keys and layout, and the feeds that populate it."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

MONEY_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"
MEAN_TYPE = "decimal(18,2)"
SCORE_TYPE = "decimal(3,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

LOAD_TIMESTAMP = "load_timestamp"

# Load statuses in the control table, and check results in the audit table.
READY = "READY"
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
PASSED = "PASSED"

# Dimension partitions. Only the current partition is overwritten; history is append-only.
CURRENT_PARTITION = "current"
_PARTITION_BY_IS_CURRENT = f"if(is_current, '{CURRENT_PARTITION}', 'history')"

_VARCHAR_PATTERN = re.compile(r"varchar\((\d+)\)")


def partition_by_month(date_expr: str) -> str:
    """Return a SQL expression that partitions rows by the month (yyyyMM) of a date or timestamp."""
    return f"year({date_expr}) * 100 + month({date_expr})"


def partition_by_hash(column: str, num_partitions: int = 8) -> str:
    """Return a SQL expression that hash-partitions rows evenly by a column, so lookups on it can prune partitions."""
    return f"pmod(xxhash64({column}), {num_partitions})"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Reads always use an explicit schema, never schema inference.

    Attributes:
        declared: column names and SQL types, in order. ``varchar(n)`` is stored as an unbounded
            string; the width is only used by the constraint check.
        key: the integer primary key, if there is one.
        required: columns that must not be null.
        parents: maps each foreign key column to the table whose primary key it references.
        slice_by: SQL expression giving a row's partition. A partition
            can be read or overwritten independently of the others.
        sort_by: the column each file is sorted by, so that filters on it can skip most of the file.
    """

    name: str
    declared: Mapping[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()
    parents: Mapping[str, Table] = field(default_factory=dict)
    slice_by: str | None = None
    sort_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.declared)

    @property
    def types(self) -> dict[str, str]:
        """The Spark type of each column."""
        return {
            name: _VARCHAR_PATTERN.sub("string", sql_type)
            for name, sql_type in self.declared.items()
        }

    @property
    def widths(self) -> dict[str, int]:
        """The declared width of each varchar column."""
        matches = {
            name: _VARCHAR_PATTERN.fullmatch(sql_type)
            for name, sql_type in self.declared.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.types.items()
        )

    def only(self, *columns: str) -> Table:
        """Return a copy of this definition with only the given columns."""
        return replace(self, declared={name: self.declared[name] for name in columns})

    def with_columns(self, **extra_columns: str) -> Table:
        """Return a copy of this definition with extra columns, which are null in rows written without them."""
        return replace(self, declared={**self.declared, **extra_columns})


@dataclass(frozen=True, eq=False)
class Feed:
    """A staging table and the warehouse table that is loaded from it.

    Attributes:
        name: the feed's name in the control table.
        key_fields: columns that the data quality check requires in every staged row.
        tracked: for a dimension, the columns whose changes create a new SCD Type 2 version.
        amount: the monetary column used for control totals.
        event_time: for a fact, the event timestamp column.
    """

    name: str
    staged: Table
    target: Table
    key_fields: tuple[str, ...]
    tracked: tuple[str, ...] = ()
    amount: str | None = None
    event_time: str | None = None

    @property
    def id(self) -> str:
        """The business key: the column that identifies a record in the source system."""
        return self.staged.columns[0]

    @property
    def attributes(self) -> list[str]:
        """The staged columns, excluding the business key and lineage columns."""
        return [
            name for name in self.staged.columns[1:] if name not in _LINEAGE_COLUMNS
        ]

    @property
    def precedence(self) -> list[str]:
        """The sort columns for rows sharing a business key: load timestamp, then all other columns as tiebreakers."""
        return [
            LOAD_TIMESTAMP,
            *(name for name in self.staged.columns[1:] if name != LOAD_TIMESTAMP),
        ]

    def precedence_for(self, *columns: str) -> list[str]:
        """Return the shortest prefix of `precedence` that determines the latest values of ``columns``."""
        return self.precedence[: max(map(self.precedence.index, columns)) + 1]

    def side_table(self, suffix: str, **extra_columns: str) -> Table:
        """Define a table for rows diverted from this feed, with the full staging schema plus ``extra_columns``."""
        return Table(f"{self.name}_{suffix}", {**self.staged.declared, **extra_columns})


_LINEAGE_COLUMNS = {LOAD_TIMESTAMP: TIMESTAMP_TYPE, "source_file": "varchar(100)"}
_SCD2_COLUMNS = {
    "effective_start_date": TIMESTAMP_TYPE,
    "effective_end_date": TIMESTAMP_TYPE,
    "is_current": "boolean",
    "created_date": TIMESTAMP_TYPE,
    "updated_date": TIMESTAMP_TYPE,
}
_PATIENT_COLUMNS = {
    "patient_id": "varchar(20)",
    "first_name": "varchar(100)",
    "last_name": "varchar(100)",
    "date_of_birth": "date",
    "gender": "varchar(10)",
    "phone": "varchar(20)",
    "email": "varchar(100)",
    "address_line1": "varchar(200)",
    "city": "varchar(100)",
    "state": "varchar(50)",
    "zip_code": "varchar(10)",
    "insurance_provider": "varchar(100)",
    "emergency_contact_name": "varchar(100)",
    "emergency_contact_phone": "varchar(20)",
}
_DOCTOR_COLUMNS = {
    "doctor_id": "varchar(20)",
    "first_name": "varchar(100)",
    "last_name": "varchar(100)",
    "specialization": "varchar(100)",
    "department": "varchar(100)",
    "hire_date": "date",
    "salary": MONEY_TYPE,
    "phone": "varchar(20)",
    "email": "varchar(100)",
    "license_number": "varchar(50)",
}
_ADMISSION_DETAIL_COLUMNS = {
    "room_number": "varchar(10)",
    "admission_type": "varchar(50)",
    "diagnosis_code": "varchar(20)",
    "diagnosis_description": "varchar(500)",
    "treatment_cost": MONEY_TYPE,
    "insurance_claim_amount": MONEY_TYPE,
}

PATIENTS_RAW = Table("patients_raw", _PATIENT_COLUMNS | _LINEAGE_COLUMNS)
DOCTORS_RAW = Table("doctors_raw", _DOCTOR_COLUMNS | _LINEAGE_COLUMNS)
ADMISSIONS_RAW = Table(
    "admissions_raw",
    {
        "admission_id": "varchar(20)",
        "patient_id": "varchar(20)",
        "doctor_id": "varchar(20)",
        "admission_date": TIMESTAMP_TYPE,
        "discharge_date": TIMESTAMP_TYPE,
        **_ADMISSION_DETAIL_COLUMNS,
        **_LINEAGE_COLUMNS,
    },
)
PROCEDURES_RAW = Table(
    "procedures_raw",
    {
        "procedure_id": "varchar(20)",
        "admission_id": "varchar(20)",
        "procedure_code": "varchar(20)",
        "procedure_name": "varchar(200)",
        "procedure_date": TIMESTAMP_TYPE,
        "duration_minutes": "int",
        "cost": MONEY_TYPE,
        "performing_doctor_id": "varchar(20)",
        **_LINEAGE_COLUMNS,
    },
)
ADMISSION_FILE_LINES = Table(
    "admission_file_lines",
    {
        "source_file": "string",
        "line_number": "bigint",
        "line_text": "string",
        "received_at": TIMESTAMP_TYPE,
    },
)

DIM_PATIENT = Table(
    "dim_patient",
    {"patient_key": "bigint", **_PATIENT_COLUMNS, **_SCD2_COLUMNS},
    key="patient_key",
    required=("patient_key", "patient_id", "effective_start_date"),
    slice_by=_PARTITION_BY_IS_CURRENT,
)
DIM_DOCTOR = Table(
    "dim_doctor",
    {"doctor_key": "bigint", **_DOCTOR_COLUMNS, **_SCD2_COLUMNS},
    key="doctor_key",
    required=("doctor_key", "doctor_id", "effective_start_date"),
    slice_by=_PARTITION_BY_IS_CURRENT,
)
DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "day_name": "string",
        "day_of_week": "int",
        "day_of_month": "int",
        "day_of_year": "int",
        "week_of_year": "int",
        "month_name": "string",
        "month_of_year": "int",
        "quarter": "int",
        "year": "int",
        "is_weekend": "boolean",
    },
    key="date_key",
)
DIM_TIME = Table(
    "dim_time",
    {
        "time_key": "int",
        "full_time": "string",
        "hour": "int",
        "minute": "int",
        "hour_description": "string",
        "shift": "string",
    },
    key="time_key",
)

FACT_ADMISSION = Table(
    "fact_admission",
    {
        "admission_key": "bigint",
        "admission_id": "varchar(20)",
        "patient_key": "bigint",
        "doctor_key": "bigint",
        "admission_date_key": "int",
        "admission_time_key": "int",
        "discharge_date_key": "int",
        "discharge_time_key": "int",
        **_ADMISSION_DETAIL_COLUMNS,
        "length_of_stay_days": "int",
        "created_date": TIMESTAMP_TYPE,
        "updated_date": TIMESTAMP_TYPE,
    },
    key="admission_key",
    required=("admission_key", "admission_id"),
    parents={
        "patient_key": DIM_PATIENT,
        "doctor_key": DIM_DOCTOR,
        "admission_date_key": DIM_DATE,
        "admission_time_key": DIM_TIME,
        "discharge_date_key": DIM_DATE,
        "discharge_time_key": DIM_TIME,
    },
    slice_by="admission_date_key div 100",
)
FACT_PROCEDURE = Table(
    "fact_procedure",
    {
        "procedure_key": "bigint",
        "procedure_id": "varchar(20)",
        "admission_key": "bigint",
        "procedure_date_key": "int",
        "procedure_time_key": "int",
        "performing_doctor_key": "bigint",
        "procedure_code": "varchar(20)",
        "procedure_name": "varchar(200)",
        "duration_minutes": "int",
        "cost": MONEY_TYPE,
        "created_date": TIMESTAMP_TYPE,
    },
    key="procedure_key",
    required=("procedure_key", "procedure_id"),
    parents={
        "admission_key": FACT_ADMISSION,
        "procedure_date_key": DIM_DATE,
        "procedure_time_key": DIM_TIME,
        "performing_doctor_key": DIM_DOCTOR,
    },
    slice_by="procedure_date_key div 100",
)

LOAD_CONTROL = Table(
    "load_control",
    {
        "table_name": "varchar(100)",
        "last_load_date": TIMESTAMP_TYPE,
        "last_successful_load": TIMESTAMP_TYPE,
        "load_status": "varchar(20)",
        "records_loaded": "bigint",
        "created_date": TIMESTAMP_TYPE,
        "updated_date": TIMESTAMP_TYPE,
    },
    slice_by="table_name",
)
DATA_QUALITY_AUDIT = Table(
    "data_quality_audit",
    {
        "audit_id": "bigint",
        "table_name": "varchar(100)",
        "check_name": "varchar(100)",
        "check_result": "varchar(20)",
        "record_count": "bigint",
        "error_details": "varchar(1000)",
        "check_date": TIMESTAMP_TYPE,
    },
    key="audit_id",
)

DAILY_HOSPITAL_METRICS = Table(
    "daily_hospital_metrics",
    {
        "metric_date": "date",
        "total_admissions": "bigint",
        "total_discharges": "bigint",
        "current_occupancy": "bigint",
        "average_length_of_stay": MEAN_TYPE,
        "total_revenue": TOTAL_TYPE,
        "total_procedures": "bigint",
        "emergency_admissions": "bigint",
        "elective_admissions": "bigint",
        "created_date": TIMESTAMP_TYPE,
    },
)
DEPARTMENT_PERFORMANCE = Table(
    "department_performance",
    {
        "department": "varchar(100)",
        "metric_month": "date",
        "total_admissions": "bigint",
        "average_length_of_stay": MEAN_TYPE,
        "total_revenue": TOTAL_TYPE,
        "patient_satisfaction_score": SCORE_TYPE,
        "readmission_rate": MEAN_TYPE,
        "created_date": TIMESTAMP_TYPE,
    },
    slice_by=partition_by_month("metric_month"),
)
DOCTOR_PRODUCTIVITY = Table(
    "doctor_productivity",
    {
        "doctor_key": "bigint",
        "metric_month": "date",
        "total_patients": "bigint",
        "total_procedures": "bigint",
        "total_revenue": TOTAL_TYPE,
        "average_procedure_duration": MEAN_TYPE,
        "patient_satisfaction_score": SCORE_TYPE,
        "created_date": TIMESTAMP_TYPE,
    },
    slice_by=partition_by_month("metric_month"),
)

PATIENTS = Feed(
    "patients",
    PATIENTS_RAW,
    DIM_PATIENT,
    key_fields=("patient_id", "first_name", "last_name"),
    tracked=(
        "phone",
        "email",
        "address_line1",
        "city",
        "state",
        "zip_code",
        "insurance_provider",
        "emergency_contact_name",
        "emergency_contact_phone",
    ),
)
DOCTORS = Feed(
    "doctors",
    DOCTORS_RAW,
    DIM_DOCTOR,
    key_fields=("doctor_id", "first_name", "last_name", "specialization"),
    tracked=("salary", "department", "phone", "email", "specialization"),
    amount="salary",
)
ADMISSIONS = Feed(
    "admissions",
    ADMISSIONS_RAW,
    FACT_ADMISSION,
    key_fields=("admission_id", "patient_id", "doctor_id", "admission_date"),
    amount="treatment_cost",
    event_time="admission_date",
)
PROCEDURES = Feed(
    "procedures",
    PROCEDURES_RAW,
    FACT_PROCEDURE,
    key_fields=("procedure_id",),
    amount="cost",
    event_time="procedure_date",
)

FEEDS = (PATIENTS, DOCTORS, ADMISSIONS, PROCEDURES)
DIMENSION_FEEDS = (PATIENTS, DOCTORS)
FACT_FEEDS = (ADMISSIONS, PROCEDURES)

# The procedures loader already rejects rows without an id, so the routine audit excludes that feed.
AUDITED_FEEDS = (PATIENTS, DOCTORS, ADMISSIONS)
