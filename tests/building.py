"""Helpers for building test data and collecting results."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardhouse.model import LOAD_TIMESTAMP, Table

# Three nightly run times, and a load timestamp that falls in each run's incremental window.
MONDAY, TUESDAY, WEDNESDAY = (datetime(2024, 3, day, 22) for day in (4, 5, 6))
ON_MONDAY, ON_TUESDAY, ON_WEDNESDAY = (datetime(2024, 3, day, 9) for day in (4, 5, 6))


def create_df(
    spark: SparkSession, table: Table | str, *rows: dict | tuple
) -> DataFrame:
    """Create a DataFrame using a table definition or DDL schema. Columns missing from a dict row are null."""
    schema = StructType.fromDDL(table if isinstance(table, str) else table.ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def patient(
    patient_id: str | None, stamp: datetime | None = ON_MONDAY, **changes: object
) -> dict:
    return {
        "patient_id": patient_id,
        "first_name": "Ada",
        "last_name": "Test",
        "phone": "1",
        LOAD_TIMESTAMP: stamp,
        **changes,
    }


def doctor(
    doctor_id: str | None, stamp: datetime | None = ON_MONDAY, **changes: object
) -> dict:
    defaults = {
        "first_name": "Bo",
        "last_name": "Test",
        "specialization": "Hearts",
        "department": "Cardiology",
    }
    return {
        "doctor_id": doctor_id,
        **defaults,
        "salary": Decimal(1000),
        LOAD_TIMESTAMP: stamp,
        **changes,
    }


def stay(
    admission_id: str | None, stamp: datetime | None = ON_MONDAY, **changes: object
) -> dict:
    defaults = {
        "admission_date": datetime(2024, 3, 1, 14, 44),
        "room_number": "R1",
        "treatment_cost": Decimal(100),
    }
    return {
        "admission_id": admission_id,
        "patient_id": "P",
        "doctor_id": "D",
        **defaults,
        LOAD_TIMESTAMP: stamp,
        **changes,
    }


def procedure(
    procedure_id: str | None, stamp: datetime | None = ON_MONDAY, **changes: object
) -> dict:
    defaults = {
        "procedure_code": "X",
        "procedure_date": datetime(2024, 3, 2, 9, 15),
        "cost": Decimal(10),
    }
    foreign_keys = {"admission_id": "A", "performing_doctor_id": "D"}
    return {
        "procedure_id": procedure_id,
        **foreign_keys,
        **defaults,
        LOAD_TIMESTAMP: stamp,
        **changes,
    }
