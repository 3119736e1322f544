"""Helpers for comparing job output against reference SQL queries."""

from __future__ import annotations

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from wardhouse import model
from wardhouse.catalog import Job
from wardhouse.expected import get_reference_query
from wardhouse.operators import joins, sequences

INPUT_TABLES = (
    *(feed.staged for feed in model.FEEDS),
    *(feed.target for feed in model.FEEDS),
    model.ADMISSION_FILE_LINES,
    model.LOAD_CONTROL,
    model.DATA_QUALITY_AUDIT,
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def force_large_table_paths(
    configure: Callable[[str, object], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force large-table code paths on small inputs: disable auto-broadcast, salt joins and chunk windows."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(sequences, "STRETCH_ROWS", 3)


def assert_matches_sql(
    spark: SparkSession, job: Job, data_dir: str, **options: object
) -> None:
    """Assert that the job returns the same columns, types and rows as its reference query."""
    query = get_reference_query(job)
    actual_df = job(spark, data_dir, **options).drop(*query.open_columns)
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query.text)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(sorted(actual, key=_order), sorted(expected, key=_order)):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{tuple(got)} instead of {wanted}"


def _order(row: tuple) -> tuple:
    return tuple(
        f"{value:.6g}" if isinstance(value, float) else str(value) for value in row
    )


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
