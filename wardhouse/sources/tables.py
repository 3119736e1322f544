"""Helpers for reading, casting and serializing rows with a table's declared schema."""

from __future__ import annotations

import io
from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardhouse.model import Table


def scan(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read Parquet files or folders with the table's schema. Return an empty DataFrame if no paths are given."""
    if not paths:
        null_columns = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in table.types.items()
        )
        return spark.range(1).selectExpr(*null_columns).limit(0)
    return spark.read.schema(table.ddl).parquet(*paths)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in table.types.items()
        )
    )


def to_parquet_bytes(table: Table, records: Sequence[Mapping[str, object]]) -> bytes:
    """Serialize a small set of ``table`` records to Parquet. Columns missing from a record are null."""
    buffer = io.BytesIO()
    pq.write_table(
        pa.Table.from_pylist(
            list(records), to_arrow_schema(StructType.fromDDL(table.ddl))
        ),
        buffer,
    )
    return buffer.getvalue()
