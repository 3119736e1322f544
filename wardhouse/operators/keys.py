"""Surrogate key generation and lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

# monotonically_increasing_id() stores the row index in these low bits and the partition id in the upper bits.
_ROW_INDEX_BITS = 33


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum key in use, or 0 for an empty table."""
    return df.agg(F.max(key)).collect()[0][0] or 0


def with_surrogate_keys(df: DataFrame, key: str, above: int) -> DataFrame:
    """Assign each row a unique ``key`` greater than ``above``, without a shuffle, sort or count.

    Rows are numbered within each partition and the numbers are interleaved across partitions,
    leaving only small gaps. ``df`` must be a checkpoint, or a filter or projection of one, so that
    a retried task reads the same rows in the same order and assigns the same keys.
    """
    num_partitions = df.rdd.getNumPartitions()
    row_index = col(key) % (1 << _ROW_INDEX_BITS)
    partition_id = shiftright(key, _ROW_INDEX_BITS)
    numbered = df.withColumn(key, monotonically_increasing_id())
    return numbered.withColumn(
        key, row_index * num_partitions + partition_id + (above + 1)
    )


def get_latest_keys(df: DataFrame, business_key: str, surrogate_key: str) -> DataFrame:
    """Return one row per business key with its maximum surrogate key in ``df``."""
    return df.groupBy(business_key).agg(F.max(surrogate_key).alias(surrogate_key))
