"""Helpers for repartitioning and for computing row offsets in groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

from wardhouse.runtime import estimate_size_bytes

# Each group is split into 2 ** _BUCKET_BITS buckets, so ten billion rows come to a few million per bucket.
_BUCKET_BITS = 12


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a table smaller than one input split across all cores. Return a larger one unchanged."""
    spark = docs.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if estimate_size_bytes(docs) < split_bytes
        else docs
    )


def with_start_offsets(
    df: DataFrame, group_col: str, length: Column, ties: Sequence[Column | str]
) -> DataFrame:
    """Add ``start``, the cumulative ``length`` of the group's preceding rows, ordered by ``lot`` and then ``ties``.

    ``lot`` is a uniform 64-bit hash, so its leading bits split any group into evenly sized buckets. One
    window runs within each bucket and another over the bucket totals, so no window partition holds a
    whole group. ``group_col`` must not contain nulls.
    """
    df = df.withColumn("stretch", shiftright("lot", 64 - _BUCKET_BITS))
    bucket_keys = [group_col, "stretch"]

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], *order_cols: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    bucket_totals_df = df.groupBy(*bucket_keys).agg(F.sum(length).alias("total"))
    bucket_offsets_df = bucket_totals_df.select(
        *bucket_keys,
        sum_preceding(col("total"), [group_col], "stretch").alias("origin"),
    )
    start_offset = col("origin") + sum_preceding(length, bucket_keys, "lot", *ties)
    return (
        df.join(bucket_offsets_df, bucket_keys)
        .withColumn("start", start_offset)
        .drop("stretch", "origin")
    )
