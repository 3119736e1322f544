"""Exact quantiles for groups of any size. Spark's built-ins hold all of a group's values in one task's memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, log1p, signum, struct, when

from wardhouse.functions.conditions import any_of
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.sequences import SegmentedWindow, sum_before
from wardhouse.runtime import checkpoint, materialize

# Log-scale buckets are about 0.4% wide, so signed values of up to 20 digits need fewer than 24,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Decimal],
) -> DataFrame:
    """Compute exact quantiles of each group's non-null values, with one column per named probability.

    The quantile for probability ``p`` is the value at position ``p * (n - 1)``, interpolated linearly.
    ``df`` is scanned twice: once to build a histogram that locates the buckets containing the target
    positions, and once to sort the values in only those buckets. Null keys form their own group.
    """
    value = col(value_col).cast("double")
    group = struct(*keys).alias("group")
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT).alias(
        "bucket"
    )
    df = df.where(col(value_col).isNotNull())
    positions = {
        name: (col("group_rows") - 1) * lit(probability)
        for name, probability in probabilities.items()
    }

    count = col("count")
    group_window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, bucket)
        .count()
        .withColumn(
            "bucket_start", F.sum(count).over(group_window.orderBy("bucket")) - count
        )
        .withColumn("group_rows", F.sum(count).over(group_window))
    )
    start = col("bucket_start")
    target_buckets = histogram.where(
        any_of(
            (start <= ceil(pos)) & (start + count > floor(pos))
            for pos in positions.values()
        )
    )
    target_buckets = materialize(
        target_buckets.select(group, "bucket", start, "group_rows"), "buckets"
    )

    candidates = lookup_join(
        df.select(group, bucket, value_col),
        target_buckets,
        ["group", "bucket"],
        "inner",
    )
    candidates = checkpoint(candidates.groupBy(*candidates.columns).count())
    ranked = (
        SegmentedWindow.of(candidates, ["group", "bucket"], [value_col])
        .scan(smaller=sum_before(count))
        .rows
    )

    def get_value_at(index: Column) -> Column:
        return F.max(when(start + col("smaller") <= index, col(value_col)))

    def interpolate(pos: Column) -> Column:
        lower = get_value_at(floor(pos))
        upper = get_value_at(ceil(pos))
        return lower + (upper - lower) * F.max(pos % 1)

    quantiles = ranked.groupBy("group").agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )
    return quantiles.select("group.*", *probabilities)
