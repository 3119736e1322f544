"""Feed-level checks: daily volume anomalies, source file lineage and heavy hitters."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    dayofweek,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    to_date,
    when,
)

from wardhouse.functions.measures import count_sum
from wardhouse.model import LOAD_TIMESTAMP, Feed
from wardhouse.operators.rows import union_all
from wardhouse.sources.staging import get_latest_records

BASELINE_WEEKS = 4


def find_volume_anomalies(
    staged_df: DataFrame, today: date, ratio: int = 3
) -> DataFrame:
    """Return the days, including empty ones, whose row count is off the baseline by more than a factor of ``ratio``.

    The baseline is the mean for the same weekday over the previous four weeks. Days are checked from the feed's
    fifth week through its last delivery, and at least through the day before ``today`` to detect a stalled feed.
    """
    daily_counts_df = (
        staged_df.where(col(LOAD_TIMESTAMP).isNotNull())
        .groupBy(to_date(LOAD_TIMESTAMP).alias("load_date"))
        .count()
    )
    end_date = greatest(F.max("load_date"), lit(today - timedelta(days=1)))
    date_range_df = daily_counts_df.agg(
        sequence(F.min("load_date"), end_date).alias("days")
    )
    date_spine_df = date_range_df.select(explode("days").alias("load_date"))
    filled_df = (
        union_all([daily_counts_df, date_spine_df])
        .groupBy("load_date")
        .agg(count_sum("count").alias("delivered_rows"))
    )
    baseline_window = (
        Window.partitionBy(dayofweek("load_date"))
        .orderBy("load_date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    has_baseline = count("*").over(baseline_window) == BASELINE_WEEKS
    comparison_df = filled_df.withColumn(
        "usual_rows", when(has_baseline, avg("delivered_rows").over(baseline_window))
    )
    row_count = col("delivered_rows")
    baseline = col("usual_rows")
    anomaly = when(row_count > baseline * ratio, "surge").when(
        row_count * ratio < baseline, "drop"
    )
    return comparison_df.withColumn("anomaly", anomaly).where("anomaly IS NOT NULL")


def summarize_file_lineage(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Count the latest, superseded and null-id rows in each source file."""
    is_latest = col("is_latest").isNotNull()
    latest_df = get_latest_records(staged_df, feed).select(
        "source_file", lit(True).alias("is_latest")
    )
    return (
        union_all([staged_df.select("source_file", feed.id, LOAD_TIMESTAMP), latest_df])
        .groupBy("source_file")
        .agg(
            F.max(LOAD_TIMESTAMP).alias("last_stamp"),
            count_if(is_latest).alias("latest_rows"),
            (count(feed.id) - count_if(is_latest)).alias("superseded_rows"),
            count_if(~is_latest & isnull(feed.id)).alias("rows_without_id"),
        )
    )


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values of ``column`` that account for at least ``min_share`` of its non-null rows.

    A frequent-items sketch yields a small candidate set with no false negatives. A second scan
    counts only the candidates individually, so the long tail of values is never shuffled.
    """
    values_df = df.select(column).where(col(column).isNotNull())
    candidates = values_df.freqItems([column], support=min_share / 2).collect()[0][0]
    counts_df = values_df.groupBy(
        when(col(column).isin(candidates), col(column)).alias(column)
    ).agg(count("*").alias("estimated_rows"))
    counts_df = counts_df.withColumn(
        "total_rows", F.sum("estimated_rows").over(Window.partitionBy())
    )
    return counts_df.where(
        col(column).isNotNull()
        & (col("estimated_rows") / col("total_rows") >= min_share)
    )
