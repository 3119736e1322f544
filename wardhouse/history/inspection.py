"""Dimension history queries: version listings, integrity checks and point-in-time lookups."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    last_day,
    least,
    lit,
    month,
    sequence,
    struct,
    when,
    year,
)

from wardhouse.functions.conditions import differs
from wardhouse.functions.dates import (
    keys_to_epoch_minutes,
    epoch_minutes_to_timestamp,
    second_before,
)
from wardhouse.functions.text import normalize_for_comparison
from wardhouse.model import DOCTORS, PATIENTS, Feed
from wardhouse.operators import sequences
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.rows import get_last_row_per_key
from wardhouse.operators.sequences import SegmentedWindow
from wardhouse.operators.versions import END, START, lookup_version_as_of
from wardhouse.periods import Period
from wardhouse.sources.staging import get_latest_records


def number_versions(dim_df: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Number each id's versions by start time, then surrogate key, and add the id's version count."""
    key_col = feed.target.key
    detail_cols = [*extra_cols, START, END, "is_current"]
    numbered = SegmentedWindow.of(
        dim_df.select(key_col, feed.id, *detail_cols), [feed.id], [START, key_col]
    ).scan(version_number=sequences.row_number(), version_count=sequences.total(lit(1)))
    return numbered.rows.select(
        key_col,
        feed.id,
        col("version_number").cast("int"),
        "version_count",
        *detail_cols,
    )


def find_invalid_histories(dim_df: DataFrame, feed: Feed) -> DataFrame:
    """Return ids without exactly one current version, or with overlaps, gaps or inconsistent validity columns."""
    key_col = feed.target.key
    end = col(END)
    is_current = col("is_current")
    versions = SegmentedWindow.of(
        dim_df.select(key_col, feed.id, START, end, is_current),
        [feed.id],
        [START, key_col],
    ).scan(next_start=sequences.following(col(START)))
    expected_end = second_before(col("next_start"))
    return (
        versions.rows.groupBy(col(feed.id).alias("business_id"))
        .agg(
            count("*").alias("versions"),
            count_if(is_current).alias("current_versions"),
            count_if(
                expected_end.isNotNull() & (end.isNull() | (end > expected_end))
            ).alias("overlaps"),
            count_if(end < expected_end).alias("gaps"),
            count_if((end < col(START)) | differs(is_current, end.isNull())).alias(
                "bad_rows"
            ),
        )
        .where(
            (col("current_versions") != 1)
            | (greatest("overlaps", "gaps", "bad_rows") > 0)
        )
    )


def find_field_changes(
    staged_df: DataFrame, dim_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return one row per attribute that differs between an id's latest staged record and its current version.

    ``opens_version`` indicates whether a default load would create a new version for the change.
    """
    current_df = get_last_row_per_key(
        dim_df.where("is_current"), [feed.id], [feed.target.key, *feed.attributes]
    )
    value_pairs = [
        struct(
            lit(name).alias("column_name"),
            col(f"stored.{name}").cast("string").alias("old_value"),
            col(f"staged.{name}").cast("string").alias("new_value"),
        )
        for name in feed.attributes
    ]
    old_value = col("old_value")
    new_value = col("new_value")
    change_kind = (
        when(old_value.isNull(), "filled")
        .when(new_value.isNull(), "cleared")
        .when(
            normalize_for_comparison(old_value) == normalize_for_comparison(new_value),
            "cosmetic",
        )
        .otherwise("changed")
    )
    return (
        get_latest_records(staged_df, feed)
        .alias("staged")
        .join(current_df.alias("stored"), feed.id)
        .select(feed.id, inline(array(*value_pairs)))
        .where(differs(old_value, new_value))
        .withColumn("change_kind", change_kind)
        .withColumn(
            "opens_version",
            old_value.isNotNull()
            & new_value.isNotNull()
            & col("column_name").isin(*feed.tracked),
        )
    )


def month_end_counts(
    dim_df: DataFrame, feed: Feed, period: Period, *group_cols: str
) -> DataFrame:
    """Count ids by ``group_cols`` as of 23:59:59 on the last day of each month in ``period``.

    Overlapping versions are prioritised by latest start, then highest surrogate key. Each version
    is shuffled as a single month range, and months covered by a higher-priority version are
    excluded. Versions with the same range are deduplicated by priority to bound each id's window.
    """
    start_month = period.first.replace(day=1)
    key_col = feed.target.key

    def to_month_index(timestamp: Column) -> Column:
        return (
            (year(timestamp) - start_month.year) * 12
            + month(timestamp)
            - start_month.month
        )

    # A snapshot includes versions that start at or before month-end 23:59:59 and end at or after it.
    first_index = to_month_index(col(START) + lit(timedelta(microseconds=999_999)))
    last_index = to_month_index(col(END) + lit(timedelta(seconds=1))) - 1
    ranges_df = dim_df.withColumns(
        {
            "first": greatest(first_index, lit(0)),
            "last": least(last_index, lit(len(period.months) - 1)),
        }
    )
    ranges_df = get_last_row_per_key(
        ranges_df.where("first <= last"),
        [feed.id, "first", "last"],
        [START, key_col, *group_cols],
    )

    months = sequence("first", "last")
    priority_window = Window.partitionBy(feed.id).orderBy(desc(START), desc(key_col))
    preceding_window = priority_window.rowsBetween(Window.unboundedPreceding, -1)
    effective_df = ranges_df.withColumn(
        "months",
        array_except(months, flatten(collect_list(months).over(preceding_window))),
    )
    counts_df = (
        effective_df.select(explode("months").alias("month"), *group_cols)
        .groupBy("month", *group_cols)
        .count()
    )
    snapshot_date = last_day(add_months(lit(start_month), col("month")))
    return counts_df.select(
        snapshot_date.alias("snapshot_date"), *group_cols, col("count").alias(feed.name)
    )


def join_versions_at_admission(
    stays_df: DataFrame, patients_df: DataFrame, doctors_df: DataFrame
) -> DataFrame:
    """Join each stay to the patient and doctor versions effective at admission time rather than load time."""
    epoch_minutes = keys_to_epoch_minutes(
        "admission_date_key", coalesce("admission_time_key", lit(0))
    )
    admitted_at = epoch_minutes_to_timestamp(epoch_minutes).alias("time")

    def lookup_at_admission(dim_df: DataFrame, feed: Feed, attribute: str) -> DataFrame:
        key_col = feed.target.key
        events_df = lookup_join(
            stays_df.select("admission_key", key_col, admitted_at),
            dim_df.select(key_col, feed.id),
            key_col,
        )
        versions_df = get_last_row_per_key(
            dim_df, [feed.id, START], [key_col, attribute]
        )
        return lookup_version_as_of(
            events_df, versions_df, feed.id, "admission_key", key_col
        ).withColumnRenamed(key_col, f"{key_col}_then")

    insurers_df = lookup_at_admission(patients_df, PATIENTS, "insurance_provider")
    return insurers_df.join(
        lookup_at_admission(doctors_df, DOCTORS, "department"), "admission_key"
    )
