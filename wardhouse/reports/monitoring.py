"""Monitoring reports for load health and data quality."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, to_json, when

from wardhouse.functions.conditions import differs
from wardhouse.functions.dates import (
    hour_boundaries_between,
    minute_boundaries_between,
    timestamp_literal,
    month_start,
    seconds_between,
)
from wardhouse.model import FAILED, PASSED, RUNNING, LOAD_TIMESTAMP, Feed
from wardhouse.operators import sequences
from wardhouse.operators.quantiles import compute_exact_quantiles
from wardhouse.operators.rows import union_with_label, get_first_row_per_key
from wardhouse.operators.sequences import SegmentedWindow
from wardhouse.periods import Period
from wardhouse.runtime import materialize
from wardhouse.sources.staging import filter_with_id_and_timestamp

OVERDUE_AFTER_HOURS = 24
STUCK_AFTER_MINUTES = 30
QUALITY_WINDOW = timedelta(days=7)

_SECONDS_PER_HOUR = 3600


def load_status(load_control: DataFrame, clock: datetime) -> DataFrame:
    """Return each feed's last load and health status: OVERDUE, FAILED, STUCK or OK, in order of precedence."""
    now = timestamp_literal(clock)
    status = col("load_status")
    hours_since_load = hour_boundaries_between("last_successful_load", now)
    health_status = (
        when(hours_since_load > OVERDUE_AFTER_HOURS, "OVERDUE")
        .when(status == FAILED, FAILED)
        .when(
            (status == RUNNING)
            & (minute_boundaries_between("updated_date", now) > STUCK_AFTER_MINUTES),
            "STUCK",
        )
        .otherwise("OK")
    )
    return load_control.select(
        "table_name",
        "load_status",
        "last_successful_load",
        "records_loaded",
        hours_since_load.alias("hours_since_last_load"),
        health_status.alias("health_status"),
    )


def summarize_quality_checks(audit: DataFrame, clock: datetime) -> DataFrame:
    """Return the run count and latest run time per check and result, starting seven days before ``clock``."""
    return (
        audit.where(col("check_date") >= timestamp_literal(clock - QUALITY_WINDOW))
        .groupBy("table_name", "check_name", "check_result")
        .agg(
            count("*").alias("check_count"),
            F.max("check_date").alias("last_check_date"),
        )
    )


def find_failure_streaks(audit: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failures of a check, with its recovery time, if any.

    Only the first and last rows of each streak are kept, so its end can be read from the next row.
    """
    check_results = audit.where(
        col("check_date").isNotNull() & col("check_result").isin(PASSED, FAILED)
    ).select(
        "table_name",
        "check_name",
        "check_date",
        "audit_id",
        (col("check_result") == FAILED).alias("failed"),
    )
    failed = col("failed")
    is_streak_start = differs(col("failed_before"), failed)
    is_streak_end = differs(col("next.failed"), failed)
    streak_end = struct(
        "number", "check_date", col("next.check_date").alias("recovered_at")
    )
    boundaries = (
        SegmentedWindow.of(
            check_results, ["table_name", "check_name"], ["check_date", "audit_id"]
        )
        .scan(
            number=sequences.row_number(),
            failed_before=sequences.previous(failed),
            next=sequences.following(struct("failed", "check_date")),
        )
        .where(failed & (is_streak_start | is_streak_end))
        .scan(next_bound=sequences.following(streak_end))
    )
    streaks = boundaries.rows.where(is_streak_start).withColumn(
        "end", when(is_streak_end, streak_end).otherwise(col("next_bound"))
    )
    return streaks.select(
        col("audit_id").alias("first_audit_id"),
        "table_name",
        "check_name",
        col("check_date").alias("first_failed_at"),
        col("end.check_date").alias("last_failed_at"),
        (col("end.number") - col("number") + 1).alias("failed_checks"),
        "end.recovered_at",
    )


def compute_arrival_lag(
    staged_by_feed: Mapping[Feed, DataFrame], calendar: Period
) -> DataFrame:
    """Summarize the lag from event time to first delivery, per feed and load month."""
    lags = union_with_label(
        "feed",
        {
            feed.name: _compute_first_delivery_lags(df, feed, calendar)
            for feed, df in staged_by_feed.items()
        },
    )
    lags = materialize(lags, "lags")
    group_cols = ["feed", "load_month"]
    lag_stats = lags.groupBy(*group_cols).agg(
        count("*").alias("records"),
        count_if(col("seconds") > OVERDUE_AFTER_HOURS * _SECONDS_PER_HOUR).alias(
            "late_records"
        ),
        F.max("seconds").alias("max"),
    )
    quantiles = compute_exact_quantiles(
        lags, group_cols, "seconds", {"median": Decimal("0.5"), "p95": Decimal("0.95")}
    )
    lag_hours = {
        f"{name}_lag_hours": col(name).cast("double") / _SECONDS_PER_HOUR
        for name in ("median", "p95", "max")
    }
    return (
        lag_stats.join(quantiles, group_cols)
        .withColumns(lag_hours)
        .select(*group_cols, "records", "late_records", *lag_hours)
    )


def _compute_first_delivery_lags(
    staged: DataFrame, feed: Feed, calendar: Period
) -> DataFrame:
    valid_records = filter_with_id_and_timestamp(staged, feed).where(
        calendar.holds_time(feed.event_time)
    )
    return get_first_row_per_key(
        valid_records, [feed.id], [LOAD_TIMESTAMP, feed.event_time]
    ).select(
        month_start(LOAD_TIMESTAMP).alias("load_month"),
        seconds_between(col(feed.event_time), col(LOAD_TIMESTAMP)).alias("seconds"),
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    counts = {
        name: df.agg(count("*").alias("record_count")) for name, df in tables.items()
    }
    return union_with_label("table_name", counts)


def preview_tables(tables: Mapping[str, DataFrame], rows_per_table: int) -> DataFrame:
    """Return up to ``rows_per_table`` arbitrary rows from each table as numbered JSON objects."""
    row_json = to_json(struct("*")).alias("row_json")
    samples = {
        name: df.limit(rows_per_table).select(row_json) for name, df in tables.items()
    }
    row_number = F.row_number().over(
        Window.partitionBy("table_name").orderBy("row_json")
    )
    return union_with_label("table_name", samples).select(
        "table_name", row_number.alias("preview_number"), "row_json"
    )
