"""Streaming data quality checks: null keys, feed freshness and orphan procedures."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lead,
    lit,
    to_date,
    unix_date,
    when,
)

from wardhouse.functions.conditions import any_null, any_of
from wardhouse.functions.dates import hour_boundaries_between, timestamp_literal
from wardhouse.model import (
    ADMISSIONS,
    AUDITED_FEEDS,
    FAILED,
    FEEDS,
    TIMESTAMP_TYPE,
    PASSED,
    PROCEDURES,
    LOAD_TIMESTAMP,
    Table,
)
from wardhouse.operators.batch import Batch
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.rows import union_with_label, union_all
from wardhouse.reports.monitoring import OVERDUE_AFTER_HOURS
from wardhouse.runtime import run_concurrently
from wardhouse.sources.staging import filter_with_id_and_timestamp
from wardhouse.sources.store import (
    Draft,
    TableStore,
    collect_locations,
    slice_name_expr,
)
from wardhouse.streaming.runner import StreamJob

NULL_KEY_OUTCOMES = Table(
    "null_key_outcomes",
    {
        "table_name": "string",
        "load_date": "date",
        "total_rows": "bigint",
        "record_count": "bigint",
        "check_result": "string",
    },
)
DELIVERY_DAYS = Table(
    "delivery_days",
    {
        "feed": "string",
        "day": "date",
        "first_delivery": TIMESTAMP_TYPE,
        "last_delivery": TIMESTAMP_TYPE,
    },
)
FEED_SILENCES = Table(
    "feed_silences",
    {
        "feed": "string",
        "last_delivery": TIMESTAMP_TYPE,
        "next_delivery": TIMESTAMP_TYPE,
        "silent_hours": "bigint",
    },
)
STAY_ARRIVALS = Table(
    "stay_arrivals",
    {
        "admission_id": "string",
        "span": "int",
        "last_in_span": TIMESTAMP_TYPE,
        "first_in_next_span": TIMESTAMP_TYPE,
    },
    slice_by="span",
    sort_by="admission_id",
)
ORPHAN_ALERTS = Table(
    "orphan_procedure_alerts",
    {
        "procedure_id": "string",
        "admission_id": "string",
        LOAD_TIMESTAMP: TIMESTAMP_TYPE,
        "due_at": TIMESTAMP_TYPE,
        "span": "int",
    },
    slice_by="span",
)


class NullKeyMonitor(StreamJob):
    """Checks for null key fields and maintains one result per feed and load date."""

    name = "null_key_monitor"
    inputs = tuple(
        feed.staged.only(LOAD_TIMESTAMP, *feed.key_fields) for feed in AUDITED_FEEDS
    )
    aggregates = True

    def transform(self, *streams: DataFrame) -> DataFrame:
        streams_by_table = {
            feed.staged.name: stream.select(
                LOAD_TIMESTAMP, any_null(feed.key_fields).alias("incomplete")
            )
            for feed, stream in zip(AUDITED_FEEDS, streams)
        }
        return (
            union_with_label("table_name", streams_by_table)
            .groupBy("table_name", to_date(LOAD_TIMESTAMP).alias("load_date"))
            .agg(
                count("*").alias("total_rows"),
                count_if("incomplete").alias("record_count"),
            )
            .withColumn(
                "check_result", when(col("record_count") > 0, FAILED).otherwise(PASSED)
            )
        )

    def write_batch(self, store: TableStore, batch_df: DataFrame) -> list[Draft]:
        return [store.write(NULL_KEY_OUTCOMES, batch_df, replaces=None)]


@dataclass(frozen=True)
class FeedSilenceMonitor(StreamJob):
    """Tracks each feed's delivery gaps of more than a day, as of ``clock``.

    These gaps always cross midnight, so the only state needed is each day's first and last load timestamp.
    No batch runs while all feeds are idle; call `find_delivery_gaps` on `DELIVERY_DAYS` to check at any time.
    """

    clock: datetime

    name = "feed_silence"
    inputs = tuple(feed.staged.only(LOAD_TIMESTAMP) for feed in FEEDS)
    aggregates = True

    def transform(self, *streams: DataFrame) -> DataFrame:
        return (
            union_with_label(
                "feed",
                {
                    feed.name: stream.select(LOAD_TIMESTAMP)
                    for feed, stream in zip(FEEDS, streams)
                },
            )
            .where(col(LOAD_TIMESTAMP) <= timestamp_literal(self.clock))
            .groupBy("feed", to_date(LOAD_TIMESTAMP).alias("day"))
            .agg(
                F.min(LOAD_TIMESTAMP).alias("first_delivery"),
                F.max(LOAD_TIMESTAMP).alias("last_delivery"),
            )
        )

    def write_batch(self, store: TableStore, batch_df: DataFrame) -> list[Draft]:
        days_draft = store.write(DELIVERY_DAYS, batch_df, replaces=None)
        return [
            days_draft,
            store.write(
                FEED_SILENCES,
                find_delivery_gaps(store.read_draft(days_draft), self.clock),
                replaces=None,
            ),
        ]


def find_delivery_gaps(delivery_days: DataFrame, as_of: datetime) -> DataFrame:
    """Return gaps of more than a day between a feed's deliveries, or between its last delivery and ``as_of``."""
    next_delivery = lead("first_delivery").over(
        Window.partitionBy("feed").orderBy("day")
    )
    return (
        delivery_days.select(
            "feed", "last_delivery", next_delivery.alias("next_delivery")
        )
        .withColumn(
            "silent_hours",
            hour_boundaries_between(
                "last_delivery", coalesce("next_delivery", timestamp_literal(as_of))
            ),
        )
        .where(col("silent_hours") > OVERDUE_AFTER_HOURS)
    )


@dataclass(frozen=True)
class OrphanProcedureMonitor(StreamJob):
    """Maintains an alert for each procedure whose stay is neither stored nor delivered within the match window.

    The window runs from ``look_back_days`` before the procedure's load timestamp to ``grace_days``
    after it (``due_at``). The alert is raised immediately and cleared if a matching delivery arrives.

    Time is bucketed into spans of the same length as the window, so a window always covers the end
    of one span and the start of the next. A stay's last timestamp in the first span and first
    timestamp in the second are enough to determine a match. Unlike a stream-stream join, this
    avoids a many-to-many join on a skewed key, such as a catch-all stay with many deliveries and
    procedures. Each batch looks up only its own stays in the spans it covers.
    """

    stored_stays: DataFrame
    look_back_days: int = 90
    grace_days: int = 1

    name = "orphan_procedures"
    inputs = (
        PROCEDURES.staged.only("procedure_id", "admission_id", LOAD_TIMESTAMP),
        ADMISSIONS.staged.only("admission_id", LOAD_TIMESTAMP),
    )

    def transform(self, procedures: DataFrame, admissions: DataFrame) -> DataFrame:
        load_timestamp = col(LOAD_TIMESTAMP)
        procedure_events = filter_with_id_and_timestamp(procedures, PROCEDURES).select(
            "procedure_id",
            "admission_id",
            load_timestamp,
            (load_timestamp + lit(timedelta(days=self.grace_days))).alias("due_at"),
            self._span(load_timestamp - lit(timedelta(days=self.look_back_days))).alias(
                "span"
            ),
        )
        in_span = col("span") == self._span(load_timestamp)
        admission_events = (
            filter_with_id_and_timestamp(admissions, ADMISSIONS)
            .withColumn(
                "span",
                explode(
                    array(self._span(load_timestamp), self._span(load_timestamp) - 1)
                ),
            )
            .select(
                "admission_id",
                "span",
                when(in_span, load_timestamp).alias("last_in_span"),
                when(~in_span, load_timestamp).alias("first_in_next_span"),
            )
        )
        return union_all([procedure_events, admission_events])

    def write_batch(self, store: TableStore, batch_df: DataFrame) -> list[Draft]:
        has_null_key = isnull("admission_id")
        batch = Batch(
            batch_df,
            "admission_id",
            spans=collect_set(slice_name_expr(ORPHAN_ALERTS)),
            unnamed=count_if(has_null_key),
        )
        spans = batch.totals["spans"]
        admission_events = batch_df.where("procedure_id IS NULL")
        # Alerts with a null admission_id are never cleared, but the batch may contain duplicates of them.
        may_be_duplicate = has_null_key & lit(batch.totals["unnamed"] > 0)

        def filter_affected(alerts: DataFrame) -> DataFrame:
            return batch.matching(alerts, "admission_id").union(
                alerts.where(may_be_duplicate)
            )

        arrivals_draft, locations = run_concurrently(
            store.spark,
            lambda: store.write(STAY_ARRIVALS, deciding_arrivals(admission_events)),
            lambda: collect_locations(
                filter_affected(store.locate(ORPHAN_ALERTS, spans))
            ),
        )
        alerts = store.read_own(ORPHAN_ALERTS, locations)
        unchanged = batch.not_matching(alerts, "admission_id").where(~may_be_duplicate)
        candidates = filter_affected(alerts).union(
            batch_df.where("procedure_id IS NOT NULL").select(*ORPHAN_ALERTS.columns)
        )

        arrivals = deciding_arrivals(
            batch.narrow(
                store.read_own(STAY_ARRIVALS, spans, after=arrivals_draft),
                "admission_id",
            )
        )
        window_start = col(LOAD_TIMESTAMP) - lit(timedelta(days=self.look_back_days))
        in_window = any_of(
            [
                col("last_in_span") >= window_start,
                col("first_in_next_span") <= col("due_at"),
            ]
        )
        unmatched = lookup_join(candidates, arrivals, ["admission_id", "span"]).where(
            ~in_window
        )
        stored_ids = (
            batch.narrow(self.stored_stays, "admission_id")
            .select("admission_id")
            .distinct()
        )
        orphans = lookup_join(
            unmatched[candidates.columns],
            stored_ids,
            "admission_id",
            "left_anti",
            keys_like=candidates,
        )
        return [
            arrivals_draft,
            store.write(
                ORPHAN_ALERTS, unchanged.unionByName(orphans.distinct()), locations
            ),
        ]

    def _span(self, timestamp: Column) -> Column:
        return floor(
            unix_date(to_date(timestamp)) / (self.look_back_days + self.grace_days)
        ).cast("int")


def deciding_arrivals(arrivals: DataFrame) -> DataFrame:
    """Reduce `STAY_ARRIVALS` rows to one per stay and span, with the two timestamps needed for matching."""
    return arrivals.groupBy("admission_id", "span").agg(
        F.max("last_in_span").alias("last_in_span"),
        F.min("first_in_next_span").alias("first_in_next_span"),
    )
