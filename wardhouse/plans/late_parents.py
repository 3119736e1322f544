"""Retry stays and procedures that have a late-arriving parent (patient, doctor or stay).

A load rejects such a fact and advances the watermark past it. This module keeps the fact pending until its
last parent arrives, then re-stages it with that timestamp so the same load picks up both parent and fact.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, when

from wardhouse.functions.conditions import any_null
from wardhouse.functions.dates import timestamp_literal
from wardhouse.model import (
    ADMISSIONS,
    DOCTORS,
    TIMESTAMP_TYPE,
    PATIENTS,
    PROCEDURES,
    LOAD_TIMESTAMP,
    Feed,
    Table,
)
from wardhouse.operators.joins import lookup_join, star_join
from wardhouse.operators.rows import (
    get_last_row_per_key,
    union_with_label,
    get_first_row_per_key,
)
from wardhouse.runtime import checkpoint, materialize, run_concurrently
from wardhouse.sources.staging import filter_with_id_and_timestamp
from wardhouse.sources.store import Draft, TableStore


def pending_facts_table(feed: Feed) -> Table:
    """Return the table definition for the feed's facts that are still missing a parent."""
    return feed.side_table("waiting", first_seen=TIMESTAMP_TYPE)


def release_late_facts(staging: TableStore, warehouse: TableStore) -> DataFrame:
    """Re-stage facts whose late parents have arrived, keep the rest pending, and return all delayed facts.

    The result has columns ``feed``, ``record_id``, ``first_seen`` and ``ready_at`` (null while pending).
    """
    spark = staging.spark
    staged_dfs = {
        feed: filter_with_id_and_timestamp(staging.read(feed.staged), feed)
        for feed in (PATIENTS, DOCTORS, ADMISSIONS, PROCEDURES)
    }

    def get_availability_times(
        feed: Feed, arrivals_df: DataFrame, time_column: str
    ) -> DataFrame:
        """Return the earliest time each id can be referenced. Ids already loaded are always available."""
        existing_df = warehouse.read_own(feed.target).select(
            feed.id, timestamp_literal(datetime.min).alias(time_column)
        )
        return (
            existing_df.union(arrivals_df.select(feed.id, time_column))
            .groupBy(feed.id)
            .agg(F.min(time_column))
        )

    def get_ready_times(feed: Feed, parents: Mapping[str, DataFrame]) -> DataFrame:
        return _compute_ready_times(
            staged_dfs[feed], warehouse.read_own(feed.target), feed, parents
        )

    patients_df, doctors_df = (
        get_availability_times(feed, staged_dfs[feed], LOAD_TIMESTAMP)
        for feed in (PATIENTS, DOCTORS)
    )
    stays_df = materialize(
        get_ready_times(
            ADMISSIONS, {"patient_id": patients_df, "doctor_id": doctors_df}
        ),
        "stays",
    )
    procedures_df = get_ready_times(
        PROCEDURES,
        {
            "admission_id": get_availability_times(ADMISSIONS, stays_df, "ready_at"),
            "performing_doctor_id": doctors_df,
        },
    )
    is_delayed = isnull("ready_at") | (col("ready_at") > col("first_seen"))
    delayed_dfs = {
        ADMISSIONS: stays_df.where(is_delayed),
        PROCEDURES: materialize(procedures_df.where(is_delayed), "procedures"),
    }

    write_tasks = (
        partial(_write_pending_and_released, staging, staged_dfs[feed], df, feed)
        for feed, df in delayed_dfs.items()
    )
    staging.publish(
        *(draft for drafts in run_concurrently(spark, *write_tasks) for draft in drafts)
    )
    report_dfs = {
        feed.name: df.withColumnRenamed(feed.id, "record_id")
        for feed, df in delayed_dfs.items()
    }
    return union_with_label("feed", report_dfs)


def _compute_ready_times(
    staged: DataFrame,
    existing_df: DataFrame,
    feed: Feed,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """For each id not yet loaded, return when it first arrived and when it and all its parents were available."""
    earliest_df = get_first_row_per_key(
        staged, [feed.id], feed.precedence_for(*parents)
    ).select(feed.id, LOAD_TIMESTAMP, *parents)
    new_df = earliest_df.join(
        existing_df.select(feed.id).distinct(), feed.id, "left_anti"
    )
    time_columns = {join_key: f"{join_key}_from" for join_key in parents}
    availability_dfs = {
        join_key: parents[join_key].toDF(join_key, time_column)
        for join_key, time_column in time_columns.items()
    }
    joined_df = star_join(new_df, availability_dfs, keys_like=staged)
    ready_at = when(
        ~any_null(time_columns.values()),
        greatest(LOAD_TIMESTAMP, *time_columns.values()),
    )
    return joined_df.select(
        feed.id, col(LOAD_TIMESTAMP).alias("first_seen"), ready_at.alias("ready_at")
    )


def _write_pending_and_released(
    staging: TableStore, staged: DataFrame, late: DataFrame, feed: Feed
) -> list[Draft]:
    """Re-stage each ready fact as of ``ready_at``, so it never overrides a newer record, and write the pending facts.

    A fact that already has a row with that timestamp, e.g. from an earlier run, isn't re-staged.
    """
    candidates_df = lookup_join(staged, late, feed.id, "inner").where(
        f"ready_at IS NULL OR {LOAD_TIMESTAMP} <= ready_at"
    )
    latest_df = checkpoint(
        get_last_row_per_key(
            candidates_df, [feed.id, "first_seen", "ready_at"], feed.precedence
        )
    )
    released_df = latest_df.where(f"{LOAD_TIMESTAMP} < ready_at").withColumn(
        LOAD_TIMESTAMP, col("ready_at")
    )
    return [
        staging.write(feed.staged, released_df),
        staging.write(
            pending_facts_table(feed),
            latest_df.where("ready_at IS NULL"),
            replaces=None,
        ),
    ]
