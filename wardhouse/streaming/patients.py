"""Streaming SCD Type 2 patient dimension with support for late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardhouse.model import (
    CURRENT_PARTITION,
    DIM_PATIENT,
    PATIENTS,
    PATIENTS_RAW,
    LOAD_TIMESTAMP,
    Table,
    partition_by_month,
)
from wardhouse.operators.batch import Batch
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.rows import union_all
from wardhouse.operators.versions import END, START, build_versions_null_safe
from wardhouse.runtime import checkpoint, run_concurrently
from wardhouse.sources.staging import deduplicate_states, filter_with_id_and_timestamp
from wardhouse.sources.store import Draft, TableStore, collect_locations
from wardhouse.streaming.runner import StreamJob

_REPLACED_AT_EXPR = f"{END} + INTERVAL 1 SECOND"

# Unchanged deliveries are retained too: a late row with an earlier timestamp can turn one into a new version.
PATIENT_STATES = Table(
    "patient_states",
    PATIENTS_RAW.only("patient_id", LOAD_TIMESTAMP, *PATIENTS.attributes).declared,
    slice_by=partition_by_month(LOAD_TIMESTAMP),
    sort_by="patient_id",
)
STREAMED_PATIENTS = Table(
    "streamed_patients",
    DIM_PATIENT.only(
        "patient_id", START, *PATIENTS.attributes, END, "is_current"
    ).declared,
    slice_by=f"if(is_current, '{CURRENT_PARTITION}', string({partition_by_month(_REPLACED_AT_EXPR)}))",
)


class PatientHistory(StreamJob):
    """Maintains one version per change to a patient's contact or insurance details, including to or from null.

    Each batch rebuilds history only for the patients it contains, starting from the version in effect
    at each patient's earliest new row. Only the files containing those versions are rewritten.
    """

    name = "patient_history"
    inputs = (PATIENTS_RAW,)

    def transform(self, patients: DataFrame) -> DataFrame:
        return filter_with_id_and_timestamp(patients, PATIENTS)

    def write_batch(self, store: TableStore, batch_df: DataFrame) -> list[Draft]:
        states_draft, batch = run_concurrently(
            store.spark,
            lambda: store.write(PATIENT_STATES, deduplicate_states(batch_df, PATIENTS)),
            lambda: Batch(batch_df, "patient_id"),
        )
        if not states_draft.folders:
            return []
        first_month = min(map(int, states_draft.folders))
        months = {
            *states_draft.folders,
            *(
                name
                for name in store.written_slices(PATIENT_STATES)
                if int(name) >= first_month
            ),
        }
        earliest_timestamps = (
            store.read_draft(states_draft)
            .groupBy("patient_id")
            .agg(F.min(LOAD_TIMESTAMP).alias("since"))
        )
        needs_rebuild = expr(
            f"since IS NOT NULL AND (is_current OR {_REPLACED_AT_EXPR} >= since)"
        )

        candidate_versions = batch.narrow(
            store.locate(STREAMED_PATIENTS, {CURRENT_PARTITION, *months}), "patient_id"
        )
        candidate_versions = candidate_versions.select(
            "patient_id", END, "is_current", "place"
        )
        locations = collect_locations(
            lookup_join(
                candidate_versions, earliest_timestamps, "patient_id", "inner"
            ).where(needs_rebuild)
        )
        versions = checkpoint(
            lookup_join(
                store.read_own(STREAMED_PATIENTS, locations),
                earliest_timestamps,
                "patient_id",
            )
        )
        baseline_states = (
            versions.where(needs_rebuild)
            .where(f"{START} < since")
            .withColumnRenamed(START, LOAD_TIMESTAMP)
        )
        logged_states = batch.narrow(
            store.read_own(PATIENT_STATES, months, after=states_draft), "patient_id"
        )
        recent_states = lookup_join(
            logged_states, earliest_timestamps, "patient_id", "inner"
        )

        states_to_replay = checkpoint(
            deduplicate_states(
                union_all(
                    [baseline_states, recent_states.where(f"{LOAD_TIMESTAMP} >= since")]
                ),
                PATIENTS,
            )
        )
        rebuilt_versions = build_versions_null_safe(
            states_to_replay, "patient_id", LOAD_TIMESTAMP, PATIENTS.tracked
        )
        return [
            states_draft,
            store.write(
                STREAMED_PATIENTS,
                union_all([versions.where(~needs_rebuild), rebuilt_versions]),
                locations,
            ),
        ]
