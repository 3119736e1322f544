"""Rebuild history from all staged records and repair invalid dimension history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from wardhouse.functions.conditions import differs
from wardhouse.functions.dates import timestamp_literal
from wardhouse.model import (
    ADMISSIONS,
    DIM_PATIENT,
    FACT_ADMISSION,
    TIMESTAMP_TYPE,
    PATIENTS,
    LOAD_TIMESTAMP,
    Feed,
    Table,
)
from wardhouse.operators import sequences
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.keys import with_surrogate_keys
from wardhouse.operators.rows import get_last_row_per_key
from wardhouse.operators.sequences import SegmentedWindow
from wardhouse.operators.versions import (
    END,
    START,
    build_validity_columns,
    build_versions_null_safe,
    build_versions_ignoring_nulls,
)
from wardhouse.runtime import checkpoint, materialize, run_concurrently
from wardhouse.sources.staging import deduplicate_states, filter_with_id_and_timestamp
from wardhouse.sources.store import Draft, TableStore, collect_slice_names

ROOM_HISTORY = Table(
    "room_history",
    {
        "admission_id": "string",
        "version_number": "int",
        "room_number": "string",
        START: TIMESTAMP_TYPE,
        END: TIMESTAMP_TYPE,
        "is_current": "boolean",
    },
)


def replay_dimension(staged_df: DataFrame, feed: Feed, clock: datetime) -> DataFrame:
    """Rebuild the dimension as if each staged batch had been loaded separately, adding a ``version_number``."""
    versions_df = build_versions_ignoring_nulls(
        deduplicate_states(staged_df, feed), feed.id, LOAD_TIMESTAMP, feed.tracked
    )
    keyed_df = with_surrogate_keys(checkpoint(versions_df), feed.target.key, above=0)
    return keyed_df.withColumns(
        {
            "created_date": timestamp_literal(clock),
            "updated_date": timestamp_literal(clock),
        }
    )


def room_history(staged_df: DataFrame) -> DataFrame:
    """Build one version per room assignment for each stay, sequenced by load timestamp."""
    assigned_df = filter_with_id_and_timestamp(staged_df, ADMISSIONS).where(
        "room_number IS NOT NULL"
    )
    rooms_df = get_last_row_per_key(
        assigned_df, ["admission_id", LOAD_TIMESTAMP], ["room_number"]
    )
    return build_versions_null_safe(
        rooms_df, "admission_id", LOAD_TIMESTAMP, ["room_number"]
    )


def repair_patients(warehouse: TableStore, clock: datetime) -> DataFrame:
    """Merge redundant patient versions, fix gaps and overlaps, and remap the stays' patient keys in one commit.

    Returns one row per original key with its ``surviving_key``, the surviving version's repaired
    validity period, and the number of stays remapped.
    """
    patients_df = warehouse.read(DIM_PATIENT)
    stays_df = warehouse.read(FACT_ADMISSION)
    deduped_df = checkpoint(_deduplicate_versions(patients_df))
    key_mapping_df = lookup_join(
        patients_df.select("patient_key", "patient_id", START),
        deduped_df.select("patient_id", START, "survivor"),
        ["patient_id", START],
    )
    key_mapping_df = materialize(
        key_mapping_df.select("patient_key", "patient_id", "survivor.*"), "fates"
    )
    is_merged = col("patient_key") != col("surviving_key")

    repaired_cols = {name: col(f"survivor.{name}") for name in (END, "is_current")}
    is_changed = struct(END, "is_current") != struct(*repaired_cols.values())
    survivors_df = deduped_df.where("patient_key = survivor.surviving_key").withColumns(
        {
            **repaired_cols,
            "updated_date": when(is_changed, timestamp_literal(clock)).otherwise(
                col("updated_date")
            ),
        }
    )
    drafts = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(DIM_PATIENT, survivors_df, replaces=None),
        lambda: _remap_admission_keys(
            warehouse,
            key_mapping_df.where(is_merged).select("patient_key", "surviving_key"),
        ),
    )
    warehouse.publish(*drafts)

    stay_counts_df = key_mapping_df.join(
        stays_df.groupBy("patient_key").count(), "patient_key", "left"
    )
    return stay_counts_df.select(
        *key_mapping_df.columns,
        coalesce(when(is_merged, col("count")), lit(0)).alias("stays_moved"),
    )


def _deduplicate_versions(patients_df: DataFrame) -> DataFrame:
    """Keep the last-loaded version for each id and start time.

    Adds a ``survivor`` struct identifying the first of each run of consecutive identical versions.
    """
    dedup_cols = ["patient_id", START]
    deduped_df = get_last_row_per_key(
        patients_df,
        dedup_cols,
        [name for name in DIM_PATIENT.columns if name not in dedup_cols],
    )
    attributes = struct(*PATIENTS.attributes)
    change_marker = when(
        differs(attributes, col("attributes_before")), struct("patient_key", START)
    )
    runs = (
        SegmentedWindow.of(deduped_df, ["patient_id"], [START])
        .scan(attributes_before=sequences.previous(attributes))
        .scan(
            earlier=sequences.last_before(change_marker),
            later=sequences.first_after(change_marker),
        )
    )
    run_start = coalesce(change_marker, col("earlier"))
    survivor = struct(
        run_start["patient_key"].alias("surviving_key"),
        *build_validity_columns(run_start[START], col("later")[START]),
    )
    return runs.rows.select(*DIM_PATIENT.columns, survivor.alias("survivor"))


def _remap_admission_keys(warehouse: TableStore, key_mapping_df: DataFrame) -> Draft:
    """Replace merged patient keys with their surviving keys, rewriting only the affected monthly partitions."""
    fact_keys_df = warehouse.read(FACT_ADMISSION).select(
        "patient_key", "admission_date_key"
    )
    affected_months = collect_slice_names(
        lookup_join(fact_keys_df, key_mapping_df, "patient_key", "left_semi"),
        FACT_ADMISSION,
    )
    stays_df = lookup_join(
        warehouse.read(FACT_ADMISSION, affected_months), key_mapping_df, "patient_key"
    )
    remapped_df = stays_df.withColumn(
        "patient_key", coalesce("surviving_key", "patient_key")
    )
    return warehouse.write(FACT_ADMISSION, remapped_df, affected_months)
