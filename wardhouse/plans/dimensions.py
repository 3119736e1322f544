"""Load the patient and doctor slowly changing dimensions (SCD Type 2)."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from wardhouse.model import CURRENT_PARTITION, DOCTORS, PATIENTS, Feed
from wardhouse.operators.batch import Batch
from wardhouse.operators.constraints import verify_constraints
from wardhouse.operators.keys import get_latest_keys, with_surrogate_keys
from wardhouse.operators.versions import (
    ChangeRule,
    expire_versions,
    open_versions,
    find_new_or_changed_rows,
)
from wardhouse.plans.control import (
    PendingChanges,
    ClockBehindWatermark,
    FeedLoad,
    LoadResult,
    read_max_key,
)
from wardhouse.plans.rejects import write_rejects
from wardhouse.runtime import (
    checkpoint,
    estimate_size_bytes,
    materialize,
    run_concurrently,
)
from wardhouse.sources.staging import get_latest_records
from wardhouse.sources.store import TableStore, collect_locations

PATIENT_CHANGE_RULE = ChangeRule(PATIENTS.tracked)
DOCTOR_CHANGE_RULE = ChangeRule(DOCTORS.tracked)
INSERT_ONLY_RULE = ChangeRule()


def load_dimension(
    warehouse: TableStore,
    feed: Feed,
    staged_df: DataFrame,
    clock: datetime,
    rule: ChangeRule,
) -> LoadResult:
    """Merge the latest staged row for each business key into the feed's dimension.

    A new key gets its first version. If ``rule`` detects a change, the key's current versions are
    expired and a new one is inserted. All of staging is read, regardless of the watermark, to pick up
    in-place corrections.
    """
    load = FeedLoad(warehouse, feed, clock)
    return load.run(
        lambda: write_dimension(warehouse, feed, staged_df, load.mark, clock, rule)
    )


def write_dimension(
    warehouse: TableStore,
    feed: Feed,
    staged_df: DataFrame,
    watermark: datetime,
    clock: datetime,
    rule: ChangeRule,
    widths: bool = False,
) -> PendingChanges:
    """Write the unpublished changes for `load_dimension`, rewriting only files that contain an expiring version."""
    table, spark = feed.target, warehouse.spark

    def detect_changes() -> DataFrame:
        existing_df = warehouse.read_own(table)
        # A full extract contains most existing ids, so pre-filtering on them would only add a scan.
        if 2 * estimate_size_bytes(staged_df) < estimate_size_bytes(existing_df):
            existing_df = Batch(staged_df, feed.id).narrow(existing_df, feed.id)
        return checkpoint(
            find_new_or_changed_rows(
                get_latest_records(staged_df, feed), existing_df, feed.id, rule
            )
        )

    new_versions_df, max_key, rejects_draft = run_concurrently(
        spark,
        detect_changes,
        lambda: read_max_key(warehouse, table),
        lambda: write_rejects(warehouse, feed, staged_df, clock),
    )
    changed_id = when(col("is_change"), col(feed.id)).alias(feed.id)
    change_batch = Batch(
        new_versions_df.select(changed_id), feed.id, changed=count(feed.id)
    )
    new_version_count = change_batch.count
    changed_count = change_batch.totals["changed"]
    locations = ()
    output_df = open_versions(
        with_surrogate_keys(
            new_versions_df.select(feed.id, *feed.attributes), table.key, max_key
        ),
        clock,
    )
    if changed_count:
        if clock < watermark + timedelta(seconds=1):
            raise ClockBehindWatermark(
                f"{changed_count} {feed.name} have changed, so the clock must be a second past {watermark}"
            )
        locations, changed_ids_df = run_concurrently(
            spark,
            lambda: collect_locations(
                change_batch.matching(
                    warehouse.locate(table, [CURRENT_PARTITION]), feed.id
                )
            ),
            lambda: materialize(
                new_versions_df.where("is_change").select(feed.id), "changes"
            ),
        )
        output_df = output_df.unionByName(
            expire_versions(
                warehouse.read(table, locations), changed_ids_df, feed.id, clock
            )
        )
    dimension_draft = warehouse.write(table, output_df, replaces=locations)
    verify_constraints(
        table,
        warehouse.read_draft(dimension_draft).where(col(table.key) > max_key),
        warehouse.read,
        widths,
    )
    result = LoadResult(
        new_version_count,
        inserted=new_version_count - changed_count,
        updated=changed_count,
    )
    return PendingChanges(
        [dimension_draft, rejects_draft], result, keys_up_to=max_key + new_version_count
    )


def get_current_keys(dimension_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the highest current surrogate key for each business key, which is the one new facts reference."""
    return get_latest_keys(dimension_df.where("is_current"), feed.id, feed.target.key)
