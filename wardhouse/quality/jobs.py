"""Data quality jobs that run against a directory containing the staged feeds and the warehouse."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardhouse.defaults import CALENDAR_PERIOD, LOAD_TIME, REPORT_TIME
from wardhouse.model import (
    ADMISSIONS,
    ADMISSIONS_RAW,
    DIM_DATE,
    DIM_DOCTOR,
    DIM_PATIENT,
    DIM_TIME,
    DOCTORS,
    FACT_ADMISSION,
    FACT_FEEDS,
    FACT_PROCEDURE,
    FEEDS,
    LOAD_CONTROL,
    PATIENTS,
    PATIENTS_RAW,
    PROCEDURES_RAW,
    Table,
)
from wardhouse.operators.constraints import ConstraintViolation, count_violations
from wardhouse.operators.rows import union_with_label
from wardhouse.plans.control import read_watermark
from wardhouse.quality import amounts, columns, deliveries, identity, records, stays
from wardhouse.runtime import materialize
from wardhouse.sources.calendars import build_date_dimension, build_time_dimension
from wardhouse.sources.store import TableStore, read_tables

logger = logging.getLogger(__name__)

_STAGED_PARENTS = {
    ADMISSIONS_RAW: {"patient_id": PATIENTS, "doctor_id": DOCTORS},
    PROCEDURES_RAW: {"admission_id": ADMISSIONS, "performing_doctor_id": DOCTORS},
}


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business ids in each feed and fact table, whether their rows are identical or conflicting."""
    store = TableStore(spark, data_dir)
    id_columns = {feed.staged: feed.id for feed in FEEDS} | {
        feed.target: feed.id for feed in FACT_FEEDS
    }
    duplicates = {
        table.name: records.find_duplicate_ids(store.read(table), table, column)
        for table, column in id_columns.items()
    }
    return union_with_label("table_name", duplicates)


def referential_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys: staged ids with no staged or loaded parent, and fact keys with no parent row."""
    store = TableStore(spark, data_dir)
    loaded_tables = [feed.target for feed in FEEDS]
    parent_keys = {
        child: {
            column: [
                store.read(table).select(feed.id)
                for table in (feed.staged, feed.target)
            ]
            for column, feed in parent_feeds.items()
        }
        for child, parent_feeds in _STAGED_PARENTS.items()
    }
    for child in (FACT_ADMISSION, FACT_PROCEDURE):
        parent_keys[child] = {
            column: [store.read(table).select(table.key)]
            for column, table in child.parents.items()
            if table in loaded_tables
        }
    orphans = {
        child.name: union_with_label(
            "column_name",
            {
                column: records.find_orphan_keys(
                    store.read(child), column, *keys_by_column[column]
                )
                for column in keys_by_column
            },
        )
        for child, keys_by_column in parent_keys.items()
    }
    return union_with_label("table_name", orphans)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null-id and max-length violations in staging. Only feeds that pass are written to the checked zone."""
    staging = TableStore(spark, data_dir)
    checked_zone = TableStore.scratch(spark, "checked")
    staged_by_feed = {feed: staging.read(feed.staged) for feed in FEEDS}
    rule_results = {
        feed.staged.name: columns.count_rule_violations(df, feed)
        for feed, df in staged_by_feed.items()
    }
    report_df = materialize(union_with_label("table_name", rule_results), "outcomes")
    for feed, df in staged_by_feed.items():
        try:
            columns.validate_and_append(
                checked_zone,
                feed,
                df,
                report_df.where(col("table_name") == feed.staged.name),
            )
        except ConstraintViolation as error:
            logger.info("Write refused: %s", error)
    return report_df


def warehouse_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, foreign key and not-null violations in the stored dimension and fact tables."""
    warehouse = TableStore(spark, data_dir)
    generated_dims = {
        DIM_DATE: build_date_dimension(spark, CALENDAR_PERIOD),
        DIM_TIME: build_time_dimension(spark),
    }

    def read(table: Table) -> DataFrame:
        return (
            generated_dims[table]
            if table in generated_dims and not warehouse.has(table)
            else warehouse.read(table)
        )

    violation_counts = {
        feed.target.name: count_violations(feed.target, read(feed.target), read)
        for feed in FEEDS
    }
    return union_with_label("table_name", violation_counts)


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four feeds: null, blank and distinct counts, and maximum length."""
    staging = TableStore(spark, data_dir)
    profiles = {
        feed.staged.name: columns.profile_columns(
            staging.read(feed.staged), feed.staged
        )
        for feed in FEEDS
    }
    return union_with_label("table_name", profiles)


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging against the warehouse by row counts, ids and amount totals."""
    read = TableStore(spark, data_dir).read
    return union_with_label(
        "feed",
        {
            feed.name: records.reconcile(read(feed.staged), read(feed.target), feed)
            for feed in FEEDS
        },
    )


def rows_missed_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unloaded stays and procedures in staging that the watermark excludes from incremental loads."""
    read = TableStore(spark, data_dir).read
    control_df = read(LOAD_CONTROL)
    missed_ids = {
        feed.name: records.find_ids_missed_by_watermark(
            read(feed.staged), read(feed.target), feed, read_watermark(control_df, feed)
        )
        for feed in FACT_FEEDS
    }
    return union_with_label("feed", missed_ids)


def procedures_outside_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded procedures dated before their stay's admission or after its discharge."""
    return stays.find_procedures_outside_stay(
        *read_tables(spark, data_dir, FACT_PROCEDURE, FACT_ADMISSION)
    )


def stay_plausibility_check(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_TIME
) -> DataFrame:
    """Find loaded stays with implausible dates, length of stay or amounts, and report each issue."""
    return stays.find_implausible_stays(
        *read_tables(spark, data_dir, FACT_ADMISSION), clock.date()
    )


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays that start before an earlier stay of the same patient ends, e.g. due to duplicate billing."""
    return stays.find_overlapping_stays(
        *read_tables(spark, data_dir, FACT_ADMISSION, DIM_PATIENT)
    )


def doctor_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping procedures by the same doctor, e.g. due to a shared account or an incorrect duration."""
    return stays.find_double_bookings(
        *read_tables(spark, data_dir, FACT_PROCEDURE, DIM_DOCTOR)
    )


def delivery_volume_check(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Find days on which a feed's row count is far above or below its baseline for that weekday."""
    read = TableStore(spark, data_dir).read
    today = clock.date()
    return union_with_label(
        "feed",
        {
            feed.name: deliveries.find_volume_anomalies(read(feed.staged), today)
            for feed in FEEDS
        },
    )


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records sourced from each staged file, to assess a bad file's impact and find obsolete files."""
    read = TableStore(spark, data_dir).read
    return union_with_label(
        "feed",
        {
            feed.name: deliveries.summarize_file_lineage(read(feed.staged), feed)
            for feed in FEEDS
        },
    )


def approx_busiest_doctors(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the doctor ids that account for at least ``share`` of the procedure feed."""
    return deliveries.find_heavy_hitters(
        *read_tables(spark, data_dir, PROCEDURES_RAW), "performing_doctor_id", share
    )


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find procedures whose cost is an outlier for their procedure code."""
    return amounts.find_cost_outliers(*read_tables(spark, data_dir, FACT_PROCEDURE))


def approx_cost_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost quartiles per code on the raw feed, to set outlier bounds before loading."""
    return amounts.estimate_cost_quartiles(
        *read_tables(spark, data_dir, PROCEDURES_RAW)
    )


def trimmed_cost_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's baseline cost, removing outliers iteratively so extreme errors can't mask smaller ones."""
    return amounts.compute_trimmed_baseline(
        *read_tables(spark, data_dir, FACT_PROCEDURE)
    )


def revenue_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per department, flagging month-over-month changes of more than 50%."""
    return amounts.flag_revenue_changes(
        *read_tables(spark, data_dir, FACT_ADMISSION, DIM_DOCTOR)
    )


def near_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of patient ids with the same birth date and zip code and a fuzzy name match."""
    return identity.near_duplicates(*read_tables(spark, data_dir, PATIENTS_RAW))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient ids by person, matching on birth date plus phone number or email."""
    return identity.resolve_identities(*read_tables(spark, data_dir, PATIENTS_RAW))
