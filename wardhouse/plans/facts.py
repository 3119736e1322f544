"""Incrementally load the stays and procedures delivered since each feed's watermark."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnull,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from wardhouse.functions.conditions import any_of
from wardhouse.functions.dates import (
    date_key,
    day_boundaries_between,
    timestamp_literal,
    time_key,
)
from wardhouse.functions.measures import count_sum
from wardhouse.model import (
    ADMISSIONS,
    CURRENT_PARTITION,
    DIM_DATE,
    DIM_TIME,
    DOCTORS,
    FACT_ADMISSION,
    FACT_PROCEDURE,
    PATIENTS,
    PROCEDURES,
    Feed,
    Table,
)
from wardhouse.operators.arrivals import get_new_records_with_parents
from wardhouse.operators.batch import Batch
from wardhouse.operators.constraints import verify_constraints
from wardhouse.operators.joins import lookup_join, star_join
from wardhouse.operators.keys import get_latest_keys, with_surrogate_keys
from wardhouse.operators.rows import update_from
from wardhouse.periods import Period, slice_month
from wardhouse.plans.control import PendingChanges, FeedLoad, LoadResult, read_max_key
from wardhouse.plans.dimensions import get_current_keys
from wardhouse.plans.rejects import write_rejects
from wardhouse.runtime import (
    checkpoint,
    estimate_size_bytes,
    materialize,
    run_concurrently,
)
from wardhouse.sources.staging import filter_after_watermark, get_latest_records
from wardhouse.sources.store import NO_SLICE, TableStore, slice_name_expr

# Columns that an upsert may update on an existing stay. The rest are immutable after the first load.
UPDATABLE_COLUMNS = (
    "discharge_date_key",
    "discharge_time_key",
    "treatment_cost",
    "insurance_claim_amount",
    "length_of_stay_days",
)

# Target rows per write task for large batches. Limits small files, as each task writes one file per month it holds.
ROWS_PER_WRITER = 1_000_000


def with_stay_keys(stays_df: DataFrame) -> DataFrame:
    """Add date keys, time keys and length of stay, derived from the admission and discharge dates."""
    return stays_df.withColumns(
        {
            "admission_date_key": date_key("admission_date"),
            "admission_time_key": time_key("admission_date"),
            "discharge_date_key": date_key("discharge_date"),
            "discharge_time_key": time_key("discharge_date"),
            "length_of_stay_days": day_boundaries_between(
                "admission_date", "discharge_date"
            ),
        }
    )


def with_procedure_keys(procedures_df: DataFrame) -> DataFrame:
    """Add the date and time keys for each procedure's start."""
    return procedures_df.withColumns(
        {
            "procedure_date_key": date_key("procedure_date"),
            "procedure_time_key": time_key("procedure_date"),
        }
    )


def get_performing_doctor_keys(doctors_df: DataFrame) -> DataFrame:
    """Return the current doctor keys, renamed to match the procedure columns."""
    return get_current_keys(doctors_df, DOCTORS).toDF(
        "performing_doctor_id", "performing_doctor_key"
    )


def get_stay_dimension_keys(
    batch: Batch, patients_df: DataFrame, doctors_df: DataFrame
) -> dict[str, DataFrame]:
    """Return `star_join` lookups of current keys for the patients and doctors referenced by a batch of stays."""
    dimensions = {PATIENTS: patients_df, DOCTORS: doctors_df}
    return {
        feed.id: get_current_keys(batch.narrow(df, feed.id), feed)
        for feed, df in dimensions.items()
    }


def classify_stays(
    batch: Batch,
    facts_df: DataFrame,
    patients_df: DataFrame,
    doctors_df: DataFrame,
    calendar: Period,
) -> DataFrame:
    """Return the latest record for each stay in ``batch`` with its keys, classified as insert, update or reject.

    ``reason`` is set for rejects. For updates, ``stored_rows`` counts the matches in ``facts_df`` (which must
    include locations) and ``stored_places`` lists their (partition, location) pairs. Both are null for inserts.
    """
    location = struct(slice_name_expr(FACT_ADMISSION).alias("slice"), "place")
    facts_by_stay = batch.narrow(facts_df, "admission_id").groupBy("admission_id")
    existing_df = facts_by_stay.agg(
        count("*").alias("stored_rows"),
        sort_array(collect_set(location)).alias("stored_places"),
    )
    stays_df = star_join(
        get_latest_records(batch.rows, ADMISSIONS).join(
            existing_df, "admission_id", "left"
        ),
        get_stay_dimension_keys(batch, patients_df, doctors_df),
        keys_like=batch.rows,
    )
    reject_reason = (
        when(~calendar.holds_time("discharge_date"), "bad_discharge_date")
        .when(col("stored_rows").isNotNull(), None)
        .when(isnull("patient_key"), "no_patient")
        .when(isnull("doctor_key"), "no_doctor")
        .when(_is_null_or_outside_calendar(calendar, "admission_date"), "bad_date")
    )
    return with_stay_keys(stays_df).withColumn("reason", reject_reason)


def classify_procedures(
    batch: Batch,
    facts_df: DataFrame,
    stays_df: DataFrame,
    doctors_df: DataFrame,
    calendar: Period,
) -> DataFrame:
    """Return the latest record for each procedure not yet loaded, with its keys or a rejection ``reason``."""
    existing_df = batch.narrow(facts_df, "procedure_id")
    stay_keys_df = get_latest_keys(
        batch.narrow(stays_df, "admission_id"), "admission_id", "admission_key"
    )
    doctor_keys_df = get_performing_doctor_keys(
        batch.narrow(doctors_df, "performing_doctor_id", "doctor_id")
    )
    new_df = get_new_records_with_parents(
        batch.rows,
        "procedure_id",
        PROCEDURES.precedence,
        existing_df,
        stay_keys_df,
        "admission_id",
    )
    procedures_df = lookup_join(
        new_df, doctor_keys_df, "performing_doctor_id", keys_like=batch.rows
    )
    reject_reason = (
        when(isnull("admission_key"), "no_stay")
        .when(isnull("performing_doctor_key"), "no_doctor")
        .when(_is_null_or_outside_calendar(calendar, "procedure_date"), "bad_date")
    )
    return with_procedure_keys(procedures_df).withColumn("reason", reject_reason)


def load_admissions(
    warehouse: TableStore, staged_df: DataFrame, clock: datetime, calendar: Period
) -> LoadResult:
    """Upsert stays: insert new ones and update the discharge and amount columns of existing ones.

    Only files that contain an updated stay are rewritten. ``records_loaded`` counts a new stay twice,
    as an insert and an update, to remain comparable with the counts already in the control table.
    """
    load = FeedLoad(warehouse, ADMISSIONS, clock)
    return load.run(
        lambda: write_admissions(
            warehouse, filter_after_watermark(staged_df, load.mark), clock, calendar
        )
    )


def load_procedures(
    warehouse: TableStore, staged_df: DataFrame, clock: datetime, calendar: Period
) -> LoadResult:
    """Append new procedures. Existing procedures are never updated, even if redelivered."""
    load = FeedLoad(warehouse, PROCEDURES, clock)
    return load.run(
        lambda: write_procedures(
            warehouse, filter_after_watermark(staged_df, load.mark), clock, calendar
        )
    )


def write_admissions(
    warehouse: TableStore,
    delivered: DataFrame,
    clock: datetime,
    calendar: Period,
    widths: bool = False,
) -> PendingChanges:
    """Write the unpublished changes for `load_admissions` from the rows ``delivered`` since the watermark."""
    table = FACT_ADMISSION
    spark = warehouse.spark
    load_time = timestamp_literal(clock)
    patients_df = _read_current_versions(warehouse, PATIENTS)
    doctors_df = _read_current_versions(warehouse, DOCTORS)
    batch, max_key = run_concurrently(
        spark,
        lambda: Batch(delivered, "admission_id", "patient_id", "doctor_id"),
        lambda: read_max_key(warehouse, table),
    )
    classified_df = checkpoint(
        classify_stays(
            batch, warehouse.locate(table), patients_df, doctors_df, calendar
        )
    )
    valid_df = classified_df.where("reason IS NULL").withColumns(
        {"created_date": load_time, "updated_date": load_time}
    )
    matched_df = valid_df.where("stored_rows > 0").select(
        "admission_id", *UPDATABLE_COLUMNS, "updated_date"
    )
    upsert_stats, updates_df, rejects_draft = run_concurrently(
        spark,
        lambda: _summarize_upserts(valid_df),
        lambda: materialize(matched_df, "corrections"),
        lambda: write_rejects(warehouse, ADMISSIONS, delivered, clock, classified_df),
    )

    output_df = _build_new_facts(
        valid_df.where("stored_rows IS NULL"), table, max_key, batch
    )
    locations = {location.place for location in upsert_stats.updated_places}
    if locations:
        output_df = output_df.unionByName(
            update_from(warehouse.read(table, locations), updates_df, "admission_id")
        )
    facts_draft = warehouse.write(table, output_df, replaces=locations)
    _verify_fact_constraints(
        warehouse,
        table,
        _select_upserted_values(warehouse.read_draft(facts_draft), max_key, clock),
        widths,
    )
    affected_months = _slices_to_months(
        [
            *upsert_stats.inserted_slices,
            *(location.slice for location in upsert_stats.updated_places),
        ]
    )
    result = LoadResult(
        2 * upsert_stats.inserted + upsert_stats.updated,
        upsert_stats.inserted,
        upsert_stats.updated,
        affected_months,
    )
    return PendingChanges(
        [facts_draft, rejects_draft], result, keys_up_to=max_key + upsert_stats.inserted
    )


def write_procedures(
    warehouse: TableStore,
    delivered: DataFrame,
    clock: datetime,
    calendar: Period,
    widths: bool = False,
) -> PendingChanges:
    """Write the unpublished changes for `load_procedures` from the rows ``delivered`` since the watermark."""
    table, spark = FACT_PROCEDURE, warehouse.spark
    stays_df = warehouse.read(FACT_ADMISSION)
    doctors_df = _read_current_versions(warehouse, DOCTORS)
    batch, max_key = run_concurrently(
        spark,
        lambda: Batch(
            delivered, "procedure_id", "admission_id", "performing_doctor_id"
        ),
        lambda: read_max_key(warehouse, table),
    )
    classified_df = checkpoint(
        classify_procedures(
            batch, warehouse.read_own(table), stays_df, doctors_df, calendar
        )
    )
    valid_df = classified_df.where("reason IS NULL").withColumn(
        "created_date", timestamp_literal(clock)
    )
    facts_draft, rejects_draft = run_concurrently(
        spark,
        lambda: warehouse.write(
            table, _build_new_facts(valid_df, table, max_key, batch)
        ),
        lambda: write_rejects(warehouse, PROCEDURES, delivered, clock, classified_df),
    )
    written_df = warehouse.read_draft(facts_draft)
    inserted_count, _ = run_concurrently(
        spark,
        written_df.count,
        lambda: _verify_fact_constraints(warehouse, table, written_df, widths),
    )
    result = LoadResult(
        inserted_count, inserted_count, months=_slices_to_months(facts_draft.folders)
    )
    return PendingChanges(
        [facts_draft, rejects_draft], result, keys_up_to=max_key + inserted_count
    )


def _build_new_facts(
    valid_df: DataFrame, table: Table, max_key: int, batch: Batch
) -> DataFrame:
    facts_df = with_surrogate_keys(valid_df, table.key, max_key).select(*table.columns)
    return facts_df.coalesce(
        max(
            batch.count // ROWS_PER_WRITER,
            facts_df.sparkSession.sparkContext.defaultParallelism,
        )
    )


def _verify_fact_constraints(
    warehouse: TableStore, table: Table, facts_df: DataFrame, widths: bool
) -> None:
    """Check constraints on written facts, pre-filtering larger parent tables so only referenced rows are shuffled."""
    facts_size_bytes = estimate_size_bytes(facts_df)
    foreign_keys = {
        parent: column
        for column, parent in table.parents.items()
        if parent not in (DIM_DATE, DIM_TIME)
        and estimate_size_bytes(warehouse.read(parent)) > facts_size_bytes
    }
    batch = Batch(facts_df, *foreign_keys.values()) if foreign_keys else None

    def read_parent(parent: Table) -> DataFrame:
        parent_df = warehouse.read(parent)
        return (
            batch.narrow(parent_df, foreign_keys[parent], parent.key)
            if parent in foreign_keys
            else parent_df
        )

    verify_constraints(table, facts_df, read_parent, widths)


def _read_current_versions(warehouse: TableStore, feed: Feed) -> DataFrame:
    return warehouse.read(feed.target, [CURRENT_PARTITION])


def _is_null_or_outside_calendar(calendar: Period, column: str) -> Column:
    return ~any_of([calendar.holds_time(column)])


def _summarize_upserts(valid_df: DataFrame) -> Row:
    """Return the insert and update counts, the partitions to insert into and the locations to update."""
    is_new = isnull("stored_rows")
    totals_df = valid_df.select(
        "*", posexplode_outer("stored_places").alias("nth", "stored_place")
    ).agg(
        count_if(is_new).alias("inserted"),
        count_sum(when(col("nth") == 0, col("stored_rows"))).alias("updated"),
        collect_set(when(is_new, slice_name_expr(FACT_ADMISSION))).alias(
            "inserted_slices"
        ),
        collect_set("stored_place").alias("updated_places"),
    )
    return totals_df.collect()[0]


def _select_upserted_values(
    written_df: DataFrame, max_key: int, clock: datetime
) -> DataFrame:
    """Select upserted stays to validate, masking immutable columns on updates so old violations can't block a load."""
    is_new = col("admission_key") > max_key
    immutable_columns = {*FACT_ADMISSION.parents, *FACT_ADMISSION.widths} - {
        "admission_id",
        *UPDATABLE_COLUMNS,
    }
    masked_columns = {name: when(is_new, col(name)) for name in immutable_columns}
    return written_df.where(
        col("updated_date") == timestamp_literal(clock)
    ).withColumns(masked_columns)


def _slices_to_months(partitions: Iterable[str]) -> tuple[date, ...]:
    return tuple(sorted({slice_month(name) for name in partitions if name != NO_SLICE}))
