"""Streaming loads of stay and procedure facts, and the aggregates derived from them.

Each id resolves to its minimum or maximum delivery by precedence. This is order-independent, so
late rows and batch boundaries don't affect the result. The selected deliveries are appended to a
log that is partitioned and sorted by id. Each batch looks up only its own ids in that log and
rewrites only the output files that contain them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from wardhouse.defaults import CALENDAR_PERIOD
from wardhouse.functions.dates import date_key, day_boundaries_between, time_key
from wardhouse.functions.measures import count_sum, money_sum
from wardhouse.model import (
    ADMISSIONS,
    ADMISSIONS_RAW,
    FACT_ADMISSION,
    FACT_PROCEDURE,
    TIMESTAMP_TYPE,
    PROCEDURES,
    PROCEDURES_RAW,
    LOAD_TIMESTAMP,
    TOTAL_TYPE,
    Table,
    partition_by_hash,
    partition_by_month,
)
from wardhouse.operators.batch import Batch
from wardhouse.operators.joins import lookup_join, star_join
from wardhouse.operators.rows import get_first_row_per_key, union_all
from wardhouse.periods import Period
from wardhouse.plans.facts import (
    get_performing_doctor_keys,
    get_stay_dimension_keys,
    with_procedure_keys,
)
from wardhouse.runtime import checkpoint, run_concurrently
from wardhouse.sources.staging import filter_with_id_and_timestamp
from wardhouse.sources.store import (
    Draft,
    TableStore,
    collect_locations,
    slice_name_expr,
    collect_slice_names,
)
from wardhouse.streaming.runner import StreamJob

_DELIVERY_FIELDS_DDL = ", ".join(
    f"{name}: {ADMISSIONS_RAW.types[name]}" for name in ADMISSIONS.precedence
)

FIRST_LAST_DELIVERIES = Table(
    "deciding_stay_deliveries",
    {
        "admission_id": "string",
        "opening": f"struct<{_DELIVERY_FIELDS_DDL}, patient_key: bigint, doctor_key: bigint>",
        "latest": f"struct<{_DELIVERY_FIELDS_DDL}>",
    },
    slice_by=partition_by_hash("admission_id"),
    sort_by="admission_id",
)
STREAMED_STAYS = Table(
    "streamed_admissions",
    {
        name: data_type
        for name, data_type in FACT_ADMISSION.declared.items()
        if name not in ("admission_key", "created_date", "updated_date")
    },
    slice_by=FACT_ADMISSION.slice_by,
)
STREAMED_PROCEDURES = Table(
    "streamed_procedures",
    {
        **PROCEDURES_RAW.declared,
        "performing_doctor_key": "bigint",
        "procedure_date_key": "int",
        "procedure_time_key": "int",
    },
    slice_by=FACT_PROCEDURE.slice_by,
)
PROCEDURE_LOG = Table(
    "procedure_log",
    PROCEDURES_RAW.only("procedure_id", *PROCEDURES.precedence_for("cost")).declared,
    slice_by=partition_by_hash("procedure_id"),
    sort_by="procedure_id",
)
PROCEDURE_REVENUE = Table(
    "daily_procedure_revenue",
    {
        "procedure_day": "date",
        "procedure_code": "string",
        "procedure_count": "bigint",
        "total_revenue": TOTAL_TYPE,
        "priced_count": "bigint",
    },
    slice_by=partition_by_month("procedure_day"),
)
STAY_LOG = Table(
    "stay_log",
    ADMISSIONS_RAW.only(
        "admission_id", *ADMISSIONS.precedence_for("admission_type")
    ).declared,
    slice_by=partition_by_hash("admission_id"),
    sort_by="admission_id",
)
OPEN_STAYS = Table(
    "open_stays", STAY_LOG.declared, slice_by=partition_by_hash("room_number")
)
ROOM_OCCUPANCY = Table(
    "room_board",
    {
        "room_number": "string",
        "open_stays": "bigint",
        "emergency_stays": "bigint",
        "oldest_admission": TIMESTAMP_TYPE,
    },
    slice_by=OPEN_STAYS.slice_by,
)


@dataclass(frozen=True)
class AdmissionUpsert(StreamJob):
    """Upserts admission facts.

    A stay is inserted from its first delivery with a known patient and doctor, and updated from its latest delivery.
    """

    patients: DataFrame
    doctors: DataFrame
    calendar: Period = CALENDAR_PERIOD

    name = "admission_upsert"
    inputs = (ADMISSIONS_RAW,)

    def transform(self, admissions: DataFrame) -> DataFrame:
        is_valid_discharge = isnull("discharge_date") | self.calendar.holds_time(
            "discharge_date"
        )
        return filter_with_id_and_timestamp(admissions, ADMISSIONS).where(
            self.calendar.holds_time("admission_date") & is_valid_discharge
        )

    def write_batch(self, store: TableStore, batch_df: DataFrame) -> list[Draft]:
        log_slices = collect_set(slice_name_expr(FIRST_LAST_DELIVERIES))
        batch = Batch(
            batch_df, "admission_id", "patient_id", "doctor_id", slices=log_slices
        )
        has_dimension_keys = expr("patient_key IS NOT NULL AND doctor_key IS NOT NULL")
        candidates = star_join(
            batch_df, get_stay_dimension_keys(batch, self.patients, self.doctors)
        ).select(
            "admission_id",
            when(
                has_dimension_keys,
                struct(*ADMISSIONS.precedence, "patient_key", "doctor_key"),
            ).alias("opening"),
            struct(*ADMISSIONS.precedence).alias("latest"),
        )
        log_rows = batch.matching(
            store.read_own(FIRST_LAST_DELIVERIES, batch.totals["slices"]),
            "admission_id",
        )
        first_last_deliveries, locations = run_concurrently(
            store.spark,
            lambda: checkpoint(first_and_last(log_rows.union(candidates))),
            lambda: collect_locations(
                batch.matching(store.locate(STREAMED_STAYS), "admission_id")
            ),
        )
        unchanged = batch.not_matching(
            store.read_own(STREAMED_STAYS, locations), "admission_id"
        )
        facts = unchanged.union(
            self._facts(first_last_deliveries).select(*unchanged.columns)
        )
        return run_concurrently(
            store.spark,
            lambda: store.write(FIRST_LAST_DELIVERIES, first_last_deliveries),
            lambda: store.write(STREAMED_STAYS, facts, locations),
        )

    @staticmethod
    def _facts(first_last_deliveries: DataFrame) -> DataFrame:
        valid_stays = first_last_deliveries.where("opening IS NOT NULL").select(
            "admission_id", "latest", "opening.*"
        )
        return valid_stays.withColumns(
            {
                "admission_date_key": date_key("admission_date"),
                "admission_time_key": time_key("admission_date"),
                "discharge_date_key": date_key("latest.discharge_date"),
                "discharge_time_key": time_key("latest.discharge_date"),
                "treatment_cost": col("latest.treatment_cost"),
                "insurance_claim_amount": col("latest.insurance_claim_amount"),
                "length_of_stay_days": day_boundaries_between(
                    "latest.admission_date", "latest.discharge_date"
                ),
            }
        )


@dataclass(frozen=True)
class ProcedureInsert(StreamJob):
    """Inserts each new procedure once, from its earliest delivery. Duplicates and later redeliveries are ignored."""

    doctors: DataFrame
    stored_procedures: DataFrame
    calendar: Period = CALENDAR_PERIOD

    name = "procedure_facts"
    inputs = (PROCEDURES_RAW,)

    def transform(self, procedures: DataFrame) -> DataFrame:
        return filter_with_id_and_timestamp(procedures, PROCEDURES).where(
            self.calendar.holds_time("procedure_date")
        )

    def write_batch(self, store: TableStore, batch_df: DataFrame) -> list[Draft]:
        batch = Batch(batch_df, "procedure_id", "performing_doctor_id")
        doctor_keys = get_performing_doctor_keys(
            batch.narrow(self.doctors, "performing_doctor_id", "doctor_id")
        )
        valid_rows = lookup_join(batch_df, doctor_keys, "performing_doctor_id", "inner")
        stored_ids = (
            batch.narrow(self.stored_procedures, "procedure_id")
            .select("procedure_id")
            .distinct()
        )
        new_rows = self._first(valid_rows).join(stored_ids, "procedure_id", "left_anti")
        # Drop later redeliveries here to avoid rewriting their files, so in-order batches are append-only.
        existing = batch.narrow(store.locate(STREAMED_PROCEDURES), "procedure_id")
        existing = existing.select(
            "procedure_id", col(LOAD_TIMESTAMP).alias("kept_stamp"), "place"
        )
        candidates = new_rows.join(existing, "procedure_id", "left").where(
            f"kept_stamp IS NULL OR {LOAD_TIMESTAMP} <= kept_stamp"
        )
        candidates = checkpoint(candidates)
        conflicts = Batch(
            candidates.where("kept_stamp IS NOT NULL"),
            "procedure_id",
            places=collect_set("place"),
        )
        locations = conflicts.totals["places"]
        if not locations:
            return [store.write(STREAMED_PROCEDURES, candidates)]
        target_rows = store.read(STREAMED_PROCEDURES, locations)
        deduplicated = self._first(
            union_all([conflicts.matching(target_rows, "procedure_id"), candidates])
        )
        unchanged = conflicts.not_matching(target_rows, "procedure_id")
        return [
            store.write(
                STREAMED_PROCEDURES, unchanged.unionByName(deduplicated), locations
            )
        ]

    @staticmethod
    def _first(procedures: DataFrame) -> DataFrame:
        order_columns = [*PROCEDURES.precedence, "performing_doctor_key"]
        return with_procedure_keys(
            get_first_row_per_key(procedures, ["procedure_id"], order_columns)
        )


@dataclass(frozen=True)
class ProcedureRevenue(StreamJob):
    """Maintains procedure volume and revenue per day and code.

    A correction retracts the row it replaces, even if that row had a different day or code.
    """

    calendar: Period = CALENDAR_PERIOD

    name = "procedure_revenue"
    inputs = (PROCEDURES_RAW.only(*PROCEDURE_LOG.columns),)

    def transform(self, procedures: DataFrame) -> DataFrame:
        return filter_with_id_and_timestamp(procedures, PROCEDURES)

    def write_batch(self, store: TableStore, batch_df: DataFrame) -> list[Draft]:
        changes = _find_log_changes(
            store, PROCEDURE_LOG, _build_batch_with_stats(batch_df, PROCEDURE_LOG)
        )
        signed_rows = changes.select(
            explode(create_map(lit(1), "new", lit(-1), "old")).alias("sign", "row")
        )
        sign = col("sign")
        deltas = checkpoint(
            signed_rows.select(sign, "row.*")
            .where(self.calendar.holds_time("procedure_date"))
            .groupBy(to_date("procedure_date").alias("procedure_day"), "procedure_code")
            .agg(
                F.sum(sign).alias("procedure_count"),
                money_sum(sign * col("cost")).alias("total_revenue"),
                F.sum(when(col("cost").isNotNull(), sign)).alias("priced_count"),
            )
        )
        months = collect_slice_names(deltas, PROCEDURE_REVENUE)
        revenue = (
            store.read_own(PROCEDURE_REVENUE, months)
            .unionByName(deltas)
            .groupBy("procedure_day", "procedure_code")
            .agg(
                F.sum("procedure_count").alias("procedure_count"),
                when(F.sum("priced_count") > 0, F.sum("total_revenue")).alias(
                    "total_revenue"
                ),
                count_sum("priced_count").alias("priced_count"),
            )
        )
        return run_concurrently(
            store.spark,
            lambda: store.write(PROCEDURE_LOG, changes.select("procedure_id", "new.*")),
            lambda: store.write(
                PROCEDURE_REVENUE, revenue.where("procedure_count > 0"), months
            ),
        )


class OpenStays(StreamJob):
    """Maintains open stays and occupancy per room. A later delivery can move, close or reopen a stay."""

    name = "open_stays"
    inputs = (ADMISSIONS_RAW.only(*STAY_LOG.columns),)

    def transform(self, admissions: DataFrame) -> DataFrame:
        return filter_with_id_and_timestamp(admissions, ADMISSIONS)

    def write_batch(self, store: TableStore, batch_df: DataFrame) -> list[Draft]:
        batch = _build_batch_with_stats(batch_df, STAY_LOG)
        affected_stays = batch.matching(store.locate(OPEN_STAYS), "admission_id")
        changes, slice_by_location = run_concurrently(
            store.spark,
            lambda: _find_log_changes(store, STAY_LOG, batch),
            lambda: dict(
                affected_stays.select("place", slice_name_expr(OPEN_STAYS))
                .distinct()
                .collect()
            ),
        )
        changed = changes.select("admission_id", "new.*")
        unchanged = store.read_own(OPEN_STAYS, slice_by_location).join(
            changed, "admission_id", "left_anti"
        )
        log_draft, open_stays_draft = run_concurrently(
            store.spark,
            lambda: store.write(STAY_LOG, changed),
            lambda: store.write(
                OPEN_STAYS,
                unchanged.union(changed.where("discharge_date IS NULL")),
                slice_by_location,
            ),
        )
        room_slices = {*open_stays_draft.folders, *slice_by_location.values()}
        occupancy = (
            store.read_own(OPEN_STAYS, room_slices, after=open_stays_draft)
            .groupBy("room_number")
            .agg(
                count("*").alias("open_stays"),
                count_if(col("admission_type") == "Emergency").alias("emergency_stays"),
                F.min("admission_date").alias("oldest_admission"),
            )
        )
        return [
            log_draft,
            open_stays_draft,
            store.write(ROOM_OCCUPANCY, occupancy, room_slices),
        ]


def first_and_last(deliveries: DataFrame) -> DataFrame:
    """Reduce `FIRST_LAST_DELIVERIES` rows to one per stay, with its first valid delivery and its latest delivery."""
    return deliveries.groupBy("admission_id").agg(
        F.min("opening").alias("opening"), F.max("latest").alias("latest")
    )


def _build_batch_with_stats(batch_df: DataFrame, log_table: Table) -> Batch:
    """Build a `Batch` with its id range and the log ``slices`` those ids belong to."""
    return Batch(
        batch_df, log_table.columns[0], slices=collect_set(slice_name_expr(log_table))
    )


def _find_log_changes(store: TableStore, log_table: Table, batch: Batch) -> DataFrame:
    """Return the ids the batch adds or supersedes in the log, with the ``new`` row and the ``old`` row, if any.

    The log's first column must be its id, followed by the other columns in precedence order.
    """
    key, *order_columns = log_table.columns
    row_struct = struct(*order_columns)
    log_rows = batch.narrow(store.read_own(log_table, batch.totals["slices"]), key)
    combined = union_all(
        [
            log_rows.select(key, row_struct.alias("old")),
            batch.rows.select(key, row_struct.alias("new")),
        ]
    )
    latest = combined.groupBy(key).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    return checkpoint(latest.where("old IS NULL OR new > old"))
