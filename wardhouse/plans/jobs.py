"""Load job entry points for a data directory containing the feeds and the existing warehouse.

No job modifies that directory. Jobs that update the existing warehouse run on a branch of it in
scratch space, and every result is read back from the written output.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, create_map, lit

from wardhouse.defaults import LOAD_TIME, REPORT_TIME, HISTORY_PERIOD
from wardhouse.functions.dates import timestamp_literal
from wardhouse.model import (
    ADMISSIONS_RAW,
    AUDITED_FEEDS,
    DAILY_HOSPITAL_METRICS,
    DATA_QUALITY_AUDIT,
    DEPARTMENT_PERFORMANCE,
    DOCTOR_PRODUCTIVITY,
    DOCTORS,
    FACT_ADMISSION,
    FACT_FEEDS,
    FACT_PROCEDURE,
    FEEDS,
    PATIENTS,
    PROCEDURES_RAW,
    LOAD_TIMESTAMP,
    Feed,
)
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.keys import get_max_key
from wardhouse.operators.rows import union_with_label, union_all
from wardhouse.operators.versions import ChangeRule
from wardhouse.periods import Period, month_slice
from wardhouse.plans.audit import RUN_LOG, audit_null_keys
from wardhouse.plans.control import LoadResult
from wardhouse.plans.dimensions import (
    DOCTOR_CHANGE_RULE,
    INSERT_ONLY_RULE,
    PATIENT_CHANGE_RULE,
    load_dimension,
)
from wardhouse.plans.facts import load_admissions, load_procedures
from wardhouse.plans.full_load import (
    LoadOptions,
    QualityGate,
    prepare_warehouse,
    run_load,
)
from wardhouse.plans.late_parents import release_late_facts
from wardhouse.plans.refresh import (
    refresh_days,
    refresh_departments,
    refresh_doctors,
    list_stored_months,
)
from wardhouse.plans.rejects import quarantine_table, reject_table
from wardhouse.plans.verification import column_changes, compute_control_totals
from wardhouse.reports.views import publish_views
from wardhouse.runtime import new_scratch_path, run_concurrently
from wardhouse.sources.calendars import read_calendar_period
from wardhouse.sources.store import TableStore

_FACT_TABLES = (FACT_ADMISSION, FACT_PROCEDURE)

CATCH_UP_CLOCKS = (
    datetime(2024, 8, 31, 22),
    datetime(2024, 11, 30, 22),
    datetime(2025, 2, 28, 22),
    datetime(2025, 5, 31, 22),
)


def warehouse_first_load(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Load the feeds into an empty warehouse and return each target table's control totals."""
    feed_to_table = create_map(
        *(lit(name) for feed in FEEDS for name in (feed.name, feed.target.name))
    )
    totals_df = compute_control_totals(_load_into_empty(spark, data_dir, clock))
    return totals_df.select(
        feed_to_table[col("table_name")].alias("table_name"),
        "record_count",
        "records_loaded",
        "amount",
    )


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Load the feeds into the existing warehouse and return each feed's status, watermark and control totals."""
    return compute_control_totals(_load_into_stored(spark, data_dir, clock)).select(
        "table_name",
        "load_status",
        "last_successful_load",
        "records_loaded",
        "record_count",
        "amount",
    )


def warehouse_catch_up_runs(
    spark: SparkSession, data_dir: str, clocks: Sequence[datetime] = CATCH_UP_CLOCKS
) -> DataFrame:
    """Process the staging backlog with one run per clock and return the control totals after each."""
    location = TableStore(spark, data_dir).branch().location
    totals_dfs = []
    for clock in clocks:
        run_load(spark, data_dir, location, clock, LoadOptions(up_to_clock=True))
        totals_dfs.append(
            compute_control_totals(TableStore(spark, location)).withColumn(
                "run_clock", timestamp_literal(clock)
            )
        )
    return union_all(totals_dfs).select(
        "run_clock", "table_name", "records_loaded", "record_count", "amount"
    )


def quality_gated_load(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = LOAD_TIME,
    strict: bool = False,
) -> DataFrame:
    """Load rows with no null key fields into an empty warehouse; count staged, quarantined and loaded rows per feed."""
    options = LoadOptions(gate=QualityGate.STRICT if strict else QualityGate.QUARANTINE)
    staging = TableStore(spark, data_dir)
    warehouse = _load_into_empty(spark, data_dir, clock, options)

    def count_rows_by_layer(feed: Feed) -> DataFrame:
        layers = {
            "staged_rows": staging.read(feed.staged),
            "quarantined_rows": warehouse.read(quarantine_table(feed)),
            "record_count": warehouse.read(feed.target),
        }
        labelled_df = union_with_label(
            "layer", {name: df.select() for name, df in layers.items()}
        )
        return labelled_df.agg(
            *(count_if(col("layer") == name).alias(name) for name in layers)
        )

    return union_with_label(
        "feed", {feed.name: count_rows_by_layer(feed) for feed in FEEDS}
    )


def load_and_report_revenue(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Load the raw feeds into an empty warehouse, publish its views and return department revenue."""
    publish_views(_load_into_empty(spark, data_dir, clock), clock)
    return spark.sql(
        "SELECT * FROM v_department_revenue ORDER BY total_revenue DESC NULLS LAST, department"
    )


def rejected_facts(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Run the load and return the rejected stays and procedures with their rejection reasons."""
    warehouse = _load_into_stored(spark, data_dir, clock)
    reject_dfs = {
        feed.name: warehouse.read(reject_table(feed)).withColumnRenamed(
            feed.id, "record_id"
        )
        for feed in FACT_FEEDS
    }
    return union_with_label("feed", reject_dfs).select(
        "feed", "record_id", LOAD_TIMESTAMP, "source_file", "reason"
    )


def load_regression_diff(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Run the load and return per-column counts of the rows it changed, added or removed."""
    before = TableStore(spark, data_dir)
    after = _load_into_stored(spark, data_dir, clock)
    tables = [feed.target for feed in FEEDS]
    diff_tasks = (
        partial(column_changes, before.read(table), after.read(table), table)
        for table in tables
    )
    diff_dfs = run_concurrently(spark, *diff_tasks)
    return union_with_label(
        "table_name", {table.name: df for table, df in zip(tables, diff_dfs)}
    )


def load_duration_log(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Run the load and return the status, record count and duration logged for each of its steps."""
    log_df = _load_into_stored(spark, data_dir, clock).read(RUN_LOG)
    return (
        log_df.where(col("run_clock") == timestamp_literal(clock))
        .drop("run_clock", "error")
        .orderBy("step_number")
    )


def null_key_audit(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Check the three audited feeds for null key fields and return the new audit table rows."""
    warehouse = TableStore(spark, data_dir).branch()
    max_audit_id = get_max_key(warehouse.read(DATA_QUALITY_AUDIT), "audit_id")
    audit_null_keys(
        warehouse, {feed: warehouse.read(feed.staged) for feed in AUDITED_FEEDS}, clock
    )
    return warehouse.read(DATA_QUALITY_AUDIT).where(col("audit_id") > max_audit_id)


def load_patient_dimension(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Merge staged patients into their dimension, keeping contact and insurance history, and return it."""
    return _load_and_read_dimension(
        spark, data_dir, PATIENTS, clock, PATIENT_CHANGE_RULE
    )


def load_patient_real_changes(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Load and return the patient dimension, using null-safe change detection that ignores case and padding."""
    rule = ChangeRule(PATIENTS.tracked, null_safe=True, ignore_case=True)
    return _load_and_read_dimension(spark, data_dir, PATIENTS, clock, rule)


def load_doctor_dimension(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Insert new doctors into their dimension, ignoring changes to existing ones, and return it."""
    return _load_and_read_dimension(spark, data_dir, DOCTORS, clock, INSERT_ONLY_RULE)


def load_doctor_history(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Merge staged doctors into their dimension, keeping position, pay and contact history, and return it."""
    return _load_and_read_dimension(spark, data_dir, DOCTORS, clock, DOCTOR_CHANGE_RULE)


def load_admission_facts(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the stays delivered since the last load and return all admission facts."""
    warehouse = TableStore(spark, data_dir).branch()
    _load_stays(warehouse, clock)
    return warehouse.read(FACT_ADMISSION)


def load_procedure_facts(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Load new stays, then new procedures, and return all procedure facts with their stay's business key."""
    warehouse = TableStore(spark, data_dir).branch()
    _load_stays(warehouse, clock)
    load_procedures(
        warehouse,
        warehouse.read(PROCEDURES_RAW),
        clock,
        read_calendar_period(warehouse),
    )
    stay_ids_df = warehouse.read(FACT_ADMISSION).select("admission_key", "admission_id")
    procedures_df = lookup_join(
        warehouse.read(FACT_PROCEDURE), stay_ids_df, "admission_key"
    )
    return procedures_df.select(
        *FACT_PROCEDURE.columns[:3], "admission_id", *FACT_PROCEDURE.columns[3:]
    )


def retry_late_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defer or re-stage facts with late-arriving parents, and return when each became ready to load."""
    store = TableStore(spark, data_dir)
    store.require(*(feed.target for feed in FEEDS))
    return release_late_facts(staging=store.branch(), warehouse=store)


def refresh_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    day: date | None = date(2024, 5, 28),
    clock: datetime = REPORT_TIME,
) -> DataFrame:
    """Overwrite one day in the daily summary and return it. If ``day`` is None, use the clock's date."""
    day = day or clock.date()
    return backfill_daily_metrics(spark, data_dir, Period(day, day), clock)


def backfill_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    days: Period = HISTORY_PERIOD,
    clock: datetime = REPORT_TIME,
) -> DataFrame:
    """Overwrite a date range in the daily summary, in one pass over the facts, and return its rows."""
    warehouse = TableStore(spark, data_dir).branch()
    refresh_days(warehouse, clock, days)
    summary_df = warehouse.read(DAILY_HOSPITAL_METRICS)
    return summary_df.where(col("metric_date").between(days.first, days.last)).drop(
        "created_date"
    )


def refresh_department_performance(
    spark: SparkSession,
    data_dir: str,
    month: date | None = None,
    clock: datetime = REPORT_TIME,
) -> DataFrame:
    """Overwrite one month in the department summary and return it. Defaults to the clock's month."""
    warehouse = TableStore(spark, data_dir).branch()
    month = month or clock
    refresh_departments(warehouse, clock, [month])
    return warehouse.read(DEPARTMENT_PERFORMANCE, [month_slice(month)]).drop(
        "created_date"
    )


def refresh_doctor_productivity(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    clock: datetime = REPORT_TIME,
) -> DataFrame:
    """Refresh the doctor summary for the months in ``period`` and return it. Defaults to all months with facts."""
    warehouse = TableStore(spark, data_dir).branch()
    refresh_doctors(
        warehouse,
        clock,
        period.months if period else list_stored_months(warehouse, *_FACT_TABLES),
    )
    return warehouse.read(DOCTOR_PRODUCTIVITY).drop("created_date")


def refresh_touched_months(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Backfill the department summary, load stays, refresh only the affected months, and return the summary."""
    warehouse = TableStore(spark, data_dir).branch()
    refresh_departments(warehouse, clock, list_stored_months(warehouse, FACT_ADMISSION))
    affected_months = _load_stays(warehouse, clock).months
    refresh_departments(warehouse, clock, affected_months)
    summary_df = warehouse.read(DEPARTMENT_PERFORMANCE).drop("created_date")
    return summary_df.withColumn(
        "refreshed", col("metric_month").isin(list(affected_months))
    )


def _load_into_empty(
    spark: SparkSession,
    data_dir: str,
    clock: datetime,
    options: LoadOptions = LoadOptions(),
) -> TableStore:
    location = new_scratch_path(spark, "warehouse")
    run_load(spark, data_dir, location, clock, options)
    return TableStore(spark, location)


def _load_into_stored(
    spark: SparkSession, data_dir: str, clock: datetime
) -> TableStore:
    location = TableStore(spark, data_dir).branch().location
    run_load(spark, data_dir, location, clock)
    return TableStore(spark, location)


def _load_and_read_dimension(
    spark: SparkSession, data_dir: str, feed: Feed, clock: datetime, rule: ChangeRule
) -> DataFrame:
    warehouse = TableStore(spark, data_dir).branch()
    load_dimension(warehouse, feed, warehouse.read(feed.staged), clock, rule)
    return warehouse.read(feed.target)


def _load_stays(warehouse: TableStore, clock: datetime) -> LoadResult:
    calendar = read_calendar_period(warehouse)
    prepare_warehouse(warehouse, clock, calendar)
    return load_admissions(warehouse, warehouse.read(ADMISSIONS_RAW), clock, calendar)
