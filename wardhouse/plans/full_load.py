"""End-to-end warehouse load as one Spark job: quality checks, dimensions, facts and summaries."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardhouse.functions.conditions import any_null
from wardhouse.functions.dates import timestamp_literal
from wardhouse.model import (
    ADMISSIONS,
    AUDITED_FEEDS,
    DIM_DATE,
    DIM_TIME,
    DOCTORS,
    FEEDS,
    LOAD_CONTROL,
    PATIENTS,
    PROCEDURES,
    LOAD_TIMESTAMP,
    Feed,
)
from wardhouse.operators.versions import ChangeRule
from wardhouse.periods import Period
from wardhouse.plans.audit import audit_null_keys, run_logged_steps
from wardhouse.plans.control import (
    PendingChanges,
    FeedLoad,
    LoadResult,
    write_initial_control_rows,
)
from wardhouse.plans.dimensions import (
    INSERT_ONLY_RULE,
    PATIENT_CHANGE_RULE,
    write_dimension,
)
from wardhouse.plans.facts import write_admissions, write_procedures
from wardhouse.plans.late_parents import release_late_facts
from wardhouse.plans.refresh import refresh_day_after_load, refresh_departments
from wardhouse.plans.rejects import write_quarantine
from wardhouse.runtime import in_background, run_concurrently
from wardhouse.sources.calendars import (
    read_calendar_period,
    build_date_dimension,
    build_time_dimension,
)
from wardhouse.sources.staging import filter_after_watermark, clean
from wardhouse.sources.store import TableStore


class QualityGate(StrEnum):
    """How a run handles staged rows with a null key field."""

    AUDIT = "audit"
    QUARANTINE = "quarantine"
    STRICT = "strict"


class QualityCheckFailed(ValueError):
    """Raised in strict mode, before any feed is loaded, when staged rows have a null key field."""


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load run.

    Attributes:
        feeds: the feeds to load, which must all be in staging. Other feeds keep their watermarks.
        calendar: date range to add to the date dimension. Facts dated outside that dimension are rejected.
        clean: trim text and normalise emails and phones before validation and change detection.
        enforce_widths: fail a feed's load if it would store text longer than the declared column width.
        retry_late_parents: before loading, re-stage facts whose patient, doctor or stay arrived late.
        gate: whether rows with null key fields are only audited, are quarantined, or fail the run before loading.
        up_to_clock: read only rows with a load timestamp up to the clock, to process a backlog in several runs.
        refresh_touched_months: also refresh the department summary for the months of late-arriving stays
            and corrections, not only for the clock's month.
    """

    feeds: tuple[Feed, ...] = FEEDS
    calendar: Period | None = None
    clean: bool = False
    enforce_widths: bool = False
    retry_late_parents: bool = False
    gate: QualityGate = QualityGate.AUDIT
    patient_changes: ChangeRule = PATIENT_CHANGE_RULE
    doctor_changes: ChangeRule = INSERT_ONLY_RULE
    up_to_clock: bool = False
    refresh_touched_months: bool = False


def run_load(
    spark: SparkSession,
    staging: str,
    warehouse: str,
    clock: datetime,
    options: LoadOptions = LoadOptions(),
) -> dict[str, LoadResult]:
    """Load the feeds at the ``staging`` location into the warehouse at ``warehouse``, creating it if needed."""
    return load_warehouse(
        TableStore(spark, staging),
        TableStore.open_or_create(spark, warehouse),
        clock,
        options,
    )


def load_warehouse(
    staging: TableStore,
    warehouse: TableStore,
    clock: datetime,
    options: LoadOptions = LoadOptions(),
) -> dict[str, LoadResult]:
    """Run the four load steps and return each feed's result.

    Each feed is published independently. After an error, completed feeds stay loaded, the failed feed's
    data is unchanged, and a rerun loads the rest. Raises before writing anything if a feed is missing,
    or if the clock is before a watermark or past the end of the calendar.
    """
    feeds = [feed for feed in FEEDS if feed in options.feeds]
    staging.require(*(feed.staged for feed in feeds))
    calendar, *loads = run_concurrently(
        warehouse.spark,
        partial(_get_extended_calendar, warehouse, options.calendar),
        *(partial(FeedLoad, warehouse, feed, clock) for feed in feeds),
    )
    if clock.date() > calendar.last:
        raise ValueError(
            f"The calendar ends on {calendar.last}, so a load at {clock} would reject new facts"
        )
    prepare_warehouse(warehouse, clock, calendar)
    if options.retry_late_parents:
        release_late_facts(staging, warehouse)
    staged_dfs = {feed: staging.read(feed.staged) for feed in feeds}
    if options.up_to_clock:
        staged_dfs = {
            feed: df.where(col(LOAD_TIMESTAMP) <= timestamp_literal(clock))
            for feed, df in staged_dfs.items()
        }
    if options.clean:
        staged_dfs = {feed: clean(df) for feed, df in staged_dfs.items()}
    run = _LoadRun(
        warehouse, staged_dfs, dict(zip(feeds, loads)), clock, calendar, options
    )
    steps = {
        "Data Quality Checks": run.check_quality,
        "Dimension Loading": run.load_dimensions,
        "Fact Loading": run.load_facts,
        "Analytics Population": run.refresh_summaries,
    }
    run_logged_steps(warehouse, steps, clock)
    return {feed.name: result for feed, result in run.results.items()}


def _get_extended_calendar(warehouse: TableStore, added: Period | None) -> Period:
    """Return the date dimension's range, extended to cover ``added``."""
    existing_period = read_calendar_period(warehouse)
    if added and warehouse.has(DIM_DATE):
        return Period(
            min(existing_period.first, added.first),
            max(existing_period.last, added.last),
        )
    return added or existing_period


def prepare_warehouse(warehouse: TableStore, clock: datetime, calendar: Period) -> None:
    """Ensure that the date dimension covers ``calendar`` and that the time and control tables exist."""
    spark, table_dfs = warehouse.spark, {}
    dates_df = warehouse.read_own(DIM_DATE)
    in_calendar = calendar.holds_key("date_key")
    if (
        not warehouse.has(DIM_DATE)
        or dates_df.where(in_calendar).count() < calendar.days
    ):
        table_dfs[DIM_DATE] = build_date_dimension(spark, calendar).unionByName(
            dates_df.where(~in_calendar)
        )
    if not warehouse.has(DIM_TIME):
        table_dfs[DIM_TIME] = build_time_dimension(spark)
    write_tasks = (
        partial(warehouse.write, table, df, replaces=None)
        for table, df in table_dfs.items()
    )
    control_drafts = (
        []
        if warehouse.has(LOAD_CONTROL)
        else write_initial_control_rows(warehouse, clock)
    )
    warehouse.publish(*run_concurrently(spark, *write_tasks), *control_drafts)


@dataclass
class _LoadRun:
    """State and steps of one load run. Each step returns the number of records it produced."""

    warehouse: TableStore
    staged: dict[Feed, DataFrame]
    loads: dict[Feed, FeedLoad]
    clock: datetime
    calendar: Period
    options: LoadOptions
    results: dict[Feed, LoadResult] = field(default_factory=dict)

    def check_quality(self) -> int:
        gate_mode = self.options.gate
        audited_feeds = [
            feed
            for feed in self.staged
            if feed in AUDITED_FEEDS or gate_mode is not QualityGate.AUDIT
        ]
        findings = audit_null_keys(
            self.warehouse,
            {feed: self.staged[feed] for feed in audited_feeds},
            self.clock,
        )
        failures = [
            f"{finding.table_name}: {finding.error_details}"
            for finding in findings
            if finding.record_count
        ]
        if gate_mode is QualityGate.STRICT and failures:
            raise QualityCheckFailed("; ".join(failures))
        if gate_mode is QualityGate.QUARANTINE:
            write_tasks = (
                partial(write_quarantine, self.warehouse, *item, self.clock)
                for item in self.staged.items()
            )
            self.warehouse.publish(
                *run_concurrently(self.warehouse.spark, *write_tasks)
            )
            self.staged = {
                feed: df.where(~any_null(feed.key_fields))
                for feed, df in self.staged.items()
            }
        return len(findings)

    def load_dimensions(self) -> int:
        """Write both dimensions concurrently, but publish patients before doctors."""
        rules = {
            PATIENTS: self.options.patient_changes,
            DOCTORS: self.options.doctor_changes,
        }
        feeds = [feed for feed in rules if feed in self.loads]

        def write_changes(feed: Feed) -> PendingChanges:
            watermark = self.loads[feed].mark
            enforce_widths = self.options.enforce_widths
            return write_dimension(
                self.warehouse,
                feed,
                self.staged[feed],
                watermark,
                self.clock,
                rules[feed],
                enforce_widths,
            )

        with in_background(
            self.warehouse.spark, *(partial(write_changes, feed) for feed in feeds)
        ) as futures:
            for feed, future in zip(feeds, futures):
                self.results[feed] = self.loads[feed].run(future.result)
        return sum(self.results[feed].records_loaded for feed in feeds)

    def load_facts(self) -> int:
        writers = {ADMISSIONS: write_admissions, PROCEDURES: write_procedures}
        feeds = [feed for feed in writers if feed in self.loads]
        for feed in feeds:
            incremental_df = filter_after_watermark(
                self.staged[feed], self.loads[feed].mark
            )
            enforce_widths = self.options.enforce_widths
            write_changes = partial(
                writers[feed],
                self.warehouse,
                incremental_df,
                self.clock,
                self.calendar,
                enforce_widths,
            )
            self.results[feed] = self.loads[feed].run(write_changes)
        return sum(self.results[feed].records_loaded for feed in feeds)

    def refresh_summaries(self) -> int:
        """Refresh the daily and department summaries. Skipped until every feed has been loaded at least once."""
        if not all(self.warehouse.has(feed.target) for feed in FEEDS):
            return 0
        months = [self.clock]
        if self.options.refresh_touched_months and ADMISSIONS in self.results:
            months += self.results[ADMISSIONS].months
        row_counts = run_concurrently(
            self.warehouse.spark,
            lambda: refresh_day_after_load(self.warehouse, self.clock),
            lambda: refresh_departments(self.warehouse, self.clock, months),
        )
        return sum(row_counts)
