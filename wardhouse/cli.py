"""The command line. Cluster settings come from spark-submit or spark-defaults.conf, not from here."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardhouse.catalog import all_jobs
from wardhouse.defaults import CALENDAR_PERIOD
from wardhouse.model import (
    DATA_QUALITY_AUDIT,
    DIM_DOCTOR,
    DIM_PATIENT,
    FACT_ADMISSION,
    FACT_PROCEDURE,
    FEEDS,
)
from wardhouse.periods import Period
from wardhouse.plans.audit import RUN_LOG
from wardhouse.plans.dimensions import (
    DOCTOR_CHANGE_RULE,
    INSERT_ONLY_RULE,
    PATIENT_CHANGE_RULE,
)
from wardhouse.plans.full_load import LoadOptions, QualityGate, run_load
from wardhouse.plans.refresh import refresh_days, refresh_departments, refresh_doctors
from wardhouse.plans.running_totals import STAY_TOTALS
from wardhouse.reports.views import publish_views
from wardhouse.sources import csv_files
from wardhouse.sources.calendars import read_calendar_period
from wardhouse.sources.store import TableStore
from wardhouse.streaming import facts, monitors
from wardhouse.streaming.compaction import STREAM_TABLES, compact_table
from wardhouse.streaming.files import FileIngest
from wardhouse.streaming.patients import PatientHistory
from wardhouse.streaming.runner import StreamJob, start

_FEEDS = {feed.name: feed for feed in FEEDS}
_FEED_TABLES = [table for feed in FEEDS for table in (feed.staged, feed.target)]
_APPENDED_TABLES = {
    table.name: table
    for table in (
        *_FEED_TABLES,
        DATA_QUALITY_AUDIT,
        RUN_LOG,
        STAY_TOTALS,
        *STREAM_TABLES,
    )
}


def ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Stage a feed's CSV files that weren't ingested before, and quarantine their bad lines."""
    lines = csv_files.read_lines(spark, arguments.files, arguments.clock)
    csv_files.ingest_lines(
        TableStore.open_or_create(spark, arguments.staging),
        lines,
        _FEEDS[arguments.feed],
    )


def load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load the staged feeds into a new or existing warehouse."""
    comparison = {
        "null_safe": arguments.null_safe,
        "ignore_case": arguments.ignore_case,
    }
    options = LoadOptions(
        feeds=tuple(_FEEDS[name] for name in arguments.feeds),
        calendar=Period(*arguments.calendar) if arguments.calendar else None,
        clean=arguments.clean,
        enforce_widths=arguments.enforce_widths,
        retry_late_parents=arguments.retry_late_parents,
        gate=arguments.gate,
        patient_changes=replace(PATIENT_CHANGE_RULE, **comparison),
        doctor_changes=(
            replace(DOCTOR_CHANGE_RULE, **comparison)
            if arguments.doctor_history
            else INSERT_ONLY_RULE
        ),
        up_to_clock=arguments.up_to_clock,
        refresh_touched_months=arguments.refresh_touched_months,
    )
    for feed, result in run_load(
        spark, arguments.staging, arguments.warehouse, arguments.clock, options
    ).items():
        print(f"{feed}: {result.inserted} inserted, {result.updated} updated")


def stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Let a streaming job work off the deliveries that have landed since it last ran."""
    warehouse = TableStore(spark, arguments.warehouse)
    read = warehouse.read
    calendar = read_calendar_period(warehouse)
    # Each job reads only the tables that it needs, so the others needn't exist yet.
    settings: dict[type[StreamJob], Callable[[], tuple]] = {
        FileIngest: tuple,
        PatientHistory: tuple,
        facts.AdmissionUpsert: lambda: (read(DIM_PATIENT), read(DIM_DOCTOR), calendar),
        facts.ProcedureInsert: lambda: (
            read(DIM_DOCTOR),
            read(FACT_PROCEDURE),
            calendar,
        ),
        facts.ProcedureRevenue: lambda: (calendar,),
        facts.OpenStays: tuple,
        monitors.NullKeyMonitor: tuple,
        monitors.FeedSilenceMonitor: lambda: (arguments.clock,),
        monitors.OrphanProcedureMonitor: lambda: (read(FACT_ADMISSION),),
    }
    chosen = next(
        kind(*settings[kind]()) for kind in settings if kind.name == arguments.name
    )
    start(
        chosen, arguments.landing, TableStore.open_or_create(spark, arguments.tables)
    ).awaitTermination()


def compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rewrite a table that many loads or batches have appended to as fewer, well-sized files."""
    compact_table(
        TableStore(spark, arguments.location),
        _APPENDED_TABLES[arguments.table],
        arguments.slices or None,
    )


def refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Recompute the daily, department and doctor summaries for a range of days."""
    warehouse = TableStore(spark, arguments.warehouse)
    days = Period(arguments.first, arguments.last)
    refresh_days(warehouse, arguments.clock, days)
    refresh_departments(warehouse, arguments.clock, days.months)
    refresh_doctors(warehouse, arguments.clock, days.months)


def sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a query over the warehouse's tables and report views."""
    warehouse = TableStore(spark, arguments.warehouse, arguments.version)
    publish_views(warehouse, arguments.clock)
    _write_or_show(spark.sql(arguments.query), arguments)


def job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one of the ready-made jobs on a folder of tables. What isn't given keeps the job's default."""
    chosen = all_jobs()[arguments.name]
    accepted = inspect.signature(chosen).parameters
    given = {
        name: value
        for name in ("clock", "day", "patient_id")
        if (value := getattr(arguments, name)) is not None
    }
    if given.keys() - accepted.keys():
        raise SystemExit(
            f"{arguments.name} takes no {' or '.join(sorted(given.keys() - accepted.keys()))}"
        )
    if "clock" in given and "day" in accepted:
        given.setdefault("day", None)
    _write_or_show(chosen(spark, arguments.tables, **given), arguments)


def _write_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardhouse", description="Build and query a hospital data warehouse."
    )
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable[[SparkSession, argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        return sub

    ingesting = command(ingest)
    ingesting.add_argument("feed", choices=_FEEDS)
    ingesting.add_argument("files", help="a file, folder or pattern")
    ingesting.add_argument("staging")

    loading = command(load)
    loading.add_argument("staging")
    loading.add_argument("warehouse")
    loading.add_argument(
        "--feeds", nargs="+", choices=_FEEDS, default=list(_FEEDS), help="default: all"
    )
    loading.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help=f"days to add to the date dimension (a new warehouse's default: {CALENDAR_PERIOD.first} {CALENDAR_PERIOD.last})",
    )
    loading.add_argument(
        "--clean",
        action="store_true",
        help="trim text and normalise emails and phones first",
    )
    loading.add_argument(
        "--enforce-widths",
        action="store_true",
        help="fail on text that is longer than declared",
    )
    loading.add_argument(
        "--retry-late-parents",
        action="store_true",
        help="load facts whose parent came later",
    )
    loading.add_argument(
        "--gate", type=QualityGate, choices=list(QualityGate), default=QualityGate.AUDIT
    )
    loading.add_argument(
        "--doctor-history",
        action="store_true",
        help="version doctors as patients are versioned",
    )
    loading.add_argument(
        "--null-safe", action="store_true", help="count changes to and from null"
    )
    loading.add_argument(
        "--ignore-case",
        action="store_true",
        help="overlook changes in case and padding",
    )
    loading.add_argument(
        "--up-to-clock",
        action="store_true",
        help="leave rows stamped after the clock for later",
    )
    loading.add_argument(
        "--refresh-touched-months",
        action="store_true",
        help="also summarise corrected months",
    )

    streaming = command(stream)
    streaming.add_argument(
        "name", choices=[kind.name for kind in StreamJob.__subclasses__()]
    )
    streaming.add_argument(
        "landing", help="holds a folder of Parquet deliveries for each staging table"
    )
    streaming.add_argument(
        "warehouse", help="only read, for dimension keys and stored ids"
    )
    streaming.add_argument(
        "tables", help="where the job keeps its tables and checkpoint"
    )

    compacting = command(compact)
    compacting.add_argument("location")
    compacting.add_argument("table", choices=_APPENDED_TABLES)
    compacting.add_argument("slices", nargs="*", help="such as 202405; default: all")

    refreshing = command(refresh)
    refreshing.add_argument("warehouse")
    refreshing.add_argument("first", type=date.fromisoformat)
    refreshing.add_argument("last", type=date.fromisoformat)

    querying = command(sql)
    querying.add_argument("warehouse")
    querying.add_argument("query")
    querying.add_argument(
        "--version", type=int, help="read an earlier version of the warehouse"
    )

    running = command(job)
    running.add_argument(
        "name", choices=all_jobs(), metavar="name", help="one of: %(choices)s"
    )
    running.add_argument("tables")
    running.add_argument("--clock", type=datetime.fromisoformat)
    running.add_argument(
        "--day",
        type=date.fromisoformat,
        help="of the daily summary; default: that of --clock",
    )
    running.add_argument("--patient-id", help="the one patient whose history to list")

    for sub in (querying, running):
        sub.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        sub.add_argument(
            "--show", type=int, default=50, help="otherwise print this many rows"
        )
    for sub in (ingesting, loading, streaming, refreshing, querying):
        sub.add_argument(
            "--clock",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="default: now",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    arguments.action(SparkSession.builder.appName("wardhouse").getOrCreate(), arguments)
