"""Audit logging for data quality check results, pipeline failures and pipeline steps."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from wardhouse.functions.conditions import any_null
from wardhouse.model import (
    DATA_QUALITY_AUDIT,
    FAILED,
    TIMESTAMP_TYPE,
    PASSED,
    SUCCESS,
    Feed,
    Table,
)
from wardhouse.plans.control import read_max_key
from wardhouse.runtime import run_concurrently
from wardhouse.sources.store import TableStore

# Downstream consumers of the audit table expect these exact names and messages.
NULL_KEY_CHECK = "Null Key Fields Check"
NULL_KEY_DETAILS = "Found {count} records with null key fields"
RUN_SUBJECT = "ETL_PIPELINE"
RUN_FAILURE_DETAILS = "ETL Pipeline failed at step: {step}. Error: {error}"

RUN_LOG = Table(
    "run_log",
    {
        "run_clock": TIMESTAMP_TYPE,
        "step_number": "int",
        "step_name": "string",
        "status": "string",
        "records": "bigint",
        "started_at": TIMESTAMP_TYPE,
        "finished_at": TIMESTAMP_TYPE,
        "duration_seconds": "double",
        "error": "string",
    },
)


@dataclass(frozen=True)
class CheckResult:
    """The result of one data quality check."""

    table_name: str
    check_name: str
    check_result: str
    record_count: int
    error_details: str


def check_null_keys(feed: Feed, staged: DataFrame) -> CheckResult:
    """Count the staged rows with a null key field. Parquet statistics let the scan skip files without nulls."""
    null_count = staged.where(any_null(feed.key_fields)).count()
    status, details = (
        (FAILED, NULL_KEY_DETAILS.format(count=null_count))
        if null_count
        else (PASSED, "")
    )
    return CheckResult(feed.staged.name, NULL_KEY_CHECK, status, null_count, details)


def audit_null_keys(
    warehouse: TableStore, staged: Mapping[Feed, DataFrame], run_time: datetime
) -> list[CheckResult]:
    """Check each feed for null key fields and log the results. A failed check does not raise."""
    results = run_concurrently(
        warehouse.spark, *(partial(check_null_keys, *item) for item in staged.items())
    )
    append_check_results(warehouse, results, run_time)
    return results


def append_check_results(
    warehouse: TableStore, results: Sequence[CheckResult], run_time: datetime
) -> None:
    """Append check results to the audit table, assigning sequential ids after its current maximum."""
    first_id = read_max_key(warehouse, DATA_QUALITY_AUDIT) + 1
    rows = [
        {"audit_id": audit_id, **asdict(result), "check_date": run_time}
        for audit_id, result in enumerate(results, first_id)
    ]
    last_id = first_id + len(rows) - 1
    warehouse.publish(
        warehouse.write_records(DATA_QUALITY_AUDIT, rows),
        progress={"audit_id": last_id},
    )


def run_logged_steps(
    warehouse: TableStore, steps: Mapping[str, Callable[[], int]], run_time: datetime
) -> None:
    """Run named steps in order, logging each step's record count and wall-clock duration on completion.

    If a step fails, its error is written to the run log and the audit table, then re-raised.
    """
    for step_number, (name, step) in enumerate(steps.items(), 1):
        entry = {
            "run_clock": run_time,
            "step_number": step_number,
            "step_name": name,
            "started_at": _utc_now(),
        }
        try:
            record_count = step()
        except Exception as error:
            _log_step(warehouse, **entry, status=FAILED, error=str(error))
            details = RUN_FAILURE_DETAILS.format(step=name, error=error)
            append_check_results(
                warehouse,
                [CheckResult(RUN_SUBJECT, name, FAILED, 0, details)],
                run_time,
            )
            raise
        _log_step(warehouse, **entry, status=SUCCESS, records=record_count)


def _log_step(warehouse: TableStore, started_at: datetime, **entry: object) -> None:
    finished_at = _utc_now()
    duration = (finished_at - started_at).total_seconds()
    row = {
        **entry,
        "started_at": started_at,
        "finished_at": finished_at,
        "duration_seconds": duration,
    }
    warehouse.publish(warehouse.write_records(RUN_LOG, [row]))


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
