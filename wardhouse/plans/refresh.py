"""Refresh the summary tables. Each refresh is idempotent and replaces only the requested days or months."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardhouse.functions.dates import timestamp_literal
from wardhouse.model import (
    DAILY_HOSPITAL_METRICS,
    DEPARTMENT_PERFORMANCE,
    DIM_DOCTOR,
    DOCTOR_PRODUCTIVITY,
    FACT_ADMISSION,
    FACT_PROCEDURE,
    Table,
)
from wardhouse.periods import Period, month_slice, slice_month
from wardhouse.plans.running_totals import refresh_stay_totals
from wardhouse.reports import summaries
from wardhouse.sources.store import NO_SLICE, TableStore, collect_slice_names


def refresh_days(
    warehouse: TableStore,
    clock: datetime,
    period: Period | None = None,
    once_per_stay: bool = False,
) -> int:
    """Overwrite ``period`` (default: the day of ``clock``) in the daily summary and return the written row count."""
    totals_df = summaries.stay_totals(
        warehouse.read(FACT_ADMISSION), warehouse.read(FACT_PROCEDURE), once_per_stay
    )
    return _replace_days(
        warehouse, totals_df, period or Period(clock.date(), clock.date()), clock
    )


def refresh_day_after_load(warehouse: TableStore, clock: datetime) -> int:
    """Refresh the day of ``clock`` like `refresh_days`, but incrementally from the changes since the last call."""
    return _replace_days(
        warehouse,
        refresh_stay_totals(warehouse),
        Period(clock.date(), clock.date()),
        clock,
    )


def list_stored_months(warehouse: TableStore, *fact_tables: Table) -> list[date]:
    """Return the sorted months that have rows in any of the fact tables."""
    partitions = {
        name
        for table in fact_tables
        for name in collect_slice_names(warehouse.read(table), table)
    }
    return sorted(map(slice_month, partitions - {NO_SLICE}))


def _replace_days(
    warehouse: TableStore, totals_df: DataFrame, period: Period, clock: datetime
) -> int:
    metrics_df = summaries.compute_daily_metrics(totals_df, period).withColumn(
        "created_date", timestamp_literal(clock)
    )
    # At one row per day the table is too small to partition, so rewrite it as one file, retaining the other days.
    retained_df = warehouse.read_own(DAILY_HOSPITAL_METRICS).where(
        ~col("metric_date").between(period.first, period.last)
    )
    warehouse.replace(
        DAILY_HOSPITAL_METRICS, retained_df.unionByName(metrics_df).coalesce(1)
    )
    return period.days


def refresh_departments(
    warehouse: TableStore,
    clock: datetime,
    months: Iterable[date] | None = None,
    current_only: bool = True,
) -> int:
    """Overwrite ``months`` in the department summary and return the written row count.

    Defaults to the month of ``clock``. Any date selects its whole month. A month that no longer has stays is cleared.
    """
    months = [clock] if months is None else list(months)
    stays_df = _read_months(warehouse, FACT_ADMISSION, "admission_date_key", months)
    summary_df = summaries.department_performance(
        stays_df, warehouse.read(DIM_DOCTOR), current_only
    )
    return _replace_months(warehouse, DEPARTMENT_PERFORMANCE, summary_df, months, clock)


def refresh_doctors(
    warehouse: TableStore, clock: datetime, months: Iterable[date] | None = None
) -> int:
    """Overwrite ``months`` (default: the month of ``clock``) in the doctor summary and return the written row count."""
    months = [clock] if months is None else list(months)
    summary_df = summaries.doctor_productivity(
        _read_months(warehouse, FACT_ADMISSION, "admission_date_key", months),
        _read_months(warehouse, FACT_PROCEDURE, "procedure_date_key", months),
    )
    return _replace_months(warehouse, DOCTOR_PRODUCTIVITY, summary_df, months, clock)


def _read_months(
    warehouse: TableStore, table: Table, date_key: str, months: list[date]
) -> DataFrame:
    """Read the partitions for ``months``. The redundant range filter lets Parquet skip data in unpartitioned tables."""
    partitions = sorted(map(month_slice, months))
    df = warehouse.read(table, partitions)
    return (
        df.where(f"{date_key} BETWEEN {partitions[0]}01 AND {partitions[-1]}31")
        if partitions
        else df
    )


def _replace_months(
    warehouse: TableStore,
    table: Table,
    df: DataFrame,
    months: list[date],
    clock: datetime,
) -> int:
    partitions = set(map(month_slice, months))
    warehouse.replace(
        table, df.withColumn("created_date", timestamp_literal(clock)), partitions
    )
    return warehouse.read(table, partitions).count()
