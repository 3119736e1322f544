"""The warehouse's six standard reports, exposed as DataFrames and named SQL views."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame

from wardhouse import model
from wardhouse.model import (
    CURRENT_PARTITION,
    DIM_DOCTOR,
    DIM_PATIENT,
    FACT_ADMISSION,
    FACT_PROCEDURE,
)
from wardhouse.periods import Period
from wardhouse.reports import monitoring, occupancy, patients, revenue
from wardhouse.sources.calendars import read_calendar_period
from wardhouse.sources.store import MissingTable, TableStore

_TABLES = (
    DIM_PATIENT,
    DIM_DOCTOR,
    model.DIM_DATE,
    model.DIM_TIME,
    FACT_ADMISSION,
    FACT_PROCEDURE,
    model.LOAD_CONTROL,
    model.DATA_QUALITY_AUDIT,
    model.DAILY_HOSPITAL_METRICS,
    model.DEPARTMENT_PERFORMANCE,
    model.DOCTOR_PRODUCTIVITY,
)


class StandardReports:
    """Warehouse reports that use ``clock`` as the current time. Each reads only the partitions it needs."""

    def __init__(self, warehouse: TableStore, clock: datetime):
        self._warehouse = warehouse
        self._read = warehouse.read
        self._clock = clock

    @cached_property
    def _calendar(self) -> Period:
        return read_calendar_period(self._warehouse)

    def load_status(self) -> DataFrame:
        return monitoring.load_status(self._read(model.LOAD_CONTROL), self._clock)

    def data_quality_summary(self) -> DataFrame:
        return monitoring.summarize_quality_checks(
            self._read(model.DATA_QUALITY_AUDIT), self._clock
        )

    def occupancy_trends(self) -> DataFrame:
        period = occupancy.trend_window(self._clock, self._calendar)
        return occupancy.compute_occupancy_trends(
            self._read(FACT_ADMISSION, period.slices), period
        )

    def department_revenue(
        self, once_per_stay: bool = False, current_only: bool = True
    ) -> DataFrame:
        period = revenue.department_window(self._clock, self._calendar)
        stays = self._read(FACT_ADMISSION, period.slices)
        procedures = self._read(FACT_PROCEDURE)
        return revenue.aggregate_revenue_by_department(
            stays,
            procedures,
            self._read(DIM_DOCTOR),
            period,
            once_per_stay,
            current_only,
        )

    def procedure_summary(self, min_count: int = 1) -> DataFrame:
        period = revenue.procedure_window(self._clock, self._calendar)
        return revenue.aggregate_revenue_by_procedure(
            self._read(FACT_PROCEDURE, period.slices), period, min_count
        )

    def patient_demographics(self) -> DataFrame:
        return patients.summarize_demographics(
            self._read(DIM_PATIENT, [CURRENT_PARTITION]),
            self._read(FACT_ADMISSION),
            self._clock,
        )

    def by_view_name(self) -> dict[str, Callable[[], DataFrame]]:
        return {
            "v_load_status": self.load_status,
            "v_data_quality_summary": self.data_quality_summary,
            "v_occupancy_trends": self.occupancy_trends,
            "v_department_revenue": self.department_revenue,
            "v_top_procedures": self.procedure_summary,
            "v_patient_demographics": self.patient_demographics,
        }


def publish_views(warehouse: TableStore, clock: datetime) -> None:
    """Register the warehouse's tables and standard reports as temporary views for ``spark.sql``.

    The views are not materialized. They read the current warehouse snapshot, so republish after a load.
    A view is left undefined if a source table is missing, so queries fail instead of returning incomplete results.
    """
    table_readers = {table.name: partial(warehouse.read, table) for table in _TABLES}
    for name, build_df in (
        table_readers | StandardReports(warehouse, clock).by_view_name()
    ).items():
        try:
            build_df().createOrReplaceTempView(name)
        except MissingTable:
            warehouse.spark.catalog.dropTempView(name)
