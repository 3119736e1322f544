"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from wardhouse.catalog import all_jobs
from wardhouse.defaults import CALENDAR_PERIOD, REPORT_TIME
from wardhouse.model import (
    ADMISSIONS_RAW,
    DIM_DOCTOR,
    DIM_PATIENT,
    FACT_ADMISSION,
    FACT_PROCEDURE,
)
from wardhouse.operators.batch import Batch
from wardhouse.plans.facts import classify_stays
from wardhouse.reports.views import StandardReports
from wardhouse.sources.staging import filter_after_watermark
from wardhouse.sources.store import TableStore

_READ_ONLY_JOBS = {
    name: job
    for name, job in all_jobs().items()
    if job.__module__.split(".")[1] in ("reports", "quality", "history")
}


@pytest.fixture
def tables(spark, sample_data, configure) -> TableStore:
    configure("spark.sql.maxMetadataStringLength", 2000)
    return TableStore(spark, str(sample_data / "sf0.001"))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_scans(df, table) -> list[str]:
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line and f"{table.name}.parquet" in line
    ]


@pytest.mark.parametrize("job", _READ_ONLY_JOBS.values(), ids=_READ_ONLY_JOBS)
def test_plan_has_no_cross_joins_python_udfs_or_forced_broadcasts(
    spark, tables, configure, job
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.findall(
        "Cartesian|NestedLoop|Python|Pandas|Broadcast",
        get_physical_plan(job(spark, tables.location)),
    )


def test_department_revenue_pushes_down_filters_and_prunes_columns(tables):
    report = StandardReports(tables, REPORT_TIME).department_revenue()
    assert all(
        "GreaterThanOrEqual(admission_date_key,20240301)" in scan
        for scan in get_file_scans(report, FACT_ADMISSION)
    )
    (procedure_scan,) = get_file_scans(report, FACT_PROCEDURE)
    assert procedure_scan.endswith("struct<admission_key:bigint,cost:decimal(10,2)>")
    assert "GreaterThanOrEqual(admission_key,ScalarSubquery" in procedure_scan


def test_admission_load_pushes_down_watermark_and_prunes_fact_columns(tables):
    batch = Batch(
        filter_after_watermark(tables.read(ADMISSIONS_RAW), REPORT_TIME),
        "admission_id",
        "patient_id",
        "doctor_id",
    )
    dimensions = map(tables.read, (DIM_PATIENT, DIM_DOCTOR))
    classified = classify_stays(
        batch, tables.locate(FACT_ADMISSION), *dimensions, CALENDAR_PERIOD
    )
    assert all(
        "GreaterThan(load_timestamp,2024-05-31T23:10)" in scan
        for scan in get_file_scans(classified, ADMISSIONS_RAW)
    )
    (fact_scan,) = get_file_scans(classified, FACT_ADMISSION)
    assert fact_scan.endswith("struct<admission_id:string,admission_date_key:int>")


def test_report_prunes_monthly_partitions_outside_its_window(tables, warehouse):
    warehouse.append(FACT_PROCEDURE, tables.read(FACT_PROCEDURE))
    files = StandardReports(warehouse, REPORT_TIME).procedure_summary().inputFiles()
    months = {re.search(r"slice=(\d+)", path)[1] for path in files}
    assert months == {"202312", "202401", "202402", "202403", "202404", "202405"}
