"""Test report options, sort order, views and summary table refreshes."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import array_repeat, explode, lit, struct, to_json

from tests.building import MONDAY, TUESDAY, create_df, values
from tests.comparing import assert_same_rows, connect_duckdb
from wardhouse import model
from wardhouse.defaults import REPORT_TIME
from wardhouse.expected import get_reference_query
from wardhouse.model import DIM_DOCTOR, FACT_ADMISSION, FACT_PROCEDURE
from wardhouse.periods import Period
from wardhouse.plans.refresh import (
    refresh_day_after_load,
    refresh_days,
    refresh_departments,
    refresh_doctors,
)
from wardhouse.reports import jobs, occupancy, summaries
from wardhouse.reports.views import StandardReports, publish_views
from wardhouse.sources.store import TableStore


@pytest.fixture
def ward(spark, warehouse) -> TableStore:
    """Return a warehouse seeded with three admissions.

    Two are in March: one costs 100 and has three procedures, the other costs 200 and has none.
    The third is in January and references an expired version of the doctor.
    """
    admissions = [(1, 2, 20240301, 100), (2, 2, 20240301, 200), (3, 1, 20240109, 1000)]
    admissions = [
        {
            "admission_key": key,
            "doctor_key": doctor,
            "admission_date_key": day,
            "treatment_cost": Decimal(cost),
        }
        for key, doctor, day, cost in admissions
    ]
    doctors = [
        {"doctor_key": key, "department": "Surgery", "is_current": key == 2}
        for key in (1, 2)
    ]
    warehouse.append(FACT_ADMISSION, create_df(spark, FACT_ADMISSION, *admissions))
    warehouse.append(
        FACT_PROCEDURE,
        create_df(
            spark, FACT_PROCEDURE, *[{"admission_key": 1, "cost": Decimal(1)}] * 3
        ),
    )
    warehouse.append(DIM_DOCTOR, create_df(spark, DIM_DOCTOR, *doctors))
    return warehouse


def test_department_revenue_counts_admissions_per_procedure_by_default(ward):
    def run_report(**options):
        df = StandardReports(ward, MONDAY).department_revenue(**options)
        return values(
            df,
            "total_admissions",
            "total_revenue",
            "avg_revenue_per_admission",
            "total_procedures",
        )

    assert run_report() == [(4, 500, 125.0, 3)]
    assert run_report(once_per_stay=True) == [(2, 300, 150.0, 3)]
    assert run_report(current_only=False) == [(5, 1500, 300.0, 3)]


@pytest.mark.parametrize(
    "expired", [False, True], ids=["from differences", "after old files were expired"]
)
def test_running_totals_reflect_changes_made_outside_a_load(ward, expired):
    refresh_day_after_load(ward, MONDAY)
    march_df = ward.read(FACT_ADMISSION, ["202403"])
    ward.replace(FACT_ADMISSION, march_df.where("admission_key = 2"), ["202403"])
    for file in march_df.inputFiles() if expired else ():
        Path(urlsplit(file).path).unlink()
    refresh_day_after_load(ward, TUESDAY)
    daily_metrics = values(
        ward.read(model.DAILY_HOSPITAL_METRICS),
        "metric_date",
        "total_revenue",
        "total_procedures",
    )
    assert daily_metrics == [(MONDAY.date(), 1500, 3), (TUESDAY.date(), 1200, 0)]


def test_daily_refresh_overwrites_only_target_day(ward):
    refresh_days(ward, MONDAY, Period(date(2024, 2, 29), date(2024, 3, 1)))
    refresh_days(ward, MONDAY)
    refresh_days(ward, MONDAY, once_per_stay=True)
    daily_metrics = values(
        ward.read(model.DAILY_HOSPITAL_METRICS), "metric_date", "total_revenue"
    )
    assert daily_metrics == [
        (date(2024, 2, 29), 1000),
        (date(2024, 3, 1), 1500),
        (date(2024, 3, 4), 1300),
    ]


@pytest.mark.parametrize(
    "refresh, table",
    [
        (refresh_departments, model.DEPARTMENT_PERFORMANCE),
        (refresh_doctors, model.DOCTOR_PRODUCTIVITY),
    ],
)
def test_refresh_clears_month_without_admissions_and_preserves_other_months(
    ward, refresh, table
):
    ward.replace(DIM_DOCTOR, ward.read(DIM_DOCTOR).withColumn("is_current", lit(True)))
    assert refresh(ward, MONDAY, [date(2024, 1, 15), date(2024, 3, 1)]) == 2
    ward.replace(FACT_ADMISSION, ward.read(FACT_ADMISSION, []), slices=["202403"])
    assert refresh(ward, TUESDAY) == 0
    assert values(ward.read(table), "metric_month", "created_date") == [
        (date(2024, 1, 1), MONDAY)
    ]


def test_department_summary_does_not_overflow_on_large_input(spark):
    admission = {
        "doctor_key": 1,
        "admission_date_key": 20240301,
        "length_of_stay_days": 1000,
    }
    admissions = create_df(spark, FACT_ADMISSION, admission).withColumn(
        "copy", explode(array_repeat(lit(0), 20_000))
    )
    summary = summaries.department_performance(
        admissions, create_df(spark, DIM_DOCTOR, {"doctor_key": 1, "is_current": True})
    )
    assert values(summary, "average_length_of_stay", "readmission_rate") == [
        (1000, 1000)
    ]


def test_empty_day_occupancy_can_be_set_to_zero(spark):
    admissions = create_df(spark, FACT_ADMISSION)
    day = Period(date(2024, 3, 1), date(2024, 3, 1))
    assert values(occupancy.compute_occupancy_trends(admissions, day)) == [
        (day.first, "Friday", 1, 0, None)
    ]
    assert values(
        occupancy.compute_occupancy_trends(admissions, day, empty_day_occupancy=0)
    ) == [(day.first, "Friday", 0, 0, None)]


def test_reports_are_sorted_descending(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    days = [row.full_date for row in jobs.occupancy_trends(spark, data_dir).collect()]
    revenues = [
        row.total_revenue for row in jobs.department_revenue(spark, data_dir).collect()
    ]
    assert days == sorted(days, reverse=True)
    assert revenues == sorted(
        revenues, key=lambda revenue: (revenue is not None, revenue), reverse=True
    )


def test_published_views_match_reference_queries(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    views = {
        "v_load_status": jobs.load_status_report,
        "v_data_quality_summary": jobs.data_quality_summary,
        "v_occupancy_trends": jobs.occupancy_trends,
        "v_department_revenue": jobs.department_revenue,
        "v_top_procedures": jobs.procedure_summary,
        "v_patient_demographics": jobs.patient_demographics,
    }
    publish_views(TableStore(spark, data_dir), REPORT_TIME)
    with connect_duckdb(data_dir) as conn:
        for view, job in views.items():
            expected = conn.sql(get_reference_query(job).text).fetchall()
            assert_same_rows(spark.sql(f"SELECT * FROM {view}").collect(), expected)


def test_table_preview_returns_stored_rows(spark, awkward_dir, empty_dir):
    preview = jobs.table_preview(spark, awkward_dir).collect()
    for name in {row.table_name for row in preview}:
        rows = [row for row in preview if row.table_name == name]
        stored = (
            spark.read.parquet(f"{awkward_dir}/{name}.parquet")
            .select(to_json(struct("*")))
            .collect()
        )
        assert sorted(row.preview_number for row in rows) == [1, 2, 3, 4, 5]
        assert Counter(row.row_json for row in rows) <= Counter(
            row_json for (row_json,) in stored
        )
        assert all(isinstance(json.loads(row.row_json), dict) for row in rows)
    assert len(preview) == 30 and jobs.table_preview(spark, empty_dir).isEmpty()


def test_approx_unique_patients_are_close_to_exact_counts(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    exact_counts = {
        (
            row.level,
            row.department,
            row.month and date(row.year, row.month, 1),
        ): row.unique_patients
        for row in jobs.revenue_rollup(spark, data_dir).collect()
    }
    for *group, _, estimate in jobs.approx_unique_patients(spark, data_dir).collect():
        assert estimate == pytest.approx(exact_counts[tuple(group)], rel=0.05, abs=2)
