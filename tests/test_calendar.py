"""Tests that loads, summaries and reports infer the calendar range from the stored date dimension."""

from datetime import date, datetime

import pytest

from tests.awkward_tables import write_tables
from tests.building import doctor, create_df, patient, procedure, stay, values
from wardhouse import model
from wardhouse.periods import Period
from wardhouse.plans import jobs as loads
from wardhouse.plans.full_load import LoadOptions, load_warehouse
from wardhouse.reports import jobs as reports
from wardhouse.reports.views import publish_views
from wardhouse.sources.store import TableStore

STAMP = datetime(2026, 3, 4, 9)
CLOCK = datetime(2026, 3, 4, 22)
NEXT_CLOCK = datetime(2026, 3, 5, 22)
FEBRUARY = date(2026, 2, 1)
MARCH = date(2026, 3, 1)


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory) -> str:
    """Return the path of a warehouse with one February 2026 admission loaded and one March admission staged."""
    records = {
        model.PATIENTS_RAW: [patient("P", STAMP)],
        model.DOCTORS_RAW: [doctor("D", STAMP)],
        model.ADMISSIONS_RAW: [
            stay("A", STAMP, admission_date=datetime(2026, 2, 27, 8))
        ],
        model.PROCEDURES_RAW: [
            procedure("1", STAMP, procedure_date=datetime(2026, 3, 2, 9))
        ],
    }
    store = TableStore(
        spark, write_tables(tmp_path_factory.mktemp("tables"), records)
    ).branch()
    load_warehouse(
        store,
        store,
        CLOCK,
        LoadOptions(calendar=Period(date(2026, 1, 1), date(2026, 12, 31))),
    )
    store.append(
        model.ADMISSIONS_RAW,
        create_df(
            spark, model.ADMISSIONS_RAW, stay("B", NEXT_CLOCK, admission_date=STAMP)
        ),
    )
    return store.location


@pytest.mark.parametrize(
    "report, revenue",
    [
        (reports.department_revenue, 100),
        (reports.department_revenue_per_stay, 100),
        (reports.procedure_summary, 10),
        (reports.top_procedures, 10),
    ],
)
def test_revenue_reports(spark, location, report, revenue):
    assert values(report(spark, location, CLOCK), "total_revenue") == [(revenue,)]


def test_occupancy_reports(spark, location):
    trends_df = reports.occupancy_trends(spark, location, CLOCK)
    assert values(trends_df.where("total_admissions > 0"), "full_date") == [
        (date(2026, 2, 27),)
    ]
    assert trends_df.first().full_date == date(2026, 12, 31)
    assert values(reports.admissions_by_calendar(spark, location), "year") == [(2026,)]


def test_views(spark, location):
    publish_views(TableStore(spark, location), CLOCK)
    assert values(spark.sql("SELECT total_revenue FROM v_department_revenue")) == [
        (100,)
    ]


def test_summary_refresh_and_incremental_load(spark, location):
    productivity_df = loads.refresh_doctor_productivity(spark, location)
    assert values(productivity_df, "metric_month", "total_revenue") == [
        (FEBRUARY, 100),
        (MARCH, 10),
    ]
    departments_df = loads.refresh_touched_months(spark, location, NEXT_CLOCK)
    assert values(departments_df, "metric_month", "refreshed") == [
        (FEBRUARY, False),
        (MARCH, True),
    ]
