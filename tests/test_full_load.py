"""End-to-end loads: failure recovery, data quality gates and catch-up runs."""

from datetime import date

import pytest

from tests.awkward_tables import write_tables
from tests.building import (
    MONDAY,
    ON_TUESDAY,
    TUESDAY,
    doctor,
    patient,
    procedure,
    stay,
    values,
)
from tests.comparing import assert_same_rows, connect_duckdb
from wardhouse import model
from wardhouse.defaults import LOAD_TIME
from wardhouse.expected import read_sql
from wardhouse.model import (
    DATA_QUALITY_AUDIT,
    DIM_PATIENT,
    FACT_PROCEDURE,
    FEEDS,
    LOAD_CONTROL,
    PATIENTS,
)
from wardhouse.periods import Period
from wardhouse.plans import jobs
from wardhouse.plans.audit import RUN_LOG
from wardhouse.plans.control import INITIAL_WATERMARK, ClockBehindWatermark
from wardhouse.plans.full_load import (
    LoadOptions,
    QualityCheckFailed,
    QualityGate,
    load_warehouse,
    prepare_warehouse,
    run_load,
)
from wardhouse.plans.rejects import quarantine_table
from wardhouse.plans.verification import compute_control_totals
from wardhouse.reports.jobs import department_revenue
from wardhouse.sources.store import MissingTable, TableStore


@pytest.fixture
def feeds(spark, tmp_path) -> TableStore:
    records = {
        model.PATIENTS_RAW: [
            patient("P"),
            patient("P", ON_TUESDAY, last_name=None, phone="2"),
        ],
        model.DOCTORS_RAW: [doctor("D")],
        model.ADMISSIONS_RAW: [stay("A")],
        model.PROCEDURES_RAW: [procedure("1"), procedure("2")],
    }
    return TableStore(spark, write_tables(tmp_path, records))


def test_restart_completes_load_after_procedure_write_failure(
    spark, feeds, warehouse, monkeypatch
):
    original_write = warehouse.write
    observed_statuses = []

    def write_then_fail(table, *args, **kwargs):
        draft = original_write(table, *args, **kwargs)
        if table is FACT_PROCEDURE:
            observed_statuses.extend(
                values(
                    TableStore(spark, warehouse.location).read(LOAD_CONTROL),
                    "load_status",
                )
            )
            raise OSError("disk full")
        return draft

    monkeypatch.setattr(warehouse, "write", write_then_fail)
    with pytest.raises(OSError, match="disk full"):
        load_warehouse(feeds, warehouse, MONDAY)

    columns = (
        "table_name",
        "load_status",
        "last_successful_load",
        "records_loaded",
        "record_count",
    )
    failed_store = TableStore(spark, warehouse.location)
    assert observed_statuses == [("RUNNING",), ("SUCCESS",), ("SUCCESS",), ("SUCCESS",)]
    assert values(compute_control_totals(failed_store), *columns) == [
        ("admissions", "SUCCESS", MONDAY, 2, 1),
        ("doctors", "SUCCESS", MONDAY, 1, 1),
        ("patients", "SUCCESS", MONDAY, 1, 1),
        ("procedures", "FAILED", INITIAL_WATERMARK, None, 0),
    ]
    details = "ETL Pipeline failed at step: Fact Loading. Error: disk full"
    failure = values(failed_store.read(DATA_QUALITY_AUDIT))[-1]
    assert failure == (4, "ETL_PIPELINE", "Fact Loading", "FAILED", 0, details, MONDAY)
    run_log = values(failed_store.read(RUN_LOG), "step_number", "status", "error")
    assert run_log == [
        (1, "SUCCESS", None),
        (2, "SUCCESS", None),
        (3, "FAILED", "disk full"),
    ]
    assert not failed_store.has(model.DAILY_HOSPITAL_METRICS) and not failed_store.has(
        model.DEPARTMENT_PERFORMANCE
    )

    results = run_load(spark, feeds.location, warehouse.location, TUESDAY)
    recovered_store = TableStore(spark, warehouse.location)
    assert [result.records_loaded for result in results.values()] == [0, 0, 0, 2]
    assert values(compute_control_totals(recovered_store), *columns)[-1] == (
        "procedures",
        "SUCCESS",
        TUESDAY,
        2,
        2,
    )
    assert values(
        recovered_store.read(model.DAILY_HOSPITAL_METRICS),
        "metric_date",
        "total_procedures",
    ) == [(TUESDAY.date(), 2)]
    assert values(
        recovered_store.read(model.DEPARTMENT_PERFORMANCE),
        "department",
        "total_admissions",
    ) == [("Cardiology", 1)]
    step_times = values(
        recovered_store.read(RUN_LOG),
        "run_clock",
        "step_number",
        "started_at",
        "finished_at",
    )
    timestamps = [timestamp for row in step_times for timestamp in row[2:]]
    assert len(timestamps) == 14 and timestamps == sorted(timestamps)


def test_strict_quality_gate_fails_before_loading(feeds, warehouse):
    with pytest.raises(QualityCheckFailed, match="patients_raw: Found 1 records"):
        load_warehouse(feeds, warehouse, MONDAY, LoadOptions(gate=QualityGate.STRICT))
    assert not any(warehouse.has(feed.target) for feed in FEEDS)
    assert (
        values(warehouse.read(LOAD_CONTROL), "load_status", "last_successful_load")
        == [("READY", INITIAL_WATERMARK)] * 4
    )


def test_quarantine_falls_back_to_latest_complete_record(feeds, warehouse):
    options = LoadOptions(gate=QualityGate.QUARANTINE, refresh_touched_months=True)
    load_warehouse(feeds, warehouse, TUESDAY.replace(month=6), options)
    assert values(warehouse.read(DIM_PATIENT), "phone") == [("1",)]
    assert values(
        warehouse.read(quarantine_table(PATIENTS)), "phone", "failed_columns"
    ) == [("2", ["last_name"])]
    assert warehouse.read(DATA_QUALITY_AUDIT).count() == 4
    assert warehouse.read(model.DEPARTMENT_PERFORMANCE, ["202403"]).count() == 1


def test_catch_up_runs_match_reference_sql_at_each_load_time(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    expected = []
    cte_by_feed = dict(
        zip(
            FEEDS,
            ("patients_after", "doctors_after", "stays_after", "procedures_after"),
        )
    )
    with connect_duckdb(data_dir) as conn:

        def replace_view(view: str, arrow_table) -> None:
            conn.from_arrow(arrow_table).create_view(view, replace=True)

        for load_time in jobs.CATCH_UP_CLOCKS:
            for feed in FEEDS:
                staged_rows = conn.read_parquet(
                    f"{data_dir}/{feed.staged.name}.parquet"
                )
                visible_rows = staged_rows.filter(f"load_timestamp <= '{load_time}'")
                visible_rows.create_view(feed.staged.name, replace=True)
            load_sql = f"WITH {read_sql('plans/totals_after_load.sql')}"
            expected += [
                (load_time, *row)
                for row in conn.sql(f"{load_sql} FROM totals").fetchall()
            ]
            tables = {
                feed: conn.sql(f"{load_sql} FROM {name}").to_arrow_table()
                for feed, name in cte_by_feed.items()
            }
            for feed, arrow_table in tables.items():
                replace_view(feed.target.name, arrow_table)
            watermark_sql = f"SELECT * REPLACE (TIMESTAMP '{load_time}' AS last_successful_load) FROM load_control"
            replace_view("load_control", conn.sql(watermark_sql).to_arrow_table())

    assert_same_rows(jobs.warehouse_catch_up_runs(spark, data_dir).collect(), expected)


def test_date_dimension_is_rewritten_only_when_range_expands(warehouse):
    prepare_warehouse(warehouse, MONDAY, Period(date(2024, 1, 1), date(2024, 1, 31)))
    files = warehouse.read(model.DIM_DATE).inputFiles()
    prepare_warehouse(warehouse, MONDAY, Period(date(2024, 1, 10), date(2024, 1, 20)))
    assert warehouse.read(model.DIM_DATE).inputFiles() == files
    prepare_warehouse(warehouse, MONDAY, Period(date(2024, 1, 10), date(2024, 2, 29)))
    assert values(warehouse.read(model.DIM_DATE), "day_of_year") == [
        (day,) for day in range(1, 61)
    ]


def test_missing_staging_location_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_load(spark, str(tmp_path / "stagign"), str(tmp_path / "warehouse"), MONDAY)


def test_load_after_calendar_end_fails_before_advancing_watermarks(feeds, warehouse):
    with pytest.raises(ValueError, match="calendar ends"):
        load_warehouse(feeds, warehouse, MONDAY.replace(year=2031))
    assert warehouse.version == 0


def test_load_preserves_existing_keys_and_other_feeds_and_rerun_adds_no_rows(
    spark, sample_data
):
    base_store = TableStore(spark, str(sample_data / "sf0.001"))
    warehouse = base_store.branch()

    def get_keys(store):
        return [
            values(store.read(feed.target), feed.target.key, feed.id) for feed in FEEDS
        ]

    def get_other_control_rows(store):
        return [
            row
            for row in values(store.read(LOAD_CONTROL))
            if row[0] not in {feed.name for feed in FEEDS}
        ]

    load_warehouse(base_store, warehouse, LOAD_TIME)
    loaded_keys = get_keys(warehouse)
    for before, after in zip(get_keys(base_store), loaded_keys):
        assert after[: len(before)] == before and len(dict(after)) == len(after)

    load_warehouse(base_store, warehouse, LOAD_TIME.replace(hour=23))
    assert get_keys(warehouse) == loaded_keys != get_keys(base_store)
    assert get_other_control_rows(warehouse) == get_other_control_rows(base_store) != []


def test_missing_feed_keeps_watermark_and_backdated_load_writes_nothing(
    spark, feeds, staging, warehouse
):
    for feed in model.DIMENSION_FEEDS:
        staging.append(feed.staged, feeds.read(feed.staged))
    with pytest.raises(MissingTable, match="admissions_raw or procedures_raw"):
        load_warehouse(staging, warehouse, MONDAY)
    assert warehouse.version == 0

    load_warehouse(staging, warehouse, MONDAY, LoadOptions(feeds=model.DIMENSION_FEEDS))
    assert (
        load_warehouse(
            feeds, warehouse, TUESDAY, LoadOptions(feeds=(model.ADMISSIONS,))
        )["admissions"].inserted
        == 1
    )
    watermarks = values(
        warehouse.read(LOAD_CONTROL), "table_name", "last_successful_load"
    )
    assert watermarks == [
        ("admissions", TUESDAY),
        ("doctors", MONDAY),
        ("patients", MONDAY),
        ("procedures", INITIAL_WATERMARK),
    ]
    with pytest.raises(MissingTable, match="fact_procedure"):
        department_revenue(spark, warehouse.location, TUESDAY)

    version = warehouse.version
    with pytest.raises(ClockBehindWatermark, match="admissions"):
        load_warehouse(feeds, warehouse, MONDAY)
    assert warehouse.version == version


def test_doctors_are_not_published_when_patient_load_fails(
    feeds, warehouse, monkeypatch
):
    original_write = warehouse.write

    def fail_for_patients(table, *args, **kwargs):
        if table is DIM_PATIENT:
            raise OSError("disk full")
        return original_write(table, *args, **kwargs)

    monkeypatch.setattr(warehouse, "write", fail_for_patients)
    with pytest.raises(OSError, match="disk full"):
        load_warehouse(feeds, warehouse, MONDAY)
    statuses = values(
        warehouse.read(LOAD_CONTROL, ["doctors", "patients"]),
        "table_name",
        "load_status",
    )
    assert statuses == [
        ("doctors", "READY"),
        ("patients", "FAILED"),
    ] and not warehouse.has(model.DIM_DOCTOR)
