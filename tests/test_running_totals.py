"""Test incrementally maintained admission totals after loads of different sizes."""

from pyspark.sql import functions as F

from tests.building import values
from tests.test_incremental_cost import measure_row_io
from wardhouse.model import FACT_ADMISSION, FACT_PROCEDURE
from wardhouse.plans.running_totals import STAY_TOTALS, refresh_stay_totals


def add_admissions(warehouse, keys):
    admissions = [
        {"admission_key": key, "admission_date_key": 20240301} for key in keys
    ]
    procedures = [{"procedure_key": key, "admission_key": key} for key in keys]
    warehouse.publish(warehouse.write_records(FACT_ADMISSION, admissions))
    warehouse.publish(warehouse.write_records(FACT_PROCEDURE, procedures))


def test_backlog_refresh_shuffles_no_more_than_full_recompute(
    spark, warehouse, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    add_admissions(warehouse, range(0, 1000, 2))
    refresh_stay_totals(warehouse)
    add_admissions(warehouse, range(1, 1000, 2))
    full_recompute_io = measure_row_io(
        spark, lambda: refresh_stay_totals(warehouse.branch())
    )
    incremental_io = measure_row_io(spark, lambda: refresh_stay_totals(warehouse))
    assert incremental_io["shuffled"] <= full_recompute_io["shuffled"] + 20
    assert values(
        warehouse.read(STAY_TOTALS).agg(F.sum("stays"), F.sum("procedures"))
    ) == [(1000, 1000)]

    add_admissions(warehouse, [1000])
    assert values(refresh_stay_totals(warehouse), "stays", "procedures") == [
        (1, 1),
        (1000, 1000),
    ]
