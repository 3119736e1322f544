"""Check that batches too large to broadcast produce the same facts and shuffle full-width rows only once."""

import random

import pytest

from tests.building import create_df, values
from tests.test_incremental_cost import measure_row_io
from tests.test_operators import largest_task_share, create_skewed_df
from wardhouse.defaults import CALENDAR_PERIOD
from wardhouse.model import DIM_DOCTOR, FACT_PROCEDURE, PROCEDURES_RAW
from wardhouse.operators import joins
from wardhouse.operators.arrivals import get_new_records_with_parents
from wardhouse.operators.batch import Batch
from wardhouse.operators.rows import get_last_row_per_key, union_all
from wardhouse.plans import facts
from wardhouse.runtime import checkpoint, materialize


@pytest.mark.parametrize(
    "hot_rows", [10**6, 50, 2], ids=["nothing hot", "hot parents", "hot keys"]
)
def test_new_records_match_deduplicate_then_join(
    spark, configure, monkeypatch, hot_rows
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_rows)
    rng = random.Random(13)
    order_by = ["stamp", "parent", "detail"]
    records = [
        (rng.choice([None, *range(200)]), *rng.choices([None, 1, 2, 3], k=3))
        for _ in range(600)
    ]
    incoming_df = create_df(
        spark, "id int, stamp int, parent int, detail int", *records, *records[:50]
    )
    existing_df = create_df(
        spark, "id int", (None,), (0,), *((i,) for i in range(0, 300, 7))
    )
    parents_df = create_df(
        spark, "parent int, parent_key int", (1, 10), (2, 20), (None, 30)
    )
    expected_df = get_last_row_per_key(
        incoming_df.where("id IS NOT NULL"), ["id"], order_by
    ).join(existing_df, "id", "left_anti")
    expected_df = expected_df.join(parents_df, "parent", "left")
    result_df = get_new_records_with_parents(
        incoming_df, "id", order_by, existing_df, parents_df, "parent"
    )
    assert sorted(result_df.columns) == sorted(expected_df.columns)
    assert values(result_df, *expected_df.columns) == values(expected_df)


def test_new_records_with_skewed_parent_key_are_distributed_across_tasks(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    parents_df = spark.range(199).selectExpr("id AS key", "id AS detail")
    result_df = get_new_records_with_parents(
        create_skewed_df(spark, 200_000),
        "id",
        ["key", "value"],
        spark.range(9),
        parents_df,
        "key",
    )
    assert largest_task_share(result_df) < 0.15


def test_full_procedure_rows_are_shuffled_once_when_joined_to_admissions(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 500)
    configure("spark.sql.adaptive.enabled", False)
    ids_df = spark.range(500).selectExpr(
        "string(id) AS procedure_id", "string(id) AS admission_id"
    )
    staged_df = materialize(
        union_all([create_df(spark, PROCEDURES_RAW), ids_df]), "delivered"
    )
    batch = Batch(staged_df, "procedure_id", "admission_id", "performing_doctor_id")
    admissions_df = spark.range(500).selectExpr(
        "string(id) AS admission_id", "id AS admission_key"
    )
    classified_df = facts.classify_procedures(
        batch,
        create_df(spark, FACT_PROCEDURE),
        admissions_df,
        create_df(spark, DIM_DOCTOR),
        CALENDAR_PERIOD,
    )
    plan_nodes = spark._jvm.PythonSQLUtils.explainString(
        classified_df._jdf.queryExecution(), "formatted"
    ).split("\n\n")
    shuffles = [node for node in plan_nodes if ") Exchange\n" in node]
    assert len([node for node in shuffles if "procedure_name" in node]) == 1
    assert not [node for node in shuffles if "procedure_id" in node and "max#" in node]


def test_large_batch_is_written_by_few_tasks_without_shuffle(spark, warehouse):
    cores = spark.sparkContext.defaultParallelism
    ids_df = spark.range(400, numPartitions=3 * cores).selectExpr(
        "string(id) AS procedure_id"
    )
    accepted_df = checkpoint(union_all([create_df(spark, FACT_PROCEDURE), ids_df]))
    batch = Batch(accepted_df)
    batch.count = 2_000_000
    new_facts_df = facts._build_new_facts(accepted_df, FACT_PROCEDURE, 0, batch)
    row_io = measure_row_io(
        spark, lambda: warehouse.append(FACT_PROCEDURE, new_facts_df)
    )
    assert (row_io["shuffled"], row_io["written"]) == (0, 400)
    assert len(warehouse.read(FACT_PROCEDURE).inputFiles()) <= max(cores, 2)
    assert len(set(values(warehouse.read(FACT_PROCEDURE), "procedure_key"))) == 400
