"""Test the table store's write-then-publish commits and shared scratch space."""

from pathlib import Path

import pytest

from tests.building import create_df, values
from wardhouse.model import Table
from wardhouse.runtime import materialize, new_scratch_path, run_concurrently
from wardhouse.sources.store import (
    MissingTable,
    TableStore,
    collect_locations,
    read_tables,
)

EVENTS = Table("events", {"month": "int", "name": "string"}, slice_by="month")
NOTES = Table("notes", {"text": "string"})


def test_pending_writes_become_visible_atomically_on_publish(spark, warehouse):
    pending = warehouse.write(
        EVENTS, create_df(spark, EVENTS, (1, "a"))
    ), warehouse.write_records(NOTES, [{"text": "n"}])
    assert not TableStore(spark, warehouse.location).has(EVENTS)

    warehouse.publish(*pending)
    reopened = TableStore(spark, warehouse.location)
    assert (
        reopened.version,
        values(reopened.read(EVENTS)),
        values(reopened.read(NOTES)),
    ) == (1, [(1, "a")], [("n",)])


def test_partition_overwrite_preserves_files_of_other_partitions(spark, warehouse):
    warehouse.append(
        EVENTS, create_df(spark, EVENTS, (1, "a"), (2, "b"), (3, "c"), (None, "d"))
    )
    untouched_files = warehouse.read(EVENTS, ["1", "none"]).inputFiles()

    warehouse.replace(EVENTS, create_df(spark, EVENTS, (2, "new")), slices=["2", "3"])
    assert values(warehouse.read(EVENTS)) == [(None, "d"), (1, "a"), (2, "new")]
    assert len(untouched_files) == 2 and set(untouched_files) < set(
        warehouse.read(EVENTS).inputFiles()
    )
    assert TableStore(spark, warehouse.location, version=1).read(EVENTS).count() == 4


def test_replacing_rows_rewrites_only_affected_files(spark, tmp_path, configure):
    configure("spark.sql.files.maxRecordsPerFile", 2)
    store = TableStore.open_or_create(spark, str(tmp_path / "100% odd+name"))
    store.append(
        EVENTS,
        create_df(spark, EVENTS, *((1, name) for name in "abcdef"), (2, "g")).coalesce(
            1
        ),
    )
    for old_name, same_file_name in ("ab", "cd"):
        snapshot = TableStore(spark, store.location)
        locations = collect_locations(
            store.locate(EVENTS).where(f"name = '{old_name}'")
        )
        store.replace(
            EVENTS,
            store.read(EVENTS, locations).replace(old_name, old_name.upper()),
            locations,
        )
        expected_names = sorted(
            [old_name, old_name.upper(), same_file_name, same_file_name]
        )
        assert values(store.read_differing(EVENTS, snapshot)) == [
            (1, name) for name in expected_names
        ]
    assert (
        "".join(
            name for _, name in values(TableStore(spark, store.location).read(EVENTS))
        )
        == "ACbdefg"
    )


def test_branch_writes_do_not_modify_source_parquet_tables(spark, tmp_path):
    source_dir = tmp_path / "plain"
    create_df(spark, EVENTS, (1, "a"), (2, "b"), (None, "c")).write.parquet(
        str(source_dir / "events.parquet")
    )
    source_files = set(source_dir.rglob("*"))

    branch = TableStore(spark, str(source_dir)).branch(str(tmp_path / "branch"))
    branch.replace(EVENTS, create_df(spark, EVENTS, (2, "new")), slices=["2"])
    assert values(branch.read(EVENTS)) == [(None, "c"), (1, "a"), (2, "new")]
    assert values(branch.read(EVENTS, ["2"])) == [(2, "new")]
    assert values(branch.read(EVENTS, [])) == []
    assert set(source_dir.rglob("*")) == source_files


def test_compaction_preserves_rows_and_reduces_file_count(spark, warehouse):
    for name in "abc":
        warehouse.append(EVENTS, create_df(spark, EVENTS, (1, name), (2, name)))
    rows = values(warehouse.read(EVENTS))
    warehouse.compact(EVENTS, ["1"])
    assert values(warehouse.read(EVENTS)) == rows
    assert [len(warehouse.read(EVENTS, [month]).inputFiles()) for month in "12"] == [
        1,
        3,
    ]


def test_conflicting_write_is_rejected(spark, warehouse):
    stale_writer = TableStore(spark, warehouse.location)
    warehouse.append(NOTES, create_df(spark, NOTES, ("first",)))
    with pytest.raises(FileExistsError):
        stale_writer.append(NOTES, create_df(spark, NOTES, ("second",)))
    assert values(TableStore(spark, warehouse.location).read(NOTES)) == [("first",)]


def test_missing_input_table_raises(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="no events or notes"):
        read_tables(spark, warehouse.location, EVENTS, NOTES)
    with pytest.raises(MissingTable):
        warehouse.read(EVENTS)
    assert warehouse.read_own(EVENTS).isEmpty()


def test_scratch_paths_use_shared_checkpoint_dir(spark):
    materialized = materialize(spark.range(3), "numbers")
    checkpoint_dir = Path(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ).name
    assert values(materialized) == [(0,), (1,), (2,)]
    assert all(f"/{checkpoint_dir}/" in path for path in materialized.inputFiles())
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
