"""Test column-level diffs between two snapshots of a table."""

from tests.building import create_df, values
from tests.test_incremental_cost import measure_row_io
from wardhouse.model import Table
from wardhouse.plans.verification import column_changes

NOTES = Table("notes", {"id": "bigint", "a": "string", "b": "string"}, key="id")


def test_counts_swapped_nulls_case_changes_duplicates_and_missing_keys(spark):
    before = [
        (1, "x", None),
        (2, "ab", "c"),
        (3, "x", "y"),
        (5, "x", "y"),
        (6, None, None),
        (None, "x", "y"),
    ]
    after = [
        (1, None, "x"),
        (2, "a", "bc"),
        (3, "X", "y"),
        (3, "X", "y"),
        (4, "", ""),
        (6, None, None),
        (7, "", ""),
    ]
    changes = column_changes(
        create_df(spark, NOTES, *before), create_df(spark, NOTES, *after), NOTES
    )
    assert values(changes) == [("a", 4, 3, 2), ("b", 2, 3, 2)]


def test_appended_rows_are_counted_without_being_shuffled(spark):
    before = spark.range(100).selectExpr("id", "string(id) AS a", "'same' AS b")
    after = spark.range(10_000).selectExpr(
        "id", "string(greatest(id, 3)) AS a", "'same' AS b"
    )
    changes = []
    row_io = measure_row_io(
        spark, lambda: changes.extend(values(column_changes(before, after, NOTES)))
    )
    assert changes == [("a", 3, 9_900, 0), ("b", 0, 9_900, 0)]
    assert row_io["shuffled"] < 1_000
