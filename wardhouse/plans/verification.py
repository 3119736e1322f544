"""Post-load verification: control totals and snapshot comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)

from wardhouse.functions.conditions import differs
from wardhouse.functions.measures import count_sum, money_sum
from wardhouse.model import FEEDS, LOAD_CONTROL, Table
from wardhouse.operators.batch import Batch
from wardhouse.operators.keys import get_max_key
from wardhouse.operators.rows import union_with_label, union_all
from wardhouse.runtime import materialize
from wardhouse.sources.store import TableStore


def compute_control_totals(warehouse: TableStore) -> DataFrame:
    """Return each feed's target ``record_count`` and total ``amount`` with its control row (null if never loaded)."""
    totals_by_feed = {
        feed.name: warehouse.read_own(feed.target).agg(
            count("*").alias("record_count"),
            money_sum(expr(feed.amount or "NULL")).alias("amount"),
        )
        for feed in FEEDS
    }
    return union_with_label("table_name", totals_by_feed).join(
        warehouse.read(LOAD_CONTROL), "table_name", "left"
    )


def column_changes(before: DataFrame, after: DataFrame, table: Table) -> DataFrame:
    """Compare two table snapshots by primary key, counting changed rows per column and added and removed rows.

    Rows are first compared by key and row hash. Full rows are joined only to identify which columns differ.
    """
    key = table.key
    columns = [name for name in table.columns if name != table.key]
    changed_keys_df = materialize(
        _find_changed_keys(before, after, key, columns), "unequal"
    )
    changed_batch = Batch(
        changed_keys_df,
        key,
        added_rows=count_sum("added_rows"),
        removed_rows=count_sum("removed_rows"),
    )
    old_df = changed_batch.narrow(before, key).alias("before")
    new_df = changed_batch.narrow(after, key).alias("after")
    counts_df = old_df.join(new_df.hint("merge"), key).agg(
        *(
            count_if(differs(col(f"before.{name}"), col(f"after.{name}"))).alias(name)
            for name in columns
        )
    )
    changes_df = counts_df.unpivot([], columns, "column_name", "changed_rows")
    return changes_df.withColumns(
        {
            name: lit(row_count).cast("long")
            for name, row_count in changed_batch.totals.items()
        }
    )


def _find_changed_keys(
    before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys in both snapshots whose rows differ, plus added and removed row counts under a null key."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*columns, *map(isnull, columns)).alias("digest")
    snapshots = ((before, True), (after, False))
    hashes_df = union_all(
        df.select(key, row_hash, lit(is_old).alias("old")) for df, is_old in snapshots
    )
    # Keys above the previous maximum cannot match, so count them as a single group.
    exceeds_max_key = col(key) > get_max_key(before, key)
    key_stats_df = hashes_df.groupBy(
        when(~exceeds_max_key, col(key)).alias(key), exceeds_max_key.alias("beyond")
    ).agg(
        count_if("old").alias("earlier"),
        count_if(~col("old")).alias("later"),
        (F.min("digest") != F.max("digest")).alias("differs"),
    )
    before_count = col("earlier")
    after_count = col("later")
    has_null_key = isnull("beyond")
    is_matched = ~has_null_key & (before_count > 0) & (after_count > 0)
    return key_stats_df.where(~is_matched | col("differs")).select(
        when(is_matched, col(key)).alias(key),
        when(has_null_key | (before_count == 0), before_count + after_count).alias(
            "added_rows"
        ),
        when(has_null_key | (after_count == 0), before_count + after_count).alias(
            "removed_rows"
        ),
    )
