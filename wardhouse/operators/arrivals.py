"""Deduplicate new records and join them to their parents, shuffling full rows only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, first, lit

from wardhouse.operators.joins import (
    fits_broadcast,
    find_hot_key_hashes,
    lookup_join,
    salt_hot_keys,
)
from wardhouse.operators.rows import get_last_row_per_key, union_all


def get_new_records_with_parents(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    existing: DataFrame,
    parents: DataFrame,
    join_key: str,
) -> DataFrame:
    """Return the last row for each non-null ``key`` not in ``existing``, left-joined to ``parents``.

    `get_last_row_per_key` followed by `lookup_join` would shuffle full rows twice. Instead, ``order_cols`` up to
    ``join_key`` determine each key's final parent. Full rows are then repartitioned by parent and deduplicated
    within each partition. That shuffle doesn't pre-aggregate hot keys, so a batch with one falls back to the two steps.
    """
    df = df.where(col(key).isNotNull()).select(key, *order_cols)
    existing = existing.select(key).distinct()
    if not fits_broadcast(parents):
        hot_keys, hot_parents = find_hot_key_hashes(df, [[key], [join_key]])
        if not hot_keys:
            with_tombstones = union_all(
                [
                    df,
                    _find_stale_key_parent_pairs(
                        df, key, order_cols[: order_cols.index(join_key) + 1], existing
                    ),
                ]
            )
            salted_rows, salted_parents = salt_hot_keys(
                with_tombstones, parents, [join_key], hot_parents, F.hash(key)
            )
            partition_cols = [join_key, "_salt"]
            other_order_cols = [name for name in order_cols if name != join_key]
            deduped = get_last_row_per_key(
                salted_rows.repartition(*partition_cols),
                [*partition_cols, key],
                other_order_cols,
                _losses=count("_lost"),
            )
            return (
                deduped.where("_losses = 0")
                .join(salted_parents.hint("merge"), partition_cols, "left")
                .drop("_salt", "_losses")
            )
    new_records = get_last_row_per_key(df, [key], order_cols).join(
        existing, key, "left_anti"
    )
    return lookup_join(new_records, parents, join_key, keys_like=df)


def _find_stale_key_parent_pairs(
    df: DataFrame, key: str, order_cols: Sequence[str], existing: DataFrame
) -> DataFrame:
    """Return (key, parent) pairs whose key already exists or whose parent (the last of ``order_cols``) is superseded."""
    parent = col(order_cols[-1])
    latest_first = Window.partitionBy(key).orderBy(*map(desc, order_cols))
    latest_parent = first(parent).over(
        latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pairs = df.select(key, parent, latest_parent.eqNullSafe(parent).alias("_wins"))
    pairs = pairs.join(existing.withColumn("_known", lit(True)), key, "left")
    return pairs.where("_known OR NOT _wins").select(
        key, parent, lit(True).alias("_lost")
    )
