"""Row-level deduplication, union and update operations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from wardhouse.operators.joins import lookup_join


def get_last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the ``order_by`` columns of the last row per key, sorting by those columns with nulls first.

    Uses an aggregate rather than a window: partial aggregation keeps one row per key in each task
    before the shuffle, so hot keys cause no skew. ``aggs`` are additional aggregates per key.
    """
    return _select_row_per_key(F.max, df, keys, order_by, aggs)


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Like `get_last_row_per_key`, but return the row that sorts first."""
    return _select_row_per_key(F.min, df, keys, order_by, aggs)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, Column],
) -> DataFrame:
    agg_cols = (expr.alias(name) for name, expr in aggs.items())
    return (
        df.groupBy(*keys)
        .agg(agg_func(struct(*order_by)).alias("_row"), *agg_cols)
        .select(*keys, "_row.*", *aggs)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_all`, but prepend a ``label_col`` column that names each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update the rows that match ``condition``. All expressions are evaluated against the original values."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def update_from(df: DataFrame, updates: DataFrame, on: str) -> DataFrame:
    """Update all rows with a matching join key to the values in ``updates``, including nulls."""
    columns = [name for name in updates.columns if name != on]
    joined = lookup_join(df, updates.select(on, struct(*columns).alias("_new")), on)
    new_row = col("_new")
    return update_where(
        joined, new_row.isNotNull(), {name: new_row[name] for name in columns}
    ).select(*df.columns)
