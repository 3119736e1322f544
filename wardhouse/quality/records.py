"""Record-level checks: duplicate ids, orphan keys, rows missed by the watermark and layer reconciliation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, max_by, when

from wardhouse.functions.conditions import differs
from wardhouse.functions.dates import timestamp_literal
from wardhouse.functions.measures import count_sum, money_sum
from wardhouse.model import MONEY_TYPE, LOAD_TIMESTAMP, Feed, Table
from wardhouse.operators.rows import get_last_row_per_key, union_all

# Audit columns that record when and how a row was loaded, rather than business data.
_METADATA_COLUMNS = (LOAD_TIMESTAMP, "source_file", "created_date", "updated_date")


def find_duplicate_ids(df: DataFrame, table: Table, id_column: str) -> DataFrame:
    """Return ids with multiple rows and their number of distinct versions, where 1 means exact duplicates."""
    business_columns = [
        name for name in table.columns if name not in (*_METADATA_COLUMNS, table.key)
    ]
    return (
        df.where(col(id_column).isNotNull())
        .groupBy(*business_columns)
        .count()
        .groupBy(col(id_column).alias("business_id"))
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_states"))
        .where("row_count > 1")
    )


def find_orphan_keys(df: DataFrame, column: str, *parent_dfs: DataFrame) -> DataFrame:
    """Return the non-null values of ``column`` absent from all the single-column ``parent_dfs``, with row counts."""
    child_keys_df = (
        df.where(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )
    parent_keys_df = union_all(
        parent_df.toDF(column) for parent_df in parent_dfs
    ).distinct()
    orphans_df = child_keys_df.join(parent_keys_df, column, "left_anti")
    return orphans_df.select(
        col(column).cast("string").alias("missing_value"), "row_count"
    )


def find_ids_missed_by_watermark(
    staged_df: DataFrame, target_df: DataFrame, feed: Feed, watermark: datetime
) -> DataFrame:
    """Return staged ids missing from the target that will never load, as they have no timestamp after ``watermark``."""
    staged_ids_df = (
        staged_df.where(col(feed.id).isNotNull())
        .groupBy(feed.id)
        .agg(
            count("*").alias("staged_rows"),
            count_if(isnull(LOAD_TIMESTAMP)).alias("unstamped_rows"),
            F.max(LOAD_TIMESTAMP).alias("last_stamp"),
        )
    )
    below_watermark_df = staged_ids_df.where(
        isnull("last_stamp") | (col("last_stamp") <= timestamp_literal(watermark))
    )
    return below_watermark_df.join(
        target_df.select(feed.id).distinct(), feed.id, "left_anti"
    ).withColumnRenamed(feed.id, "record_id")


def reconcile(staged_df: DataFrame, target_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row comparing a feed with its warehouse table by row counts, ids and the amounts of shared ids."""
    amount = col(feed.amount) if feed.amount else lit(None).cast(MONEY_TYPE)
    order_columns = feed.precedence_for(feed.amount or LOAD_TIMESTAMP)
    staged_by_id_df = get_last_row_per_key(
        staged_df, [feed.id], order_columns, staged_rows=count("*")
    ).select(feed.id, "staged_rows", amount.alias("staged_amount"))
    loaded_by_id_df = target_df.groupBy(feed.id).agg(
        count("*").alias("loaded_rows"),
        max_by(amount, feed.target.key).alias("loaded_amount"),
    )
    is_staged, is_loaded = (
        col(feed.id).isNotNull() & col(count_column).isNotNull()
        for count_column in ("staged_rows", "loaded_rows")
    )
    in_both = is_staged & is_loaded
    return staged_by_id_df.join(loaded_by_id_df, feed.id, "full").agg(
        count_sum("staged_rows").alias("staged_rows"),
        count_sum("loaded_rows").alias("loaded_rows"),
        count_if(in_both).alias("ids_in_both"),
        count_if(is_staged & ~is_loaded).alias("ids_only_staged"),
        count_if(is_loaded & ~is_staged).alias("ids_only_loaded"),
        money_sum(when(in_both, col("staged_amount"))).alias("staged_amount"),
        money_sum(when(in_both, col("loaded_amount"))).alias("loaded_amount"),
        count_if(in_both & differs(col("staged_amount"), col("loaded_amount"))).alias(
            "amount_mismatches"
        ),
    )
