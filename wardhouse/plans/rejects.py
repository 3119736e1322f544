"""Reject and quarantine tables for staged rows. Full rows are retained so they can be corrected and restaged."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, isnull, lit, when

from wardhouse.functions.conditions import any_null
from wardhouse.functions.dates import timestamp_literal
from wardhouse.model import FACT_FEEDS, TIMESTAMP_TYPE, Feed, Table
from wardhouse.operators.rows import union_all
from wardhouse.sources.store import Draft, TableStore


def reject_table(feed: Feed) -> Table:
    """Return the table of rows rejected by the feed's loader, with the rejection reason."""
    return feed.side_table("rejects", reason="string", rejected_at=TIMESTAMP_TYPE)


def quarantine_table(feed: Feed) -> Table:
    """Return the table of rows that failed the pre-load quality gate, with their missing key fields."""
    return feed.side_table(
        "quarantine", failed_columns="array<string>", quarantined_at=TIMESTAMP_TYPE
    )


def write_rejects(
    warehouse: TableStore,
    feed: Feed,
    batch_df: DataFrame,
    clock: datetime,
    validated_df: DataFrame | None = None,
) -> Draft:
    """Write rows of ``batch_df`` with a null id and rows of ``validated_df`` with a ``reason`` to the reject table.

    Fact loads process each row once, so their rejects are appended. Dimension loads reprocess all
    of staging on every run, so their rejects overwrite the table.
    """
    rejects_df = batch_df.where(isnull(feed.id)).withColumn("reason", lit("null_id"))
    if validated_df is not None:
        rejects_df = union_all([rejects_df, validated_df.where("reason IS NOT NULL")])
    rejects_df = rejects_df.withColumn("rejected_at", timestamp_literal(clock))
    return warehouse.write(
        reject_table(feed), rejects_df, replaces=() if feed in FACT_FEEDS else None
    )


def write_quarantine(
    warehouse: TableStore, feed: Feed, staged: DataFrame, clock: datetime
) -> Draft:
    """Quarantine rows with a null key field. All of staging is checked, so the table is overwritten."""
    failed_columns = array_compact(
        array(*(when(isnull(name), name) for name in feed.key_fields))
    )
    invalid_df = staged.where(any_null(feed.key_fields))
    invalid_df = invalid_df.withColumns(
        {"failed_columns": failed_columns, "quarantined_at": timestamp_literal(clock)}
    )
    return warehouse.write(quarantine_table(feed), invalid_df, replaces=None)
