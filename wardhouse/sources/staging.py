"""Append, update, clean, filter and deduplicate rows in the staging area."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower

from wardhouse.functions.dates import timestamp_literal
from wardhouse.functions.text import digits, empty_to_null, strip
from wardhouse.model import LOAD_TIMESTAMP, Feed, Table
from wardhouse.operators.rows import get_last_row_per_key, update_where
from wardhouse.sources.store import TableStore
from wardhouse.sources.tables import conform_to_schema

_COLUMN_NORMALISERS = {
    "email": lower,
    "phone": digits,
    "emergency_contact_phone": digits,
}


def with_defaults(df: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Add missing columns, defaulting the load timestamp to ``load_time`` and the rest to null."""
    unknown_columns = sorted(set(df.columns) - set(table.columns))
    if unknown_columns:
        raise ValueError(f"{table.name} has no column {', '.join(unknown_columns)}")
    missing_columns = [name for name in table.columns if name not in df.columns]
    return conform_to_schema(
        df.withColumns(
            {
                name: (
                    timestamp_literal(load_time)
                    if name == LOAD_TIMESTAMP
                    else lit(None)
                )
                for name in missing_columns
            }
        ),
        table,
    )


def stage_rows(
    staging: TableStore, feed: Feed, df: DataFrame, load_time: datetime
) -> None:
    """Append rows to the feed's staging table, matching columns by name and filling in defaults."""
    staging.append(feed.staged, with_defaults(df, feed.staged, load_time))


def update_staged_rows(
    staging: TableStore,
    feed: Feed,
    condition: Column,
    assignments: Mapping[str, Column],
) -> None:
    """Update the staged rows that match ``condition``.

    Dimension loads read the full staging table and pick up the update. Fact loads only pick it up
    if the assignments also advance the load timestamp past the feed's watermark.
    """
    staging.replace(
        feed.staged, update_where(staging.read(feed.staged), condition, assignments)
    )


def clean(df: DataFrame) -> DataFrame:
    """Trim strings, lowercase emails, strip non-digits from phone numbers and convert empty results to null."""
    cleaned_columns = {}
    for name, data_type in df.dtypes:
        if data_type == "string":
            normalize = _COLUMN_NORMALISERS.get(name)
            cleaned_columns[name] = empty_to_null(
                normalize(strip(name)) if normalize else strip(name)
            )
    return df.withColumns(cleaned_columns)


def filter_with_id_and_timestamp(df: DataFrame, feed: Feed) -> DataFrame:
    """Keep rows with a non-null ID and load timestamp, both of which are needed to build a record's history."""
    return df.where(col(feed.id).isNotNull() & col(LOAD_TIMESTAMP).isNotNull())


def filter_after_watermark(df: DataFrame, watermark: datetime) -> DataFrame:
    """Keep rows loaded strictly after ``watermark``. The scan skips files with no matching rows."""
    return df.where(col(LOAD_TIMESTAMP) > timestamp_literal(watermark))


def get_latest_records(df: DataFrame, feed: Feed, **aggregates: Column) -> DataFrame:
    """Return the latest full record per ID, according to the feed's precedence. Rows with a null ID are dropped."""
    latest = get_last_row_per_key(
        df.where(col(feed.id).isNotNull()), [feed.id], feed.precedence, **aggregates
    )
    return latest.select(*feed.staged.columns, *aggregates)


def deduplicate_states(df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate by ID and load timestamp. On conflict, keep the row whose attributes sort last."""
    return get_last_row_per_key(
        filter_with_id_and_timestamp(df, feed),
        [feed.id, LOAD_TIMESTAMP],
        feed.attributes,
    )
