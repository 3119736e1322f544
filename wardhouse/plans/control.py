"""Load control table: each feed's status, row count and watermark (the time up to which it is loaded)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardhouse.model import (
    FAILED,
    FEEDS,
    LOAD_CONTROL,
    READY,
    RUNNING,
    SUCCESS,
    Feed,
    Table,
)
from wardhouse.operators.keys import get_max_key
from wardhouse.sources.store import Draft, TableStore

# Watermark for a feed that has never been loaded.
INITIAL_WATERMARK = datetime(1900, 1, 1)


class ClockBehindWatermark(ValueError):
    """Raised when a load's clock is too early for the feed's watermark and would write history out of order."""


@dataclass(frozen=True)
class LoadResult:
    """Metrics for one feed's load. Rejected rows are stored in the feed's reject table.

    Attributes:
        records_loaded: the count recorded in the control table.
        months: the months in which facts were inserted or updated.
    """

    records_loaded: int
    inserted: int
    updated: int = 0
    months: tuple[date, ...] = ()


@dataclass(frozen=True)
class PendingChanges:
    """A loader's unpublished drafts, its result and the target table's surrogate key high-water mark."""

    drafts: Sequence[Draft]
    result: LoadResult
    keys_up_to: int


def write_initial_control_rows(warehouse: TableStore, clock: datetime) -> list[Draft]:
    """Write a READY control row with the initial watermark for each feed of a new warehouse."""
    return [
        _write_control_row(
            warehouse, feed, _initial_control_values(clock), READY, clock
        )
        for feed in FEEDS
    ]


def _initial_control_values(clock: datetime) -> dict[str, object]:
    return {
        "last_load_date": INITIAL_WATERMARK,
        "last_successful_load": INITIAL_WATERMARK,
        "created_date": clock,
    }


def read_watermark(control_df: DataFrame, feed: Feed) -> datetime:
    """Return the feed's last successful load time, or `INITIAL_WATERMARK` if it is missing or null."""
    return (
        _read_control_row(control_df, feed).get("last_successful_load")
        or INITIAL_WATERMARK
    )


def read_max_key(warehouse: TableStore, table: Table) -> int:
    """Return the highest surrogate key used, skipping files with no key above the last published maximum."""
    published_max_key = warehouse.progress.get(table.key, 0)
    return (
        get_max_key(
            warehouse.read_own(table).where(col(table.key) > published_max_key),
            table.key,
        )
        or published_max_key
    )


def _read_control_row(control_df: DataFrame, feed: Feed) -> dict[str, object]:
    rows = control_df.where(col("table_name") == feed.name).collect()
    return rows[0].asDict() if rows else {}


def _write_control_row(
    warehouse: TableStore,
    feed: Feed,
    row: Mapping[str, object],
    status: str,
    clock: datetime,
) -> Draft:
    """Write the feed's control row to its own partition, so concurrent loads of different feeds don't conflict."""
    row = {**row, "table_name": feed.name, "load_status": status, "updated_date": clock}
    return warehouse.write_records(LOAD_CONTROL, [row], replacing=feed.name)


class FeedLoad:
    """Runs one feed's load and tracks it in the control table.

    The constructor writes nothing. It raises if the clock is before the feed's watermark, or if the
    watermark indicates a previous load but the target table is missing.
    """

    def __init__(self, warehouse: TableStore, feed: Feed, clock: datetime):
        self._warehouse = warehouse
        self._feed = feed
        self._clock = clock
        self._row = _initial_control_values(clock)
        if warehouse.has(LOAD_CONTROL):
            self._row = _read_control_row(
                warehouse.read(LOAD_CONTROL, [feed.name]), feed
            ) or {"created_date": clock}
        self.mark: datetime = self._row.get("last_successful_load") or INITIAL_WATERMARK
        if clock < self.mark:
            raise ClockBehindWatermark(
                f"{feed.name} is loaded up to {self.mark}, so it can't be loaded at {clock}"
            )
        if self.mark > INITIAL_WATERMARK:
            warehouse.require(feed.target)

    def run(self, write_changes: Callable[[], PendingChanges]) -> LoadResult:
        """Set the feed to RUNNING, call ``write_changes``, then atomically publish the changes and new watermark.

        On error, set the feed to FAILED, leave its rows, watermark and count unchanged, and re-raise.
        """
        self._warehouse.publish(self._control(RUNNING))
        try:
            changes = write_changes()
            control_draft = self._control(
                SUCCESS,
                last_load_date=self._clock,
                last_successful_load=self._clock,
                records_loaded=changes.result.records_loaded,
            )
            self._warehouse.publish(
                *changes.drafts,
                control_draft,
                progress={self._feed.target.key: changes.keys_up_to},
            )
        except Exception:
            self._warehouse.publish(self._control(FAILED))
            raise
        return changes.result

    def _control(self, status: str, **updates: object) -> Draft:
        return _write_control_row(
            self._warehouse, self._feed, self._row | updates, status, self._clock
        )
