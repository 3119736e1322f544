"""Compaction for streaming tables, whose logs accumulate files and superseded rows with every batch."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from wardhouse.model import Table
from wardhouse.operators.rows import get_last_row_per_key
from wardhouse.sources.store import TableStore
from wardhouse.streaming import facts, monitors, patients


def _latest(log: DataFrame) -> DataFrame:
    return get_last_row_per_key(log, log.columns[:1], log.columns[1:])


# Maps each table to a function that drops superseded rows from a slice, or None if there are none to drop.
_COMPACTION_FUNCTIONS: dict[Table, Callable[[DataFrame], DataFrame] | None] = {
    facts.FIRST_LAST_DELIVERIES: facts.first_and_last,
    facts.PROCEDURE_LOG: _latest,
    facts.STAY_LOG: _latest,
    monitors.STAY_ARRIVALS: monitors.deciding_arrivals,
    facts.STREAMED_STAYS: None,
    facts.STREAMED_PROCEDURES: None,
    facts.OPEN_STAYS: None,
    monitors.ORPHAN_ALERTS: None,
    patients.PATIENT_STATES: None,
    patients.STREAMED_PATIENTS: None,
}

STREAM_TABLES = tuple(_COMPACTION_FUNCTIONS)


def compact_table(
    store: TableStore, table: Table, slices: Collection[str] | None = None
) -> None:
    """Run `TableStore.compact`, also dropping superseded rows from streaming logs. Stop the stream first."""
    store.compact(table, slices, _COMPACTION_FUNCTIONS.get(table))
