"""Incrementally maintained stay aggregates, so the nightly summary does not have to join the full history."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardhouse.model import FACT_ADMISSION, FACT_PROCEDURE, TOTAL_TYPE, Table
from wardhouse.operators.batch import Batch
from wardhouse.operators.rows import union_all
from wardhouse.reports.summaries import stay_totals
from wardhouse.sources.store import TableStore

_DATE_KEY_COLUMNS = ("admission_date_key", "discharge_date_key", "loaded_key")
_COUNT_COLUMNS = (
    "stays",
    "emergencies",
    "electives",
    "nights",
    "measured",
    "priced",
    "procedures",
)
_SUM_COLUMNS = (*_COUNT_COLUMNS, "revenue")
_FACT_TABLES = (FACT_ADMISSION, FACT_PROCEDURE)

# Once this fraction of fact rows has changed, shuffle-joining both versions costs more than a full recompute.
_FULL_RECOMPUTE_THRESHOLD = 0.05

STAY_TOTALS = Table(
    "stay_totals",
    dict.fromkeys(_DATE_KEY_COLUMNS, "int")
    | dict.fromkeys(_COUNT_COLUMNS, "bigint")
    | {"revenue": TOTAL_TYPE},
)


def refresh_stay_totals(warehouse: TableStore) -> DataFrame:
    """Refresh the running totals and return rows that sum to `stay_totals` of the warehouse's facts.

    The last aggregated warehouse version is checkpointed. For each stay with an admission or procedure in a
    file added or replaced since then, by any writer, the old values are subtracted and the current ones added.
    Falls back to a full recompute on a new branch, when the previous version's files have expired, or
    when enough rows have changed to make it cheaper.
    """
    version_key, file_count_key = (
        f"{STAY_TOTALS.name} {field} of {warehouse.location}"
        for field in ("version", "files")
    )
    progress = {
        version_key: warehouse.version,
        file_count_key: _count_fact_files(warehouse),
    }
    deltas_df = None
    if version_key in warehouse.progress:
        previous_snapshot = TableStore(
            warehouse.spark, warehouse.location, warehouse.progress[version_key]
        )
        if _count_fact_files(previous_snapshot) == warehouse.progress[file_count_key]:
            deltas_df = _compute_deltas(previous_snapshot, warehouse)
    if deltas_df is not None:
        draft = warehouse.write(STAY_TOTALS, deltas_df)
    else:
        draft = warehouse.write(
            STAY_TOTALS, stay_totals(*map(warehouse.read, _FACT_TABLES)), replaces=None
        )
    warehouse.publish(draft, progress=progress)
    return warehouse.read(STAY_TOTALS)


def _count_fact_files(store: TableStore) -> int | None:
    """Count the existing fact files of a version, or return None if a listed path is missing entirely."""
    try:
        return sum(len(store.read(table).inputFiles()) for table in _FACT_TABLES)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _compute_deltas(
    previous_snapshot: TableStore, warehouse: TableStore
) -> DataFrame | None:
    """Return the deltas to add to the totals of ``previous_snapshot``, or None if a full recompute is cheaper."""
    changed_key_dfs = (
        warehouse.read_differing(table, previous_snapshot).select("admission_key")
        for table in _FACT_TABLES
    )
    changed_batch = Batch(union_all(changed_key_dfs), "admission_key")
    if not changed_batch.can_broadcast("admission_key"):
        fact_row_count = union_all(
            warehouse.read(table).select() for table in _FACT_TABLES
        ).count()
        if changed_batch.count >= _FULL_RECOMPUTE_THRESHOLD * fact_row_count:
            return None

    def compute_signed_totals(store: TableStore, sign: int) -> DataFrame:
        fact_dfs = (
            changed_batch.matching(store.read(table), "admission_key")
            for table in _FACT_TABLES
        )
        return stay_totals(*fact_dfs).withColumns(
            {name: sign * col(name) for name in _SUM_COLUMNS}
        )

    signed_totals_df = compute_signed_totals(warehouse, 1).unionByName(
        compute_signed_totals(previous_snapshot, -1)
    )
    deltas_df = signed_totals_df.groupBy(*_DATE_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    return deltas_df.where(" OR ".join(f"{name} != 0" for name in _SUM_COLUMNS))
