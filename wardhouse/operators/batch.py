"""Filter a stored table to the rows that match a batch, without shuffling the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit

from wardhouse.operators.joins import get_broadcast_threshold, lookup_join
from wardhouse.runtime import estimate_size_bytes

_KEY_OVERHEAD_BYTES = 16


class Batch:
    """A batch of ``rows``, with the min, max and total size of each of its ``keys`` computed in one pass.

    The key range is pushed down to the stored table's scan, which skips files and pages outside it. Keys that
    fit within the session's broadcast threshold are then broadcast to avoid shuffling the table.

    Attributes:
        totals: additional aggregates over the rows, computed in the same pass.
    """

    def __init__(self, rows: DataFrame, *keys: str, **totals: Column):
        key_stats = (
            expr(
                f"struct(min({key}), max({key}), sum(octet_length(string({key})) + {_KEY_OVERHEAD_BYTES}))"
            )
            for key in keys
        )
        self.count, *aggregates = rows.agg(
            count("*"), *key_stats, *totals.values()
        ).collect()[0]
        self.rows = rows
        self.totals = dict(zip(totals, aggregates[len(keys) :]))
        self._extents = dict(zip(keys, aggregates))

    def matching(self, table: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``table`` whose ``key`` is in the batch."""
        return self._join(self._in_range(table, key, key), key, key, "left_semi")

    def not_matching(self, table: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``table`` whose ``key`` is not in the batch."""
        return self._join(table, key, key, "left_anti")

    def narrow(
        self, table: DataFrame, key: str, column: str | None = None
    ) -> DataFrame:
        """Pre-filter ``table`` for a later join, keeping a superset of the rows whose ``column`` (default ``key``) matches.

        A semi join follows the range filter only if it needs no shuffle and the table's column is at least as large as the keys.
        """
        column = column or key
        in_range = self._in_range(table, key, column)
        if self._bytes(key) > min(
            get_broadcast_threshold(table.sparkSession),
            estimate_size_bytes(table.select(column)),
        ):
            return in_range
        return self._join(in_range, key, column, "left_semi")

    def can_broadcast(self, key: str) -> bool:
        """Return whether the batch's ``key`` values fit within the broadcast threshold, so a join needs no shuffle."""
        return self._bytes(key) <= get_broadcast_threshold(self.rows.sparkSession)

    def _bytes(self, key: str) -> int:
        return self._extents[key][2] or 0

    def _in_range(self, table: DataFrame, key: str, column: str) -> DataFrame:
        min_key, max_key, _ = self._extents[key]
        return table.where(col(column).between(lit(min_key), lit(max_key)))

    def _join(self, table: DataFrame, key: str, column: str, how: str) -> DataFrame:
        keys = self.rows.where(col(key).isNotNull()).select(col(key).alias(column))
        if self.can_broadcast(key):
            return table.join(broadcast(keys), column, how).select(*table.columns)
        return lookup_join(table, keys.distinct(), column, how).select(*table.columns)
