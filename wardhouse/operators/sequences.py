"""Window functions for skewed data, where a hot key has too many rows for one task.

A standard window sends all rows of a key to one task. `SegmentedWindow` splits each hot key into
segments of consecutive rows, evaluates the window within each segment, and combines the result
with a one-row summary of every other segment. Other keys are not split, and without hot keys the
plan is just the standard window. The result is exact regardless of the segment boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardhouse.runtime import checkpoint

# Target rows per segment. Segments grow larger if there would otherwise be more than `MOST_CUTS` of them.
STRETCH_ROWS = 20_000
MOST_CUTS = 8_000
_SAMPLES_PER_SEGMENT = 20


@dataclass(frozen=True)
class SegmentedWindowFunction:
    """A window function that can be computed per segment and then combined.

    Attributes:
        within: applies the function to a value over an ordered window.
        summary: aggregates a segment to a single value, given a value and its sort key.
        combine: merges the result within a segment with the result over the segment summaries.
        backward: whether the window is sorted in descending order.
    """

    value: Column
    within: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def previous(value: Column) -> SegmentedWindowFunction:
    """Return the previous row's value (``lag``). The value must be non-null; wrap nullable values in a struct."""
    return SegmentedWindowFunction(
        value, lambda v, window: lag(v).over(window), max_by, coalesce
    )


def following(value: Column) -> SegmentedWindowFunction:
    """Return the next row's value (``lead``). The value must be non-null; wrap nullable values in a struct."""
    return SegmentedWindowFunction(
        value, lambda v, window: lead(v).over(window), min_by, coalesce
    )


def last_before(value: Column) -> SegmentedWindowFunction:
    """Return the last non-null value in the preceding rows."""
    return SegmentedWindowFunction(
        value,
        lambda v, window: last(v, ignorenulls=True).over(_preceding_rows_frame(window)),
        lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        coalesce,
    )


def first_after(value: Column) -> SegmentedWindowFunction:
    """Return the first non-null value in the following rows."""
    return replace(
        last_before(value),
        summary=lambda v, sort_key: min_by(v, when(v.isNotNull(), sort_key)),
        backward=True,
    )


def max_before(value: Column) -> SegmentedWindowFunction:
    """Return the maximum over all preceding rows."""
    return SegmentedWindowFunction(
        value,
        lambda v, window: F.max(v).over(_preceding_rows_frame(window)),
        lambda v, _: F.max(v),
        greatest,
    )


def sum_before(value: Column) -> SegmentedWindowFunction:
    """Return the sum over all preceding rows, or zero for the first row."""
    return SegmentedWindowFunction(
        value,
        lambda v, window: F.sum(v).over(_preceding_rows_frame(window)),
        lambda v, _: F.sum(v),
        lambda in_segment, cross_segment: coalesce(in_segment, lit(0))
        + coalesce(cross_segment, lit(0)),
    )


def row_number() -> SegmentedWindowFunction:
    """Return the 1-based row number within the key."""
    row_index = sum_before(lit(1))
    return replace(
        row_index,
        combine=lambda in_segment, cross_segment: row_index.combine(
            in_segment, cross_segment
        )
        + 1,
    )


def total(value: Column) -> SegmentedWindowFunction:
    """Return the sum over all rows of the key."""
    return SegmentedWindowFunction(
        value,
        lambda v, window: F.sum(v).over(_whole(window)),
        lambda v, _: F.sum(v),
        lambda in_segment, cross_segment: coalesce(cross_segment, in_segment),
    )


def least(value: Column) -> SegmentedWindowFunction:
    """Return the minimum over all rows of the key."""
    return SegmentedWindowFunction(
        value,
        lambda v, window: F.min(v).over(_whole(window)),
        lambda v, _: F.min(v),
        F.least,
    )


@dataclass(frozen=True)
class SegmentedWindow:
    """Rows partitioned by key and ordered, with hot keys split into segments. Create with `SegmentedWindow.of`."""

    _keys: Sequence[str]
    _order: Sequence[str]
    _short: DataFrame
    _long: DataFrame | None = None
    _is_scanned: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> SegmentedWindow:
        """Partition by ``keys`` and sort by ``order_by``, which must be unique within a key. Null is a valid key.

        Hot keys are detected by sampling on a hash of ``keys`` and ``order_by``. This is cheap if
        ``df`` is a scan, a checkpoint, or an aggregate of one grouped by those same columns.
        """
        segmented = _with_segments(df, keys, order_by)
        if segmented is None:
            return cls(keys, order_by, df)
        regular_df = segmented.where("_stretch IS NULL").drop("_stretch")
        hot_df = segmented.where("_stretch IS NOT NULL")
        return cls(keys, order_by, regular_df, hot_df)

    @property
    def rows(self) -> DataFrame:
        return (
            self._short
            if self._long is None
            else self._short.unionByName(self._long.drop("_stretch"))
        )

    def where(self, condition: Column) -> SegmentedWindow:
        """Filter the rows, so that subsequent window functions see only those matching ``condition``."""
        hot_df = None if self._long is None else self._long.where(condition)
        return replace(self, _short=self._short.where(condition), _long=hot_df)

    def scan(self, **funcs: SegmentedWindowFunction) -> SegmentedWindow:
        """Add one column for each named window function."""
        regular_df = self._short.withColumns(
            {
                name: func.combine(
                    _apply_window_function(func, func.value, self._keys, self._order),
                    lit(None),
                )
                for name, func in funcs.items()
            }
        )
        hot_df = None if self._long is None else self._scan_stretches(self._long, funcs)
        return replace(self, _short=regular_df, _long=hot_df, _is_scanned=True)

    def _scan_stretches(
        self, df: DataFrame, funcs: dict[str, SegmentedWindowFunction]
    ) -> DataFrame:
        if self._is_scanned:
            # The rows are read twice below, so checkpoint to avoid recomputing all earlier window functions.
            df = checkpoint(df)
        segment_keys = [*self._keys, "_stretch"]
        summaries = df.groupBy(*segment_keys).agg(
            *(
                func.summary(func.value, struct(*self._order)).alias(name)
                for name, func in funcs.items()
            )
        )
        cross_segment_cols = (
            _apply_window_function(func, col(name), self._keys, ["_stretch"]).alias(
                name
            )
            for name, func in funcs.items()
        )
        cross_segment_df = summaries.select(
            struct(*segment_keys).alias("_place"),
            struct(*cross_segment_cols).alias("_carried"),
        )
        in_segment_cols = {
            name: _apply_window_function(func, func.value, segment_keys, self._order)
            for name, func in funcs.items()
        }
        # The broadcast has one row per segment, so at most 2 * `MOST_CUTS` rows.
        return (
            df.withColumns(in_segment_cols)
            .withColumn("_place", struct(*segment_keys))
            .join(broadcast(cross_segment_df), "_place", "left")
            .withColumns(
                {
                    name: func.combine(col(name), col("_carried")[name])
                    for name, func in funcs.items()
                }
            )
            .drop("_place", "_carried")
        )


def _apply_window_function(
    func: SegmentedWindowFunction,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> Column:
    direction = desc if func.backward else asc
    return func.within(
        value, Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    )


def _with_segments(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Add ``_stretch``, the ascending segment index for hot keys and null otherwise. Return None if no key is hot."""
    samples_per_segment = min(_SAMPLES_PER_SEGMENT, STRETCH_ROWS)
    sample_interval = STRETCH_ROWS // samples_per_segment
    key = struct(*keys).alias("_key")
    sort_key = struct(*order_by)

    def sample_by_hash(interval: int) -> DataFrame:
        return df.where(xxhash64(*keys, *order_by) % interval == 0)

    hot_keys = (
        sample_by_hash(sample_interval)
        .groupBy(*keys)
        .count()
        .where(col("count") > samples_per_segment)
    )
    sample_count = hot_keys.agg(F.sum("count")).collect()[0][0]
    if not sample_count:
        return None

    # Downsampling bounds both the list collected per key and the broadcast of all segment boundaries.
    boundary_count = sample_count // samples_per_segment
    sorted_samples = sort_array(collect_set(sort_key))
    boundaries = (
        sample_by_hash(sample_interval * ceil(boundary_count / MOST_CUTS))
        .groupBy(key)
        .agg(
            F.filter(
                sorted_samples,
                lambda _, index: (index > 0) & (index % samples_per_segment == 0),
            ).alias("_cuts")
        )
        .where(size("_cuts") > 0)
    )
    segmented = df.select("*", key).join(broadcast(boundaries), "_key", "left")
    segmented = segmented.withColumn("_stretch", when(col("_cuts").isNotNull(), 0))
    # Binary search for the number of boundaries at or before each row, unrolled to stay in whole-stage codegen.
    segment_index = col("_stretch")
    for bit in reversed(range(min(boundary_count, 2 * MOST_CUTS).bit_length())):
        reached_boundary = get("_cuts", segment_index + ((1 << bit) - 1)) <= sort_key
        segmented = segmented.withColumn(
            "_stretch", segment_index + when(reached_boundary, 1 << bit).otherwise(0)
        )
    return checkpoint(segmented.drop("_key", "_cuts"))
