"""Type 2 slowly changing dimensions (SCD2), with one row per version of an entity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    least,
    lit,
    lower,
    struct,
    when,
)

from wardhouse.functions.conditions import any_of, differs
from wardhouse.functions.dates import timestamp_literal, second_before
from wardhouse.functions.text import SPACE_AND_TAB, strip
from wardhouse.operators import sequences
from wardhouse.operators.graphs import find_reachable_nodes
from wardhouse.operators.rows import union_all, update_from
from wardhouse.operators.sequences import SegmentedWindow
from wardhouse.runtime import checkpoint, materialize

START = "effective_start_date"
END = "effective_end_date"


@dataclass(frozen=True)
class ChangeRule:
    """Change detection settings. With no tracked columns, the dimension only gains new business keys.

    Attributes:
        null_safe: also detect changes to or from null, which are ignored by default.
        ignore_case: ignore differences in case and in leading or trailing spaces and tabs.
    """

    columns: tuple[str, ...] = ()
    null_safe: bool = False
    ignore_case: bool = False

    def comparable(self, name: str) -> Column:
        """Normalize the column so that ``!=`` detects a change under this rule."""
        value = (
            lower(strip(col(name).cast("string"), SPACE_AND_TAB))
            if self.ignore_case
            else col(name)
        )
        return struct(value.alias("value")) if self.null_safe else value


def find_new_or_changed_rows(
    latest: DataFrame, dimension: DataFrame, business_key: str, rule: ChangeRule
) -> DataFrame:
    """Return the rows of ``latest`` (one per business key) that are new or differ from a current version.

    ``is_change`` is true for changed rows and false for new ones. A corrupt dimension may have many
    current versions per key. A value differs from at least one of them if and only if it differs
    from their minimum or maximum, so the dimension is aggregated to one row per key before the join.
    """
    min_max_aggs, change_conditions = [], []
    for name in rule.columns:
        value = rule.comparable(name)
        current = when(col("is_current"), value)
        min_max_aggs += [
            F.min(current).alias(f"_least_{name}"),
            F.max(current).alias(f"_greatest_{name}"),
        ]
        change_conditions += [
            value != col(f"_least_{name}"),
            value != col(f"_greatest_{name}"),
        ]
    existing = dimension.groupBy(business_key).agg(
        count("*").alias("_versions"), *min_max_aggs
    )
    key_exists = col("_versions").isNotNull()
    joined = latest.join(existing, business_key, "left")
    return joined.where(~key_exists | any_of(change_conditions)).select(
        *latest.columns, key_exists.alias("is_change")
    )


def open_versions(df: DataFrame, run_time: datetime) -> DataFrame:
    """Mark each row as the current version, effective from ``run_time``."""
    now = timestamp_literal(run_time)
    return df.withColumns(
        {
            START: now,
            END: lit(None),
            "is_current": lit(True),
            "created_date": now,
            "updated_date": now,
        }
    )


def expire_versions(
    current: DataFrame, changed: DataFrame, business_key: str, run_time: datetime
) -> DataFrame:
    """Expire the ``current`` versions of the keys in ``changed`` one second before ``run_time``; keep the rest."""
    now = timestamp_literal(run_time)
    updates = changed.select(
        business_key,
        second_before(now).alias(END),
        lit(False).alias("is_current"),
        now.alias("updated_date"),
    )
    return update_from(current, updates, business_key)


def build_validity_columns(start: Column, next_start: Column) -> list[Column]:
    """Build a version's effective start, effective end and current flag, given the next version's start."""
    return [
        start.alias(START),
        second_before(next_start).alias(END),
        next_start.isNull().alias("is_current"),
    ]


def build_versions_null_safe(
    snapshots: DataFrame, business_key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build numbered versions from one snapshot per business key and timestamp.

    A snapshot opens a version if any tracked column differs from the previous snapshot, including
    changes to or from null.
    """
    values = struct(*tracked_cols)
    version_starts = (
        SegmentedWindow.of(snapshots, [business_key], [time_col])
        .scan(_values_before=sequences.previous(values))
        .where(differs(values, col("_values_before")))
    )
    return _build_version_rows(version_starts, snapshots.columns, time_col)


def build_versions_ignoring_nulls(
    snapshots: DataFrame, business_key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build the versions that loading each snapshot in turn would produce, given one per business key and timestamp.

    A snapshot opens a version if a tracked value differs from the open version's and both are
    non-null, so each decision depends on the previous one. To avoid processing a key's snapshots
    sequentially in one task, each snapshot is linked to the one that would replace it, and the
    versions are the path from the key's first snapshot. A snapshot that no earlier link skips is
    guaranteed to be on that path, so only the few remaining ones need a reachability search.
    """
    linked = checkpoint(
        _link_to_replacements(snapshots, business_key, time_col, tracked_cols)
    )
    linked = linked.withColumn(
        "node", struct(business_key, col(time_col).alias("time"))
    )
    confirmed = linked.where("_certain")
    candidates = linked.where("NOT _certain")
    edges = linked.select(
        "node",
        "_certain",
        struct(business_key, col("_replaced_at").alias("time")).alias("next"),
    )
    edges = materialize(
        edges.join(candidates.select(col("node").alias("next")), "next", "left_semi"),
        "links",
    )
    reachable = find_reachable_nodes(
        edges.where("_certain").select("node"), edges.select("node", "next")
    )
    version_starts = confirmed.unionByName(
        candidates.join(reachable, "node", "left_semi")
    )
    return _build_version_rows(
        SegmentedWindow.of(version_starts, [business_key], [time_col]),
        snapshots.columns,
        time_col,
    )


def _link_to_replacements(
    snapshots: DataFrame, business_key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the snapshots that could open a version, with ``_replaced_at`` and ``_certain`` added.

    A value is superseded by the next snapshot in which that column changes, that is, differs from
    its last non-null value. A snapshot in which no column changes cannot replace a version.
    """
    timestamp = col(time_col)
    change_conditions = {
        name: col(name) != col(f"_last_{name}") for name in tracked_cols
    }
    next_change_times = [
        when(col(name).isNotNull(), col(f"_next_turn_{name}")) for name in tracked_cols
    ]
    replaced_at = least(*next_change_times, timestamp_literal(datetime.max))
    linked = (
        SegmentedWindow.of(snapshots, [business_key], [time_col])
        .scan(
            _time_before=sequences.previous(timestamp),
            **{
                f"_last_{name}": sequences.last_before(col(name))
                for name in tracked_cols
            },
        )
        .where(isnull("_time_before") | any_of(change_conditions.values()))
        .scan(
            **{
                f"_next_turn_{name}": sequences.first_after(when(changed, timestamp))
                for name, changed in change_conditions.items()
            }
        )
        .scan(_furthest_link=sequences.max_before(replaced_at))
    )
    is_confirmed = coalesce(col("_furthest_link") <= timestamp, lit(True))
    return linked.rows.select(
        *snapshots.columns,
        replaced_at.alias("_replaced_at"),
        is_confirmed.alias("_certain"),
    )


def _build_version_rows(
    version_starts: SegmentedWindow, columns: Sequence[str], time_col: str
) -> DataFrame:
    numbered = version_starts.scan(
        _number=sequences.row_number(), _next_start=sequences.following(col(time_col))
    )
    return numbered.rows.select(
        *(name for name in columns if name != time_col),
        col("_number").cast("int").alias("version_number"),
        *build_validity_columns(col(time_col), col("_next_start")),
    )


def lookup_version_as_of(
    events: DataFrame,
    versions: DataFrame,
    business_key: str,
    event_key: str,
    surrogate_key: str,
) -> DataFrame:
    """Look up the version in effect for each event's business key at its ``time`` (an as-of join).

    Selects the latest version starting at or before that time, or the earliest version if the time
    is null or precedes them all. ``versions`` must have one row per business key and start. Events
    and versions are unioned and ordered per key, so the cost is their sum rather than their product.
    Returns ``event_key`` and the columns of ``versions`` other than the business key and start,
    which are null if the key has no version.
    """
    attribute_cols = [
        name for name in versions.columns if name not in (business_key, START)
    ]
    timeline = union_all(
        [
            versions.select(
                business_key,
                col(START).alias("time"),
                lit(False).alias("_is_event"),
                col(surrogate_key).alias(event_key),
                struct(START, *attribute_cols).alias("_version"),
            ),
            events.select(
                business_key, "time", lit(True).alias("_is_event"), event_key
            ),
        ]
    )
    version = col("_version")
    windowed = SegmentedWindow.of(
        checkpoint(timeline), [business_key], ["time", "_is_event", event_key]
    ).scan(_latest=sequences.last_before(version), _first=sequences.least(version))
    matched = coalesce("_latest", "_first")
    return windowed.rows.where("_is_event").select(
        event_key, *(matched[name].alias(name) for name in attribute_cols)
    )
