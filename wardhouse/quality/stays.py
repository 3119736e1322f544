"""Data quality checks on the dates, times and amounts of loaded stays and procedures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from wardhouse.functions.conditions import differs
from wardhouse.functions.dates import (
    date_key_to_date,
    keys_to_epoch_minutes,
    day_boundaries_between,
)
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.rows import get_first_row_per_key
from wardhouse.operators.sequences import SegmentedWindow, max_before
from wardhouse.runtime import checkpoint

# A stay open for longer than this is most likely missing its discharge message.
MAX_OPEN_STAY_DAYS = 180

_OPEN_END_SENTINEL = 1 << 62


def find_implausible_stays(stays: DataFrame, today: date) -> DataFrame:
    """Return one row per stay and failed consistency or plausibility check, named in ``issue``."""
    admission_date = date_key_to_date("admission_date_key")
    discharge_date = date_key_to_date("discharge_date_key")
    nights = day_boundaries_between(admission_date, discharge_date)
    issue_conditions = {
        "no_admission_date": admission_date.isNull(),
        "discharged_before_admission": (nights < 0)
        | (nights == 0) & expr("discharge_time_key < admission_time_key"),
        "length_disagrees_with_dates": admission_date.isNotNull()
        & differs(nights, col("length_of_stay_days")),
        "open_too_long": discharge_date.isNull()
        & (day_boundaries_between(admission_date, lit(today)) > MAX_OPEN_STAY_DAYS),
        "negative_amount": least("treatment_cost", "insurance_claim_amount") < 0,
        "claim_above_cost": col("insurance_claim_amount") > col("treatment_cost"),
    }
    issue = explode(
        array(*(when(condition, name) for name, condition in issue_conditions.items()))
    )
    return stays.select("admission_key", "admission_id", issue.alias("issue")).where(
        "issue IS NOT NULL"
    )


def find_procedures_outside_stay(procedures: DataFrame, stays: DataFrame) -> DataFrame:
    """Return procedures dated before their stay's admission or after its discharge, with the gap in minutes."""
    event_times = lookup_join(
        procedures.select(
            "procedure_key", "admission_key", _event_time_in_minutes("procedure")
        ),
        stays.select(
            "admission_key",
            _event_time_in_minutes("admission"),
            _event_time_in_minutes("discharge"),
        ),
        "admission_key",
        "inner",
    )
    minutes_early = col("admission") - col("procedure")
    minutes_late = col("procedure") - col("discharge")
    return event_times.where((minutes_early > 0) | (minutes_late > 0)).select(
        "procedure_key",
        "admission_key",
        when(minutes_early > 0, "before_admission")
        .otherwise("after_discharge")
        .alias("issue"),
        when(minutes_early > 0, minutes_early)
        .otherwise(minutes_late)
        .alias("minutes_outside"),
    )


def find_overlapping_stays(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Return discharged stays that started before an earlier stay of the same patient ended.

    Open stays are treated as unbounded intervals. A missing discharge time defaults to midnight.
    """
    discharge_time = keys_to_epoch_minutes(
        "discharge_date_key", coalesce("discharge_time_key", lit(0))
    )
    end = coalesce(discharge_time, lit(_OPEN_END_SENTINEL)).alias("end")
    intervals = stays.select(
        "admission_key",
        "patient_key",
        _event_time_in_minutes("admission").alias("start"),
        end,
    )
    patient_intervals = lookup_join(
        intervals, patients.select("patient_key", "patient_id"), "patient_key", "inner"
    )
    return _find_overlapping_intervals(
        patient_intervals,
        "patient_id",
        "admission_key",
        is_reported=col("end") < _OPEN_END_SENTINEL,
    )


def find_double_bookings(procedures: DataFrame, doctors: DataFrame) -> DataFrame:
    """Return procedures that started before an earlier procedure by the same doctor ended.

    Procedures are deduplicated by ID, keeping the first loaded. Only the earlier procedure needs a duration.
    """
    start = _event_time_in_minutes("procedure")
    intervals = procedures.select(
        "procedure_id",
        "procedure_key",
        col("performing_doctor_key").alias("doctor_key"),
        start.alias("start"),
        (start + col("duration_minutes")).alias("end"),
    )
    deduplicated = get_first_row_per_key(
        intervals, ["procedure_id"], intervals.columns[1:]
    )
    doctor_intervals = lookup_join(
        deduplicated,
        doctors.select("doctor_key", "doctor_id"),
        "doctor_key",
        "inner",
        keys_like=intervals,
    )
    return _find_overlapping_intervals(
        doctor_intervals, "doctor_id", "procedure_key", is_reported=lit(True)
    )


def _find_overlapping_intervals(
    df: DataFrame, partition_col: str, key_col: str, is_reported: Column
) -> DataFrame:
    """Return intervals (``start`` to ``end``) that start inside an earlier interval in the same partition.

    ``overlaps_key`` identifies the earlier interval that ends last. Reporting one match only needs a
    running maximum, whereas reporting all would need a pairwise comparison within large partitions.
    ``overlap_minutes`` is null if the interval's own ``end`` is null.
    """
    intervals = checkpoint(
        df.select(key_col, partition_col, "start", "end").where(
            col("start").isNotNull()
        )
    )
    scanned = SegmentedWindow.of(intervals, [partition_col], ["start", key_col]).scan(
        other=max_before(struct("end", key_col))
    )
    overlap_minutes = greatest(least("end", "other.end") - col("start"), lit(0))
    return scanned.rows.where(is_reported & (col("other.end") > col("start"))).select(
        key_col,
        partition_col,
        col(f"other.{key_col}").alias("overlaps_key"),
        when(col("end").isNotNull(), overlap_minutes).alias("overlap_minutes"),
    )


def _event_time_in_minutes(event_type: str) -> Column:
    """Convert an event's date and time keys to epoch minutes, or null if either key is null."""
    return keys_to_epoch_minutes(
        f"{event_type}_date_key", col(f"{event_type}_time_key")
    ).alias(event_type)
