"""Reports on patient demographics, episodes of care and readmissions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    posexplode,
    unix_date,
    when,
    xxhash64,
)

from wardhouse.functions.bands import age_group
from wardhouse.functions.dates import (
    age_in_year,
    date_key_to_date,
    date_key_to_month_start,
    month_start,
)
from wardhouse.functions.measures import mean, money_sum
from wardhouse.model import Table
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.rows import get_last_row_per_key
from wardhouse.reports.star import with_patient_and_department

READMISSION_DAYS = 30

PATIENT_SKETCHES = Table(
    "patient_sketches",
    {
        "department": "string",
        "metric_month": "date",
        "total_admissions": "bigint",
        "patients": "binary",
    },
)

# 2^15 registers give a standard error of 0.6% in 16 KB per sketch.
_SKETCH_BITS = 15

_DEMOGRAPHIC_COLUMNS = ("gender", "date_of_birth", "state", "insurance_provider")


def summarize_demographics(
    patients: DataFrame, stays: DataFrame, as_of: date
) -> DataFrame:
    """Summarize patients, stays and average cost by gender, age group, state and insurer (current versions only).

    A stay references the patient version it was loaded with, so it is excluded once that version expires.
    """
    current_patients = patients.where("is_current").select(
        "patient_key", *_DEMOGRAPHIC_COLUMNS
    )
    return _aggregate_by_demographics(
        current_patients.join(_aggregate_stays_by_patient(stays), "patient_key"), as_of
    )


def summarize_demographics_across_versions(
    patients: DataFrame, stays: DataFrame, as_of: date
) -> DataFrame:
    """Like `summarize_demographics`, but attribute all of a patient's stays to their latest version."""
    versions = patients.join(_aggregate_stays_by_patient(stays), "patient_key", "left")
    latest_versions = get_last_row_per_key(
        versions,
        ["patient_id"],
        ["effective_start_date", "patient_key", *_DEMOGRAPHIC_COLUMNS],
        **{name: F.sum(name) for name in ("stays", "cost", "billed")},
    )
    return _aggregate_by_demographics(latest_versions.where("stays > 0"), as_of)


def _aggregate_stays_by_patient(stays: DataFrame) -> DataFrame:
    return stays.groupBy("patient_key").agg(
        count("*").alias("stays"),
        F.sum("treatment_cost").alias("cost"),
        count("treatment_cost").alias("billed"),
    )


def _aggregate_by_demographics(patients: DataFrame, as_of: date) -> DataFrame:
    """Aggregate by demographic group. Expects one row per patient, which avoids a distinct count."""
    age_band = age_group(age_in_year("date_of_birth", as_of)).alias("age_group")
    return patients.groupBy("gender", age_band, "state", "insurance_provider").agg(
        count("*").alias("patient_count"),
        F.sum("stays").alias("total_admissions"),
        mean(F.sum("cost"), F.sum("billed")).alias("avg_treatment_cost"),
    )


def deduplicate_stays(stays: DataFrame, *columns: str) -> DataFrame:
    """Return ``admission_key`` and ``columns`` from the last loaded row for each ``admission_id``."""
    return get_last_row_per_key(
        stays, ["admission_id"], ["admission_key", *columns]
    ).drop("admission_id")


def compute_readmission_rates(
    stays: DataFrame, patients: DataFrame, doctors: DataFrame, observed_until: date
) -> DataFrame:
    """Compute the share of discharges followed by an admission 1 to 30 days later, per department and month.

    Discharges without a full 30-day follow-up period are excluded. Events are pre-aggregated
    by patient, day and department to bound the size of each patient's window partition.
    """
    deduplicated = deduplicate_stays(
        stays, "patient_key", "doctor_key", "admission_date_key", "discharge_date_key"
    )
    enriched_stays = with_patient_and_department(
        deduplicated, patients, doctors, keys_like=stays
    )
    enriched_stays = enriched_stays.where(
        "patient_id IS NOT NULL AND admission_date_key IS NOT NULL"
    )
    admission_date = date_key_to_date("admission_date_key")
    discharge_date = date_key_to_date("discharge_date_key")
    is_eligible = discharge_date.between(
        admission_date, lit(observed_until - timedelta(days=READMISSION_DAYS))
    )
    events = enriched_stays.select(
        "patient_id",
        "department",
        posexplode(array(admission_date, when(is_eligible, discharge_date))).alias(
            "nth", "day"
        ),
    )
    is_discharge = col("nth") == 1
    daily_events = (
        events.where("day IS NOT NULL")
        .groupBy(
            "patient_id",
            "day",
            when(is_discharge, col("department")).alias("department"),
        )
        .agg(
            bool_or(~is_discharge).alias("admitted"),
            count_if(is_discharge).alias("discharges"),
        )
    )
    descending_window = Window.partitionBy("patient_id").orderBy(
        unix_date("day").desc()
    )
    lookahead_window = descending_window.rangeBetween(Window.unboundedPreceding, -1)
    daily_events = daily_events.withColumn(
        "next_admission",
        F.min(when(col("admitted"), col("day"))).over(lookahead_window),
    )
    readmissions = when(
        datediff("next_admission", "day") <= READMISSION_DAYS, col("discharges")
    ).otherwise(0)
    return (
        daily_events.where("discharges > 0")
        .groupBy("department", month_start("day").alias("discharge_month"))
        .agg(
            F.sum("discharges").alias("discharges"),
            F.sum(readmissions).alias("readmitted"),
            mean(F.sum(readmissions), F.sum("discharges")).alias("readmission_rate"),
        )
    )


def build_care_episodes(
    stays: DataFrame, patients: DataFrame, open_until: date
) -> DataFrame:
    """Merge each patient's overlapping and adjacent stays into episodes. Open stays end at ``open_until``.

    Stays are pre-aggregated by admission date, so a patient's window partition has at most one row per day.
    """
    admission_date = date_key_to_date("admission_date_key")
    end_date = greatest(
        coalesce(date_key_to_date("discharge_date_key"), lit(open_until)),
        admission_date,
    )
    dated_stays = stays.where("admission_date_key IS NOT NULL").select(
        "admission_key",
        "patient_key",
        "admission_date_key",
        "discharge_date_key",
        "treatment_cost",
    )
    daily_stays = (
        lookup_join(
            dated_stays,
            patients.select("patient_key", "patient_id"),
            "patient_key",
            "inner",
        )
        .groupBy("patient_id", admission_date.alias("day"))
        .agg(
            F.max(end_date).alias("ended"),
            count("*").alias("stays"),
            F.sum("treatment_cost").alias("cost"),
            bool_or(isnull("discharge_date_key")).alias("open"),
        )
    )
    window = Window.partitionBy("patient_id").orderBy("day")
    max_previous_end = F.max("ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_episode_start = when(datediff("day", max_previous_end) <= 1, None).otherwise(
        col("day")
    )
    return (
        daily_stays.withColumn("starts", new_episode_start)
        .withColumn("episode_start", F.max("starts").over(window))
        .groupBy("patient_id", "episode_start")
        .agg(
            F.max("ended").alias("episode_end"),
            F.sum("stays").alias("stays"),
            money_sum("cost").alias("total_cost"),
            bool_or("open").alias("still_open"),
        )
    )


def patient_sketches(
    stays: DataFrame, patients: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Compute the stay count and a HyperLogLog sketch of patient IDs per department and month."""
    dated_stays = stays.where("admission_date_key IS NOT NULL")
    dated_stays = dated_stays.select(
        "admission_key", "patient_key", "doctor_key", "admission_date_key"
    )
    return (
        with_patient_and_department(dated_stays, patients, doctors)
        .where("patient_id IS NOT NULL")
        .groupBy(
            "department",
            date_key_to_month_start("admission_date_key").alias("metric_month"),
        )
        .agg(
            count("*").alias("total_admissions"),
            hll_sketch_agg(xxhash64("patient_id"), _SKETCH_BITS).alias("patients"),
        )
    )


def estimate_unique_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per department and month, per department and overall from `patient_sketches`."""
    level = (
        when(grouping("department") == 1, "total")
        .when(grouping("metric_month") == 1, "department")
        .otherwise("month")
    )
    estimates = sketches.rollup("department", "metric_month").agg(
        level.alias("level"),
        F.sum("total_admissions").alias("total_admissions"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("unique_patients"),
    )
    return estimates.select(
        "level", "department", "metric_month", "total_admissions", "unique_patients"
    )
