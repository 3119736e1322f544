"""Star schema joins shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, lit

from wardhouse.operators.joins import lookup_join, star_join


def with_procedure_totals(stays: DataFrame, procedures: DataFrame) -> DataFrame:
    """Add each stay's procedure count (``procedures``) and total ``procedure_cost``.

    Procedures are pre-aggregated per stay, so the join is one-to-one even if they are heavily
    skewed toward a catch-all stay.
    """
    totals = procedures.groupBy("admission_key").agg(
        count("*").alias("procedures"), F.sum("cost").alias("procedure_cost")
    )
    return stays.join(totals, "admission_key", "left").withColumn(
        "procedures", coalesce("procedures", lit(0))
    )


def stay_weight(once_per_stay: bool) -> Column:
    """Return the aggregation weight for a row of `with_procedure_totals`.

    The hospital's existing reports count a stay once per procedure, or once if it has none.
    The weight reproduces those figures without the join fan-out.
    """
    return lit(1).cast("long") if once_per_stay else greatest("procedures", lit(1))


def get_doctor_departments(doctors: DataFrame, current_only: bool = False) -> DataFrame:
    """Return ``doctor_key`` and ``department`` for all doctor versions, or only the current ones."""
    return (doctors.where("is_current") if current_only else doctors).select(
        "doctor_key", "department"
    )


def with_department(
    df: DataFrame, doctors: DataFrame, how: str = "left", current_only: bool = False
) -> DataFrame:
    """Add ``department`` from the doctor version referenced by ``doctor_key``. An inner join drops unmatched rows."""
    return lookup_join(
        df, get_doctor_departments(doctors, current_only), "doctor_key", how
    )


def with_patient_and_department(
    stays: DataFrame,
    patients: DataFrame,
    doctors: DataFrame,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``patient_id`` and ``department`` from the referenced versions, current or expired; null if unmatched."""
    dimensions = {
        "patient_key": patients.select("patient_key", "patient_id"),
        "doctor_key": get_doctor_departments(doctors),
    }
    return star_join(stays, dimensions, keys_like=keys_like)
