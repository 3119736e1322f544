"""Entity resolution: find patient ids that belong to the same person."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    lower,
    posexplode,
    right,
    when,
)

from wardhouse.functions.text import SPACE_AND_TAB, digits, empty_to_null, strip
from wardhouse.model import PATIENTS
from wardhouse.operators.graphs import connected_components
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.similarity import find_similar_pairs
from wardhouse.runtime import materialize
from wardhouse.sources.staging import get_latest_records

# Placeholders entered at registration when the real value is unknown. They must not be used for matching.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)
PLACEHOLDER_PHONE = "0000000000"


def near_duplicates(staged_df: DataFrame) -> DataFrame:
    """Return id pairs whose latest records share a birth date and zip code, with full names within edit distance 2."""
    first_name, last_name, zip_code = (
        empty_to_null(strip(column, SPACE_AND_TAB))
        for column in ("first_name", "last_name", "zip_code")
    )
    full_name = lower(concat(first_name, lit(" "), last_name))
    eligible_df = get_latest_records(staged_df, PATIENTS).where(
        (col("date_of_birth") != PLACEHOLDER_BIRTH_DATE)
        & zip_code.isNotNull()
        & full_name.isNotNull()
    )
    records_df = eligible_df.select(
        col("patient_id").alias("id"),
        concat_ws(" ", "date_of_birth", zip_code).alias("block"),
        full_name.alias("text"),
    )
    return find_similar_pairs(records_df).toDF(
        "patient_id_a", "patient_id_b", "name_distance"
    )


def resolve_identities(staged_df: DataFrame) -> DataFrame:
    """Cluster patient ids by person, returning each id with its cluster's minimum id and size.

    Ids are linked transitively when their rows share a birth date and either a phone number or an email.
    Each id is connected only to the minimum id with the same match key, so the number of edges
    per key is linear rather than quadratic in the number of ids.
    """
    patients_df = staged_df.where("patient_id IS NOT NULL")
    match_keys_df = materialize(_extract_match_keys(patients_df), "traits")
    join_keys = ["date_of_birth", "kind", "value"]
    shared_keys_df = (
        match_keys_df.groupBy(*join_keys)
        .agg(F.min("node").alias("other"), count("*").alias("ids"))
        .where("ids > 1")
    )
    members_df = connected_components(
        lookup_join(match_keys_df, shared_keys_df, join_keys, "inner").select(
            "node", "other"
        )
    )

    sizes_df = members_df.groupBy("component").agg((count("*") + 1).alias("size"))
    clusters_df = lookup_join(members_df, sizes_df, "component").unionByName(
        sizes_df.withColumn("node", col("component"))
    )
    ids_df = patients_df.select("patient_id").distinct()
    return ids_df.join(
        clusters_df.withColumnRenamed("node", "patient_id"), "patient_id", "left"
    ).select(
        "patient_id",
        coalesce("component", "patient_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def _extract_match_keys(df: DataFrame) -> DataFrame:
    """Return each id's distinct phone numbers (last ten digits) and emails, with the birth date from the same row."""
    phone_digits = right(digits("phone"), lit(len(PLACEHOLDER_PHONE)))
    phone = when(
        (length(phone_digits) == len(PLACEHOLDER_PHONE))
        & (phone_digits != PLACEHOLDER_PHONE),
        phone_digits,
    )
    email = empty_to_null(lower(strip("email", SPACE_AND_TAB)))
    match_keys_df = df.where(col("date_of_birth") != PLACEHOLDER_BIRTH_DATE).select(
        col("patient_id").alias("node"),
        "date_of_birth",
        posexplode(array(phone, email)).alias("kind", "value"),
    )
    return match_keys_df.where("value IS NOT NULL").distinct()
