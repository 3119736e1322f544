"""The hospital's fixed buckets for age, hour of day and length of stay."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from wardhouse.model import SCORE_TYPE

# Each bucket is (exclusive upper bound, label).
AGE_GROUPS = ((18, "Under 18"), (31, "18-30"), (51, "31-50"), (71, "51-70"))
OLDEST_AGE_GROUP = "70+"
SATISFACTION_BY_MEAN_STAY = ((3, Decimal("4.5")), (7, Decimal("4.2")))
LOWEST_SATISFACTION = Decimal("3.8")
SHIFTS = ((7, "Night"), (15, "Day"), (23, "Evening"), (24, "Night"))
PARTS_OF_DAY = ((6, "Night"), (12, "Morning"), (18, "Afternoon"), (24, "Evening"))


def bucketize(
    value: Column, buckets: Sequence[tuple[int, object]], default: object = None
) -> Column:
    """Return the label of the first bucket whose bound exceeds ``value``, or ``default`` if null or unmatched."""
    return coalesce(
        *(when(value < bound, lit(label)) for bound, label in buckets), lit(default)
    )


def age_group(age: Column) -> Column:
    """Return the demographic age group. Null ages fall into the oldest group."""
    return bucketize(age, AGE_GROUPS, OLDEST_AGE_GROUP)


def satisfaction_score(mean_stay: Column) -> Column:
    """Return a proxy satisfaction score, since no feed provides patient feedback. Shorter stays score higher."""
    return bucketize(mean_stay, SATISFACTION_BY_MEAN_STAY, LOWEST_SATISFACTION).cast(
        SCORE_TYPE
    )


def shift_name(hour: Column) -> Column:
    """Return the staff shift for an hour of the day."""
    return bucketize(hour, SHIFTS)


def part_of_day(hour: Column) -> Column:
    """Label an hour as Night, Morning, Afternoon or Evening."""
    return bucketize(hour, PARTS_OF_DAY)
