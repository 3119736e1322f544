"""Sums and means with fixed result types and rounding.

Means are computed from a sum and a count because those can be rolled up after pre-aggregation,
whereas a mean cannot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullif, try_divide

from wardhouse.model import MEAN_TYPE, TOTAL_TYPE


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum, or null if there are no values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum, or zero if there are no values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def count_sum(count: Column | str) -> Column:
    """Return the sum of partial counts, or zero if there are none."""
    return coalesce(F.sum(count), lit(0))


def mean(total: Column, count: Column) -> Column:
    """Return the unrounded mean, or null if the count is zero."""
    return try_divide(total.cast("double"), count)


def truncated_mean(total: Column, count: Column) -> Column:
    """Return the mean of integers truncated toward zero, so 1 and 2 give 1."""
    return call_function("div", total, nullif(count, lit(0)))


def rounded_mean(total: Column, count: Column) -> Column:
    """Return the mean of integers to two decimal places, rounding half away from zero.

    Decimal division followed by a cast would round twice. Truncating to three decimal places
    first makes the cast the only rounding step.
    """
    thousandths = truncated_mean(total.cast("decimal(20,0)") * 1000, count)
    return (thousandths.cast("decimal(20,0)") / 1000).cast(MEAN_TYPE)
