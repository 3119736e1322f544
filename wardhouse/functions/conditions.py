"""Multi-column predicates."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnull, lit


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true, otherwise false. A null condition counts as false."""
    return coalesce(reduce(operator.or_, conditions, lit(False)), lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Return true if any of the columns is null."""
    return reduce(operator.or_, (isnull(name) for name in columns))


def differs(left: Column, right: Column) -> Column:
    """Test for null-safe inequality: null differs from any non-null value but equals null."""
    return ~left.eqNullSafe(right)
