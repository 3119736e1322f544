"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    from_json,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    transform,
    translate,
    when,
)

# Word separators: ASCII whitespace only, or every ASCII character except digits and lower-case letters.
WHITE_SPACE = r"\x20\x09-\x0D"
NOT_ALPHANUMERIC = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only, so that results don't depend on the Unicode version."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: Column, separators: str) -> Column:
    return regexp_extract_all(text, lit(f"[^{separators}]+"), 0)


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` only once.

    A plain alias doesn't guarantee this: the optimizer may inline its expression into a filter, or into
    a lambda, where it would be re-evaluated for every array element.
    """
    return transform(array(value), lambda x: fn(x))[0]


def array_sum(values: Column, data_type: str) -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of the SQL type ``data_type``."""
    return from_json(lit(json.dumps(value)), data_type)
