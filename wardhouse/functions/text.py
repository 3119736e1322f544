"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, nullif, regexp_replace, rtrim

SPACE_AND_TAB = " \t"
WHITE_SPACE = " \t\r\n"


def strip(text: Column | str, characters: str = WHITE_SPACE) -> Column:
    """Remove leading and trailing ``characters``."""
    return btrim(text, lit(characters))


def digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def normalize_for_comparison(text: Column | str) -> Column:
    """Lowercase text and trim trailing spaces to match a case-insensitive database collation."""
    return lower(rtrim(text))
