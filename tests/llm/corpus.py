"""Synthetic text generators and helpers for the corpus tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row digest found words size lot shard start stretch identity counts scores chunk stays n_words".split()

_COMMON_WORDS = "the of and to in a is that it for was on with as by at".split()
_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu we".split()


def generate_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=4)) for _ in range(num_words)]


def generate_prose(num_words: int, seed: int, common: list[str] = _COMMON_WORDS) -> str:
    """Generate sentences of synthetic words, replacing about a third with stop words from ``common``."""
    rng = random.Random(seed)
    words = [
        rng.choice(common) if rng.random() < 0.35 else word
        for word in generate_words(num_words, seed + 1)
    ]
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def documents(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, *rows)


def create_numbered_docs(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, *enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def extract_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
