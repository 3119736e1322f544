"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from wardhouse.llm.decontamination import find_contamination
from wardhouse.llm.expressions import typed_literal, null_to_empty
from wardhouse.llm.layout import repartition_if_small
from wardhouse.llm.license_templates import LICENSE_NAMES
from wardhouse.llm.licenses import scan_licenses
from wardhouse.llm.mixing import Source, mix_sources
from wardhouse.llm.near_duplicates import NearDuplicateFinder
from wardhouse.llm.quality import assess_quality, fit_language_profiles
from wardhouse.llm.sharding import assign_shards, shard_for_key
from wardhouse.llm.token_counts import count_tokens
from wardhouse.llm.toxicity import fit_toxicity
from wardhouse.llm.url_filter import classify_urls

NUM_SHARDS = 40

URL_RULES = (
    {"host": "org", "path": "/", "verdict": "allow"},
    {"host": "example.org", "path": "/es/", "verdict": "block"},
    {"host": "example.org", "path": "/en/1", "verdict": "block"},
    {"host": "com", "path": "/fr/", "verdict": "allow"},
    {"host": "com", "path": "/de/", "verdict": "block"},
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 5, 2 and 1 to ``sources`` in round-robin order."""
    return dict(zip(sources, cycle((5, 2, 1))))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a hash of the matched item ids."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    max_tokens: int = 512,
) -> DataFrame:
    """Return byte and token counts per document. The default tokenizer is loaded from ``$TOKENIZER_DIR``."""
    tokenizer_path = tokenizer_file or Path(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    counts_df = count_tokens(
        repartition_if_small(read_table(spark, data_dir, "documents")), tokenizer_path
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > max_tokens)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to host reputation."""
    rules = typed_literal(
        URL_RULES, "array<struct<host:string,path:string,verdict:string>>"
    )
    return classify_urls(
        read_table(spark, data_dir, "pages"), spark.range(1).select(inline(rules))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it qualifies as prose in one of the corpus languages."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    return assess_quality(docs, fit_language_profiles(docs))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its equivalence class of identical shingle sets."""
    return (
        NearDuplicateFinder(read_table(spark, data_dir, "documents"))
        .groups()
        .drop("n_rows")
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document for toxicity. Labels for a deterministic quarter of the ids are held out for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (col("score") >= threshold).cast("int")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        _concat_sorted_distinct("terms").alias("terms"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix using `rotating_weights`."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), rotating_weights
    ).usage()


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard after one more shard is added."""
    checksums_df = with_checksums(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32"
    )
    return with_shard_assignments(checksums_df, shards)


def with_checksums(docs: DataFrame) -> DataFrame:
    """Add ``size`` (text bytes plus a 16-byte record header) and ``text_crc32``. Null text is treated as empty."""
    text = null_to_empty("text")
    return docs.withColumns(
        {"size": octet_length(text).cast("long") + 16, "text_crc32": crc32(text)}
    )


def with_shard_assignments(docs: DataFrame, shards: int = NUM_SHARDS) -> DataFrame:
    """Add ``law`` (key-only sharding), ``shard``, ``slot`` and ``grown_shard`` (the assignment for ``shards + 1``)."""
    sharded_df = assign_shards(docs.withColumn("law", lit("key")), shards)
    return sharded_df.withColumn(
        "grown_shard", shard_for_key(col("doc_id"), shards + 1)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MIT, Apache and GPL mention positions, all matched labels and the best match score."""
    template_names = [template.name for template in LICENSE_NAMES]
    matches_df = scan_licenses(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    return matches_df.withColumn(
        "named", F.filter("matches", lambda match: match["name"].isin(template_names))
    ).select(
        "doc_id",
        "n_words",
        size("named").cast("long").alias("n_base"),
        array_min("named.start").cast("long").alias("first_word"),
        array_max("named.start").cast("long").alias("last_word"),
        _concat_sorted_distinct("named.label").alias("base_labels"),
        _concat_sorted_distinct("matches.label").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def _concat_sorted_distinct(array_col: str) -> Column:
    return array_join(sort_array(array_distinct(array_col)), ",")
