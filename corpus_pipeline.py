"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Results are
written to the shared checkpoint directory, so executor loss never triggers recomputation of earlier stages.
All stages except the last preserve the input columns, including extra ones. Empty input yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wardhouse.llm.decontamination import drop_contaminated
from wardhouse.llm.jobs import (
    read_table,
    rotating_weights,
    with_checksums,
    with_shard_assignments,
)
from wardhouse.llm.layout import repartition_if_small
from wardhouse.llm.mixing import mix_sources
from wardhouse.llm.near_duplicates import drop_near_duplicates
from wardhouse.llm.quality import fit_language_profiles, filter_by_quality
from wardhouse.llm.sharding import write_shards
from wardhouse.runtime import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, repetitive or matches no corpus language profile.

    Each row is evaluated on its own text and language, so duplicate rows are all kept or all dropped.
    """
    docs = repartition_if_small(docs)
    return filter_by_quality(docs, fit_language_profiles(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per group of exact or near duplicates.

    Rows with a null ID or no words never match other rows and are always kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the ``benchmark`` table. Null and empty texts are kept.

    Each row is evaluated on its text alone, so duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents to match the source weights, using each document up to three times.

    Upsampled copies keep their ID. A null source or ID is treated as a regular value, duplicate rows are
    sampled together, and documents with no words are dropped.
    """
    return mix_sources(docs, rotating_weights).documents()


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add size, checksum, shard and slot columns, overwriting any existing columns with the same names.

    Rows with the same ID (including null) are assigned to distinct slots in the same shard.
    """
    return with_shard_assignments(with_checksums(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    write_shards(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
