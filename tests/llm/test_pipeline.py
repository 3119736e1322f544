"""End-to-end tests for the five-stage pipeline, using synthetic documents with known defects."""

from collections import Counter

import corpus_pipeline
from tests.building import create_df
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns


def write_tables(spark, output_dir, docs, *benchmark_texts):
    docs.write.parquet(str(output_dir / "documents.parquet"))
    create_df(
        spark, "item_id long, text string", *enumerate(benchmark_texts)
    ).write.parquet(str(output_dir / "benchmark.parquet"))
    return str(output_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    benchmark_text = generate_prose(30, seed=900)
    sources = ["big"] * 36 + ["a small one"] * 4
    clean_rows = [
        (doc_id, generate_prose(120, seed=2 * doc_id), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    bad_rows = [
        (None, None),
        (100, "Too short.", "en", "big"),
        (101, " | ".join(generate_prose(120, seed=500).split()), None, None),
        clean_rows[0],
        (102, clean_rows[1][1], "en", "big"),
        (103, clean_rows[2][1] + " And more.", "en", "a small one"),
        (104, f"{generate_prose(120, seed=600)} {benchmark_text}", "en", "a small one"),
    ]
    docs = with_conflicting_columns(documents(spark, *clean_rows, *bad_rows))
    rows = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, docs, benchmark_text)
    ).collect()

    assert {(row.doc_id, row.text, row.lang, row.source) for row in rows} <= set(
        clean_rows
    )
    assert Counter(row.source for row in rows) == {"a small one": 12, "big": 28}
    shard_sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }
    assert all(row.grown_shard in (row.shard, 40) and row.lot == "lot" for row in rows)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, documents(spark))
        ).collect()
        == []
    )
