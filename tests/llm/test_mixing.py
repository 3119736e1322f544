"""Tests for source mixing: per-source targets, the splitting tree and the sampled output."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.building import values
from tests.llm.corpus import documents, with_conflicting_columns
from wardhouse.llm.jobs import rotating_weights
from wardhouse.llm.mixing import (
    MixConfig,
    SplittingTree,
    compute_capped_targets,
    mix_sources,
)


def test_redistributes_excess_until_no_source_exceeds_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "empty": 0, "unwanted": 0}
    weights = {"a": 5, "b": 2, "c": 1, "empty": 9}
    assert compute_capped_targets(sizes, weights, MixConfig()) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "empty": 0,
        "unwanted": 0,
    }


def test_shard_samples_are_disjoint_balanced_and_meet_quotas():
    config = MixConfig(block_words=10, shard_words=300)
    tree = SplittingTree.of(
        [1_000, 0, 95, 5_000],
        [Fraction(target) for target in (2_500, 0, 285, 1_234)],
        config,
    )
    shard_ids = pa.record_batch({"id": np.arange(tree.shards)})
    samples = [
        tuple(sample.values())
        for batch in tree.draw([shard_ids])
        for sample in batch.to_pylist()
    ]

    blocks_by_epoch = {0: (100, 100, 50), 2: (10, 10, 10), 3: (124,)}
    expected = [
        (source, block, epoch)
        for source, counts in blocks_by_epoch.items()
        for epoch, count in enumerate(counts)
        for block in range(count)
    ]
    assert sorted(sample[:3] for sample in samples) == sorted(expected)
    assert tree.shards == 14 and set(
        Counter(sample[3] for sample in samples).values()
    ) == {28, 29}


def test_source_block_count_per_shard_is_hypergeometric():
    quotas = np.array([300, 700])
    block_counts = [
        SplittingTree(quotas, quotas, 1, 10, seed).share_of(3)[1][0]
        for seed in range(1_500)
    ]
    assert np.mean(block_counts) == pytest.approx(30, abs=0.4)
    assert np.var(block_counts) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.12)


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(4)
    sources = ["hot"] * 20 + ["B", "a", "é", None]
    rows = [
        (doc_id, "word " * rng.randrange(40), None, rng.choice(sources))
        for doc_id in range(900)
    ]
    docs = documents(spark, *rows)
    config = MixConfig(block_words=64, shard_words=2_000)
    usage = mix_sources(docs, rotating_weights, config).usage().collect()

    targets = {row.source: row.target for row in usage}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in usage))
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) <= 20
        )
    assert all(row.taken in range(0, 3 * row.size + 1, row.size or 1) for row in usage)

    repartitioned_mix = mix_sources(docs.repartition(5), rotating_weights, config)
    shard_rows = values(repartitioned_mix.shards(), "shard", "position", "row.doc_id")
    assert Counter(doc_id for *_, doc_id in shard_rows) == {
        row.doc_id: row.taken // row.size for row in usage if row.taken
    }
    shard_sizes = Counter(shard for shard, *_ in shard_rows)
    assert [row[:2] for row in shard_rows] == [
        (shard, position)
        for shard in range(9)
        for position in range(shard_sizes[shard])
    ]


def test_edge_case_rows_are_counted_and_upsampled_intact(spark):
    long_text = "word " * 100_000
    rows = [
        (None, None),
        (1, ""),
        (None, "a b"),
        (2, "c"),
        (2, "c"),
        (3, long_text),
        (4, "d", None, "unweighted"),
    ]
    docs = with_conflicting_columns(documents(spark, *rows))
    mix = mix_sources(docs, {None: 1.0}, MixConfig(total_share=5, max_epochs=2))
    sampled_word_counts = values(mix.usage(), "doc_id", "taken")
    assert sampled_word_counts == [
        (None, 0),
        (None, 4),
        (1, 0),
        (2, 2),
        (2, 2),
        (3, 200_000),
        (4, 0),
    ]
    sampled_df = mix.documents()
    assert sampled_df.columns == docs.columns
    assert (
        values(sampled_df, "doc_id", "text")
        == [(None, "a b")] * 2 + [(2, "c")] * 4 + [(3, long_text)] * 2
    )


def test_empty_table(spark):
    mix = mix_sources(documents(spark), rotating_weights)
    assert mix.usage().collect() == mix.documents().collect() == []
