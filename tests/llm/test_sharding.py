"""Tests for jump consistent hashing against the published algorithm, and for sharding invariants."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.building import create_df, values
from tests.llm.corpus import documents, with_conflicting_columns
from wardhouse.llm.sharding import assign_shards, jump_hash, rows_to_move, write_shards


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(1)
    shard_counts = (1, 2, 40, 1_000, 2**31 - 1)
    keys = sorted(
        [
            0,
            1,
            -1,
            2**63 - 1,
            -(2**63),
            2**32 - 1,
            *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
        ]
    )
    keys_df = create_df(spark, "key long", *((key,) for key in keys))
    actual = values(
        keys_df.select(
            "key", *(jump_hash(col("key"), num_shards) for num_shards in shard_counts)
        )
    )
    assert actual == [
        (key, *(reference_jump_hash(key, num_shards) for num_shards in shard_counts))
        for key in keys
    ]
    with pytest.raises(ValueError):
        jump_hash(col("key"), 0)


def test_adding_shards_moves_proportional_share_of_rows_to_new_shards_only(spark):
    moved_rows = values(rows_to_move(spark.range(10_000), 8, 10, key="id"), "new_shard")
    assert set(moved_rows) == {(8,), (9,)} and len(moved_rows) == pytest.approx(
        2_000, rel=0.1
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    edge_cases = [
        (None, None),
        (None, ""),
        (7, "long " * 100_000),
        (7, "twice"),
        (7, "twice"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, *edge_cases, *((doc_id, "a") for doc_id in range(4_000)))
    )
    sharded_df = assign_shards(docs_df, 4)
    assignments = values(sharded_df, "shard", "slot", "doc_id", "text")
    sizes = Counter(shard for shard, *_ in assignments)

    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(4) for slot in range(sizes[shard])
    ]
    assert len(assignments) == 4_005 and max(sizes.values()) < 1_100
    assert len({(shard, doc_id) for shard, _, doc_id, _ in assignments}) == 4_001
    assert sharded_df.columns == [*docs_df.drop("shard").columns, "shard", "slot"]
    assert (
        values(
            assign_shards(docs_df.repartition(3), 4), "shard", "slot", "doc_id", "text"
        )
        == assignments
    )


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(spark.range(200), 3, key="id")
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=50)
    assert values(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == values(sharded_df)
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 6


def test_assign_shards_handles_empty_input(spark):
    assert assign_shards(documents(spark), 40).collect() == []
