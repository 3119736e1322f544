"""Assign rows to shards by key with jump consistent hashing, so adding shards moves as few rows as possible.

Based on Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from wardhouse.llm.layout import with_start_offsets

# Multiplier of the algorithm's linear congruential generator (LCG).
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = (1 << 32) - 1

# A key always needs fewer jumps than there are shards, about ln(n_shards) on average. The probability
# of reaching this limit is below 1e-50 for any shard count.
_MAX_JUMPS = 128


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard for a 64-bit key. Adding a shard only moves keys into the new shard."""
    if not 0 < n_shards < 1 << 31:
        raise ValueError(f"There can't be {n_shards} shards")

    def make_state(high: Column, low: Column, shard: Column, is_done: Column) -> Column:
        return struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            is_done.alias("settled"),
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_random(state["high"], state["low"])
        next_shard = floor(
            (state["shard"] + 1) * (float(1 << 31) / (shiftright(high, 1) + 1))
        )
        next_state = make_state(high, low, next_shard, lit(False))
        final_state = make_state(state["high"], state["low"], state["shard"], lit(True))
        return (
            when(state["settled"], state)
            .when(next_shard < n_shards, next_state)
            .otherwise(final_state)
        )

    initial_state = make_state(
        shiftrightunsigned(key, 32),
        key.bitwiseAND(_LOW_32_MASK),
        lit(0).cast("long"),
        lit(False),
    )
    return aggregate(
        array_repeat(lit(0), min(n_shards, _MAX_JUMPS)), initial_state, jump
    )["shard"].cast("int")


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``state * _LCG_MULTIPLIER + 1`` modulo 2 ** 64 on 32-bit halves to avoid ANSI overflow errors."""
    # Making the multiplier's low half negative keeps every product below within a signed 64-bit integer.
    multiplier_high = (_LCG_MULTIPLIER >> 32) + 1
    multiplier_low = (_LCG_MULTIPLIER & _LOW_32_MASK) - (1 << 32)
    next_low = low * multiplier_low + 1
    next_high = (
        (high * multiplier_low).bitwiseAND(_LOW_32_MASK)
        + low * multiplier_high
        + shiftright(next_low, 32)
    )
    return next_high.bitwiseAND(_LOW_32_MASK), next_low.bitwiseAND(_LOW_32_MASK)


def shard_for_key(key: Column, n_shards: int) -> Column:
    """Return the shard for a key of any type. Keys are hashed as strings, so widening an id column moves no rows."""
    return jump_hash(xxhash64(key.cast("string")), n_shards)


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column, the row's contiguous zero-based index within its shard.

    The shard depends only on the key and the shard count; null is a valid key. Slots are ordered by a
    hash of the whole row, so they are independent of input partitioning and the rows of a hot key are
    numbered across many tasks. Duplicate rows get consecutive slots. Existing ``shard`` and ``slot``
    columns are replaced; all others pass through unchanged, including large or null values. Empty input
    produces empty output.
    """
    row = struct("*")
    keyed = df.select(
        row.alias("row"),
        shard_for_key(col(key), n_shards).alias("shard"),
        xxhash64(row.cast("string")).alias("lot"),
    )
    with_offsets = with_start_offsets(keyed, "shard", lit(1), ties=[col("row")[key]])
    input_columns = (
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    )
    return with_offsets.select(*input_columns, "shard", col("start").alias("slot"))


def rows_to_move(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``shard`` and ``new_shard`` columns."""
    with_shards = df.withColumns(
        {
            "shard": shard_for_key(col(key), n_shards),
            "new_shard": shard_for_key(col(key), new_n_shards),
        }
    )
    return with_shards.where(col("shard") != col("new_shard"))


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write `assign_shards` output to a new directory as Parquet, partitioned as ``shard=N/`` and sorted by slot."""
    partitioned = sharded_df.repartition(
        "shard", floor(col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    partitioned.write.partitionBy("shard").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(output_dir)
