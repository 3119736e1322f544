"""Many-to-one joins that handle data skew by broadcasting or by salting hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from wardhouse.runtime import estimate_size_bytes

# Approximate row count at which a key is considered hot. Hot keys are detected by sampling the join keys.
HOT_KEY_ROWS = 10_000
_HOT_KEY_SAMPLE_ROWS = 50

# Only the most frequent keys are salted. The rest each hold under 0.1% of the rows and are joined unsalted.
_MAX_SALTED_KEYS = 1_000
_MIN_SALT_BUCKETS = 64


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that has at most one row per join key.

    The table is broadcast if it fits the session's broadcast threshold. Otherwise both sides are
    shuffled, with each hot key's rows salted across many tasks and its lookup row replicated to all
    of them. The salt hashes a row's partition id and all its values, so exact duplicates stay as
    distributed as they were in the input, and a retried task assigns the same salts. Pass only the
    required columns, and none that are nondeterministic, such as an unsorted ``collect_list``.

    Args:
        on: join columns, with the same name and type on both sides.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        keys_like: a cheaper DataFrame to sample for hot keys, such as the scan underlying ``df``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return df.join(broadcast(table), keys, how)
    (hot_hashes,) = find_hot_key_hashes(df if keys_like is None else keys_like, [keys])
    return _salted_join(df, table, keys, how, hot_hashes)


def _salted_join(
    df: DataFrame, table: DataFrame, keys: list[str], how: str, hot_hashes: list[int]
) -> DataFrame:
    if not hot_hashes:
        return df.join(table, keys, how)
    salted, replicated = salt_hot_keys(
        df, table, keys, hot_hashes, F.hash(spark_partition_id(), *df.columns)
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def salt_hot_keys(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    hot_hashes: list[int],
    salt_hash: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` join column to both sides.

    For a hot key, each row of ``df`` gets a salt derived from ``salt_hash``, and the ``table`` row
    is replicated once per salt value.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(
        xxhash64(*keys).isin(hot_hashes), max(num_partitions, _MIN_SALT_BUCKETS)
    ).otherwise(1)
    salted = df.withColumn("_salt", pmod(salt_hash, num_salts))
    return salted, table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))


def star_join(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``dimensions``, keyed by join column, as in `lookup_join`. Hot keys are sampled once for all joins."""
    shuffle_keys = [
        column
        for column, dimension in dimensions.items()
        if not fits_broadcast(dimension)
    ]
    hot_hashes = dict(
        zip(
            shuffle_keys,
            find_hot_key_hashes(
                facts if keys_like is None else keys_like,
                [[key] for key in shuffle_keys],
            ),
        )
    )
    for column, dimension in dimensions.items():
        lookup_table = dimension if column in shuffle_keys else broadcast(dimension)
        facts = _salted_join(
            facts, lookup_table, [column], "left", hot_hashes.get(column, [])
        )
    return facts


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``table`` is within the broadcast threshold."""
    return estimate_size_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def find_hot_key_hashes(
    df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[list[int]]:
    """Return the hashes of the hot key values for each set of join columns, estimated from a sample."""
    if not key_sets:
        return []
    fraction = min(_HOT_KEY_SAMPLE_ROWS / HOT_KEY_ROWS, 1.0)
    sample = df.select(
        array(*(xxhash64(*keys) for keys in key_sets)).alias("hashes")
    ).sample(fraction, seed=0)
    counts = (
        sample.select(posexplode("hashes").alias("join", "key_hash"))
        .groupBy("join", "key_hash")
        .count()
    )
    hot_keys = counts.where(col("count") >= HOT_KEY_ROWS * fraction).orderBy(
        desc("count")
    )
    top_keys = hot_keys.take(_MAX_SALTED_KEYS * len(key_sets))
    return [
        [row.key_hash for row in top_keys if row["join"] == join_index]
        for join_index in range(len(key_sets))
    ]
