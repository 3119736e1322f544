"""Mix sources into shuffled shards so that each source contributes its target share of words.

Each source's documents are randomly ordered and grouped into blocks of roughly equal size, and its target
is converted to an exact block quota. A binary tree splits the quotas across shards by multivariate
hypergeometric sampling, which gives each shard the same source distribution as a global shuffle of all
blocks. Each shard then takes its own range of each source's permuted blocks and shuffles locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardhouse.llm.batches import concat_ranges
from wardhouse.llm.expressions import WHITE_SPACE, null_to_empty, split_words
from wardhouse.llm.layout import with_start_offsets
from wardhouse.runtime import materialize

type Source = str | None
type Weights = Mapping[Source, float] | Callable[
    [Sequence[Source]], Mapping[Source, float]
]

# Every task keeps a few values per source in memory, so the number of sources is limited.
MAX_SOURCES = 100_000

# NumPy's hypergeometric sampler needs a population under one billion. The block size grows to fit this limit.
_MAX_BLOCKS = 500_000_000

_SAMPLES_SCHEMA = pa.schema(
    {
        "source_index": pa.int64(),
        "block": pa.int64(),
        "epoch": pa.int64(),
        "shard": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    Attributes:
        total_share: size of the mix as a multiple of the total input word count.
        max_epochs: maximum number of passes over a source. Any shortfall is reallocated to the other sources.
        block_words, shard_words: approximate block and shard sizes in words.
    """

    total_share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1_024
    shard_words: int = 1 << 20
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. Build one with `mix_sources`."""

    _docs: DataFrame
    _sized: DataFrame
    _copies: DataFrame
    _seed: int

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size`` and sampled word count (``taken``).

        Each row also has its ``source``, with that source's ``source_size`` and ``target``.
        """
        sample_counts = self._copies.groupBy("identity").agg(F.count("*").alias("uses"))
        sampled_words = col("size") * coalesce("uses", lit(0))
        return self._sized.join(sample_counts, "identity", "left").select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "identity.source",
        )

    def shards(self) -> DataFrame:
        """Return each sampled copy with its ``shard``, its ``position`` in the shard, and the input ``row`` struct."""
        rows = self._docs.select(
            _shuffle_key(self._seed).alias("identity"), struct("*").alias("row")
        )
        shard_window = Window.partitionBy("shard").orderBy(
            xxhash64("identity", "epoch"), "identity", "epoch"
        )
        position = row_number().over(shard_window) - 1
        return rows.join(self._copies, "identity").select(
            "shard", position.alias("position"), "row"
        )

    def documents(self) -> DataFrame:
        """Return the rows of `shards` with only the input columns, sorted by shard and position within partitions."""
        return self.shards().sortWithinPartitions("shard", "position").select("row.*")


def mix_sources(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` (doc_id, text, source). The result is deterministic for the same rows and seed.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sources sorted by
    code point, nulls last. Sources without a weight are not sampled. Sizes count whitespace-separated words.

    Documents are never split, so a source misses its target by at most half a document. Null or empty text
    has size 0 and is never sampled. Null is a valid source or id. Rows with the same id, source and text are
    all counted and are sampled together. Other columns are passed through regardless of their names. Empty
    input produces an empty mix.
    """
    size = F.size(split_words(null_to_empty("text"), WHITE_SPACE)).cast("long")
    doc_sizes = materialize(
        docs.select(_shuffle_key(config.seed).alias("identity"), size.alias("size")),
        "sizes",
    )
    totals = doc_sizes.groupBy("identity.source").agg(F.sum("size"))
    sizes = dict(totals.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"source has over {MAX_SOURCES} values")
    targets = compute_capped_targets(
        sizes, weights(list(sizes)) if callable(weights) else weights, config
    )

    sources = pa.table(
        {
            "of_source": pa.array(sizes, pa.string()),
            "source_index": np.arange(len(sizes)),
            "source_size": pa.array(sizes.values(), pa.int64()),
            "target": pa.array(
                [float(targets[source]) for source in sizes], pa.float64()
            ),
        }
    )
    same_source = col("identity.source").eqNullSafe(col("of_source"))
    doc_sizes = doc_sizes.join(
        broadcast(docs.sparkSession.createDataFrame(sources)), same_source
    )
    tree = SplittingTree.of(
        list(sizes.values()), [targets[source] for source in sizes], config
    )
    return MixPlan(docs, doc_sizes, _copies(doc_sizes, tree), config.seed)


def _shuffle_key(seed: int) -> Column:
    sort_hash = xxhash64(lit(seed), "doc_id", "text")
    return struct(
        sort_hash.alias("lot"), "doc_id", col("source").cast("string").alias("source")
    )


def _copies(doc_sizes: DataFrame, tree: SplittingTree) -> DataFrame:
    """Return ``identity``, ``epoch`` and ``shard`` per sampled copy. A document's midpoint determines its block."""
    grouped = doc_sizes.where(col("size") > 0).groupBy(
        "identity", "source_index", "source_size", "target"
    )
    lengths = grouped.agg(F.sum("size").alias("length")).withColumn(
        "lot", col("identity.lot")
    )
    midpoint = col("start") + col("length") / 2
    with_offsets = with_start_offsets(
        lengths, "source_index", col("length"), ties=["identity"]
    )
    blocks = with_offsets.withColumn("block", floor(midpoint / tree.block_words))

    spark = doc_sizes.sparkSession
    n_partitions = min(tree.shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    samples = spark.range(tree.shards, numPartitions=n_partitions).mapInArrow(
        tree.draw, from_arrow_schema(_SAMPLES_SCHEMA)
    )
    # Truncate each source's final sampled block at its target.
    within_target = col("epoch") * col("source_size") + midpoint < col("target")
    # Force a sort-merge join: the optimizer estimates one sample per shard and would broadcast them.
    sampled_docs = blocks.join(samples.hint("merge"), ["source_index", "block"])
    return sampled_docs.where(within_target).select("identity", "epoch", "shard")


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Mapping[Source, float], config: MixConfig
) -> dict[Source, Fraction]:
    """Return each source's target word count, capped at ``max_epochs`` passes. Excess is redistributed by weight."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A weight can't be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    words_left = Fraction(config.total_share) * sum(sizes.values())
    weight_left = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        targets[source] = min(
            words_left * active_weights[source] / weight_left,
            Fraction(config.max_epochs * sizes[source]),
        )
        words_left -= targets[source]
        weight_left -= active_weights[source]
    return targets


@dataclass(frozen=True)
class SplittingTree:
    """Assigns blocks to shards. Each node is seeded by its shard range, so any task can compute any leaf.

    Attributes:
        blocks: number of blocks in each source.
        quotas: number of blocks to sample from each source, including repeats.
    """

    blocks: np.ndarray
    quotas: np.ndarray
    block_words: int
    shards: int
    seed: int

    @classmethod
    def of(
        cls, sizes: Sequence[int], targets: Sequence[Fraction], config: MixConfig
    ) -> SplittingTree:
        block_words = max(config.block_words, math.ceil(sum(targets) / _MAX_BLOCKS))
        blocks = np.ones(len(sizes), np.int64)
        quotas = np.zeros(len(sizes), np.int64)
        for source, (size, target) in enumerate(zip(sizes, targets)):
            if size:
                epochs, remainder = divmod(target, size)
                blocks[source] = math.ceil(Fraction(size, block_words))
                quotas[source] = epochs * blocks[source] + math.ceil(
                    remainder / block_words
                )
        return cls(
            blocks,
            quotas,
            block_words,
            max(math.ceil(sum(targets) / config.shard_words), 1),
            config.seed,
        )

    def share_of(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's first sample index and count for ``shard``. Shard sizes differ by at most one block."""
        total = int(self.quotas.sum())
        starts = np.zeros_like(self.quotas)
        counts = self.quotas
        low, high = 0, self.shards
        while high - low > 1:
            mid = (low + high) // 2
            left_size = total * mid // self.shards - total * low // self.shards
            left_counts = np.random.default_rng(
                [self.seed, 0, low, high]
            ).multivariate_hypergeometric(counts, left_size)
            if shard < mid:
                counts, high = left_counts, mid
            else:
                starts = starts + left_counts
                counts = counts - left_counts
                low = mid
        return starts, counts

    def draw(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the sampled blocks for each shard ``id``."""
        for batch in batches:
            for shard in batch["id"].to_pylist():
                starts, counts = self.share_of(shard)
                sources = np.repeat(np.arange(len(counts)), counts)
                epochs, block_ids = np.divmod(
                    concat_ranges(starts, counts), self.blocks[sources]
                )
                boundaries = np.flatnonzero(
                    np.diff(sources, prepend=-1) | np.diff(epochs, prepend=-1)
                )
                for start, end in zip(boundaries, [*boundaries[1:], len(block_ids)]):
                    block_ids[start:end] = self._permuted(
                        block_ids[start:end], sources[start], epochs[start]
                    )
                yield pa.record_batch(
                    [sources, block_ids, epochs, np.full(len(block_ids), shard)],
                    schema=_SAMPLES_SCHEMA,
                )

    def _permuted(self, block_ids: np.ndarray, source: int, epoch: int) -> np.ndarray:
        """Apply an affine permutation to an epoch's blocks. A final partial epoch uses the source's first blocks.

        Documents are already in random order, so those blocks are an unbiased sample with contiguous word offsets.
        """
        count = int(
            min(self.blocks[source], self.quotas[source] - epoch * self.blocks[source])
        )
        stride, shift = np.random.default_rng([self.seed, 1, source, epoch]).integers(
            count, size=2
        )
        while math.gcd(stride, count) != 1:
            stride += 1
        return (block_ids * stride + shift) % count
