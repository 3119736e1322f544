"""An exact edit-distance self-join that avoids comparing all pairs within a block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    lit,
    pmod,
    reverse,
    sequence,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from wardhouse.operators.joins import lookup_join
from wardhouse.operators.rows import union_all
from wardhouse.runtime import materialize, ensure_min_parallelism

MAX_EDIT_DISTANCE = 2

# For blocks with up to this many distinct texts, comparing all pairs is cheaper than generating signatures.
SMALL_BLOCK_SIZE = 8

# Bucket size threshold: texts sharing a signature are compared directly up to about this many per join side.
CROWD = 40

# Ids that share a text are paired in tiles of about this many ids per side.
TILE_IDS = 500


def find_similar_pairs(records: DataFrame) -> DataFrame:
    """Find all pairs of ``(id, block, text)`` records in the same block with an edit distance of at most two.

    Returns ``id_a`` (the smaller id), ``id_b`` and ``distance``. Texts are deduplicated before
    matching. Except in small blocks, a text is compared only with texts that share a signature with
    it, which all texts within the maximum distance are guaranteed to do.
    """
    records = materialize(records.select("id", "block", "text"), "records")
    texts = records.groupBy("block", "text").agg(count("*").alias("ids"))
    blocks = texts.groupBy("block").agg(
        count("*").alias("texts"), F.sum("ids").alias("block_ids")
    )
    candidate_texts = lookup_join(
        texts, blocks.where("block_ids > 1"), "block", "inner", keys_like=records
    )
    texts = materialize(
        candidate_texts.withColumn("tiles", ceil(col("ids") / TILE_IDS)), "texts"
    )
    exact_matches = texts.where("ids > 1").selectExpr(
        "block",
        "text AS text_a",
        "tiles AS tiles_a",
        "text AS text_b",
        "tiles AS tiles_b",
        "0 AS distance",
    )
    fuzzy_matches = _find_similar_text_pairs(
        ensure_min_parallelism(texts.where("texts > 1"), "block", "text")
    )
    return _expand_to_id_pairs(exact_matches.unionByName(fuzzy_matches), records, texts)


def _find_similar_text_pairs(texts: DataFrame) -> DataFrame:
    """Return each pair of distinct texts within the maximum edit distance exactly once.

    Every text is ``indexed`` by its length (``width``) and probes that width and the two below it.
    Two edits leave at least one third of the indexed text intact, so a matching pair shares that
    third's ``bucket``. Removing that third leaves remainders (``rest``) within the same distance, so
    an oversized bucket is split again by thirds of the remainder. An oversized bucket that cannot be
    split further contains mostly true matches, and is compared in tiles.
    """
    roles = [
        (True, 0),
        *((False, length_diff) for length_diff in range(MAX_EDIT_DISTANCE + 1)),
    ]
    role_structs = (
        struct(
            lit(is_indexed).alias("indexed"),
            (F.length("text") - length_diff).alias("width"),
        )
        for is_indexed, length_diff in roles
    )
    small_blocks = texts.where(col("texts") <= SMALL_BLOCK_SIZE)
    large_blocks = texts.where(col("texts") > SMALL_BLOCK_SIZE)
    small_block_entries = small_blocks.select(
        "block", "text", "tiles", explode(lit([True, False])).alias("indexed")
    )
    final_entries = [small_block_entries.withColumn("bucket", xxhash64("block"))]
    entries = large_blocks.select(
        "block",
        "text",
        "tiles",
        "texts",
        col("text").alias("rest"),
        inline(array(*role_structs)),
    )
    entries = entries.withColumn("bucket", xxhash64("block", "width"))
    while True:
        entries = _rebucket_by_thirds(entries)
        oversized_buckets = materialize(
            _find_oversized_buckets(entries.where(col("texts") > CROWD)), "crowds"
        )
        if oversized_buckets.isEmpty():
            return _compared(
                union_all([*final_entries, entries.withColumn("pieces", lit(1))])
            )
        with_stats = materialize(
            lookup_join(entries, oversized_buckets, "bucket"), "entries"
        )
        affix_length = col("same_start") + col("same_end")
        needs_split = coalesce(col("width") - affix_length >= 3, lit(False))
        final_entries.append(with_stats.where(~needs_split))
        remainder = substr(
            "rest", col("same_start") + 1, F.length("rest") - affix_length
        )
        trimmed = with_stats.where(needs_split).withColumns(
            {"rest": remainder, "width": col("width") - affix_length}
        )
        entries = trimmed.select(*entries.columns)


def _rebucket_by_thirds(entries: DataFrame) -> DataFrame:
    """Explode each entry into one bucket per third it could match on, removing that third from ``rest``.

    In the probe text, an intact first third is a prefix and an intact last third is a suffix.
    Otherwise each of those contains one edit, and the middle third is shifted by at most one position.
    """
    remainder, width = col("rest"), col("width")
    outer_length = floor(width / 3).cast("int")

    def build_signature(name: str, offset: Column, length: Column) -> Column:
        return struct(
            xxhash64("bucket", lit(name), substr(remainder, offset + 1, length)).alias(
                "bucket"
            ),
            concat(
                left(remainder, offset), substr(remainder, offset + length + 1)
            ).alias("rest"),
            (width - length).alias("width"),
        )

    signatures = array(
        build_signature("first", lit(0), outer_length),
        build_signature("last", F.length(remainder) - outer_length, outer_length),
        build_signature("middle", outer_length, width - 2 * outer_length),
        *(
            when(
                ~col("indexed"),
                build_signature(
                    "middle", outer_length + shift, width - 2 * outer_length
                ),
            )
            for shift in (-1, 1)
        ),
    )
    exploded = entries.withColumn("third", explode(signatures)).where(
        col("third").isNotNull()
    )
    return exploded.drop("bucket", "rest", "width").select("*", "third.*").drop("third")


def _find_oversized_buckets(entries: DataFrame) -> DataFrame:
    """Return oversized buckets with the common prefix and suffix lengths of ``rest`` and a tile count (``pieces``)."""

    def get_common_prefix_length(text: Column) -> Column:
        char_matches = zip_with(
            split(F.min(text), ""), split(F.max(text), ""), lambda a, b: a.eqNullSafe(b)
        )
        return (array_position(array_append(char_matches, False), False) - 1).cast(
            "int"
        )

    bucket_stats = entries.groupBy("bucket").agg(
        count_if("indexed").alias("indexed"),
        count_if(~col("indexed")).alias("probing"),
        F.min(F.length("rest")).alias("shortest"),
        get_common_prefix_length(col("rest")).alias("start"),
        get_common_prefix_length(reverse("rest")).alias("end"),
    )
    prefix_length = least("start", "shortest")
    return bucket_stats.where(col("indexed") * col("probing") > CROWD**2).select(
        "bucket",
        prefix_length.alias("same_start"),
        least("end", col("shortest") - prefix_length).alias("same_end"),
        ceil(col("indexed") / TILE_IDS).alias("pieces"),
    )


def _compared(entries: DataFrame) -> DataFrame:
    num_tiles = coalesce("pieces", lit(1))

    def build_join_side(df: DataFrame, tile: Column, alias: str) -> DataFrame:
        return df.select(
            "block", "bucket", tile.alias("piece"), struct("text", "tiles").alias(alias)
        )

    index_side = build_join_side(
        entries.where("indexed"), pmod(xxhash64("text"), num_tiles), "one"
    )
    probe_side = build_join_side(
        entries.where("NOT indexed"), explode(sequence(lit(0), num_tiles - 1)), "other"
    )
    # Force a sort-merge join: the optimizer estimates the size of the exploded rows from their
    # compressed source texts, and would otherwise broadcast them.
    candidate_pairs = index_side.join(
        probe_side.hint("merge"), ["block", "bucket", "piece"]
    )
    ordered_pairs = candidate_pairs.where(
        "(length(one.text), one.text) < (length(other.text), other.text)"
    )
    scored_pairs = ordered_pairs.selectExpr(
        "block",
        "one.text AS text_a",
        "one.tiles AS tiles_a",
        "other.text AS text_b",
        "other.tiles AS tiles_b",
        f"levenshtein(one.text, other.text, {MAX_EDIT_DISTANCE}) AS distance",
    )
    return scored_pairs.where("distance >= 0").distinct()


def _expand_to_id_pairs(
    text_pairs: DataFrame, records: DataFrame, texts: DataFrame
) -> DataFrame:
    """Expand text pairs to id pairs, joining by tile to distribute frequent texts across many tasks."""
    frequent_texts = materialize(
        texts.where("tiles > 1").select("block", "text", "tiles"), "common"
    )
    tiled_records = lookup_join(records, frequent_texts, ["block", "text"])
    tiled_records = tiled_records.withColumn(
        "tile", pmod(xxhash64("id"), coalesce("tiles", lit(1)))
    )
    pairs = text_pairs
    for side in "ab":
        pairs = pairs.withColumn(
            f"tile_{side}", explode(sequence(lit(0), col(f"tiles_{side}") - 1))
        )
        ids = tiled_records.selectExpr(
            "block", *(f"{name} AS {name}_{side}" for name in ("text", "tile", "id"))
        )
        pairs = pairs.join(ids.hint("merge"), ["block", f"text_{side}", f"tile_{side}"])
    deduped = pairs.where(
        (col("text_a") != col("text_b")) | (col("id_a") < col("id_b"))
    )
    return deduped.select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "distance",
    )
