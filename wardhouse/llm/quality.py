"""Filter low-quality text by comparing each document's histograms with a language profile.

Two histograms are used: character classes, and a language's common words with one bin for all other
words. Each is compared with the profile by Jensen-Shannon distance, which ranges from 0 to 1. Documents
are scored row by row with built-in functions, so the corpus is never shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    map_from_entries,
    median,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from wardhouse.llm.expressions import (
    WHITE_SPACE,
    array_sum,
    evaluate_once,
    typed_literal,
    null_to_empty,
    split_words,
)
from wardhouse.operators.rows import union_all

# Lowercase and caseless letters, whitespace, prose punctuation, uppercase letters, digits, and symbols
# typical of markup and spam. A final bin holds all other characters.
_CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    WHITE_SPACE,
    r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}""",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r"#*$%&|<>",
)
_SPACE_BIN = 1
_DIGIT_BIN = 4
_SYMBOL_BIN = 5
_CHARACTER_BINS = len(_CHARACTER_CLASSES) + 1

# The median document may contain no digits, but prose shouldn't be penalized for a few numbers.
_MIN_DIGIT_SHARE = 0.015

# Profiles are embedded in the query plan, so their number is capped.
MAX_LANGUAGES = 2_000


@dataclass(frozen=True)
class LanguageProfile:
    """A language's reference distributions. ``word_shares`` aligns with ``words``; other words make up the rest."""

    lang: str | None
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


_LANGUAGE_PROFILES_SCHEMA = "array<struct<lang:string,class_shares:array<double>,words:array<string>,word_shares:array<double>>>"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    Attributes:
        min_words: minimum word count; histograms of shorter documents are unreliable.
        max_repeat_percent: maximum percentage of words covered by repeated word trigrams.
        max_class_distance, max_word_distance: maximum distances for a very long document.
        noise_allowance: multiple of the divergence expected from sampling noise, given the character or
            word count, that is added to those limits so that short prose isn't rejected for its length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.18
    max_word_distance: float = 0.25
    noise_allowance: float = 1.5


def fit_language_profiles(
    docs: DataFrame, n_common_words: int = 16, min_documents: int = 10
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` in ``docs``, including null, from all text in that language.

    ``docs`` can be trusted prose or the corpus itself, provided it is mostly prose. A language's common
    words are its most frequent alphabetic words, with ties broken by code point order. Languages with no
    alphabetic words are skipped, as are those with fewer than ``min_documents`` texts, where
    low-quality text would only be compared with itself.
    """
    text = null_to_empty("text")
    words = docs.select("lang", explode(split_words(text, WHITE_SPACE)).alias("word"))
    word_counts = words.groupBy("lang", "word").count()
    # Referencing the count blocks predicate pushdown, which would run the regex on every occurrence of a word.
    is_alphabetic = when(col("count") > 0, col("word")).rlike(r"\A[\p{L}\p{M}]+\z")
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    # Filtering on the row number lets each task keep only its local top rows before the window shuffle.
    top_words = (
        word_counts.where(is_alphabetic)
        .withColumn("place", rank)
        .where(col("place") <= n_common_words)
    )
    stats_dfs = [
        top_words.select("lang", struct("word", "count").alias("common")),
        word_counts.select("lang", "count"),
        docs.select("lang", _count_character_classes(text).alias("classes")),
    ]
    language_stats = (
        union_all(stats_dfs)
        .groupBy("lang")
        .agg(
            sort_array(collect_list("common")).alias("common"),
            F.sum("count").alias("n_words"),
            count_if(array_max("classes") > 0).alias("n_texts"),
            array(
                *(
                    _median_share(col("classes"), index)
                    for index in range(_CHARACTER_BINS)
                )
            ).alias("classes"),
        )
    )
    eligible = language_stats.where(
        (size("common") > 0) & (col("n_texts") >= min_documents)
    )
    languages = eligible.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    return [
        LanguageProfile(
            language.lang,
            _normalize_medians(language.classes),
            [word for word, _ in language.common],
            [count / language.n_words for _, count in language.common],
        )
        for language in languages
    ]


def _median_share(counts: Column, index: int) -> Column:
    """Return a bin's median share, which is robust to outliers. Rounding caps the distinct values at about 1,000."""
    return median(F.round(try_divide(counts[index], array_sum(counts, "long")), 3))


def _normalize_medians(medians: list[float]) -> list[float]:
    shares = [
        max(share, _MIN_DIGIT_SHARE) if index == _DIGIT_BIN else share
        for index, share in enumerate(medians)
    ]
    return [share / sum(shares) for share in shares]


def assess_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and flags for each row of ``docs`` (doc_id, text, lang), including duplicate or null ids.

    Words are split on ASCII whitespace. The result contains ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a word trigram that occurs at least twice;
    - ``base_failed``: too short or too repetitive; ``kept``: passes both the base and the distance checks;
    - ``nearest_lang``, ``class_distance`` and ``word_distance``. The nearest profile by common words is
      used, so a wrong or null ``lang`` is not penalized. The word distance check is skipped for
      documents whose language has no profile; the character class check still applies.

    Null text is treated as empty and therefore fails. If there are no words or no profiles, the distances
    are null and ``kept`` depends only on ``base_failed``. Texts are never truncated. Other columns are
    ignored, and empty input produces empty output.
    """
    assessment = _build_quality_struct(
        null_to_empty("text"), col("lang"), profiles, thresholds
    )
    return docs.select("doc_id", inline(array(assessment)))


def filter_by_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows of ``docs`` that `assess_quality` marks as ``kept``, with all columns unchanged."""
    return docs.where(
        _build_quality_struct(null_to_empty("text"), col("lang"), profiles, thresholds)[
            "kept"
        ]
    )


def _build_quality_struct(
    text: Column,
    lang: Column,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds,
) -> Column:
    should_check_words = lang.isNull() | lang.isin(
        [profile.lang for profile in profiles if profile.lang is not None]
    )

    def compute_metrics(features: Column) -> Column:
        words = features["words"]
        class_counts = features["classes"]
        return struct(
            size(words).cast("long").alias("n_words"),
            length(text).cast("long").alias("n_chars"),
            class_counts.alias("classes"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            _nearest_profile_distances(words, class_counts, profiles).alias("nearest"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        n_chars = metrics["n_chars"]
        nearest = metrics["nearest"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > thresholds.max_repeat_percent * n_words
        )
        base_failed = (n_words < thresholds.min_words) | is_repetitive

        def exceeds_threshold(
            distance: Column, threshold: float, n_bins: Column, sample_size: Column
        ) -> Column:
            sampling_noise = try_divide(n_bins - 1, sample_size * (8 * math.log(2)))
            return coalesce(
                distance
                > sqrt(threshold**2 + thresholds.noise_allowance * sampling_noise),
                lit(False),
            )

        is_class_outlier = exceeds_threshold(
            nearest["class_distance"],
            thresholds.max_class_distance,
            lit(_CHARACTER_BINS),
            n_chars,
        )
        is_word_outlier = exceeds_threshold(
            nearest["word_distance"],
            thresholds.max_word_distance,
            nearest["word_bins"],
            n_words,
        )
        return struct(
            n_words.alias("n_words"),
            (n_chars - metrics["classes"][_SPACE_BIN]).alias("word_chars"),
            metrics["classes"][_SYMBOL_BIN].cast("long").alias("n_symbols"),
            _count_repeated_lines(text).cast("long").alias("n_dup_lines"),
            metrics["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (
                ~(base_failed | is_class_outlier | is_word_outlier & should_check_words)
            ).alias("kept"),
            nearest["lang"].alias("nearest_lang"),
            nearest["class_distance"].alias("class_distance"),
            nearest["word_distance"].alias("word_distance"),
        )

    features = struct(
        split_words(text, WHITE_SPACE).alias("words"),
        _count_character_classes(text).alias("classes"),
    )
    return evaluate_once(evaluate_once(features, compute_metrics), apply_thresholds)


def _count_character_classes(text: Column) -> Column:
    """Count characters per class by stripping one class at a time, after a fast first pass for a-z and spaces."""

    def remaining_lengths(remaining: Column, classes: Sequence[str]) -> Column:
        current_length = array(length(remaining))
        if not classes:
            return current_length
        stripped = regexp_replace(remaining, f"[{classes[0]}]+", "")
        return concat(
            current_length,
            evaluate_once(
                stripped, lambda remainder: remaining_lengths(remainder, classes[1:])
            ),
        )

    def lengths_to_counts(measurements: Column) -> Column:
        n_spaces, *lengths = (
            measurements[index] for index in range(_CHARACTER_BINS + 2)
        )
        n_first_pass, n_lowercase, n_whitespace, *other_counts = (
            before - after for before, after in pairwise([*lengths, lit(0)])
        )
        return array(
            n_lowercase + n_first_pass - n_spaces,
            n_whitespace + n_spaces,
            *other_counts,
        )

    n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    return evaluate_once(
        concat(
            array(n_spaces),
            remaining_lengths(
                text, [f"{string.ascii_lowercase} ", *_CHARACTER_CLASSES]
            ),
        ),
        lengths_to_counts,
    )


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    return evaluate_once(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Candidates are found by sorting 32-bit hashes packed with their positions, then verified by exact text.
    """
    position_mask = (1 << 32) - 1

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def decode_trigram(entry: Column) -> Column:
        pos = entry.bitwiseAND(position_mask).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(pos)).alias("words"), pos.alias("place")
        )

    positions = sequence(lit(0), size(words) - 3)
    packed_hashes = transform(
        positions, lambda pos: shiftleft(xxhash64(*trigram_at(pos)), 32).bitwiseOR(pos)
    )
    candidates = _find_duplicate_entries(
        packed_hashes, lambda entry: shiftright(entry, 32)
    )
    duplicates = _find_duplicate_entries(
        transform(candidates, decode_trigram), lambda entry: entry["words"]
    )
    covered_positions = flatten(
        transform(
            duplicates, lambda entry: sequence(entry["place"], entry["place"] + 2)
        )
    )
    return when(size(words) > 3, size(array_distinct(covered_positions))).otherwise(0)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Entries with equal keys must be adjacent when sorted."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        indices = sequence(lit(1), size(sorted_entries) - 1)
        match_indices = F.filter(
            indices, lambda i: key(sorted_entries[i]) == key(sorted_entries[i - 1])
        )
        duplicate_indices = array_distinct(
            flatten(transform(match_indices, lambda i: array(i - 1, i)))
        )
        return when(
            size(sorted_entries) > 1,
            transform(duplicate_indices, lambda i: sorted_entries[i]),
        ).otherwise(array())

    return evaluate_once(sort_array(entries), find_adjacent_duplicates)


def _nearest_profile_distances(
    words: Column, class_counts: Column, profiles: Sequence[LanguageProfile]
) -> Column:
    """Return the distances to the nearest profile by word distance, or null if there are no words or profiles."""
    vocabulary = sorted({word for profile in profiles for word in profile.words})

    def compute_distances(profile: Column, word_counts: Column) -> Column:
        counts = transform(
            profile["words"],
            lambda word: coalesce(try_element_at(word_counts, word), lit(0)),
        )
        doc_word_shares = evaluate_once(
            _counts_to_shares(counts, size(words)), _with_remainder
        )
        doc_class_shares = evaluate_once(
            array_sum(class_counts, "long"),
            lambda total: _counts_to_shares(class_counts, total),
        )
        return struct(
            _jensen_shannon_distance(
                doc_word_shares, _with_remainder(profile["word_shares"])
            ).alias("word_distance"),
            _jensen_shannon_distance(doc_class_shares, profile["class_shares"]).alias(
                "class_distance"
            ),
            profile["lang"].alias("lang"),
            (size(profile["words"]) + 1).alias("word_bins"),
        )

    profiles_col = typed_literal(
        [asdict(profile) for profile in profiles], _LANGUAGE_PROFILES_SCHEMA
    )
    common_word_counts = _value_counts(
        F.filter(words, lambda word: word.isin(vocabulary))
    )
    nearest = evaluate_once(
        common_word_counts,
        lambda counts: array_min(
            transform(profiles_col, lambda profile: compute_distances(profile, counts))
        ),
    )
    return when(size(words) > 0, nearest)


def _value_counts(values: Column) -> Column:
    """Return a map from each distinct value in an array to its count."""

    def count_runs(sorted_values: Column) -> Column:
        def build_entries(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda end, i: struct(
                    sorted_values[end], end - coalesce(get(run_ends, i - 1), lit(-1))
                ),
            )

        nullable_run_ends = transform(
            sorted_values,
            lambda value, i: when(~value.eqNullSafe(get(sorted_values, i + 1)), i),
        )
        return map_from_entries(
            evaluate_once(array_compact(nullable_run_ends), build_entries)
        )

    return evaluate_once(sort_array(values), count_runs)


def _counts_to_shares(counts: Column, total: Column) -> Column:
    return transform(counts, lambda count: try_divide(count, total))


def _with_remainder(shares: Column) -> Column:
    return concat(shares, array(greatest(1 - array_sum(shares, "double"), lit(0.0))))


def _jensen_shannon_distance(first: Column, second: Column) -> Column:
    def kl_term(share: Column, other: Column) -> Column:
        return when(share > 0, share * log2(2 * share / (share + other))).otherwise(0.0)

    divergence = (
        array_sum(
            zip_with(first, second, lambda p, q: kl_term(p, q) + kl_term(q, p)),
            "double",
        )
        / 2
    )
    return sqrt(greatest(divergence, lit(0.0)))
