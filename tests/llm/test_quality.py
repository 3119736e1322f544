"""Tests for quality metrics against a Python reference, and for quality filtering on synthetic text."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from tests.building import values
from tests.llm.corpus import (
    documents,
    generate_words,
    create_numbered_docs,
    generate_prose,
    split_on_whitespace,
    with_conflicting_columns,
)
from wardhouse.llm import jobs
from wardhouse.llm.quality import (
    LanguageProfile,
    assess_quality,
    fit_language_profiles,
    filter_by_quality,
)

GERMAN_STOPWORDS = (
    "der die das und ist von zu mit den im auf für ein sich nicht dem".split()
)


@pytest.fixture(scope="module")
def references(spark):
    english = [(seed, generate_prose(400, seed), "en") for seed in range(10)]
    german = [
        (seed, generate_prose(400, seed, GERMAN_STOPWORDS), None) for seed in range(10)
    ]
    unusable = [(0, "1 2", "digits")] * 10 + [
        (0, generate_prose(400, seed=0).upper(), "rare"),
        (None,),
    ]
    return fit_language_profiles(
        with_conflicting_columns(documents(spark, *english, *german, *unusable))
    )


def measured(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_metrics_match_python_reference(spark, references):
    rng = random.Random(2)
    alphabet = [
        "a",
        "b",
        "A",
        "😀",
        "#",
        "|",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\v",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "a a a",
        "a a a a",
        generate_prose(60_000, seed=1),
        "word " * 30_000,
    ]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(60)]
    quality_df = assess_quality(create_numbered_docs(spark, texts), references)
    actual = values(quality_df, *quality_df.columns[:7])
    assert actual == [(doc_id, *measured(text)) for doc_id, text in enumerate(texts)]


def test_distances_match_jensen_shannon(spark):
    def js_distance(left, right):
        pairs = [*zip(left, right), *zip(right, left)]
        return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)

    class_freqs = [0.7, 0.2, 0.1, 0, 0, 0, 0]
    near = LanguageProfile("near", class_freqs, ["a", "b"], [0.3, 0.2])
    far = LanguageProfile("far", class_freqs, ["z"], [0.9])
    (row,) = assess_quality(
        create_numbered_docs(spark, ["a a C1 #?"]), [far, near]
    ).collect()
    assert row.nearest_lang == "near"
    assert row.word_distance == pytest.approx(
        js_distance([0.5, 0, 0.5], [0.3, 0.2, 0.5])
    )
    assert row.class_distance == pytest.approx(
        js_distance([count / 9 for count in (2, 3, 0, 1, 1, 1, 1)], class_freqs)
    )


def test_filter_keeps_prose_in_known_languages_and_drops_low_quality_text(
    spark, references
):
    words = generate_prose(300, seed=50).split()
    high_quality = [
        generate_prose(50, seed=51),
        generate_prose(5_000, seed=52),
        generate_prose(200, 53, GERMAN_STOPWORDS),
    ]
    low_quality = [
        None,
        "",
        generate_prose(49, seed=54),
        " | ".join(words),
        " ".join(words).upper(),
        "### ".join(words),
    ]
    low_quality += [
        " ".join(generate_words(300, seed=55)),
        " ".join(map(str, range(300))),
        " ".join(words[:30] * 10),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, *((None, text, "en") for text in (high_quality + low_quality) * 2)
        )
    )
    filtered_df = filter_by_quality(docs_df, references)
    assert [profile.lang for profile in references] == [None, "en"]
    assert filtered_df.columns == docs_df.columns and sorted(
        row.text for row in filtered_df.collect()
    ) == sorted(high_quality * 2)


def test_short_text_tolerance_is_based_on_character_count(spark, references):
    words = generate_prose(50, seed=56).split()
    with_table = " ".join(words[:20]) + " " + " | ".join(words[20:])
    with_numbers = " ".join(words) + " (Table 4, 12 May 2024: $1,250)"
    assert values(
        filter_by_quality(
            create_numbered_docs(spark, [with_table, with_numbers]), references
        ),
        "doc_id",
    ) == [(1,)]


def test_language_without_profile_falls_back_to_character_classes(spark, references):
    text = generate_prose(300, seed=60, common=["ja", "on", "ei"])
    docs_df = documents(
        spark,
        (1, text, "rare"),
        (2, text.upper(), "rare"),
        (3, text, "en"),
        (4, text, None),
    )
    assert values(filter_by_quality(docs_df, references), "doc_id") == [(1,)]


def test_only_length_and_repetition_checks_apply_without_profiles(spark):
    assert (
        fit_language_profiles(documents(spark)) == []
        and assess_quality(documents(spark), []).collect() == []
    )
    texts = [" ".join(map(str, range(50))), "short"]
    assert values(
        assess_quality(create_numbered_docs(spark, texts), []),
        "doc_id",
        "kept",
        "word_distance",
    ) == [
        (0, True, None),
        (1, False, None),
    ]


def test_quality_predictions_match_sample_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    quality_df = jobs.document_quality(spark, data_dir).where("NOT base_failed")
    labelled_df = quality_df.join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
    pass_rate = dict(
        values(labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.1
