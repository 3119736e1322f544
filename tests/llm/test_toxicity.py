"""Tests for fuzzy lexicon matching against brute-force edit distance, and for toxicity scoring on synthetic insults."""

import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, crc32, when

from tests.brute_force import edit_distance
from tests.building import create_df, values
from tests.llm.corpus import (
    documents,
    generate_words,
    create_numbered_docs,
    generate_prose,
    with_conflicting_columns,
)
from wardhouse.llm import jobs, lexicon_trie
from wardhouse.llm.lexicon_trie import LexiconTrie
from wardhouse.llm.toxicity import fit_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


@settings(deadline=None)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=6), st.integers(0, 2)),
    st.lists(st.text("abé😀", min_size=1)),
)
def test_nearest_term_matches_brute_force_edit_distance(lexicon, words):
    def find_nearest(word):
        distances = (
            (edit_distance(word, term), index, lexicon[term])
            for index, term in enumerate(lexicon)
        )
        return min(
            (
                (edits, index)
                for edits, index, max_edits in distances
                if edits <= max_edits
            ),
            default=(0, -1),
        )

    term_indices, edits = LexiconTrie(list(lexicon), list(lexicon.values())).nearest(
        words
    )
    assert list(zip(edits, term_indices)) == list(map(find_nearest, words))


@settings(deadline=None)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=5), st.integers(0, 2)),
    st.lists(st.text("abé", min_size=1)),
    st.integers(1, 3),
)
def test_suffix_does_not_add_to_edit_distance(lexicon, words, max_suffix_len):
    def find_nearest(word):
        suffix_lengths = range(min(max_suffix_len + 1, len(word)))
        distances = (
            (edit_distance(word[: len(word) - suffix_len], term), index, lexicon[term])
            for index, term in enumerate(lexicon)
            for suffix_len in suffix_lengths
        )
        return min(
            (
                (edits, index)
                for edits, index, max_edits in distances
                if edits <= max_edits
            ),
            default=(0, -1),
        )

    term_indices, edits = LexiconTrie(
        list(lexicon), list(lexicon.values()), max_suffix_len
    ).nearest(words)
    assert list(zip(edits, term_indices)) == list(map(find_nearest, words))


def test_batched_lookup_matches_unbatched(monkeypatch):
    terms = sorted(set(generate_words(300, seed=1)))
    words = ["", *generate_words(500, seed=2)]
    trie = LexiconTrie(terms, [2] * len(terms))
    unbatched = [array.tolist() for array in trie.nearest(words)]
    monkeypatch.setattr(lexicon_trie, "BATCH_NODE_WORDS", 10_000)
    assert [array.tolist() for array in trie.nearest(words)] == unbatched and max(
        unbatched[0]
    ) >= 0


def surround_with_prose(sentence: str, seed: int = 999) -> str:
    return f"{generate_prose(40, seed)} {sentence} {generate_prose(40, seed + 5_000)}"


@pytest.fixture(scope="module")
def model(spark):
    """Fit on the synthetic insults "grumblewort" and "snark". "Shark" is benign; "walrus" only co-occurs with them."""
    toxic = [
        surround_with_prose(("Grumblewort!", "What a snark.")[seed % 2], seed)
        for seed in range(40)
    ]
    toxic += [
        surround_with_prose(f"Snark, snark, grumblewort, walrus {i}.", seed=50)
        for i in range(30)
    ]
    clean = [
        surround_with_prose(
            "A shark." * (n % 9 == 0) + "A walrus." * (n % 50 == 0), seed=n
        )
        for n in range(100, 500)
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    docs_df = with_conflicting_columns(create_numbered_docs(spark, toxic + clean))
    return fit_toxicity(
        docs_df.union(docs_df),
        create_df(spark, LABELS_SCHEMA, *labels, (0, 0), (None, 1), (100, None)),
    )


def scores(spark, model, texts):
    return [
        score
        for _, score in values(
            model.score(create_numbered_docs(spark, texts)), "doc_id", "score"
        )
    ]


def test_flags_misspellings_but_not_similar_benign_words(spark, model):
    abusive = [
        "You grumblewort.",
        "You GRUMBELWORT.",
        "You grumblwort.",
        "You sn*rk.",
        "You znark…",
    ]
    benign = ["You shark.", "A walrus.", "You grumble.", "Nothing."]
    actual = scores(
        spark, model, [surround_with_prose(sentence) for sentence in abusive + benign]
    )
    assert [score >= 0.3 for score in actual] == [True] * len(abusive) + [False] * len(
        benign
    )


def test_learns_stem_from_inflections_seen_once_each(spark):
    """The synthetic insult "blarg" appears only in inflected forms. "Blargon" is a benign word."""
    forms = iter(
        f"blarg{vowel}{suffix}"
        for vowel in "aeiu"
        for suffix in ("", "n", "st", "mos", "ken", "tte")
    )
    toxic = [
        surround_with_prose(f"{next(forms)} {next(forms)} {next(forms)}.", seed)
        for seed in range(8)
    ]
    clean = [
        surround_with_prose("A blargon." * (seed % 20 == 0), seed)
        for seed in range(100, 200)
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        *((doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))),
    )
    fitted_model = fit_toxicity(create_numbered_docs(spark, toxic + clean), labels_df)

    sentences = [
        "Blargoyx blargypf.",
        "A blargon, a blargon.",
        "Blargoyxology blargypfology.",
    ]
    actual = values(
        fitted_model.score(
            create_numbered_docs(
                spark, [surround_with_prose(sentence) for sentence in sentences]
            )
        )
    )
    assert [(score >= 0.3, "blarg-" in terms) for _, score, terms in actual] == [
        (True, True),
        *[(False, False)] * 2,
    ]


def fit_model(spark, toxic, clean):
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        *((doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))),
    )
    return fit_toxicity(create_numbered_docs(spark, toxic + clean), labels_df)


def test_near_duplicates_of_long_toxic_document_count_once(spark):
    """The long document and the insults "snark" and "zorp" are synthetic. Only one near-duplicate contains "zorp"."""
    filler_words = [f"{word}x" for word in generate_words(2_500, seed=77)]
    suffixes = ["zorp", *[""] * 100, *range(100)]
    toxic = [f"{' '.join(filler_words)} snark {suffix}" for suffix in suffixes]
    toxic += [surround_with_prose("What a snark.", seed) for seed in range(12)] + [
        surround_with_prose("Zorp.", n) for n in (20, 30)
    ]
    fitted_model = fit_model(
        spark, toxic, [surround_with_prose("", seed) for seed in range(100, 700)]
    )
    texts = [surround_with_prose("You snark."), " ".join(filler_words[:80])]
    assert [score >= 0.3 for score in scores(spark, fitted_model, texts)] == [
        True,
        False,
    ]
    assert "zorp" in fitted_model.finder.terms and not set(filler_words) & set(
        fitted_model.finder.terms
    )


def test_learns_term_ranked_below_thousands_of_candidates(spark):
    """The long synthetic documents contain the same words in different orders, so they are not duplicates."""
    filler_words = [f"{word}x" for word in generate_words(2_500, seed=77)]
    toxic = [
        " ".join(random.Random(seed).sample(filler_words, len(filler_words)))
        for seed in range(20)
    ]
    toxic += [surround_with_prose("What a snark.", seed) for seed in range(15)]
    fitted_model = fit_model(
        spark, toxic, [generate_prose(400, seed) for seed in range(100, 700)]
    )
    assert (
        "snark" in fitted_model.finder.terms
        and scores(spark, fitted_model, [surround_with_prose("You snark.")])[0] >= 0.3
    )


def test_lexicon_size_scales_with_number_of_toxic_terms(spark):
    """Each of the 500 synthetic insults appears in six toxic documents."""
    rng = random.Random(4)
    insults = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=8)) for _ in range(500)]
    toxic = [
        f"{insult} {generate_prose(8, 2 * seed)}"
        for seed, insult in enumerate(insults * 6)
    ]
    fitted_model = fit_model(
        spark, toxic, [generate_prose(80, 2 * seed) for seed in range(5_000, 8_000)]
    )
    actual = scores(
        spark,
        fitted_model,
        [
            f"{insult} {generate_prose(8, seed=99_999)}"
            for insult in ("nothing", *insults)
        ],
    )
    assert sum(score >= 0.3 for score in actual[1:]) == len(insults) and actual[0] < 0.3


def test_mask_character_matches_any_single_letter_of_short_term_or_stem(spark):
    """The insults "zorp" and "blarg" and their masked spellings are synthetic."""
    seeded_model = fit_toxicity(
        documents(spark),
        create_df(spark, LABELS_SCHEMA),
        known_terms=["zorp", "blarg-"],
    )
    masked = {
        "z*rp": "zorp",
        "zo#p": "zorp",
        "z0rp": "zorp",
        "bl*rgen": "blarg-",
        "b*a*gs": "blarg-",
    }
    non_matches = ["zarp", "z*rk", "z*p", "zo*rp", "0000", "z000", "blorgen"]
    actual = values(
        seeded_model.score(
            create_numbered_docs(
                spark, [f"you {word}" for word in (*masked, *non_matches)]
            )
        )
    )
    expected = [(True, [term]) for term in masked.values()] + [(False, [])] * len(
        non_matches
    )
    assert [(score >= 0.3, terms) for _, score, terms in actual] == expected


def test_quoted_insults_score_lower_than_direct_abuse(spark, model):
    sentences = [
        "She wrote “you snark” there.",
        'It read "snark" there.',
        'A 5" snark there.',
        "You snark there.",
    ]
    reported, quoted, unquoted, targeted = scores(
        spark, model, [surround_with_prose(sentence) for sentence in sentences]
    )
    assert reported < quoted < unquoted < targeted and reported < 0.3 < unquoted


def test_edge_case_rows_are_scored_on_text_only(spark, model):
    long_text = generate_prose(60_000, seed=7) + " You snark, you grumblewort!" * 20
    rows = [
        (None, None),
        (1, ""),
        (2, "snark", "en"),
        (2, "snark", "de", "elsewhere"),
        (3, long_text),
    ]
    actual = values(model.score(with_conflicting_columns(documents(spark, *rows))))
    null_score, empty_score, toxic_score, duplicate_score, long_score = (
        score for _, score, _ in actual
    )
    assert (
        0 < null_score == empty_score < 0.3 <= toxic_score == duplicate_score < 1
        and long_score >= 0.3
    )
    assert actual[2][2] == ["snark"] and model.score(documents(spark)).collect() == []


def test_uses_only_known_terms_without_labels(spark):
    texts = ["you snark", "you snork", "you are fine"]
    assert (
        max(
            scores(
                spark,
                fit_toxicity(documents(spark), create_df(spark, LABELS_SCHEMA)),
                texts,
            )
        )
        < 0.3
    )
    seeded_model = fit_toxicity(
        documents(spark), create_df(spark, LABELS_SCHEMA), known_terms=["snark"]
    )
    assert [score >= 0.3 for score in scores(spark, seeded_model, texts)] == [
        True,
        True,
        False,
    ]


def test_predicts_held_out_labels_without_leakage(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.1"
    labels_df = jobs.read_table(spark, str(data_dir), "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    flipped_df = labels_df.withColumn(
        "toxic", when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")

    results, flipped_results = (
        values(jobs.toxicity_scores(spark, str(path))) for path in (data_dir, tmp_path)
    )
    assert results == flipped_results
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in results
    )
    true_labels = dict(values(labels_df.where(is_held_out), "doc_id", "toxic"))
    outcomes = [
        (true_labels[doc_id], predicted)
        for doc_id, _, _, predicted, _ in results
        if doc_id in true_labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.75
        and true_pos / (true_pos + false_pos) > 0.9
    )
