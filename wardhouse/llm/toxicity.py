"""Toxicity scoring for documents, using a lexicon learned from labelled data.

Spark computes each word's document frequency in toxic and clean documents. Predictive words form the
lexicon, along with their shared stems, since each inflected form of an insult is rare on its own.
Benign words that fuzzy-match a term are allowlisted. `mentions` finds exact and misspelled terms,
downweighting those in quotations and upweighting those directed at the reader. The labels are then used
to fit a strength per term and edit distance, and to calibrate the summed evidence into a probability.
Throughout, a group of exact or near duplicates counts as one document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    left,
    length,
    lit,
    xxhash64,
)

from wardhouse.llm.batches import TextBatch, make_text_udf
from wardhouse.llm.expressions import NOT_ALPHANUMERIC, split_words
from wardhouse.llm.mentions import (
    MAX_SUFFIX_LENGTH,
    SPELLINGS_PER_TERM,
    STEM_MARK,
    ContextConfig,
    MentionFinder,
    MentionMatrix,
    normalize_text,
)
from wardhouse.llm.near_duplicates import NearDuplicateFinder
from wardhouse.runtime import materialize

# Priors: one word in a thousand is abusive, nine in ten documents containing such a word
# are toxic, and each edit scales a term's strength by 0.7.
_TERM_PRIOR_LOG_ODDS = math.log(0.001)
_P_TOXIC_GIVEN_TERM = 0.9
_DECAY_PER_EDIT = 0.7
_DEFAULT_COEFFICIENTS = (-4.0, 2.0, 1.5)

# Baseline evidence for every document, accounting for label noise and abuse that uses no lexicon term.
_BACKGROUND_EVIDENCE = 0.02

# A term is pruned if its total attribution across toxic documents is below this fraction of one document.
_NEGLIGIBLE_SHARE = 0.05

_MIN_LOG_ODDS = -3.0
_MAX_TERM_LENGTH = 40
_MIN_STEM_LENGTH = 4
_MIN_STEM_FORMS = 3
_MAX_REPEATS = 4.0
_NUM_FOLDS = 5

_MENTION_FIELDS = {
    "spellings": pa.list_(pa.int32()),
    "weights": pa.list_(pa.float64()),
    "forms": pa.list_(pa.int64()),
}
_MENTIONS_SCHEMA = pa.schema({"n_words": pa.int64(), **_MENTION_FIELDS})
_SCORES_SCHEMA = pa.schema({"score": pa.float64(), "terms": pa.list_(pa.string())})


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its per-spelling strengths, and a logistic calibration curve over the summed evidence."""

    finder: MentionFinder
    strengths: np.ndarray
    coefficients: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` in [0, 1] and the contributing ``terms`` for each row of ``docs`` (doc_id, text).

        The score depends only on the text. Null or empty text scores the same as text with no terms.
        Duplicate rows and rows with a null id are scored normally, and other columns are ignored. Text
        is never truncated, and an empty input gives an empty result.
        """

        def score_batch(texts: TextBatch) -> tuple[np.ndarray, list[list[str]]]:
            mentions = self.finder.find(texts)
            is_significant = (
                mentions.weights * self.strengths[mentions.spellings] >= 0.1
            )
            terms = [set() for _ in range(len(texts))]
            for text_idx, spelling in zip(
                mentions.texts[is_significant].tolist(),
                mentions.spellings[is_significant].tolist(),
            ):
                terms[text_idx].add(self.finder.terms[spelling // SPELLINGS_PER_TERM])
            features = _build_features(
                _compute_evidence(mentions, self.strengths), mentions.n_words
            )
            return _logistic((features * self.coefficients).sum(axis=1)), [
                sorted(doc_terms) for doc_terms in terms
            ]

        scores = make_text_udf(score_batch, _SCORES_SCHEMA)(normalize_text("text"))
        return docs.select("doc_id", scores.alias("scores")).select(
            "doc_id", "scores.*"
        )


@dataclass(frozen=True)
class _TrainingExamples:
    """Mentions, labels and sample weights for the training texts.

    Attributes:
        toxic, folds: each text's label and cross-validation fold. Duplicates share a fold.
        text_shares: per-text weight, the inverse of the number of texts with the same duplicate group and label.
        entry_shares: per-mention-entry weight, the inverse of the number of those texts that contain its spelling.
    """

    mentions: MentionMatrix
    toxic: np.ndarray
    folds: np.ndarray
    text_shares: np.ndarray
    entry_shares: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    context: ContextConfig = ContextConfig(),
    max_training_rows: int = 100_000,
) -> ToxicityModel:
    """Fit a toxicity model on the ``docs`` (doc_id, text) that have ``labels`` (doc_id, toxic: 0 or 1).

    Label rows containing nulls are ignored. Rows are deduplicated by id, taking the maximum label and
    the maximum text. With no labels, the model has only ``known_terms`` and the default calibration.
    A `NearDuplicateFinder` group counts once per distinct label, with the words of all its members.
    Every sufficiently predictive word and stem is a candidate term, with no limit on their number. A
    candidate is added to the lexicon unless its attribution across toxic documents is negligible.

    Args:
        known_terms: lower-case words, or stems like "idiot-", treated as abusive regardless of the labels.
        max_training_rows: maximum number of labelled documents to use, sampled by a hash of the id.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    deduped_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(deduped_labels.limit(max_training_rows)), "doc_id"
    )
    texts = materialize(
        labelled_docs.groupBy("doc_id", "toxic").agg(
            normalize_text(F.max("text")).alias("text")
        ),
        "sample",
    )
    sample = _with_duplicate_groups(texts)
    doc_freqs = materialize(_document_frequencies(sample), "words")

    candidates, log_ratios = _candidate_terms(doc_freqs)
    terms = list(dict.fromkeys([*known_terms, *candidates]))
    matchable_words, allowlist = _classify_fuzzy_matches(
        doc_freqs, MentionFinder(terms, context)
    )
    examples = _collect_examples(
        sample, MentionFinder(terms, context, allowlist), matchable_words
    )
    is_known = np.isin(terms, list(known_terms))
    keep_mask = is_known | (
        _attribute_toxic_docs(examples, _fit_strengths(examples, log_ratios, is_known))
        >= _NEGLIGIBLE_SHARE
    )

    finder = MentionFinder(list(compress(terms, keep_mask)), context, allowlist)
    is_known = is_known[keep_mask]
    if not keep_mask.all():
        # A word that matched a pruned term may now match a different term.
        examples = _collect_examples(sample, finder, matchable_words)
    return ToxicityModel(
        finder,
        _fit_strengths(examples, log_ratios, is_known),
        _fit_calibration_curve(examples, log_ratios, is_known),
    )


def _with_duplicate_groups(texts: DataFrame) -> DataFrame:
    """Hash ``doc_id`` to an integer and add each text's duplicate ``group``, or null if it has no duplicates."""
    hashed_docs = texts.withColumn("doc_id", xxhash64("doc_id"))
    groups = (
        NearDuplicateFinder(hashed_docs)
        .groups()
        .select("doc_id", col("component_id").alias("group"))
    )
    duplicates = materialize(groups.where(col("doc_id") != col("group")), "copies")
    representatives = duplicates.select(
        col("group").alias("doc_id"), "group"
    ).distinct()
    return hashed_docs.join(
        broadcast(duplicates.union(representatives)), "doc_id", "left"
    )


def _document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents containing each ``word``, counting duplicates once."""
    words = explode(array_distinct(split_words(col("text"), NOT_ALPHANUMERIC))).alias(
        "word"
    )
    is_duplicate = col("group").isNotNull()
    unique_doc_words, duplicate_doc_words = (
        sample.where(condition).select("group", "toxic", words)
        for condition in (~is_duplicate, is_duplicate)
    )
    label_counts = count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias(
        "clean"
    )
    return (
        unique_doc_words.union(duplicate_doc_words.distinct())
        .groupBy("word")
        .agg(*label_counts)
    )


def _candidate_terms(doc_freqs: DataFrame) -> tuple[list[str], tuple[float, float]]:
    """Return predictive words and stems by descending log odds, and the (toxic, clean) log-likelihood ratios per document."""
    toxic_total, clean_total = (
        total or 0 for total in doc_freqs.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    base_rate = min((toxic_total + 1) / (toxic_total + clean_total + 2), 0.8)
    log_ratios = math.log(_P_TOXIC_GIVEN_TERM / base_rate), math.log(
        (1 - _P_TOXIC_GIVEN_TERM) / (1 - base_rate)
    )

    log_odds = (
        _TERM_PRIOR_LOG_ODDS
        + col("toxic") * log_ratios[0]
        + col("clean") * log_ratios[1]
    )
    words = doc_freqs.where(length("word") <= _MAX_TERM_LENGTH)
    candidates = words.unionByName(_stem_counts(words)).where(log_odds >= _MIN_LOG_ODDS)
    scored = candidates.select("word", log_odds.alias("log_odds")).toArrow()
    return (
        scored.sort_by([("log_odds", "descending"), ("word", "ascending")])[
            "word"
        ].to_pylist(),
        log_ratios,
    )


def _stem_counts(doc_freqs: DataFrame) -> DataFrame:
    """Sum document frequencies by stem, keeping stems that occur in several forms in toxic documents."""
    stem_length = length("word") - col("ending")
    exploded = doc_freqs.withColumn(
        "ending", explode(lit(list(range(MAX_SUFFIX_LENGTH + 1))))
    ).where(stem_length >= _MIN_STEM_LENGTH)
    stems = exploded.groupBy(
        concat(left(col("word"), stem_length), lit(STEM_MARK)).alias("word")
    ).agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        count_if(col("toxic") > 0).alias("forms"),
    )
    return stems.where(col("forms") >= _MIN_STEM_FORMS).drop("forms")


def _classify_fuzzy_matches(
    doc_freqs: DataFrame, finder: MentionFinder
) -> tuple[frozenset[str], frozenset[str]]:
    """Split fuzzy matches into matchable words and an allowlist of words found mostly in clean documents.

    Words seen only once stay matchable. They are a proxy for out-of-vocabulary words, so the model
    can learn how reliable an unseen misspelling of each term is.
    """

    def match_batch(words: TextBatch) -> list[np.ndarray]:
        return [np.bincount(finder.find(words).texts, minlength=len(words)) > 0]

    is_match = make_text_udf(match_batch, pa.schema({"is_near": pa.bool_()}))(
        col("word")
    )["is_near"]
    is_benign = col("clean") > greatest("toxic", lit(1))
    matches = (
        doc_freqs.where(is_match)
        .select("word", is_benign.alias("is_ordinary"))
        .toArrow()
    )
    allowlist = frozenset(matches["word"].filter(matches["is_ordinary"]).to_pylist())
    return (
        frozenset(matches["word"].to_pylist())
        .difference(allowlist)
        .union(finder.terms),
        allowlist,
    )


def _collect_examples(
    sample: DataFrame, finder: MentionFinder, matchable_words: frozenset[str]
) -> _TrainingExamples:
    """Collect the sample's labels and mentions, all of which are in ``matchable_words``. Texts stay on the executors."""

    def find_mentions(texts: TextBatch) -> list[np.ndarray | pa.Array]:
        batch_mentions = finder.find(texts, among=matchable_words)
        offsets = batch_mentions.texts.searchsorted(np.arange(len(texts) + 1))
        return [
            batch_mentions.n_words,
            *(
                pa.ListArray.from_arrays(offsets, getattr(batch_mentions, name))
                for name in _MENTION_FIELDS
            ),
        ]

    with_mentions = sample.withColumn(
        "found", make_text_udf(find_mentions, _MENTIONS_SCHEMA)(col("text"))
    )
    group = coalesce("group", "doc_id").alias("group")
    table = (
        with_mentions.select("doc_id", group, "toxic", "found.*")
        .toArrow()
        .sort_by("doc_id")
    )
    text_indices = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["spellings"]).to_numpy()
    )
    entries = (pc.list_flatten(table[name]).to_numpy() for name in _MENTION_FIELDS)
    mentions = MentionMatrix(table["n_words"].to_numpy(), text_indices, *entries)
    toxic = table["toxic"].to_numpy()
    _, groups = np.unique(table["group"].to_numpy(), return_inverse=True)
    group_label_keys = 2 * groups + toxic
    return _TrainingExamples(
        mentions,
        toxic,
        groups % _NUM_FOLDS,
        _inverse_frequency_weights(group_label_keys),
        _inverse_frequency_weights(
            group_label_keys[text_indices] << 32 | mentions.spellings
        ),
    )


def _inverse_frequency_weights(keys: np.ndarray) -> np.ndarray:
    """Return weights that sum to one for each distinct key."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return 1 / counts[inverse]


def _fit_calibration_curve(
    examples: _TrainingExamples, log_ratios: tuple[float, float], is_known: np.ndarray
) -> np.ndarray:
    """Fit the calibration curve on out-of-fold evidence, to avoid label leakage from a document or its duplicates."""
    evidence = np.zeros(len(examples.toxic))
    for fold in range(_NUM_FOLDS):
        strengths = _fit_strengths(examples, log_ratios, is_known, without_fold=fold)
        is_held_out = examples.folds == fold
        evidence[is_held_out] = _compute_evidence(examples.mentions, strengths)[
            is_held_out
        ]
    return _fit_logistic_regression(
        _build_features(evidence, examples.mentions.n_words),
        examples.toxic,
        examples.text_shares,
    )


def _fit_strengths(
    examples: _TrainingExamples,
    log_ratios: tuple[float, float],
    is_known: np.ndarray,
    without_fold: int = -1,
) -> np.ndarray:
    """Fit per-spelling strengths with a noisy-OR model: a document is clean with probability ``exp(-evidence)``.

    A word that merely co-occurs with abusive terms adds no explanatory power, so it loses its
    strength once it also appears in clean documents.
    """
    mentions = examples.mentions
    toxic = examples.toxic
    is_train = examples.folds != without_fold

    def sum_by_spelling(
        text_values: np.ndarray, entry_weights: np.ndarray | float = 1.0
    ) -> np.ndarray:
        entry_values = (
            text_values[mentions.texts] * entry_weights * examples.entry_shares
        )
        return np.bincount(
            mentions.spellings, entry_values, len(is_known) * SPELLINGS_PER_TERM
        ).reshape(-1, SPELLINGS_PER_TERM)

    is_toxic = is_train & toxic
    is_clean = is_train & ~toxic
    capped_weights = np.minimum(mentions.weights, _MAX_REPEATS)
    capped_forms = np.minimum(mentions.forms, _MAX_REPEATS)
    log_odds = (
        _TERM_PRIOR_LOG_ODDS
        + sum_by_spelling(
            is_toxic * log_ratios[0] + is_clean * log_ratios[1], capped_forms
        )[:, :1]
    )
    p_abusive = np.where(is_known[:, None], 1.0, _logistic(log_odds))
    edit_decay = _DECAY_PER_EDIT ** np.arange(SPELLINGS_PER_TERM)
    strengths = p_abusive * edit_decay
    smoothed_clean_counts = sum_by_spelling(is_clean, capped_weights) + 1
    for _ in range(25):
        toxic_gradient = is_toxic / np.expm1(
            np.minimum(_compute_evidence(mentions, strengths.ravel()), 50)
            + _BACKGROUND_EVIDENCE
        )
        prior = np.hstack((p_abusive, strengths[:, :1] * edit_decay[1:]))
        target_strengths = (
            p_abusive * strengths * sum_by_spelling(toxic_gradient, capped_weights)
            + prior
        ) / smoothed_clean_counts
        strengths = np.sqrt(
            strengths * np.minimum(target_strengths, target_strengths[:, :1])
        )
    return strengths.ravel()


def _attribute_toxic_docs(
    examples: _TrainingExamples, strengths: np.ndarray
) -> np.ndarray:
    """Attribute each toxic document to its terms in proportion to their evidence, and return the total per term."""
    mentions = examples.mentions
    doc_scale = examples.toxic / (_compute_evidence(mentions, strengths) + 1)
    attributions = (
        _capped_contributions(mentions, strengths)
        * doc_scale[mentions.texts]
        * examples.entry_shares
    )
    return np.bincount(
        mentions.spellings // SPELLINGS_PER_TERM,
        attributions,
        len(strengths) // SPELLINGS_PER_TERM,
    )


def _compute_evidence(mentions: MentionMatrix, strengths: np.ndarray) -> np.ndarray:
    return np.bincount(
        mentions.texts,
        _capped_contributions(mentions, strengths),
        len(mentions.n_words),
    )


def _capped_contributions(mentions: MentionMatrix, strengths: np.ndarray) -> np.ndarray:
    """Return each entry's evidence, with its weight capped at `_MAX_REPEATS` so that further repeats add nothing."""
    return np.minimum(mentions.weights, _MAX_REPEATS) * strengths[mentions.spellings]


def _build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix: an intercept, log1p of the evidence, and log1p of the evidence per 100 words."""
    density = 100 * evidence / np.maximum(n_words, 20)
    return np.column_stack(
        (np.ones(len(evidence)), np.log1p(evidence), np.log1p(density))
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit coefficients with damped Newton steps and L2 regularisation towards the default coefficients."""
    prior_mean = coefficients = np.array(_DEFAULT_COEFFICIENTS)
    for _ in range(50):
        predictions = _logistic(features @ coefficients)
        gradient = features.T @ (weights * (labels - predictions)) - (
            coefficients - prior_mean
        )
        hessian = (
            features.T * weights * predictions * (1 - predictions)
        ) @ features + np.eye(len(prior_mean))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients + step / max(np.abs(step).max(), 1)
    return coefficients
