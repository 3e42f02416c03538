"""Toxicity scoring with a lexicon learned from labelled examples.

Words that occur almost exclusively in toxic examples become lexicon terms. Terms are fuzzy-matched with
Levenshtein automata and weighted by context, so a quoted insult counts far less than a direct one
(see `abuse_evidence`). Logistic regression converts these features into a probability. The model is bounded
in size and broadcast, so scoring a corpus requires no shuffle.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    length,
    lit,
    tanh,
    xxhash64,
)

from landfall.llm.abuse_evidence import N_FEATURES, TermMatcher, tokenize_with_quotes
from landfall.llm.batches import (
    iter_chunks,
    map_texts,
    set_default_batch_size,
    broadcast_by_value,
)
from landfall.llm.columns import once, packed
from landfall.llm.levenshtein import MAX_TERM_LENGTH
from landfall.llm.shingles import compute_shingle_sets
from landfall.runtime.scratch import workspace

MAX_EXAMPLES = 100_000
MAX_TERMS = 5_000
BENIGN_WORDS_PER_TERM = 40
TOXICITY_THRESHOLD = 0.3

# Priors: the probability that a word is abusive, and the probability that a text containing an abusive
# word is toxic.
_ABUSIVE_WORDS, _TOXIC_GIVEN_ABUSIVE = 0.002, 0.9
_MIN_WEIGHT = 0.05
_SCORES_TYPE = "struct<score: double, n_abusive: bigint, n_mentioned: bigint, n_misspelled: bigint>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of lowercase `terms` with weights up to 1. The default coefficients suit a hand-curated lexicon."""

    terms: Mapping[str, float]
    innocent: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = (20.0, 2.0, 0.5)
    intercept: float = -5.0


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, deduplicated by label and minimum shingle hash so copies are not overweighted."""

    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes[:1].tobytes() for hashes in compute_shingle_sets(texts, 5)],
            pa.binary(),
        )

    valid_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").cast("int")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.select("doc_id", "text").join(broadcast(doc_labels), "doc_id")
    fingerprinted = examples.withColumn(
        "family", map_texts("text", min_shingle_hash, "binary")
    )
    return (
        fingerprinted.groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("family")
    )


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Return the document frequency of each `word` in the `toxic` and `clean` examples."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = tokenize_with_quotes(chunk["text"])
            pair_keys = np.sort(
                words.codes * np.int64(len(chunk))
                + np.repeat(np.arange(len(chunk)), words.counts)
            )
            word_codes, text_indices = np.divmod(
                pair_keys[np.diff(pair_keys, prepend=-1) != 0], len(chunk)
            )
            is_toxic = chunk["toxic"].to_numpy()[text_indices] == 1
            counts = [
                np.bincount(word_codes[mask], minlength=len(words.spellings))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [words.spellings.cast(pa.string()), *counts], ["word", "toxic", "clean"]
            )

    partial_counts = examples.mapInArrow(
        count_partition, "word string, toxic bigint, clean bigint"
    )
    grouped = partial_counts.filter(length("word").between(2, MAX_TERM_LENGTH)).groupBy(
        "word"
    )
    return grouped.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _estimate_term_weight(toxic: Column, clean: Column, base_rate: float) -> Column:
    """Return the posterior probability that a word is abusive, given its toxic and clean document counts."""
    log_odds = (
        math.log(_ABUSIVE_WORDS / (1 - _ABUSIVE_WORDS))
        + toxic * math.log(_TOXIC_GIVEN_ABUSIVE / base_rate)
        + clean * math.log((1 - _TOXIC_GIVEN_ABUSIVE) / (1 - base_rate))
    )
    return (1 + tanh(log_odds / 2)) / 2


def _learn_terms(counts: DataFrame, max_terms: int) -> dict[str, list[float]]:
    """Learn three weights per term: leaving out one clean example, leaving out one toxic example, and using all."""
    toxic, clean = col("toxic"), col("clean")
    base_rate = min(
        0.5,
        counts.agg((F.sum(toxic) + 1) / (F.sum(toxic + clean) + 2)).first()[0] or 0.5,
    )
    variants = [
        (toxic, greatest(clean - 1, lit(0))),
        (toxic - 1, clean),
        (toxic, clean),
    ]
    weighted = counts.withColumn(
        "weights",
        array(*(_estimate_term_weight(*variant, base_rate) for variant in variants)),
    )
    candidates = weighted.filter(array_max("weights") >= _MIN_WEIGHT)
    top_terms = candidates.orderBy(
        col("weights")[2].desc(), toxic.desc(), "word"
    ).limit(max_terms)
    return {
        row.word: [weight * (weight >= _MIN_WEIGHT) for weight in row.weights]
        for row in top_terms.collect()
    }


def _find_benign_words(counts: DataFrame, terms: Mapping[str, float]) -> frozenset[str]:
    """Return the most frequent words in clean examples that are false-positive fuzzy matches for `terms`."""
    matcher = broadcast_by_value(counts.sparkSession, TermMatcher(terms))
    clean_words = counts.filter("clean > toxic")
    fuzzy_matches = clean_words.filter(
        map_texts("word", lambda words: matcher.value.matches(words), "boolean")
    )
    most_frequent = fuzzy_matches.orderBy(desc("clean"), "word").limit(
        BENIGN_WORDS_PER_TERM * len(terms)
    )
    return frozenset(most_frequent.agg(collect_list("word")).first()[0]) - frozenset(
        terms
    )


def _calibrate(
    model: ToxicityModel, examples: DataFrame, leave_one_out_weights: np.ndarray
) -> ToxicityModel:
    """Fit the regression coefficients, computing each example's features with leave-one-out term weights."""
    matcher = broadcast_by_value(
        examples.sparkSession, TermMatcher(model.terms, model.innocent)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            matches = matcher.value(chunk["text"])
            features = matches.features(
                leave_one_out_weights[
                    matches.term, chunk["toxic"].to_numpy()[matches.text]
                ]
            )
            yield pa.record_batch(
                {"label": chunk["toxic"], "features": features.tolist()}
            )

    # Constrain the coefficients to be non-negative so that more evidence never lowers a score.
    lower_bounds = Matrices.dense(1, N_FEATURES, [0.0] * N_FEATURES)
    regression = LogisticRegression(
        regParam=1e-4, maxIter=40, tol=1e-5, lowerBoundsOnCoefficients=lower_bounds
    )
    with workspace(examples.sparkSession) as store:
        training_df = store(
            examples.mapInArrow(extract_features, "label int, features array<double>")
        )
        parallelism = examples.sparkSession.sparkContext.defaultParallelism
        fitted = regression.fit(
            training_df.withColumn("features", array_to_vector("features")).coalesce(
                parallelism
            )
        )
    return replace(
        model,
        coefficients=tuple(fitted.coefficients.toArray().tolist()),
        intercept=fitted.intercept,
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a model on up to `max_examples` labelled documents, sampled by a hash of their IDs.

    `labels` has columns `doc_id` and `toxic`. Null labels are ignored, and conflicting labels resolve to toxic.
    Up to `max_terms` terms are learned, and `known_terms` are added with full weight. Unless both classes are
    present, the model has only the known terms and the default coefficients.
    """
    set_default_batch_size(docs.sparkSession)
    known_weights = {term.lower(): [1.0, 1.0, 1.0] for term in known_terms}
    with workspace(docs.sparkSession) as store:
        examples = store(_select_training_examples(docs, labels, max_examples))
        if examples.select("toxic").distinct().count() < 2:
            return ToxicityModel(dict.fromkeys(known_weights, 1.0))
        counts = store(_count_words_by_label(examples))
        terms = _learn_terms(counts, max_terms) | known_weights
        weights = np.array(list(terms.values())).reshape(-1, 3)
        lexicon = dict(zip(terms, weights[:, 2].tolist()))
        model = ToxicityModel(lexicon, _find_benign_words(counts, lexicon))
        return _calibrate(model, examples, weights) if terms else model


def _score_texts(spark: SparkSession, model: ToxicityModel, text_column: str) -> Column:
    set_default_batch_size(spark)
    matcher = broadcast_by_value(spark, TermMatcher(model.terms, model.innocent))
    weights = np.array(list(model.terms.values()))
    coefficients = model.coefficients
    intercept = model.intercept

    def score_batch(texts: pa.Array) -> pa.Array:
        matches = matcher.value(texts)
        log_odds = matches.features(weights[matches.term]) @ coefficients + intercept
        masks = {
            "n_abusive": matches.context >= 1,
            "n_mentioned": matches.context < 1,
            "n_misspelled": matches.edits > 0,
        }
        counts = {
            name: matches.per_text(mask).astype(np.int64)
            for name, mask in masks.items()
        }
        return pa.record_batch(
            {"score": np.exp(-np.logaddexp(0, -log_odds))} | counts
        ).to_struct_array()

    return once(map_texts(text_column, score_batch, _SCORES_TYPE)).alias("scores")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, a `score` from 0 to 1, and counts of abusive, mentioned and misspelled terms.

    Scores depend only on the text, so null and duplicate IDs need no special handling. Null or empty texts get
    the model's minimum score, like any text with no matching terms.
    """
    return docs.select("doc_id", _score_texts(docs.sparkSession, model, "text")).select(
        "doc_id", "scores.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`. Texts with no matching terms are always kept."""
    scored = packed(docs).select(
        "row", _score_texts(docs.sparkSession, model, "row.text")
    )
    has_no_matches = expr("scores.n_abusive + scores.n_mentioned = 0")
    return scored.filter(has_no_matches | (col("scores.score") < threshold)).select(
        "row.*"
    )
