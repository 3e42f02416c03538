"""Queries that run each operator with its production settings on a full table in a corpus directory.

Each query returns a compact report of counts and digests instead of the texts and IDs that the operator produces.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, char_length, col, lit, sha2, size

from landfall.llm.decontamination import LeakThresholds, find_leaks
from landfall.llm.fingerprints import (
    estimate_cosine_similarity,
    splice_with_next,
    to_hex,
)
from landfall.llm.language_model import fit_language_model, score_documents
from landfall.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from landfall.llm.packing import pack_documents
from landfall.llm.repeats import mark_repeats
from landfall.llm.spans import total_length
from landfall.llm.tables import (
    label_is_held_out,
    read_corpus_table,
    text_is_held_out,
    read_training_labels,
)
from landfall.llm.token_store import audit_token_store, write_token_store
from landfall.llm.tokens import default_tokenizer_file
from landfall.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from landfall.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from landfall.runtime.scratch import new_scratch_path

# Crawl policy as (host, path prefix, verdict). A host also matches all of its subdomains.
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document is covered by repeats of at least 400 bytes, with a digest of the remainder.

    Fifty words are often shorter than 400 bytes, so repeated passages of at least 50 words are also counted.
    """
    return mark_repeats(
        read_corpus_table(spark, source, "documents"), min_bytes=400, passage_words=50
    ).select(
        "doc_id",
        "n_bytes",
        total_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        total_length(col("passages")).alias("n_passage_words"),
        size("passages").cast("long").alias("n_passages"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 3-word shingles and a similarity threshold of 0.9."""
    return near_duplicate_classes(
        read_corpus_table(spark, source, "documents"),
        SimilarityConfig(words=3, threshold=0.9),
    )


def paragraph_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compare each document's fingerprint before and after replacing its last quarter with text from the next one."""
    lanes = col("lanes")
    edited_lanes = col("edited_lanes")
    return splice_with_next(
        read_corpus_table(spark, source, "documents"), share=0.25
    ).select(
        "doc_id",
        char_length("text").cast("long").alias("n_chars"),
        sha2("edited_text", 256).alias("edited_sha256"),
        to_hex(lanes).alias("fingerprint"),
        to_hex(edited_lanes).alias("edited_fingerprint"),
        estimate_cosine_similarity(lanes, edited_lanes).alias("near_edited"),
        estimate_cosine_similarity(lanes, col("next_lanes")).alias("near_next"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each page is allowed, using its own rule and falling back to the rules for its aliases."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(read_corpus_table(spark, source, "pages"), rules)


def packed_sequences(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 4,096 tokens and return the position of each document chunk."""
    docs = read_corpus_table(spark, source, "documents")
    return pack_documents(
        docs,
        tokenizer_file or default_tokenizer_file(),
        end_id=1,
        capacity=4096,
        keep_ids=False,
    )


def stored_tokens(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents to a new token store at `output`, then read it back and summarize each document."""
    output = output or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, source, "documents")
    write_token_store(
        docs, output, tokenizer_file or default_tokenizer_file(), end_id=2
    )
    return audit_token_store(spark, output)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, source, "documents")
    return score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, source))
    ).select(
        "doc_id",
        label_is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_abusive",
        "n_mentioned",
        "n_misspelled",
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on all but the held-out documents."""
    docs = read_corpus_table(spark, source, "documents")
    model = fit_language_model(docs.filter(~text_is_held_out()))
    return score_documents(docs, model).select(
        "doc_id",
        text_is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching items."""
    docs, items = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items, LeakThresholds(words=10, coverage=1.0)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
