"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory, which also contains
the `labels` and `benchmark` tables. Null and empty texts pass every stage and are packed as a single end token.
Extra columns are passed through unchanged until the last stage. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, coalesce

from landfall.llm.decontamination import remove_leaks
from landfall.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from landfall.llm.packing import pack_documents
from landfall.llm.repeats import remove_repeats
from landfall.llm.tables import read_corpus_table, read_training_labels
from landfall.llm.tokens import default_tokenizer_file
from landfall.llm.toxicity import drop_toxic, fit_toxicity
from landfall.runtime.scratch import materialize, workspace

# Minimum length of a repeated passage to remove. Four bytes per word is well below the average for prose.
MIN_REPEAT_WORDS = 50
MIN_REPEAT_BYTES = 4 * MIN_REPEAT_WORDS


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars`, if the column exists, after passages have been removed."""
    if "n_chars" not in docs.columns:
        return docs
    length = char_length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a toxicity lexicon on the training labels and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster, and deduplicate repeated rows."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages wherever they repeat, and drop documents with no remaining content."""
    return _update_char_counts(
        remove_repeats(docs, min_bytes=MIN_REPEAT_BYTES, min_words=MIN_REPEAT_WORDS)
    )


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that are mostly contaminated."""
    return _update_char_counts(
        remove_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def packed_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token IDs and its position in a packed sequence of at most 4,096 tokens."""
    return pack_documents(docs, default_tokenizer_file(), end_id=1, capacity=4096)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_passages),
    ("packing", packed_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
