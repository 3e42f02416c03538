"""Readers for the Parquet tables in a corpus directory, and deterministic training/held-out splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one of `documents` (doc_id, text), `labels` (doc_id, toxic), `benchmark` (item_id, text) or `pages`."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def _in_fold(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def label_is_held_out() -> Column:
    """Return a predicate matching the 25% of `doc_id` values whose labels are held out for evaluation."""
    return _in_fold(4, 2)


def text_is_held_out() -> Column:
    """Return a predicate matching the 10% of `doc_id` values whose texts are excluded from language model training."""
    return _in_fold(10, 0)


def read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    return read_corpus_table(spark, source, "labels").filter(~label_is_held_out())
