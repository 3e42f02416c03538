"""Store token IDs as Parquet list columns, laid out for predicate pushdown and column pruning.

A store is a directory of files with `doc_id`, `n_tokens`, `token_ids` and a `metadata` struct. Files and their
rows are ordered by `doc_id`, so a filter on it skips row groups using their statistics and pages using the page
indexes. Reading only lengths or metadata never touches the token ID pages.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from landfall.llm.batches import iter_chunks, set_default_batch_size, broadcast_by_value
from landfall.llm.tokens import Encoder, compute_checksums
from landfall.llm.totals import (
    find_range_index,
    compute_range_boundaries,
    with_exclusive_prefix_sum,
)
from landfall.runtime.scratch import materialize
from landfall.runtime.session import temporary_conf

# The Parquet v2 writer delta-encodes integers when dictionary encoding is disabled.
_ENCODING_OPTIONS = {
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.writer.version": "v1"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"},
}
# Spark's default batch size of 4,096 rows assumes rows much smaller than a document's token IDs.
_SMALL_READ_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
}


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet encoding and size settings. Smaller pages make point lookups cheaper but page indexes larger."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def options(self) -> dict[str, str]:
        if self.encoding not in _ENCODING_OPTIONS:
            raise ValueError(f"encoding must be one of {', '.join(_ENCODING_OPTIONS)}")
        return _ENCODING_OPTIONS[self.encoding] | {
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            # Check sizes often: the writer's estimated check interval is unreliable when row sizes vary this much.
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "16",
        }


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    metadata_cols: Sequence[str] = (),
    layout: ParquetLayout = ParquetLayout(),
) -> None:
    """Tokenize each text, append `end_id`, and write the result to a new store along with `metadata_cols`.

    All rows are written, including duplicates. A null or empty text produces only `end_id`, and rows with a null
    `doc_id` sort first. The output directory must not already exist.
    """
    set_default_batch_size(docs.sparkSession)
    encoder = broadcast_by_value(docs.sparkSession, Encoder(tokenizer_file, end_id))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            ids, bounds = encoder.value(chunk["text"])
            with_counts = chunk.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(bounds))
            )
            yield with_counts.append_column(
                "token_ids", pa.ListArray.from_arrays(bounds, ids)
            )

    passthrough_cols = (
        [struct(*metadata_cols).alias("metadata")] if metadata_cols else []
    )
    # Sort before tokenizing, since texts are smaller to shuffle than their token IDs.
    sorted_docs = docs.select(
        col("doc_id").cast("long"), *passthrough_cols, "text"
    ).orderBy("doc_id")
    schema = f"{sorted_docs.drop('text').schema.toDDL()}, n_tokens bigint, token_ids array<int>"
    sorted_docs.mapInArrow(tokenize_batches, schema).write.options(
        **layout.options()
    ).parquet(path)


def read_token_store(
    spark: SparkSession, path: str, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Read the store, optionally filtered to `doc_id` in [`first`, `last`]. Select only the columns you need."""
    docs = spark.read.parquet(path)
    if first is not None:
        docs = docs.filter(col("doc_id") >= first)
    return docs if last is None else docs.filter(col("doc_id") <= last)


def with_stream_offsets(lengths: DataFrame) -> DataFrame:
    """Add `start`, the total token count of all preceding documents, to rows with `doc_id` and `n_tokens`.

    Ties on `doc_id` are broken by the remaining columns.
    """
    range_index = find_range_index(
        col("doc_id"), compute_range_boundaries(lengths, "doc_id")
    )
    return with_exclusive_prefix_sum(
        lengths, "start", col("n_tokens"), range_index, ["doc_id", *lengths.columns]
    )


def audit_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read back all token IDs and return each document's `start`, `n_tokens` and `ids_crc32`."""

    def checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["token_ids"]
            counts = ids.value_lengths().cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": counts,
                    "ids_crc32": compute_checksums(ids),
                }
            )

    docs = read_token_store(spark, path).select("doc_id", "token_ids")
    with temporary_conf(spark, _SMALL_READ_BATCH_CONF):
        checksums = materialize(
            docs.mapInArrow(
                checksum_batches, "doc_id bigint, n_tokens bigint, ids_crc32 bigint"
            )
        )
    return with_stream_offsets(checksums).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )
