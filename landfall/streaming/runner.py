"""Read incoming files as a stream and upsert micro-batches into keyed tables."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from landfall.runtime.session import is_local
from landfall.schemas import RAW_TABLES
from landfall.sources import storage
from landfall.sources.keyed_table import KeyedTable
from landfall.sources.lake import Lake
from landfall.sources.tables import is_parquet, read_table

# By default, Spark ignores files more than a week older than the newest file it has seen.
_FILE_SOURCE_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": True}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = threading.Lock()


def read_table_stream(
    lake: Lake,
    source: str,
    table: str,
    inbox: str | None = None,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream a raw table's Parquet files from the `inbox` directory using the table's declared schema.

    If `inbox` is not set, stream the stored table's own files. This backfills a new stream, and later runs
    pick up any files added since.
    """
    if inbox is None and is_parquet(lake.spark, source, table):
        # Unlike a plain path, a glob pattern works for both single-file tables and directories.
        inbox = f"{source}/{{{table}.parquet}}"
    reader = lake.spark.readStream.schema(RAW_TABLES[table])
    reader = reader.options(
        maxFilesPerTrigger=max_files_per_trigger, **_FILE_SOURCE_OPTIONS
    )
    return reader.parquet(inbox or _stage_landed(lake, source, table))


def _stage_landed(lake: Lake, source: str, table: str) -> str:
    """Append new rows from a table's landed files to a Parquet staging copy and return its path."""
    staging_path = lake.path(f"replay/{table}")
    source_df = read_table(lake.spark, source, table)
    storage.make_folder(lake.spark, staging_path)
    source_df.exceptAll(
        lake.spark.read.schema(source_df.schema).parquet(staging_path)
    ).write.mode("append").parquet(staging_path)
    return staging_path


def start_upsert_stream(
    table: KeyedTable,
    updates: DataFrame,
    trigger_interval: str | None = None,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply `transform_batch` to each micro-batch's new or changed rows and upsert the result exactly once.

    On restart, Spark replays the last batch, which the table detects by its label. The checkpoint is stored
    in the table directory so the two stay together. The query stops once it has caught up, unless a
    `trigger_interval` such as '1 minute' is set, in which case it keeps polling for files.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id:012d}"
        if label > table.label:
            table.upsert(transform_batch(batch_df), label)
        else:
            # Spark only commits aggregation state when the batch output is evaluated.
            batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = updates.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/_checkpoint"
    )
    return _start(
        updates.sparkSession, writer.foreachBatch(upsert_batch).trigger(**trigger)
    )


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, capping shuffle partitions at the core count in local mode.

    A query copies the session config at startup, then commits one state store per shuffle partition in
    every micro-batch. Adaptive query execution cannot coalesce these partitions.
    """
    if not is_local(spark):
        return writer.start()
    with _QUERY_START_LOCK:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            min(int(original_partitions), spark.sparkContext.defaultParallelism),
        )
        try:
            return writer.start()
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
