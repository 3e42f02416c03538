"""Size-based heuristics for partitioning and broadcasting DataFrames."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from landfall.runtime.session import temporary_conf

# Inputs below this size may have fewer splits than there are cores, and are cheap to shuffle.
SMALL_INPUT_BYTES = 256 << 20
# Minimum on-disk size that justifies a separate task.
MIN_TASK_BYTES = 128 << 10
# Target number of rows per sort task.
ROWS_PER_SORT = 500_000


def _estimate_size_bytes(df: DataFrame) -> float:
    """Return the optimizer's size estimate, which is based on source file sizes and inflated by joins."""
    return (
        math.inf
        if df.isStreaming
        else int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )


def _is_small(df: DataFrame) -> bool:
    return _estimate_size_bytes(df) < SMALL_INPUT_BYTES


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def can_broadcast(df: DataFrame) -> bool:
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the session's broadcast threshold."""
    return df.hint("broadcast") if can_broadcast(df) else df


def guard_exploded_broadcast(exploded_df: DataFrame, fanout: int) -> DataFrame:
    """Prevent a join from broadcasting an exploded DataFrame whose size is underestimated.

    Spark's estimate ignores that `explode` multiplied the row count by about `fanout`. If only the adjusted
    size exceeds the broadcast threshold, add a sort-merge join hint.
    """
    size_bytes = _estimate_size_bytes(exploded_df)
    return (
        exploded_df.hint("merge")
        if size_bytes <= _get_broadcast_threshold(exploded_df) < size_bytes * fanout
        else exploded_df
    )


def estimate_parallelism(df: DataFrame) -> int:
    """Return the default parallelism, reduced if the DataFrame is too small to use every core."""
    return max(
        1,
        int(
            min(
                df.sparkSession.sparkContext.defaultParallelism,
                _estimate_size_bytes(df) / MIN_TASK_BYTES,
            )
        ),
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work.

    Large inputs already have enough splits and are not shuffled.
    """
    num_partitions = estimate_parallelism(df) if _is_small(df) else 1
    return df.repartition(num_partitions) if num_partitions > 1 else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_across_cores(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work.

    Adaptive query execution sizes tasks by input bytes and would coalesce these rows into too few partitions.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *partition_columns)


def estimate_sort_partitions(df: DataFrame) -> int:
    """Return a partition count that keeps the rows per sort task bounded as the input grows.

    Uses the row count because well-compressed files can expand to fifty times their size.
    """
    return max(estimate_parallelism(df), math.ceil(df.count() / ROWS_PER_SORT))


def small_file_read_conf(spark: SparkSession) -> AbstractContextManager:
    """Temporarily lower the file open cost (4 MB by default) so that one task can read hundreds of small files."""
    return temporary_conf(spark, {"spark.sql.files.openCostInBytes": "64k"})


def rebalance_for_write(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to produce well-sized files. Skewed partitions are split across tasks."""
    return df.hint("rebalance", *columns)


def partitioned_write_conf(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit coalescing to keep small writes parallel, since directory creation is slow at any data size."""
    return temporary_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    )
