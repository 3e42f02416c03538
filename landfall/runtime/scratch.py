"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.runtime.session import is_local, run_concurrently, temporary_conf
from landfall.runtime.sizing import can_broadcast
from landfall.sources import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Without this setting, shuffle files stay on the executors until their plan is garbage-collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
    return sc.getCheckpointDir()


def _get_app_scratch_dir(spark: SparkSession) -> str:
    return f"{_get_scratch_root(spark)}/landfall-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this Spark application's scratch directory."""
    return f"{_get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _write_and_read_back(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(path)
    materialized = df.sparkSession.read.schema(df.schema).parquet(path)
    return materialized.select(*df.columns) if partition_by else materialized


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to shared storage so it is computed only once, and return a scan of the result.

    This truncates the lineage and survives executor loss. Unlike a cache, it also gives downstream steps
    column pruning and accurate size statistics, which Spark uses to choose broadcast joins.
    """
    return _write_and_read_back(
        df, new_scratch_path(df.sparkSession, "step"), *partition_by
    )


def materialize_unless_broadcastable(df: DataFrame) -> DataFrame:
    """Materialize a join input that is likely small, unless Spark's size estimate already allows a broadcast."""
    return df if can_broadcast(df) else materialize(df)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer for intermediate tables, cleaning up the tables and their shuffle files by block exit.

    Only the temporary directory created here is deleted. Use `materialize` for results that must outlive the block.
    """
    with storage.temporary_folder(
        spark, f"{_get_app_scratch_dir(spark)}/work"
    ) as temp_dir:
        with temporary_conf(spark, _SHUFFLE_CLEANUP_CONF):
            yield lambda df: _write_and_read_back(df, f"{temp_dir}/{uuid.uuid4().hex}")
