"""Readers, writers and manifests for folders that store one record per file."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, collect_list, count, pmod, xxhash64

from landfall.operators.joins import skew_safe_join
from landfall.runtime.scratch import materialize
from landfall.runtime.sizing import repartition_across_cores
from landfall.sources import storage
from landfall.sources.paths import extract_path_key, with_file_path
from landfall.sources.task_files import (
    list_files,
    put_file,
    read_contents,
    small_batch_conf,
    get_arrow_uri,
    is_arrow_accessible,
)


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's `content` to the UTF-8 file `path` under `root`, from the executors.

    Spark's writers cannot set output file names, so tasks write through Arrow file systems.
    """
    storage.make_folder(files_df.sparkSession, root)
    root_uri = get_arrow_uri(files_df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"].to_pylist()
            ):
                put_file(file_system, base_path, path, [content.encode()])
            yield batch.select(["path"])

    written_df = files_df.select("path", "content").mapInArrow(
        write_partition, "path string"
    )
    with small_batch_conf(files_df.sparkSession):
        written_df.write.format("noop").mode("append").save()


def _scan_files(spark: SparkSession, root: str, name_glob: str) -> DataFrame:
    if not storage.exists(spark, root):
        return spark.createDataFrame(
            [], "file_path string, length bigint, content binary"
        )
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=name_glob
    )
    return with_file_path(reader.load(root), root)


def read_keyed_texts(spark: SparkSession, root: str, key_pattern: str) -> DataFrame:
    """Read the full `text` of each non-empty file under `root`, extracting `key` from its path with `key_pattern`."""
    key = extract_path_key(key_pattern, "path")
    text = col("content").cast("string").alias("text")
    if is_arrow_accessible(spark, root):
        matched_df = list_files(spark, root).filter(
            key.isNotNull() & (col("size_bytes") > 0)
        )
        # Materialize so each file is opened only once and joins get accurate size statistics.
        files_df = materialize(
            read_contents(
                repartition_across_cores(matched_df.select("path"), "path"), root
            )
        )
    else:
        files_df = (
            _scan_files(spark, root, "*")
            .withColumn("path", col("file_path"))
            .filter(key.isNotNull())
        )
    return files_df.select(key.alias("key"), text)


def build_file_manifest(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """List the relative `path` and `size_bytes` of non-empty files ending in `suffix`, without opening them."""
    if is_arrow_accessible(spark, root):
        return materialize(
            list_files(spark, root).filter(
                col("path").endswith(suffix) & (col("size_bytes") > 0)
            )
        )
    return _scan_files(spark, root, f"*{suffix}").selectExpr(
        "file_path AS path", "length AS size_bytes"
    )


def bundle_lines(
    df: DataFrame, group_col: str, line: str, id_col: str, lines_per_bundle: int
) -> DataFrame:
    """Split the lines of each non-null group into numbered bundles of about `lines_per_bundle`.

    Returns `group_col`, `bundle` and `lines`. Larger groups get more bundles rather than larger ones. Lines are
    assigned by hashing the unique `id_col`, so the assignment is deterministic across task retries.
    """
    bundle_counts_df = df.groupBy(group_col).agg(
        ceil(count("*") / lines_per_bundle).alias("bundles")
    )
    bundle_id = pmod(xxhash64(id_col), col("bundles"))
    assigned_df = skew_safe_join(df, bundle_counts_df, [group_col]).select(
        group_col, bundle_id.alias("bundle"), line
    )
    # Repartition first to avoid a map-side partial aggregation, which would buffer lines without reducing them.
    repartitioned_df = assigned_df.repartition(group_col, "bundle")
    return repartitioned_df.groupBy(group_col, "bundle").agg(
        collect_list(line).alias("lines")
    )
