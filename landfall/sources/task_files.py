"""Executor-side listing and I/O for large numbers of files, using Arrow file systems.

Spark's readers keep the status of every file on the driver, and its writers cannot set output file names.
"""

import io
import posixpath
import uuid
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from landfall.runtime.session import temporary_conf
from landfall.sources import storage

# Approximate size of the batches exchanged between Spark and a Python worker.
BATCH_BYTES = 4 << 20
_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = "path string, size_bytes bigint, is_pending boolean"


def get_arrow_uri(spark: SparkSession, root: str) -> str:
    """Return the Arrow-compatible URI of a folder."""
    return storage.get_qualified_uri(spark, root).replace("s3a://", "s3://", 1)


def is_arrow_accessible(spark: SparkSession, root: str) -> bool:
    """Return whether Arrow can access this folder. Some storage backends are only available through Hadoop."""
    try:
        file_system, base_path = fs.FileSystem.from_uri(get_arrow_uri(spark, root))
        return file_system.get_file_info(base_path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def small_batch_conf(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the Arrow batch size in bytes to limit Python worker memory, even with large rows."""
    return temporary_conf(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def put_file(
    file_system: fs.FileSystem, base_path: str, path: str, chunks: Iterable[bytes]
) -> None:
    """Write a file under `base_path` atomically, even if multiple task attempts write it."""
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} is not a plain path under the root folder")
    path = f"{base_path}/{path}"
    folder = posixpath.dirname(path)
    # Object store uploads are already atomic. Elsewhere, write a hidden temp file and rename it into place.
    needs_temp_file = file_system.type_name in ("local", "hdfs")
    write_path = f"{folder}/.{uuid.uuid4().hex}.draft" if needs_temp_file else path
    if (
        needs_temp_file
        and file_system.get_file_info(folder).type != fs.FileType.Directory
    ):
        file_system.create_dir(folder)
    with file_system.open_output_stream(write_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    if needs_temp_file:
        file_system.move(write_path, path)


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _walk(
    root_uri: str, paths: Iterable[str], max_pending: int | None
) -> Iterator[tuple[str, int, bool]]:
    """Yield the files at or under `paths`. Once `max_pending` folders are queued, stop and yield them as pending."""
    file_system, base_path = fs.FileSystem.from_uri(root_uri)
    pending = deque(paths)
    while pending and (max_pending is None or len(pending) < max_pending):
        path = pending.popleft()
        file_info = file_system.get_file_info(posixpath.join(base_path, path))
        if file_info.is_file:
            yield path, file_info.size, False
            continue
        prefix = posixpath.join(path, "")
        for child in file_system.get_file_info(fs.FileSelector(file_info.path)):
            if _is_hidden(child.base_name):
                continue
            if child.is_file:
                yield prefix + child.base_name, child.size, False
            elif child.type == fs.FileType.Directory:
                pending.append(prefix + child.base_name)
    yield from ((path, 0, True) for path in pending)


def list_files(
    spark: SparkSession, root: str, folders: Sequence[str] = ("",)
) -> DataFrame:
    """Recursively list the relative `path` and `size_bytes` of non-hidden files in `folders` under `root`.

    A single task traverses the tree until there are enough folders for all cores, which then list them in parallel.
    """
    root_uri = get_arrow_uri(spark, root)
    parallelism = spark.sparkContext.defaultParallelism

    def expand_pending(
        max_pending: int | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_pending = batch["is_pending"].to_numpy(zero_copy_only=False)
            yield batch.filter(~is_pending)
            entries = _walk(
                root_uri, batch["path"].filter(is_pending).to_pylist(), max_pending
            )
            for chunk in batched(entries, _ENTRIES_PER_BATCH):
                yield pa.record_batch(
                    list(map(pa.array, zip(*chunk))), schema=batch.schema
                )

    seed_df = spark.range(0, 1, 1, 1).select(
        explode(lit(list(folders)).cast("array<string>")).alias("path")
    )
    pending_df = seed_df.selectExpr("path", "0L AS size_bytes", "true AS is_pending")
    top_level_df = pending_df.mapInArrow(
        partial(expand_pending, parallelism), _ENTRY_SCHEMA
    )
    return (
        top_level_df.repartition(parallelism)
        .mapInArrow(partial(expand_pending, None), _ENTRY_SCHEMA)
        .drop("is_pending")
    )


def first_lines(paths_df: DataFrame, root: str) -> DataFrame:
    """Return the first non-blank `line` of each UTF-8 file `path`, plain or gzipped, without reading the rest."""
    root_uri = get_arrow_uri(paths_df.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(root_uri)

        def read_first_line(path: str) -> str | None:
            with io.TextIOWrapper(
                file_system.open_input_stream(f"{base_path}/{path}"), "utf-8", "replace"
            ) as stream:
                return next(
                    filter(
                        str.strip,
                        (
                            line.removeprefix("\ufeff").removesuffix("\n")
                            for line in stream
                        ),
                    ),
                    None,
                )

        for batch in batches:
            lines = pa.array(
                map(read_first_line, batch["path"].to_pylist()), pa.string()
            )
            yield pa.record_batch({"path": batch["path"], "line": lines})

    return paths_df.mapInArrow(read_partition, "path string, line string")


def read_contents(paths_df: DataFrame, root: str) -> DataFrame:
    """Read the binary `content` of each file `path` under `root`."""
    root_uri = get_arrow_uri(paths_df.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(root_uri)
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with file_system.open_input_file(f"{base_path}/{path}") as stream:
                buffer.append({"path": path, "content": stream.read()})
            buffered_bytes += len(path) + len(buffer[-1]["content"])
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    return paths_df.mapInArrow(read_partition, "path string, content binary")
