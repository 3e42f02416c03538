"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they support every scheme Spark can write to (file, hdfs, s3a, ...).
"""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

# Spark skips files whose names start with an underscore, so the commit marker can be stored alongside the data.
MARKER = "_FINISHED.json"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a folder named `prefix` plus a random suffix, and delete it on exit."""
    folder = f"{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def drafted_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging folder and rename it to `path` on success. `path` must not already exist."""
    parent, name = posixpath.split(path.rstrip("/"))
    with temporary_folder(spark, posixpath.join(parent, f".{name}")) as staging_path:
        yield staging_path
        file_system, target = _resolve_hadoop_path(spark, path)
        if file_system.exists(target) or not file_system.rename(
            _resolve_hadoop_path(spark, staging_path)[1], target
        ):
            raise FileExistsError(f"{path} could not be made as a new folder")


def first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first non-blank line of a UTF-8 file, decompressing if needed, without reading the rest."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    jvm_class = partial(getattr, spark._jvm)
    open_stream = jvm_class(
        "org.apache.spark.sql.execution.datasources.CodecStreams"
    ).createInputStream
    stream = jvm_class("java.io.InputStreamReader")(
        open_stream(file_system.getConf(), hadoop_path), "UTF-8"
    )
    reader = jvm_class("java.io.BufferedReader")(stream)
    try:
        lines = (line.removeprefix("\ufeff") for line in iter(reader.readLine, None))
        return next(filter(str.strip, lines), None)
    finally:
        reader.close()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of a path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_marker(spark: SparkSession, folder: str, facts: dict | None) -> None:
    """Write a folder's commit marker with `facts` as its metadata. Passing None invalidates the marker."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{MARKER}")
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(facts).encode())
    finally:
        stream.close()


def read_commit_marker(spark: SparkSession, folder: str) -> dict | None:
    """Return a folder's commit metadata, or None if its marker is missing, invalidated or truncated."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{MARKER}")
    if (
        not file_system.exists(hadoop_path)
        or file_system.getFileStatus(hadoop_path).getLen() == 0
    ):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()


def has_invalid_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder's commit marker exists but is invalidated or truncated."""
    return (
        exists(spark, f"{folder}/{MARKER}")
        and read_commit_marker(spark, folder) is None
    )
