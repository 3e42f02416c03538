"""List and prune landed files by path so that a job opens only the files it needs."""

import re
import sys
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from itertools import batched
from posixpath import basename
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id, substring_index

from landfall.operators.joins import skew_safe_join
from landfall.operators.reshape import union_by_name
from landfall.runtime.scratch import materialize
from landfall.runtime.session import (
    MAX_CONCURRENT_ACTIONS,
    run_concurrently,
    temporary_conf,
)
from landfall.runtime.sizing import small_file_read_conf
from landfall.schemas import TIMESTAMP_NTZ, LONG, STRING, build_struct
from landfall.sources import storage, task_files
from landfall.sources.paths import date_of_folder, with_file_path

# Metadata columns added by a scan: source file, modification time and a number that increases within the file.
FILE_COLUMNS = build_struct(file_path=STRING, landed_at=TIMESTAMP_NTZ, line_no=LONG)
# A generated `row_no` stores the line number in its low bits and the file number in its high bits.
_LINE_BITS = 33
# Up to this many files, reading on the driver is faster than launching a Spark job.
FEW_FILES = 32
# The driver keeps the status of every file in a scan in memory, so larger file sets are scanned in batches.
FILES_PER_SCAN = 20_000
_UNPACKED_BY_HADOOP = (".bz2", ".deflate", ".gzip", ".lz4", ".snappy", ".zst", ".zstd")


class InputError(ValueError):
    """Raised when input is missing or lacks the required columns and types."""


def with_line_no(rows: DataFrame) -> DataFrame:
    return rows.withColumn("line_no", monotonically_increasing_id() % (1 << _LINE_BITS))


def _file_listing_conf(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap file listing parallelism. By default, Spark runs one task per path for large listings."""
    parallelism = str(2 * spark.sparkContext.defaultParallelism)
    return temporary_conf(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Files:
    """A set of files, stored as sorted `paths` relative to a `root` directory."""

    spark: SparkSession
    root: str
    paths: tuple[str, ...]

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        folders: Sequence[str] | None = None,
        names: Collection[str] = (),
    ) -> "Files":
        """Recursively list the non-hidden files under `root`, or under the given `folders` within it.

        If `names` is given, include only files with one of those base names.
        """
        if folders is None:
            folders = [""] if storage.exists(spark, root) else []
        if folders and task_files.is_arrow_accessible(spark, root):
            paths_df = task_files.list_files(spark, root, folders).select("path")
            matched_df = (
                paths_df.filter(substring_index("path", "/", -1).isin(*names))
                if names
                else paths_df
            )
            return cls(
                spark, root, tuple(sorted(matched_df.toArrow()["path"].to_pylist()))
            )
        with _file_listing_conf(spark):
            reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
            uris = reader.load(
                [_escape_glob(f"{root}/{folder}") for folder in folders]
            ).inputFiles()
        prefix = (
            unquote(urlsplit(storage.get_qualified_uri(spark, root)).path).rstrip("/")
            + "/"
        )
        paths = (unquote(urlsplit(uri).path).removeprefix(prefix) for uri in uris)
        return cls(
            spark,
            root,
            tuple(
                sorted(path for path in paths if not names or basename(path) in names)
            ),
        )

    def only(self, paths: Iterable[str]) -> "Files":
        return replace(self, paths=tuple(sorted(paths)))

    def dates(self) -> set[date]:
        return set(map(date_of_folder, self.paths)) - {None}

    def of_date(self, day: date | None) -> "Files":
        """Select the files in the given date partition, plus undated files, which apply to every date."""
        return self.only(
            path for path in self.paths if date_of_folder(path) in (day, None)
        )

    def first_lines(self) -> dict[str, str]:
        """Return the first non-blank line of each file. Large file sets are read on the executors when possible."""
        lines = {}
        if len(self.paths) > FEW_FILES and task_files.is_arrow_accessible(
            self.spark, self.root
        ):
            lines = self._first_lines_from_tasks(
                [p for p in self.paths if not p.endswith(_UNPACKED_BY_HADOOP)]
            )
        remaining_paths = [path for path in self.paths if path not in lines]
        reads = (
            partial(storage.first_line, self.spark, f"{self.root}/{path}")
            for path in remaining_paths
        )
        lines.update(zip(remaining_paths, run_concurrently(self.spark, *reads)))
        return {path: lines[path] for path in self.paths if lines[path]}

    def _first_lines_from_tasks(self, paths: Sequence[str]) -> dict[str, str | None]:
        paths_df = self.spark.createDataFrame(
            pa.table({"path": pa.array(paths, pa.string())})
        )
        repartitioned_df = paths_df.repartition(
            self.spark.sparkContext.defaultParallelism
        )
        batches = (
            task_files.first_lines(repartitioned_df, self.root).toArrow().to_batches()
        )
        # Most files have the same first line, so intern it to save memory.
        return {
            row["path"]: row["line"] and sys.intern(row["line"])
            for batch in batches
            for row in batch.to_pylist()
        }

    def scan(self, reader: DataFrameReader) -> DataFrame:
        """Read the files and add `FILE_COLUMNS`. The reader must have a schema and must not split files.

        Large file sets are parsed eagerly in batches and materialized to scratch storage.
        """
        if len(self.paths) <= FILES_PER_SCAN:
            return self._scan(reader, self.paths)
        return self.scan_in_shares(reader, lambda rows: rows)

    def scan_in_shares(
        self, reader: DataFrameReader, keep: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Scan the files in bounded batches, transform each with `keep` and union the materialized results.

        Batches run concurrently so that the executors parse one while the driver lists the next.
        """

        def materialize_batch(paths: Sequence[str]) -> DataFrame:
            return materialize(keep(self._scan(reader, paths)))

        batches = list(
            batched(self.paths, FILES_PER_SCAN // MAX_CONCURRENT_ACTIONS)
        ) or [()]
        with small_file_read_conf(self.spark):
            return union_by_name(
                run_concurrently(
                    self.spark,
                    *(partial(materialize_batch, paths) for paths in batches),
                )
            )

    def _scan(self, reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
        with _file_listing_conf(self.spark):
            df = reader.option("recursiveFileLookup", True).load(
                [_escape_glob(f"{self.root}/{path}") for path in paths]
            )
        df = df.withColumn(
            "landed_at",
            expr("convert_timezone('UTC', _metadata.file_modification_time)"),
        )
        return with_line_no(with_file_path(df, self.root))

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Fill null `row_no` values in scanned rows with numbers ordered by date, path and line."""
        sorted_paths = sorted(
            self.paths, key=lambda path: (date_of_folder(path) or date.min, path)
        )
        file_index = pa.table(
            {
                "file_path": pa.array(sorted_paths, pa.string()),
                "file_no": np.arange(len(sorted_paths)),
            }
        )
        joined_df = skew_safe_join(
            rows, self.spark.createDataFrame(file_index), ["file_path"]
        )
        return joined_df.withColumn(
            "row_no",
            expr(f"coalesce(row_no, shiftleft(file_no, {_LINE_BITS}) + line_no)"),
        )
