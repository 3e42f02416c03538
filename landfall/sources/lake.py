"""Job output storage: date-partitioned dataset snapshots, their reports, and keyed tables."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, count_if, from_json, to_json
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from landfall.functions.columns import quoted
from landfall.runtime.scratch import materialize, new_scratch_path
from landfall.runtime.session import run_concurrently
from landfall.runtime.sizing import rebalance_for_write, partitioned_write_conf
from landfall.sources import csv_files, json_files, storage
from landfall.sources.keyed_table import BucketSpec, MergeFunction, KeyedTable

_WRITE_OPTIONS = {
    "parquet": {},
    "csv": csv_files.WRITE_OPTIONS,
    "json": json_files.WRITE_OPTIONS,
}
_READ_OPTIONS = {
    "parquet": {},
    # With a null sentinel that never occurs in the data, an empty field reads as null and "" as an empty string.
    "csv": {**csv_files.READ_OPTIONS, "nullValue": "\uffffnull"},
    "json": {"mode": "FAILFAST"},
}
_EMPTY_PARTITION_VALUE = "__EMPTY_TEXT__"


class IncompleteSnapshotError(RuntimeError):
    """Raised when a requested snapshot is missing or only partially written."""


@dataclass(frozen=True)
class Dataset:
    """Storage layout of a dataset: `<name>/<date_column>=<date>/<partition_by>=.../<files>`.

    The date is the top-level partition, so a rerun overwrites one whole directory and leaves no stale partitions.
    `sort_by` sorts within each file, which enables Parquet data skipping on keys whose cardinality is too high
    for partitioning. `order_by` sorts across files. With `few_folders`, every task writes to every partition,
    which avoids a shuffle.
    """

    name: str
    format: str = "parquet"
    date_column: str = "processed_date"
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    few_folders: bool = False

    def report(self, report_name: str) -> "Dataset":
        """Return the dataset that stores the named report on this dataset."""
        return Dataset(f"reports/{self.name}/{report_name}", "json", self.date_column)

    def quarantine(self) -> "Dataset":
        """Return the dataset that stores this dataset's rejected input."""
        return Dataset(f"quarantine/{self.name}", date_column=self.date_column)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Encode rows for lossless storage in the dataset's format.

        For CSV, nested values are serialized as JSON. Empty strings in partition columns are replaced with a
        sentinel, since Spark would write them to the null partition.
        """
        json_cols = {
            field.name: to_json(field.name) for field in self._json_cells(rows.schema)
        }
        return self._swap_folder_names(
            rows.withColumns(json_cols) if json_cols else rows,
            "",
            _EMPTY_PARTITION_VALUE,
        )

    def encoded_schema(self, schema: StructType) -> StructType:
        json_fields = self._json_cells(schema)
        return StructType(
            [
                StructField(field.name, StringType()) if field in json_fields else field
                for field in schema
            ]
        )

    def decode(self, encoded_df: DataFrame, schema: StructType) -> DataFrame:
        """Reverse `encode`, restoring the original `schema`."""
        parsed_cols = {
            field.name: from_json(field.name, field.dataType)
            for field in self._json_cells(schema)
        }
        rows = self._swap_folder_names(
            encoded_df.withColumns(parsed_cols) if parsed_cols else encoded_df,
            _EMPTY_PARTITION_VALUE,
            "",
        )
        return rows.selectExpr(*map(quoted, schema.names))

    def _json_cells(self, schema: StructType) -> list[StructField]:
        return [
            field
            for field in schema
            if self.format == "csv" and not isinstance(field.dataType, AtomicType)
        ]

    def _swap_folder_names(self, rows: DataFrame, old: str, new: str) -> DataFrame:
        return (
            rows.replace(old, new, list(self.partition_by))
            if self.partition_by
            else rows
        )


class Lake:
    """Datasets and tables under one root path, which defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "lake")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keyed_table(
        self,
        name: str,
        keys: Sequence[str],
        merge_fn: MergeFunction | None = None,
        buckets: BucketSpec | None = None,
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), keys, merge_fn, buckets)

    def is_finished(self, dataset: Dataset, day: date) -> bool:
        return (
            storage.read_commit_marker(self.spark, self._folder(dataset, day))
            is not None
        )

    def withdraw(self, dataset: Dataset, day: date) -> None:
        """Invalidate a snapshot's commit marker so it cannot be read until it is rewritten."""
        if self.is_finished(dataset, day):
            storage.write_marker(self.spark, self._folder(dataset, day), None)

    def write(self, dataset: Dataset, rows: DataFrame, day: date) -> None:
        """Write `rows` as the snapshot for `day`, overwriting only that date partition."""
        writer = self._writer(
            dataset, rows.drop(dataset.date_column), dataset.partition_by
        )
        self.withdraw(dataset, day)
        self._save(
            dataset,
            writer.option("partitionOverwriteMode", "static"),
            self._folder(dataset, day),
        )
        self._finish(dataset, day, rows.schema)

    def write_all(self, snapshots: Mapping[Dataset, DataFrame], day: date) -> None:
        """Write several independent snapshots for the same day concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.write, *snapshot, day) for snapshot in snapshots.items()),
        )

    def write_days(
        self,
        dataset: Dataset,
        rows: DataFrame,
        days: Sequence[date],
        *,
        counted: bool = False,
    ) -> None:
        """Write a snapshot for each of `days`, even if it is empty. `rows` must include the date column.

        If `counted` is set, the initial write also records each day's row count, so `row_counts` can skip a scan.
        """
        rows = rows.filter(col(dataset.date_column).isin(*days))
        if any(storage.exists(self.spark, self._folder(dataset, day)) for day in days):
            # Dynamic partition overwrite would leave stale sub-partitions that the rerun no longer produces.
            staged_df = (
                materialize(rows, dataset.date_column) if len(days) > 1 else rows
            )
            dfs_by_day = {
                day: staged_df.filter(col(dataset.date_column) == day) for day in days
            }
            run_concurrently(
                self.spark,
                *(partial(self.write, dataset, dfs_by_day[day], day) for day in days),
            )
        elif days:
            observation = Observation()

            def observe_counts(rows: DataFrame) -> DataFrame:
                count_exprs = (
                    count_if(col(dataset.date_column) == day).alias(str(day))
                    for day in days
                )
                return rows.observe(observation, *count_exprs)

            partition_cols = (dataset.date_column, *dataset.partition_by)
            writer = self._writer(
                dataset, rows, partition_cols, observe_counts if counted else None
            )
            self._save(
                dataset,
                writer.option("partitionOverwriteMode", "dynamic"),
                self.path(dataset.name),
            )
            counts = observation.get if counted else {}
            commit_tasks = (
                partial(self._finish, dataset, day, rows.schema, counts.get(str(day)))
                for day in days
            )
            run_concurrently(self.spark, *commit_tasks)

    def read(self, dataset: Dataset, *days: date) -> DataFrame:
        """Read the committed snapshots for one or more days, using the schema recorded at write time."""
        markers = {
            day: storage.read_commit_marker(self.spark, self._folder(dataset, day))
            for day in days
        }
        uncommitted = [str(day) for day, marker in markers.items() if marker is None]
        if uncommitted:
            raise IncompleteSnapshotError(
                f"{dataset.name} has no finished snapshot of {', '.join(uncommitted)}"
            )
        schema = StructType.fromJson(markers[max(days)]["schema"])
        reader = self.spark.read.options(
            basePath=self.path(dataset.name), **_READ_OPTIONS[dataset.format]
        )
        paths = [self._folder(dataset, day) for day in days]
        return dataset.decode(
            reader.load(paths, dataset.format, dataset.encoded_schema(schema)), schema
        )

    def row_counts(self, dataset: Dataset, days: Sequence[date]) -> dict[date, int]:
        """Return the row count of each committed snapshot, scanning only those without a recorded count."""
        markers = {
            day: storage.read_commit_marker(self.spark, self._folder(dataset, day))
            or {}
            for day in days
        }
        counts = {day: marker.get("rows", 0) for day, marker in markers.items()}
        if uncounted_days := [
            day for day, marker in markers.items() if "rows" not in marker
        ]:
            counts.update(
                self.read(dataset, *uncounted_days)
                .groupBy(dataset.date_column)
                .count()
                .collect()
            )
        return counts

    def store(self, dataset: Dataset, rows: DataFrame, day: date) -> DataFrame:
        """Write a snapshot and read it back to avoid recomputing it downstream."""
        self.write(dataset, rows, day)
        return self.read(dataset, day)

    def store_days(
        self, dataset: Dataset, rows: DataFrame, days: Sequence[date]
    ) -> DataFrame:
        """Write snapshots with `write_days` and read them back."""
        self.write_days(dataset, rows, days)
        return self.read(dataset, *days) if days else rows.limit(0)

    def _folder(self, dataset: Dataset, day: date) -> str:
        return self.path(f"{dataset.name}/{dataset.date_column}={day.isoformat()}")

    def _save(self, dataset: Dataset, writer: DataFrameWriter, path: str) -> None:
        with (
            partitioned_write_conf(self.spark)
            if dataset.partition_by
            else nullcontext()
        ):
            writer.save(path)

    def _finish(
        self,
        dataset: Dataset,
        day: date,
        schema: StructType,
        row_count: int | None = None,
    ) -> None:
        stats = {} if row_count is None else {"rows": row_count}
        storage.write_marker(
            self.spark,
            self._folder(dataset, day),
            {"schema": schema.jsonValue(), **stats},
        )

    @staticmethod
    def _writer(
        dataset: Dataset,
        rows: DataFrame,
        partition_cols: Sequence[str],
        observe: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrameWriter:
        rows = dataset.encode(rows)
        if dataset.order_by:
            rows = rows.orderBy(*partition_cols, *dataset.order_by)
        elif dataset.partition_by and not dataset.few_folders:
            rows = rebalance_for_write(rows, partition_cols)
        if observe:
            # Observe in the final stage, the only one where Spark counts a retried task's metrics exactly once.
            rows = observe(rows)
        if dataset.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *dataset.sort_by)
        writer = rows.write.mode("overwrite").format(dataset.format)
        return writer.options(**_WRITE_OPTIONS[dataset.format]).partitionBy(
            *partition_cols
        )
