"""A persistent, versioned table with one row per key, used as a document store, archive or cache."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from landfall.operators.ranking import get_latest_records
from landfall.operators.reshape import empty_frame, union_by_name
from landfall.operators.sync import ACTION, upsert
from landfall.runtime.sizing import rebalance_for_write
from landfall.schemas import INT, STRING, build_struct, drop_fields
from landfall.sources import storage

# Compact a bucket once a read would have to merge this many versions.
MAX_LAYERS = 16
_VERSION = "table_version"
_BUCKET = "table_bucket"
_ONLY_BUCKET = 0

# Reduces table rows to one per key, preserving the columns.
MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BucketSpec:
    """Defines how a table is split into buckets that are read, rewritten and compacted independently.

    `number` is a SQL expression for a row's bucket ID, which must be a non-null integer that is stable per key.
    With `folders`, output is partitioned by bucket. Otherwise files are sorted by bucket, which suits many small
    buckets. Set `in_order` to skip the shuffle before a partitioned write if rows are already globally sorted
    by bucket.
    """

    number: str
    folders: bool = False
    in_order: bool = False


@dataclass(frozen=True)
class _TableState:
    label: str
    # The versions that make up each bucket, oldest first, and whether a key can appear in more than one.
    layers: dict[int, list[int]]
    overlapping: bool
    schema: dict


class KeyedTable:
    """A table stored as versioned Parquet directories, where the latest commit defines the current state.

    Earlier versions are immutable, so a write can read the table it updates and an interrupted write leaves
    the previous state intact. Each write has a label, such as the feed date, that a restarted job uses to
    resume. Only one writer at a time is supported.

    An upserted row replaces the existing row with the same key, unless `combine` is given to aggregate the two.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: MergeFunction | None = None,
        buckets: BucketSpec | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._combine = combine
        self._buckets = buckets
        name_parts = (
            name.partition("=") for name in storage.list_child_names(spark, path)
        )
        self._versions = sorted(
            int(value) for key, _, value in name_parts if key == _VERSION
        )
        self._states: dict[int, _TableState | None] = {}

    @property
    def label(self) -> str:
        """The label of the latest commit, or an empty string if there is none."""
        state = self._newest_state()
        return state.label if state else ""

    def read(
        self,
        schema: StructType | None = None,
        *,
        as_of: str | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the latest with a label <= `as_of`, optionally limited to `buckets`.

        If there is no such snapshot, return an empty DataFrame with `schema`, or raise `FileNotFoundError`
        if no schema is given.
        """
        state = self._newest_state(as_of)
        if state is None:
            if schema is None:
                raise FileNotFoundError(f"nothing has been stored in {self.path}")
            return empty_frame(self.spark, schema)

        def read_layers(layers: slice) -> DataFrame:
            selected_buckets = (
                state.layers.keys()
                if buckets is None
                else state.layers.keys() & set(buckets)
            )
            df = self._scan(
                state,
                {bucket: state.layers[bucket][layers] for bucket in selected_buckets},
            )
            return (
                df.filter(f"NOT {ACTION} <=> 'delete'").drop(ACTION)
                if ACTION in df.columns
                else df
            )

        if not state.overlapping:
            return read_layers(slice(None)).drop(_VERSION)
        if self._combine:
            return self._combine(read_layers(slice(None)).drop(_VERSION))
        return upsert(
            read_layers(slice(1)),
            get_latest_records(read_layers(slice(1, None)), self.keys, [_VERSION]),
            self.keys,
        ).drop(_VERSION)

    def last_written(self) -> tuple[DataFrame, list[int]]:
        """Return the rows written by the latest commit (a superset of those it changed) and their buckets."""
        version, state = next(self._finished())
        written_layers = self._written_by(version, state)
        return self._scan(state, written_layers).drop(_VERSION), list(written_layers)

    def actions(self, labels: Collection[str], schema: StructType) -> DataFrame:
        """Return the net merge `action` per label and key, where `schema` defines the key columns.

        Merges store an action with each row, so there is no need to diff snapshots.
        """
        change_dfs = [
            self._scan(state, self._written_by(version, state)).withColumn(
                "label", lit(state.label)
            )
            for version, state in self._finished()
            if state.label in labels
            and ACTION in StructType.fromJson(state.schema).names
        ]
        log_schema = StructType(
            [*build_struct(label=STRING, **{ACTION: STRING, _VERSION: INT}), *schema]
        )
        log_df = union_by_name(
            df.select(log_schema.names)
            for df in [empty_frame(self.spark, log_schema), *change_dfs]
        )
        is_new = f"min_by({ACTION}, {_VERSION}) = 'insert'"
        is_deleted = f"max_by({ACTION}, {_VERSION}) = 'delete'"
        net_action = f"IF({is_new}, IF({is_deleted}, NULL, 'insert'), IF({is_deleted}, 'delete', 'update')) AS action"
        grouped_changes = log_df.filter(f"{ACTION} <> 'unchanged'").groupBy(
            "label", *schema.names
        )
        return grouped_changes.agg(expr(net_action)).dropna(subset="action")

    def replace(
        self, rows: DataFrame, label: str = "", buckets: Collection[int] | None = None
    ) -> None:
        """Overwrite the table, or only the given `buckets`, with `rows`, which may be the result of a `merge`."""
        state = None if buckets is None else self._newest_state()
        retained_layers = (
            {
                bucket: versions
                for bucket, versions in state.layers.items()
                if bucket not in buckets
            }
            if state
            else {}
        )
        self._write(
            rows,
            label,
            retained_layers,
            bool(retained_layers) and state.overlapping,
            buckets,
        )

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Insert or replace rows by key, writing only the incoming `rows`. Their keys must be unique."""
        self._add_layer(rows, label, overlapping=True)

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows whose keys are known to be new, so reads do not need to deduplicate them."""
        self._add_layer(rows, label, overlapping=False)

    def superseded_folders(self) -> list[str]:
        """List version directories that the current state does not reference. Cleanup is left to the lake's owner."""
        latest_version, state = next(self._finished(), (None, None))
        active_versions = (
            {latest_version}.union(*state.layers.values()) if state else set()
        )
        return [
            self._folder(version)
            for version in self._versions
            if version not in active_versions
        ]

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION}={version}"

    def _load_state(self, version: int) -> _TableState | None:
        metadata = storage.read_commit_marker(self.spark, self._folder(version))
        if not metadata:
            return None
        if (
            self._buckets
            and _BUCKET not in StructType.fromJson(metadata["schema"]).names
        ):
            raise ValueError(
                f"{self.path} was written without buckets; copy its rows into a new table"
            )
        layers = (
            metadata["layers"]
            if isinstance(metadata["layers"], dict)
            else {_ONLY_BUCKET: metadata["layers"]}
        )
        return _TableState(
            **{
                **metadata,
                "layers": {
                    int(bucket): versions for bucket, versions in layers.items()
                },
            }
        )

    def _finished(self) -> Iterator[tuple[int, _TableState]]:
        """Yield each committed version and its state, newest first."""
        for version in reversed(self._versions):
            if version not in self._states:
                self._states[version] = self._load_state(version)
            if self._states[version]:
                yield version, self._states[version]

    def _newest_state(self, as_of: str | None = None) -> _TableState | None:
        return next(
            (
                state
                for _, state in self._finished()
                if as_of is None or state.label <= as_of
            ),
            None,
        )

    @staticmethod
    def _written_by(version: int, state: _TableState) -> dict[int, list[int]]:
        return {
            bucket: [version]
            for bucket, versions in state.layers.items()
            if versions[-1] == version
        }

    def _scan(
        self, state: _TableState, layers: Mapping[int, Sequence[int]]
    ) -> DataFrame:
        """Read the given versions of each bucket. Versions with the same bucket filter share a scan."""
        buckets_by_version = defaultdict(set)
        versions_by_buckets = defaultdict(list)
        for bucket, versions in layers.items():
            for version in versions:
                buckets_by_version[version].add(bucket)
        for version, buckets in buckets_by_version.items():
            versions_by_buckets[frozenset(buckets)].append(version)
        schema = StructType(
            [*StructType.fromJson(state.schema), *build_struct(**{_VERSION: INT})]
        )

        def scan_versions(
            buckets: Collection[int], versions: Sequence[int]
        ) -> DataFrame:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*map(self._folder, versions))
            )
            bucket_literals = ", ".join(f"{bucket}L" for bucket in sorted(buckets))
            return (
                df.filter(f"{_BUCKET} IN ({bucket_literals})").drop(_BUCKET)
                if _BUCKET in schema.names
                else df
            )

        return (
            union_by_name(starmap(scan_versions, versions_by_buckets.items()))
            if versions_by_buckets
            else empty_frame(self.spark, drop_fields(schema, _BUCKET))
        )

    def _add_layer(self, rows: DataFrame, label: str, overlapping: bool) -> None:
        state = self._newest_state()
        if state is None:
            self.replace(rows, label)
            return
        if buckets_to_compact := [
            bucket
            for bucket, versions in state.layers.items()
            if len(versions) >= MAX_LAYERS
        ]:
            self.replace(
                self.read(buckets=buckets_to_compact), state.label, buckets_to_compact
            )
            state = self._newest_state()
        self._write(rows, label, state.layers, state.overlapping or overlapping)

    def _write(
        self,
        rows: DataFrame,
        label: str,
        base_layers: Mapping[int, list[int]],
        overlapping: bool,
        buckets: Collection[int] | None = None,
    ) -> None:
        version = max(self._versions, default=0) + 1
        self._versions.append(version)
        version_dir = self._folder(version)
        if self._buckets:
            rows = rows.withColumn(_BUCKET, expr(f"bigint({self._buckets.number})"))
            buckets = self._write_buckets(rows, version_dir, buckets)
        else:
            rows.write.parquet(version_dir)
            buckets = [_ONLY_BUCKET]
        layers = {
            **base_layers,
            **{bucket: [*base_layers.get(bucket, []), version] for bucket in buckets},
        }
        state = _TableState(label, layers, overlapping, rows.schema.jsonValue())
        storage.write_marker(self.spark, version_dir, asdict(state))
        self._states[version] = state

    def _write_buckets(
        self, rows: DataFrame, version_dir: str, known_buckets: Collection[int] | None
    ) -> Collection[int]:
        """Write rows that already have a bucket column and return the IDs of the buckets written."""
        if self._buckets.folders:
            clustered_df = (
                rows if self._buckets.in_order else rebalance_for_write(rows, [_BUCKET])
            )
            clustered_df.write.partitionBy(_BUCKET).parquet(version_dir)
            name_parts = (
                name.partition("=")
                for name in storage.list_child_names(self.spark, version_dir)
            )
            return [int(value) for key, _, value in name_parts if key == _BUCKET]
        rows.sortWithinPartitions(_BUCKET).write.parquet(version_dir)
        if known_buckets is not None:
            return known_buckets
        return [
            row[0]
            for row in self.spark.read.schema(f"{_BUCKET} bigint")
            .parquet(version_dir)
            .distinct()
            .collect()
        ]


def read_daily_snapshots(
    table: KeyedTable, schema: StructType, days: Sequence[date]
) -> DataFrame:
    """Union the end-of-day snapshots of a date-labelled table for `days`, tagging each with its `feed_date`."""
    empty_df = empty_frame(table.spark, schema).withColumn(
        "feed_date", expr("date(NULL)")
    )
    return union_by_name(
        [
            empty_df,
            *(
                table.read(schema, as_of=str(day)).withColumn("feed_date", lit(day))
                for day in days
            ),
        ]
    )
