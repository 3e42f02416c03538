"""Read and write CSV with a header row, doubled-quote escaping, multiline fields and literal backslashes."""

import csv
import io
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, struct, to_csv
from pyspark.sql.types import StructType

from landfall.functions.columns import quoted
from landfall.operators.reshape import union_by_name
from landfall.runtime.sizing import rebalance_for_write, partitioned_write_conf
from landfall.schemas import build_struct, texts
from landfall.sources import storage
from landfall.sources.files import FILE_COLUMNS, Files, InputError
from landfall.sources.line_files import write_lines

_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def write_csv(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
    mode: str = "error",
) -> None:
    """Write CSV files with the given save mode. `single_file` runs in one task, so use it only for small data."""
    if single_file:
        df = df.repartition(1)
    elif partition_by:
        df = rebalance_for_write(df, partition_by)
    with partitioned_write_conf(df.sparkSession):
        df.write.mode(mode).options(**WRITE_OPTIONS).partitionBy(*partition_by).csv(
            path
        )


def write_csv_by_key(
    df: DataFrame, path: str, key: str, order_by: str, *, mode: str = "error"
) -> None:
    """Write CSV partitioned into `<key>=<value>` directories by a high-cardinality integer key.

    Spark's writer commits partitions serially on the driver and may spawn processes for each on a local disk.
    To avoid this, tasks write new output directly, sorted ascending by `order_by`. If `path` already exists,
    fall back to Spark's writer with the given save mode.
    """
    if storage.exists(df.sparkSession, path):
        write_csv(df, path, partition_by=[key], mode=mode)
        return
    columns = [name for name in df.columns if name != key]
    partition_value = coalesce(col(key).cast("string"), lit(_NULL_PARTITION_VALUE))
    file_path = concat(lit(f"{key}="), partition_value, lit("/part-00000.csv"))
    line = to_csv(
        struct(*map(quoted, columns)),
        {name: str(option) for name, option in WRITE_OPTIONS.items()},
    )
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(columns)
    with storage.drafted_folder(df.sparkSession, path) as staging_dir:
        write_lines(
            df, staging_dir, file_path, line, col(order_by), opening=header.getvalue()
        )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = True,
    infer: bool = False,
) -> DataFrame:
    """Read a CSV file, directory tree or glob, failing if a header or value does not match `schema`.

    Without a schema, column names come from the header and all types are string unless `infer` is set.
    Empty fields are null. With `multiline=False`, large files are split and fields must not contain line breaks.
    """
    options = {
        **READ_OPTIONS,
        "multiLine": multiline,
        "inferSchema": infer,
        "recursiveFileLookup": True,
    }
    return spark.read.options(**options).csv(path, schema)


def reduce_csv_files(
    files: Files, schema: StructType, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read a large set of CSV files in batches, apply `reduce_fn` to each batch and union the results.

    Each batch includes `FILE_COLUMNS`. The read fails if a header or value does not match `schema`.
    """
    return files.scan_in_shares(
        files.spark.read.format("csv").schema(schema).options(**READ_OPTIONS), reduce_fn
    )


def _read_raw_cells(files: Files, num_columns: int, mode: str) -> DataFrame:
    """Read each file as string columns `cell_0`, `cell_1` and so on, skipping the header."""
    schema = build_struct(
        **texts(*(f"cell_{position}" for position in range(num_columns)))
    )
    options = {**READ_OPTIONS, "enforceSchema": True, "mode": mode}
    return files.scan(files.spark.read.format("csv").schema(schema).options(**options))


def read_csv_by_name(
    files: Files,
    schema: StructType,
    required: Collection[str] = (),
    header_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files whose headers may differ, resolving each file's columns by name.

    Spark resolves by position, which would silently swap columns, so headers are read first and files with the
    same header are read in a single scan. Raises `InputError` if a file lacks a `required` column. Other missing
    columns are null, and columns not in `schema` are ignored. The result includes `FILE_COLUMNS`.
    """
    paths_by_header = defaultdict(list)
    for path, line in files.first_lines().items():
        paths_by_header[
            tuple(
                (header_aliases or {}).get(name, name)
                for name in next(csv.reader([line]))
            )
        ].append(path)

    def read_group(header: Sequence[str], paths: Sequence[str]) -> DataFrame:
        if missing := [name for name in required if paths and name not in header]:
            raise InputError(f"{files.root}/{paths[0]} lacks {', '.join(missing)}")
        cells = (
            f"cell_{header.index(name)}" if name in header else "NULL"
            for name in schema.names
        )
        columns = (
            f"CAST({cell} AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for cell, f in zip(cells, schema)
        )
        return _read_raw_cells(files.only(paths), len(header), "FAILFAST").selectExpr(
            *columns, *FILE_COLUMNS.names
        )

    return (
        union_by_name(starmap(read_group, paths_by_header.items()))
        if paths_by_header
        else read_group((), [])
    )


def read_csv_by_position(files: Files, schema: StructType) -> DataFrame:
    """Read CSV files, mapping their leading fields to `schema` by position and ignoring header names.

    Missing fields and values that cannot be cast are null. The result includes `FILE_COLUMNS`.
    """
    columns = (
        f"TRY_CAST(cell_{i} AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
        for i, f in enumerate(schema)
    )
    return _read_raw_cells(files, len(schema), "PERMISSIVE").selectExpr(
        *columns, *FILE_COLUMNS.names
    )
