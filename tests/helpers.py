"""Helpers for building small test tables and comparing rows regardless of order."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.schemas import RAW_TABLES

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2024, 3, day) for day in range(4, 8))


def get_sample_data_dir(scale: str = "sf0.01") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_rows(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write raw table rows as Parquet. Omitted columns are null, and `row_no` auto-increments."""
    numbered_rows = [
        {"row_no": row_no, **row} for row_no, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(numbered_rows, to_arrow_schema(RAW_TABLES[table])), path
    )


def write_source(source_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write the given tables to a source directory and return its path. All other raw tables are written empty."""
    for name in RAW_TABLES:
        write_rows(source_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"no such raw tables: {list(tables)}"
    return str(source_dir)


def write_text_files(root: Path, files: Mapping[str, str]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return str(root)


def read_table_rows(source: str, table: str) -> list[dict]:
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


@cache
def _build_database(source: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(source, f"{name}.parquet")
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each raw table."""
    return _build_database(source).cursor()


def plain(value: object) -> object:
    """Recursively convert Spark rows and DuckDB structs to tuples."""
    if isinstance(value, DataFrame):
        return plain(value.collect())
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, Row | tuple):
        return tuple(map(plain, value))
    return list(map(plain, value)) if isinstance(value, list) else value


def _sort_key(value: object) -> str:
    if isinstance(value, tuple | list):
        return f"({','.join(map(_sort_key, value))})"
    return f"{value + 0.0:.5g}" if isinstance(value, float) else repr(value)


def _values_match(actual: object, expected: object) -> bool:
    if type(actual) is not type(expected):
        return False
    if isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, tuple | list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a 1e-9 tolerance."""
    actual_rows, expected_rows = (
        sorted(
            plain(rows if isinstance(rows, DataFrame) else list(rows)), key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, wanted {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unpaired rows: {(actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :])[:3]}"


def assert_matches_sql(result: DataFrame, source: str, sql: str) -> None:
    expected = connect_duckdb(source).sql(sql)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
