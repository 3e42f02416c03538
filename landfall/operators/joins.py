"""Equi-joins against lookup tables.

These joins use no broadcast hints. Spark broadcasts a side when its measured size is below the
session's threshold. Otherwise it shuffles, and adaptive query execution (AQE) splits skewed partitions.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, explode_outer, expr, lit, substring

from landfall.functions.columns import join_quoted_names
from landfall.functions.text import default_if_empty, list_tokens

_ROUTE_COLUMN = "_route"


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform `left.join(right, on, how)` in a way that lets AQE split skewed partitions.

    Skew join optimization only applies when both sides are read directly from a shuffle. A side that was
    just grouped by the join keys is not reshuffled, so one task receives every row of a hot key. Adding a
    hash of the keys as an extra join key forces a shuffle on both sides, and costs nothing in a broadcast join.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    mismatched_keys = [key for key in on if left_types.get(key) != right_types.get(key)]
    if mismatched_keys:
        raise TypeError(
            f"join keys must have the same type on both sides: {', '.join(mismatched_keys)}"
        )
    key_hash = expr(f"xxhash64({join_quoted_names(on)})")
    joined = left.withColumn(_ROUTE_COLUMN, key_hash).join(
        right.withColumn(_ROUTE_COLUMN, key_hash), [_ROUTE_COLUMN, *on], how
    )
    return joined.drop(_ROUTE_COLUMN)


def enrich(df: DataFrame, dimension: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join a dimension table, leaving its non-key columns null for unmatched rows."""
    return skew_safe_join(df, dimension, on, "left")


def keep_allowed(df: DataFrame, allowed: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is in `allowed`. Duplicate keys in `allowed` do not duplicate rows."""
    return skew_safe_join(df, allowed, on, "left_semi")


def anti_join(df: DataFrame, excluded: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is not in `excluded`."""
    return skew_safe_join(df, excluded, on, "left_anti")


def prefix_join(
    df: DataFrame, column: str, prefixes: DataFrame, prefix_col: str, length: int
) -> DataFrame:
    """Inner join on the first `length` characters of `column`. A prefix with multiple matches fans out."""
    with_prefix = df.withColumn(prefix_col, substring(column, 1, length))
    return skew_safe_join(with_prefix, prefixes.dropna().distinct(), [prefix_col]).drop(
        prefix_col
    )


def join_all(dfs: Sequence[DataFrame], on: Sequence[str], how: str) -> DataFrame:
    """Join DataFrames that have one row per key, keeping keys present in all ('inner') or any ('full')."""
    return reduce(lambda left, right: left.join(right, list(on), how), dfs)


def get_task_status(
    expected: DataFrame, actual: DataFrame, on: Sequence[str], task_keys: Sequence[str]
) -> DataFrame:
    """Compute each task's status by matching its `expected` outputs to `actual` on the `on` columns.

    Returns `task_keys`, `outputs_present` and a `status` of 'done' (all present), 'pending' (none) or 'partial'.
    """
    present = actual.select(*on).distinct().withColumn("_present", lit(True))
    status_sql = "CASE count(_present) WHEN count(*) THEN 'done' WHEN 0 THEN 'pending' ELSE 'partial' END"
    return (
        enrich(expected, present, on)
        .groupBy(*task_keys)
        .agg(
            expr("CAST(count(_present) AS INT) AS outputs_present"),
            expr(f"{status_sql} AS status"),
        )
    )


def map_tokens(
    df: DataFrame, keys: Sequence[str], column: str, mapping: DataFrame
) -> DataFrame:
    """Collect the comma-separated tokens for each key and look them up in a (`token`, `mapped`) table.

    Returns `keys` with sorted, distinct `tokens` and `mapped` arrays. A token may map to zero or more values.
    """
    tokens = df.select(*keys, explode_outer(list_tokens(column)).alias("token"))
    return (
        enrich(tokens, mapping.filter("mapped <> ''"), ["token"])
        .groupBy(*keys)
        .agg(
            expr("sort_array(collect_set(token)) AS tokens"),
            expr("sort_array(collect_set(mapped)) AS mapped"),
        )
    )


def map_taxonomy(
    df: DataFrame, keys: Sequence[str], column: str, mapping: DataFrame, fallback: str
) -> DataFrame:
    """Apply `map_tokens` and return both arrays as comma-separated strings, using `fallback` if no token maps."""
    mapped = default_if_empty(array_join("mapped", ","), fallback)
    token_arrays = map_tokens(df, keys, column, mapping)
    return token_arrays.withColumns(
        {"tokens": array_join("tokens", ","), "mapped": mapped}
    )
