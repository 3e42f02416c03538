"""Compute exact medians and ranks without sorting an entire group in one task.

Spark's `median` and `rank` shuffle all rows of a group to one partition. This module first counts each
distinct value and bins the values into narrow buckets. A small window computes cumulative bucket counts,
and each bucket is then ranked independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landfall.functions.columns import join_quoted_names
from landfall.operators.joins import skew_safe_join

# Buckets per unit on the log scale, giving each a relative width of about 0.4%.
_RESOLUTION = 256


def _value_positions(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """For each group and distinct value, count the rows `_below` it, `_equal` to it and in `_total`."""
    bucket = expr(
        f"floor(signum({value_col}) * log1p(abs({value_col})) * {_RESOLUTION})"
    )
    counts = df.groupBy(*keys, value_col).agg(expr("count(*) AS _equal"))
    counts = counts.filter(f"{value_col} IS NOT NULL").withColumn("_bucket", bucket)

    partition_sql = f"PARTITION BY {join_quoted_names(keys)}"
    buckets = counts.groupBy(*keys, "_bucket").agg(expr("sum(_equal) AS _size"))
    offsets = buckets.selectExpr(
        *keys,
        "_bucket",
        f"sum(_size) OVER ({partition_sql} ORDER BY _bucket) - _size AS _offset",
        f"sum(_size) OVER ({partition_sql}) AS _total",
    )
    count_below_sql = f"_offset + sum(_equal) OVER ({partition_sql}, _bucket ORDER BY {value_col}) - _equal AS _below"
    return counts.join(offsets, [*keys, "_bucket"]).selectExpr(
        *keys, value_col, count_below_sql, "_equal", "_total"
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median for each non-null key as a double, averaging the two middle values for even counts."""
    positions = _value_positions(df, keys, value_col)
    middle_values = positions.filter(
        "2 * _below <= _total AND 2 * (_below + _equal) >= _total"
    )
    return middle_values.groupBy(*keys).agg(
        expr(f"double(min({value_col}) + max({value_col})) / 2 AS {output_col}")
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the rank of `value_col` within each non-null key: 1 plus the number of rows with a lower value."""
    ranks = _value_positions(df, keys, value_col).selectExpr(
        *keys, value_col, f"_below + 1 AS {output_col}"
    )
    return skew_safe_join(df, ranks, [*keys, value_col], "left")
