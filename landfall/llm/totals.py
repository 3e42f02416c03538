"""Distributed prefix sums and vector sums that avoid moving all rows to a single partition."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    col,
    expr,
    floor,
    lit,
    spark_partition_id,
    split,
    try_element_at,
    when,
)

from landfall.operators.joins import skew_safe_join
from landfall.runtime.sizing import get_shuffle_partitions

RANGES_PER_TASK = 8
# Vectors are summed in slices of SLICE_ENTRIES, pre-aggregated across groups of FAN_IN adjacent partitions.
SLICE_ENTRIES = 1 << 14
FAN_IN = 512
_SLICES = "slice int, entries binary"


def compute_range_boundaries(df: DataFrame, column: str) -> list[int]:
    """Return sorted lower bounds that split a long column into ranges with roughly equal row counts.

    The first bound is the minimum. The number of ranges scales with the shuffle partitions, not the row count.
    """
    num_ranges = RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    fractions = ", ".join(f"{i / num_ranges}D" for i in range(num_ranges))
    quantiles_sql = (
        f"percentile_approx(`{column}`, array({fractions}), {4 * num_ranges})"
    )
    quantiles, min_value = df.agg(expr(quantiles_sql), F.min(column)).first()
    return (
        []
        if min_value is None
        else [min_value, *sorted({bound for bound in quantiles if bound > min_value})]
    )


def long_array(values: Sequence[int]) -> Column:
    """Build a bigint array, constant-folded from one string because a literal per value would bloat the plan."""
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        "array<bigint>"
    )


def find_range_index(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the sorted `boundaries` that are at most `value` using binary search. Return 0 for null."""
    steps = long_array(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    )
    boundary_array = long_array(boundaries)

    def advance(index: Column, step: Column) -> Column:
        next_index = (index + step).cast("int")
        return when(
            try_element_at(boundary_array, next_index) <= value, next_index
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def with_exclusive_prefix_sum(
    df: DataFrame, name: str, amount: Column, block: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add column `name` with the sum of `amount` over all preceding rows, ordered by `block` and then `order_by`.

    Blocks are summed in parallel, and only their totals (one row per block) pass through a global window.
    `df` is read twice, so it should be cheap to scan.
    """
    input_df = df.withColumns({"_block": block, "_amount": amount.cast("long")})

    def exclusive_sum(window: Window) -> Column:
        return F.sum("_amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("_amount")

    block_totals = input_df.groupBy("_block").agg(F.sum("_amount").alias("_amount"))
    block_offsets = block_totals.select(
        "_block", exclusive_sum(Window.orderBy("_block")).alias("_offset")
    )
    local_sums = input_df.withColumn(
        name, exclusive_sum(Window.partitionBy("_block").orderBy(*order_by))
    )
    joined = skew_safe_join(local_sums, block_offsets, ["_block"])
    return joined.select(*df.columns, (col(name) + col("_offset")).alias(name))


def _make_slice_batch(slice_id: int, entries: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"slice": np.int32([slice_id]), "entries": [entries.tobytes()]}
    )


def _sum_slices(slices: DataFrame, dtype: type) -> DataFrame:
    """Sum vector slices by slice ID within each partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, entries in zip(batch["slice"].to_pylist(), batch["entries"]):
                sums[slice_id] = sums.get(slice_id, 0) + np.frombuffer(
                    entries.as_buffer(), dtype
                )
        yield from (
            _make_slice_batch(slice_id, entries) for slice_id, entries in sums.items()
        )

    return slices.mapInArrow(sum_partition, _SLICES)


def sum_partition_vectors(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype: type,
) -> np.ndarray:
    """Apply `partition_fn` to each partition and sum the resulting vectors of length `size`.

    Aggregation runs on the executors, so the driver collects only one vector regardless of the partition count.
    """

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches).astype(dtype, copy=False)
        for slice_id, entries in enumerate(
            np.split(vector, range(SLICE_ENTRIES, size, SLICE_ENTRIES))
        ):
            if entries.any():
                yield _make_slice_batch(slice_id, entries)

    slices = df.mapInArrow(compute_slices, _SLICES).withColumn(
        "team", floor(spark_partition_id() / FAN_IN)
    )
    partial_sums = _sum_slices(slices.repartition("slice", "team"), dtype)
    total = np.zeros(size, dtype)
    for row in _sum_slices(partial_sums.repartition("slice"), dtype).collect():
        total[row.slice * SLICE_ENTRIES : (row.slice + 1) * SLICE_ENTRIES] = (
            np.frombuffer(row.entries, dtype)
        )
    return total
