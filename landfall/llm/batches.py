"""Helpers for processing Arrow batches inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Process texts in chunks of about this size to bound the memory used by intermediate NumPy arrays.
CHUNK_BYTES = 2 << 20
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_batch_size(spark: SparkSession) -> None:
    """Set the maximum Arrow batch size to `BATCH_BYTES` unless the session already configures one.

    A task holds several off-heap copies of a batch, and Spark's default is eight times as large. The setting
    is not restored afterwards because the DataFrames that operators return are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def _chunk_slices(texts: pa.Array, limit: int) -> list[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose `column` exceeds `limit` bytes by at most one value."""
    for batch in batches:
        for row_slice in _chunk_slices(batch[column], limit):
            yield batch[row_slice]


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to a text column in chunks using an Arrow UDF, producing one result per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _chunk_slices(texts, CHUNK_BYTES)]
        )

    return arrow_udf(apply_in_chunks, result_type)(text)


def concat_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and their offsets, where value i is `data[offsets[i]:offsets[i + 1]]`."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    if not len(values) or data is None:
        return b"", np.zeros(len(values) + 1, np.int64)
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` delimited by `offsets`. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


class _PickleByValue:
    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size value with its class definitions, so executors do not need the package installed.

    Each Python worker unpickles the value once and reuses it, including any internal cache, across tasks.
    """
    return spark.sparkContext.broadcast(_PickleByValue(value))
