"""Bin packing of documents into training sequences: large pieces are paired, then small ones are placed by best fit.

Pieces of equal length are interchangeable, so the packing of a whole corpus can be planned from a histogram of
piece lengths, which has at most `capacity` rows. The plan operates on runs of sequences with the same layout, so
its size depends only on the capacity. Executors then index the pieces by length and compute each piece's sequence
arithmetically from its index.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    element_at,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from landfall.llm.batches import (
    iter_chunks,
    set_default_batch_size,
    concat_ranges,
    broadcast_by_value,
)
from landfall.llm.columns import select_id_and_text
from landfall.llm.tokens import Encoder, compute_checksums
from landfall.llm.totals import long_array, find_range_index, with_exclusive_prefix_sum
from landfall.runtime.scratch import materialize

# Salt buckets per length, used to avoid skew when indexing pieces, since full-length pieces are very common.
LENGTH_SALTS = 64


class _SequenceRun(NamedTuple):
    """A run of `count` consecutive sequences starting at id `first`, each with room for `gap` more tokens."""

    gap: int
    first: int
    count: int


class Placement(NamedTuple):
    """Assigns pieces from index `first_piece` to consecutive sequences, `each` per sequence, starting at `offset`."""

    first_piece: int
    first_sequence: int
    each: int
    offset: int


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.waiting = dict(sorted(histogram.items()))
        self.placements: list[Placement] = []
        self._next_piece = dict(
            zip(self.waiting, accumulate(self.waiting.values(), initial=0))
        )
        self._open_runs: list[_SequenceRun] = []
        self._sequences = 0

    def _new_run(self, count: int) -> _SequenceRun:
        self._sequences += count
        return _SequenceRun(self.capacity, self._sequences - count, count)

    def _place(
        self, run: _SequenceRun, length: int, per_sequence: int = 1
    ) -> _SequenceRun:
        self.placements.append(
            Placement(
                self._next_piece[length],
                run.first,
                per_sequence,
                self.capacity - run.gap,
            )
        )
        self._next_piece[length] += per_sequence * run.count
        self.waiting[length] -= per_sequence * run.count
        return run._replace(gap=run.gap - per_sequence * length)

    def match_large(self) -> None:
        """Pair the longest unplaced large piece with the longest that fits with it, maximising the number of pairs."""
        large_lengths = [
            length for length in self.waiting if 3 * length > self.capacity
        ]
        while large_lengths:
            longest = large_lengths[-1]
            candidates = large_lengths[
                : bisect_right(large_lengths, self.capacity - longest)
            ]
            if candidates and candidates[-1] == longest and self.waiting[longest] == 1:
                candidates.pop()
            lengths = [longest, *candidates[-1:]]
            run = self._new_run(
                min(self.waiting[length] // lengths.count(length) for length in lengths)
            )
            for length in lengths:
                run = self._place(run, length)
                if not self.waiting[length]:
                    del large_lengths[bisect_left(large_lengths, length)]
            insort(self._open_runs, run)

    def fit_small(self) -> None:
        """Place the remaining pieces using best-fit decreasing."""
        for length in reversed(self.waiting):
            while remaining := self.waiting[length]:
                best_fit_index = bisect_left(self._open_runs, (length,))
                if best_fit_index == len(self._open_runs):
                    run = self._new_run(max(1, remaining // (self.capacity // length)))
                else:
                    run = self._open_runs.pop(best_fit_index)
                per_sequence = min(remaining, run.gap // length)
                n_sequences = min(run.count, remaining // per_sequence)
                insort(
                    self._open_runs,
                    self._place(run._replace(count=n_sequences), length, per_sequence),
                )
                if n_sequences < run.count:
                    insort(
                        self._open_runs,
                        _SequenceRun(
                            run.gap, run.first + n_sequences, run.count - n_sequences
                        ),
                    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths, with pieces indexed by ascending length."""
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan = _PackingPlan(histogram, capacity)
    plan.match_large()
    plan.fit_small()
    return sorted(plan.placements)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split anything over `capacity` into full pieces and a remainder.

    Returns `doc_id`, `piece`, `start`, `length`, `ids_crc32` and, with `keep_ids`, `token_ids`. A null or
    empty text yields a single one-token piece. Rows with a null or duplicate id are processed like any other.
    """
    set_default_batch_size(docs.sparkSession)
    encoder = broadcast_by_value(docs.sparkSession, Encoder(tokenizer_path, end_id))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            token_ids, doc_offsets = encoder.value(chunk["text"])
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            pieces = pa.ListArray.from_arrays(piece_offsets, token_ids)
            columns = {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids_crc32": compute_checksums(pieces),
            }
            yield pa.record_batch(
                columns | {"token_ids": pieces} if keep_ids else columns
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return select_id_and_text(docs).mapInArrow(
        tokenize_partition, f"{schema}, token_ids array<int>" if keep_ids else schema
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and a contiguous `offset` within it to each row of `doc_id`, `piece` and `length`.

    Sequences are numbered from 0. Ties between pieces of equal length are broken by a hash of their ids, so the
    result does not depend on the partitioning.
    """
    pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            "_row", monotonically_increasing_id()
        )
    )
    plan = plan_packing(dict(pieces.groupBy("length").count().collect()), capacity)

    # Compute assignments on a narrow projection so that any token ids are shuffled only once.
    keys = pieces.select("doc_id", "piece", "length", "_row")
    salted_length = col("length") * LENGTH_SALTS + pmod(
        xxhash64("doc_id", "piece"), lit(LENGTH_SALTS)
    )
    indexed = with_exclusive_prefix_sum(
        keys, "_number", lit(1), salted_length, keys.columns
    )
    placement_index = find_range_index(
        col("_number"), [placement.first_piece for placement in plan]
    )
    first_piece, first_sequence, per_sequence, offset = (
        element_at(
            long_array([getattr(placement, field) for placement in plan]), col("_entry")
        )
        for field in Placement._fields
    )
    relative_index = col("_number") - first_piece
    assignments = indexed.withColumn("_entry", placement_index).select(
        "_row",
        (first_sequence + call_function("div", relative_index, per_sequence)).alias(
            "sequence_id"
        ),
        (offset + relative_index % per_sequence * col("length")).alias("offset"),
    )
    return pieces.join(assignments, "_row").drop("_row")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    keep_ids: bool = True,
) -> DataFrame:
    """Run `tokenize_and_split`, then `pack_pieces`.

    If `keep_ids` is false, only the layout is computed and no token ids are shuffled.
    """
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, end_id, capacity, keep_ids), capacity
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids`, and its pieces' `doc_ids` and `offsets` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.token_ids) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
