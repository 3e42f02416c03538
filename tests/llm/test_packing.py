"""Tests for sequence packing against a sequential reference implementation."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from landfall.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_packing,
)
from landfall.llm.queries import packed_sequences
from tests.helpers import assert_same_rows, get_sample_data_dir, read_table_rows
from tests.llm.brute_force import compute_crc32, token_ids, get_tokenizer_path
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def pack_sequentially(lengths, capacity):
    """Pack chunks one at a time and return the sorted token counts of the resulting sequences."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    fills = []
    while large_lengths:
        fills.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if fills[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            fills[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit = max((fill for fill in fills if fill + length <= capacity), default=0)
        if best_fit:
            fills.remove(best_fit)
        fills.append(best_fit + length)
    return sorted(fills)


def check_contiguous_and_get_fills(placements):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    return sorted(fills.values())


def split_into_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = token_ids(text, 1)
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, ids[start : start + capacity]


@pytest.mark.parametrize("seed", range(40))
def test_histogram_plan_matches_sequential_packing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 6, 30, 100])
    lengths = sorted(
        rng.randint(1, rng.randint(1, capacity)) for _ in range(rng.randint(1, 400))
    )
    plan = plan_packing(Counter(lengths), capacity)
    placements = [
        (
            step.first_sequence + i // step.each,
            step.offset + i % step.each * length,
            length,
        )
        for step, (start, end) in zip(
            plan, pairwise([*(step.first_piece for step in plan), len(lengths)])
        )
        for i, length in enumerate(lengths[start:end])
    ]
    assert check_contiguous_and_get_fills(placements) == pack_sequentially(
        lengths, capacity
    )


def test_plan_size_is_bounded_regardless_of_chunk_count():
    assert (
        len(
            plan_packing(
                {length: 10**12 // length + length for length in range(1, 4097)}, 4096
            )
        )
        < 5 * 4096
    )


def test_packs_sample_data_with_high_utilization(spark):
    data_dir = get_sample_data_dir("sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    packed = packed_sequences(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in packed],
        [
            (*key, len(ids), compute_crc32(ids))
            for *key, ids in split_into_chunks(rows, 4096)
        ],
    )
    fills = check_contiguous_and_get_fills(
        (row.sequence_id, row.offset, row.length) for row in packed
    )
    assert fills == pack_sequentially([row.length for row in packed], 4096)
    assert len(fills) <= sum(fills) / 4096 * 1.02 + 1


def test_sequences_preserve_token_ids_of_edge_case_documents(spark):
    rows = [(n, generate_text(n, n)) for n in range(60)] + make_edge_case_rows()
    sequences = assemble_sequences(
        pack_documents(documents(spark, rows), get_tokenizer_path(), 1, capacity=64)
    ).collect()
    assert max(len(row.token_ids) for row in sequences) == 64
    actual = [
        (doc_id, row.token_ids[start:end])
        for row in sequences
        for doc_id, (start, end) in zip(row.doc_ids, pairwise([*row.offsets, None]))
    ]
    assert_same_rows(
        actual, [(doc_id, ids) for doc_id, _, _, ids in split_into_chunks(rows, 64)]
    )


def test_packing_is_independent_of_partitioning(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 3 = 0, 7, id % 50 + 1) AS length"
    )
    assert_same_rows(
        pack_pieces(chunks_df, 50), pack_pieces(chunks_df.repartition(7), 50)
    )
    with pytest.raises(ValueError, match="from 1 to 49"):
        pack_pieces(chunks_df, 49)


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), get_tokenizer_path(), 1).collect() == []
