"""Tests for the helpers shared by the corpus operators."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from landfall.llm import totals, words
from landfall.llm.batches import iter_chunks
from landfall.llm.spans import SPANS_TYPE, merge_spans
from tests.helpers import get_executed_plan, plain
from tests.llm import brute_force


@settings(deadline=None, database=None)
@given(texts=st.lists(st.none() | st.text("aZÉ \n\x1c\0")))
def test_split_words_matches_regex_reference(texts):
    tokenized = words.split_words(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = tokenized.spellings.take(tokenized.codes).to_pylist()
    assert [tokens[start:end] for start, end in pairwise(tokenized.bounds)] == list(
        map(brute_force.words, texts)
    )


def test_word_cache_is_bounded_and_retains_early_entries_while_they_get_hits(
    monkeypatch,
):
    monkeypatch.setattr(words, "CACHED_WORDS", 10)
    misses = []
    cache = partial(
        words.WordCache(),
        compute=lambda uncached: misses.extend(uncached) or list(map(len, uncached)),
    )
    for size in range(2, 40):
        assert cache([b"a", b"b" * size]) == [1, size]
    cache([b"b" * 30])
    assert misses.count(b"a") == 1 and misses.count(b"b" * 30) == 2
    for _ in range(2):
        cache([b"other", b"words"])
    assert misses.count(b"other") == 1


def test_chunks_preserve_all_rows_and_exceed_limit_by_at_most_one_text():
    batch = pa.record_batch(
        {"text": ["aaaa", None, "b" * 50, "cc", "", "dddddddd", "e"]}
    )
    chunks = [
        chunk["text"].to_pylist() for chunk in iter_chunks([batch, batch[:0]], limit=10)
    ]
    assert sum(chunks, []) == batch["text"].to_pylist()
    assert all(len("".join(filter(None, chunk[:-1]))) < 10 for chunk in chunks)


def test_merges_overlapping_and_optionally_adjacent_spans(spark):
    spans = spark.createDataFrame(
        [([(5, 6), (0, 9), (2, 3), (9, 11), (20, 21)],), ([],)], f"spans {SPANS_TYPE}"
    )
    merged = spans.select(
        merge_spans(col("spans")), merge_spans(col("spans"), touching=True)
    )
    assert plain(merged) == [
        ([(0, 9), (9, 11), (20, 21)], [(0, 11), (20, 21)]),
        ([], []),
    ]


def test_find_range_index_searches_constant_folded_array(spark):
    starts = [-(2**63), 2, 3, 2**63 - 1]
    indices = spark.range(1, 5).select(
        totals.find_range_index(col("id"), starts),
        totals.find_range_index(col("id"), []),
    )
    indices = indices.toDF("among_four", "among_none")
    assert plain(indices) == [(1, 0), (2, 0), (3, 0), (3, 0)]
    assert "split(" not in get_executed_plan(indices)


def test_sums_partition_vectors_with_sliced_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(totals, "FAN_IN", 2)

    def compute_histogram(batches):
        return sum(
            (
                np.bincount(batch["id"].to_numpy() % 40_000, minlength=50_000)
                for batch in batches
            ),
            0,
        )

    total = totals.sum_partition_vectors(
        spark.range(0, 120_000, 1, 5), compute_histogram, 50_000, np.int64
    )
    assert total.tolist() == [3] * 40_000 + [0] * 10_000
