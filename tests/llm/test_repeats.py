"""Tests for repeated passage detection against brute-force sliding window counts."""

import hashlib
import random
from collections import defaultdict
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm.queries import repeated_passages
from landfall.llm.repeats import mark_repeats, remove_repeats, find_repeat_groups
from landfall.llm.segments import Cut, split_into_segments
from landfall.llm.suffix_array import layers, find_maximal_repeats
from tests.helpers import assert_same_rows, plain, get_sample_data_dir, read_table_rows
from tests.llm.brute_force import find_repeated_byte_spans, find_repeated_word_spans
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    check_passthrough_and_get_texts,
)


def make_overlapping_texts(seed, count):
    """Build texts from random slices of a few passages to produce nested, overlapping and adjacent repeats."""
    rng = random.Random(seed)
    passages = [generate_text((seed, i), 60) for i in range(4)] + [
        "ab" * 150,
        "\0" * 200,
    ]

    def sample_substring():
        passage = rng.choice([*passages, generate_text(rng.random(), 20)])
        start = rng.randrange(len(passage))
        return passage[start : start + rng.randint(10, 200)]

    return [
        (doc_id, "".join(sample_substring() for _ in range(rng.randint(1, 5))))
        for doc_id in range(count)
    ]


def collect_repeat_spans(df):
    return [(*row[:3], bytes(row[3])) for row in plain(df)]


@pytest.mark.parametrize("seed", range(20))
def test_maximal_repeats_in_segments_match_brute_force(seed):
    rng = random.Random(seed)
    cut = Cut(window=12, spread=5)
    base_chars = rng.choices("ab\0", k=40)
    texts = [
        "".join(rng.choice([char] * 25 + ["c"]) for char in base_chars).encode()
        for _ in range(8)
    ]
    text_indices, metadata = split_into_segments(pa.array(texts), cut)
    segments = [
        texts[i][pos : pos + size]
        for i, pos, size in zip(text_indices, metadata["start"], metadata["size"])
    ]

    occurrences = defaultdict(set)
    for segment_index, segment in enumerate(segments):
        for start in range(len(segment)):
            for end in range(start + cut.window, len(segment) + 1):
                occurrences[segment[start:end]].add((segment_index, start))

    def context_differs(positions, shift):
        return (
            len(
                {
                    (
                        segments[n][pos + shift]
                        if 0 <= pos + shift < len(segments[n])
                        else (n, pos)
                    )
                    for n, pos in positions
                }
            )
            > 1
        )

    expected = [
        (len(s), sorted(positions))
        for s, positions in occurrences.items()
        if context_differs(positions, -1) and context_differs(positions, len(s))
    ]
    actual = [
        (
            length,
            sorted(
                (n, metadata["lead"][n] - layer.distance)
                for n in layer.segments[first:end]
            ),
        )
        for layer in layers(segments, metadata["lead"], cut)
        for length, first, end in find_maximal_repeats(layer, cut.window)
    ]
    assert expected and sorted(actual) == sorted(expected)


def test_segments_cover_each_window_once_including_long_texts():
    texts = [
        generate_text(1, 30_000).encode(),
        b"short",
        b"",
        generate_text(2, 100).encode()[:400],
    ]
    text_indices, metadata = split_into_segments(pa.array(texts), Cut.coarsest(400))
    window_counts = np.bincount(text_indices, metadata["size"] - 399, len(texts))
    assert window_counts.tolist() == [max(0, len(text) - 399) for text in texts]
    assert len(text_indices) < len(texts[0]) / 100


@pytest.mark.parametrize(
    ("min_bytes", "max_bucket"),
    [(50, 30_000), (64, 2)],
    ids=["plain", "crowded buckets"],
)
def test_marked_byte_spans_match_brute_force(spark, min_bytes, max_bucket):
    rows = make_overlapping_texts(min_bytes, 80) + make_edge_case_rows()
    result_df = mark_repeats(documents(spark, rows), min_bytes, max_bucket)
    assert_same_rows(
        collect_repeat_spans(result_df), find_repeated_byte_spans(rows, min_bytes)
    )


def test_report_matches_brute_force_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        + (sum(end - start for start, end in passages), len(passages))
        for (doc_id, size, spans, remaining), passages in zip(
            find_repeated_byte_spans(rows, 400), find_repeated_word_spans(rows, 50)
        )
    ]
    assert_same_rows(repeated_passages(spark, data_dir), expected)


def test_report_counts_fifty_word_passages_below_removal_threshold(spark, tmp_path):
    # Synthetic texts. Fifty single-letter words take only 99 bytes.
    fifty_words = " ".join(ascii_letters[:50])
    shorter = generate_text("fewer", 49, 1)
    longer = generate_text("longer", 60, 1)
    texts = [
        fifty_words,
        "a " + fifty_words.replace(" ", "\n"),
        fifty_words.swapcase(),
        f"3 {shorter} 3",
        f"4 {shorter} 4",
    ]
    texts += [f"5 {longer} 6 {longer}", "-" * 400, "-" * 400, " " * 200, None]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_passage_words", "n_passages"
    )
    expected_repeats = [
        (0, 0, 50, 1),
        (1, 0, 50, 1),
        (5, 0, 120, 2),
        (6, 400, 0, 0),
        (7, 400, 0, 0),
    ]
    assert_same_rows(
        report_df, expected_repeats + [(doc_id, 0, 0, 0) for doc_id in (2, 3, 4, 8, 9)]
    )


@pytest.mark.parametrize(
    ("n_words", "max_bucket"), [(12, 30_000), (8, 2)], ids=["plain", "crowded buckets"]
)
def test_marked_word_spans_match_brute_force(spark, n_words, max_bucket):
    rows = make_overlapping_texts(n_words, 80) + make_edge_case_rows()
    # With this many distinct words adjacent to a passage, some of their hashes share a prefix or suffix.
    rows += [
        (100 + n, f"a{n} {generate_text(n % 2, n_words - n % 2)} z{n}")
        for n in range(200)
    ]
    result_df = mark_repeats(
        documents(spark, rows), 400, max_bucket, passage_words=n_words
    )
    expected = [
        (*row, passages)
        for row, passages in zip(
            find_repeated_byte_spans(rows, 400), find_repeated_word_spans(rows, n_words)
        )
    ]
    assert_same_rows(
        [(*row[:3], bytes(row[3]), row[4]) for row in plain(result_df)], expected
    )


def test_repeat_groups_list_all_occurrences_of_maximal_repeats(spark):
    passage = generate_text("passage", 300)
    short_passage = generate_text("refrain", 30)
    rows = [
        (1, f"1{passage}1"),
        (2, f"22{passage}2"),
        (3, passage),
        (4, f"4{short_passage}5{short_passage}"),
        (5, None),
    ]
    groups = defaultdict(list)
    for row in find_repeat_groups(documents(spark, rows), min_bytes=100).collect():
        groups[row.group_id, row.n_bytes, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    assert sorted(
        (*group_key[1:], sorted(occurrences))
        for group_key, occurrences in groups.items()
    ) == [
        (
            len(short_passage.encode()),
            2,
            [(4, 1), (4, len(short_passage.encode()) + 2)],
        ),
        (len(passage.encode()), 3, [(1, 1), (2, 2), (3, 0)]),
    ]


def test_remove_repeats_preserves_utf8_boundaries_and_clean_rows(spark):
    passage = generate_text("passage", 40)
    few_words = "-" * 30 + generate_text("few", 12).replace(" ", "_")
    # These characters share a trailing or leading UTF-8 byte, so the repeat starts and ends mid-character.
    rows = [
        (1, f"é{passage}é"),
        (2, f"ĩ{passage}è"),
        (3, f" {passage}\n"),
        (4, f"a{few_words}"),
        (5, f"b{few_words}"),
    ]
    rows += [(6, None), (7, ""), (None, "alone")]
    cleaned_df = remove_repeats(documents(spark, rows), min_bytes=60, min_words=10)
    assert_same_rows(
        check_passthrough_and_get_texts(cleaned_df),
        [(1, "é\né"), (2, "ĩ\nè"), *rows[3:]],
    )


def test_empty_input_returns_no_repeats(spark):
    assert mark_repeats(documents(spark, [])).collect() == []


def test_blank_and_null_texts_have_no_passages(spark):
    result_df = mark_repeats(
        documents(spark, [(1, " " * 200), (2, None)]), passage_words=50
    )
    assert_same_rows(result_df.select("doc_id", "passages"), [(1, []), (2, [])])
