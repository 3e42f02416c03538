"""Tests for benchmark decontamination, checked against a brute-force n-gram lookup."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.decontamination import (
    SHARD_BYTES,
    LeakThresholds,
    find_leaks,
    remove_leaks,
)
from landfall.llm.queries import benchmark_leaks
from landfall.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    get_sample_data_dir,
    read_table_rows,
)
from tests.llm.brute_force import find_contamination
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    check_passthrough_and_get_texts,
)

ITEM_SCHEMA = "item_id long, text string"


@settings(deadline=None, database=None, max_examples=300)
@given(
    items=st.lists(st.text("ab", max_size=12), max_size=4),
    text=st.text("abc"),
    limit=st.integers(1, 14),
)
def test_suffix_automaton_tracks_longest_match(items, text, limit):
    def longest_match_length(end):
        return max(
            (
                n
                for n in range(min(end, limit) + 1)
                for item in items
                if text[end - n : end] in item
            ),
            default=0,
        )

    steps = SuffixAutomaton(item.encode() for item in items).stream(
        text.encode(), limit
    )
    assert [length for _, length in steps] == [
        longest_match_length(end + 1) for end in range(len(text))
    ]


@pytest.mark.parametrize(
    ("limits", "shard_bytes"),
    [
        (LeakThresholds(6), SHARD_BYTES),
        (LeakThresholds(6), 500),
        (LeakThresholds(8, coverage=0.6), SHARD_BYTES),
    ],
)
def test_find_leaks_matches_brute_force_for_any_shard_count(spark, limits, shard_bytes):
    rng = random.Random(1)

    def make_random_text(min_words, max_words):
        n_words = rng.randint(min_words, max_words)
        return "".join(
            rng.choice("aAbcÉ") + rng.choice([" ", "_", "!\n"]) for _ in range(n_words)
        )

    items = [(item_id, make_random_text(3, 25)) for item_id in range(40)]
    items += [
        items[0],
        (1, make_random_text(9, 9)),
        (50, None),
        (51, "?!"),
        (None, "x"),
        (52, "NUL byte"),
        (53, "byte"),
    ]
    rows = [
        (doc_id, make_random_text(0, 80)) for doc_id in range(100)
    ] + make_edge_case_rows()
    leaks = find_leaks(
        documents(spark, rows),
        spark.createDataFrame(items, ITEM_SCHEMA),
        limits,
        shard_bytes,
    )
    assert_same_rows(
        leaks.drop("spans"), find_contamination(rows, items, limits.window)
    )


def test_full_table_report_matches_brute_force_without_shuffle(spark):
    source = get_sample_data_dir()
    rows, items = (
        [tuple(row.values())[:2] for row in read_table_rows(source, name)]
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            *doc_stats,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(item_ids),
        )
        for *doc_stats, item_ids in find_contamination(
            rows, items, LeakThresholds().window
        )
    ]
    report = benchmark_leaks(spark, source)
    assert_same_rows(report, expected)
    assert any(row[-1] for row in expected) and "Exchange" not in get_executed_plan(
        report
    )


def test_removes_leaks_in_single_scan_and_drops_mostly_contaminated_rows(spark):
    prefix = generate_text(1, 10)
    suffix = generate_text(2, 10)
    rows = [
        (1, f"{prefix} (What is, the ANSWER?) {suffix}"),
        (2, "So what is the answer"),
        *make_edge_case_rows(),
    ]
    cleaned = remove_leaks(
        documents(spark, rows),
        spark.createDataFrame([(1, "what is the answer")], ITEM_SCHEMA),
    )
    assert_same_rows(
        check_passthrough_and_get_texts(cleaned),
        [(1, f"{prefix} (\n?) {suffix}"), *make_edge_case_rows()],
    )
    assert get_executed_plan(cleaned).count("ArrowEvalPython") == 1


def test_removes_leaks_across_shards_without_materializing_text(spark):
    items = [(item_id, f"is {item_id} the answer") for item_id in range(3)]
    rows = [
        (
            1,
            f"{generate_text(1, 20)}: is 0 the answer, or is 1 the answer, or is 2 the answer?",
        ),
        *make_edge_case_rows(),
    ]
    cleaned = remove_leaks(
        documents(spark, [*rows, rows[0]]),
        spark.createDataFrame(items, ITEM_SCHEMA),
        shard_bytes=15,
    )
    assert_same_rows(
        check_passthrough_and_get_texts(cleaned),
        [(1, f"{generate_text(1, 20)}: \n, or \n, or \n?")] * 2 + make_edge_case_rows(),
    )
    assert spark.read.parquet(*cleaned.inputFiles()).columns == ["key", "earlier"]


def test_handles_empty_benchmark_or_corpus(spark):
    empty_benchmark = spark.createDataFrame([], ITEM_SCHEMA)
    assert_same_rows(
        find_leaks(documents(spark, [(1, "a b")]), empty_benchmark), [(1, 2, 0, [], [])]
    )
    assert (
        find_leaks(
            documents(spark, []), spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
