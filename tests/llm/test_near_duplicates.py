"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import chain

import pytest

from landfall.llm import near_duplicates as module
from landfall.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_classes,
)
from landfall.llm.queries import near_duplicates
from tests.helpers import assert_same_rows, get_sample_data_dir, read_table_rows
from tests.llm.brute_force import (
    find_jaccard_clusters,
    find_jaccard_pairs,
    build_shingle_sets,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    check_passthrough_and_get_texts,
)


def make_near_duplicate_chains(seed, count):
    """Repeatedly copy and mutate texts to build chained clusters with many pairs near the similarity threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text((seed, size), size, syllables=1).split()
        for size in (1, 2, 4, 12, 30, 60, 60, 120)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 1)] = generate_text(
                rng.random(), rng.randint(0, 2), 1
            ).split()
        texts.append(words)
    return list(zip(rng.sample(range(count), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "percent", "counter_bits"), [(3, 90, 16), (5, 80, 1), (2, 65, 4)]
)
def test_clusters_match_brute_force_for_any_shingle_order(
    spark, width, percent, counter_bits
):
    rows = make_near_duplicate_chains(width, 400) + make_edge_case_rows()
    clusters_df = near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(width, percent / 100, counter_bits)
    )
    assert_same_rows(clusters_df, find_jaccard_clusters(rows, width, percent))


def test_jaccard_join_emits_distinct_set_pairs_once_and_only_counts_exact_duplicates(
    spark,
):
    rows = make_near_duplicate_chains(7, 300) + make_edge_case_rows()
    shingle_sets = build_shingle_sets(rows, 3)
    edges = find_jaccard_pairs(shingle_sets, 80)
    pairs_df, members_df = jaccard_join(
        documents(spark, rows), SimilarityConfig(3, 0.8, counter_bits=10)
    )

    degrees = Counter(chain.from_iterable(edges))
    expected_members = [
        (doc_id, len(shingle_sets[index]), degrees[index])
        for index, (doc_id, _) in enumerate(rows)
    ]
    assert_same_rows(members_df.drop("set_id"), expected_members)

    def get_min_doc_id(index):
        return min(
            doc_id
            for (doc_id, _), shingles in zip(rows, shingle_sets)
            if shingles == shingle_sets[index]
        )

    expected_pairs = {
        (*sorted(map(get_min_doc_id, pair)), jaccard)
        for pair, jaccard in edges.items()
        if jaccard < 1
    }
    pairs = pairs_df.collect()
    assert sorted(
        (*sorted([row.doc_id, row.other_doc_id]), row.jaccard) for row in pairs
    ) == sorted(expected_pairs)
    set_ids = {row.doc_id: row.set_id for row in members_df.collect()}
    assert all(
        set_ids[row.doc_id]
        == row.set_id
        < row.other_set_id
        == set_ids[row.other_doc_id]
        for row in pairs
    )
    assert pairs and set_ids[9001] is set_ids[9002] is None


def test_clusters_match_brute_force_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_same_rows(
        near_duplicates(spark, data_dir), find_jaccard_clusters(rows, 3, 90)
    )


def test_large_cluster_is_connected_without_verifying_all_pairs(spark, monkeypatch):
    verified_counts = []
    original_overlaps = module._overlaps

    def spy_overlaps(pairs, width):
        verified_counts.append(pairs.count())
        return original_overlaps(pairs, width)

    monkeypatch.setattr(module, "_overlaps", spy_overlaps)
    base_words = generate_text("base", 200).split()
    rows = [
        (n, " ".join([*base_words[: n % 200], f"edit{n}", *base_words[n % 200 + 1 :]]))
        for n in range(3000)
    ]
    clusters_df = near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(counter_bits=18)
    )
    assert {row.component_id for row in clusters_df.collect()} == {0}
    assert sum(verified_counts) < 2 * len(rows)


def test_deduplication_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    rows = [
        (3, " ".join(words)),
        (2, "\n".join(words[:12]).upper()),
        (1, " ".join(words[5:])),
    ]
    rows += [(4, "twice"), (4, "twice"), (5, None), (6, None), (7, ""), (None, "no id")]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), SimilarityConfig(counter_bits=8)
    )
    assert_same_rows(
        check_passthrough_and_get_texts(deduplicated_df), rows[1:4] + rows[5:]
    )


def test_empty_input_returns_no_clusters(spark):
    assert (
        near_duplicate_classes(
            documents(spark, []), SimilarityConfig(counter_bits=4)
        ).collect()
        == []
    )


def test_empty_input_returns_no_pairs_or_members(spark):
    assert [
        df.count()
        for df in jaccard_join(documents(spark, []), SimilarityConfig(counter_bits=4))
    ] == [0, 0]


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=80)
