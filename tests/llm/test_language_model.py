"""Tests for the GRU language model: gradients, probabilities and performance on held-out text."""

import math
import zlib
from itertools import pairwise, product

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import gru
from landfall.llm.expected_sql import UNIGRAM_SCORES_SQL
from landfall.llm.gru import END, GRUNetwork
from landfall.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_documents,
)
from landfall.llm.queries import language_model_scores
from tests.helpers import assert_same_rows, get_sample_data_dir
from tests.llm.brute_force import words
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


@pytest.fixture
def network():
    """Return a double-precision network with random weights."""
    network = GRUNetwork(np.arange(12.0, 0, -1), units=3)
    network.values = np.random.default_rng(0).normal(0, 0.7, len(network.values))
    return network


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(0, 12, (2, 6, 4))
    inputs[3, 1], targets[-2:, -1] = END, -1
    window = inputs, targets, rng.normal(size=(4, 3))
    perturbations = np.eye(len(network.values)) * 1e-6
    loss_plus, loss_minus = (
        [
            network.gradient(network.values + sign * delta, *window)[0]
            for delta in perturbations
        ]
        for sign in (1, -1)
    )
    assert network.gradient(network.values, *window)[1] == pytest.approx(
        np.subtract(loss_plus, loss_minus) / 2e-6, abs=1e-6
    )


def test_continuation_probabilities_sum_to_one(network):
    def compute_probability(first, second):
        inputs = np.array([[END], [first]])
        targets = np.array([[first], [second]])
        return math.exp(
            -network.gradient(network.values, inputs, targets, np.zeros((1, 3)))[0]
        )

    assert sum(
        compute_probability(*pair) for pair in product(range(12), repeat=2)
    ) == pytest.approx(1)


def test_hidden_state_carries_across_windows_and_resets_between_documents(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "_SCORING_BLOCK", 16)
    offsets = np.cumsum([0, 1, 200, 7, 1, 33])
    token_ids = np.random.default_rng(2).integers(1, 12, offsets[-1])
    token_ids[offsets[1:] - 1] = END
    sequences = [token_ids[start:end, None] for start, end in pairwise(offsets)]
    expected = [
        -network.gradient(network.values, np.roll(seq, 1), seq, np.zeros((1, 3)))[0]
        for seq in sequences
    ]
    assert network.log_likelihoods(token_ids, offsets) == pytest.approx(expected)


def test_unigram_baseline_matches_sql_and_network_outperforms_it_on_held_out_text(
    spark,
):
    source = get_sample_data_dir()
    rows = language_model_scores(spark, source).collect()
    folds = [
        {"doc_id": row.doc_id, "held_out": zlib.crc32(b"%d" % row.doc_id) % 10 == 0}
        for row in rows
    ]
    connection = duckdb.connect()
    connection.register("folds", pa.Table.from_pylist(folds))
    connection.sql(f"CREATE VIEW documents AS FROM '{source}/documents.parquet'")
    assert_same_rows(
        [row[:6] for row in rows], connection.sql(UNIGRAM_SCORES_SQL).fetchall()
    )
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.1 * sum(
        row.n_tokens for row in held_out_rows
    )


def test_learns_word_order(spark):
    sentence = "the cat sat on a mat while some dog ran".split()
    model = fit_language_model(
        documents(spark, [(n, " ".join(sentence * (1 + n % 5))) for n in range(300)])
    )
    eval_docs = documents(
        spark, [(0, " ".join(sentence)), (1, " ".join(reversed(sentence)))]
    )
    original_row, reversed_row = sorted(score_documents(eval_docs, model).collect())
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.perplexity < 2 and reversed_row.perplexity > 10


def test_untrained_network_matches_unigram_baseline_including_non_broadcast_words(
    spark,
):
    train_rows = [(n, generate_text(n, 40)) for n in range(40)] + [
        (40, "x" * 500),
        *make_edge_case_rows(),
    ]
    eval_rows = [*train_rows, (41, "never seen")]
    config = TrainingConfig(network_words=5, broadcast_words=20, rounds=0)
    rows = score_documents(
        documents(spark, eval_rows),
        fit_language_model(documents(spark, train_rows), config),
    ).collect()
    assert [row.score for row in rows] == pytest.approx(
        [row.base_score for row in rows], rel=1e-5
    )

    vocab, counts = np.unique(
        [word.hex() for _, text in train_rows for word in [*words(text), b""]],
        return_counts=True,
    )
    count_by_token = dict(zip(vocab, counts.tolist()))
    smoothed_total = counts.sum() + 0.1 * (len(vocab) + 1)
    doc_token_freqs = [
        (doc_id, [count_by_token.get(word.hex(), 0) for word in [*words(text), b""]])
        for doc_id, text in eval_rows
    ]
    expected = [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((freq + 0.1) / smoothed_total) for freq in freqs),
        )
        for doc_id, freqs in doc_token_freqs
    ]
    assert_same_rows([row[:4] for row in rows], expected)


def test_model_fitted_on_empty_corpus_scores_documents(spark):
    model = fit_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).collect() == []
    row = score_documents(documents(spark, [(1, "a b")]), model).first()
    assert row[1:] == pytest.approx((3, 0, 0, 3 * math.log10(0.5), 2))
