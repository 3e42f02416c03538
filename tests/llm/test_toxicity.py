"""Tests for toxicity scoring and filtering. The abusive examples are synthetic and do not target anyone."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.levenshtein import NO_TERM, Lexicon, allowed_edits
from landfall.llm.queries import toxicity_scores
from landfall.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.helpers import assert_same_rows, get_sample_data_dir, read_table_rows
from tests.llm.brute_force import edit_distance
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    check_passthrough_and_get_texts,
)

STUB_MODEL = ToxicityModel(
    dict.fromkeys(["idiot", "worthless", "clown", "scum"], 1.0), frozenset({"crown"})
)
LABEL_SCHEMA = "doc_id long, toxic int"


def scores(spark, texts, model=STUB_MODEL):
    return sorted(
        score_toxicity(documents(spark, list(enumerate(texts))), model).collect()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    terms=st.lists(st.text("aé", min_size=1, max_size=12), max_size=8, unique=True),
    words=st.lists(st.text("aéb", max_size=13) | st.just("a" * 40), max_size=20),
)
def test_levenshtein_automata_match_reference_edit_distance(terms, words):
    for word, term_index, distance in zip(
        words, *Lexicon(terms).nearest(words), strict=True
    ):
        matches = [
            (edit_distance(word, t), n)
            for n, t in enumerate(terms)
            if edit_distance(word, t) <= allowed_edits(t)
        ]
        assert (
            (distance, term_index) == min(matches) if matches else term_index == NO_TERM
        )


def test_flags_misspelled_and_obfuscated_terms_but_not_benign_words(spark):
    abusive = [
        "you IDIOT!",
        "you idiat",
        "you 1d10t",
        "you idioooot",
        "you id*ot",
        "you wortles",
        "a,clown—you",
    ]
    benign = ["your crown", "the scam", "idiomatic", "10101"]
    rows = scores(spark, abusive + benign)
    assert [row.n_abusive for row in rows] == [1] * len(abusive) + [0] * len(benign)
    assert [row.n_misspelled for row in rows[:3]] == [0, 1, 0]
    assert rows[0].score > rows[1].score > rows[-1].score


def test_quoted_or_reported_abuse_scores_below_direct_abuse(spark):
    direct = [
        "You worthless idiot.",
        '"Fine." Worthless idiot. "Bye."',
        'A 5" nail, worthless idiot, a 6" nail',
    ]
    mentioned = [
        'The sign said "worthless idiot".',
        "« Worthless idiot », a écrit un élève.",
    ]
    mentioned += [
        "Da stand „worthless idiot“.",
        "They called the referee a worthless idiot.",
    ]
    rows = scores(spark, direct + mentioned)
    assert all(
        row.score >= TOXICITY_THRESHOLD and row.n_abusive == 2
        for row in rows[: len(direct)]
    )
    assert all(
        row.score < TOXICITY_THRESHOLD and row.n_mentioned == 2
        for row in rows[len(direct) :]
    )


def test_context_cues_and_windows_do_not_cross_document_boundaries(spark):
    texts = [
        'they said "',
        "worthless idiot",
        '" you',
        "worthless idiot",
        "x " * 9,
        "worthless idiot",
    ]
    rows = sorted(
        score_toxicity(
            documents(spark, list(enumerate(texts)), partitions=1), STUB_MODEL
        ).collect()
    )
    assert rows[1].score == pytest.approx(rows[3].score) == pytest.approx(rows[5].score)


def test_drops_only_toxic_rows_regardless_of_abuse_position(spark):
    toxic_row = (
        1,
        generate_text(1, 30_000)
        + " you worthless idiot, you clown, you scum, you idiot",
    )
    filtered_df = drop_toxic(
        documents(spark, [toxic_row, *make_edge_case_rows()]), STUB_MODEL
    )
    assert_same_rows(
        check_passthrough_and_get_texts(filtered_df), make_edge_case_rows()
    )


def test_fit_learns_terms_without_overweighting_duplicates(spark):
    rows = [
        (n, generate_text(n, 30) + " zorblat frumpish zorblat" * (n % 8 == 0))
        for n in range(240)
    ]
    rows += [
        (n, "teapot zorblat frumpish") for n in range(1000, 1800, 8)
    ] + make_edge_case_rows()
    labels = [(n, int(n % 8 == 0)) for n, _ in rows if n and n > 0] + [
        (1, None),
        (None, 1),
        (8, 1),
    ]
    model = fit_toxicity(
        documents(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert {term for term, weight in model.terms.items() if weight > 0.9} == {
        "zorblat",
        "frumpish",
    }
    misspelled, benign, null_text = scores(
        spark, ["zorblatt frumpis zorblot frumpsh", "teapot " * 5, None], model
    )
    assert misspelled.score >= TOXICITY_THRESHOLD > benign.score == null_text.score > 0


def test_precision_and_recall_on_held_out_labels(spark):
    data_dir = get_sample_data_dir("sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    rows = toxicity_scores(spark, data_dir).collect()
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.95 * (
        true_positives + outcomes.count((0, 1))
    ) and true_positives >= 0.95 * (true_positives + outcomes.count((1, 0)))


def test_fit_uses_only_known_terms_without_training_data(spark):
    model = fit_toxicity(
        documents(spark, []),
        spark.createDataFrame([], LABEL_SCHEMA),
        known_terms=["Idiot"],
    )
    assert model == ToxicityModel({"idiot": 1.0})
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert scores(spark, ["idiot"], ToxicityModel({}))[0].score < 0.01
