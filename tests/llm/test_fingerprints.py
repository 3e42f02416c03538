"""Tests for paragraph fingerprints, checked against vector sums computed in Python."""

import hashlib

import pytest
from pyspark.sql.functions import col, lit, repeat

from landfall.llm.fingerprints import (
    delete,
    fingerprint,
    fingerprint_documents,
    insert,
    estimate_cosine_similarity,
    splice_with_next,
)
from landfall.llm.queries import paragraph_fingerprints
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def reference_fingerprint(text):
    hash_sums, sign_sums = [0] * 4, [0] * 240
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.sha256(paragraph.encode()).hexdigest()
        hash_words = [int(digest[i : i + 15], 16) for i in range(0, 60, 15)]
        hash_sums = [total + word for total, word in zip(hash_sums, hash_words)]
        sign_sums = [
            total + 2 * (hash_words[lane // 60] >> lane % 60 & 1) - 1
            for lane, total in enumerate(sign_sums)
        ]
    return "".join(
        [
            *(f"{total % 2**60:015x}" for total in hash_sums),
            *(f"{total % 2**16:04x}" for total in sign_sums),
        ]
    )


def make_paragraphs(*seeds):
    return "\n".join(generate_text(seed, 8) for seed in seeds)


def test_fingerprints_match_reference_modular_sums(spark):
    rows = [(1, make_paragraphs(*range(50))), *make_edge_case_rows()]
    assert_same_rows(
        fingerprint_documents(documents(spark, rows)),
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows],
    )


def test_fingerprint_ignores_order_counts_duplicates_and_updates_incrementally(spark):
    def make_fingerprint(*seeds):
        return fingerprint(lit(make_paragraphs(*seeds)))

    checks = spark.range(1).select(
        make_fingerprint(1, 2, 3) == make_fingerprint(3, 1, 2),
        make_fingerprint(1, 2, 2) != make_fingerprint(1, 2),
        insert(make_fingerprint(1, 2), lit(make_paragraphs(3, 2)))
        == make_fingerprint(1, 2, 2, 3),
        delete(make_fingerprint(1, 2, 3), lit(make_paragraphs(2)))
        == make_fingerprint(1, 3),
        insert(delete(make_fingerprint(), lit("x")), lit("x")) == make_fingerprint(),
        fingerprint(repeat(lit("x\n"), 2**16)) != make_fingerprint(),
    )
    assert all(checks.first())


def test_cosine_similarity_approximates_paragraph_overlap(spark):
    texts = [make_paragraphs(*range(shift, shift + 20)) for shift in (0, 5, 10, 20)] + [
        None
    ]
    base_fingerprint = fingerprint(lit(texts[0]))
    rows = (
        documents(spark, list(enumerate(texts)))
        .select(estimate_cosine_similarity(base_fingerprint, fingerprint(col("text"))))
        .collect()
    )
    assert [row[0] for row in rows] == pytest.approx([1, 0.75, 0.5, 0, 0], abs=0.15)


def test_splices_each_document_with_next_without_python_udfs(spark, tmp_path):
    rows = [(2**62 + 3 * i, make_paragraphs(*range(i, i + i % 9))) for i in range(150)]
    rows = sorted(rows + [row for row in make_edge_case_rows() if row[0] is not None])
    documents(spark, rows[::-1]).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for (doc_id, text), (_, next_text) in zip(rows, rows[1:] + rows[:1]):
        text, splice_length = text or "", len(text or "") // 4
        edited = text[: len(text) - splice_length] + (next_text or "")[:splice_length]
        digest = hashlib.sha256(edited.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(text),
                digest,
                reference_fingerprint(text),
                reference_fingerprint(edited),
            )
        )
    report = paragraph_fingerprints(spark, str(tmp_path))
    assert_same_rows(report.drop("near_edited", "near_next"), expected)
    assert not [
        node
        for node in ("Python", "Arrow", "SinglePartition")
        if node in get_executed_plan(report)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, "abcd")], [(None, "abcd")]], ids=["empty", "one row", "no id"]
)
def test_single_row_is_spliced_with_itself(spark, rows):
    spliced = splice_with_next(documents(spark, rows)).select("doc_id", "edited_text")
    assert_same_rows(spliced, [(doc_id, "abca") for doc_id, _ in rows])
