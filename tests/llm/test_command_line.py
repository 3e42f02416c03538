"""Tests for the corpus report CLI."""

from landfall.llm.__main__ import main
from tests.helpers import assert_same_rows
from tests.llm.brute_force import find_repeated_byte_spans
from tests.llm.corpora import documents, make_edge_case_rows


def test_saves_and_prints_report(spark, tmp_path, capsys):
    documents(spark, make_edge_case_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        ["repeated_passages", "--source", str(tmp_path), "--save", f"{tmp_path}/report"]
    )
    expected = [
        (doc_id, size, size - len(remaining))
        for doc_id, size, _, remaining in find_repeated_byte_spans(
            make_edge_case_rows(), 400
        )
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report").select(
            "doc_id", "n_bytes", "n_removed"
        ),
        expected,
    )
    assert "kept_sha256" in capsys.readouterr().out
