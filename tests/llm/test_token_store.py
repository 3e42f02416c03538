"""Tests for the token store's lossless round trip and Parquet file layout."""

from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.queries import stored_tokens
from landfall.llm.token_store import (
    ParquetLayout,
    audit_token_store,
    read_token_store,
    write_token_store,
)
from landfall.llm.tokens import DEFAULT_TOKENIZER, Encoder
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    get_sample_data_dir,
    read_table_rows,
)
from tests.llm.brute_force import compute_crc32, token_ids, get_tokenizer_path
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\v",
    "\x1c",
    "\x85",
    "\xa0",
    "́",
    "'s",
    "Σ",
    "İ",
    "A",
    "1",
    ".",
    "<|endoftext|>",
    "\0",
    "🎻",
]
LATIN_CHAR_STRATEGY = st.characters(
    max_codepoint=255, categories=["L"]
) | st.sampled_from(" .,'")
TEXT_STRATEGY = (
    st.none()
    | st.text()
    | st.text(LATIN_CHAR_STRATEGY)
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def named_encoder(request):
    return request.param, Encoder(get_tokenizer_path(request.param), 2)


@settings(deadline=None, database=None, max_examples=200)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_encoder_matches_full_text_tokenization(named_encoder, texts):
    tokenizer_name, encoder = named_encoder
    ids, offsets = encoder(pa.array(texts, pa.string()))
    assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == [
        token_ids(text, 2, tokenizer_name) for text in texts
    ]


def expected_audit_rows(rows):
    encoded_rows = [(doc_id, token_ids(text, 2)) for doc_id, text in rows]
    sorted_rows = sorted(
        (doc_id is not None, doc_id, len(ids), compute_crc32(ids))
        for doc_id, ids in encoded_rows
    )
    offsets = accumulate((row[2] for row in sorted_rows), initial=0)
    return [
        (doc_id, offset, count, checksum)
        for (_, doc_id, count, checksum), offset in zip(sorted_rows, offsets)
    ]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_ids_round_trip_through_sorted_indexed_parquet(
    spark, output, encoding, stored_as
):
    rows = [
        (7 * n % 600, generate_text(n, 100)) for n in range(600)
    ] + make_edge_case_rows()
    layout = ParquetLayout(encoding, row_group_bytes=16 << 10, page_bytes=4 << 10)
    write_token_store(
        documents(spark, rows), output, get_tokenizer_path(), 2, ["n_tokens"], layout
    )
    stored_df = read_token_store(spark, output).select(
        "doc_id", "token_ids", "metadata.n_tokens"
    )
    assert_same_rows(
        stored_df, [(doc_id, token_ids(text, 2), "mine") for doc_id, text in rows]
    )
    assert_same_rows(audit_token_store(spark, output), expected_audit_rows(rows))

    files = [pq.ParquetFile(path) for path in sorted(Path(output).glob("*.parquet"))]
    assert [n for file in files for n in file.read(["doc_id"])[0].to_pylist()] == [
        row[0] for row in expected_audit_rows(rows)
    ]
    column_chunks = [
        file.metadata.row_group(n).column(3)
        for file in files
        for n in range(file.num_row_groups)
    ]
    assert len(column_chunks) > 5 and all(
        chunk.has_offset_index and chunk.has_column_index for chunk in column_chunks
    )
    assert all(
        stored_as in str(chunk.encodings)
        for chunk in column_chunks
        if chunk.num_values > 1000
    )

    filtered_df = read_token_store(spark, output, first=10, last=12).select(
        "doc_id", "n_tokens"
    )
    assert filtered_df.count() == 3 and "token_ids" not in get_executed_plan(
        filtered_df
    )
    assert "GreaterThanOrEqual(doc_id,10)" in get_executed_plan(filtered_df)


def test_report_matches_tokenizer_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_same_rows(stored_tokens(spark, data_dir), expected_audit_rows(rows))


def test_empty_store_round_trips_and_rejects_overwrite(spark, output):
    write_token_store(documents(spark, []), output, get_tokenizer_path(), 2)
    assert audit_token_store(spark, output).collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_store(documents(spark, []), output, get_tokenizer_path(), 2)
