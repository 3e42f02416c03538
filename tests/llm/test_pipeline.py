"""End-to-end tests for the five pipeline stages, with one synthetic case each. Toxic terms are made-up words."""

import corpus_pipeline
from landfall.runtime.scratch import materialize
from tests.helpers import assert_same_rows
from tests.llm.brute_force import token_ids
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def write_corpus(spark, data_dir, rows, labels, benchmark_rows):
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_changes_only_its_target_rows(spark, tmp_path):
    original = generate_text("original", 200)
    passage = generate_text("passage", 60)
    question = generate_text("question", 12)
    clean = [(n, generate_text(n, 60)) for n in range(100)] + list(
        dict.fromkeys(make_edge_case_rows())
    )
    toxic = [
        (n, generate_text(n, 60) + " zorblat frumpish zorblat") for n in range(100, 130)
    ]
    duplicates = [(201, original), (202, original + " more"), make_edge_case_rows()[4]]
    overlapping = [
        (n, f"{generate_text(n, 99)}{n}{passage}{n % 10}") for n in (300, 301)
    ]
    contaminated = [(400, f"{generate_text(400, 60)}.{question}.")]
    labels = [(n, int(n >= 100)) for n in range(120)]
    unchanged = [*clean, (200, original)]
    docs_df = write_corpus(
        spark,
        tmp_path,
        unchanged + toxic + duplicates + overlapping + contaminated,
        labels,
        [(1, question)],
    )

    trimmed = [(n, text.replace(passage, "\n")) for n, text in overlapping]
    final_rows = (
        unchanged + trimmed + [(400, contaminated[0][1].replace(question, "\n"))]
    )
    expected_by_stage = [
        unchanged + duplicates + overlapping + contaminated,
        unchanged + overlapping + contaminated,
        unchanged + trimmed + contaminated,
        final_rows,
    ]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        result_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes
        expected_with_lengths = [
            (n, text, None if text is None else len(text)) for n, text in expected
        ]
        assert_same_rows(
            result_df.select("doc_id", "text", "n_chars"), expected_with_lengths
        )
        docs_df = result_df

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert {row.doc_id for row in chunks} == {n for n, _ in final_rows}
    assert sum(row.length for row in chunks) == sum(
        len(token_ids(text, 1)) for _, text in final_rows
    )


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
