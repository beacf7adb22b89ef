"""Test the pipeline end to end on a synthetic corpus with one test case per stage. The password is fake."""

import pytest

import corpus_pipeline
from metercast.session import materialize_wide
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    collect_dicts,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_QUESTION = generate_text(50, 20)
CLEAN_DOCS = [
    (1, generate_text(1, 900)),
    (2, generate_text(2, 20_000)),
    (None, generate_text(3, 50)),
    (2, generate_text(4, 50)),
]
CONTAMINATED_DOC = (14, f"{generate_text(5, 40)} {BENCHMARK_QUESTION}")
BAD_DOCS = [
    (10, None),
    (11, ""),
    (12, "1 2 3"),
    (13, CLEAN_DOCS[0][1] + " fin"),
    CLEAN_DOCS[0],
    CONTAMINATED_DOC,
]
DOC_WITH_SECRET = (15, f"{generate_text(6, 40)} password=hunter22")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tokenizer) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "aa" if doc_id != 1 else None, None, None)
        for doc_id, text in [*CLEAN_DOCS, *BAD_DOCS, DOC_WITH_SECRET]
    ]
    with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "ids"
    ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_only_clean_text_is_tokenized(spark, folder, tokenizer):
    actual = collect_dicts(corpus_pipeline.run(spark, folder))
    redacted = (15, f"{generate_text(6, 40)} password=[REDACTED]")
    assert sort_rows(
        (row["doc_id"], tokenizer.decode(row["token_ids"])) for row in actual
    ) == sort_rows([*CLEAN_DOCS, redacted])
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"])
        for row in actual
    )


@pytest.mark.parametrize(
    ("name", "n_kept"),
    [
        ("language_id", 8),
        ("near_dedup", 8),
        ("decontamination", 10),
        ("secret_scan", 11),
        ("tokenization", 11),
    ],
)
def test_each_stage_handles_raw_rows_and_empty_tables(spark, folder, name, n_kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    output_df = materialize_wide(stage(spark, docs_df, folder))
    assert output_df.count() == n_kept
    assert name == "tokenization" or output_df.dtypes == docs_df.dtypes
    assert collect_dicts(stage(spark, docs_df.limit(0), folder)) == []
