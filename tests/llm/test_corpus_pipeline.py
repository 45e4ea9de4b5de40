"""Test the pipeline on a synthetic corpus with one injected case per stage. The secret token in it is fake."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from nightledger.llm.piece_codec import PieceCodec
from tests.comparing import to_multiset
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import table

BENCHMARK_ITEM = generate_text("item", 30)
USER_COLUMNS = ("score", "quality", "component_id", "contaminated", "spans")


def write_corpus(spark, folder, rows: list[tuple], labels: list[tuple]) -> str:
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    add_conflicting_columns(docs_df, *USER_COLUMNS).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_docs = {doc_id: generate_text(doc_id, 50 + doc_id) for doc_id in range(100)}
    low_quality_docs = {
        doc_id: " | ".join(generate_text(doc_id, 60).split())
        for doc_id in range(100, 130)
    }
    injected_docs = {
        200: clean_docs[1],
        201: f"{clean_docs[2]} more",
        202: f"{generate_text('leak', 70)} {BENCHMARK_ITEM}",
    }
    text_with_secret = f"{generate_text('secret', 90)} token=made-up-0123456789"
    labels = [(doc_id, int(doc_id in clean_docs)) for doc_id in range(0, 130, 2)]
    folder = write_corpus(
        spark,
        tmp_path,
        [
            *(clean_docs | low_quality_docs | injected_docs).items(),
            (203, text_with_secret),
        ],
        labels,
    )

    reference_tokenizer = SentencePieceProcessor(model_proto=PieceCodec.load().model)
    expected_docs = clean_docs | {203: f"{generate_text('secret', 90)} token=<SECRET>"}
    expected = [
        (
            doc_id,
            text,
            len(text),
            token_ids := reference_tokenizer.encode(text),
            len(token_ids),
        )
        for doc_id, text in expected_docs.items()
    ]
    result_df = corpus_pipeline.run(spark, folder)
    assert to_multiset(
        result_df.select("doc_id", "text", "n_chars", "ids", "n_tokens")
    ) == to_multiset(expected)
    assert_conflicting_columns_preserved(result_df, *USER_COLUMNS)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_without_labels_removes_only_duplicate_text_and_preserves_columns(
    spark, tmp_path, rows
):
    folder = write_corpus(spark, tmp_path, rows, labels=[])
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.dtypes == [
        *docs_df.dtypes,
        ("ids", "array<int>"),
        ("n_tokens", "bigint"),
    ]
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        rows
    ) - to_multiset([(9004, generate_text("repeated", 30))])
