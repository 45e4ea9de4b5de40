"""Test chunk-table encoding against the sentencepiece library applied to whole texts."""

from itertools import product
from unittest.mock import patch

import pytest
from sentencepiece import SentencePieceProcessor

from nightledger.llm.piece_codec import PieceCodec
from tests.comparing import to_multiset
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import table


@pytest.fixture(scope="module")
def codec() -> PieceCodec:
    return PieceCodec.load()


@pytest.mark.parametrize("max_chunks", [0, 100, 500_000])
def test_encode_and_decode_match_sentencepiece_for_any_chunk_table_size(
    spark, codec, max_chunks
):
    mixed_texts = [
        "".join(parts)
        for size in range(5)
        for parts in product([" ", "▁", "\n", "the", "é", "🦜"], repeat=size)
    ]
    whitespace_runs = [
        f"{boundary}{' ' * size}{boundary}"
        for size in range(40)
        for boundary in ("", "a")
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                *mixed_texts,
                *whitespace_runs,
                "<s> <unk> </s> <0x41>",
                "ﬁ\u3000１２ 2024",
                "x" * 50_000,
            ]
        ),
    ]
    reference_tokenizer = SentencePieceProcessor(model_proto=codec.model)
    expected = [
        (
            doc_id,
            ids := reference_tokenizer.encode(text or ""),
            reference_tokenizer.decode(ids) or "",
        )
        for doc_id, text in rows
    ]

    result_df = codec.decode(
        codec.encode(
            add_conflicting_columns(create_documents_df(spark, rows), "ids", "decoded"),
            max_chunks,
        )
    )
    assert to_multiset(result_df.select("doc_id", "ids", "decoded")) == to_multiset(
        expected
    )
    assert_conflicting_columns_preserved(result_df)


def test_chunk_table_contains_each_repeated_chunk_once(spark, codec):
    docs_df = create_documents_df(
        spark, enumerate(["to be or  not to be", "to  not once"])
    )
    assert to_multiset(codec.chunk_table(docs_df).select("chunk")) == to_multiset(
        [(" to",), (" be",), ("  not",)]
    )
    assert codec.chunk_table(docs_df, max_chunks=2).select("chunk").collect() == [
        (" to",)
    ]


def test_handles_empty_input_empty_texts_and_null_ids(spark, codec):
    assert codec.decode(codec.encode(create_documents_df(spark, []))).isEmpty()
    assert (
        codec.encode(create_documents_df(spark, [(1, ""), (2, None)]))
        .select("ids")
        .collect()
        == [([],)] * 2
    )
    assert codec.decode(table(spark, "ids array<int>", [(None,)])).collect() == [
        (None, "")
    ]


@pytest.mark.parametrize(
    ("method", "answer"), [("id_to_piece", "▁of▁the"), ("normalize", "▁changed")]
)
def test_rejects_model_that_cannot_encode_chunks_independently(method, answer):
    with patch.object(
        SentencePieceProcessor, method, return_value=answer
    ), pytest.raises(ValueError, match="model"):
        PieceCodec.load()
