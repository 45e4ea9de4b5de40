"""Test the corpus reports on the sample tables against reference SQL or each report's expected properties."""

import hashlib
import html
import re
import zlib

import pytest
from sentencepiece import SentencePieceProcessor

from nightledger.llm import queries, queries_sql
from nightledger.llm.piece_codec import PieceCodec
from tests.comparing import assert_matches_sql, to_multiset, connect
from tests.llm.test_secret_scan import find_reference_spans


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_snapshot) -> dict[int, str]:
    return dict(
        connect(sample_snapshot).sql("SELECT doc_id, text FROM documents").fetchall()
    )


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.near_duplicate_groups, queries.benchmark_overlap],
)
def test_query_matches_reference_sql(spark, sample_snapshot, query):
    assert_matches_sql(
        query(spark, sample_snapshot),
        getattr(queries_sql, query.__name__.upper()),
        sample_snapshot,
    )


def test_quality_scores_are_accurate_on_held_out_labels(spark, sample_snapshot):
    scores_df = queries.quality_scores(spark, sample_snapshot)
    rows = scores_df.join(
        queries.read_table(spark, sample_snapshot, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_shard_assignments_report_checksums_and_move_rows_only_to_new_shard(
    spark, sample_snapshot, texts
):
    assignments_df = queries.shard_assignments(spark, sample_snapshot)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert to_multiset(
        assignments_df.select("doc_id", "size", "text_crc32", "law")
    ) == to_multiset(expected)
    assert set(to_multiset(assignments_df.select("shard", "grown_shard"))) == {
        (old_shard, new_shard) for old_shard in range(8) for new_shard in (old_shard, 8)
    }


def test_page_texts_match_article_content(spark, sample_snapshot):
    expected = []
    for page_id, url, page_html in (
        connect(sample_snapshot).sql("FROM pages").fetchall()
    ):
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(queries.page_texts(spark, sample_snapshot)) == to_multiset(
        expected
    )


def test_secret_findings_match_regex_reference(spark, sample_snapshot, texts):
    expected = []
    for doc_id, text in texts.items():
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in find_reference_spans(text, group=0)
        )
        expected.append(
            (
                doc_id,
                *map(formatted_spans.count, ("assign", "access", "hex")),
                sha256(formatted_spans),
                formatted_spans,
            )
        )
    assert to_multiset(queries.secret_findings(spark, sample_snapshot)) == to_multiset(
        expected
    )


def test_token_digests_match_sentencepiece(spark, sample_snapshot, texts):
    reference_tokenizer = SentencePieceProcessor(model_proto=PieceCodec.load().model)
    token_ids_by_doc = {
        doc_id: reference_tokenizer.encode(text) for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(reference_tokenizer.decode(ids)),
        )
        for doc_id, ids in token_ids_by_doc.items()
    ]
    assert to_multiset(queries.token_digests(spark, sample_snapshot)) == to_multiset(
        expected
    )


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_snapshot
):
    rows = queries.language_model_scores(spark, sample_snapshot).collect()
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert all(row.n_known == row.n_tokens for row in rows if not row.held_out)
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(beats_baseline) >= 0.95 * len(beats_baseline) > 0
