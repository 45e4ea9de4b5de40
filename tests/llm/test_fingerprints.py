"""Test content-defined chunking against a byte-by-byte reference, and containment against chunk set operations."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nightledger.llm.fingerprints import (
    GEAR,
    Chunker,
    format_fingerprint,
    containment,
    compute_corpus_containment,
    fingerprint,
)
from tests.comparing import to_multiset
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import table


def compute_reference_chunks(
    text: str | None, chunker: Chunker = Chunker(), shift: int = 4
) -> list[bytes]:
    chunks = []
    chunk = b""
    rolling_hash = 0
    base_threshold = 2**32 // chunker.normal
    for byte in (text or "").encode():
        chunk = chunk + bytes([byte])
        rolling_hash = ((rolling_hash << shift) + int(GEAR[byte])) % 2**32
        threshold = (
            base_threshold // chunker.strictness
            if len(chunk) < chunker.normal
            else base_threshold * chunker.strictness
        )
        if len(chunk) == chunker.longest or (
            len(chunk) >= chunker.shortest and rolling_hash < threshold
        ):
            chunks.append(chunk)
            chunk, rolling_hash = b"", 0
    return chunks + [chunk] * bool(chunk)


def count_distinct_chunk_bytes(chunks) -> int:
    return sum(map(len, set(chunks)))


@pytest.mark.parametrize(
    ("chunker", "shift"), [(Chunker(), 4), (Chunker(64, 256, 512, 4), 1)]
)
def test_chunks_match_rolling_hash_reference_regardless_of_preceding_texts(
    chunker, shift
):
    texts = [text or "" for _, text in make_edge_case_rows(5_000)] + ["a" * 2_000]
    assert chunker.chunks(pa.array(texts)) == [
        compute_reference_chunks(text, chunker, shift) for text in texts
    ]


def test_containment_is_shift_resistant_and_weighted_by_length(spark):
    text = generate_text("text", 2_000)
    pairs = [
        (text, f"x {text}"),
        (text[3_001:9_000], text),
        (text, text[:7_000]),
        (text, generate_text("other", 2_000)),
    ]
    pairs += [
        (left_text, right_text)
        for _, left_text in make_edge_case_rows()
        for right_text in (left_text, "")
    ]
    fingerprints_df = table(spark, "one string, other string", pairs).select(
        *(fingerprint(name) for name in ("one", "other"))
    )
    left_col, right_col = F.col("one"), F.col("other")
    results = (
        fingerprints_df.toDF("one", "other")
        .select(
            containment(left_col, right_col),
            format_fingerprint(left_col) == format_fingerprint(right_col),
        )
        .collect()
    )

    for (left_text, right_text), (ratio, is_equal) in zip(pairs, results, strict=True):
        shared_bytes = count_distinct_chunk_bytes(
            set(compute_reference_chunks(left_text))
            & set(compute_reference_chunks(right_text))
        )
        assert (ratio, is_equal) == (
            (
                shared_bytes
                / count_distinct_chunk_bytes(compute_reference_chunks(left_text))
                if left_text
                else 1.0
            ),
            (left_text or "") == (right_text or ""),
        )
    assert [ratio for ratio, _ in results[:4]] == pytest.approx(
        [1, 1, 7_000 / len(text), 0], abs=0.04
    )


def test_corpus_containment_measures_overlap_with_other_texts(spark):
    rows = [
        *make_edge_case_rows(5_000),
        (1, generate_text("long", 2_000)),
        (2, f"{generate_text('own', 30)} {generate_text('repeated', 30)}"),
    ]
    chunks_by_text = {
        text: set(compute_reference_chunks(text)) for _, text in rows if text
    }
    expected = []
    for text, chunks in chunks_by_text.items():
        doc_ids = [doc_id for doc_id, doc_text in rows if doc_text == text]
        unshared_chunks = chunks.difference(
            *(
                other_chunks
                for other_text, other_chunks in chunks_by_text.items()
                if other_text != text
            )
        )
        expected.append(
            (
                doc_ids[0],
                len(doc_ids),
                count_distinct_chunk_bytes(chunks),
                1
                - count_distinct_chunk_bytes(unshared_chunks)
                / count_distinct_chunk_bytes(chunks),
            )
        )
    assert to_multiset(
        compute_corpus_containment(
            add_conflicting_columns(create_documents_df(spark, rows), "chunks")
        )
    ) == to_multiset(expected)
    assert compute_corpus_containment(create_documents_df(spark, [])).isEmpty()
