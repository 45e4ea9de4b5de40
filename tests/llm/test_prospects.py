"""Test the first pass of the Jaccard join on synthetic texts: per-task signature output and candidate filtering."""

from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from nightledger.llm import prospects
from nightledger.llm.partenum import PartEnum
from tests.comparing import to_multiset
from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text


def make_skewed_blocks(num_blocks: int) -> list[list[str]]:
    """Build blocks split evenly between duplicates of one text, near-duplicates of another, and unrelated texts."""
    text_factories = (
        lambda _: generate_text("copy", 80),
        lambda seed: f"{generate_text('near', 80)} {seed}",
        lambda seed: generate_text(seed, 80),
    )
    return [
        [
            make_text(f"{block_index}-{row_index}")
            for row_index in range(5)
            for make_text in text_factories
        ]
        for block_index in range(num_blocks)
    ]


def collect_emitted_claims(blocks: list[list[str]]) -> list[tuple[int, int]]:
    batches = prospects.merged_claims(
        PartEnum(), (pa.array(block, pa.string()) for block in blocks)
    )
    return [
        (claim["signature"], claim["owner"])
        for batch in batches
        for claim in batch.to_pylist()
    ]


def get_unshared_signatures(claims: list[tuple[int, int]]) -> dict[int, set[int]]:
    owners_by_signature = defaultdict(set)
    for signature, owner in claims:
        owners_by_signature[signature].add(owner)
    return {
        signature: owners
        for signature, owners in owners_by_signature.items()
        if len(owners) == 1 and prospects.SHARED not in owners
    }


@pytest.mark.parametrize("slots", [2, 64, prospects.MEMORY_SLOTS])
def test_merging_preserves_unshared_signatures_for_any_cache_size(monkeypatch, slots):
    monkeypatch.setattr(prospects, "MEMORY_SLOTS", slots)
    blocks = [
        *make_skewed_blocks(4),
        [],
        ["", " "],
        [generate_text("copy", 80)],
        [f"{generate_text('0-0', 80)} more"],
    ]
    unmerged_claims = [
        claim
        for block in blocks
        for text in block
        for claim in collect_emitted_claims([[text]])
    ]
    assert (
        get_unshared_signatures(collect_emitted_claims(blocks))
        == get_unshared_signatures(unmerged_claims)
        != {}
    )


def test_hot_signature_is_emitted_once_per_task():
    blocks = make_skewed_blocks(50)
    unrelated_signatures = {
        signature
        for signature, _ in collect_emitted_claims([block[2::3] for block in blocks])
    }
    hot_signatures = {
        signature
        for signature, _ in collect_emitted_claims(
            [[generate_text("copy", 80)], [generate_text("near", 80)]]
        )
    } - unrelated_signatures
    counts = Counter(
        signature
        for signature, _ in collect_emitted_claims(blocks)
        if signature in hot_signatures
    )
    assert len(counts) > 50 and set(counts.values()) == {1}


def test_candidates_include_only_texts_with_a_near_duplicate(spark):
    similar_pair = [f"{generate_text('pair', 300)} {suffix}" for suffix in ("é", "😀")]
    texts = [
        *similar_pair,
        *similar_pair,
        *[generate_text("copy", 300)] * 3,
        *(generate_text(seed, 300) for seed in range(20)),
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), *make_edge_case_rows()[:5]]
    )
    assert to_multiset(
        prospects.find_candidate_texts(docs_df, PartEnum(4, 85))
    ) == to_multiset([(text,) for text in similar_pair])
