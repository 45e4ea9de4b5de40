"""Test the Jaccard join against an all-pairs comparison, using synthetic texts and corrupted copies."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm import jaccard_join, set_blocks
from nightledger.llm.partenum import PartEnum
from tests.comparing import to_multiset
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    tokenize_lowercase,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.random()}"
        ] * rng.randint(0, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return edited copies above and below the threshold, a transitive chain with disjoint ends, and boilerplate-heavy texts."""
    rng = random.Random(0)
    chain_words = generate_text("chain", 400).split()
    texts = [
        apply_random_edits(generate_text(size, size), rng.randint(0, size // 20), rng)
        for size in [*range(20, 400, 19)] * 4
    ]
    texts += [
        apply_random_edits(generate_text("crowd", 120), rng.randint(0, 5), rng)
        for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{generate_text('footer', 40)} {generate_text(i, i % 12)}" for i in range(60)
    ]
    texts += [
        "One two",
        "one\tTWO",
        "one two three",
        "two one",
        "É",
        "é",
        "la " * 9,
        "la " * 30,
        "one two",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (9100, generate_text("long", 59_000)),
        (None, generate_text("crowd", 119)),
    ]


def shingles(text: str | None, size: int) -> frozenset:
    words = tokenize_lowercase(text)
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def find_reference_pairs(texts: list, scheme: PartEnum) -> list[tuple[int, int, float]]:
    shingle_sets = [shingles(text, scheme.words) for text in texts]
    pairs = []
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        union_size = len(left) + len(right) - len(left & right)
        if 100 * len(left & right) >= scheme.percent * union_size > 0:
            pairs.append((a, b, len(left & right) / union_size))
    return pairs


def find_reference_components(rows: list[tuple], scheme: PartEnum) -> list[list[tuple]]:
    labels = list(range(len(rows)))
    for a, b, _ in find_reference_pairs([text for _, text in rows], scheme):
        if labels[a] != labels[b]:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return [
        [row for row, row_label in zip(rows, labels, strict=True) if row_label == label]
        for label in set(labels)
    ]


def smallest_id(group: list[tuple]) -> int | None:
    return min((doc_id for doc_id, _ in group if doc_id is not None), default=None)


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 3_000),
    st.integers(30, 100),
    st.floats(0, 1),
    st.sampled_from([(3, 1), (4, 1), (5, 2), (1, 0)]),
)
def test_sets_at_threshold_share_guaranteed_number_of_signatures(
    num_common, percent, split_fraction, scheme_params
):
    scheme = PartEnum(5, percent, *scheme_params)
    num_differing = num_common * 100 // percent - num_common
    hashes = np.random.default_rng(num_common).integers(
        2**64, size=num_common + num_differing, dtype=np.uint64
    )
    left = hashes[: num_common + int(split_fraction * num_differing)]
    right = hashes[int(split_fraction * num_differing) :]
    assert scheme.are_similar(num_common, len(left), len(right))

    band = scheme.bands(min(len(left), len(right)))[-1]
    assert band in scheme.bands(max(len(left), len(right)))
    num_matches = np.sum(
        scheme.signatures(left, band) == scheme.signatures(right, band)
    )
    assert all(
        0 < scheme.sure_matches(len(shingle_hashes), band) <= num_matches
        for shingle_hashes in (left, right)
    )


@pytest.mark.parametrize(
    ("plans", "scheme"), [("spark", PartEnum(4, 85)), ("large_plans", PartEnum(5, 80))]
)
def test_components_match_all_pairs_reference(request, rows, plans, scheme):
    docs_df = add_conflicting_columns(
        create_documents_df(request.getfixturevalue(plans), rows),
        "component_id",
        "n_shingles",
    )
    with patch.object(set_blocks, "BLOCK_SETS", 16), patch.multiple(
        jaccard_join, LARGE_CROWD=20, FULL=0.25
    ):
        result_df = jaccard_join.with_components(docs_df, scheme)
    expected = [
        (doc_id, len(shingles(text, scheme.words)), smallest_id(component))
        for component in find_reference_components(rows, scheme)
        for doc_id, text in component
    ]
    assert to_multiset(
        result_df.select("doc_id", "n_shingles", "component_id")
    ) == to_multiset(expected)
    assert_conflicting_columns_preserved(result_df)


def test_drop_near_duplicates_keeps_one_row_per_component(spark, rows):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "component_id", "leader"
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        map(smallest_id, find_reference_components(rows, PartEnum()))
    )
    assert_conflicting_columns_preserved(deduplicated_df, "component_id", "leader")


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark, rows):
    min_id_by_text = {
        text: smallest_id([row for row in rows if row[1] == text]) for _, text in rows
    }
    doc_ids = list(min_id_by_text.values())
    expected = [
        (
            *sorted(
                (doc_ids[a], doc_ids[b]), key=lambda doc_id: (doc_id is None, doc_id)
            ),
            jaccard,
        )
        for a, b, jaccard in find_reference_pairs(list(min_id_by_text), PartEnum())
    ]
    assert to_multiset(
        jaccard_join.find_similar_pairs(create_documents_df(spark, rows))
    ) == to_multiset(expected)
    representatives_df = jaccard_join.with_representatives(
        create_documents_df(spark, rows)
    ).drop("text")
    assert to_multiset(representatives_df) == to_multiset(
        [
            (doc_id, min_id_by_text[text] if tokenize_lowercase(text) else doc_id)
            for doc_id, text in rows
        ]
    )


def test_large_near_duplicate_cluster_skips_block_comparison(spark):
    rng = random.Random(1)
    texts = [
        generate_text("page", 200),
        *(apply_random_edits(generate_text("page", 200), 2, rng) for _ in range(3_000)),
    ]
    with patch.object(
        jaccard_join, "compare_in_blocks", wraps=set_blocks.compare_in_blocks
    ) as compare_spy:
        result_df = jaccard_join.with_components(
            create_documents_df(spark, enumerate(texts))
        )
    assert to_multiset(result_df.select("component_id")) == {(0,): len(texts)}
    assert compare_spy.call_args.args[0].isEmpty()


def test_heavily_edited_copies_are_compared_only_when_they_share_an_edit(spark):
    rng = random.Random(2)
    texts = [generate_text("page", 150)]
    for _ in range(1_000):
        words = texts[0].split()
        for position in rng.sample(range(5, 145, 5), rng.randint(1, 5)):
            words[position] = f"word{rng.randrange(12)}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    with patch.object(
        jaccard_join, "compare_in_blocks", wraps=set_blocks.compare_in_blocks
    ) as compare_spy:
        result_df = jaccard_join.with_components(
            create_documents_df(spark, rows)
        ).select("doc_id", "component_id")
    components = find_reference_components(rows, PartEnum())
    assert to_multiset(result_df) == to_multiset(
        [
            (doc_id, smallest_id(component))
            for component in components
            for doc_id, _ in component
        ]
    )
    candidate_group_sizes = to_multiset(
        compare_spy.call_args.args[0].filter("is_open").select("crowd")
    ).values()
    assert len(components) > 100 and max(candidate_group_sizes) < 20


def test_with_components_handles_empty_input(spark):
    assert jaccard_join.with_components(create_documents_df(spark, [])).isEmpty()
