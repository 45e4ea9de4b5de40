"""Test phrase search and contamination detection against a brute-force scan, using synthetic benchmark items."""

import random

import pytest
from pyspark.sql import functions as F

from nightledger.llm.decontamination import drop_contaminated, with_contamination
from nightledger.llm.positional_index import PositionalIndex
from nightledger.llm.texts import text_key
from tests.comparing import to_multiset
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    tokenize_lowercase,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import table

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_ITEMS = [
    (1, generate_text("first", 30)),
    (10, generate_text("first", 30)),
    (2, generate_text("second", 13)),
    (2, generate_text("second", 13)),
    (3, "Short, ITEM!"),
    (4, "la " * 20),
    (5, "?!"),
    (6, None),
    (7, "unheard of words"),
    (8, "single"),
    (None, generate_text("no id", 15)),
]
ROWS = [
    *make_edge_case_rows(),
    (1, f"{generate_text(1, 40)} {generate_text('first', 30)} {generate_text(2, 10)}"),
    (2, generate_text("first", 12) + " other"),
    (3, generate_text("second", 13).replace(" ", ", ").replace("ba", "BA")),
    (4, f"{generate_text('second', 13)} {generate_text(4, 247)}"),
    (5, f"{generate_text('second', 13)} {generate_text(5, 248)}"),
    (6, "short item short-item SINGLE"),
    (7, "la " * 50),
    (8, "la " * 12),
    (None, generate_text("no id", 14)),
    *[
        (100 + i, f"{generate_text('first', 20)} x {generate_text('first', 15)}")
        for i in range(40)
    ],
]


def compute_reference_contamination(text: str | None) -> tuple:
    words = tokenize_lowercase(text, WORD_PATTERN)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_lowercase(item_text, WORD_PATTERN))
        for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_item_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def create_benchmark_df(session, items=BENCHMARK_ITEMS):
    return table(session, "item_id long, text string", items)


@pytest.mark.parametrize("plans", ["spark", "large_plans"])
def test_contamination_matches_brute_force_scan(request, plans):
    session = request.getfixturevalue(plans)
    result_df = with_contamination(
        add_conflicting_columns(create_documents_df(session, ROWS), "n_hit", "items"),
        create_benchmark_df(session),
    )
    expected = [
        (doc_id, *compute_reference_contamination(text)) for doc_id, text in ROWS
    ]
    assert to_multiset(
        result_df.select("doc_id", "n_words", "n_hit", "items", "contaminated")
    ) == to_multiset(expected)
    assert [row[-1] for row in expected if row[0] in (4, 5)] == [True, False]
    assert_conflicting_columns_preserved(result_df)


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, ROWS), "n_hit", "contaminated"
    )
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark))
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        [row for row in ROWS if not compute_reference_contamination(row[1])[-1]]
    )
    assert_conflicting_columns_preserved(clean_df, "n_hit", "contaminated")


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_on_stored_index_matches_brute_force_scan(
    spark, tmp_path, slop
):
    rng = random.Random(slop)
    tokenized_docs = [rng.choices("abcdefg", k=40) for _ in range(20)]
    phrases = [rng.choices("abcdefgh", k=size) for size in (1, 2, 2, 3, 3, 4, 6)] + [
        tokenized_docs[0][5:17]
    ]
    expected = []
    for doc_id, words in enumerate(tokenized_docs):
        for phrase_id, phrase in enumerate(phrases):
            for start in range(-slop, len(words) + slop):
                distance = max(
                    min(
                        (
                            abs(position - start - i)
                            for position, word in enumerate(words)
                            if word == term
                        ),
                        default=99,
                    )
                    for i, term in enumerate(phrase)
                )
                expected += [(doc_id, phrase_id, start, distance)] * (distance <= slop)

    docs_df = create_documents_df(
        spark,
        [(doc_id, " ".join(words)) for doc_id, words in enumerate(tokenized_docs)],
    )
    PositionalIndex.build(docs_df, str(tmp_path / "index"))
    phrases_df = table(spark, "phrase_id int, words array<string>", enumerate(phrases))
    matches_df = PositionalIndex.open(spark, str(tmp_path / "index")).search(
        phrases_df, slop
    )
    doc_matches_df = matches_df.join(docs_df, F.col("text_key") == text_key())
    assert to_multiset(
        doc_matches_df.select("doc_id", "phrase_id", "start", "distance")
    ) == to_multiset(expected)


def test_inserted_word_produces_near_match_but_no_exact_match(spark):
    words = generate_text("second", 13).split()
    docs_df = create_documents_df(
        spark, [(1, " ".join([*words[:6], "inserted", *words[6:]]))]
    )
    result_df = with_contamination(docs_df, create_benchmark_df(spark), slop=1)
    assert result_df.select("n_hit", "items", "near_items").collect() == [(0, [], [2])]


def test_handles_empty_inputs_and_uses_no_python_udfs(spark, capsys):
    assert with_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark)
    ).isEmpty()
    result_df = with_contamination(
        create_documents_df(spark, [(1, "two words")]), create_benchmark_df(spark, [])
    )
    assert result_df.select("n_words", "n_hit", "items", "contaminated").collect() == [
        (2, 0, [], False)
    ]
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
