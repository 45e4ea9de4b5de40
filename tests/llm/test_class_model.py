"""Test the class model against a count-based reference, and exchange clustering against brute-force search."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm.class_model import MIN_OCCURRENCES, ClassModel
from nightledger.llm.word_classes import find_best_class, log_likelihood
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    tokenize_lowercase,
    make_edge_case_rows,
    add_conflicting_columns,
)

SENTENCE_PARTS = (
    ("The", "a", "one"),
    ("cat", "dog", "owl", "fox"),
    ("sees", "hears", "fears"),
    ("you", "me", "us"),
)


def sentences(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(part) for _ in range(rng.randint(1, 9)) for part in SENTENCE_PARTS
    )


TRAINING_ROWS = [
    *((doc_id, sentences(doc_id)) for doc_id in range(200)),
    *make_edge_case_rows(100),
]


@pytest.fixture(scope="module")
def model(spark) -> ClassModel:
    return ClassModel.train(
        add_conflicting_columns(create_documents_df(spark, TRAINING_ROWS)),
        class_count=8,
    )


def get_word_classes(model: ClassModel, words: list[str]) -> list[int]:
    return model.classes[model.lexicon.units(pa.array(words, pa.string()))].tolist()


def compute_reference_scores(model: ClassModel, text: str | None) -> tuple:
    """Compute a text's expected scores from raw counts and the model's classes. None is the end token, in class 7."""
    word_counts, ngram_counts = Counter(), Counter()
    for _, training_text in TRAINING_ROWS:
        word_counts.update([*tokenize_lowercase(training_text), None])
        class_sequence = (
            7,
            7,
            *get_word_classes(model, tokenize_lowercase(training_text)),
            7,
        )
        ngram_counts.update(
            class_sequence[end - size : end]
            for end in range(3, len(class_sequence) + 1)
            for size in (1, 2, 3)
        )
    class_sizes = Counter(
        get_word_classes(model, [word for word in word_counts if word])
    )

    def transition_probability(ngram: tuple) -> float:
        successor_counts = [
            ngram_counts[*ngram[:-1], next_class] for next_class in range(8)
        ]
        weight = max(np.count_nonzero(successor_counts), 1)
        return (
            (ngram_counts[ngram] + weight * transition_probability(ngram[1:]))
            / (sum(successor_counts) + weight)
            if ngram
            else 1 / 8
        )

    tokens, class_sequence = [*tokenize_lowercase(text), None], (
        7,
        7,
        *get_word_classes(model, tokenize_lowercase(text)),
        7,
    )
    log_count_sum = sum(math.log10(word_counts[token] + 0.5) for token in tokens)
    trigram_counts = Counter(
        class_sequence[end - 3 : end] for end in range(3, len(class_sequence) + 1)
    )
    class_totals = {
        class_id: ngram_counts[class_id,] + 0.5 * (class_sizes[class_id] + 1)
        for class_id in range(8)
    }
    return (
        len(tokens),
        sum(token in word_counts for token in tokens),
        log_count_sum
        - len(tokens) * math.log10(word_counts.total() + 0.5 * (len(word_counts) + 1)),
        log_count_sum
        + sum(
            count
            * math.log10(transition_probability(trigram) / class_totals[trigram[-1]])
            for trigram, count in trigram_counts.items()
        ),
    )


@pytest.mark.parametrize("common_words", [0, 10, 250_000])
def test_scores_match_reference_for_any_broadcast_size(spark, model, common_words):
    rows = [
        *make_edge_case_rows(),
        (1, sentences(1)),
        (2, "unheard " * 500),
        (3, "THE cat unheard me"),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "score"
    ).selectExpr("*", "text AS copy")
    scored_df = model.score(docs_df, common_words)
    scored_rows = scored_df.collect()
    assert Counter((row.doc_id, row["copy"]) for row in scored_rows) == Counter(rows)
    for row in scored_rows:
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            compute_reference_scores(model, row["copy"])
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
    assert_conflicting_columns_preserved(scored_df)


def test_classes_separate_parts_of_speech_and_generalize_to_unseen_sentences(
    spark, model
):
    class_sets = [
        set(get_word_classes(model, [word.lower() for word in part]))
        for part in SENTENCE_PARTS
    ]
    assert len(set().union(*class_sets)) == sum(map(len, class_sets))
    assert model.transitions.sum(axis=-1) == pytest.approx(1)

    unseen_text = " ".join(map(sentences, range(900, 910)))
    docs_df = create_documents_df(
        spark, enumerate([unseen_text, " ".join(reversed(unseen_text.split()))])
    )
    original_row, reversed_row = model.score(docs_df).orderBy("doc_id").collect()
    assert (
        original_row.score
        > original_row.base_score
        == pytest.approx(reversed_row.base_score)
    )
    assert reversed_row.base_score > reversed_row.score and original_row.perplexity < 4


def test_frequent_words_are_clustered_by_context_not_suffix(spark):
    nouns, verbs = ([f"{stem}{i}ing" for i in range(4_200)] for stem in "nv")
    nouns.append("long" * 20 + "ing")
    texts = [
        " ".join(f"the {noun} is" for noun in nouns),
        " ".join(f"we {verb} it" for verb in verbs),
    ]
    large_model = ClassModel.train(
        create_documents_df(spark, enumerate(texts * MIN_OCCURRENCES)),
        class_count=8,
        sweeps=4,
    )
    assert set(large_model.lexicon.frequent.to_pylist()) >= {*nouns, *verbs}
    class_overlap = Counter(get_word_classes(large_model, nouns)) & Counter(
        get_word_classes(large_model, verbs)
    )
    assert class_overlap.total() < 0.1 * len(verbs)


def test_vectorized_find_best_class_matches_per_word_results():
    rng = np.random.default_rng(1)
    bigrams = rng.poisson(0.3, (30, 30)).astype(float)
    classes = rng.integers(4, size=30)
    one_hot = np.eye(5)[classes]
    class_bigrams = one_hot.T @ bigrams @ one_hot
    word_stats = (classes, bigrams @ one_hot, bigrams.T @ one_hot, bigrams.diagonal())
    assert find_best_class(class_bigrams, *word_stats).tolist() == [
        find_best_class(class_bigrams, *stats).item()
        for stats in zip(*word_stats, strict=True)
    ]


def test_find_best_class_maximizes_log_likelihood():
    rng = np.random.default_rng(0)
    words = [*rng.zipf(1.3, 400) % 12]
    classes = rng.integers(4, size=12)
    bigrams = np.zeros((12, 12))
    for prev_word, next_word in pairwise(words + words[:1]):
        bigrams[prev_word, next_word] += 1

    def count_class_bigrams(word: int, target_class: int) -> np.ndarray:
        one_hot = np.eye(5)[np.where(np.arange(12) == word, target_class, classes)]
        return one_hot.T @ bigrams @ one_hot

    for word, current_class in enumerate(classes):
        successor_counts = bigrams[word] @ np.eye(5)[classes]
        predecessor_counts = bigrams[:, word] @ np.eye(5)[classes]
        log_likelihoods = [
            log_likelihood(count_class_bigrams(word, candidate_class))
            for candidate_class in range(4)
        ]
        assert find_best_class(
            count_class_bigrams(word, current_class),
            current_class,
            successor_counts,
            predecessor_counts,
            bigrams[word, word],
        ) == np.argmax(log_likelihoods)


def test_model_trained_on_empty_corpus_can_score(spark):
    empty_model = ClassModel.train(
        create_documents_df(spark, []), class_count=4, sweeps=1
    )
    assert (
        empty_model.train_tokens == 0
        and empty_model.score(create_documents_df(spark, [])).isEmpty()
    )
    (row,) = empty_model.score(create_documents_df(spark, [(1, "a b")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.perplexity) == pytest.approx(
        (3, 0, 0, 4)
    )
