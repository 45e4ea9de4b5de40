"""Test the quality classifier's held-out accuracy and calibration, using synthetic clean and corrupted texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm.network import fit_network
from nightledger.llm.quality import QualityClassifier
from nightledger.llm.word_vectors import MIN_OCCURRENCES, WordVectors
from tests.comparing import to_multiset
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import table

TEXT_CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(words[:1] * len(words)),
)


def create_labels_df(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return synthetic texts with every fourth one corrupted."""
    rng = random.Random(0)
    clean_texts = [generate_text(seed, rng.randint(20, 200)) for seed in range(600)]
    return [
        rng.choice(TEXT_CORRUPTIONS)(text.split()) if i % 4 == 0 else text
        for i, text in enumerate(clean_texts)
    ]


@pytest.fixture(scope="module")
def classifier(spark, texts) -> QualityClassifier:
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    edge_case_labels = [
        (None, 1),
        (1, 1),
        (2, 0),
        (3, None),
        (500, 7),
        (9001, 1),
        (9004, 1),
        (123_456, 0),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()]),
        "quality",
        "draw",
    )
    return QualityClassifier.train(
        docs_df, create_labels_df(spark, labels + edge_case_labels), max_examples=300
    )


def test_classifies_held_out_documents(spark, classifier, texts):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, list(enumerate(texts))[400:]), "score"
    )
    accepted_df = classifier.accepted(docs_df)
    assert (
        len(
            {row.doc_id for row in accepted_df.collect()}
            ^ {doc_id for doc_id in range(400, 600) if doc_id % 4}
        )
        <= 2
    )
    assert_conflicting_columns_preserved(accepted_df, "score")


def test_scores_are_probabilities_that_depend_only_on_text(spark, classifier):
    scored_df = classifier.with_scores(
        add_conflicting_columns(
            create_documents_df(spark, make_edge_case_rows()), "score"
        )
    )
    expected = [
        (doc_id, classifier.probabilities(pa.array([text or ""]))[0])
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(scored_df.select("doc_id", "score")) == to_multiset(expected)
    assert all(0 <= score <= 1 for _, score in expected)


@pytest.mark.parametrize(("given", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, given, score):
    docs_df = create_documents_df(spark, [(doc_id, "some text") for doc_id, _ in given])
    classifier = QualityClassifier.train(docs_df, create_labels_df(spark, given))
    assert classifier.probabilities(pa.array(["", "any text"])) == pytest.approx(
        [score] * 2
    )
    assert classifier.accepted(docs_df).count() == len(given)


def test_words_with_same_context_get_similar_vectors_regardless_of_partitioning(spark):
    docs_df = create_documents_df(
        spark,
        enumerate(
            ["we feed cat some food", "we feed dog some food", "sell my car to them"]
            * 30
        ),
    )
    model = WordVectors.learn(docs_df)
    cat, dog, car = model.vectors[model.lexicon.units(pa.array(["cat", "dog", "car"]))]
    assert cat @ dog > 0.6 > cat @ car
    assert np.array_equal(
        WordVectors.learn(docs_df.repartition(7)).vectors, model.vectors
    )


def test_each_frequent_word_has_its_own_vector_regardless_of_suffix(spark):
    clean_words, junk_words = (
        [f"{prefix}{i}ing" for i in range(8_300)] for prefix in "cj"
    )
    texts = [
        " ".join(f"we feed {word} some food" for word in clean_words),
        " ".join(f"$ ! {word} | #" for word in junk_words),
    ]
    model = WordVectors.learn(
        create_documents_df(spark, enumerate(texts * MIN_OCCURRENCES))
    )
    unit_ids = model.lexicon.units(pa.array(clean_words + junk_words))
    assert len(set(unit_ids)) == len(clean_words + junk_words)
    vectors = model.vectors[unit_ids]
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)
    assert (
        (vectors[: len(clean_words)] @ vectors[0]).mean()
        > 0.6
        > (vectors[len(clean_words) :] @ vectors[0]).mean()
    )


def test_network_learns_nonlinear_boundary_and_is_calibrated_on_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6_000, 4))
    true_probs = 1 / (1 + np.exp(-3 * features[:, 0] * features[:, 1]))
    network = fit_network(
        features[:3_000], (rng.random(3_000) < true_probs[:3_000]).astype(int)
    )
    predicted_probs = network.probabilities(features[3_000:])
    assert np.mean((predicted_probs > 0.5) == (true_probs[3_000:] > 0.5)) > 0.85
    for bin_index in range(5):
        bin_mask = (predicted_probs * 5).astype(int) == bin_index
        assert predicted_probs[bin_mask].mean() == pytest.approx(
            true_probs[3_000:][bin_mask].mean(), abs=0.05
        )
