"""Class-based n-gram language model (Brown et al., 1992) for scoring documents.

A word's probability is the transition probability P(class | previous classes) times the emission P(word | class).
Transitions use Witten-Bell interpolation with lower-order models. Emissions use additive smoothing, adding 0.5 to
the count of every word in the class and of one unknown word. Tokenization splits on ASCII whitespace, lowercases
A-Z and appends an end token, so a null or empty text has a single token.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.texts import map_text_partitions, make_text_udf
from nightledger.llm.word_classes import exchange_classes
from nightledger.llm.words import (
    Lexicon,
    Terms,
    collect_top_terms,
    collect_frequent_terms,
    count_terms,
    lookup_term_indices,
    split_lower_words,
)
from nightledger.operators.skew import join_evenly
from nightledger.runtime import materialize, get_unique_column_name

SMOOTHING_PSEUDOCOUNT = 0.5
# Words with fewer occurrences are grouped by suffix before clustering.
MIN_OCCURRENCES = 20

_SUMS_TYPE = "struct<tokens: long, known: long, log_counts: double, log_classes: double, rare: array<string>>"


@dataclass(frozen=True)
class ClassModel:
    """A trained model. The full ``vocabulary`` is a DataFrame; frequent words and their classes are held in memory."""

    vocabulary: DataFrame
    lexicon: Lexicon
    classes: np.ndarray
    transitions: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray

    @classmethod
    def train(
        cls, docs_df: DataFrame, class_count: int = 64, order: int = 3, sweeps: int = 8
    ) -> "ClassModel":
        """Train a model on all tokens in ``docs_df``.

        Words that reach ``MIN_OCCURRENCES`` are clustered individually. Rarer words are grouped by suffix, which
        also assigns a class to out-of-vocabulary words. ``class_count ** order`` entries must fit in memory.
        """
        vocabulary_df = materialize(count_terms(docs_df, split_lower_words))
        lexicon = Lexicon(collect_frequent_terms(vocabulary_df, MIN_OCCURRENCES), 4096)
        unit_ids = np.arange(lexicon.size + 1)
        bigrams_df = _count_ngrams(docs_df, lexicon, unit_ids, 2).selectExpr(
            f"int(ngram div {len(unit_ids)}) AS w0",
            f"int(ngram % {len(unit_ids)}) AS w1",
            "count",
        )
        classes = exchange_classes(bigrams_df, len(unit_ids), class_count, sweeps)

        ngram_counts = _collect_dense_counts(
            _count_ngrams(docs_df, lexicon, classes, order), class_count**order
        )
        transitions = compute_smoothed_probabilities(
            ngram_counts.reshape((class_count,) * order)
        )
        word_class_udf = make_text_udf(
            lambda words: pa.array(classes[lexicon.units(words)]), "long"
        )
        class_words = _collect_dense_counts(
            vocabulary_df.groupBy(word_class_udf("term")).count(), class_count
        )
        return cls(
            vocabulary_df,
            lexicon,
            classes,
            transitions,
            ngram_counts.reshape(-1, class_count).sum(axis=0),
            class_words,
        )

    @property
    def train_tokens(self) -> int:
        return int(self.class_tokens.sum())

    def score(
        self, docs_df: DataFrame, max_broadcast_words: int = 250_000
    ) -> DataFrame:
        """Score each document, dropping ``text`` and adding the following columns.

        * ``n_tokens`` and ``n_known``: the total token count and the number of tokens seen in training.
        * ``score`` and ``perplexity``: the text's log10 probability and its per-token perplexity.
        * ``base_score``: the unigram log10 probability, a baseline for measuring the gain from word classes.

        Counts for up to ``max_broadcast_words`` words are broadcast to keep frequent words out of the shuffle.
        The remaining words are joined against the full vocabulary, so this limit does not affect the results.
        """
        stats_col, row_id_col, rare_stats_col = (
            get_unique_column_name(docs_df, name) for name in ("sums", "row", "found")
        )
        stats_df = docs_df.withColumn(
            stats_col,
            self._sums(*collect_top_terms(self.vocabulary, max_broadcast_words))(
                "text"
            ),
        )
        materialized_df = materialize(
            stats_df.drop("text").withColumn(
                row_id_col, F.monotonically_increasing_id()
            )
        )

        rare_terms_df = materialized_df.select(
            row_id_col, F.explode(F.col(stats_col)["rare"]).alias("term")
        )
        # Sum as decimals so that the result does not depend on row order.
        gain_sql = f"double(sum(cast(log10(count / {SMOOTHING_PSEUDOCOUNT}D + 1) AS decimal(17, 15))))"
        matches_by_row = join_evenly(
            rare_terms_df, self.vocabulary, "term", "inner"
        ).groupBy(row_id_col)
        joined_df = materialized_df.join(
            matches_by_row.agg(
                F.expr(
                    f"struct(count(*) AS known, {gain_sql} AS gain) AS {rare_stats_col}"
                )
            ),
            row_id_col,
            "left",
        )

        stats = F.col(stats_col)
        token_count = F.col(stats_col)["tokens"]
        log_counts = stats["log_counts"] + F.coalesce(
            F.col(rare_stats_col)["gain"], F.lit(0.0)
        )
        vocabulary_size = self.class_words.sum() + (self.train_tokens > 0)
        output_columns = {
            "n_tokens": token_count,
            "n_known": stats["known"]
            + F.coalesce(F.col(rare_stats_col)["known"], F.lit(0)),
            "base_score": log_counts
            - token_count
            * float(
                np.log10(
                    self.train_tokens + SMOOTHING_PSEUDOCOUNT * (vocabulary_size + 1)
                )
            ),
            "score": log_counts + stats["log_classes"],
            "perplexity": F.pow(
                10.0, -(log_counts + stats["log_classes"]) / token_count
            ),
        }
        return joined_df.withColumns(output_columns).drop(
            stats_col, row_id_col, rare_stats_col
        )

    def _sums(self, common_terms: pa.Array, common_counts: np.ndarray):
        """Build a UDF that sums token statistics per text. Uncommon words count as unknown and are listed in ``rare``."""
        lexicon = self.lexicon
        classes = self.classes
        order = self.transitions.ndim
        end_token_count = self.class_tokens[-1]
        smoothed_class_totals = self.class_tokens + SMOOTHING_PSEUDOCOUNT * (
            self.class_words + 1
        )
        log_class_weights = np.log10(self.transitions / smoothed_class_totals).ravel()

        def sum_token_stats(texts: pa.Array) -> pa.Array:
            terms = split_lower_words(texts)
            term_indices = lookup_term_indices(common_terms, terms.distinct)
            counts = np.insert(
                np.append(common_counts, 0)[term_indices][terms.codes],
                terms.bounds[1:],
                end_token_count,
            )
            ngrams = _encode_ngrams(
                terms, classes[lexicon.units(terms.distinct)], classes[-1], order
            )
            doc_offsets = terms.bounds[:-1] + np.arange(len(texts))
            token_stats = {
                "known": counts > 0,
                "log_counts": np.log10(counts + SMOOTHING_PSEUDOCOUNT),
                "log_classes": log_class_weights[ngrams],
            }
            is_rare = term_indices[terms.codes] < 0
            rare_offsets = np.concatenate([[0], np.cumsum(is_rare)])[
                terms.bounds
            ].astype(np.int32)
            fields = {
                "tokens": np.diff(terms.bounds) + 1,
                **{
                    name: np.add.reduceat(values, doc_offsets)
                    for name, values in token_stats.items()
                },
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, terms.distinct.take(terms.codes[is_rare])
                ),
            }
            return pa.record_batch(fields).to_struct_array()

        return make_text_udf(sum_token_stats, _SUMS_TYPE)


def compute_smoothed_probabilities(ngram_counts: np.ndarray) -> np.ndarray:
    """Compute Witten-Bell smoothed P(class | previous classes) from class n-gram counts."""
    lower_order_probs = (
        compute_smoothed_probabilities(ngram_counts.sum(axis=0))
        if ngram_counts.ndim > 1
        else 1 / len(ngram_counts)
    )
    num_successors = np.count_nonzero(ngram_counts, axis=-1, keepdims=True).clip(1)
    return (ngram_counts + num_successors * lower_order_probs) / (
        ngram_counts.sum(axis=-1, keepdims=True) + num_successors
    )


def _count_ngrams(
    docs_df: DataFrame, lexicon: Lexicon, symbols: np.ndarray, order: int
) -> DataFrame:
    """Return the ``count`` per ``ngram``. ``symbols`` holds one symbol per lexicon unit, then the boundary symbol."""

    def count_partition(text_batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        for terms in map(split_lower_words, text_batches):
            ngrams = _encode_ngrams(
                terms, symbols[lexicon.units(terms.distinct)], symbols[-1], order
            )
            yield pa.record_batch(
                list(np.unique(ngrams, return_counts=True)), names=["ngram", "count"]
            )

    return (
        map_text_partitions(docs_df, count_partition, "ngram long, count long")
        .groupBy("ngram")
        .agg(F.sum("count").alias("count"))
    )


def _encode_ngrams(
    terms: Terms, symbols: np.ndarray, boundary: int, order: int
) -> np.ndarray:
    """Encode the n-gram ending at each token in base ``boundary + 1``, left-padding each text with ``boundary``."""
    tokens = np.insert(symbols[terms.codes], terms.bounds[1:], boundary)
    ngrams = tokens.copy()
    is_padding = np.zeros(len(tokens), bool)
    for lag in range(1, order):
        lagged_tokens = np.roll(tokens, lag)
        is_padding |= lagged_tokens == boundary
        ngrams += np.where(is_padding, boundary, lagged_tokens) * (boundary + 1) ** lag
    return ngrams


def _collect_dense_counts(counts_df: DataFrame, size: int) -> np.ndarray:
    """Collect (index, count) rows into a dense array. All indices must be less than ``size``."""
    indices, counts = (column.to_numpy() for column in counts_df.toArrow().columns)
    dense_counts = np.zeros(size, np.int64)
    dense_counts[indices] = counts
    return dense_counts
