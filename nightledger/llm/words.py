"""Tokenization of text blocks, corpus term counts, and the mapping from words to token IDs."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.texts import map_text_partitions

# Longer terms are excluded from the top terms, so a row limit also bounds the size in bytes.
MAX_COMMON_BYTES = 64
SUFFIX_CHARS = 3


@dataclass(frozen=True)
class Terms:
    """The dictionary-encoded terms of a text block: ``codes`` holds each occurrence's index into ``distinct``.

    The occurrences in text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, bounds: np.ndarray) -> "Terms":
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Map each occurrence to its entry in ``values`` (one per distinct term) and return one array per text."""
        token_values = values[self.codes]
        return [
            token_values[start:end] for start, end in pairwise(self.bounds.tolist())
        ]


def split_words(texts: pa.Array) -> Terms:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    word_offsets = np.concatenate([[0], np.cumsum(is_word)])
    return Terms.of(
        tokens.values.filter(is_word), word_offsets[tokens.offsets.to_numpy()]
    )


def split_lower_words(texts: pa.Array) -> Terms:
    """Lowercase ASCII letters, then split texts on ASCII whitespace."""
    return split_words(pc.ascii_lower(texts))


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(value, seed) for value in encoded),
        np.uint64,
        len(encoded),
    )


def count_terms(docs: DataFrame, tokenize: Callable[[pa.Array], Terms]) -> DataFrame:
    """Return each ``term`` in the corpus with its ``count``. Each task pre-aggregates before the shuffle."""

    def count_partition(text_blocks: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        for terms in map(tokenize, text_blocks):
            yield pa.record_batch(
                {"term": terms.distinct, "count": np.bincount(terms.codes)}
            )

    return (
        map_text_partitions(docs, count_partition, "term string, count long")
        .groupBy("term")
        .agg(F.sum("count").alias("count"))
    )


def select_top_terms(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return all short terms above a frequency threshold chosen to keep at most ``limit`` rows.

    The threshold comes from a histogram of the materialized counts (at most 2,048 rows), avoiding a vocabulary sort.
    """
    short_terms_df = counts_df.filter(F.octet_length("term") <= MAX_COMMON_BYTES)
    frequency_bucket = F.floor(32 * F.log2("count"))
    running_total = 0
    for bucket, num_terms in sorted(
        short_terms_df.groupBy(frequency_bucket).agg(F.count("*")).collect(),
        reverse=True,
    ):
        running_total += num_terms
        if running_total > limit:
            return short_terms_df.filter(frequency_bucket > bucket)
    return short_terms_df


def collect_top_terms(counts_df: DataFrame, limit: int) -> tuple[pa.Array, np.ndarray]:
    """Collect the terms and counts from ``select_top_terms``, sorted by descending count, then by term."""
    table = (
        select_top_terms(counts_df, limit)
        .toArrow()
        .sort_by([("count", "descending"), ("term", "ascending")])
    )
    return table["term"].combine_chunks().cast(pa.string()), table["count"].to_numpy()


def collect_frequent_terms(counts_df: DataFrame, min_count: int) -> pa.Array:
    """Collect the terms that occur at least ``min_count`` times, sorted by descending count, then by term."""
    table = (
        counts_df.filter(F.col("count") >= min_count)
        .toArrow()
        .sort_by([("count", "descending"), ("term", "ascending")])
    )
    return table["term"].combine_chunks().cast(pa.string())


@dataclass(frozen=True)
class Lexicon:
    """Maps any word to a token ID, also called a unit.

    Each ``frequent`` word has its own ID. Out-of-vocabulary words are too rare to learn from, so they are hashed
    into one of ``shapes`` buckets by suffix and capitalisation.
    """

    frequent: pa.Array
    shapes: int = 8192

    @property
    def size(self) -> int:
        return len(self.frequent) + self.shapes

    def units(self, words: pa.Array) -> np.ndarray:
        case_prefix = pc.if_else(
            pc.utf8_is_upper(pc.utf8_slice_codeunits(words, 0, 1)), "A", "a"
        )
        shapes = pc.binary_join_element_wise(
            case_prefix, pc.utf8_slice_codeunits(words, -SUFFIX_CHARS), ""
        )
        encoded = shapes.dictionary_encode()
        bucket_ids = len(self.frequent) + (
            hash_strings(encoded.dictionary) % self.shapes
        ).astype(np.int64)
        vocab_ids = pc.index_in(words, value_set=self.frequent).fill_null(-1).to_numpy()
        return np.where(
            vocab_ids >= 0, vocab_ids, bucket_ids[encoded.indices.to_numpy()]
        )


def lookup_term_indices(vocabulary: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return the index in ``vocabulary`` of each of a block's distinct ``terms``, or -1 if it is missing.

    The vocabulary may be much larger, so the hash table is built from the block's terms.
    """
    block_indices = (
        pc.index_in(vocabulary, value_set=terms).fill_null(len(terms)).to_numpy()
    )
    vocab_indices = np.full(len(terms) + 1, -1)
    vocab_indices[block_indices] = np.arange(len(vocabulary))
    return vocab_indices[:-1]
