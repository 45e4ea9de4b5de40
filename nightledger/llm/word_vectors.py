"""Word vectors from random indexing (Kanerva, Kristofersson and Holst, 2000), with per-document pooling.

Every token in the lexicon has a fixed, sparse index vector with a few random +1/-1 entries. Its word vector is the
sum of the index vectors in the context window of each occurrence. This takes a single pass over the corpus.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame

from nightledger.llm.texts import map_text_partitions
from nightledger.llm.words import (
    Lexicon,
    collect_frequent_terms,
    count_terms,
    split_words,
)
from nightledger.runtime import materialize

SIGNS = np.array([1, -1, 1, -1])
MIN_OCCURRENCES = 20
WORDS_PER_BATCH = 4096
# Sums are shuffled in chunks of consecutive token IDs. Their frequencies are similar, so most chunks fit in int8.
UNITS_PER_CHUNK = 1024


@dataclass(frozen=True)
class WordVectors:
    """An L2-normalized vector for each token in ``lexicon``, or a zero vector if the token is not in the corpus.

    Every word that reaches ``MIN_OCCURRENCES`` gets its own vector, using four bytes per dimension on each worker.
    """

    lexicon: Lexicon
    shared: Broadcast

    @classmethod
    def learn(
        cls, docs: DataFrame, dimensions: int = 64, window: int = 2
    ) -> "WordVectors":
        """Train on the full corpus. Each task emits one partial sum per token, regardless of its input size."""
        lexicon = Lexicon(
            collect_frequent_terms(count_terms(docs, split_words), MIN_OCCURRENCES)
        )

        def accumulate(text_blocks: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
            sign_positions = np.random.default_rng(0).integers(
                dimensions, size=(len(SIGNS), lexicon.size)
            )
            sums = np.zeros((lexicon.size, dimensions), np.int32)
            num_additions = 0
            for terms in map(split_words, text_blocks):
                token_ids = lexicon.units(terms.distinct)[terms.codes]
                num_additions += len(token_ids) * (2 * window + 1) * len(SIGNS)
                if num_additions > np.iinfo(sums.dtype).max:
                    sums = sums.astype(np.int64)
                for target_ids, context_ids in _iter_context_pairs(
                    token_ids, terms.bounds, window
                ):
                    for sign, positions in zip(
                        SIGNS.astype(sums.dtype), sign_positions, strict=True
                    ):
                        np.add.at(
                            sums.ravel(),
                            target_ids * dimensions + positions[context_ids],
                            sign,
                        )
            yield from _encode_nonzero_chunks(sums)

        def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(int)
            for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
                sums = np.frombuffer(zstandard.decompress(chunk["sums"]), chunk["type"])
                totals[chunk["first"]] += sums.astype(np.int64)
            for start, total in totals.items():
                sums = total.reshape(-1, dimensions)
                normalized = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1)
                yield pa.record_batch(
                    {"first": [start], "vectors": [normalized.astype("<f4").tobytes()]}
                )

        partial_sums_df = map_text_partitions(
            docs, accumulate, "first long, type string, sums binary"
        )
        chunks_df = materialize(
            partial_sums_df.repartition("first").mapInArrow(
                normalize, "first long, vectors binary"
            )
        )
        vectors = np.zeros((lexicon.size, dimensions), np.float32)
        for start, payload in chunks_df.toLocalIterator():
            vectors[start : start + UNITS_PER_CHUNK] = np.frombuffer(
                payload, "<f4"
            ).reshape(-1, dimensions)
        return cls(lexicon, docs.sparkSession.sparkContext.broadcast(vectors))

    @property
    def vectors(self) -> np.ndarray:
        return self.shared.value

    @property
    def pooled_size(self) -> int:
        return 2 * self.vectors.shape[1] + 3

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: the mean and standard deviation of its word vectors, then three summary statistics.

        These are the norm of the mean, the mean cosine similarity of consecutive vectors, and the log word count.
        The first two are close to 1 for repetitive text. A text with no words produces a row of zeros.
        """
        terms = split_words(texts)
        pooled = np.zeros((len(texts), self.pooled_size), np.float32)
        for row, token_ids in zip(
            pooled, terms.by_text(self.lexicon.units(terms.distinct)), strict=True
        ):
            vector_sum, square_sum, cosine_sum = 0, 0, 0
            for start in range(0, len(token_ids), WORDS_PER_BATCH):
                chunk_with_next = self.vectors[
                    token_ids[start : start + WORDS_PER_BATCH + 1]
                ]
                chunk = chunk_with_next[:WORDS_PER_BATCH]
                vector_sum = vector_sum + chunk.sum(axis=0)
                square_sum = square_sum + np.einsum("ij,ij->j", chunk, chunk)
                cosine_sum += np.einsum(
                    "ij,ij->i", chunk_with_next[:-1], chunk_with_next[1:]
                ).sum()
            if count := len(token_ids):
                mean = vector_sum / count
                stddev = np.sqrt((square_sum / count - mean**2).clip(0))
                row[:] = np.concatenate(
                    [
                        mean,
                        stddev,
                        [np.linalg.norm(mean), cosine_sum / count, np.log1p(count)],
                    ]
                )
        return pooled


def _encode_nonzero_chunks(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield each nonzero chunk with its ``first`` token ID, downcast to the smallest ``type`` that fits and compressed.

    Most sums are near zero, so they benefit from zstandard's entropy coding, which the shuffle codec lacks.
    """
    for start in range(0, len(sums), UNITS_PER_CHUNK):
        chunk = sums[start : start + UNITS_PER_CHUNK]
        if max_abs := int(np.abs(chunk).max()):
            downcast = chunk.astype(np.min_scalar_type(-max_abs - 1))
            compressed = zstandard.compress(downcast.tobytes(), level=1)
            yield pa.record_batch(
                {"first": [start], "type": [downcast.dtype.str], "sums": [compressed]}
            )


def _iter_context_pairs(
    token_ids: np.ndarray, bounds: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (target, context) token ID arrays for each offset from ``-window`` to ``window``, within each text."""
    text_idx = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    yield token_ids, token_ids
    for offset in range(1, window + 1):
        same_text = text_idx[:-offset] == text_idx[offset:]
        left_ids = token_ids[:-offset][same_text]
        right_ids = token_ids[offset:][same_text]
        yield left_ids, right_ids
        yield right_ids, left_ids
