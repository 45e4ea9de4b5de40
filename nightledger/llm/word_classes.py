"""Distributed exchange clustering of words into classes, following Uszkoreit and Brants (2008).

The objective is the corpus likelihood under a class bigram model. In each iteration, every task evaluates a sample
of words independently and finds the class that maximizes the likelihood for each. Each word is stored as one row
with its neighbour counts, so the only other statistic an iteration needs is the class bigram count matrix.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.runtime import materialize

# Words are reassigned independently, so moving all of them in one iteration would oscillate instead of converging.
MOVE_FRACTION = 0.6
WORDS_PER_BATCH = 64
WORDS_PER_PACK = 512


def exchange_classes(
    bigrams: DataFrame, vocab_size: int, num_classes: int, num_iterations: int
) -> np.ndarray:
    """Return the class of each word, given the ``count`` of each bigram (``w0``, ``w1``).

    Word IDs start at 0 in descending order of frequency. The last ID is the text boundary token, for which the last
    class is reserved. Initially the most frequent words each have their own class and the rest share one. The result
    is the best clustering across all iterations and is independent of the input partitioning.
    """
    both_directions_expr = f"inline(array((w0, w1, count), (w1 AS w0, w0 + {vocab_size} AS w1, count))) AS (word, other, count)"
    by_word = (
        bigrams.selectExpr(both_directions_expr).repartition("word").groupBy("word")
    )
    neighbours_df = by_word.agg(
        F.collect_list("other").alias("others"), F.collect_list("count").alias("counts")
    )
    words_df = materialize(neighbours_df.mapInArrow(_serialize_batches, "pack binary"))

    classes = np.minimum(np.arange(vocab_size), num_classes - 2)
    classes[-1] = num_classes - 1
    class_bigrams = _count_class_bigrams(words_df, classes, num_classes)
    candidates = [(log_likelihood(class_bigrams), classes)]
    for iteration in range(num_iterations):
        move_mask = np.random.default_rng(iteration).random(vocab_size) < MOVE_FRACTION
        move_mask[-1] = False
        classes = _reassign_classes(words_df, classes, class_bigrams, move_mask)
        class_bigrams = _count_class_bigrams(words_df, classes, num_classes)
        candidates.append((log_likelihood(class_bigrams), classes))
    return max(candidates, key=lambda result: result[0])[1]


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log-likelihood from the class bigram counts."""
    return float(
        _x_log_x(class_bigrams).sum() - 2 * _x_log_x(class_bigrams.sum(axis=1)).sum()
    )


def find_best_class(
    class_bigrams: np.ndarray,
    current_classes: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the best non-boundary class for each word, holding all other assignments fixed.

    ``next_counts`` and ``prev_counts`` have one row per word with its successor and predecessor counts by class.
    ``self_counts`` is the number of times each word follows itself.
    """
    current_classes = np.atleast_1d(current_classes)
    self_counts = np.reshape(self_counts, (-1, 1))
    is_current = current_classes[:, None] == np.arange(len(class_bigrams))
    next_counts = next_counts - self_counts * is_current
    prev_counts = prev_counts - self_counts * is_current
    occurrences = next_counts.sum(axis=1, keepdims=True) + self_counts
    within_counts = next_counts + prev_counts + self_counts

    cross_gains = _compute_cross_class_gains(
        class_bigrams, current_classes, next_counts, prev_counts
    ) + _compute_cross_class_gains(
        class_bigrams.T, current_classes, prev_counts, next_counts
    )
    within_gains = _x_log_x_delta(
        class_bigrams.diagonal() - within_counts * is_current, within_counts
    )
    gains = (
        cross_gains
        + within_gains
        - 2
        * _x_log_x_delta(
            class_bigrams.sum(axis=1) - occurrences * is_current, occurrences
        )
    )
    return np.argmax(gains[:, :-1], axis=1)


def _compute_cross_class_gains(
    class_bigrams: np.ndarray,
    current_classes: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
) -> np.ndarray:
    """Compute the gain per word and class from successors in other classes. The counts are sparse for most words."""
    word_idx, next_classes = np.nonzero(next_counts)
    entry_idx = np.arange(len(word_idx))
    counts = next_counts[word_idx, next_classes]
    is_current = next_classes == current_classes[word_idx]
    base_counts = class_bigrams.T[next_classes]
    base_counts[entry_idx, current_classes[word_idx]] -= counts
    base_counts[is_current] -= prev_counts[word_idx[is_current]]
    deltas = _x_log_x_delta(base_counts, counts[:, None])
    deltas[entry_idx, next_classes] = 0
    gains, (unique_word_idx, group_starts) = np.zeros(next_counts.shape), np.unique(
        word_idx, return_index=True
    )
    gains[unique_word_idx] = np.add.reduceat(deltas, group_starts)
    return gains


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize word chunks as compressed Arrow streams so Spark doesn't convert every neighbour on each iteration."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for start in range(0, len(batch), WORDS_PER_PACK):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch.slice(start, WORDS_PER_PACK))
            yield pa.record_batch({"pack": [sink.getvalue().to_pybytes()]})


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for payload in (payload for batch in batches for payload in batch["pack"]):
        yield from pa.ipc.open_stream(
            payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def _reassign_classes(
    words_df: DataFrame,
    classes: np.ndarray,
    class_bigrams: np.ndarray,
    move_mask: np.ndarray,
) -> np.ndarray:
    def reassign_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sampled_batches = (
            batch.filter(move_mask[batch["word"].to_numpy()])
            for batch in _unpacked(batches)
        )
        for word_ids, *counts in _iter_context_counts(
            sampled_batches, classes, len(class_bigrams)
        ):
            yield pa.record_batch(
                {
                    "word": word_ids.astype(np.int64),
                    "class": find_best_class(class_bigrams, classes[word_ids], *counts),
                }
            )

    assignments = words_df.mapInArrow(
        reassign_partition, "word long, class long"
    ).toArrow()
    updated_classes = classes.copy()
    updated_classes[assignments["word"].to_numpy()] = assignments["class"].to_numpy()
    return updated_classes


def _count_class_bigrams(
    words_df: DataFrame, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_bigrams = np.zeros((num_classes, num_classes))
        for word_ids, next_counts, *_ in _iter_context_counts(
            _unpacked(batches), classes, num_classes
        ):
            np.add.at(class_bigrams, classes[word_ids], next_counts)
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(class_bigrams),
                "count": class_bigrams[class_bigrams > 0],
            }
        )

    cells, counts = (
        words_df.mapInArrow(count_partition, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
        .columns
    )
    return np.bincount(cells.to_numpy(), counts.to_numpy(), num_classes**2).reshape(
        num_classes, num_classes
    )


def _iter_context_counts(
    batches: Iterator[pa.RecordBatch], classes: np.ndarray, num_classes: int
) -> Iterator[tuple]:
    """Yield chunks of word IDs with their successor and predecessor counts by class, and their self-bigram counts."""
    column_by_neighbour = np.concatenate([classes, classes + num_classes])
    width = 2 * num_classes
    for batch in batches:
        for start in range(0, len(batch), WORDS_PER_BATCH):
            chunk = batch.slice(start, WORDS_PER_BATCH)
            word_ids = chunk["word"].to_numpy()
            row_idx = np.repeat(
                np.arange(len(word_ids)), chunk["others"].value_lengths().to_numpy()
            )
            neighbour_ids, counts = (
                chunk[name].flatten().to_numpy() for name in ("others", "counts")
            )
            class_counts = np.bincount(
                row_idx * width + column_by_neighbour[neighbour_ids],
                counts,
                len(word_ids) * width,
            ).reshape(-1, width)
            is_self_bigram = neighbour_ids == word_ids[row_idx]
            self_counts = np.bincount(
                row_idx[is_self_bigram], counts[is_self_bigram], len(word_ids)
            )
            yield word_ids, class_counts[:, :num_classes], class_counts[
                :, num_classes:
            ], self_counts


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
