"""A cascade of Bloom filters: exact membership for every key of a known universe, in a few bits per listed key.

Level 0 holds the listed keys. Level 1 holds the universe's other keys that pass level 0 by mistake, level 2 the
listed keys that pass level 1 by mistake, and so on until a level makes no mistake. A key is listed if it passes an
odd number of levels (Larisch and others, "CRLite", 2017).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.texts import map_text_partitions, make_text_udf
from nightledger.llm.words import hash_strings
from nightledger.runtime import materialize

# Each level lets through about this many wrong keys per key that it holds, so there are few levels, and few jobs.
MISTAKES_PER_KEY = 1 / 32


@dataclass(frozen=True)
class Level:
    """One Bloom filter, in which a key sets ``probes`` bits."""

    words: np.ndarray
    probes: int
    seed: int

    @classmethod
    def build(
        cls, keys: DataFrame, key_count: int, other_count: int, seed: int
    ) -> "Level":
        """A filter of ``keys`` that will be tested with ``other_count`` keys that it doesn't hold."""
        probes = math.ceil(
            math.log2(max(other_count / key_count, 1) / MISTAKES_PER_KEY)
        )
        size = math.ceil(key_count * probes / math.log(2) / 64)

        def set_bits(key_blocks: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
            for block in key_blocks:
                for word, bit in _iter_probe_positions(block, size, probes, seed):
                    yield pa.record_batch({"word": word, "bit": bit})

        set_words = (
            map_text_partitions(keys.toDF("text"), set_bits, "word long, bit long")
            .groupBy("word")
            .agg(F.bit_or("bit"))
        )
        places, bits = (column.to_numpy() for column in set_words.toArrow().columns)
        words = np.zeros(size, np.int64)
        words[places] = bits
        return cls(words, probes, seed)

    def passes(self, keys: pa.Array) -> np.ndarray:
        passed = np.ones(len(keys), bool)
        for word, bit in _iter_probe_positions(
            keys, len(self.words), self.probes, self.seed
        ):
            passed &= self.words[word] & bit != 0
        return passed

    def passing(self, keys: DataFrame) -> DataFrame:
        return keys.filter(
            make_text_udf(lambda block: pa.array(self.passes(block)), "boolean")("key")
        )


@dataclass(frozen=True)
class Cascade:
    """Tells the listed keys from the other keys of the universe that it was built for."""

    levels: tuple[Level, ...]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> "Cascade":
        """Both tables have a string ``key`` without nulls, and may repeat keys.

        The universe is scanned twice and never shuffled: only the keys that pass level 0 leave their task.
        """
        held = materialize(listed.select("key").distinct())
        levels, tested = [], universe.select("key")
        while held_count := held.count():
            level = Level.build(held, held_count, tested.count(), seed=len(levels))
            mistakes = (
                level.passing(tested)
                if levels
                else level.passing(tested).distinct().subtract(held)
            )
            levels.append(level)
            held, tested = materialize(mistakes), held
        return cls(tuple(levels))

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Whether each key is listed. The answer for a key from outside the universe may be wrong."""
        listed = np.zeros(len(keys), bool)
        undecided = np.arange(len(keys))
        for level in self.levels:
            undecided = undecided[level.passes(keys.take(undecided))]
            listed[undecided] ^= True
        return listed


def _iter_probe_positions(
    keys: pa.Array, size: int, probes: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each probe, the word and the bit that it has for every key."""
    state = hash_strings(keys, seed)
    for _ in range(probes):
        state = (state ^ state >> 31) * np.uint64(0x9E3779B97F4A7C15)
        yield (state % size).astype(np.int64), 1 << (state >> 58).astype(np.int64)
