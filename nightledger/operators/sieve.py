"""Bloom filters that prefilter a large table at scan time, so a join shuffles only the rows that may match."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.limits import BLOOM_FILTER_WORDS
from nightledger.operators.skew import Lookup, Profile
from nightledger.runtime import get_unique_column_name

KEYS_PER_BLOCK = 3
MAX_BITS_PER_KEY = 7


class BloomFilter:
    """A blocked Bloom filter over ``keys``, which has at most ``key_count`` rows. Null is treated as a regular value.

    The filter is a table of 64-bit words, with all bits for a key in one word. It has at most ``BLOOM_FILTER_WORDS``
    rows of 16 bytes, so it can always be broadcast. The false positive rate is about 1 in 500 and rises gradually
    beyond three keys per word. There are no false negatives.
    """

    def __init__(self, keys: DataFrame, key_count: int):
        self._size = min(key_count // KEYS_PER_BLOCK + 1, BLOOM_FILTER_WORDS.of(keys))
        optimal_hash_count = round(64 * self._size / max(key_count, 1) * math.log(2))
        self._bits_per_key = min(max(optimal_hash_count, 1), MAX_BITS_PER_KEY)
        hashed_df = keys.select(F.xxhash64(*keys.columns).alias("hash"))
        self._words = hashed_df.groupBy(F.pmod("hash", F.lit(self._size))).agg(
            F.bit_or(self._bits(F.col("hash")))
        )

    def passing(self, df: DataFrame, *key: Column | str) -> DataFrame:
        """Return rows whose ``key`` may be in the filter. Key column types must match those used to build it."""
        return self._tested(df, key, "left_semi")

    def failing(self, df: DataFrame, *key: Column | str) -> DataFrame:
        """Return rows whose ``key`` is definitely not in the filter (the complement of ``passing``)."""
        return self._tested(df, key, "left_anti")

    def _tested(
        self, df: DataFrame, key: Sequence[Column | str], how: str
    ) -> DataFrame:
        hash_col, word_col, bits_col = (
            get_unique_column_name(df, name) for name in ("hash", "word", "bits")
        )
        word_matches = F.pmod(hash_col, F.lit(self._size)) == F.col(word_col)
        all_bits_set = (
            self._bits(F.col(hash_col)).bitwiseAND(F.bitwise_not(bits_col)) == 0
        )
        words_df = F.broadcast(self._words.toDF(word_col, bits_col))
        return (
            df.withColumn(hash_col, F.xxhash64(*key))
            .join(words_df, word_matches & all_bits_set, how)
            .drop(hash_col)
        )

    def _bits(self, key_hash: Column) -> Column:
        positions = (
            F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
            for i in range(self._bits_per_key)
        )
        masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in positions
        )
        return reduce(lambda left, right: left.bitwiseOR(right), masks)


def join_with_bloom_filter(
    df: DataFrame, key: str, lookup: Lookup, spread_by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left or inner join ``df`` to ``lookup`` when few rows are expected to match. Requires ``lookup.max_rows``.

    A small lookup is broadcast. Otherwise only rows that pass a Bloom filter on the lookup keys are shuffled, with
    hot keys salted by a hash of the ``spread_by`` columns.
    """
    if lookup.is_small:
        return Profile(df, spread_by).join(df, key, lookup, how)
    bloom_filter = BloomFilter(lookup.rows.select(lookup.key), lookup.max_rows)
    candidate_profile = Profile.stored(bloom_filter.passing(df, key), spread_by)
    joined_df = candidate_profile.join(candidate_profile.table, key, lookup, how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(
            bloom_filter.failing(df, key), allowMissingColumns=True
        )
    )
