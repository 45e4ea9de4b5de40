"""Hot key detection and salted joins for skewed tables.

Adaptive query execution (AQE) also splits skewed joins, but only if a partition is many times the median size, and
never if the other side was just aggregated by the same key, as most lookups here are. These joins don't rely on it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.limits import BROADCAST_BYTES, BROADCAST_ROWS, TASK_ROWS
from nightledger.runtime import (
    materialize,
    get_table_size_bytes,
    get_unique_column_name,
)

MIN_SALT_BUCKETS = 128
MAX_SALT_BUCKETS = 50_000
SAMPLES_PER_BUCKET = 64


def get_salt_bucket_size(rows: DataFrame, row_count: int) -> int | None:
    """Return the target number of rows per salt bucket, or None if all ``row_count`` rows fit in one task."""
    max_task_rows = TASK_ROWS.of(rows)
    if row_count <= max_task_rows:
        return None
    return max(
        min(max_task_rows, row_count // MIN_SALT_BUCKETS),
        row_count // MAX_SALT_BUCKETS,
        1,
    )


@dataclass(frozen=True)
class Lookup:
    """The lookup side of a join, with its join ``key`` and, if known, its maximum row count and file size."""

    rows: DataFrame
    key: str
    max_rows: int | None = None
    file_bytes: int = 0

    @classmethod
    def stored(cls, rows: DataFrame, key: str) -> "Lookup":
        """Materialize ``rows`` and return a lookup with their row count and file size."""
        materialized_df = materialize(rows)
        return cls(
            materialized_df,
            key,
            materialized_df.count(),
            get_table_size_bytes(materialized_df),
        )

    @property
    def is_small(self) -> bool:
        """Whether the lookup is known to be small enough to broadcast."""
        within_row_limit = (
            self.max_rows is not None and self.max_rows <= BROADCAST_ROWS.of(self.rows)
        )
        return within_row_limit and self.file_bytes <= BROADCAST_BYTES.of(self.rows)


class Profile:
    """Lazily computed row count and hot key statistics for a ``table``.

    A profile also serves as an estimate for DataFrames derived from its table, which may be expensive to profile.
    Pass an approximate ``row_count`` to skip the count.
    """

    def __init__(
        self, table: DataFrame, spread_by: Sequence[str], row_count: int | None = None
    ):
        self.table = table
        self._spread_by = spread_by
        self._row_count = row_count
        self._hot_keys: dict[str, dict[Any, int]] = {}

    @classmethod
    def stored(cls, rows: DataFrame, spread_by: Sequence[str]) -> "Profile":
        """Materialize ``rows`` and return a profile with the result as its ``table``."""
        return cls(materialize(rows), spread_by)

    @property
    def row_count(self) -> int:
        if self._row_count is None:
            self._row_count = self.table.count()
        return self._row_count

    @property
    def is_large(self) -> bool:
        """Whether a single key could exceed the per-task row limit."""
        return self.row_count > TASK_ROWS.of(self.table)

    def lookup(self, rows: DataFrame, key: str) -> Lookup:
        """Wrap ``rows`` as a lookup. If this table is large, it is worth materializing them to measure their size."""
        return Lookup.stored(rows, key) if self.is_large else Lookup(rows, key)

    def hot_keys(self, key: str) -> dict[Any, int]:
        """Map each ``key`` value that needs multiple salt buckets to its bucket count, most frequent first.

        Counts are estimated from a sample. Hot keys can't outnumber the buckets, capped at ``MAX_SALT_BUCKETS``.
        """
        bucket_size = get_salt_bucket_size(self.table, self.row_count)
        if bucket_size and key not in self._hot_keys:
            samples_per_bucket = min(bucket_size, SAMPLES_PER_BUCKET)
            sample_df = (
                self.table.select(F.col(key).alias("value"))
                .sample(samples_per_bucket / bucket_size, seed=0)
                .dropna()
            )
            hot_key_counts = (
                sample_df.groupBy("value")
                .count()
                .filter(F.col("count") > samples_per_bucket)
                .collect()
            )
            sorted_counts = sorted(hot_key_counts, key=lambda row: -row["count"])
            self._hot_keys[key] = {
                value: math.ceil(count / samples_per_bucket)
                for value, count in sorted_counts
            }
        return self._hot_keys.get(key, {})

    def join(
        self,
        rows: DataFrame,
        key: str,
        lookup: Lookup,
        how: str = "left",
        also: Column | None = None,
    ) -> DataFrame:
        """Join ``rows`` to ``lookup`` on key equality and the optional extra condition ``also``.

        A small lookup is broadcast. Otherwise hot keys are salted by a hash of the profile's ``spread_by``
        columns, and only their lookup rows are replicated per salt bucket. Null keys never match, so they can be
        distributed across all partitions.
        """
        keys_match = F.expr(f"{key} = {lookup.key}")
        condition = keys_match if also is None else keys_match & also
        if lookup.is_small:
            return rows.join(F.broadcast(lookup.rows), condition, how)
        if not self.is_large:
            return rows.join(lookup.rows, condition, how)

        is_salted = get_salt_column_name(key) in rows.columns
        replica_col = get_unique_column_name(rows, "copy")
        salt_col = (
            get_salt_column_name(key)
            if is_salted
            else get_unique_column_name(rows, "salt")
        )
        salted_df = rows if is_salted else rows.withColumn(salt_col, self._salt(key))
        replica_ids = F.explode(
            F.sequence(
                F.lit(0), _get_salt_bucket_count(lookup.key, self.hot_keys(key)) - 1
            )
        )
        joined_df = salted_df.join(
            lookup.rows.withColumn(replica_col, replica_ids),
            condition & (F.col(salt_col) == F.col(replica_col)),
            how,
        )
        return (
            joined_df.drop(replica_col)
            if is_salted
            else joined_df.drop(salt_col, replica_col)
        )

    def shuffles_for(self, lookup: Lookup) -> bool:
        """Return whether joining to ``lookup`` requires a salted shuffle."""
        return not lookup.is_small and self.is_large

    def dealt(
        self, rows: DataFrame, key: str, num_partitions: int | None = None
    ) -> DataFrame:
        """Salt and repartition ``rows`` as a salted join would, so aggregations and joins can share one shuffle.

        Adds the column ``get_salt_column_name(key)``, which the caller must drop after the last join.
        """
        salted_df = rows.withColumn(get_salt_column_name(key), self._salt(key))
        partition_cols = (key, get_salt_column_name(key))
        return (
            salted_df.repartition(num_partitions, *partition_cols)
            if num_partitions
            else salted_df.repartition(*partition_cols)
        )

    def _salt(self, key: str) -> Column:
        row_hash = F.hash(*self._spread_by)
        return F.when(F.isnull(key), row_hash).otherwise(
            F.pmod(row_hash, _get_salt_bucket_count(key, self.hot_keys(key)))
        )


def get_salt_column_name(key: str) -> str:
    """Return the name of the salt column that ``Profile.dealt`` adds for ``key``."""
    return f"_salt_of_{key}"


def join_evenly(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    row_count: int | None = None,
) -> DataFrame:
    """Join like ``rows.join(table, key, how)``, salting the hot and null keys in ``rows`` to avoid skew.

    Pass an approximate ``row_count`` if ``rows`` is expensive to count.
    """
    lookup = Lookup(table.withColumnRenamed(key, "_joined"), "_joined")
    return (
        Profile(rows, rows.columns, row_count)
        .join(rows, key, lookup, how)
        .drop("_joined")
    )


def _get_salt_bucket_count(key: str, hot_keys: dict[Any, int]) -> Column:
    if not hot_keys:
        return F.lit(1)
    bucket_counts = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    return F.when(
        F.col(key).isin(list(hot_keys)), F.element_at(bucket_counts, F.col(key))
    ).otherwise(1)
