"""Window functions that stay parallel when the partition keys are skewed.

A standard window sends all rows of a key to one task, and a single settlement card can account for a third of
all transactions. This module uses a hash sample to detect hot keys and range-partition them into slices of
similar size. Split points use the full sort order, so even a burst with one timestamp can be split. Other keys
are not split, and the results are identical to those of a standard window.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from nightledger.operators.skew import SAMPLES_PER_BUCKET, get_salt_bucket_size

Offsets = Mapping[str, tuple[str, int]]

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class KeyOrder:
    """A window definition that partitions by ``keys`` (including nulls) and sorts ascending by ``columns``.

    Rows are sampled by a hash of ``sample_by``. If these columns come directly from the stored table,
    Spark pushes the filter down to the scan, so only the sample goes through downstream joins.
    """

    keys: tuple[str, ...]
    columns: tuple[str, ...]
    sample_by: tuple[str, ...]
    nulls_last: bool = True

    def window(self, *extra_keys: str) -> WindowSpec:
        ascending = F.asc_nulls_last if self.nulls_last else F.asc_nulls_first
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *map(ascending, self.columns)
        )

    def position(self) -> Column:
        """Return a composite sort key as a struct of the partition keys and ordering columns."""
        fields = list(self.keys)
        for name in self.columns:
            fields += [f"{name} IS NULL", name] if self.nulls_last else [name]
        return F.expr(f"struct({', '.join(fields)})")


def with_lead_lag(
    df: DataFrame, order: KeyOrder, offsets: Offsets, row_count: int
) -> DataFrame:
    """Add ``lead`` and ``lag`` columns per key with a single shuffle.

    ``offsets`` maps each new column to its source column and offset: 1 is the next row, -2 is two rows
    back. ``row_count`` is the approximate size of ``df``.
    """
    sliced = _split_skewed_keys(
        df, order, max(abs(offset) for _, offset in offsets.values()), row_count
    )
    window = order.window() if sliced is None else order.window("_slice")
    offset_columns = {
        name: (F.lead(source, offset) if offset > 0 else F.lag(source, -offset)).over(
            window
        )
        for name, (source, offset) in offsets.items()
    }
    if sliced is None:
        return df.withColumns(offset_columns)
    return sliced.withColumns(offset_columns).filter("_own").drop("_slice", "_own")


def with_preceding_max(
    df: DataFrame, order: KeyOrder, name: str, value: Column, row_count: int
) -> DataFrame:
    """Add the maximum ``value`` over all preceding rows of the same key, or null for the first row.

    Each slice is aggregated to its maximum before the shuffle, and that maximum is carried forward to later slices.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    sliced = _split_skewed_keys(df, order, 0, row_count)
    if sliced is None:
        return df.withColumn(
            name, F.max(value).over(order.window().rowsBetween(*preceding_frame))
        )

    preceding_slices = (
        Window.partitionBy(*order.keys).orderBy("_slice").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        replace(order, keys=("_place",)).window().rowsBetween(*preceding_frame)
    )
    slice_key = F.struct(*order.keys, "_slice").alias("_place")
    prefix_maxima = (
        sliced.groupBy(*order.keys, "_slice")
        .agg(F.max(value).alias("_greatest"))
        .select(slice_key, F.max("_greatest").over(preceding_slices).alias("_carried"))
    )
    return (
        sliced.select("*", slice_key)
        .join(prefix_maxima, "_place")
        .select(
            *df.columns,
            F.greatest("_carried", F.max(value).over(preceding_rows)).alias(name),
        )
    )


def _split_skewed_keys(
    df: DataFrame, order: KeyOrder, overlap: int, row_count: int
) -> DataFrame | None:
    """Assign each row a ``_slice``, or return None if no key needs splitting.

    Rows in a split point's overlap range are copied to the adjacent slice as window context, with ``_own`` false.
    """
    slice_size = get_salt_bucket_size(df, row_count)
    hot_key_hashes, boundaries = (
        _sample_slice_boundaries(df, order, overlap, slice_size)
        if slice_size
        else ([], [])
    )
    if not boundaries:
        return None
    with_position = df.withColumn(
        "_position", F.when(F.hash(*order.keys).isin(hot_key_hashes), order.position())
    )
    return (
        _with_boundary_index(with_position, boundaries)
        .selectExpr(
            "*", "explode(sequence(_passed div 3, (_passed + 2) div 3)) AS _slice"
        )
        .selectExpr(
            "* EXCEPT (_position, _passed)", "_slice = (_passed + 1) div 3 AS _own"
        )
    )


def _sample_slice_boundaries(
    df: DataFrame, order: KeyOrder, overlap: int, slice_size: int
) -> tuple[list[int], list[str]]:
    """Return the hashes of keys with more than ``slice_size`` rows, and their sorted slice boundaries as JSON.

    Each split has three boundaries: the sampled row ``overlap`` positions before it, the split point itself, and
    the sampled row ``overlap`` positions after it. The sample is a subset of the data, so the range between two
    boundaries is guaranteed to contain the ``overlap`` nearest neighbours of the rows across the split. The
    number of slices is capped, which also limits the sample size and the number of boundaries.
    """
    sample_interval = max(slice_size // SAMPLES_PER_BUCKET, 1)
    window = Window.partitionBy(*order.keys).orderBy("position")
    boundaries = F.array(
        F.lag("position", overlap).over(window),
        "position",
        F.lead("position", overlap).over(window),
    )
    all_boundaries = F.sort_array(F.flatten(F.collect_list("marks")))
    return (
        df.filter(F.xxhash64(*order.sample_by) % sample_interval == 0)
        .select(*order.keys, order.position().alias("position"))
        .distinct()
        .select(
            *order.keys,
            boundaries.alias("marks"),
            F.row_number().over(window).alias("place"),
        )
        .filter(
            f"place % {max(slice_size // sample_interval, 2 * overlap + 1)} = 0 AND marks[2] IS NOT NULL"
        )
        .agg(
            F.collect_set(F.hash(*order.keys)),
            F.transform(all_boundaries, lambda x: F.to_json(x, _LOSSLESS_JSON_OPTIONS)),
        )
        .first()
    )


def _with_boundary_index(df: DataFrame, boundaries: list[str]) -> DataFrame:
    """Add ``_passed``, the number of boundaries at or before each row's ``_position``, or 0 if that is null.

    Uses an unrolled binary search with one projection per step, which supports codegen, unlike a loop over an array.
    """
    boundary_schema = ArrayType(df.schema["_position"].dataType)
    result = df.withColumn("_passed", F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        step = 1 << bit
        pivots = F.from_json(
            F.lit(f"[{','.join(boundaries[step - 1 :: 2 * step])}]"),
            boundary_schema,
            _LOSSLESS_JSON_OPTIONS,
        )
        reached_pivot = F.get(pivots, "_passed") <= F.col("_position")
        result = result.withColumn(
            "_passed",
            F.when(reached_pivot, F.expr("2 * _passed + 1")).otherwise(
                F.expr("2 * _passed")
            ),
        )
    return result
