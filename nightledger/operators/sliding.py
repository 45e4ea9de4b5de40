"""Per-key sliding time windows that run in linear time and distribute hot keys across tasks."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.times import to_microseconds
from nightledger.limits import TASK_ROWS
from nightledger.operators.skew import Profile

WindowTransform = Callable[[DataFrame, Sequence[str]], DataFrame]


def ticks(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of the ``tick`` column."""
    return duration // timedelta(microseconds=1)


def cumulative_sum(
    value_col: str, partition_cols: Sequence[str], offset: int
) -> Column:
    """Sum ``value_col`` over rows whose ``tick`` is at most the current row's plus ``offset``.

    Spark recomputes a sliding frame for every row, but evaluates an expanding frame incrementally. A rolling sum
    is therefore best computed as the difference of two cumulative sums.
    """
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("tick")
        .rangeBetween(Window.unboundedPreceding, offset)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def add_rolling_metrics(
    transactions: DataFrame,
    key: str,
    sum_cols: Sequence[str],
    duration: timedelta,
    transform: WindowTransform,
    row_count: int,
) -> DataFrame:
    """Add the metrics that ``transform(df, partition_cols)`` computes over per-key windows ordered by ``tick``.

    ``transactions`` must contain ``tran_id``, ``trans_date``, the key, the additive ``sum_cols`` and any other
    grouping columns the transform uses, all non-null. The transform may read up to ``duration`` before and after
    each row, as well as the nearest earlier and later timestamps.

    Non-skewed keys are transformed directly. Hot keys are first pre-aggregated by timestamp, leaving at most one
    row per second and group regardless of transaction volume. The aggregates are transformed in time blocks of
    ``duration``, each padded with its nearest non-empty blocks, and then joined back.
    """
    df = transactions.withColumn("tick", to_microseconds(F.col("trans_date")))
    if row_count <= TASK_ROWS.of(df):
        return transform(df, [key]).drop("tick", *sum_cols)

    profile = Profile.stored(df, spread_by=["tran_id"])
    df, is_hot_key = profile.table, F.col(key).isin(list(profile.hot_keys(key)))
    group_cols = [name for name in df.columns if name not in ("tran_id", *sum_cols)]
    aggregated_df = (
        df.filter(is_hot_key)
        .groupBy(*group_cols)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .withColumn("_block", F.expr(f"tick div {ticks(duration)}"))
    )
    window = Window.partitionBy(key).orderBy("_block").rowsBetween(-1, 1)
    blocks_df = (
        aggregated_df.select(key, "_block")
        .distinct()
        .withColumn("_frame", F.collect_list("_block").over(window))
    )
    padded_df = aggregated_df.join(blocks_df, [key, "_block"]).withColumn(
        "_frame", F.explode("_frame")
    )
    hot_metrics_df = (
        transform(padded_df, [key, "_frame"])
        .filter("_frame = _block")
        .drop("_frame", "_block", *sum_cols)
    )

    non_skewed_df = transform(df.filter(~is_hot_key), [key])
    return non_skewed_df.unionByName(
        df.filter(is_hot_key).join(hot_metrics_df, group_cols)
    ).drop("tick", *sum_cols)
