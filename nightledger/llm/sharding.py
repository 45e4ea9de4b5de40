"""Dealing records to weighted shards by rendezvous hashing, in built-in functions only.

Every shard draws a score for a key, and the best one takes it (Schindelhauer and Schomaker, "Weighted Distributed
Hash Tables", 2005). A score depends on nothing but the key, the shard's number and its weight. So adding a shard or
raising its weight moves records only into it, and removing one moves only its own.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.limits import TASK_ROWS
from nightledger.runtime import materialize, get_unique_column_name

# All shards together are numbered in about this many hash ranges, each by one task.
NUM_HASH_RANGES = 1 << 15

Weights = Mapping[int, float] | int


def assign_shard(key: Column | str, weights: Weights) -> Column:
    """The shard of ``key``. ``weights`` maps shard numbers to capacities, or counts equal shards from 0.

    Keys are hashed as text, so their type may change without moving them. All null keys go to one shard. The work
    per key grows with the number of shards.
    """
    weights = (
        dict.fromkeys(range(weights), 1.0) if isinstance(weights, int) else weights
    )
    if not weights or min(weights.values()) <= 0:
        raise ValueError("Needs at least one shard, and positive weights.")
    as_text = (F.col(key) if isinstance(key, str) else key).cast("string")
    listed = ", ".join(
        f"struct({shard:d} AS shard, {float(weight)}D AS weight)"
        for shard, weight in weights.items()
    )

    def bid(shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(as_text, shard["shard"]), 12) + 0.5
        ) / 2**52
        return F.struct(
            (F.ln(uniform) / shard["weight"]).alias("score"),
            shard["shard"].alias("shard"),
        )

    return F.array_max(F.transform(F.expr(f"array({listed})"), bid))["shard"]


def with_shards(
    rows: DataFrame, key: str, weights: Weights, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard``, and its ``slot`` in it, counted from 0 without gaps.

    Slots follow a hash of the ``key`` and the ``tie_break`` columns, so a shard is shuffled, alike in every run.
    Rows that are equal in all of these get different slots, in no particular order. No task sees a whole shard:
    hash ranges are numbered separately, each starting where the counts of the ranges before it end.
    """
    order = [key, *tie_break]
    draw, part, start = (
        get_unique_column_name(rows, name) for name in ("draw", "part", "start")
    )
    shard_count = weights if isinstance(weights, int) else len(weights)
    placed = rows.withColumns(
        {"shard": assign_shard(key, weights), draw: F.xxhash64(*order)}
    )
    range_bits = max(NUM_HASH_RANGES // shard_count, 2).bit_length() - 1
    placed, sizes = _partition_shards(placed, part, F.shiftright(draw, 64 - range_bits))

    before = F.sum("count").over(Window.partitionBy("shard").orderBy(part)) - F.col(
        "count"
    )
    starts = F.broadcast(sizes.select("shard", part, before.alias(start)))
    slot = (
        F.col(start)
        + F.row_number().over(Window.partitionBy("shard", part).orderBy(draw, *order))
        - 1
    )
    numbered = placed.join(starts, ["shard", part]).withColumn("slot", slot)
    return numbered.select(
        *(f"`{name}`" for name in rows.drop("shard", "slot").columns), "shard", "slot"
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new ``folder`` with one subfolder per shard, whose files hold its rows by ascending slot."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def _partition_shards(
    placed: DataFrame, part: str, hash_range: Column
) -> tuple[DataFrame, DataFrame]:
    """Give each row a ``part`` of its shard that a task can number, and count the parts.

    A part is a hash range, unless a heavily repeated row overfills one. No hash tells such rows apart, so the
    rows are then stored with their places, and an overfull range is cut into runs of ``TASK_ROWS`` places.
    """
    limit = TASK_ROWS.of(placed)
    ranged = placed.withColumn(part, hash_range)
    sizes = materialize(ranged.groupBy("shard", part).count())
    if overfull := [
        row[part] for row in sizes.filter(F.col("count") > limit).collect()
    ]:
        run = F.when(
            F.col(part).isin(overfull),
            F.expr(f"monotonically_increasing_id() div {limit}"),
        ).otherwise(0)
        ranged = materialize(
            ranged.withColumn(
                part, F.struct(F.col(part).alias("range"), run.alias("run"))
            )
        )
        sizes = materialize(ranged.groupBy("shard", part).count())
    return ranged, sizes
