"""Incremental extraction from the bank's tables and watermark maintenance."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.text import card_number
from nightledger.functions.times import timestamp_literal
from nightledger.functions.versions import open_end
from nightledger.model import CARDS, Entity
from nightledger.runtime import union_all


def read_watermark(watermarks: DataFrame, entity: Entity) -> str | None:
    """Return an entity's watermark as a full-precision string, or None if it has none."""
    row = (
        watermarks.filter(F.col("entity") == entity.name)
        .selectExpr("CAST(last_update_dt AS string)")
        .first()
    )
    return row[0] if row else None


def changed_after(watermark: str | None) -> Column:
    """Build a predicate for rows last changed strictly after ``watermark``. Without a watermark, no rows match.

    Avoids ``coalesce`` to allow predicate pushdown to Parquet and JDBC sources.
    """
    if watermark is None:
        return F.lit(False)
    updated_at = F.col("update_dt")
    created_at = F.col("create_dt")
    cutoff = timestamp_literal(watermark)
    return (updated_at > cutoff) | (updated_at.isNull() & (created_at > cutoff))


def conform_to_warehouse_schema(source: DataFrame, entity: Entity) -> DataFrame:
    """Rename ``account`` to ``account_num`` and trim card numbers in a bank table or its key snapshot."""
    df = source.withColumnRenamed("account", "account_num")
    return df.withColumn(CARDS.key, card_number()) if entity is CARDS else df


def extract_increment(
    source: DataFrame, entity: Entity, watermark: str | None
) -> DataFrame:
    """Extract rows changed after ``watermark`` for staging, as open versions starting at the key's creation time."""
    return conform_to_warehouse_schema(
        source.filter(changed_after(watermark)), entity
    ).select(
        *entity.columns,
        F.col("create_dt").alias("effective_from_dt"),
        open_end().alias("effective_to_dt"),
        F.coalesce("update_dt", "create_dt").alias("change_dt"),
    )


def extract_key_snapshot(source: DataFrame, entity: Entity) -> DataFrame:
    """Return the distinct non-null keys of a bank table or terminal list, in their source format."""
    return (
        source.withColumnRenamed("account", "account_num")
        .select(entity.key)
        .dropna()
        .distinct()
    )


def compute_watermarks_from_histories(
    watermarks: DataFrame, histories: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Compute classic watermarks: each history's latest version start, using the end where the start is null.

    Tombstones are included, and a watermark can move backwards.
    """
    start_times = {
        entity: history.selectExpr("coalesce(effective_from_dt, effective_to_dt)")
        for entity, history in histories.items()
    }
    return _with_latest_timestamp(watermarks, start_times).selectExpr(
        "entity", "coalesce(latest, last_update_dt) AS last_update_dt"
    )


def compute_watermarks_from_changes(
    watermarks: DataFrame, change_times: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Compute corrected watermarks: the latest loaded change time (one column per entity), never moving backwards."""
    with_latest = _with_latest_timestamp(watermarks, change_times)
    return with_latest.selectExpr(
        "entity", "greatest(latest, last_update_dt) AS last_update_dt"
    )


def _with_latest_timestamp(
    watermarks: DataFrame, timestamps: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Add each entity's maximum timestamp to ``watermarks`` as ``latest``, or null if it has none."""
    entity_timestamps = union_all(
        df.toDF("time").selectExpr(
            f"'{entity.name}' AS entity", "CAST(time AS timestamp_ntz)"
        )
        for entity, df in timestamps.items()
    )
    return (
        watermarks.withColumn("has_mark", F.lit(True))
        .unionByName(entity_timestamps, allowMissingColumns=True)
        .groupBy("entity")
        .agg(
            F.max("has_mark").alias("has_mark"),
            F.max("last_update_dt").alias("last_update_dt"),
            F.max("time").alias("latest"),
        )
        .filter("has_mark")
    )
