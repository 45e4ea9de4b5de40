"""The corrected SCD Type 2 load: close the old version, open a new one, and tombstone only deleted keys.

Closed versions are immutable, a changed key ends up with exactly one open version, and loading the same
changes is idempotent.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import DAY, timestamp_literal
from nightledger.functions.versions import (
    bounds,
    is_live,
    is_open,
    is_not_deleted,
    open_end,
)
from nightledger.model import FLAG_DELETED, FLAG_NOT_DELETED, TERMINALS, Entity
from nightledger.operators import terminal_lists
from nightledger.operators.skew import join_evenly


def sync_increment(
    history: DataFrame,
    increment: DataFrame,
    source_keys: DataFrame,
    entity: Entity,
    business_date: date,
) -> DataFrame:
    """Merge an ``increment`` into the history. ``source_keys`` is the full set of keys now in the bank's table.

    New versions start at their change time. If a key has multiple staged rows, the latest is used.
    """
    changes = increment.select(
        entity.key, F.struct("change_dt", *entity.attributes).alias("change")
    ).dropna()
    end_times = (
        source_keys.select(entity.key)
        .unionByName(changes, allowMissingColumns=True)
        .groupBy(entity.key)
        .agg(
            F.expr("max(change.change_dt) AS replaced_at"), F.expr("true AS in_source")
        )
    )
    existing = join_evenly(history, end_times, entity.key).withColumn(
        "gone_at", F.when(F.isnull("in_source"), timestamp_literal(business_date))
    )
    new = (
        changes.groupBy(entity.key)
        .agg(F.max("change").alias("change"))
        .select(entity.key, "change.*")
    )
    return _close_versions(existing, entity).unionByName(
        _as_live_versions(new, "change_dt").select(*entity.history_columns)
    )


def find_missed_changes(
    history: DataFrame, source: DataFrame, entity: Entity, business_date: date
) -> DataFrame:
    """Return the ``source`` rows of keys with no matching live version, comparing values instead of watermarks.

    Their timestamps caused them to be missed, so ``change_dt`` is set to the business date.
    """
    matched = source.select(*entity.columns).intersect(
        history.filter(is_live()).select(*entity.columns).distinct()
    )
    return source.join(matched, entity.key, "left_anti").withColumn(
        "change_dt", timestamp_literal(business_date)
    )


def sync_terminal_lists(
    history: DataFrame, listings: DataFrame, nights: Sequence[date]
) -> DataFrame:
    """Merge the full terminal snapshots for ``nights`` into the history, as if applied sequentially.

    The history is rewritten once, regardless of the number of nights. Each terminal's open versions define
    its initial state, and only nights on which that state changes have any effect. If an id has conflicting
    rows in a snapshot, that night is skipped for that id.
    """
    states = (
        listings.filter(F.col("file_dt").isin(list(nights)))
        .selectExpr(
            "terminal_id",
            "file_dt",
            "struct(listed.*, true AS sound) AS listed",
            "disputed",
        )
        .unionByName(_get_current_state(history), allowMissingColumns=True)
    )
    valid_states = terminal_lists.with_absences(states, nights).filter(
        "disputed IS NOT TRUE"
    )

    file_ts = F.col("file_dt").cast("timestamp_ntz")
    window = terminal_lists.by_night()
    is_absent_next = F.lead("listed").over(window).isNull()
    changes = terminal_lists.turning_points(valid_states).withColumns(
        {
            "turned_at": file_ts,
            "gone_at": F.when(is_absent_next, F.lead(file_ts).over(window)),
            "replaced_at": F.when(
                is_absent_next, F.lead(file_ts, 2).over(window)
            ).otherwise(F.lead(file_ts).over(window)),
        }
    )

    end_times = changes.filter("file_dt IS NULL").select(
        "terminal_id", "gone_at", "replaced_at"
    )
    existing = join_evenly(history, end_times, "terminal_id")
    new = _as_live_versions(
        changes.filter("file_dt IS NOT NULL AND listed IS NOT NULL").select(
            "*", "listed.*"
        ),
        "turned_at",
    )
    return _close_versions(existing.union(new.select(*existing.columns)), TERMINALS)


def _get_current_state(history: DataFrame) -> DataFrame:
    """Return each terminal's current attributes. Only a single live version is ``sound`` and can match a listing."""
    attributes = F.max(F.struct(*TERMINALS.attributes))
    is_valid = (F.count("*") == 1) & F.bool_and(is_not_deleted())
    return (
        history.filter(is_open())
        .groupBy("terminal_id")
        .agg(attributes.withField("sound", is_valid).alias("listed"))
    )


def _as_live_versions(df: DataFrame, start_col: str) -> DataFrame:
    return df.withColumns(
        {
            "effective_from_dt": F.col(start_col),
            "effective_to_dt": open_end(),
            "dlt_flg": F.lit(FLAG_NOT_DELETED),
        }
    )


def _close_versions(versions: DataFrame, entity: Entity) -> DataFrame:
    """Close open versions whose key is deleted at ``gone_at`` or gets a new version at ``replaced_at``.

    If both are set, the key is deleted and later reinserted, which closes its tombstone. An open version that
    doesn't start before its replacement is dropped.
    """
    start = F.col("effective_from_dt")
    end = F.col("effective_to_dt")
    delete_flag = F.col("dlt_flg")
    deleted_at = F.col("gone_at")
    replaced_at = F.col("replaced_at")
    new_end = F.coalesce(replaced_at - DAY, open_end())
    tombstoned = F.array(
        bounds(start, deleted_at, delete_flag),
        bounds(deleted_at, new_end, FLAG_DELETED),
    )
    intervals = (
        F.when(~is_open(), F.array(bounds(start, end, delete_flag)))
        .when(is_live() & deleted_at.isNotNull(), tombstoned)
        .when(start >= replaced_at, F.array())
        .otherwise(F.array(bounds(start, new_end, delete_flag)))
    )
    return versions.select(*entity.columns, F.inline(intervals))
