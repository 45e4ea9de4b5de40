"""Point-in-time lookups on SCD Type 2 histories that may contain overlaps, duplicates or gaps.

A version is valid from its start until one day after its end. Among the non-tombstone versions valid at a
given time, the effective version is the greatest by start, end and attributes.

Histories are flattened into non-overlapping periods, so a range join matches at most one period per row and
needs no deduplication. Both steps are quadratic in the number of versions per key. Skewed ("long") keys, those
with many versions, are therefore flattened with a segment tree instead and looked up through a paged index.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.text import card_number
from nightledger.functions.times import to_microseconds
from nightledger.functions.versions import (
    exclusive_end,
    has_nonempty_interval,
    is_not_deleted,
)
from nightledger.limits import KEY_VERSIONS, TASK_ROWS
from nightledger.model import CARDS, Entity
from nightledger.operators.ordered import KeyOrder, with_preceding_max, with_lead_lag
from nightledger.operators.skew import Lookup, Profile
from nightledger.runtime import materialize, union_all

_DAWN = "TIMESTAMP_NTZ '-99999-01-01'"
_DUSK = "TIMESTAMP_NTZ '99999-01-01'"
_TREE_LEVELS = "explode(sequence(0, 60)) AS level"


def get_effective_versions(history: DataFrame, entity: Entity) -> DataFrame:
    """Return the versions that can be effective, as ``key`` and a ``version`` struct that sorts by precedence.

    The struct contains ``since``, ``until``, the key under its original name, and the attributes.
    """
    key = card_number() if entity is CARDS else F.col(entity.key)
    fields = ", ".join(
        (
            "effective_from_dt AS since",
            "until",
            f"key AS {entity.key}",
            *entity.attributes,
        )
    )
    return (
        history.filter(is_not_deleted() & has_nonempty_interval())
        .withColumns({"key": key, "until": exclusive_end()})
        .selectExpr("key", f"struct({fields}) AS version")
        .filter("key IS NOT NULL")
    )


def get_versions_as_of(history: DataFrame, entity: Entity, as_of: Column) -> DataFrame:
    """Return each ``key`` with the ``version`` effective at ``as_of``."""
    is_valid = (F.col("version.since") <= as_of) & (as_of < F.col("version.until"))
    return (
        get_effective_versions(history, entity)
        .filter(is_valid)
        .groupBy("key")
        .agg(F.max("version").alias("version"))
    )


@dataclass
class Timeline:
    """An entity's valid ``versions``, with their total count and the maximum count per key.

    When the effective version is added to a table, it is a nullable struct column named after the entity.
    """

    entity: Entity
    versions: DataFrame
    version_count: int = 0
    longest_key: int = 0

    @property
    def has_long_keys(self) -> bool:
        return self.longest_key > KEY_VERSIONS.of(self.versions)

    def periods(self, all_time: bool = False) -> DataFrame:
        """Return ``_key``, ``_since``, ``_until`` and the version for non-skewed keys.

        There are fewer than two periods per version. ``all_time`` adds a leading and a trailing period.
        """
        return _flatten_to_periods(
            self._versions_of(long_keys=False), all_time
        ).withColumnRenamed("version", self.entity.name)

    def paged_periods(self) -> list[DataFrame]:
        """Return the index levels for skewed keys, root first, followed by their periods.

        A skewed key's periods are split into pages of a few dozen, with the page id as ``_key``. Each index level
        has periods of the same form, with ``_page`` pointing to the next level. The root uses the original keys.
        """
        transitions = self._long_turns.toDF("_key", "_since", self.entity.name)
        max_versions = KEY_VERSIONS.of(self.versions)
        order = KeyOrder(("_key",), ("_since",), sample_by=("_key", "_since"))
        row_count = transitions.count()
        periods = with_lead_lag(
            transitions, order, {"_until": ("_since", 1)}, row_count
        )
        levels = [periods.filter("_until IS NOT NULL")]
        page_size = max(max_versions // 16, 8)
        max_periods = 2 * self.longest_key
        while max_periods > max(max_versions, page_size):
            page_start = F.when(
                F.xxhash64("_since", F.lit(len(levels))) % page_size == 0,
                F.col("_since"),
            )
            with_page_start = with_preceding_max(
                levels[0], order, "_opened", page_start, row_count
            )
            page_id = F.concat(
                F.coalesce(page_start, "_opened", F.expr(_DAWN)).cast("string"),
                F.lit("/"),
                "_key",
            )
            paged = materialize(
                with_page_start.withColumn("_own_page", page_id).drop("_opened")
            )
            by_page = paged.groupBy("_key", F.col("_own_page").alias("_page"))
            index = by_page.agg(
                F.min("_since").alias("_since"), F.max("_until").alias("_until")
            )
            levels[:1] = [
                index,
                paged.withColumn("_key", F.col("_own_page")).drop("_own_page"),
            ]
            max_periods //= page_size
        return levels

    def extend(self, periods: DataFrame, join_key: str, row_count: int) -> DataFrame:
        """Join this entity's versions to another entity's ``periods`` on ``join_key``, splitting at version changes.

        Skewed keys are excluded and get a null version, as they would multiply the periods that reference them.
        Large inputs are materialized first so that hot key detection doesn't recompute them.
        """
        parent_periods = self.periods(all_time=True).toDF(
            "_linked", "_from", "_to", self.entity.name
        )
        if row_count > TASK_ROWS.of(periods):
            periods = materialize(periods, "zstd")
        return (
            Profile(periods, spread_by=["_key"], row_count=row_count)
            .join(
                periods,
                join_key,
                Lookup(parent_periods, "_linked"),
                also=F.expr("_from < _until AND _since < _to"),
            )
            .withColumns(
                {
                    "_since": F.greatest("_since", "_from"),
                    "_until": F.least("_until", "_to"),
                }
            )
            .drop("_linked", "_from", "_to")
        )

    @property
    def turns(self) -> DataFrame:
        """Possible transitions per ``key``: the time (``since``) and the ``version`` effective from then, or null."""
        transitions = _find_transitions_for_small_keys(
            self._versions_of(long_keys=False)
        )
        return (
            transitions.union(self._long_turns) if self.has_long_keys else transitions
        )

    @cached_property
    def _long_turns(self) -> DataFrame:
        return materialize(
            _find_transitions_for_skewed_keys(self._versions_of(long_keys=True))
        )

    @cached_property
    def _long_keys(self) -> Lookup:
        version_counts = self.versions.groupBy(F.col("key").alias("_long")).count()
        return Lookup.stored(
            version_counts.filter(F.col("count") > KEY_VERSIONS.of(version_counts)),
            "_long",
        )

    def _versions_of(self, long_keys: bool) -> DataFrame:
        if not self.has_long_keys:
            return self.versions.filter(F.lit(not long_keys))
        profile = Profile(
            self.versions, spread_by=["version"], row_count=self.version_count
        )
        return profile.join(
            self.versions,
            "key",
            self._long_keys,
            "left_semi" if long_keys else "left_anti",
        )


def build_timelines(histories: Mapping[Entity, DataFrame]) -> dict[Entity, Timeline]:
    """Build a timeline for each history, collecting version counts in a single pass over all keys."""
    versions = {
        entity: get_effective_versions(history, entity)
        for entity, history in histories.items()
    }
    keys = union_all(
        df.selectExpr(f"'{entity.name}' AS entity", "key")
        for entity, df in versions.items()
    )
    totals = (
        keys.groupBy("entity", "key")
        .count()
        .groupBy("entity")
        .agg(F.sum("count"), F.max("count"))
    )
    stats = {name: counts for name, *counts in totals.collect()}
    return {
        entity: Timeline(entity, df, *stats.get(entity.name, ()))
        for entity, df in versions.items()
    }


def join_periods(
    transactions: DataFrame, key: str, periods: Lookup, profile: Profile
) -> DataFrame:
    """Range-join each transaction to the period of its ``key`` containing ``trans_date``, adding its value columns."""
    joined = profile.join(
        transactions,
        key,
        periods,
        also=F.expr("_since <= trans_date AND trans_date < _until"),
    )
    return joined.drop("_key", "_since", "_until")


def _flatten_to_periods(versions: DataFrame, all_time: bool) -> DataFrame:
    """Flatten versions into non-overlapping periods. Callers must ensure no key exceeds ``KEY_VERSIONS`` versions."""
    bounds = "concat(held.since, held.until" + (
        f", array({_DAWN}, {_DUSK}))" if all_time else ")"
    )
    return (
        versions.repartition("key")
        .groupBy("key")
        .agg(F.expr("collect_list(version) AS held"))
        .selectExpr("*", f"sort_array(array_distinct({bounds})) AS turns")
        .selectExpr(
            "*", "posexplode(slice(turns, 1, size(turns) - 1)) AS (turn, _since)"
        )
        .selectExpr(
            "key AS _key",
            "_since",
            "turns[turn + 1] AS _until",
            "array_max(filter(held, v -> v.since <= _since AND _since < v.until)) AS version",
        )
    )


def _find_transitions_for_small_keys(versions: DataFrame) -> DataFrame:
    periods = _flatten_to_periods(versions, all_time=True).filter(f"_since > {_DAWN}")
    return periods.selectExpr("_key AS key", "_since AS since", "version")


def _find_transitions_for_skewed_keys(versions: DataFrame) -> DataFrame:
    """Find transitions with a segment tree, using only equi-joins and aggregations, without collecting a key's rows.

    Level n of the tree divides time into cells of 2**n microseconds. A version decomposes into at most two cells
    per level, each cell keeps only its greatest version, and a timestamp falls in one cell per level.
    """
    first_full_cell = F.expr("shiftright(low - 1, level) + 1")
    end_cell = F.expr("shiftright(high, level)")
    cells = (
        versions.distinct()
        .withColumns(
            {
                "low": to_microseconds(F.col("version.since")),
                "high": to_microseconds(F.col("version.until")),
            }
        )
        .selectExpr("*", _TREE_LEVELS)
        .withColumns({"low": first_full_cell, "high": end_cell})
        .filter("low < high")
        .selectExpr(
            "*",
            "explode(array(if(low & 1 = 1, low, NULL), if(high & 1 = 1, high - 1, NULL))) AS cell",
        )
        .filter("cell IS NOT NULL")
        .groupBy("key", "level", "cell")
        .agg(F.max("version").alias("version"))
    )
    boundaries = versions.selectExpr(
        "key", "explode(array(version.since, version.until)) AS since"
    ).distinct()
    matches = (
        boundaries.withColumn("tick", to_microseconds(F.col("since")))
        .selectExpr("*", _TREE_LEVELS)
        .selectExpr("key", "since", "level", "shiftright(tick, level) AS cell")
        .join(cells, ["key", "level", "cell"])
    )
    candidates = matches.unionByName(boundaries, allowMissingColumns=True)
    return candidates.groupBy("key", "since").agg(F.max("version").alias("version"))
