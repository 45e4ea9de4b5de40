"""Audit, repair and query SCD2 history tables."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from nightledger.functions.times import DAY, timestamp_literal, format_timestamp
from nightledger.functions.versions import (
    exclusive_end,
    has_nonempty_interval,
    is_live,
    is_open,
    is_not_deleted,
    open_end,
)
from nightledger.model import ACCOUNTS, CARDS, CLIENTS, Entity
from nightledger.operators import point_in_time
from nightledger.operators.ordered import KeyOrder, with_preceding_max, with_lead_lag
from nightledger.operators.resolve import DimensionResolver
from nightledger.operators.skew import Profile, join_evenly
from nightledger.runtime import materialize, create_single_row_df, union_all

_DAYS_PER_WORD = 60


def audit_histories(histories: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return keys with duplicate versions, empty intervals, overlaps, gaps, or an open version count other than one."""
    versions = union_all(
        _get_versions_with_counts(history, entity)
        for entity, history in histories.items()
    )
    row_count = union_all(history.select() for history in histories.values()).count()
    sort_columns = ("since", "until", "fingerprint")
    order = KeyOrder(("entity", "entity_key"), sort_columns, sample_by=sort_columns)
    return (
        with_preceding_max(
            versions, order, "reached", F.expr("if(counts, until, NULL)"), row_count
        )
        .groupBy("entity", "entity_key")
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("sum(copies - 1) AS repeats"),
            F.expr("count_if(is_open) AS open_versions"),
            F.expr("count_if(covers IS NOT TRUE) AS empty_versions"),
            F.expr("count_if(counts AND since < reached) AS overlap_count"),
            F.expr("count_if(counts AND since > reached) AS gap_count"),
        )
        .filter(
            "open_versions != 1 OR repeats + empty_versions + overlap_count + gap_count > 0"
        )
    )


def _get_versions_with_counts(history: DataFrame, entity: Entity) -> DataFrame:
    version_counts = history.groupBy(*entity.history_columns).agg(
        F.count("*").alias("copies")
    )
    return version_counts.select(
        F.lit(entity.name).alias("entity"),
        F.col(entity.key).alias("entity_key"),
        F.col("effective_from_dt").alias("since"),
        exclusive_end().alias("until"),
        F.hash(*entity.attributes).alias("fingerprint"),
        is_open().alias("is_open"),
        has_nonempty_interval().alias("covers"),
        (is_not_deleted() & has_nonempty_interval()).alias("counts"),
        "copies",
    )


def repair_history(history: DataFrame, entity: Entity) -> DataFrame:
    """Rebuild the history as maximal non-overlapping periods with unchanged attributes.

    ``valid_until`` is exclusive, and null for an open period. Gaps are preserved.
    """
    timeline = point_in_time.build_timelines({entity: history})[entity]
    states = timeline.turns.withColumn(
        "state", F.col("version").dropFields("since", "until")
    )
    periods = _merge_consecutive_states(states, timeline.version_count)
    return periods.selectExpr("state.*", "since AS valid_from", "until AS valid_until")


def build_ownership_periods(histories: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return each card's maximal active periods with the same account, contract, client and passport.

    ``held_until`` is exclusive, and null for an open period. Ownership can only change at a version boundary of
    the card, or of an account or client ever linked to it. Each boundary gets the same point-in-time lookup as a
    transaction, which avoids a many-to-many join between two long histories.
    """
    cards, accounts, clients = (
        point_in_time.get_effective_versions(histories[entity], entity)
        for entity in (CARDS, ACCOUNTS, CLIENTS)
    )
    boundary_expr = "explode(array(version.since, version.until)) AS trans_date"
    boundaries = clients.selectExpr("key", boundary_expr).distinct()
    for versions, foreign_key in ((accounts, "client"), (cards, "account_num")):
        links = materialize(
            versions.selectExpr(
                "key AS owned", f"version.{foreign_key} AS key"
            ).distinct()
        )
        parent_boundaries = join_evenly(links, boundaries, "key", "inner").select(
            "owned", "trans_date"
        )
        boundaries = (
            versions.selectExpr("key", boundary_expr)
            .union(parent_boundaries)
            .distinct()
        )

    profile = Profile.stored(
        boundaries.selectExpr("key AS card_num", "key AS card_number", "trans_date"),
        ["trans_date"],
    )
    state = "if(card_since IS NULL, NULL, (account_num, valid_to, client_id, passport_num, passport_valid_to)) AS state"
    resolved = DimensionResolver(histories).resolve(
        profile.table, profile, with_terminal=False
    )
    states = materialize(
        resolved.selectExpr("card_number AS key", "trans_date AS since", state)
    )
    periods = _merge_consecutive_states(states, profile.row_count)
    return periods.selectExpr(
        "key AS card_number", "since AS held_from", "until AS held_until", "state.*"
    )


def _merge_consecutive_states(states: DataFrame, row_count: int) -> DataFrame:
    """Merge consecutive equal states per ``key`` into ``[since, until)`` intervals. A null ``state`` marks a gap."""
    order = KeyOrder(("key",), ("since",), sample_by=("key", "since"))
    changes = with_lead_lag(states, order, {"before": ("state", -1)}, row_count).filter(
        "state IS DISTINCT FROM before"
    )
    periods = with_lead_lag(changes, order, {"until": ("since", 1)}, row_count).filter(
        "state IS NOT NULL"
    )
    return periods.withColumn(
        "until", F.when(F.col("until") <= open_end(), F.col("until"))
    )


def build_change_log(history: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per attribute change between consecutive versions, with old and new values as strings."""

    def format_attribute(version_col: str, name: str) -> Column:
        value = F.col(f"{version_col}.{name}")
        return (
            format_timestamp(value)
            if history.schema[name].dataType == TimestampNTZType()
            else value
        )

    comparisons = [
        F.struct(
            F.lit(name).alias("attribute"),
            format_attribute("before", name).alias("old_value"),
            format_attribute("version", name).alias("new_value"),
            F.expr(f"before.{name} IS DISTINCT FROM version.{name} AS differs"),
        )
        for name in entity.attributes
    ]
    order = KeyOrder(
        ("key",), ("version",), sample_by=("key", "version"), nulls_last=False
    )
    versions = point_in_time.get_effective_versions(history, entity).distinct()
    return (
        with_lead_lag(versions, order, {"before": ("version", -1)}, history.count())
        .filter("before IS NOT NULL")
        .select(
            f"version.{entity.key}",
            F.expr("version.since AS changed_at"),
            F.inline(F.array(comparisons)),
        )
        .filter("differs")
        .drop("differs")
    )


def get_card_holders_as_of(
    histories: Mapping[Entity, DataFrame], as_of: datetime
) -> DataFrame:
    """Return each card active at ``as_of``, with the account and client versions effective at that time."""
    cards, accounts, clients = (
        point_in_time.get_versions_as_of(
            histories[entity], entity, timestamp_literal(as_of)
        )
        for entity in (CARDS, ACCOUNTS, CLIENTS)
    )
    card_count = histories[CARDS].count()
    active_cards = cards.selectExpr(
        "key AS card_number",
        "version.since AS card_since",
        "version.account_num AS key",
    )
    active_cards = join_evenly(
        active_cards, accounts, "key", row_count=card_count
    ).selectExpr(
        "card_number",
        "card_since",
        "version.account_num",
        "version.valid_to",
        "version.client AS key",
    )
    return join_evenly(active_cards, clients, "key", row_count=card_count).selectExpr(
        "* EXCEPT (key, version)",
        "version.client_id",
        "version.last_name",
        "version.passport_num",
        "version.phone",
    )


def count_daily_active_keys(
    histories: Mapping[Entity, DataFrame], first_day: date, last_day: date
) -> DataFrame:
    """Count the keys active at midnight per entity and day, and those added or removed since the previous day.

    Each key's active days are packed into bitmask words, so overlapping versions merge with a bitwise OR and
    are never exploded to one row per day. Bit 0 of each word holds the day before that word's date range.
    """
    base_date = first_day - DAY
    day_count = (last_day - first_day).days + 1
    word_offsets_expr = (
        f"explode(sequence(0, {day_count - 1}, {_DAYS_PER_WORD})) AS word"
    )

    def build_boundary_bit_sql(bound: str) -> str:
        bit_index = f"datediff(to_date(version.{bound} - INTERVAL 1 MICROSECOND), DATE '{base_date}') + 1 - word"
        return f"shiftleft(1L, least(greatest({bit_index}, 0), {_DAYS_PER_WORD + 1}))"

    def build_activity_bitmasks(history: DataFrame, entity: Entity) -> DataFrame:
        key_bitmasks = (
            point_in_time.get_effective_versions(history, entity)
            .selectExpr("*", word_offsets_expr)
            .groupBy("key", "word")
            .agg(
                F.expr(
                    f"bit_or({build_boundary_bit_sql('until')} - {build_boundary_bit_sql('since')}) AS bits"
                )
            )
        )
        zero_bitmasks = create_single_row_df(history.sparkSession).selectExpr(
            word_offsets_expr, "0L"
        )
        return (
            key_bitmasks.drop("key")
            .union(zero_bitmasks)
            .withColumn("entity", F.lit(entity.name))
        )

    return (
        union_all(
            build_activity_bitmasks(history, entity)
            for entity, history in histories.items()
        )
        .groupBy("entity", "word", "bits")
        .count()
        .selectExpr(
            "*",
            f"explode(sequence(1, least({_DAYS_PER_WORD}, {day_count} - word))) AS day",
        )
        .selectExpr(
            "*", "getbit(bits, day) AS today", "getbit(bits, day - 1) AS yesterday"
        )
        .groupBy(
            "entity", F.expr(f"date_add(DATE '{base_date}', word + day) AS as_of_dt")
        )
        .agg(
            F.expr("sum(count * today) AS in_force"),
            F.expr("sum(if(today > yesterday, count, 0)) AS entered"),
            F.expr("sum(if(today < yesterday, count, 0)) AS departed"),
        )
    )


def compare_loads(
    classic: DataFrame, corrected: DataFrame, source: DataFrame, entity: Entity
) -> DataFrame:
    """Count keys by their presence in ``source`` and their status in the classic and corrected loads.

    In order of precedence, a key is 'live' if it has a live version, 'deleted' if it has an open tombstone,
    'closed' if it has any version, and 'absent' otherwise.
    """
    status_rank = F.when(is_live(), 3).when(is_open(), 2).otherwise(1)
    status_labels = F.lit(["absent", "closed", "deleted", "live"])
    return (
        source.selectExpr(
            entity.key, "true AS in_source", "0 AS classic", "0 AS corrected"
        )
        .union(classic.select(entity.key, F.lit(False), status_rank, F.lit(0)))
        .union(corrected.select(entity.key, F.lit(False), F.lit(0), status_rank))
        .dropna(subset=entity.key)
        .groupBy(entity.key)
        .agg(
            F.max("in_source").alias("in_source"),
            F.get(status_labels, F.max("classic")).alias("classic"),
            F.get(status_labels, F.max("corrected")).alias("corrected"),
        )
        .groupBy(
            F.lit(entity.name).alias("entity"), "in_source", "classic", "corrected"
        )
        .agg(F.count("*").alias("key_count"))
    )


def find_shared_passports(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return passports ever held by more than one client. A single blacklist entry matches all of those clients."""
    identity = F.struct("last_name", "first_name", "patronymic", "date_of_birth")
    blacklisted_passports = blacklist.selectExpr(
        "passport_num", "true AS blacklisted"
    ).distinct()
    return (
        clients.filter("passport_num IS NOT NULL")
        .groupBy("passport_num")
        .agg(
            F.count_distinct("client_id").alias("clients"),
            F.count_distinct(F.when(is_live(), F.col("client_id"))).alias(
                "live_clients"
            ),
            F.count_distinct(identity).alias("identities"),
        )
        .filter("clients > 1")
        .join(blacklisted_passports, "passport_num", "left")
        .fillna(False, "blacklisted")
    )
