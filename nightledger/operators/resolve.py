"""Enrich transactions with point-in-time terminal, card, account and client attributes."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.text import card_number
from nightledger.limits import TASK_ROWS
from nightledger.model import ACCOUNTS, CARDS, CLIENTS, TERMINALS, Entity
from nightledger.operators.blacklist import with_blacklisted
from nightledger.operators.point_in_time import join_periods, build_timelines
from nightledger.operators.skew import Lookup, Profile
from nightledger.operators.transactions import (
    deduplicate_stored_transactions,
    deduplicate_transactions,
)
from nightledger.runtime import materialize, run_concurrently

# Join key for each dimension, in join order. Each joined version is a struct column named after its entity.
_LINKS = {
    TERMINALS: "terminal",
    CARDS: "card_number",
    ACCOUNTS: "cards.account_num",
    CLIENTS: "accounts.client",
}
# The same join keys after the structs are flattened.
_STORED_LINKS = _LINKS | {ACCOUNTS: "_account", CLIENTS: "_client"}
_CHAINS = ((TERMINALS,), (CARDS, ACCOUNTS, CLIENTS))

# Columns added by each dimension. All of them, including the key, are null if no version is valid at the time.
_COLUMNS = {
    TERMINALS: (
        "terminals.terminal_id",
        "terminals.terminal_type",
        "terminals.terminal_city",
    ),
    CARDS: ("cards.since AS card_since",),
    ACCOUNTS: ("accounts.account_num", "accounts.valid_to"),
    CLIENTS: tuple(f"clients.{name}" for name in CLIENTS.columns),
}
# Descriptive client columns. No rule depends on them, and they account for most of a materialized chain's size.
PERSONAL_DETAILS = ("last_name", "first_name", "patronymic", "date_of_birth", "phone")


class DimensionResolver:
    """Joins transactions to dimension histories without dropping or duplicating rows.

    Pass only the required histories; accounts depend on cards, and clients depend on accounts. If a
    ``blacklist`` is given, the output also shows whether the client's passport is ``blacklisted`` and when it
    was first listed (``listed_at``). Columns in ``left_out`` are still used to choose between versions, but are
    neither materialized nor included in the output.

    For large inputs, or with ``repeated_use``, cards, accounts and clients are pre-joined into a materialized
    chain, so transactions need only one join for all three. Otherwise the dimensions are joined sequentially.
    A chain stops at a skewed key (one with very many versions). Skewed keys get separate chains, which are
    usually small enough to broadcast, so they do not require materializing, sorting or shuffling transactions.
    """

    def __init__(
        self,
        histories: Mapping[Entity, DataFrame],
        blacklist: DataFrame | None = None,
        repeated_use: bool = False,
        left_out: Sequence[str] = (),
    ):
        self._timelines = build_timelines(
            {entity: histories[entity] for entity in _LINKS if entity in histories}
        )
        self._blacklist = blacklist
        self._repeated_use = repeated_use
        self._left_out = left_out

    def resolve(
        self, transactions: DataFrame, profile: Profile, with_terminal: bool = True
    ) -> DataFrame:
        """Add ``card_number`` and the dimension columns valid at transaction time to ``transactions``.

        ``profile`` describes the stored table the transactions were read from.
        """
        df = transactions.withColumn("card_number", card_number())
        entities = [
            entity
            for entity in self._timelines
            if with_terminal or entity is not TERMINALS
        ]
        if not (self._repeated_use or profile.is_large or self._with_long_keys):
            for entity in entities:
                timeline = self._timelines[entity]
                periods = Lookup(timeline.periods(), "_key", 2 * timeline.version_count)
                df = join_periods(df, _LINKS[entity], periods, profile)
            return self._unpacked(df, entities, profile.row_count)

        for entity, periods in self._stored_chains.items():
            if entity in entities:
                df = join_periods(df, _LINKS[entity], periods, profile)
        for entity, levels in self._stored_long_chains.items():
            if entity in entities:
                df = _resolve_skewed_keys(df, _STORED_LINKS[entity], levels, profile)
        df = df.drop(_STORED_LINKS[ACCOUNTS], _STORED_LINKS[CLIENTS])
        return df if self._blacklist is None else df.fillna(False, "blacklisted")

    def resolve_distinct(self, stored: DataFrame, profile: Profile) -> DataFrame:
        """Deduplicate and enrich the transactions in a ``stored`` table.

        If the histories are too large to broadcast, the join's shuffle replaces the shuffle by transaction id.
        """
        needs_shuffle = profile.is_large and not all(
            periods.is_small for periods in self._stored_chains.values()
        )
        return self.resolve(
            (
                deduplicate_stored_transactions(stored)
                if needs_shuffle
                else deduplicate_transactions(stored)
            ),
            profile,
        )

    @cached_property
    def _with_long_keys(self) -> list[Entity]:
        return [
            entity
            for entity, timeline in self._timelines.items()
            if timeline.has_long_keys
        ]

    @cached_property
    def _stored_chains(self) -> dict[Entity, Lookup]:
        """Materialized validity periods for terminals and cardholders, keyed by each chain's root entity."""
        root_entities = [chain[0] for chain in _CHAINS if chain[0] in self._timelines]
        return self._for_each(
            root_entities,
            lambda entity: self._store_chain(entity, self._timelines[entity].periods()),
        )

    @cached_property
    def _stored_long_chains(self) -> dict[Entity, list[Lookup]]:
        """Page index levels followed by the pre-joined chain, for each entity with skewed keys."""

        def materialize_levels(entity: Entity) -> list[Lookup]:
            *index_levels, periods = self._timelines[entity].paged_periods()
            return [
                *(Lookup.stored(level, "_key") for level in index_levels),
                self._store_chain(entity, periods),
            ]

        return self._for_each(self._with_long_keys, materialize_levels)

    def _for_each[Stored](
        self, entities: list[Entity], store_fn: Callable[[Entity], Stored]
    ) -> dict[Entity, Stored]:
        spark = next(iter(self._timelines.values())).versions.sparkSession
        return dict(
            zip(
                entities,
                run_concurrently(
                    spark, *[partial(store_fn, entity) for entity in entities]
                ),
                strict=True,
            )
        )

    def _store_chain(self, first: Entity, periods: DataFrame) -> Lookup:
        """Join ``periods`` to downstream dimensions, splitting at each version change, and materialize the result."""
        (full_chain,) = (chain for chain in _CHAINS if first in chain)
        downstream = [
            entity
            for entity in full_chain[full_chain.index(first) + 1 :]
            if entity in self._timelines
        ]
        row_count = self._timelines[first].version_count
        for entity in downstream:
            periods = self._timelines[entity].extend(periods, _LINKS[entity], row_count)
            if entity in self._with_long_keys:
                periods = periods.withColumn(
                    _STORED_LINKS[entity], F.col(_LINKS[entity])
                )
        return Lookup.stored(
            self._unpacked(periods, [first, *downstream], row_count), "_key"
        )

    def _unpacked(
        self, rows: DataFrame, entities: list[Entity], row_count: int
    ) -> DataFrame:
        """Flatten the struct columns of ``entities`` and check the client's passport against the blacklist.

        Large inputs are materialized first so that detecting hot passport keys does not recompute the upstream join.
        """
        columns = [column for entity in entities for column in _COLUMNS[entity]]
        flat_df = rows.selectExpr("*", *columns).drop(
            *[entity.name for entity in entities], *self._left_out
        )
        if self._blacklist is None or CLIENTS not in entities:
            return flat_df
        if row_count > TASK_ROWS.of(flat_df):
            flat_df = materialize(flat_df, "zstd")
        return with_blacklisted(flat_df, self._blacklist, row_count)


def _resolve_skewed_keys(
    rows: DataFrame, join_key: str, levels: list[Lookup], profile: Profile
) -> DataFrame:
    """Fill in dimension columns for rows with a skewed ``join_key``. Other rows match no page and are unchanged."""
    *index_levels, periods = levels
    fill_columns = [name for name in periods.rows.columns if name in rows.columns]
    renamed_df = periods.rows.withColumnsRenamed(
        {name: f"_long_{name}" for name in fill_columns}
    )
    joined_df = rows.withColumn("_page", F.col(join_key))
    for level in (*index_levels, replace(periods, rows=renamed_df)):
        left_df = joined_df.withColumnRenamed("_page", "_asked")
        joined_df = join_periods(
            left_df,
            "_asked",
            level,
            Profile(left_df, ["trans_date"], profile.row_count),
        ).drop("_asked")
    return joined_df.withColumns(
        {name: F.coalesce(f"_long_{name}", name) for name in fill_columns}
    ).select(*rows.columns)
