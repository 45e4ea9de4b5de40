"""Incremental reclassification of only the facts that a load may have affected.

A load can change a result in three ways. A new transaction changes the neighbours of adjacent transactions. A new
dimension version changes point-in-time lookups from its start onwards. A lapsed passport or contract turns all its
earlier transactions into hits, regardless of age. The first two cases are tracked by day, the third by card.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.text import card_number
from nightledger.functions.times import timestamp_literal
from nightledger.model import ACCOUNTS, CARDS, CLIENTS, Entity
from nightledger.operators import events, rules
from nightledger.operators.changed_spans import MAX_RULE_WINDOW
from nightledger.operators.resolve import DimensionResolver
from nightledger.operators.sieve import BloomFilter
from nightledger.operators.skew import Lookup
from nightledger.operators.transactions import prefilter_by_ids
from nightledger.runtime import materialize


@dataclass(frozen=True)
class TouchedDays:
    """Affected epoch days: those in ``with_arrivals`` (None for null timestamps) and all from ``changed_from`` on."""

    with_arrivals: list[int | None]
    changed_from: int

    @classmethod
    def of(
        cls, new_facts: DataFrame, change_times: DataFrame, last_date: date
    ) -> "TouchedDays":
        """Find the affected days, assuming no history changed before the minimum of ``last_date`` and ``change_dt``."""
        earliest = change_times.agg(
            _day(F.least(F.min("change_dt"), timestamp_literal(last_date)))
        )
        return cls(
            [
                day
                for (day,) in new_facts.select(_day("trans_date")).distinct().collect()
            ],
            earliest.first()[0],
        )

    def within(self, margin: timedelta) -> Column:
        """Match transactions on or within ``margin`` of an affected day. ``margin`` must be under half a day."""
        timestamp = F.col("trans_date")
        days = [day for day in self.with_arrivals if day is not None]
        start_day = _day(timestamp - margin)
        end_day = _day(timestamp + margin)
        is_affected = (
            start_day.isin(days) | end_day.isin(days) | (end_day >= self.changed_from)
        )
        return F.when(timestamp.isNull(), None in self.with_arrivals).otherwise(
            is_affected
        )


def find_lapsed_cards(
    histories: Mapping[Entity, DataFrame],
    newly_blacklisted: DataFrame,
    last_date: date,
    business_date: date,
) -> DataFrame:
    """Return each ``card_number`` ever linked to a passport or contract that has lapsed since ``last_date``.

    Lapsed means expired, or with a ``passport_num`` in ``newly_blacklisted``. The result may include false positives.
    """
    clients, accounts, cards = (
        histories[entity] for entity in (CLIENTS, ACCOUNTS, CARDS)
    )
    previous_ts = timestamp_literal(last_date)
    current_ts = timestamp_literal(business_date)
    expired_clients = clients.filter(
        rules.is_passport_expired(current_ts) & ~rules.is_passport_expired(previous_ts)
    )
    lapsed_clients = expired_clients.union(
        _sieve(newly_blacklisted, "passport_num").passing(clients, "passport_num")
    )
    expired_accounts = accounts.filter(
        rules.is_contract_hit(current_ts) & ~rules.is_contract_hit(previous_ts)
    )
    lapsed_accounts = expired_accounts.union(
        _sieve(lapsed_clients, "client_id").passing(accounts, "client")
    )
    return (
        _sieve(lapsed_accounts, "account_num")
        .passing(cards, "account_num")
        .select(card_number().alias("card_number"))
    )


def find_changed_hits(
    facts: DataFrame,
    days: TouchedDays,
    lapsed_cards: DataFrame,
    resolver: DimensionResolver,
    business_date: date,
) -> DataFrame:
    """Return the ``events.fraud_hits`` that may be new: all near ``days``, plus document hits for ``lapsed_cards``.

    Other facts are scanned but not shuffled or resolved. Rows are fetched by id because the row that deduplication
    keeps for an id may fall on a different day.
    """
    in_context = days.within(2 * MAX_RULE_WINDOW)
    lapsed_facts = _sieve(lapsed_cards, "card_number").passing(
        facts.filter(~in_context), card_number()
    )
    ids = Lookup.stored(
        facts.filter(in_context).union(lapsed_facts).select("tran_id").dropna(),
        "tran_id",
    )
    hits = events.fraud_hits(
        materialize(prefilter_by_ids(facts, ids)), resolver, business_date
    )
    return hits.filter(
        days.within(MAX_RULE_WINDOW)
        | F.col("rule").isin(rules.PASSPORT_RULE, rules.CONTRACT_RULE)
    )


def _sieve(df: DataFrame, key: str) -> BloomFilter:
    keys = materialize(df.select(key).dropna())
    return BloomFilter(keys, keys.count())


def _day(timestamp: Column | str) -> Column:
    return F.unix_date(F.to_date(timestamp))
