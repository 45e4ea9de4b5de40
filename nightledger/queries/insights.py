"""Analytical queries for fraud investigation and business reporting."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from nightledger.analytics import business, investigation, networks, patterns
from nightledger.model import ACCOUNTS, BANK_ENTITIES, CLIENTS, TERMINALS
from nightledger.operators import rules
from nightledger.operators.transactions import deduplicate_transactions
from nightledger.queries.snapshot import (
    CARDHOLDER_ENTITIES,
    LAST_LOADED_DATE,
    CURRENT_BUSINESS_DATE,
    Snapshot,
)


def fraud_daily_summary(
    spark: SparkSession, folder: str, business_date: date = LAST_LOADED_DATE
) -> DataFrame:
    """Aggregate the corrected report by report date and rule, with subtotals and a grand total."""
    return investigation.build_daily_summary(
        Snapshot(spark, folder).classified(business_date)
    )


def fraud_top_clients(
    spark: SparkSession,
    folder: str,
    business_date: date = LAST_LOADED_DATE,
    places: int = 20,
) -> DataFrame:
    """Return the clients with the most fraud events for each rule."""
    return investigation.get_top_clients(
        Snapshot(spark, folder).classified(business_date), places
    )


def fraud_terminal_rates(
    spark: SparkSession, folder: str, business_date: date = LAST_LOADED_DATE
) -> DataFrame:
    """Compare each terminal's rate of reported transactions with the bank-wide rate."""
    return investigation.compute_terminal_event_rates(
        Snapshot(spark, folder).classified(business_date)
    )


def fraud_cases(
    spark: SparkSession, folder: str, business_date: date = LAST_LOADED_DATE
) -> DataFrame:
    """Group each client's events into cases, so that a burst of alerts is investigated once."""
    return investigation.group_events_into_cases(
        Snapshot(spark, folder).classified(business_date)
    )


def amount_probe_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Find complete amount-probing sequences of any length, including those that never succeed."""
    snapshot = Snapshot(spark, folder)
    return patterns.find_probe_chains(
        snapshot.resolved(CARDHOLDER_ENTITIES), snapshot.profile.row_count
    )


def cities_within_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions followed within an hour by any transaction from the same client in a different city."""
    snapshot = Snapshot(spark, folder)
    return patterns.find_multi_city_transactions(
        snapshot.resolved(), snapshot.profile.row_count
    )


def city_hop_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate city hops by route, to distinguish trips between nearby cities from impossible travel."""
    return patterns.aggregate_hop_routes(
        rules.city_hops(Snapshot(spark, folder).neighboured(rules.LEAD_OFFSETS))
    )


def card_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction with its card's recent transaction velocity."""
    facts = Snapshot(spark, folder).facts
    return patterns.compute_card_velocity(
        deduplicate_transactions(facts), facts.count()
    )


def daily_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return daily turnover by city and terminal type, both as of the transaction time."""
    snapshot = Snapshot(spark, folder)
    return snapshot.store(
        "daily_turnover",
        business.aggregate_daily_turnover(snapshot.resolved([TERMINALS])),
    )


def blacklist_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the spend for each blacklisted passport before and after it was blacklisted."""
    return business.compute_blacklist_exposure(
        Snapshot(spark, folder).resolved(CARDHOLDER_ENTITIES, blacklist=True)
    )


def expiry_outlook(
    spark: SparkSession,
    folder: str,
    business_date: date = CURRENT_BUSINESS_DATE,
    days: int = 30,
) -> DataFrame:
    """Find passports and contracts that will soon expire and trigger fraud rules, with the affected card activity."""
    snapshot = Snapshot(spark, folder)
    bank_tables = {
        entity: snapshot.bank.read(spark, entity) for entity in BANK_ENTITIES
    }
    return business.find_upcoming_expirations(
        bank_tables,
        deduplicate_transactions(snapshot.facts),
        business_date,
        timedelta(days=days),
    )


def linked_client_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group clients linked by shared passports or phone numbers, to detect fraud rings and duplicate identities."""
    snapshot = Snapshot(spark, folder)
    return networks.find_linked_client_groups(
        snapshot.table(CLIENTS.history_table), snapshot.blacklist
    )


def blacklist_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the graph distance from each connected client to the holder of a blacklisted passport."""
    snapshot = Snapshot(spark, folder)
    clients, accounts = snapshot.histories((CLIENTS, ACCOUNTS)).values()
    return networks.compute_blacklist_distance(clients, accounts, snapshot.blacklist)


def terminal_risk_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate risk from cards with confirmed fraud across all cards and terminals."""
    return networks.propagate_risk(Snapshot(spark, folder).facts)


def compromised_terminals(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Check each terminal for an unusually high number of cards with fraud soon after being used there."""
    return networks.find_compromised_terminals(Snapshot(spark, folder).facts, days)
