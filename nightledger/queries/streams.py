"""Streaming jobs run against the snapshot's files, which arrive in ``waves`` batches with a job restart after each."""

import math
from collections.abc import Iterator
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightledger.model import TRANSACTION_COLUMNS, TRANSACTIONS_TABLE
from nightledger.queries.snapshot import (
    CARDHOLDER_ENTITIES,
    CURRENT_BUSINESS_DATE,
    Snapshot,
    with_end_as_date,
)
from nightledger.sources.landing import (
    BLACKLIST_FEED,
    TERMINAL_FEED,
    TRANSACTION_FEED,
    Feed,
    LandingZone,
)
from nightledger.sources.replay import FileReplayer
from nightledger.streaming import alerts, ingest, live_report

WAVES = 2

# Jobs that accept any input stream receive UTF-8 records, which preserves every captured character.
_CAPTURED = replace(TRANSACTION_FEED, encoding="UTF-8")


def stream_load_transactions(
    spark: SparkSession, folder: str, waves: int = WAVES
) -> DataFrame:
    """Load transaction files into an empty fact table as they arrive, archive them, and return the table."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.empty_warehouse()
    for zone in _land_in_batches(snapshot, waves, TRANSACTION_FEED):
        ingest.load_transactions(warehouse, zone)
    return warehouse.read(TRANSACTIONS_TABLE).select(
        *TRANSACTION_COLUMNS, "file_name", "batch_dt"
    )


def stream_dedup_transactions(
    spark: SparkSession, folder: str, waves: int = WAVES
) -> DataFrame:
    """Deduplicate the transaction stream against earlier rows and the existing fact table."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    for zone in _land_in_batches(snapshot, waves, _CAPTURED):
        deduplicated_df = ingest.deduplicate_stream(zone.stream(_CAPTURED), warehouse)
    return deduplicated_df


def stream_terminal_history(
    spark: SparkSession, folder: str, waves: int = WAVES
) -> DataFrame:
    """Apply the corrected load to nightly terminal lists as they arrive and return the terminal history."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    for zone in _land_in_batches(snapshot, waves, TERMINAL_FEED):
        history_df = ingest.sync_terminals(zone.stream(TERMINAL_FEED), warehouse)
    return with_end_as_date(history_df)


def stream_document_alerts(
    spark: SparkSession, folder: str, waves: int = WAVES
) -> DataFrame:
    """Generate passport and contract alerts for incoming transactions."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.empty_warehouse()
    resolver = snapshot.resolver(CARDHOLDER_ENTITIES, blacklist=True, repeated_use=True)
    for zone in _land_in_batches(snapshot, waves, _CAPTURED):
        alerts_df = alerts.document_alerts(zone.stream(_CAPTURED), warehouse, resolver)
    return alerts_df


def stream_city_hops(spark: SparkSession, folder: str, waves: int = WAVES) -> DataFrame:
    """Detect city hops in the stream, including those whose two transactions arrive in different batches."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.empty_warehouse()
    resolver = snapshot.resolver(repeated_use=True)
    for zone in _land_in_batches(snapshot, waves, _CAPTURED):
        city_hops_df = alerts.city_hops(zone.stream(_CAPTURED), warehouse, resolver)
    return city_hops_df


def stream_amount_probes(
    spark: SparkSession, folder: str, waves: int = WAVES
) -> DataFrame:
    """Detect amount probes in the stream, including those whose three attempts arrive in different batches."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.empty_warehouse()
    resolver = snapshot.resolver(CARDHOLDER_ENTITIES, repeated_use=True)
    for zone in _land_in_batches(snapshot, waves, _CAPTURED):
        amount_probes_df = alerts.amount_probes(
            zone.stream(_CAPTURED), warehouse, resolver
        )
    return amount_probes_df


def stream_reject_windows(
    spark: SparkSession, folder: str, waves: int = WAVES
) -> DataFrame:
    """Return the 20-minute sliding windows in which a terminal has a burst of rejected transactions."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.empty_warehouse()
    for zone in _land_in_batches(snapshot, waves, _CAPTURED):
        reject_windows_df = alerts.reject_windows(zone.stream(_CAPTURED), warehouse)
    return reject_windows_df


def stream_blacklist_matches(
    spark: SparkSession, folder: str, waves: int = WAVES
) -> DataFrame:
    """Return matches between the transaction and blacklist streams, regardless of which side arrives first."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.empty_warehouse()
    resolver = snapshot.resolver(CARDHOLDER_ENTITIES, repeated_use=True)
    for zone in _land_in_batches(snapshot, waves, _CAPTURED, BLACKLIST_FEED):
        matches_df = alerts.blacklist_matches(
            zone.stream(_CAPTURED), zone.stream(BLACKLIST_FEED), warehouse, resolver
        )
    return matches_df


def stream_fraud_report(
    spark: SparkSession,
    folder: str,
    waves: int = WAVES,
    business_date: date = CURRENT_BUSINESS_DATE,
) -> DataFrame:
    """Return the corrected fraud report over stored and incoming transactions, updated after each batch."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    resolver = snapshot.resolver(blacklist=True, repeated_use=True)
    for zone in _land_in_batches(snapshot, waves, _CAPTURED):
        report_df = live_report.maintain_live_report(
            zone.stream(_CAPTURED), warehouse, resolver, business_date
        )
    return report_df


def _land_in_batches(
    snapshot: Snapshot, waves: int, *feeds: Feed
) -> Iterator[LandingZone]:
    """Land files in ``waves`` batches, oldest first, yielding the landing zone after each batch."""
    if waves < 1:
        raise ValueError("The files must land in at least one wave.")
    zone = snapshot.landing_zone()
    replayers = [FileReplayer(snapshot.records(feed), feed, zone) for feed in feeds]
    for remaining_batches in range(waves, 0, -1):
        for replayer in replayers:
            pending_files = replayer.waiting()
            replayer.land(
                pending_files[: math.ceil(len(pending_files) / remaining_batches)]
            )
        yield zone
