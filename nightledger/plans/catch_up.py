"""Corrected catch-up job: load all pending files into consistent histories and report each event exactly once."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from nightledger.model import BANK_ENTITIES, ENTITIES, EVENTS_TABLE, TRANSACTIONS_TABLE
from nightledger.operators import events, recheck
from nightledger.operators.resolve import DimensionResolver
from nightledger.operators.transactions import profile_transactions
from nightledger.plans import loads
from nightledger.runtime import run_concurrently, union_all
from nightledger.sources.bank import BankSource
from nightledger.sources.landing import (
    BLACKLIST_FEED,
    FEEDS,
    TERMINAL_FEED,
    TRANSACTION_FEED,
    LandingZone,
)
from nightledger.sources.warehouse import Batch, Warehouse

logger = logging.getLogger(__name__)

# Metadata key for the last commit number at which every hit in the fact table had been reported.
CATCH_UP_METADATA_KEY = "caught_up_with"


def run_catch_up(
    warehouse: Warehouse, landing_zone: LandingZone, bank: BankSource
) -> DataFrame | None:
    """Load all pending files in one commit and return the new events, or None if no dated terminal list is pending.

    The business date is the latest terminal list date seen so far. Restarting an interrupted run produces the same
    tables as an uninterrupted run. Consecutive runs are incremental and classify only the facts the load can affect.
    The first run, and any run after another job's commit, classifies all facts.
    """
    loads.recover_last_commit(warehouse, landing_zone)
    files = {feed: landing_zone.files(feed) for feed in FEEDS}
    pending_dates = [file.day for file in files[TERMINAL_FEED] if file.day]
    if not pending_dates:
        return None

    batch = warehouse.begin()
    snapshot = warehouse.begin()
    business_date = max(pending_dates[-1], loads.get_latest_terminal_list_date(batch))
    logger.info(
        "Catching up on the nights from %s to %s", pending_dates[0], business_date
    )
    inserted_df, blacklist, *_ = run_concurrently(
        warehouse.spark,
        lambda: loads.merge_transactions(
            batch, landing_zone.read(TRANSACTION_FEED, files[TRANSACTION_FEED])
        ),
        lambda: loads.merge_blacklist(
            batch, landing_zone.read(BLACKLIST_FEED, files[BLACKLIST_FEED])
        ),
        *[
            partial(loads.sync_history, batch, bank, entity, business_date)
            for entity in BANK_ENTITIES
        ],
        lambda: loads.sync_terminals(
            batch, landing_zone.read(TERMINAL_FEED, files[TERMINAL_FEED]), pending_dates
        ),
    )

    def report_new_events() -> DataFrame:
        resolver = DimensionResolver(
            loads.histories(batch), blacklist, repeated_use=True
        )
        hits = loads.stage_unreported_hits(
            batch,
            _find_candidate_hits(batch, snapshot, inserted_df, resolver, business_date),
        )
        appended_events = loads.append_events(
            batch,
            events.describe_hits(hits, resolver, profile_transactions(hits)),
            business_date,
        )
        loads.export_report(batch, EVENTS_TABLE)
        return appended_events

    new_events, _ = run_concurrently(
        warehouse.spark,
        report_new_events,
        lambda: loads.advance_watermarks_from_staging(batch, ENTITIES),
    )
    batch.notes[CATCH_UP_METADATA_KEY] = batch.number
    loads.commit_and_archive(
        batch, landing_zone, [file for feed in FEEDS for file in files[feed]]
    )
    return new_events


def _find_candidate_hits(
    batch: Batch,
    snapshot: Batch,
    inserted_df: DataFrame,
    resolver: DimensionResolver,
    business_date: date,
) -> DataFrame:
    """Return a superset of the hits that ``batch`` and its inserted facts add to the pre-load ``snapshot``."""
    facts = batch.read(TRANSACTIONS_TABLE)
    if snapshot.notes.get(CATCH_UP_METADATA_KEY) != batch.number - 1:
        return events.fraud_hits(facts, resolver, business_date)

    previous_date = loads.get_latest_terminal_list_date(snapshot)
    change_times = union_all(
        loads.get_staged_change_times(batch, entity) for entity in BANK_ENTITIES
    )
    newly_blacklisted_df = batch.read(loads.PASSPORTS_TABLE).join(
        snapshot.read(loads.PASSPORTS_TABLE), "passport_num", "left_anti"
    )
    affected_days, invalidated_cards = run_concurrently(
        batch.spark,
        lambda: recheck.TouchedDays.of(inserted_df, change_times, previous_date),
        lambda: recheck.find_lapsed_cards(
            loads.histories(batch), newly_blacklisted_df, previous_date, business_date
        ),
    )
    return recheck.find_changed_hits(
        facts, affected_days, invalidated_cards, resolver, business_date
    )
