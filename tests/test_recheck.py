"""Tests comparing incremental catch-up runs with a full reclassification. Bank data and transactions are synthetic."""

from datetime import date
from unittest.mock import patch

from nightledger.model import EVENTS_TABLE, TRANSACTIONS_TABLE
from nightledger.operators import events, recheck
from nightledger.operators.resolve import DimensionResolver
from nightledger.plans import catch_up, loads
from nightledger.queries.snapshot import Snapshot
from nightledger.runtime import create_empty_df, run_concurrently
from nightledger.sources.bank import ParquetBankSource
from nightledger.sources.landing import BLACKLIST_FEED, TERMINAL_FEED, TRANSACTION_FEED
from tests.comparing import to_multiset
from tests.snapshots import OPEN_END_DATETIME, write_snapshot
from tests.support import (
    PAST_DATETIME,
    parse_datetime,
    make_fact_row,
    land,
    make_raw_row,
    make_valid_bank_tables,
    table,
)

CLIENT_NAMES = ("quiet", "listed", "expiring", "ending", "late", "changed", "twice")
TERMINALS = [("north", "POS", "North", "1"), ("south", "POS", "South", "2")]


def test_incremental_run_finds_all_new_events_without_reclassifying_unaffected_facts(
    spark, tmp_path, zone
):
    tables = make_valid_bank_tables(*CLIENT_NAMES)
    expiry_date = parse_datetime("2024-02-28")
    tables["dim_clients_hist"][2] = (
        "expiring",
        "Ли",
        "Ия",
        None,
        None,
        "old",
        expiry_date,
        "+0",
        PAST_DATETIME,
        OPEN_END_DATETIME,
        "N",
    )
    tables["dim_accounts_hist"][3] = (
        "account-ending",
        expiry_date,
        "ending",
        PAST_DATETIME,
        OPEN_END_DATETIME,
        "N",
    )
    tables[TRANSACTIONS_TABLE] = [
        *(make_fact_row(name, "2024-01-05 12:00", name) for name in CLIENT_NAMES[:4]),
        make_fact_row("late", "2024-01-10 23:50", "late"),
        make_fact_row("changed", "2024-02-20 12:00", "changed"),
        make_fact_row("twice", "2024-01-07 12:00", "twice"),
        make_fact_row("twice", "2024-01-11 12:00", "unknown card"),
    ]
    snapshot = Snapshot(spark, write_snapshot(tmp_path / "first", tables))
    warehouse = snapshot.warehouse()
    land(zone, TERMINAL_FEED, "terminals_27022024.csv", TERMINALS)
    assert catch_up.run_catch_up(warehouse, zone, snapshot.bank).isEmpty()

    tables["bank_accounts"][5] = (
        "account-changed",
        None,
        "changed",
        PAST_DATETIME,
        parse_datetime("2024-02-19"),
    )
    bank = ParquetBankSource(write_snapshot(tmp_path / "second", tables))
    incoming_rows = [
        make_raw_row("hop", "2024-01-11 00:10:00", "late", "south"),
        make_raw_row("timeless", "", "quiet"),
    ]
    land(zone, TERMINAL_FEED, "terminals_01032024.csv", TERMINALS)
    land(zone, TRANSACTION_FEED, "transactions_01032024.csv", incoming_rows)
    land(
        zone,
        BLACKLIST_FEED,
        "passport_blacklist_01032024.csv",
        [("", "passport-listed")],
    )
    with patch.object(events, "fraud_hits", wraps=events.fraud_hits) as fraud_hits_spy:
        report_df = catch_up.run_catch_up(warehouse, zone, bank).select(
            "tran_id", "rule"
        )
    expected = {
        "listed": 1,
        "expiring": 1,
        "ending": 2,
        "changed": 2,
        "timeless": 2,
        "late": 3,
    }
    assert to_multiset(report_df) == to_multiset(list(expected.items()))
    assert ("quiet",) not in to_multiset(
        fraud_hits_spy.call_args.args[0].select("tran_id")
    )

    with warehouse.begin() as external_batch:
        external_batch.append(
            TRANSACTIONS_TABLE,
            table(
                spark, TRANSACTIONS_TABLE, [make_fact_row("other", "2023-06-01", "?")]
            ),
        )
    land(zone, TERMINAL_FEED, "terminals_02032024.csv", TERMINALS)
    catch_up.run_catch_up(warehouse, zone, bank)
    assert to_multiset(
        warehouse.read(EVENTS_TABLE).select("tran_id", "rule")
    ) == to_multiset([*expected.items(), ("other", 2)])


def test_changed_hits_are_subset_of_full_results_and_include_all_new_hits(
    spark, sample_snapshot
):
    snapshot = Snapshot(spark, sample_snapshot)
    previous_date = date(2024, 2, 10)
    current_date = date(2024, 3, 2)
    batch = snapshot.warehouse().begin()
    histories = loads.histories(batch)
    previous_facts_df = batch.read(TRANSACTIONS_TABLE)
    landing_df = snapshot.landed(TRANSACTION_FEED).filter(
        "left(trans_date, 10) IN ('2024-02-24', '2024-02-27')"
    )
    new_facts_df = loads.merge_transactions(batch, landing_df)
    previous_blacklist_df = snapshot.blacklist.filter("batch_dt = '2024-02-27'")
    facts_df = batch.read(TRANSACTIONS_TABLE)

    affected_days = recheck.TouchedDays.of(
        new_facts_df, create_empty_df(spark, "change_dt timestamp_ntz"), current_date
    )
    lapsed_cards = recheck.find_lapsed_cards(
        histories,
        snapshot.blacklist.join(previous_blacklist_df, "passport_num", "anti"),
        previous_date,
        current_date,
    )
    previous_hits, current_hits, changed_hits = run_concurrently(
        spark,
        lambda: to_multiset(
            events.fraud_hits(
                previous_facts_df,
                DimensionResolver(histories, previous_blacklist_df),
                previous_date,
            )
        ),
        lambda: to_multiset(
            events.fraud_hits(
                facts_df, DimensionResolver(histories, snapshot.blacklist), current_date
            )
        ),
        lambda: to_multiset(
            recheck.find_changed_hits(
                facts_df,
                affected_days,
                lapsed_cards,
                DimensionResolver(histories, snapshot.blacklist),
                current_date,
            )
        ),
    )
    assert current_hits - previous_hits <= changed_hits < current_hits
    assert {rule for *_, rule in current_hits - previous_hits} >= {1, 2, 3}
