"""Tests for streaming job restarts, replayed micro-batches and late-arriving rows. All transactions are synthetic."""

from datetime import date
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from nightledger.model import TRANSACTIONS_TABLE
from nightledger.queries import streams, streams_sql
from nightledger.queries.snapshot import Snapshot
from nightledger.runtime import run_concurrently
from nightledger.sources.landing import (
    BLACKLIST_FEED,
    CLAIMED_FOLDER,
    TERMINAL_FEED,
    TRANSACTION_FEED,
)
from nightledger.sources.warehouse import Batch
from nightledger.streaming import alerts, ingest, live_report
from tests.comparing import assert_matches_sql, to_multiset
from tests.snapshots import write_snapshot
from tests.support import (
    days_read,
    make_fact_row,
    land,
    list_file_names,
    make_raw_row,
    make_valid_bank_tables,
)


@pytest.fixture
def snapshot(spark, tmp_path) -> Snapshot:
    facts = [
        make_fact_row("stored", "2024-02-26 23:50", "ann"),
        make_fact_row("old", "2024-01-10 12:00", "unknown"),
    ]
    return Snapshot(
        spark,
        write_snapshot(
            tmp_path / "snapshot",
            make_valid_bank_tables("ann") | {TRANSACTIONS_TABLE: facts},
        ),
    )


def land_transaction_file(zone, *rows: tuple) -> None:
    land(
        zone,
        TRANSACTION_FEED,
        f"transactions_{len(list_file_names(zone.folder))}.csv",
        rows,
    )


def test_crash_after_commit_does_not_duplicate_rows_or_archive_early(warehouse, zone):
    original_commit = Batch.commit

    def commit_and_crash(batch):
        original_commit(batch)
        raise OSError

    land_transaction_file(zone, make_raw_row("1", "2024-02-27 10:00:00", "ann"))
    with patch.object(Batch, "commit", commit_and_crash), pytest.raises(
        StreamingQueryException
    ):
        ingest.load_transactions(warehouse, zone)
    assert (
        len(list_file_names(f"{zone.folder}/{CLAIMED_FOLDER}/transactions")),
        list_file_names(zone.archive_folder),
    ) == (1, [])

    land_transaction_file(zone, make_raw_row("2", "2024-02-27 11:00:00", "ann"))
    for _ in range(2):
        ingest.load_transactions(warehouse, zone)
        assert to_multiset(
            warehouse.read(TRANSACTIONS_TABLE).select("tran_id")
        ) == to_multiset([("1",), ("2",)])
    assert list_file_names(zone.archive_folder) == [
        "transactions_0.csv.backup",
        "transactions_1.csv.backup",
    ]


def test_files_with_same_name_are_each_loaded_once_and_archived(warehouse, zone):
    for tran_ids in ("1", "23", ""):
        land(
            zone,
            TRANSACTION_FEED,
            "transactions_again.csv",
            [
                make_raw_row(tran_id, "2024-02-27 10:00:00", "ann")
                for tran_id in tran_ids
            ],
        )
        ingest.load_transactions(warehouse, zone)
    stored_df = warehouse.read(TRANSACTIONS_TABLE).select("tran_id", "file_name")
    assert to_multiset(stored_df) == to_multiset(
        [(tran_id, "transactions_again.csv") for tran_id in "123"]
    )
    assert zone.files(TRANSACTION_FEED) == []
    assert list_file_names(zone.archive_folder) == [
        f"transactions_again.csv{suffix}.backup" for suffix in (".1", ".2", "")
    ]


def test_late_arriving_row_retracts_city_hop_alert(snapshot, warehouse, zone):
    run_alerts = partial(
        alerts.city_hops,
        zone.stream(TRANSACTION_FEED),
        warehouse,
        snapshot.resolver(repeated_use=True),
    )
    assert run_alerts().isEmpty()
    land_transaction_file(
        zone,
        make_raw_row("1", "2024-02-27 23:50:00", "ann"),
        make_raw_row("3", "2024-02-28 00:20:00", "ann", "south"),
    )
    assert run_alerts().select("tran_id", "next_tran_id", "gap_seconds").collect() == [
        ("1", "3", 1800)
    ]
    land_transaction_file(
        zone, make_raw_row("2", "2024-02-28 00:05:00", "ann", "nowhere")
    )
    assert run_alerts().isEmpty()


def test_new_blacklist_entry_flags_earlier_transactions(snapshot, warehouse, zone):
    input_streams = zone.stream(TRANSACTION_FEED), zone.stream(BLACKLIST_FEED)
    run_alerts = partial(
        alerts.blacklist_matches,
        *input_streams,
        warehouse,
        snapshot.resolver(repeated_use=True),
    )
    land_transaction_file(zone, make_raw_row("1", "2024-02-27 10:00:00", "ann"))
    assert run_alerts().isEmpty()
    land(
        zone,
        BLACKLIST_FEED,
        "passport_blacklist_late.csv",
        [("2024-06-01 00:00:00", "passport-ann")] * 2,
    )
    assert run_alerts().select("tran_id", "listed_before").collect() == [("1", False)]
    land_transaction_file(zone, make_raw_row("2", "2024-07-01 10:00:00", "ann"))
    with days_read() as partitions_read:
        assert dict(run_alerts().select("tran_id", "listed_before").collect()) == {
            "1": False,
            "2": True,
        }
    assert not partitions_read[alerts.USES_TABLE]


def test_non_blacklisted_passports_are_filtered_out_before_blacklist_join(
    spark, tmp_path, warehouse, zone
):
    resolver = Snapshot(
        spark, write_snapshot(tmp_path / "bank", make_valid_bank_tables("ann", "bob"))
    ).resolver(repeated_use=True)
    land_transaction_file(
        zone,
        *[
            make_raw_row(card, "2024-02-27 10:00:00", card)
            for card in ("ann", "bob", "unknown")
        ]
        * 2,
    )
    land(zone, BLACKLIST_FEED, "passport_blacklist.csv", [("", "passport-ann")] * 2)
    with patch.object(alerts, "join_evenly", wraps=alerts.join_evenly) as join_spy:
        matches_df = alerts.blacklist_matches(
            *map(zone.stream, (TRANSACTION_FEED, BLACKLIST_FEED)), warehouse, resolver
        )
    assert matches_df.select("tran_id", "entry_dt").collect() == [("ann", None)]
    assert sum(call.args[0].count() for call in join_spy.call_args_list) == 1


def test_stale_terminal_snapshot_does_not_change_history(snapshot, zone):
    sync = partial(
        ingest.sync_terminals, zone.stream(TERMINAL_FEED), snapshot.warehouse()
    )
    land(zone, TERMINAL_FEED, "terminals_02032024.csv", [("north", "POS", "East", "3")])
    history = to_multiset(sync())
    land(
        zone, TERMINAL_FEED, "terminals_27022024.csv", [("south", "POS", "South", "2")]
    )
    assert to_multiset(sync()) == history


def test_live_report_adds_and_retracts_events_only_in_affected_partitions(
    snapshot, zone
):
    resolver = snapshot.resolver(blacklist=True, repeated_use=True)
    job_args = (
        zone.stream(TRANSACTION_FEED),
        snapshot.warehouse(),
        resolver,
        date(2024, 3, 2),
    )

    def collect_events(report_df) -> dict:
        return dict(report_df.select("tran_id", "rule").collect())

    initial_report_df = live_report.maintain_live_report(*job_args)
    assert collect_events(initial_report_df) == {"old": 2}
    land_transaction_file(
        zone, make_raw_row("away", "2024-02-27 00:10:00", "ann", "south")
    )
    assert collect_events(live_report.maintain_live_report(*job_args)) == {
        "old": 2,
        "stored": 3,
    }
    land_transaction_file(zone, make_raw_row("away", "2024-02-20 08:00:00", "unknown"))
    with days_read() as partitions_read:
        final_report_df = live_report.maintain_live_report(*job_args)
    assert partitions_read[live_report.RESOLVED_TABLE] == {
        "2024-02-20",
        "2024-02-26",
        "2024-02-27",
    }
    assert collect_events(final_report_df) == {"old": 2, "away": 2}
    assert set(initial_report_df.inputFiles()) < set(final_report_df.inputFiles())


def test_streams_handle_min_and_max_sentinel_timestamps(snapshot, zone):
    warehouse = snapshot.warehouse()
    transaction_stream = zone.stream(TRANSACTION_FEED)
    job_args = (
        transaction_stream,
        warehouse,
        snapshot.resolver(blacklist=True, repeated_use=True),
        date(2024, 3, 2),
    )
    for batch_prefix in "ab":
        timestamps = ("0001-01-01 00:00:00", "9999-12-31 23:59:59")
        land_transaction_file(
            zone,
            *[
                make_raw_row(
                    batch_prefix + timestamp, timestamp, "ann", result="REJECT"
                )
                for timestamp in timestamps
            ],
        )
        report_df = live_report.maintain_live_report(*job_args)
        reject_windows_df = alerts.reject_windows(transaction_stream, warehouse)
    assert (report_df.count(), reject_windows_df.count()) == (5, 4)


def test_results_are_independent_of_micro_batch_boundaries(spark, awkward_snapshot):
    def compare(query_name: str, num_batches: int) -> None:
        result_df = getattr(streams, query_name)(spark, awkward_snapshot, num_batches)
        assert_matches_sql(
            result_df, getattr(streams_sql, query_name.upper()), awkward_snapshot
        )

    run_concurrently(
        spark,
        *[
            partial(compare, name, num_batches=4)
            for name in vars(streams)
            if name.startswith("stream_")
        ],
    )
