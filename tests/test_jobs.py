"""End-to-end tests for job output, archiving and failure recovery. The input files and their errors are synthetic."""

from collections import Counter
from datetime import date
from functools import partial
from unittest.mock import patch

import pytest

from nightledger.cli import main
from nightledger.model import (
    ENTITIES,
    EVENTS_TABLE,
    WATERMARKS_TABLE,
    REPORT_TABLE,
    TRANSACTIONS_TABLE,
)
from nightledger.operators import events
from nightledger.operators.rules import EVENT_TYPES
from nightledger.plans import catch_up, incremental_report, loads
from nightledger.queries.snapshot import Snapshot
from nightledger.runtime import run_concurrently
from nightledger.sources.landing import BLACKLIST_FEED, TERMINAL_FEED, TRANSACTION_FEED
from nightledger.sources.warehouse import Batch
from tests.comparing import to_multiset, connect
from tests.snapshots import write_snapshot
from tests.support import (
    parse_datetime,
    days_read,
    make_fact_row,
    land,
    list_file_names,
    make_raw_row,
    make_valid_bank_tables,
    table,
)

FIRST_NIGHT_FILES = [
    "passport_blacklist_28022024.csv",
    "terminals_28022024.csv",
    "transactions_28022024.csv",
]
SECOND_NIGHT_FILES = ["terminals_01032024.csv", "transactions_01032024.csv"]
RESENT_FILE = "transactions_resent.csv"
TABLES = [
    *(entity.history_table for entity in ENTITIES),
    WATERMARKS_TABLE,
    TRANSACTIONS_TABLE,
    EVENTS_TABLE,
    REPORT_TABLE,
]


@pytest.fixture
def snapshot(spark, tmp_path, zone) -> Snapshot:
    """Set up two nightly batches: ann is blacklisted, and bob changes city between two transactions in separate files."""
    terminals = [("north", "POS", "North", "1"), ("south", "POS", "South", "2")]
    first_batch_rows = [
        make_raw_row("1", "2024-02-28 10:00:00", "ann"),
        make_raw_row("2", "2024-02-28 23:50:00", "bob"),
    ]
    land(
        zone,
        BLACKLIST_FEED,
        FIRST_NIGHT_FILES[0],
        [("2024-02-01 00:00:00", "passport-ann"), ("yesterday", "x")],
    )
    land(
        zone, TERMINAL_FEED, FIRST_NIGHT_FILES[1], [*terminals, ("", "POS", "East", "")]
    )
    land(
        zone,
        TRANSACTION_FEED,
        FIRST_NIGHT_FILES[2],
        [*first_batch_rows, make_raw_row("9", "2024-02-28 11:00:00", "ann", amt="1.5")],
    )
    land(zone, TERMINAL_FEED, SECOND_NIGHT_FILES[0], terminals)
    land(
        zone,
        TRANSACTION_FEED,
        SECOND_NIGHT_FILES[1],
        [make_raw_row("3", "2024-02-29 00:10:00", "bob", "south")],
    )
    land(zone, TRANSACTION_FEED, RESENT_FILE, first_batch_rows)
    return Snapshot(
        spark,
        write_snapshot(tmp_path / "snapshot", make_valid_bank_tables("ann", "bob")),
    )


def read_table_contents(warehouse) -> dict[str, Counter]:
    return {name: to_multiset(warehouse.read(name)) for name in TABLES}


def test_redelivered_stale_terminal_file_does_not_change_history(snapshot, zone):
    warehouse = snapshot.warehouse()
    relocated_terminals = [("north", "POS", "East", "3")]
    land(zone, TERMINAL_FEED, "terminals_02032024.csv", relocated_terminals)
    catch_up.run_catch_up(warehouse, zone, snapshot.bank)
    expected_contents = read_table_contents(warehouse)
    land(zone, TERMINAL_FEED, FIRST_NIGHT_FILES[1], [("north", "POS", "North", "1")])
    catch_up.run_catch_up(warehouse, zone, snapshot.bank)
    assert (read_table_contents(warehouse), list_file_names(zone.folder)) == (
        expected_contents,
        [],
    )
    assert (
        warehouse.read("quarantine_terminals").filter("reason = 'stale'").count() == 1
    )


def test_catch_up_recovers_from_failed_commit_and_is_idempotent(snapshot, zone):
    warehouse = snapshot.warehouse()
    with patch.object(Batch, "commit", side_effect=OSError), pytest.raises(OSError):
        catch_up.run_catch_up(warehouse, zone, snapshot.bank)

    report_df = catch_up.run_catch_up(warehouse, zone, snapshot.bank)
    assert to_multiset(report_df.select("tran_id", "rule")) == to_multiset(
        [("1", 1), ("2", 3)]
    )
    assert (
        warehouse.read(TRANSACTIONS_TABLE).count(),
        list_file_names(zone.folder),
    ) == (3, [])
    assert dict(warehouse.read(WATERMARKS_TABLE).collect())[
        "terminals"
    ] == parse_datetime("2024-03-01")

    expected_contents = read_table_contents(warehouse)
    assert catch_up.run_catch_up(warehouse, zone, snapshot.bank) is None
    assert read_table_contents(warehouse) == expected_contents


def test_cli_runs_end_to_end_from_empty_warehouse_to_export(
    snapshot, warehouse, zone, capsys
):
    cli_args = [
        "catch-up",
        "--warehouse",
        warehouse.root,
        "--landing",
        zone.folder,
        "--bank-folder",
        snapshot.folder,
    ]
    with pytest.raises(SystemExit, match="init"):
        main(cli_args)
    main(["init", "--warehouse", warehouse.root])
    main(cli_args)
    assert (
        f"Rows added to the report: 2\nExport: {warehouse.root}/report"
        in capsys.readouterr().out
    )
    assert list_file_names(zone.folder) == ["archive"]
    main(cli_args)
    assert "nothing to load" in capsys.readouterr().out


def test_merges_are_idempotent_and_order_independent(spark, awkward_snapshot):
    snapshot = Snapshot(spark, awkward_snapshot)
    bulk_batch = snapshot.warehouse().begin()
    incremental_batch = snapshot.warehouse().begin()
    assert not loads.merge_transactions(
        bulk_batch, snapshot.landed(TRANSACTION_FEED)
    ).isEmpty()
    assert loads.merge_transactions(
        bulk_batch, snapshot.landed(TRANSACTION_FEED)
    ).isEmpty()

    blacklist_df = snapshot.landed(BLACKLIST_FEED)
    loads.merge_blacklist(
        incremental_batch, blacklist_df.filter("file_dt > '2024-02-27'")
    )
    merged_df = loads.merge_blacklist(
        incremental_batch,
        blacklist_df.filter("file_dt IS NULL OR file_dt < '2024-03-02'"),
    )
    assert to_multiset(merged_df) == to_multiset(
        loads.merge_blacklist(bulk_batch, blacklist_df)
    )


def test_incremental_report_reads_only_affected_partitions_and_describes_only_new_events(
    spark, tmp_path
):
    fact_rows = [
        make_fact_row("a", "2024-01-10 12:00", "ann"),
        make_fact_row("b", "2024-01-20 12:00", "bob"),
        make_fact_row("u", "2024-01-30", "?"),
    ]
    raw_rows = [
        (
            *make_raw_row(day, f"2024-02-{day} 12:00:00", "bob"),
            f"transactions_{day}022024.csv",
        )
        for day in ("27", "28")
    ]
    blacklist_rows = [("", "passport-ann", "passport_blacklist_28022024.csv")]
    tables = {
        TRANSACTIONS_TABLE: fact_rows,
        "landing_transactions": raw_rows,
        "landing_blacklist": blacklist_rows,
    }
    snapshot = Snapshot(
        spark, write_snapshot(tmp_path, make_valid_bank_tables("ann", "bob") | tables)
    )
    report_job = partial(
        incremental_report.report_night,
        snapshot.warehouse(),
        snapshot.resolver(repeated_use=True),
    )

    def run_report(day: int) -> list:
        raw_df = snapshot.landed(TRANSACTION_FEED).filter(f"day(file_dt) = {day}")
        return (
            report_job(raw_df, snapshot.blacklist, date(2024, 2, day))
            .select("tran_id", "rule")
            .collect()
        )

    assert run_report(27) == [("u", 2)]
    with days_read() as partitions_read, patch.object(
        events, "describe_hits", wraps=events.describe_hits
    ) as describe_hits_spy:
        assert run_report(28) == [("a", 1)]
    assert partitions_read[incremental_report.RESOLVED_TABLE] == {
        "2024-01-10",
        "2024-02-28",
    }
    assert describe_hits_spy.call_args.args[0].count() == 1


def test_finds_invalid_document_transactions_without_json_serialization(
    spark, warehouse, capsys
):
    document_schema = (
        "passport_num string, passport_valid_to timestamp_ntz, valid_to timestamp_ntz"
    )
    expiry_date = parse_datetime("2024-01-01")
    # Hashing skips nulls, so the document columns of these two rows produce a hash collision.
    transaction_rows = [
        ("a", expiry_date, "ann", None, expiry_date, None),
        ("b", expiry_date, "bob", None, None, expiry_date),
    ]
    transactions_df = table(
        spark,
        f"tran_id string, trans_date timestamp_ntz, card_num string, {document_schema}",
        transaction_rows,
    )
    invalid_documents_df = table(
        spark,
        f"{document_schema}, days array<string>, rule int",
        [(None, expiry_date, None, ["2024-01-01"], 1)],
    )
    batch = warehouse.begin()
    batch.write_by_day(incremental_report.RESOLVED_TABLE, transactions_df, "trans_date")
    result_df = incremental_report._find_invalid_document_transactions(
        batch, invalid_documents_df
    )
    result_df.explain(extended=True)
    assert "json" not in capsys.readouterr().out.lower()
    assert result_df.select("tran_id", "rule").collect() == [("a", 1)]


def test_incremental_report_rerun_appends_no_rows(spark, awkward_snapshot):
    snapshot = Snapshot(spark, awkward_snapshot)
    raw_df = snapshot.landed(TRANSACTION_FEED).filter("file_dt = '2024-02-27'")
    report_args = (
        snapshot.warehouse(),
        snapshot.resolver(repeated_use=True),
        raw_df,
        snapshot.blacklist,
        date(2024, 2, 27),
    )
    assert not incremental_report.report_night(*report_args).isEmpty()
    assert incremental_report.report_night(*report_args).isEmpty()
