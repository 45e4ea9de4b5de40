"""Tests for discovering, reading and archiving landing files. All data, including malformed lines, is synthetic."""

import random
from dataclasses import replace
from datetime import date
from itertools import product
from pathlib import Path
from zipfile import ZipFile

import pytest
from nightledger.model import ORIGIN_COLUMNS
from nightledger.plans import loads
from nightledger.queries.snapshot import Snapshot
from nightledger.sources.landing import (
    BLACKLIST_FEED,
    FEEDS,
    TERMINAL_FEED,
    TRANSACTION_FEED,
    LandingZone,
)
from nightledger.sources.replay import FileReplayer
from tests.comparing import to_multiset
from tests.support import land, list_file_names, create_session, table


def write_lines(zone: LandingZone, file_name: str, lines: list[str]) -> None:
    Path(zone.folder).mkdir(exist_ok=True)
    Path(zone.folder, file_name).write_bytes(
        "\r\n".join(["header", *lines, ""]).encode("latin-1")
    )


def test_files_are_matched_by_name_and_sorted_by_date(zone):
    for file_name in (
        "terminals_01032024.csv",
        "terminals_resent.csv",
        "terminals_28022024.csv",
        "notes.csv",
    ):
        land(zone, TERMINAL_FEED, file_name, [])
    matched_names = [file.name for file in zone.files(TERMINAL_FEED)]
    assert matched_names == [
        "terminals_28022024.csv",
        "terminals_01032024.csv",
        "terminals_resent.csv",
    ]
    assert zone.nights() == [date(2024, 2, 28), date(2024, 3, 1)]
    assert zone.read(TRANSACTION_FEED).isEmpty()


def test_reads_text_verbatim_and_pads_truncated_rows_with_nulls(zone):
    file_name = "transactions 100%+[a].csv"
    complete_row = ("007", "", "1,5", " 12 ", 'DÉPÔT; "a"\nb', "#", "\\")
    land(zone, TRANSACTION_FEED, file_name, [complete_row, ("008", "2024-02-")])
    assert zone.read(TRANSACTION_FEED).drop(*ORIGIN_COLUMNS).collect() == [
        ("007", None, *complete_row[2:], file_name, None),
        ("008", "2024-02-", *[None] * 5, file_name, None),
    ]


def test_directory_of_part_files_is_read_as_one_file(zone):
    for part in ("a", "b"):
        land(
            zone,
            BLACKLIST_FEED,
            f"passport_blacklist_27022024.csv/{part}.txt",
            [("", part)],
        )
    result_df = zone.read(BLACKLIST_FEED).select("file_name", "file_dt")
    assert (
        result_df.collect()
        == [("passport_blacklist_27022024.csv", date(2024, 2, 27))] * 2
    )


@pytest.mark.parametrize("split_bytes", [300, 9_000, 40_000])
def test_reads_multiline_and_malformed_records_across_file_splits(
    spark, tmp_path, split_bytes
):
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
    }
    zone = LandingZone(
        create_session(spark, settings), str(tmp_path), str(tmp_path / "archive")
    )
    rng, lines, expected = random.Random(0), [], []
    for i in range(split_bytes // 3):
        raw_text, parsed_value, parse_error = rng.choice(
            [
                ('"DÉPÔT; ""a""";r;t', 'DÉPÔT; "a"', None),
                ('"a\n\nb\r\n";r;t', "a\n\nb\r\n", None),
            ]
            * 3
            + [('"CUT', '"CUT', "open_quote"), ("PAY;r;t", "PAY", None)]
        )
        lines.append(f"{i};time;1,5;card;{raw_text}")
        expected.append((str(i), parsed_value, parse_error))
    write_lines(zone, "transactions_27022024.csv", lines)
    raw_df = zone.read(TRANSACTION_FEED)
    assert to_multiset(raw_df.select("tran_id", "oper_type", "damage")) == to_multiset(
        expected
    )
    assert split_bytes < 40_000 or len(raw_df.inputFiles()) > 5


def test_every_line_of_malformed_file_is_loaded_or_quarantined_with_raw_text(
    warehouse, zone
):
    valid_lines = [
        f"{i};2024-02-27 10:00:00;1,5;C1;PAYMENT;SUCCESS;T1" for i in range(1_000)
    ]
    expected_rejects = {
        'a;2024-02-27 10:00:00;1,5;C1;"PAYM': "open_quote",
        "b;2024-02-27 10:00:00;1,5;C1;PAY;MENT;SUCCESS;T1": "surplus_fields",
        'c;2024-02-27 10:00:00;1,5;C1;"PAY"MENT;SUCCESS;T1': "open_quote",
        'd;2024-02-27 10:00:00;1,5;C1;"two\nlines";X;SUCCESS;T1': "surplus_fields",
        'e;2024-02-27 10:00:00;1,5;"': "open_quote",
        'f;2024-02-27 10:00:00;1,5;"': "open_quote",
        "g;2024-02-27 10:0": "time",
    }
    edge_case_lines = [
        'h;2024-02-27 10:00:00;1,5;C1;";two\nlines";SUCCESS;T1',
        'i;;;C1;5" disk;;',
        "j;2024-02-27 10:00:00",
        "",
    ]
    interleaved_lines = [
        line
        for i, malformed_line in enumerate(expected_rejects)
        for line in (malformed_line, valid_lines[i])
    ]
    write_lines(
        zone,
        "transactions_27022024.csv",
        [
            *interleaved_lines[:2],
            *edge_case_lines,
            *interleaved_lines[2:],
            *valid_lines[len(expected_rejects) :],
        ],
    )

    batch = warehouse.begin()
    appended_df = loads.append_transactions(batch, zone.read(TRANSACTION_FEED))
    oper_type_by_id = dict(appended_df.select("tran_id", "oper_type").collect())
    assert oper_type_by_id == dict.fromkeys(map(str, range(1_000)), "PAYMENT") | {
        "h": ";two\nlines",
        "i": '5" disk',
        "j": None,
    }
    assert to_multiset(
        batch.read("quarantine_transactions").select("raw_record", "reason")
    ) == to_multiset(list(expected_rejects.items()))


def test_file_with_cr_line_endings_is_flagged_not_skipped_as_header(zone):
    land(zone, BLACKLIST_FEED, "passport_blacklist.csv", []).write_bytes(
        b"date;passport\r;1\r;2\r"
    )
    assert zone.read(BLACKLIST_FEED).select("raw_record", "damage").collect() == [
        (";1\r;2", "surplus_fields")
    ]


def test_zero_byte_file_has_no_rows(zone):
    land(zone, BLACKLIST_FEED, "passport_blacklist.csv", []).write_bytes(b"")
    assert zone.read(BLACKLIST_FEED).isEmpty()


def test_malformed_record_does_not_update_or_delete_terminal(warehouse, zone):
    write_lines(zone, "terminals_27022024.csv", ["T1;POS;North;1"])
    write_lines(zone, "terminals_28022024.csv", ["T1;POS;Nor;th;1"])
    batch = warehouse.begin()
    history_df = loads.sync_terminals(batch, zone.read(TERMINAL_FEED), zone.nights())
    assert history_df.select("terminal_city", "dlt_flg").collect() == [("North", "N")]
    assert batch.read("quarantine_terminals").select("reason").collect() == [
        ("surplus_fields",)
    ]


def test_parsed_rows_are_reusable_without_rereading_source_file(zone):
    land(zone, TRANSACTION_FEED, "transactions_27022024.csv", [("1",)])
    raw_df = zone.read(TRANSACTION_FEED)
    zone.archive(zone.files(TRANSACTION_FEED))
    assert raw_df.select("tran_id").collect() == [("1",)]


def test_archiving_never_overwrites(zone):
    for _ in range(2):
        land(zone, TERMINAL_FEED, "terminals_a.csv", [])
        zone.archive(zone.files(TERMINAL_FEED))
    assert list_file_names(zone.folder) == []
    assert list_file_names(zone.archive_folder) == [
        "terminals_a.csv.1.backup",
        "terminals_a.csv.backup",
    ]


@pytest.mark.parametrize(
    "feed",
    [*FEEDS, replace(TRANSACTION_FEED, encoding="UTF-8")],
    ids=lambda feed: feed.kind,
)
def test_replayed_records_round_trip(spark, awkward_snapshot, feed):
    snapshot = Snapshot(spark, awkward_snapshot)
    result_df = snapshot.landing_zone(feed).read(feed)
    expected_df = snapshot.landed(feed)
    assert to_multiset(result_df.drop("raw_record")) == to_multiset(
        expected_df.drop("raw_record")
    )


def test_special_character_combinations_round_trip(spark, zone):
    values = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product('";\\\r\n a\0', repeat=length)
    ]
    records = [(value, value, "passport_blacklist.csv") for value in values]
    FileReplayer(
        table(spark, "landing_blacklist", records), BLACKLIST_FEED, zone
    ).land()
    assert to_multiset(
        zone.read(BLACKLIST_FEED)
        .filter("damage IS NULL")
        .drop("file_dt", *ORIGIN_COLUMNS)
    ) == to_multiset(records)


def write_workbook(
    path: Path, sheets: dict[str, list[str]], shared_strings: list[str]
) -> None:
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    sheets_xml = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in sheets)
    relationships_xml = "".join(
        f'<Relationship Id="{name}" Target="worksheets/{name}.xml"/>' for name in sheets
    )
    with ZipFile(path, "w") as workbook:
        workbook.writestr(
            "xl/workbook.xml",
            f"<workbook {main_ns} {relationships_ns}><sheets>{sheets_xml}</sheets></workbook>",
        )
        workbook.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        workbook.writestr(
            "xl/sharedStrings.xml",
            f"<sst {main_ns}>{''.join(f'<si>{text}</si>' for text in shared_strings)}</sst>",
        )
        for name, rows in sheets.items():
            rows_xml = "".join(f"<row>{row}</row>" for row in rows)
            workbook.writestr(
                f"xl/worksheets/{name}.xml",
                f"<worksheet {main_ns}><sheetData>{rows_xml}</sheetData></worksheet>",
            )


def test_reads_xlsx_workbooks(spark, tmp_path):
    header = '<c r="A1" t="s"><v>0</v></c>'
    shared_strings = ["<t>header</t>", "<r><t>Ом</t></r><r><t>ск</t></r>"]
    terminal_row = '<c r="A2" t="inlineStr"><is><t>T1</t></is></c><c r="C2" t="s"><v>1</v></c><c r="D2"><v>12</v></c>'
    blacklist_rows = [
        "<c><v>45349.5</v></c><c><v>123</v></c>",
        "",
        '<c r="B4" t="str"><v>0045</v></c>',
    ]
    write_workbook(
        tmp_path / "terminals_27022024.xlsx",
        {"notes": [], "terminals": [header, terminal_row]},
        shared_strings,
    )
    write_workbook(
        tmp_path / "passport_blacklist_27022024.xlsx",
        {"Sheet1": [header, *blacklist_rows]},
        shared_strings,
    )

    zone = LandingZone(spark, str(tmp_path), str(tmp_path / "archive"), workbooks=True)
    assert zone.nights() == [date(2024, 2, 27)]
    terminals_df = zone.read(TERMINAL_FEED).drop("file_name", *ORIGIN_COLUMNS)
    assert terminals_df.collect() == [("T1", None, "Омск", "12", date(2024, 2, 27))]
    assert zone.read(BLACKLIST_FEED).select("entry_dt", "passport").collect() == [
        ("2024-02-27 12:00:00", "123"),
        (None, "0045"),
    ]
