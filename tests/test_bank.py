"""Tests for reading the bank's source tables. The JDBC URL and credentials are fake, and no database is contacted."""

from unittest.mock import Mock

import pytest

from nightledger.cli import create_bank_source, build_parser
from nightledger.model import CARDS, CLIENTS
from nightledger.operators.increments import extract_increment
from nightledger.runtime import union_all
from nightledger.sources.bank import JdbcBankSource, ParquetBankSource
from tests.comparing import to_multiset
from tests.support import parse_datetime, table

CLI_ARGS = [
    "nightly",
    "--warehouse",
    "w",
    "--landing",
    "l",
    "--jdbc-url",
    "jdbc:example://bank.invalid",
    "--jdbc-user",
    "loader",
    "--jdbc-password-env",
    "BANK_PASSWORD",
    "--jdbc-key-hash",
    "HASH({key})",
]


def test_jdbc_source_uses_cli_options_and_hides_password_in_repr(spark, monkeypatch):
    monkeypatch.setenv("BANK_PASSWORD", "made-up")
    bank_source = create_bank_source(build_parser().parse_args(CLI_ARGS))
    source_df = table(
        spark,
        "CARD_NUM int, ACCOUNT string, CREATE_DT date, UPDATE_DT date",
        [(1, "a", None, None)],
    )
    mock_spark = Mock(**{"read.jdbc.return_value": source_df})

    assert (
        bank_source.read(mock_spark, CARDS).schema
        == table(spark, "bank_cards", []).schema
    )
    jdbc_call = mock_spark.read.jdbc.call_args
    assert jdbc_call.args == ("jdbc:example://bank.invalid", "bank.cards")
    assert jdbc_call.kwargs["predicates"] == [
        f"COALESCE(ABS(MOD(HASH(card_num), 16)), 0) = {partition_id}"
        for partition_id in range(16)
    ]
    assert (
        jdbc_call.kwargs["properties"].items()
        >= {"user": "loader", "password": "made-up"}.items()
    )
    assert "made-up" not in repr(bank_source)


def test_jdbc_partitions_read_each_row_once_with_negative_and_null_hashes(spark):
    hashes = [None, str(-(2**63)), *map(str, range(-9, 10))]
    source_df = table(
        spark, "bank_cards", [(value, "a", None, None) for value in hashes]
    )
    mock_spark = Mock(
        **{
            "read.jdbc.side_effect": lambda *_, predicates, **__: union_all(
                map(source_df.where, predicates)
            )
        }
    )
    bank_source = JdbcBankSource(
        "jdbc:example://bank.invalid", key_hash="BIGINT({key})", connections=4
    )
    assert to_multiset(bank_source.read(mock_spark, CARDS)) == to_multiset(source_df)


def test_missing_password_error_names_env_var(monkeypatch):
    monkeypatch.delenv("BANK_PASSWORD", raising=False)
    with pytest.raises(SystemExit, match="BANK_PASSWORD"):
        create_bank_source(build_parser().parse_args(CLI_ARGS))


def test_extracts_only_changes_strictly_after_watermark(spark):
    before = parse_datetime("2024-02-25")
    watermark = parse_datetime("2024-02-26")
    after = parse_datetime("2024-02-26 00:00:00.000001")
    timestamps_by_key = {
        "new": (after, None),
        "updated": (before, after),
        "at": (before, watermark),
        "back": (after, before),
    }
    source_df = table(
        spark,
        "bank_cards",
        [
            ("none", "a", None, None),
            *((key, "a", *timestamps) for key, timestamps in timestamps_by_key.items()),
        ],
    )
    assert {
        row.card_num
        for row in extract_increment(source_df, CARDS, str(watermark)).collect()
    } == {"new", "updated"}
    assert extract_increment(source_df, CARDS, None).isEmpty()


def test_watermark_filter_is_pushed_down_to_scan(spark, sample_snapshot, capsys):
    extract_increment(
        ParquetBankSource(sample_snapshot).read(spark, CLIENTS), CLIENTS, "2024-02-26"
    ).explain("formatted")
    assert "PushedFilters: [Or(GreaterThan(update_dt," in capsys.readouterr().out
