"""Tests for parsing, string and timestamp column expressions."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from nightledger.functions.text import (
    EMPTY_FULL_NAME,
    card_number,
    full_name,
    parse_amount,
    parse_time,
)
from nightledger.functions.times import (
    to_microseconds,
    timestamp_literal,
    next_listed_day,
    seconds_between,
    format_timestamp,
)
from nightledger.runtime import create_single_row_df
from nightledger.sources.landing import TERMINAL_FEED
from tests.support import parse_datetime, table


def evaluate(spark, column_name, values, expression) -> dict:
    return dict(
        table(spark, f"{column_name} string", [(value,) for value in values])
        .select(column_name, expression)
        .collect()
    )


def test_parse_amount_requires_decimal_comma_and_never_rounds_or_truncates(spark):
    valid = {
        "1234,56": "1234.56",
        "7": "7.00",
        "-0,5": "-0.50",
        "9999999999,99": "9999999999.99",
    }
    # Synthetic, intentionally malformed inputs.
    malformed = [
        "1,239",
        "12.50",
        "12345678901,00",
        "abc",
        "1 400,00",
        " 7",
        "7\n",
        "+7",
        ",5",
        "5,",
        "٣",
        None,
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        malformed
    )
    assert evaluate(spark, "text", expected, parse_amount(F.col("text"))) == expected


def test_parse_time_requires_valid_timestamp_in_exact_format(large_plans):
    valid = ["2024-02-29 23:59:59", "2024-03-10 02:30:00", "5999-12-31 00:00:00"]
    # Synthetic, intentionally malformed inputs.
    malformed = [
        "2023-02-29 10:00:00",
        "2024-02-27 24:00:00",
        "2024-02-27 10:00:60",
        "0000-01-01 00:00:00",
        "27.02.2024",
        *(
            "2024-02-27T10:00:00",
            "2024-02-27 10:00:00+03:00",
            "2024-02-27 10:00:00\n",
            "2024-2-7 1:00:00",
            None,
        ),
    ]
    expected = {text: parse_datetime(text) for text in valid} | dict.fromkeys(malformed)
    assert (
        evaluate(large_plans, "text", expected, parse_time(F.col("text"))) == expected
    )


def test_trimmed_card_number_strips_only_leading_and_trailing_spaces(spark):
    expected = {
        "  12 34 ": "12 34",
        "\t12": "\t12",
        "12 ": "12 ",
        "   ": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, "card_num", expected, card_number()) == expected


def test_full_name_keeps_separator_for_null_parts(spark):
    names_df = table(
        spark,
        "last_name string, first_name string, patronymic string",
        [("A", "B", None), (None,) * 3],
    )
    assert [name for (name,) in names_df.select(full_name()).collect()] == [
        "A B ",
        EMPTY_FULL_NAME,
    ]


def test_file_date_is_day_first_and_requires_exact_name_pattern(spark):
    undated_names = [
        "terminals_30022024.csv",
        "terminals_01022024.csv.1",
        "old_terminals_01022024.csv",
        "terminals.csv",
    ]
    expected = {"terminals_01022024.csv": date(2024, 2, 1)} | dict.fromkeys(
        [*undated_names, "terminals_01020000.csv"]
    )
    assert evaluate(spark, "file_name", expected, TERMINAL_FEED.file_date()) == expected
    assert {name: TERMINAL_FEED.date_of(name) for name in expected} == expected
    assert TERMINAL_FEED.name_for(date(2024, 2, 1)) == "terminals_01022024.csv"


def test_timestamp_functions_ignore_dst_in_session_time_zone(large_plans):
    before_dst = timestamp_literal("2024-03-10 01:00:00.25")
    in_dst_gap = timestamp_literal("2024-03-10 02:30:00")
    result_df = create_single_row_df(large_plans).select(
        seconds_between(before_dst, in_dst_gap),
        to_microseconds(in_dst_gap) - to_microseconds(before_dst),
        format_timestamp(in_dst_gap),
    )
    assert tuple(result_df.first()) == (5399, 5_399_750_000, "2024-03-10 02:30:00")


def test_next_listed_day_skips_dates_without_files(spark):
    batch_dates = [date(2024, 2, 27), date(2024, 3, 1)]
    days_df = table(
        spark, "day date", [(None,), *((batch_date,) for batch_date in batch_dates)]
    )
    assert [
        day
        for (day,) in days_df.select(
            next_listed_day(batch_dates, F.col("day"))
        ).collect()
    ] == [*batch_dates, None]
