"""Tests for analyses on small inputs with hand-calculated results. All clients and transactions are synthetic."""

import pytest

from nightledger.model import TRANSACTIONS_TABLE
from nightledger.queries import insights, loading
from tests.comparing import to_multiset
from tests.snapshots import write_snapshot
from tests.support import (
    FUTURE_DATETIME,
    PAST_DATETIME,
    parse_datetime,
    make_fact_row,
    make_valid_bank_tables,
)


def test_fraud_with_null_terminal_is_attributed_to_previously_used_terminal(
    spark, tmp_path
):
    card_terminal_pairs = [
        ("ann", "north"),
        ("bob", "north"),
        ("cy", "south"),
        ("di", "south"),
    ]
    facts = [
        make_fact_row(card, "2024-02-01", card, terminal)
        for card, terminal in card_terminal_pairs
    ]
    fraud_rows = [
        make_fact_row("first", "2024-02-03", "ann", None),
        make_fact_row("later", "2024-02-20", "ann"),
    ]
    folder = write_snapshot(
        tmp_path, {TRANSACTIONS_TABLE: facts + [(*row[:-1], 1) for row in fraud_rows]}
    )
    z_score = 0.5 / (2 * 0.25 * 0.75) ** 0.5
    assert sorted(insights.compromised_terminals(spark, folder).collect()) == [
        ("north", 2, 1, 0.5, pytest.approx(z_score)),
        ("south", 2, 0, 0.5, pytest.approx(-z_score)),
    ]


@pytest.fixture
def changed_bank(tmp_path) -> str:
    """Write a snapshot with unchanged, deleted and new clients, plus phone updates with and without a timestamp."""
    changes = {
        "same": ("+0", None),
        "stamped": ("+1", parse_datetime("2024-03-01")),
        "silent": ("+2", None),
    }
    changes["new"] = ("+3", parse_datetime("2024-02-28"))
    clients = [
        (
            name,
            "Ли",
            "Ия",
            None,
            None,
            f"passport-{name}",
            FUTURE_DATETIME,
            phone,
            PAST_DATETIME,
            updated_at,
        )
        for name, (phone, updated_at) in changes.items()
    ]
    return write_snapshot(
        tmp_path,
        make_valid_bank_tables("same", "stamped", "silent", "gone")
        | {"bank_clients": clients},
    )


def test_change_without_update_timestamp_is_effective_from_business_date(
    spark, changed_bank
):
    history_df = loading.resync_clients_history(spark, changed_bank)
    assert to_multiset(
        history_df.select("client_id", "phone", "effective_from_dt", "dlt_flg")
    ) == to_multiset(
        [
            *[
                (name, "+0", PAST_DATETIME, "N")
                for name in ("same", "stamped", "silent", "gone")
            ],
            ("stamped", "+1", parse_datetime("2024-03-01"), "N"),
            ("silent", "+2", parse_datetime("2024-03-02"), "N"),
            ("gone", "+0", parse_datetime("2024-03-02"), "Y"),
            ("new", "+3", parse_datetime("2024-02-28"), "N"),
        ]
    )
