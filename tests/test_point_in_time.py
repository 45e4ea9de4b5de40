"""Tests that point-in-time lookups match a brute-force search on a history where one key has many versions."""

import random
from datetime import timedelta

import pytest

from nightledger.analytics.histories import repair_history
from nightledger.limits import KEY_VERSIONS, TASK_ROWS
from nightledger.model import TERMINALS
from nightledger.operators.resolve import DimensionResolver
from nightledger.operators.transactions import profile_transactions
from tests.comparing import to_multiset
from tests.support import PAST_DATETIME, create_session, table

ONE_DAY = timedelta(days=1)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(scope="module")
def history() -> list[tuple]:
    rng, rows = random.Random(0), []
    for _ in range(600):
        start = (
            PAST_DATETIME
            + rng.randrange(400) * ONE_DAY
            + rng.choice([0, 1, 43_200_000_003]) * ONE_MICROSECOND
        )
        end = start + rng.choice([-2, -1, 0, 1, 5, 40]) * ONE_DAY
        key = rng.choice(["long", str(rng.randrange(40))])
        rows.append(
            (
                key,
                rng.choice(["ATM", None]),
                rng.choice("ABC"),
                None,
                start,
                end,
                rng.choice("NNNY"),
            )
        )
    return rows


@pytest.fixture(scope="module")
def in_force(history) -> dict[tuple, tuple | None]:
    """Return the expected attributes as of each version boundary and one microsecond before it."""
    expected = {}
    for key, *_, start, end, _ in history:
        for as_of in (
            start - ONE_MICROSECOND,
            start,
            end + ONE_DAY - ONE_MICROSECOND,
            end + ONE_DAY,
        ):
            valid_versions = [
                row
                for row in history
                if row[0] == key
                and row[6] == "N"
                and row[4] <= as_of < row[5] + ONE_DAY
            ]
            latest_version = max(
                valid_versions,
                key=lambda row: (row[4], row[5], row[1] or "", row[2]),
                default=None,
            )
            expected[key, as_of] = latest_version and latest_version[1:4]
    return expected


@pytest.fixture(params=[10_000, 128, 0], ids=["flattened", "mixed", "segment tree"])
def session(spark, request):
    return create_session(
        spark, {KEY_VERSIONS.setting: request.param, TASK_ROWS.setting: 100}
    )


def test_as_of_lookups_match_brute_force_search(session, history, in_force):
    schema = (
        "tran_id string, card_num string, terminal string, trans_date timestamp_ntz"
    )
    transactions_df = table(
        session, schema, [(None, None, *lookup_key) for lookup_key in in_force]
    )
    resolver = DimensionResolver(
        {TERMINALS: table(session, TERMINALS.history_table, history)}
    )
    resolved_df = resolver.resolve(
        transactions_df, profile_transactions(transactions_df)
    ).select("terminal", "trans_date", "terminal_city")
    assert to_multiset(resolved_df) == to_multiset(
        [
            (*lookup_key, expected and expected[1])
            for lookup_key, expected in in_force.items()
        ]
    )


def test_repaired_history_preserves_as_of_results_with_merged_disjoint_periods(
    session, history, in_force
):
    periods = repair_history(
        table(session, TERMINALS.history_table, history), TERMINALS
    ).collect()
    for (key, as_of), expected in in_force.items():
        matches = [
            row[1:4] for row in periods if row[0] == key and row[4] <= as_of < row[5]
        ]
        assert matches == ([expected] if expected else [])
    assert not {row[:5] for row in periods} & {(*row[:4], row[5]) for row in periods}
