"""Tests for the corrected SCD Type 2 load: hand-written cases and properties of Hypothesis-generated histories."""

from datetime import datetime, timedelta

import pytest
from hypothesis import strategies as st

from nightledger.model import BANK_ENTITIES, CARDS, WATERMARKS_TABLE
from nightledger.operators import history_sync, increments
from nightledger.plans import loads
from nightledger.queries.snapshot import CURRENT_BUSINESS_DATE, Snapshot
from tests.comparing import to_multiset
from tests.snapshots import OPEN_END_DATETIME
from tests.support import PAST_DATETIME, parse_datetime, table

ONE_DAY = timedelta(days=1)
NIGHTS = [datetime(2024, 3, day) for day in (1, 2, 4, 5)]


def test_sync_increment_handles_updates_deletes_and_padded_keys(spark):
    updated_at = parse_datetime("2024-03-01 09:00")
    business_date = parse_datetime("2024-03-02")
    history_rows = [
        (key, "old", PAST_DATETIME, OPEN_END_DATETIME, "N")
        for key in ("same", "changed", "gone")
    ]
    history_rows.append(("premature", "old", updated_at, OPEN_END_DATETIME, "Y"))
    source_df = table(
        spark,
        "bank_cards",
        [
            (" same ", "old", PAST_DATETIME, None),
            ("changed", "new", PAST_DATETIME, updated_at),
            ("changed ", "outdated", PAST_DATETIME, updated_at - ONE_DAY),
            ("premature", "new", None, updated_at),
        ],
    )
    increment_df = increments.extract_increment(source_df, CARDS, "2024-02-26")
    keys_df = increments.conform_to_warehouse_schema(source_df, CARDS)
    synced_df = history_sync.sync_increment(
        table(spark, CARDS.history_table, history_rows),
        increment_df,
        keys_df,
        CARDS,
        business_date,
    )
    assert to_multiset(synced_df) == to_multiset(
        [
            ("same", "old", PAST_DATETIME, OPEN_END_DATETIME, "N"),
            ("changed", "old", PAST_DATETIME, updated_at - ONE_DAY, "N"),
            ("changed", "new", updated_at, OPEN_END_DATETIME, "N"),
            ("gone", "old", PAST_DATETIME, business_date, "N"),
            ("gone", "old", business_date, OPEN_END_DATETIME, "Y"),
            ("premature", "new", updated_at, OPEN_END_DATETIME, "N"),
        ]
    )


@pytest.mark.parametrize("entity", BANK_ENTITIES, ids=lambda entity: entity.name)
def test_sync_is_idempotent_and_keeps_closed_versions_and_one_open_version_per_staged_key(
    spark, awkward_snapshot, entity
):
    snapshot = Snapshot(spark, awkward_snapshot)
    batch = snapshot.warehouse().begin()
    before = to_multiset(batch.read(entity.history_table))
    loads.sync_history(batch, snapshot.bank, entity, CURRENT_BUSINESS_DATE)
    after = to_multiset(batch.read(entity.history_table))

    assert all(row[-2] == OPEN_END_DATETIME for row in before - after)
    open_version_counts = to_multiset(
        [row[:1] for row in after.elements() if row[-2] == OPEN_END_DATETIME]
    )
    assert {
        open_version_counts[key]
        for key in to_multiset(
            batch.read(f"stg_{entity.name}").select(entity.key).dropna()
        )
    } == {1}
    loads.sync_history(batch, snapshot.bank, entity, CURRENT_BUSINESS_DATE)
    assert to_multiset(batch.read(entity.history_table)) == after


@pytest.mark.parametrize(
    ("changes", "mark"),
    [([], NIGHTS[1]), (NIGHTS[:1], NIGHTS[1]), (NIGHTS, NIGHTS[-1])],
)
def test_watermark_never_decreases(spark, changes, mark):
    changes_df = table(
        spark, "change_dt timestamp_ntz", [(timestamp,) for timestamp in changes]
    )
    watermarks_df = increments.compute_watermarks_from_changes(
        table(spark, WATERMARKS_TABLE, [("cards", NIGHTS[1])]), {CARDS: changes_df}
    )
    assert watermarks_df.collect() == [("cards", mark)]


def apply_night(
    versions: list[tuple], cities: set, batch_date: datetime
) -> list[tuple]:
    """Return a terminal's (city, start, end, deleted flag) versions after a batch that lists it with ``cities``."""
    closed_versions = [
        version for version in versions if version[2] != OPEN_END_DATETIME
    ]
    open_versions = [
        (city, start, flag)
        for city, start, end, flag in versions
        if end == OPEN_END_DATETIME
    ]
    if not cities:
        updated_versions = [
            (city, start, batch_date if flag == "N" else OPEN_END_DATETIME, flag)
            for city, start, flag in open_versions
        ]
        return (
            closed_versions
            + updated_versions
            + [
                (city, batch_date, OPEN_END_DATETIME, "Y")
                for city, _, flag in open_versions
                if flag == "N"
            ]
        )
    if len(cities) > 1 or [(city, flag) for city, _, flag in open_versions] == [
        (*cities, "N")
    ]:
        return versions
    updated_versions = [
        (city, start, batch_date - ONE_DAY, flag)
        for city, start, flag in open_versions
        if start is None or start < batch_date
    ]
    return [
        *closed_versions,
        *updated_versions,
        (*cities, batch_date, OPEN_END_DATETIME, "N"),
    ]


CITY_STRATEGY = st.sampled_from(["A", "B", None])
VERSION_STRATEGY = st.tuples(
    CITY_STRATEGY,
    st.sampled_from([PAST_DATETIME, None, *NIGHTS]),
    st.sampled_from([OPEN_END_DATETIME, None, PAST_DATETIME]),
    st.sampled_from("NY"),
)
TERMINAL_STRATEGY = st.tuples(
    st.lists(VERSION_STRATEGY, max_size=3),
    st.tuples(*[st.sets(CITY_STRATEGY, max_size=2)] * len(NIGHTS)),
)
