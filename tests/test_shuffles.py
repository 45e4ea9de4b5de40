"""Tests for shuffle behaviour when lookup tables cannot be broadcast. Bank data and transactions are synthetic."""

import io
from contextlib import redirect_stdout
from datetime import date
from unittest.mock import patch

import pytest

from nightledger.limits import BROADCAST_ROWS, CLIENT_CITIES, TASK_ROWS
from nightledger.model import CARDS, TRANSACTIONS_TABLE
from nightledger.models import fraud_score, habits
from nightledger.operators import events, graph, resolve
from nightledger.operators.changed_spans import ChangedSpans
from nightledger.operators.resolve import PERSONAL_DETAILS
from nightledger.operators.skew import Profile
from nightledger.operators.transactions import (
    deduplicate_stored_transactions,
    deduplicate_transactions,
)
from nightledger.queries.snapshot import LAST_LOADED_DATE, Snapshot
from nightledger.runtime import materialize
from tests.comparing import to_multiset
from tests.snapshots import write_snapshot
from tests.support import (
    parse_datetime,
    make_fact_row,
    create_session,
    make_valid_bank_tables,
    table,
)

CLIENT_NAMES = [f"client-{number}" for number in range(12)]


@pytest.fixture(scope="module")
def snapshot(large_plans, tmp_path_factory) -> Snapshot:
    """Build a snapshot with one transaction per client, plus a city hop with a duplicated ID for the first client."""
    facts = [make_fact_row(name, "2024-02-20 10:00", name) for name in CLIENT_NAMES]
    facts += [
        make_fact_row("hop", f"2024-02-20 10:{minute}", CLIENT_NAMES[0], "south")
        for minute in (10, 10, 20)
    ]
    tables = make_valid_bank_tables(*CLIENT_NAMES) | {TRANSACTIONS_TABLE: facts}
    return Snapshot(
        large_plans, write_snapshot(tmp_path_factory.mktemp("shuffles"), tables)
    )


def count_shuffles(df, key: str) -> int:
    """Count the exchanges that hash-partition by ``key`` in the physical plan of ``df``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return sum(
        "Exchange hashpartitioning" in line and f"{key}#" in line
        for line in plan.getvalue().splitlines()
    )


def test_deduplication_does_not_shuffle_unique_rows(spark, awkward_snapshot):
    facts_df = Snapshot(spark, awkward_snapshot).facts
    deduplicated_df = deduplicate_stored_transactions(facts_df)
    assert count_shuffles(deduplicated_df, "tran_id") == 0
    assert to_multiset(deduplicated_df) == to_multiset(
        deduplicate_transactions(facts_df)
    )


def test_span_join_only_includes_changed_clients_and_days(snapshot):
    facts_df = snapshot.facts.withColumnRenamed("card_num", "client_id")
    spans = ChangedSpans(facts_df.filter("tran_id = 'hop'"))
    with patch.object(
        Profile, "join", autospec=True, side_effect=Profile.join
    ) as join_spy:
        assert (
            spans.context(facts_df).count(),
            spans.unaffected(facts_df).count(),
        ) == (4, 11)
    assert [call.args[1].count() for call in join_spy.call_args_list] == [4, 4]


def test_resolving_cards_shuffles_by_card_but_not_by_id(snapshot):
    resolved_df = snapshot.resolved([CARDS])
    assert (
        count_shuffles(resolved_df, "card_number"),
        count_shuffles(resolved_df, "tran_id"),
    ) == (1, 0)
    assert resolved_df.count() == len(CLIENT_NAMES) + 1


def test_corrected_report_shuffles_by_card_and_client_but_not_by_id(snapshot):
    hits_df = events.fraud_hits(
        snapshot.facts, snapshot.resolver(blacklist=True), LAST_LOADED_DATE
    )
    assert [
        count_shuffles(hits_df, key) for key in ("card_number", "client_id", "tran_id")
    ] == [1, 1, 0]
    assert hits_df.select("tran_id", "rule").collect() == [(CLIENT_NAMES[0], 3)]


def test_fraud_score_features_do_not_require_shuffle_by_id(snapshot):
    features_df = fraud_score.with_signals(
        snapshot.resolved(blacklist=True), snapshot.profile.row_count
    )
    assert [
        count_shuffles(features_df, key)
        for key in ("card_number", "client_id", "tran_id")
    ] == [1, 1, 0]
    assert features_df.filter("city_hop = 1").select("tran_id").collect() == [
        (CLIENT_NAMES[0],)
    ]


def test_passport_skew_detection_does_not_recompute_joins_or_store_excluded_columns(
    snapshot,
):
    with patch.object(
        resolve, "with_blacklisted", wraps=resolve.with_blacklisted
    ) as blacklist_spy:
        resolved_df = snapshot.resolved(blacklist=True, left_out=PERSONAL_DETAILS)
    cardholders_df = blacklist_spy.call_args.args[0]
    assert count_shuffles(cardholders_df, "_linked") == 0
    assert set(cardholders_df.columns).isdisjoint(PERSONAL_DETAILS)
    assert to_multiset(resolved_df) == to_multiset(
        snapshot.resolved(blacklist=True).drop(*PERSONAL_DETAILS)
    )


def test_transactions_are_shuffled_once_when_baselines_exceed_broadcast_limit(spark):
    schema = "tran_id int, client_id string, terminal_city string, amt int, trans_date timestamp_ntz"
    training_pairs = [
        (name, city) for name in (*CLIENT_NAMES, None) for city in ("North", None)
    ]
    training_pairs += [(CLIENT_NAMES[0], city) for city in ("South", "East", "West")]
    scoring_pairs = [
        *training_pairs,
        (CLIENT_NAMES[0], "Centre"),
        (CLIENT_NAMES[1], "South"),
        ("stranger", "North"),
    ]
    rows = [
        (index, *pair, index, parse_datetime("2024-02-20 10:00"))
        for index, pair in enumerate(scoring_pairs)
    ]

    def compute_anomaly_scores(settings):
        transactions_df = table(create_session(spark, settings), schema, rows)
        baselines_df, appended_df = (
            habits.learn(transactions_df.filter(transactions_df.tran_id < count))
            for count in (len(training_pairs), 3)
        )
        return habits.ClientBaselines(
            materialize(baselines_df.union(appended_df))
        ).with_surprise(transactions_df, Profile(transactions_df, ["tran_id"]))

    large_data_settings = {
        TASK_ROWS.setting: 10,
        CLIENT_CITIES.setting: 3,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    limited_broadcast_df, no_broadcast_df = (
        compute_anomaly_scores(large_data_settings | {BROADCAST_ROWS.setting: limit})
        for limit in (8, 0)
    )
    assert count_shuffles(limited_broadcast_df, "_salt") == 1
    expected = sorted(compute_anomaly_scores({}).collect())
    for actual in (
        sorted(limited_broadcast_df.collect()),
        sorted(no_broadcast_df.collect()),
    ):
        assert [row[:5] for row in actual] == rows
        assert [row[5:] for row in actual] == [
            pytest.approx(row[5:], rel=1e-12) for row in expected
        ]


def test_baseline_only_rows_are_stored_without_id_or_features(
    spark, awkward_snapshot, warehouse
):
    edge_case_snapshot = Snapshot(spark, awkward_snapshot)
    model_input_filter = "trans_date >= '2024-02-20' OR fraud_label IN (0, 1)"
    resolved_df = edge_case_snapshot.resolved(blacklist=True).filter(
        "trans_date IS NOT NULL"
    )
    with patch.object(
        fraud_score, "train", wraps=fraud_score.train
    ) as train_spy, warehouse.begin() as batch:
        fraud_score.train_and_score(
            batch, resolved_df, date(2024, 2, 20), edge_case_snapshot.profile.row_count
        )
    features_df = fraud_score.with_signals(
        resolved_df, edge_case_snapshot.profile.row_count
    )
    stored_df = train_spy.call_args.args[2].table.select(*features_df.columns)
    assert (
        stored_df.count()
        == features_df.count()
        > features_df.filter(model_input_filter).count()
    )
    assert to_multiset(
        stored_df.filter("tran_id IS NOT NULL OR haste_before > 0")
    ) == to_multiset(features_df.filter(model_input_filter))


def test_bipartite_pagerank_shuffles_edges_once_per_side(large_plans):
    star_edges = [(0, leaf, 20, 1) for leaf in range(1, 21)]
    edges_df = table(
        large_plans, "near int, far int, near_degree int, far_degree int", star_edges
    )
    base_scores_df = table(large_plans, "node int, base double", [(0, 1.0)])
    original_join = Profile.join
    cache_states = []

    def join_spy(profile, df, *args):
        cache_states.append((df, df.is_cached))
        return original_join(profile, df, *args)

    with patch.object(Profile, "join", join_spy):
        scores_df = graph.compute_bipartite_pagerank(
            edges_df, base_scores_df, node_count=21, damping=0.5, iterations=2
        )
    assert [(was_cached, df.is_cached) for df, was_cached in cache_states] == [
        (True, False)
    ] * 2
    assert dict(scores_df.collect()) == pytest.approx(
        {0: 0.75} | dict.fromkeys(range(1, 21), 0.0125)
    )
