"""Tests that every query with a DuckDB reference implementation returns the same results as that SQL.

Each query runs on the sample snapshot, a small edge-case snapshot (with both the default plans and those for large,
skewed data), and an empty snapshot. This produces many small Spark jobs, so comparisons run concurrently.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from operator import itemgetter

import pytest

from nightledger.queries import (
    insights,
    insights_sql,
    loading,
    loading_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_matches_sql

QUERIES = {
    streams.stream_load_transactions: streams_sql.STREAM_LOAD_TRANSACTIONS,
    streams.stream_dedup_transactions: streams_sql.STREAM_DEDUP_TRANSACTIONS,
    streams.stream_terminal_history: streams_sql.STREAM_TERMINAL_HISTORY,
    streams.stream_document_alerts: streams_sql.STREAM_DOCUMENT_ALERTS,
    streams.stream_city_hops: streams_sql.STREAM_CITY_HOPS,
    streams.stream_amount_probes: streams_sql.STREAM_AMOUNT_PROBES,
    streams.stream_reject_windows: streams_sql.STREAM_REJECT_WINDOWS,
    streams.stream_blacklist_matches: streams_sql.STREAM_BLACKLIST_MATCHES,
    streams.stream_fraud_report: streams_sql.STREAM_FRAUD_REPORT,
    loading.extract_increments: loading_sql.EXTRACT_INCREMENTS,
    loading.key_snapshots: loading_sql.KEY_SNAPSHOTS,
    loading.load_clients_history: loading_sql.LOAD_CLIENTS_HISTORY,
    loading.load_accounts_history: loading_sql.LOAD_ACCOUNTS_HISTORY,
    loading.load_cards_history: loading_sql.LOAD_CARDS_HISTORY,
    loading.load_terminals_history: loading_sql.LOAD_TERMINALS_HISTORY,
    loading.advance_marks: loading_sql.ADVANCE_MARKS,
    loading.load_transactions: loading_sql.LOAD_TRANSACTIONS,
    loading.load_blacklist: loading_sql.LOAD_BLACKLIST,
    loading.transaction_rejects: loading_sql.TRANSACTION_REJECTS,
    loading.sync_clients_history: loading_sql.SYNC_CLIENTS_HISTORY,
    loading.sync_accounts_history: loading_sql.SYNC_ACCOUNTS_HISTORY,
    loading.sync_cards_history: loading_sql.SYNC_CARDS_HISTORY,
    loading.resync_clients_history: loading_sql.RESYNC_CLIENTS_HISTORY,
    loading.sync_terminals_history: loading_sql.SYNC_TERMINALS_HISTORY,
    loading.backfill_terminal_history: loading_sql.BACKFILL_TERMINAL_HISTORY,
    loading.terminal_daily_changes: loading_sql.TERMINAL_DAILY_CHANGES,
    loading.merge_transactions: loading_sql.MERGE_TRANSACTIONS,
    loading.merge_blacklist: loading_sql.MERGE_BLACKLIST,
    insights.fraud_daily_summary: insights_sql.FRAUD_DAILY_SUMMARY,
    insights.fraud_top_clients: insights_sql.FRAUD_TOP_CLIENTS,
    insights.fraud_terminal_rates: insights_sql.FRAUD_TERMINAL_RATES,
    insights.fraud_cases: insights_sql.FRAUD_CASES,
    insights.amount_probe_chains: insights_sql.AMOUNT_PROBE_CHAINS,
    insights.cities_within_hour: insights_sql.CITIES_WITHIN_HOUR,
    insights.city_hop_routes: insights_sql.CITY_HOP_ROUTES,
    insights.card_velocity: insights_sql.CARD_VELOCITY,
    insights.daily_turnover: insights_sql.DAILY_TURNOVER,
    insights.blacklist_exposure: insights_sql.BLACKLIST_EXPOSURE,
    insights.expiry_outlook: insights_sql.EXPIRY_OUTLOOK,
    insights.linked_client_groups: insights_sql.LINKED_CLIENT_GROUPS,
    insights.blacklist_distance: insights_sql.BLACKLIST_DISTANCE,
    insights.terminal_risk_spread: insights_sql.TERMINAL_RISK_SPREAD,
    insights.compromised_terminals: insights_sql.COMPROMISED_TERMINALS,
}
SETUPS = {
    "sample": ("spark", "sample_snapshot"),
    "awkward": ("spark", "awkward_snapshot"),
    "large_plans": ("large_plans", "awkward_snapshot"),
    "empty": ("spark", "empty_snapshot"),
}


@pytest.fixture(scope="module")
def comparisons(request: pytest.FixtureRequest) -> Iterator[dict[tuple, Future]]:
    def compare(query, setup, session, folder):
        assert_matches_sql(
            query(session, folder),
            QUERIES[query],
            folder,
            may_be_empty=setup == "empty",
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (query, setup): pool.submit(
            compare, query, setup, *map(request.getfixturevalue, SETUPS[setup])
        )
        for query, setup in map(itemgetter("query", "setup"), selected_params)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", SETUPS)
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(comparisons, query, setup):
    comparisons[query, setup].result()
