"""Tests for the reports' physical plans: what they scan and how often transactions are shuffled."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from nightledger.limits import BROADCAST_ROWS, TASK_ROWS
from nightledger.model import TERMINALS
from nightledger.operators import transactions
from nightledger.operators.resolve import DimensionResolver
from nightledger.operators.skew import Lookup
from nightledger.queries.snapshot import Snapshot
from tests.comparing import to_multiset
from tests.support import PAST_DATETIME, make_fact_row, create_session, table

BUSINESS_DATE = date(2024, 2, 26)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def snapshot(spark, sample_snapshot) -> Snapshot:
    """Configure the sample to act as a large fact table skewed on one card, with broadcastable history tables."""
    settings = {TASK_ROWS.setting: 5_000, "spark.sql.maxMetadataStringLength": 10_000}
    return Snapshot(create_session(spark, settings), sample_snapshot)


def test_key_with_many_versions_does_not_materialize_facts_or_change_results(snapshot):
    days = [PAST_DATETIME + timedelta(days=offset) for offset in range(1_001)]
    versions = [("unused", "POS", str(day), None, day, day, "N") for day in days]
    histories = snapshot.histories()
    histories[TERMINALS] = histories[TERMINALS].union(
        table(snapshot.spark, TERMINALS.history_table, versions)
    )
    resolved_df = DimensionResolver(histories).resolve(
        transactions.deduplicate_transactions(snapshot.facts), snapshot.profile
    )
    assert set(snapshot.facts.inputFiles()) <= set(resolved_df.inputFiles())
    assert to_multiset(resolved_df) == to_multiset(snapshot.resolved())


def test_merge_by_id_prefilters_stored_rows_to_candidate_matches(
    spark, sample_snapshot
):
    stored_df = Snapshot(
        create_session(spark, {BROADCAST_ROWS.setting: 0}), sample_snapshot
    ).facts
    incoming_df = stored_df.filter("tran_id LIKE '%00' OR tran_id IS NULL")
    candidates = to_multiset(
        transactions.prefilter_by_ids(
            stored_df,
            Lookup.stored(incoming_df.select("tran_id").distinct(), "tran_id"),
        )
    )
    assert to_multiset(incoming_df) <= candidates
    assert (candidates - to_multiset(incoming_df)).total() < 0.01 * stored_df.count()


def test_id_sampling_filter_is_pushed_down_to_scan(snapshot, plan_of):
    plan = plan_of(snapshot.resolved().filter(F.xxhash64("tran_id") % 100 == 0))
    (scan,) = (line for line in plan.splitlines() if "fact_transactions" in line)
    assert "xxhash64" in scan
