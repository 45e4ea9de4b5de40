"""Tests for the ML models: holdout performance, invariants, and degenerate training data."""

import random
from datetime import date, datetime
from functools import partial

import numpy as np
import pytest

from nightledger.model import TRANSACTIONS_TABLE
from nightledger.models import fraud_score, segments
from nightledger.queries import estimates
from nightledger.queries.snapshot import CARDHOLDER_ENTITIES, Snapshot
from nightledger.runtime import run_concurrently
from tests.snapshots import EdgeCaseBankGenerator, write_snapshot
from tests.support import make_fact_row, make_raw_row, make_valid_bank_tables

SCORING_START = datetime(2024, 2, 20)


def test_fraud_model_achieves_high_holdout_auc_and_records_it(
    spark, sample_snapshot, warehouse
):
    snapshot = Snapshot(spark, sample_snapshot)
    with warehouse.begin() as batch:
        resolved_df = snapshot.resolved(blacklist=True)
        fraud_score.train_and_score(
            batch, resolved_df, date(2024, 2, 20), snapshot.profile.row_count
        )

    scores = warehouse.read(fraud_score.SCORES_TABLE).collect()
    assert len(scores) == resolved_df.filter("trans_date >= '2024-02-20'").count()
    positive_scores, negative_scores = (
        [row.score for row in scores if row.fraud_label == label] for label in (1, 0)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert auc > 0.8
    assert warehouse.read(fraud_score.QUALITY_TABLE).first().auc == pytest.approx(auc)


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path, awkward_snapshot):
    tables = EdgeCaseBankGenerator().tables()
    tables[TRANSACTIONS_TABLE] = [
        (*row[:-1], 1) if row[1] and row[1] >= SCORING_START else row
        for row in tables[TRANSACTIONS_TABLE]
    ]
    folders = (awkward_snapshot, write_snapshot(tmp_path, tables))
    scored_dfs = run_concurrently(
        spark,
        *[partial(estimates.fraud_score_model, spark, folder) for folder in folders],
    )
    original_scores, relabelled_scores = (
        dict(df.select("tran_id", "score").collect()) for df in scored_dfs
    )
    assert original_scores == relabelled_scores
    assert all(0 <= score <= 1 for score in original_scores.values())


def test_client_segmentation_converges_to_stable_clusters(
    spark, sample_snapshot, warehouse
):
    with warehouse.begin() as batch:
        clients = segments.segment_clients(
            batch, Snapshot(spark, sample_snapshot).resolved(CARDHOLDER_ENTITIES), 5
        ).collect()
    features = np.array(
        [(np.log(row[1]), np.log1p(row[2]), row[3], row[4]) for row in clients]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in clients])
    assert set(labels) == set(range(5))

    cluster_means = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.linalg.norm(features[:, None] - cluster_means, axis=2).argmin(axis=1)
        == labels
    ).mean() >= 0.97
    centroids = [
        row.centre
        for row in warehouse.read(segments.CENTRES_TABLE).orderBy("segment").collect()
    ]
    assert np.allclose(centroids, cluster_means, atol=0.05)
    assert warehouse.read(segments.SCALING_TABLE).count() == 1


@pytest.fixture
def creatures_of_habit(tmp_path) -> str:
    """Write a snapshot of synthetic clients who pay about 100 at noon in one city, plus one anomaly of each type."""
    rng = random.Random(0)
    facts = [
        make_fact_row(
            f"{name}{day}",
            f"2024-02-{day:02} 12:30",
            name,
            amt=amount,
            result="REJECT" if day == 1 else "SUCCESS",
        )
        for day, amount in enumerate([rng.randint(80, 120) for _ in range(25)], 1)
        for name in ("ann", "bob")
    ]
    raw_rows = [
        make_raw_row("usual", "2024-02-27 12:40:00", "ann", amt="100"),
        make_raw_row("amount", "2024-02-27 12:40:00", "ann", amt="90000"),
        make_raw_row("hour", "2024-02-27 03:00:00", "ann", amt="100"),
        make_raw_row("city", "2024-02-27 12:40:00", "ann", "south", amt="100"),
        make_raw_row("nothing known", "", "", "", amt=""),
        make_raw_row("ann1", "2024-02-01 12:30:00", "ann"),
    ]
    landing_rows = [(*row, "transactions_27022024.csv") for row in raw_rows]
    tables = make_valid_bank_tables("ann", "bob") | {
        TRANSACTIONS_TABLE: facts,
        "landing_transactions": landing_rows,
    }
    return write_snapshot(tmp_path, tables)


def test_unusual_amount_hour_or_city_increases_anomaly_score(spark, creatures_of_habit):
    scored_by_id = {
        row.tran_id: row
        for row in estimates.transaction_anomaly_scores(
            spark, creatures_of_habit
        ).collect()
    }
    assert scored_by_id.keys() == {"usual", "amount", "hour", "city", "nothing known"}
    for reason in ("amount", "hour", "city"):
        assert scored_by_id[reason].main_reason == reason
        assert scored_by_id[reason].score > scored_by_id["usual"].score + 3
    assert scored_by_id["nothing known"].score == 0


def test_identical_clients_share_segment_and_unlabelled_data_gives_neutral_scores(
    spark, creatures_of_habit
):
    clients, scores = run_concurrently(
        spark,
        lambda: estimates.client_segments(spark, creatures_of_habit).collect(),
        lambda: estimates.fraud_score_model(spark, creatures_of_habit).collect(),
    )
    assert [(row.transactions, row.reject_share, row.segment) for row in clients] == [
        (25, 0.04, 0)
    ] * 2
    assert [row.score for row in scores] == [0.5] * 12
