"""Sketch-based estimates and ML models. These have no reference SQL, so the tests check their error bounds."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightledger.analytics import sketches
from nightledger.model import CLIENTS, TERMINALS
from nightledger.models import fraud_score, habits, segments
from nightledger.operators.transactions import (
    deduplicate_transactions,
    parse_transactions,
    profile_transactions,
    get_new_transactions,
)
from nightledger.queries.snapshot import CARDHOLDER_ENTITIES, Snapshot
from nightledger.runtime import materialize, run_concurrently
from nightledger.sources.landing import TRANSACTION_FEED


def approx_active_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Store a card sketch per city and day, and use the sketches to estimate daily and weekly active cards."""
    snapshot = Snapshot(spark, folder)
    enriched = snapshot.resolver([TERMINALS]).resolve(snapshot.facts, snapshot.profile)
    return sketches.estimate_active_cards(
        snapshot.store(
            "daily_card_sketches", sketches.build_daily_card_sketches(enriched)
        )
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate amount quantiles by operation type and result, as a basis for alert thresholds."""
    return sketches.estimate_amount_quantiles(Snapshot(spark, folder).facts)


def approx_heavy_hitters(
    spark: SparkSession, folder: str, min_share: float = 0.0015
) -> DataFrame:
    """Find the cards and terminals that account for a large share of all transactions."""
    return sketches.find_heavy_hitters(Snapshot(spark, folder).facts, min_share)


def blacklist_prescreen(spark: SparkSession, folder: str) -> DataFrame:
    """Store a blacklist Bloom filter, which contains no passport numbers, and screen all clients against it."""
    snapshot = Snapshot(spark, folder)
    bloom_filter = snapshot.store(
        "blacklist_filter", sketches.build_blacklist_bloom_filter(snapshot.blacklist)
    )
    return sketches.prescreen_clients(snapshot.bank.read(spark, CLIENTS), bloom_filter)


def fraud_score_model(
    spark: SparkSession, folder: str, first_scored_day: date = date(2024, 2, 20)
) -> DataFrame:
    """Train a fraud model on earlier labelled transactions, and score those from ``first_scored_day`` onward."""
    snapshot = Snapshot(spark, folder)
    enriched = snapshot.resolved(blacklist=True, left_out=fraud_score.UNUSED_COLUMNS)
    with snapshot.empty_warehouse().begin() as batch:
        return fraud_score.train_and_score(
            batch, enriched, first_scored_day, snapshot.profile.row_count
        )


def client_segments(
    spark: SparkSession, folder: str, num_segments: int = 5
) -> DataFrame:
    """Segment clients by card usage, and return each client's usage metrics and segment."""
    snapshot = Snapshot(spark, folder)
    with snapshot.empty_warehouse().begin() as batch:
        return segments.segment_clients(
            batch, snapshot.resolved(CARDHOLDER_ENTITIES), num_segments
        )


def transaction_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Build client baselines from stored transactions, and compute an anomaly score for each newly landed one."""
    snapshot = Snapshot(spark, folder)
    resolver = snapshot.resolver(repeated_use=True)
    landed = snapshot.landed(TRANSACTION_FEED)
    historical = resolver.resolve(
        deduplicate_transactions(snapshot.facts), snapshot.profile
    )
    incoming = resolver.resolve(
        get_new_transactions(parse_transactions(landed), snapshot.facts),
        profile_transactions(landed),
    )
    baselines, incoming = run_concurrently(
        spark,
        partial(snapshot.store, "client_habits", habits.learn(historical)),
        partial(materialize, incoming),
    )
    return habits.ClientBaselines(baselines).anomaly_scores(
        incoming, profile_transactions(incoming)
    )
