"""Incremental maintenance of the full corrected report as transactions land.

A late row can add, change or retract an event: it may fall between two adjacent rows, or predate the stored row
with the same ID and supersede it. Resolved transactions are partitioned by day, so each micro-batch reclassifies
only the rows near its changes and rewrites only those partitions of the report. A narrow index maps each ID to
its day partition, so no other partitions are read.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.times import timestamp_literal
from nightledger.model import TRANSACTION_COLUMNS, TRANSACTIONS_TABLE
from nightledger.operators import events, rules
from nightledger.operators.changed_spans import ChangedSpans
from nightledger.operators.resolve import DimensionResolver
from nightledger.operators.skew import Lookup
from nightledger.operators.transactions import (
    TIME_ORDER,
    profile_transactions,
    prefilter_by_ids,
)
from nightledger.plans import loads
from nightledger.runtime import materialize, run_concurrently
from nightledger.sources.warehouse import Batch, DayPartitions, Warehouse
from nightledger.streaming.runner import run_available_now

REPORT_TABLE = "live_report"
RESOLVED_TABLE = "live_report_resolved"
DISPLACED_TABLE = "live_report_displaced"
INDEX_TABLE = "live_report_index"

_RESOLVED_COLUMNS = tuple(
    dict.fromkeys([*TRANSACTION_COLUMNS, *rules.INPUT_COLUMNS, "blacklisted"])
)


def maintain_live_report(
    landed: DataFrame,
    warehouse: Warehouse,
    resolver: DimensionResolver,
    business_date: date,
) -> DataFrame:
    """Append the stream's new rows to the fact table, then update and return the report.

    The report is initialized from the full fact table. Later runs must use the same histories, blacklist and date.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        appended_df = loads.append_transactions(batch, batch_df)
        if batch.has(REPORT_TABLE):
            _update_report(
                batch,
                materialize(_compute_changes(batch, appended_df, resolver)),
                resolver,
                business_date,
            )
        else:
            _initialize_report(batch, resolver, business_date)

    run_available_now(landed, warehouse, REPORT_TABLE, process_batch)
    if not warehouse.begin().has(REPORT_TABLE):
        with warehouse.begin() as batch:
            _initialize_report(batch, resolver, business_date)
    return warehouse.read(REPORT_TABLE)


def _initialize_report(
    batch: Batch, resolver: DimensionResolver, business_date: date
) -> None:
    facts_df = batch.read(TRANSACTIONS_TABLE)
    batch.write_by_day(
        RESOLVED_TABLE,
        _deduplicate_and_resolve(batch, facts_df, resolver),
        "trans_date",
        source=facts_df,
    )
    resolved_df = batch.read(RESOLVED_TABLE)
    profile = profile_transactions(resolved_df)
    classified_df = events.classify(resolved_df, business_date, profile.row_count)
    batch.write_by_day(
        REPORT_TABLE, events.describe_hits(classified_df, resolver, profile), "event_dt"
    )


def _compute_changes(
    batch: Batch, appended_df: DataFrame, resolver: DimensionResolver
) -> DataFrame:
    """Return the appended rows that become current for their ID (``wins`` is true) and the rows they supersede.

    Each side has one row per ID, so each window partition holds at most two rows.
    """
    if not batch.has(INDEX_TABLE):
        _append_to_index(batch, batch.read(RESOLVED_TABLE))
    id_lookup = Lookup.stored(appended_df.select("tran_id").distinct(), "tran_id")
    index_matches_df = prefilter_by_ids(batch.read(INDEX_TABLE), id_lookup).join(
        id_lookup.rows, "tran_id", "left_semi"
    )
    days = [
        day
        for (day,) in index_matches_df.selectExpr("string(day)").distinct().collect()
    ]
    existing_df = _read_current_rows(
        batch, days, lambda df: prefilter_by_ids(df, id_lookup)
    ).join(id_lookup.rows, "tran_id", "left_semi")
    id_window = Window.partitionBy("tran_id").orderBy(
        *map(F.asc_nulls_last, TIME_ORDER), "arrival"
    )
    candidates_df = _deduplicate_and_resolve(batch, appended_df, resolver).unionByName(
        existing_df
    )
    return candidates_df.withColumn("wins", F.row_number().over(id_window) == 1).filter(
        f"wins = (arrival = {batch.number})"
    )


def _update_report(
    batch: Batch,
    changes_df: DataFrame,
    resolver: DimensionResolver,
    business_date: date,
) -> None:
    added_df = changes_df.filter("wins").drop("wins")
    spans = ChangedSpans(changes_df)
    days, *_ = run_concurrently(
        batch.spark,
        spans.days,
        lambda: batch.write_by_day(RESOLVED_TABLE, added_df, "trans_date"),
        lambda: _append_to_index(batch, added_df),
        lambda: batch.append(
            DISPLACED_TABLE, changes_df.filter("NOT wins").select("tran_id", "arrival")
        ),
    )
    profile = profile_transactions(batch.read(RESOLVED_TABLE, days=days))
    classified_df = events.classify(
        _read_current_rows(batch, days, spans.context), business_date, profile.row_count
    )
    no_client_df = added_df.filter("client_id IS NULL").withColumn(
        "rule", rules.match_document_rule(timestamp_literal(business_date))
    )
    recomputed_df = events.describe_hits(
        spans.affected(classified_df).unionByName(no_client_df), resolver, profile
    )
    unchanged_df = spans.unaffected(
        batch.read(REPORT_TABLE, days=days), "event_dt"
    ).join(changes_df, "tran_id", "left_anti")
    batch.write_by_day(
        REPORT_TABLE, unchanged_df.union(recomputed_df), "event_dt", replacing=days
    )


def _deduplicate_and_resolve(
    batch: Batch, transactions_df: DataFrame, resolver: DimensionResolver
) -> DataFrame:
    """Keep the first row per ID and resolve its dimensions. ``tran_id`` and ``arrival`` form its key from then on."""
    resolved_df = resolver.resolve_distinct(
        transactions_df, profile_transactions(transactions_df)
    )
    return resolved_df.selectExpr(*_RESOLVED_COLUMNS, f"{batch.number} AS arrival")


def _append_to_index(batch: Batch, resolved_df: DataFrame) -> None:
    batch.append(
        INDEX_TABLE, resolved_df.select("tran_id", F.to_date("trans_date").alias("day"))
    )


def _read_current_rows(
    batch: Batch, days: DayPartitions, filter_rows: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read the resolved rows for ``days``, apply ``filter_rows``, and exclude superseded rows."""
    superseded_df = batch.read(DISPLACED_TABLE, "tran_id string, arrival int")
    return filter_rows(batch.read(RESOLVED_TABLE, days=days)).join(
        superseded_df, ["tran_id", "arrival"], "left_anti"
    )
