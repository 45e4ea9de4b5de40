"""Streaming alerts on landed transactions. Each job processes new data incrementally and returns its alert table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.amounts import total
from nightledger.model import TRANSACTION_COLUMNS
from nightledger.operators import rules
from nightledger.operators.blacklist import parse_blacklist
from nightledger.operators.changed_spans import ChangedSpans
from nightledger.operators.ordered import KeyOrder, Offsets, with_lead_lag
from nightledger.operators.resolve import DimensionResolver
from nightledger.operators.sieve import BloomFilter
from nightledger.operators.skew import Lookup, join_evenly
from nightledger.operators.transactions import (
    TIME_ORDER,
    parse_transactions,
    profile_transactions,
    get_new_rows,
    prefilter_by_ids,
)
from nightledger.runtime import materialize, run_concurrently, union_all
from nightledger.sources.warehouse import Batch, DayPartitions, Warehouse
from nightledger.streaming.runner import run_available_now

DOCUMENT_ALERTS_TABLE = "document_alerts"
CITY_HOPS_TABLE = "city_hops"
AMOUNT_PROBES_TABLE = "amount_probes"
WINDOWS_TABLE = "reject_windows"
MATCHES_TABLE = "blacklist_matches"
USES_TABLE = "passport_uses"
ENTRIES_TABLE = "passport_entries"

_DOCUMENT_ALERTS = (
    "tran_id string, business_dt date, event_dt timestamp_ntz, rule int, client_id string, passport string, "
    "phone string"
)
_SEQUENCE_ALERT = "tran_id string, client_id string, trans_date timestamp_ntz"
_CITY_HOPS = f"{_SEQUENCE_ALERT}, city string, next_tran_id string, next_city string, gap_seconds bigint"
_AMOUNT_PROBES = f"{_SEQUENCE_ALERT}, first_amt decimal(12,2), second_amt decimal(12,2), amt decimal(12,2), span_seconds bigint"
_WINDOWS = "terminal string, window_start timestamp_ntz, transactions bigint, rejects bigint, rejected_amt decimal(22,2)"
_USES = (
    "tran_id string, trans_date timestamp_ntz, client_id string, passport_num string"
)
_MATCHES = f"{_USES}, entry_dt timestamp_ntz, listed_before boolean"
_LISTED_BEFORE = "(entry_dt <= trans_date) IS TRUE AS listed_before"


def document_alerts(
    landed: DataFrame, warehouse: Warehouse, resolver: DimensionResolver
) -> DataFrame:
    """Alert on each row of a dated file whose passport or contract is invalid on the file's date."""

    def process_batch(batch: Batch, rows: DataFrame) -> None:
        enriched_df = resolver.resolve(
            parse_transactions(rows).filter("batch_dt IS NOT NULL"),
            profile_transactions(rows),
        )
        alerts_df = (
            enriched_df.withColumn(
                "rule",
                rules.match_document_rule(F.col("batch_dt").cast("timestamp_ntz")),
            )
            .filter("rule IS NOT NULL")
            .withColumnsRenamed(
                {
                    "batch_dt": "business_dt",
                    "trans_date": "event_dt",
                    "passport_num": "passport",
                }
            )
            .select(
                "tran_id",
                "business_dt",
                "event_dt",
                "rule",
                "client_id",
                "passport",
                "phone",
            )
        )
        batch.append(DOCUMENT_ALERTS_TABLE, alerts_df)

    run_available_now(landed, warehouse, DOCUMENT_ALERTS_TABLE, process_batch)
    return warehouse.read(DOCUMENT_ALERTS_TABLE, _DOCUMENT_ALERTS)


def city_hops(
    landed: DataFrame, warehouse: Warehouse, resolver: DimensionResolver
) -> DataFrame:
    """Incrementally update city hop alerts. A late-arriving row between two others can create or retract an alert."""
    _run_sequence_alerts(
        landed,
        warehouse,
        resolver,
        CITY_HOPS_TABLE,
        rules.LEAD_OFFSETS,
        rules.city_hops,
    )
    return warehouse.read(CITY_HOPS_TABLE, _CITY_HOPS)


def amount_probes(
    landed: DataFrame, warehouse: Warehouse, resolver: DimensionResolver
) -> DataFrame:
    """Incrementally update amount probe alerts, including those whose three attempts span micro-batches."""
    _run_sequence_alerts(
        landed,
        warehouse,
        resolver,
        AMOUNT_PROBES_TABLE,
        rules.LAG_OFFSETS,
        rules.amount_probes,
    )
    return warehouse.read(AMOUNT_PROBES_TABLE, _AMOUNT_PROBES)


def reject_windows(
    landed: DataFrame, warehouse: Warehouse, min_rejects: int = 2
) -> DataFrame:
    """Return the 20-minute windows, sliding every 10 minutes, where a terminal has at least ``min_rejects`` rejects.

    Counts are stored for all windows because a late-arriving reject can bring any of them up to the threshold.
    """

    def process_batch(batch: Batch, rows: DataFrame) -> None:
        new_df = (
            parse_transactions(rows)
            .filter("terminal IS NOT NULL")
            .withColumn("window", F.window("trans_date", "20 minutes", "10 minutes"))
            .selectExpr(
                "terminal",
                "window.start AS window_start",
                "1L AS transactions",
                "if(oper_result = 'REJECT', 1L, 0L) AS rejects",
                "if(oper_result = 'REJECT', amt, NULL) AS rejected_amt",
            )
        )
        days = _get_distinct_days(new_df, "window_start")
        totals_df = (
            batch.read(WINDOWS_TABLE, _WINDOWS, days)
            .union(new_df)
            .groupBy("terminal", "window_start")
            .agg(
                F.sum("transactions").alias("transactions"),
                F.sum("rejects").alias("rejects"),
                total("rejected_amt").alias("rejected_amt"),
            )
        )
        batch.write_by_day(WINDOWS_TABLE, totals_df, "window_start", replacing=days)

    run_available_now(landed, warehouse, WINDOWS_TABLE, process_batch)
    return warehouse.read(WINDOWS_TABLE, _WINDOWS).filter(
        F.col("rejects") >= min_rejects
    )


def blacklist_matches(
    landed: DataFrame,
    blacklist: DataFrame,
    warehouse: Warehouse,
    resolver: DimensionResolver,
) -> DataFrame:
    """Join transactions to the entries of a ``blacklist`` stream, regardless of arrival order.

    The two streams are unioned, with nulls for missing columns. Both sides are deduplicated and stored, with
    transactions partitioned by day. New transactions are joined to all entries, and new entries to previously
    stored transactions, so each match is appended exactly once. If there are no new entries, only the day
    partitions touched by the micro-batch are read.
    """

    def process_batch(batch: Batch, rows: DataFrame) -> None:
        enriched_df = resolver.resolve(
            parse_transactions(rows.filter("tran_id IS NOT NULL")),
            profile_transactions(rows),
        )
        uses_df = enriched_df.select(
            "tran_id", "trans_date", "client_id", "passport_num"
        )
        entries_df = parse_blacklist(rows.filter("passport IS NOT NULL")).select(
            "passport_num", "entry_dt"
        )
        existing_entries_df = batch.read(ENTRIES_TABLE, entries_df.schema)
        new_uses_df, new_entries_df = run_concurrently(
            batch.spark,
            lambda: _get_new_passport_uses(batch, Lookup.stored(uses_df, "tran_id")),
            lambda: batch.append(
                ENTRIES_TABLE,
                get_new_rows(entries_df, existing_entries_df, entries_df.columns),
            ),
        )
        join_pairs = [(new_uses_df, existing_entries_df.union(new_entries_df))]
        if not new_entries_df.isEmpty():
            join_pairs.append((batch.read(USES_TABLE, _USES), new_entries_df))
        matches_df = union_all(_join_blacklist(*pair) for pair in join_pairs)
        run_concurrently(
            batch.spark,
            lambda: batch.write_by_day(USES_TABLE, new_uses_df, "trans_date"),
            lambda: batch.append(
                MATCHES_TABLE, matches_df.selectExpr("*", _LISTED_BEFORE)
            ),
        )

    run_available_now(
        landed.unionByName(blacklist, allowMissingColumns=True),
        warehouse,
        MATCHES_TABLE,
        process_batch,
    )
    return warehouse.read(MATCHES_TABLE, _MATCHES)


def _get_new_passport_uses(batch: Batch, uses: Lookup) -> DataFrame:
    incoming_df = uses.rows.filter("passport_num IS NOT NULL")
    existing_df = batch.read(
        USES_TABLE, _USES, _get_distinct_days(incoming_df, "trans_date")
    )
    return materialize(
        get_new_rows(
            incoming_df, prefilter_by_ids(existing_df, uses), incoming_df.columns
        )
    )


def _join_blacklist(uses_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Join passport uses to blacklist entries, prefiltering with a Bloom filter since few passports are listed."""
    bloom_filter = BloomFilter(entries_df.select("passport_num"), entries_df.count())
    return join_evenly(
        materialize(bloom_filter.passing(uses_df, "passport_num")),
        entries_df,
        "passport_num",
        "inner",
    )


def _run_sequence_alerts(
    landed: DataFrame,
    warehouse: Warehouse,
    resolver: DimensionResolver,
    table: str,
    offsets: Offsets,
    detect_alerts: Callable[[DataFrame], DataFrame],
) -> None:
    """Store streamed rows partitioned by day, and recompute alerts in the spans affected by each micro-batch."""
    order = KeyOrder(("client_id",), TIME_ORDER, sample_by=TIME_ORDER)
    columns = list(
        dict.fromkeys(
            [
                *TRANSACTION_COLUMNS,
                "client_id",
                *(source for source, _ in offsets.values()),
            ]
        )
    )

    def process_batch(batch: Batch, rows: DataFrame) -> None:
        enriched_df = resolver.resolve(
            parse_transactions(rows), profile_transactions(rows)
        )
        new_df = materialize(
            enriched_df.filter("client_id IS NOT NULL").select(*columns).distinct()
        )
        spans = ChangedSpans(new_df)
        days = spans.days()
        seen_df = batch.read(f"{table}_seen", new_df.schema, days).union(new_df)
        alerts_df = detect_alerts(
            with_lead_lag(
                spans.context(seen_df).distinct(), order, offsets, seen_df.count()
            )
        )
        merged_df = spans.unaffected(batch.read(table, alerts_df.schema, days)).union(
            spans.affected(alerts_df)
        )
        run_concurrently(
            batch.spark,
            lambda: batch.write_by_day(f"{table}_seen", new_df, "trans_date"),
            lambda: batch.write_by_day(table, merged_df, "trans_date", replacing=days),
        )

    run_available_now(landed, warehouse, table, process_batch)


def _get_distinct_days(rows: DataFrame, time_column: str) -> DayPartitions:
    return [
        day
        for (day,) in rows.select(F.to_date(time_column).cast("string"))
        .distinct()
        .collect()
    ]
