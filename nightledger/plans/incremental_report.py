"""Incremental version of the corrected report: each event is appended once, by the first nightly run to detect it.

Transactions are resolved once on ingestion and stored partitioned by day. After the first run, sequence rules are
evaluated only around new transactions. Document rules are evaluated on new transactions and on older ones whose
passport or contract has just become invalid. To locate those, a state table holds one row per client's set of
still-valid documents, with the days on which they were used.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import timestamp_literal
from nightledger.model import TRANSACTIONS_TABLE
from nightledger.operators import events, rules
from nightledger.operators.blacklist import with_blacklisted
from nightledger.operators.changed_spans import ChangedSpans
from nightledger.operators.resolve import DimensionResolver
from nightledger.operators.sieve import join_with_bloom_filter
from nightledger.operators.skew import Lookup
from nightledger.operators.transactions import profile_transactions
from nightledger.plans import loads
from nightledger.runtime import materialize, run_concurrently, union_all
from nightledger.sources.warehouse import Batch, Warehouse

RESOLVED_TABLE = "resolved_by_day"
DOCUMENTS_TABLE = "used_documents"

_DOCUMENT_COLUMNS = ("passport_num", "passport_valid_to", "valid_to")
# Hashed join key, cheap to compute for every stored transaction. Matches are then verified column by column.
_DOCUMENT_HASH_EXPR = f"xxhash64({', '.join(_DOCUMENT_COLUMNS)})"


def report_night(
    warehouse: Warehouse,
    resolver: DimensionResolver,
    landed: DataFrame,
    blacklist: DataFrame,
    night: date,
) -> DataFrame:
    """Merge a night's ``landed`` transactions into the fact table, then append and return the new events.

    Only ``blacklist`` entries from files dated on or before ``night`` apply. Reported events are never updated or
    deleted, and rerunning a night appends nothing. This job must be the only writer to the fact table.
    """
    with warehouse.begin() as batch:
        is_initial_load = not batch.has(RESOLVED_TABLE)
        inserted_df = loads.merge_transactions(batch, landed)
        unresolved_df = (
            batch.read(TRANSACTIONS_TABLE) if is_initial_load else inserted_df
        )
        resolve = resolver.resolve_distinct if is_initial_load else resolver.resolve
        new_df = materialize(
            resolve(unresolved_df, profile_transactions(unresolved_df)).select(
                *rules.INPUT_COLUMNS, "card_num", "passport_num"
            )
        )
        invalid_documents, spans, _ = run_concurrently(
            batch.spark,
            lambda: _find_newly_invalid_documents(
                batch, new_df, blacklist.filter(F.col("batch_dt") <= night), night
            ),
            lambda: None if is_initial_load else ChangedSpans(new_df),
            lambda: batch.write_by_day(
                RESOLVED_TABLE, new_df, "trans_date", source=new_df
            ),
        )
        classified_dfs = run_concurrently(
            batch.spark,
            lambda: _find_invalid_document_transactions(batch, invalid_documents),
            lambda: _get_transactions_with_neighbours(batch, new_df, spans).withColumn(
                "rule", rules.match_sequence_rule()
            ),
        )
        hits = loads.stage_unreported_hits(
            batch, _get_first_matching_rules(*classified_dfs)
        )
        return loads.append_events(
            batch,
            events.describe_hits(hits, resolver, profile_transactions(hits)),
            night,
        )


def _find_newly_invalid_documents(
    batch: Batch, new_df: DataFrame, blacklist: DataFrame, night: date
) -> DataFrame:
    """Update the state table and return documents matching a ``rule``, with the ``days`` of their unflagged usage."""
    usage_df = new_df.selectExpr(
        *_DOCUMENT_COLUMNS, "array(string(to_date(trans_date))) AS days"
    ).distinct()
    row_count = new_df.count()
    if batch.has(DOCUMENTS_TABLE):
        previously_valid_df = (
            batch.read(DOCUMENTS_TABLE).filter("rule IS NULL").drop("rule")
        )
        usage_df = usage_df.union(previously_valid_df)
        row_count = row_count + previously_valid_df.count()
    merged_df = usage_df.groupBy(*_DOCUMENT_COLUMNS).agg(
        F.expr("array_distinct(flatten(collect_list(days))) AS days")
    )
    flagged_df = with_blacklisted(merged_df, blacklist, row_count)
    classified_df = flagged_df.select(
        *_DOCUMENT_COLUMNS,
        "days",
        rules.match_document_rule(timestamp_literal(night)).alias("rule"),
    )
    return batch.replace(DOCUMENTS_TABLE, classified_df).filter("rule IS NOT NULL")


def _find_invalid_document_transactions(
    batch: Batch, invalid_documents: DataFrame
) -> DataFrame:
    """Return transactions that used ``invalid_documents``, with the matching ``rule``."""
    days = [
        day
        for (day,) in invalid_documents.select(F.explode("days")).distinct().collect()
    ]
    resolved_df = batch.read(RESOLVED_TABLE, days=days)
    usage_df = resolved_df.selectExpr(
        "tran_id",
        "trans_date",
        "card_num",
        *_DOCUMENT_COLUMNS,
        f"{_DOCUMENT_HASH_EXPR} AS documents",
    )
    lookup_df = invalid_documents.selectExpr(
        f"{_DOCUMENT_HASH_EXPR} AS _invalid",
        "rule",
        *[f"{name} AS _{name}" for name in _DOCUMENT_COLUMNS],
    )
    matched_df = join_with_bloom_filter(
        usage_df,
        "documents",
        Lookup(lookup_df, "_invalid", invalid_documents.count()),
        ["tran_id"],
        "inner",
    )
    return matched_df.filter(
        " AND ".join(f"{name} <=> _{name}" for name in _DOCUMENT_COLUMNS)
    )


def _get_transactions_with_neighbours(
    batch: Batch, new_df: DataFrame, spans: ChangedSpans | None
) -> DataFrame:
    """Add lead/lag columns to transactions affected by ``spans``, or to all of ``new_df`` on the initial load."""
    if spans is None:
        return rules.with_neighbours(new_df, rules.NEIGHBOUR_OFFSETS, new_df.count())
    context_df = batch.read(RESOLVED_TABLE, days=spans.days())
    return spans.affected(
        rules.with_neighbours(
            spans.context(context_df), rules.NEIGHBOUR_OFFSETS, context_df.count()
        )
    )


def _get_first_matching_rules(*classified_dfs: DataFrame) -> DataFrame:
    hits = union_all(df.select(*events.HIT_COLUMNS) for df in classified_dfs).filter(
        "rule IS NOT NULL"
    )
    return hits.groupBy("tran_id", "trans_date", "card_num").agg(
        F.min("rule").alias("rule")
    )
