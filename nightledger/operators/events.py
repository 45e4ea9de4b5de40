"""The corrected fraud report: classify each transaction once, using point-in-time dimension versions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.text import full_name
from nightledger.functions.times import timestamp_literal
from nightledger.operators import rules
from nightledger.operators.resolve import DimensionResolver
from nightledger.operators.skew import Profile
from nightledger.operators.transactions import profile_transactions

# The minimal columns to keep for a rule hit; the rest can be looked up again.
HIT_COLUMNS = ("tran_id", "trans_date", "card_num", "rule")


def classify(resolved: DataFrame, business_date: date, row_count: int) -> DataFrame:
    """Add ``rule`` to deduplicated, resolved transactions: the first of the four rules that matches, or null.

    Document rules are evaluated before the shuffle by client to avoid shuffling their input columns.
    """
    checked = resolved.withColumn(
        "rule", rules.match_document_rule(timestamp_literal(business_date))
    )
    windowed = rules.with_neighbours(checked, rules.NEIGHBOUR_OFFSETS, row_count)
    return windowed.withColumn(
        "rule", F.coalesce("rule", rules.match_sequence_rule())
    ).drop(*rules.NEIGHBOUR_OFFSETS)


def fraud_events(
    facts: DataFrame, resolver: DimensionResolver, business_date: date
) -> DataFrame:
    """Build the fraud report for a fact table, with one row per distinct transaction that matches a rule.

    Names, passport and phone account for most of the row size, and few transactions are reported. For large
    tables, these columns are therefore excluded from the shuffle by client and looked up again for the hits.
    """
    profile = profile_transactions(facts)
    classified = classify(
        resolver.resolve_distinct(facts, profile), business_date, profile.row_count
    )
    return (
        describe_hits(classified, resolver, profile)
        if profile.is_large
        else _select_fraud_events(classified)
    )


def fraud_hits(
    facts: DataFrame, resolver: DimensionResolver, business_date: date
) -> DataFrame:
    """Return the same transactions as ``fraud_events``, with only the ``HIT_COLUMNS``."""
    profile = profile_transactions(facts)
    classified = classify(
        resolver.resolve_distinct(facts, profile), business_date, profile.row_count
    )
    return classified.filter("rule IS NOT NULL").select(*HIT_COLUMNS)


def describe_hits(
    classified: DataFrame, resolver: DimensionResolver, profile: Profile
) -> DataFrame:
    """Build report rows for transactions that matched a rule. The input only needs the ``HIT_COLUMNS``."""
    hits = classified.filter("rule IS NOT NULL").select(*HIT_COLUMNS)
    return _select_fraud_events(resolver.resolve(hits, profile, with_terminal=False))


def _select_fraud_events(classified: DataFrame) -> DataFrame:
    hits = classified.filter("rule IS NOT NULL").withColumn("fio", full_name())
    return hits.select("tran_id", "client_id", "rule", *rules.report_fields())
