"""Fraud rule evaluation: rule overlap, threshold sensitivity, and backtesting against analyst labels."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.amounts import total
from nightledger.functions.times import timestamp_literal
from nightledger.operators import rules
from nightledger.runtime import create_single_row_df

# Maps each rule's name in the backtest to its boolean flag column.
RULE_FLAG_COLUMNS = {
    "passport": "passport_hit",
    "contract": "contract_hit",
    "city_hop": "city_hit",
    "amount_probe": "probe_hit",
}


def with_rule_flags(lead_lag_df: DataFrame, business_date: date) -> DataFrame:
    """Add a non-null boolean flag column for each rule, ignoring rule priority."""
    today = timestamp_literal(business_date)
    hits = (
        rules.is_passport_hit(today),
        rules.is_contract_hit(today),
        rules.is_city_hop_hit(),
        rules.is_amount_probe_hit(),
    )
    return lead_lag_df.withColumns(
        {
            flag: hit.eqNullSafe(True)
            for flag, hit in zip(RULE_FLAG_COLUMNS.values(), hits, strict=True)
        }
    )


def count_rule_overlap(flagged: DataFrame) -> DataFrame:
    """Aggregate transactions by combination of rule flags, showing overlaps that the report's rule priority hides."""
    return flagged.groupBy(*RULE_FLAG_COLUMNS.values()).agg(
        F.count("*").alias("transactions"), total("amt").alias("total_amt")
    )


def backtest(flagged: DataFrame) -> DataFrame:
    """Compute precision and recall against the analysts' ``fraud_label``, per rule and for all rules combined."""
    conditions = RULE_FLAG_COLUMNS | {
        "any": f"({' OR '.join(RULE_FLAG_COLUMNS.values())})"
    }
    counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.expr(f"count_if({condition}) AS hits"),
            F.expr(f"count_if({condition} AND fraud_label IN (0, 1)) AS reviewed_hits"),
            F.expr(f"count_if({condition} AND fraud_label = 1) AS confirmed_hits"),
            F.expr("count_if(fraud_label = 1) AS confirmed"),
        )
        for name, condition in conditions.items()
    ]
    return (
        flagged.agg(F.array(counts).alias("counts"))
        .select(F.inline("counts"))
        .withColumn("hit_precision", F.try_divide("confirmed_hits", "reviewed_hits"))
        .withColumn("hit_recall", F.try_divide("confirmed_hits", "confirmed"))
        .drop("confirmed")
    )


def sweep_thresholds(
    lead_lag_df: DataFrame, limits_in_minutes: Sequence[int]
) -> DataFrame:
    """Count hits and distinct clients for both time-based rules at each time limit, including zero counts."""
    max_limit = timedelta(minutes=max(limits_in_minutes))
    time_based_rules = F.explode(F.lit([rules.CITY_HOP_RULE, rules.AMOUNT_PROBE_RULE]))
    limits = F.explode(F.lit(list(limits_in_minutes)))
    is_city_hop = F.col("rule") == rules.CITY_HOP_RULE
    duration = F.when(
        is_city_hop & rules.is_city_hop_hit(max_limit),
        F.expr("next_trans_date - trans_date"),
    ).when(
        ~is_city_hop & rules.is_amount_probe_hit(max_limit),
        F.expr("trans_date - before_prev_date"),
    )
    hit_counts = (
        lead_lag_df.withColumn("rule", time_based_rules)
        .select("client_id", "rule", duration.alias("span"))
        .filter("span IS NOT NULL")
        .withColumn("limit_minutes", limits)
        .filter("span < limit_minutes * INTERVAL 1 MINUTE")
        .groupBy("rule", "limit_minutes")
        .agg(F.count("*").alias("hits"), F.count_distinct("client_id").alias("clients"))
    )
    grid = create_single_row_df(lead_lag_df.sparkSession).select(
        time_based_rules.alias("rule")
    )
    return (
        grid.withColumn("limit_minutes", limits)
        .join(hit_counts, ["rule", "limit_minutes"], "left")
        .fillna(0)
    )


def compare_reports(classic_hits: DataFrame, classified: DataFrame) -> DataFrame:
    """Return the (transaction, rule) pairs whose row counts differ between the classic and corrected reports."""
    classic_counts = classic_hits.selectExpr(
        "tran_id", "rule", "hits AS original_rows", "0L AS corrected_rows"
    )
    return (
        classic_counts.union(classified.selectExpr("tran_id", "rule", "0L", "1L"))
        .filter("tran_id IS NOT NULL AND rule IS NOT NULL")
        .groupBy("tran_id", "rule")
        .agg(
            F.sum("original_rows").alias("original_rows"),
            F.sum("corrected_rows").alias("corrected_rows"),
        )
        .filter("original_rows != corrected_rows")
    )
