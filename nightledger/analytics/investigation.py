"""Views of the corrected report for investigators. Each takes classified transactions with a nullable ``rule``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.amounts import total
from nightledger.functions.times import DAY
from nightledger.operators import rules
from nightledger.runtime import materialize


def build_daily_summary(classified: DataFrame) -> DataFrame:
    """Aggregate events, clients and amounts by report day and rule, with subtotals for each and a grand total."""
    grain = F.get(
        F.lit(["day_rule", "day", "rule", "all"]), F.grouping_id().cast("int")
    )
    return (
        classified.filter("rule IS NOT NULL")
        .withColumn("report_day", F.date_add(F.to_date("trans_date"), 1))
        .cube("report_day", "rule")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("event_count"),
            F.count_distinct("client_id").alias("clients"),
            total("amt").alias("total_amt"),
        )
        .select("grain", "report_day", "rule", "event_count", "clients", "total_amt")
    )


def get_top_clients(classified: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` clients per rule, ranked by event count and then by total amount.

    Spark also applies the limit before the shuffle, so the window receives at most ``top_n`` rows per task and rule.
    """
    rank_window = Window.partitionBy("rule").orderBy(
        F.desc("event_count"), F.desc("total_amt"), "client_id"
    )
    return (
        classified.filter("rule IS NOT NULL AND client_id IS NOT NULL")
        .groupBy("rule", "client_id")
        .agg(
            F.count("*").alias("event_count"),
            total("amt").alias("total_amt"),
            F.max("trans_date").alias("last_event_dt"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "rule", "place", "client_id", "event_count", "total_amt", "last_event_dt"
        )
    )


def compute_terminal_event_rates(classified: DataFrame) -> DataFrame:
    """Compute each terminal's event rate and its ``lift`` over the rate across all terminals."""
    terminal_counts = materialize(
        classified.filter("terminal IS NOT NULL")
        .groupBy("terminal")
        .agg(
            F.count("*").alias("transactions"),
            F.count("rule").alias("event_count"),
            F.count_if(
                F.col("rule").isin(rules.CITY_HOP_RULE, rules.AMOUNT_PROBE_RULE)
            ).alias("sequence_events"),
        )
    )
    overall_rate = terminal_counts.selectExpr(
        "sum(event_count) / sum(transactions)"
    ).scalar()
    terminal_rates = terminal_counts.selectExpr(
        "*", "event_count / transactions AS event_rate"
    )
    return terminal_rates.withColumn("lift", F.try_divide("event_rate", overall_rate))


def group_events_into_cases(classified: DataFrame) -> DataFrame:
    """Sessionize each client's events into cases, starting a new case after a gap of 24 hours or more.

    Such a gap cannot occur within a calendar day, so events are pre-aggregated by day. The window then processes
    one row per client and day, regardless of event volume.
    """
    daily_events = (
        classified.filter("rule IS NOT NULL AND client_id IS NOT NULL")
        .groupBy("client_id", F.to_date("trans_date"))
        .agg(
            F.expr("min(trans_date) AS opened_at"),
            F.expr("max(trans_date) AS closed_at"),
            F.expr("count(*) AS event_count"),
            F.expr("bit_or(shiftleft(1, rule)) AS rule_bits"),
            total("amt").alias("total_amt"),
        )
    )
    window = Window.partitionBy("client_id").orderBy("opened_at")
    rules_hit = F.filter(
        F.lit(list(rules.EVENT_TYPES)), lambda rule: F.getbit("rule_bits", rule) == 1
    )
    return (
        daily_events.withColumn(
            "pause", F.col("opened_at") - F.lag("closed_at").over(window)
        )
        .withColumn(
            "case_no",
            F.count_if(F.isnull("pause") | (F.col("pause") >= DAY))
            .over(window)
            .cast("int"),
        )
        .groupBy("client_id", "case_no")
        .agg(
            F.expr("min(opened_at) AS opened_at"),
            F.expr("max(closed_at) AS closed_at"),
            F.expr("sum(event_count) AS event_count"),
            F.expr("bit_or(rule_bits) AS rule_bits"),
            total("total_amt").alias("total_amt"),
        )
        .select(
            "client_id",
            "case_no",
            "opened_at",
            "closed_at",
            "event_count",
            rules_hit.alias("rules"),
            "total_amt",
        )
    )
