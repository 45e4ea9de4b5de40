"""Temporal patterns over longer sequences than the report's rules, which consider only three transactions at a time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.amounts import TOTAL_TYPE
from nightledger.functions.text import card_number
from nightledger.functions.times import DAY, HOUR, seconds_between
from nightledger.operators.ordered import KeyOrder, with_preceding_max, with_lead_lag
from nightledger.operators.rules import AMOUNT_PROBE_LIMIT, CITY_HOP_LIMIT
from nightledger.operators.sliding import add_rolling_metrics, cumulative_sum, ticks
from nightledger.runtime import materialize


def find_probe_chains(resolved: DataFrame, row_count: int) -> DataFrame:
    """Find maximal runs of 3+ rapid attempts with non-increasing amounts, all rejected except possibly the last."""
    order = KeyOrder(("client_id",), ("trans_date", "tran_id"), sample_by=("tran_id",))
    attempts = resolved.filter("client_id IS NOT NULL").selectExpr(
        "client_id",
        "trans_date",
        "tran_id",
        "struct(trans_date, tran_id, amt, oper_result) AS this",
    )
    chain_attempts = materialize(
        with_lead_lag(
            attempts, order, {"before": ("this", -1), "after": ("this", 1)}, row_count
        )
        .withColumn("starts", ~_continues("before", "this"))
        .filter(~F.col("starts") | _continues("this", "after"))
        .drop("before", "after")
    )
    return (
        with_preceding_max(
            chain_attempts,
            order,
            "last_start",
            F.expr("if(starts, this, NULL)"),
            chain_attempts.count(),
        )
        .groupBy("client_id", F.expr("if(starts, this, last_start) AS first"))
        .agg(F.max("this").alias("last"), F.count("*").alias("tries"))
        .filter("tries >= 3")
        .selectExpr(
            "first.tran_id AS first_tran_id",
            "last.tran_id AS last_tran_id",
            "client_id",
            "first.trans_date AS started_at",
            "last.trans_date AS ended_at",
            "tries",
            "first.amt AS first_amt",
            "last.amt AS last_amt",
            "last.oper_result = 'SUCCESS' AS succeeded",
        )
    )


def _continues(prev_col: str, next_col: str) -> Column:
    is_retry = F.expr(
        f"{prev_col}.oper_result = 'REJECT' AND {next_col}.oper_result IN ('REJECT', 'SUCCESS')"
    )
    is_within_limit = (
        F.expr(f"{next_col}.trans_date - {prev_col}.trans_date") < AMOUNT_PROBE_LIMIT
    )
    return (
        is_retry & is_within_limit & F.expr(f"{next_col}.amt <= {prev_col}.amt")
    ).eqNullSafe(True)


def find_multi_city_transactions(resolved: DataFrame, row_count: int) -> DataFrame:
    """Find transactions whose client also transacted in another city at the same time or within the next hour.

    ``companions`` counts those other transactions using cumulative sums, which avoids a self-join.
    """
    transactions = resolved.filter(
        "client_id IS NOT NULL AND terminal_city IS NOT NULL"
    ).selectExpr(
        "tran_id", "client_id", "trans_date", "terminal_city AS city", "1L AS uses"
    )
    metrics = add_rolling_metrics(
        transactions,
        "client_id",
        ["uses"],
        CITY_HOP_LIMIT,
        _with_other_city_counts,
        row_count,
    )
    return metrics.filter("companions > 0")


def _with_other_city_counts(rows: DataFrame, client: Sequence[str]) -> DataFrame:
    """Add counts of the client's other cities, and of the transactions there, over the next hour.

    A session is a run of transactions in one city with gaps under an hour, so a one-hour window contains
    transactions from at most one session per city.
    """
    hour_ticks = ticks(CITY_HOP_LIMIT)
    city_keys = [*client, "city"]
    client_window = Window.partitionBy(*client).orderBy("tick")
    city_window = Window.partitionBy(*city_keys).orderBy("tick")
    same_tick_window = client_window.rangeBetween(0, 0)

    def count_in_next_hour(
        partition_keys: Sequence[str], start_col: str, end_col: str
    ) -> Column:
        return cumulative_sum(
            start_col, partition_keys, hour_ticks - 1
        ) - cumulative_sum(end_col, partition_keys, -1)

    def flag_session_boundary(adjacent_tick: Column) -> Column:
        return F.when(F.abs(adjacent_tick - F.col("tick")) < hour_ticks, 0).otherwise(1)

    sessionized = rows.withColumns(
        {
            "_at_home": count_in_next_hour(city_keys, "uses", "uses"),
            "_arrives": flag_session_boundary(F.lag("tick").over(city_window)),
            "_leaves": flag_session_boundary(F.lead("tick").over(city_window)),
        }
    )
    with_counts = sessionized.withColumns(
        {
            "companions": count_in_next_hour(client, "uses", "uses")
            - F.col("_at_home"),
            "other_cities": count_in_next_hour(client, "_arrives", "_leaves") - 1,
            "_mixed": F.min("city").over(same_tick_window)
            != F.max("city").over(same_tick_window),
            "_moved_at": F.when(
                F.col("city") != F.lag("city").over(client_window), F.col("trans_date")
            ),
        }
    )
    next_city_change_at = F.expr(
        f"lead(_moved_at) IGNORE NULLS OVER (PARTITION BY {', '.join(client)} ORDER BY tick)"
    )
    first_other_at = F.when(F.col("_mixed"), F.col("trans_date")).otherwise(
        next_city_change_at
    )
    return with_counts.select(
        *rows.columns,
        "companions",
        "other_cities",
        first_other_at.alias("first_other_at"),
    )


def aggregate_hop_routes(city_hops: DataFrame) -> DataFrame:
    """Aggregate city hops by route. The exact median is cheap, as ``gap_seconds`` has only 3,600 possible values."""
    return city_hops.groupBy(
        F.col("city").alias("from_city"), F.col("next_city").alias("to_city")
    ).agg(
        F.count("*").alias("hops"),
        F.count_distinct("client_id").alias("clients"),
        F.min("gap_seconds").alias("min_gap_seconds"),
        F.median("gap_seconds").alias("median_gap_seconds"),
    )


def compute_card_velocity(transactions: DataFrame, row_count: int) -> DataFrame:
    """Return each transaction with its card's rolling 1-hour attempts and rejects, 24-hour amount, and idle time."""
    attempts = (
        transactions.withColumn("card_number", card_number())
        .filter("card_number IS NOT NULL AND trans_date IS NOT NULL")
        .withColumns(
            {
                "tries": F.expr("1L"),
                "rejects": F.expr("if(oper_result = 'REJECT', 1L, 0L)"),
            }
        )
        .select("tran_id", "card_number", "trans_date", "tries", "rejects", "amt")
    )
    return add_rolling_metrics(
        attempts,
        "card_number",
        ["tries", "rejects", "amt"],
        DAY,
        _with_velocity_metrics,
        row_count,
    )


def _with_velocity_metrics(rows: DataFrame, card: Sequence[str]) -> DataFrame:
    def rolling_sum(column: str, window_ticks: int) -> Column:
        return cumulative_sum(column, card, 0) - cumulative_sum(
            column, card, -window_ticks
        )

    preceding_window = (
        Window.partitionBy(*card)
        .orderBy("tick")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            "count_1h": rolling_sum("tries", ticks(HOUR)),
            "rejects_1h": rolling_sum("rejects", ticks(HOUR)),
            "amt_24h": rolling_sum("amt", ticks(DAY)).cast(TOTAL_TYPE),
            "idle_seconds": seconds_between(
                F.max("trans_date").over(preceding_window), F.col("trans_date")
            ),
        }
    )
