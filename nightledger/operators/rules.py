"""The four fraud rules, as predicates on a transaction, its documents and the client's adjacent transactions.

Predicates follow SQL null semantics: a comparison with null is not a hit.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import seconds_between
from nightledger.operators.ordered import KeyOrder, Offsets, with_lead_lag

PASSPORT_RULE = 1
CONTRACT_RULE = 2
CITY_HOP_RULE = 3
AMOUNT_PROBE_RULE = 4

CITY_HOP_LIMIT = timedelta(hours=1)
AMOUNT_PROBE_LIMIT = timedelta(minutes=20)

# Report label for each rule. Downstream consumers match on this exact text, including its spelling.
EVENT_TYPES = {
    PASSPORT_RULE: "Совершение операции при просроченном или заблокированном паспорте",
    CONTRACT_RULE: "Совершение операции при недействующем договоре",
    CITY_HOP_RULE: "Совершение операций в разных городах в течение одного часа",
    AMOUNT_PROBE_RULE: "Попытка подборка суммы",
}

# Resolved transaction columns required by the rules, in addition to ``blacklisted``.
INPUT_COLUMNS = (
    "tran_id",
    "trans_date",
    "amt",
    "oper_result",
    "terminal_city",
    "valid_to",
    "client_id",
    "passport_valid_to",
)

# Lead and lag columns required by the sequence rules: output column -> (source column, row offset).
LEAD_OFFSETS = {
    "next_tran_id": ("tran_id", 1),
    "next_terminal_city": ("terminal_city", 1),
    "next_trans_date": ("trans_date", 1),
}
LAG_OFFSETS = {
    "prev_oper_result": ("oper_result", -1),
    "prev_amt": ("amt", -1),
    "before_prev_date": ("trans_date", -2),
    "before_prev_result": ("oper_result", -2),
    "before_prev_amt": ("amt", -2),
}
NEIGHBOUR_OFFSETS = LEAD_OFFSETS | LAG_OFFSETS


def with_neighbours(
    resolved_df: DataFrame, offsets: Offsets, row_count: int
) -> DataFrame:
    """Add lead/lag columns over each client's deduplicated transactions, across all cards, ordered by time.

    Transactions without a client have no neighbours. Each gets its own window partition to avoid null-key skew.
    """
    order = KeyOrder(
        ("client_id", "_alone"), ("trans_date", "tran_id"), sample_by=("tran_id",)
    )
    df = resolved_df.selectExpr("*", "if(client_id IS NULL, tran_id, NULL) AS _alone")
    return with_lead_lag(df, order, offsets, row_count).drop("_alone")


def is_passport_expired(business_date: Column) -> Column:
    """Check whether the passport expired before the business date. A passport with no expiry date never expires."""
    return F.col("passport_valid_to") < business_date


def is_passport_hit(business_date: Column) -> Column:
    """Rule 1: the passport is blacklisted or expired."""
    return F.col("blacklisted") | is_passport_expired(business_date)


def is_contract_hit(business_date: Column) -> Column:
    """Rule 2: the account's contract expired before the business date, or its end date is null."""
    return F.isnull("valid_to") | (F.col("valid_to") < business_date)


def is_city_hop_hit(limit: timedelta = CITY_HOP_LIMIT) -> Column:
    """Rule 3: the client's next transaction is in another city, less than ``limit`` later."""
    return F.expr("terminal_city != next_terminal_city") & (
        F.expr("next_trans_date - trans_date") < limit
    )


def is_amount_probe_hit(limit: timedelta = AMOUNT_PROBE_LIMIT) -> Column:
    """Rule 4: a success follows two rejected attempts, with non-increasing amounts, in less than ``limit``."""
    is_success_after_rejects = F.expr(
        "before_prev_result = 'REJECT' AND prev_oper_result = 'REJECT' AND oper_result = 'SUCCESS'"
    )
    is_non_increasing = F.expr("before_prev_amt >= prev_amt AND prev_amt >= amt")
    return (
        is_success_after_rejects
        & is_non_increasing
        & (F.expr("trans_date - before_prev_date") < limit)
    )


def match_document_rule(business_date: Column) -> Column:
    """Return the first matching document rule (1 or 2), or null. Does not require lead/lag columns."""
    return F.when(is_passport_hit(business_date), PASSPORT_RULE).when(
        is_contract_hit(business_date), CONTRACT_RULE
    )


def match_sequence_rule() -> Column:
    """Return the first matching sequence rule (3 or 4), or null."""
    return F.when(is_city_hop_hit(), CITY_HOP_RULE).when(
        is_amount_probe_hit(), AMOUNT_PROBE_RULE
    )


def report_fields() -> list[Column]:
    """Return the six report columns, derived from a transaction, its ``rule`` and its client's details."""
    return [
        F.expr("trans_date AS event_dt"),
        F.expr("passport_num AS passport"),
        F.col("fio"),
        F.col("phone"),
        F.element_at(F.lit(list(EVENT_TYPES.values())), F.col("rule")).alias(
            "event_type"
        ),
        F.expr("trans_date + INTERVAL 1 DAY AS report_dt"),
    ]


def find_passport_hits(resolved_df: DataFrame, business_date: Column) -> DataFrame:
    """Return transactions matching rule 1, with ``blacklisted`` and ``expired`` flags."""
    return resolved_df.filter(is_passport_hit(business_date)).select(
        "tran_id",
        "trans_date",
        "client_id",
        "passport_num",
        "blacklisted",
        is_passport_expired(business_date).eqNullSafe(True).alias("expired"),
    )


def find_contract_hits(resolved_df: DataFrame, business_date: Column) -> DataFrame:
    """Return transactions matching rule 2, with a ``reason`` distinguishing expired contracts from missing data."""
    reason = (
        F.when(F.isnull("card_since"), "no_card")
        .when(F.isnull("account_num"), "no_account")
        .when(F.isnull("valid_to"), "no_end_date")
        .otherwise("expired")
    )
    return resolved_df.filter(is_contract_hit(business_date)).select(
        "tran_id",
        "trans_date",
        "card_number",
        "account_num",
        "valid_to",
        reason.alias("reason"),
    )


def city_hops(neighboured: DataFrame) -> DataFrame:
    """Return transactions matching rule 3, each paired with the next one. Requires the ``LEAD_OFFSETS`` columns."""
    return neighboured.filter(is_city_hop_hit()).select(
        "tran_id",
        "client_id",
        "trans_date",
        F.col("terminal_city").alias("city"),
        "next_tran_id",
        F.col("next_terminal_city").alias("next_city"),
        seconds_between(F.col("trans_date"), F.col("next_trans_date")).alias(
            "gap_seconds"
        ),
    )


def amount_probes(neighboured: DataFrame) -> DataFrame:
    """Return transactions matching rule 4, with the two rejected amounts. Requires the ``LAG_OFFSETS`` columns."""
    return neighboured.filter(is_amount_probe_hit()).select(
        "tran_id",
        "client_id",
        "trans_date",
        F.col("before_prev_amt").alias("first_amt"),
        F.col("prev_amt").alias("second_amt"),
        "amt",
        seconds_between(F.col("before_prev_date"), F.col("trans_date")).alias(
            "span_seconds"
        ),
    )
