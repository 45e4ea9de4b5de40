"""Business metrics: turnover, spending on blacklisted passports, and upcoming document expirations."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.amounts import total
from nightledger.functions.text import card_number
from nightledger.functions.times import timestamp_literal
from nightledger.model import ACCOUNTS, CARDS, CLIENTS, Entity
from nightledger.operators.skew import join_evenly


def aggregate_daily_turnover(resolved: DataFrame) -> DataFrame:
    """Aggregate transactions, rejects, turnover and distinct cards by day, city, terminal type and operation type."""
    day = F.to_date("trans_date").alias("trans_day")
    return resolved.groupBy(day, "terminal_city", "terminal_type", "oper_type").agg(
        F.expr("count(*) AS transactions"),
        F.expr("count_if(oper_result = 'REJECT') AS rejects"),
        total(F.expr("if(oper_result = 'SUCCESS', amt, NULL)")).alias("success_amt"),
        F.expr("count(DISTINCT card_number) AS cards"),
    )


def compute_blacklist_exposure(resolved: DataFrame) -> DataFrame:
    """Aggregate spending per blacklisted passport, before and after it was first blacklisted."""
    return (
        resolved.filter("oper_result = 'SUCCESS' AND blacklisted")
        .selectExpr("*", "(trans_date < listed_at) IS TRUE AS earlier")
        .groupBy("passport_num", "listed_at")
        .agg(
            F.expr("count(DISTINCT client_id) AS clients"),
            F.expr("count_if(earlier) AS count_before"),
            total(F.expr("if(earlier, amt, NULL)")).alias("amt_before"),
            F.expr("count_if(NOT earlier) AS count_after"),
            total(F.expr("if(earlier, NULL, amt)")).alias("amt_after"),
        )
    )


def find_upcoming_expirations(
    bank_tables: Mapping[Entity, DataFrame],
    transactions: DataFrame,
    business_date: date,
    horizon: timedelta,
) -> DataFrame:
    """Return passports and contracts expiring within ``horizon``, with counts of affected cards and transactions.

    Accounts and cards are on the left side of the joins so that a skewed client's rows can be split across tasks.
    """
    passports = bank_tables[CLIENTS].selectExpr(
        "'passport'", "client_id", "client_id", "passport_valid_to"
    )
    contracts = bank_tables[ACCOUNTS].selectExpr(
        "'contract'", "account", "client", "valid_to"
    )
    expiry = F.col("expires_at")
    today = timestamp_literal(business_date)
    expiring_docs = (
        passports.union(contracts)
        .toDF("kind", "entity_key", "client_id", "expires_at")
        .filter((expiry >= today) & (expiry < today + horizon))
    )

    client_accounts = bank_tables[ACCOUNTS].selectExpr("client AS client_id", "account")
    accounts = join_evenly(
        client_accounts, expiring_docs.filter("kind = 'passport'"), "client_id", "inner"
    ).unionByName(
        expiring_docs.filter("kind = 'contract'").selectExpr(
            "*", "entity_key AS account"
        )
    )
    account_cards = (
        bank_tables[CARDS]
        .select("account", card_number().alias("card_number"))
        .dropna()
    )
    cards = (
        join_evenly(account_cards, accounts, "account", "inner")
        .drop("account")
        .distinct()
    )
    transaction_counts = transactions.groupBy(
        card_number().alias("card_number")
    ).count()
    return (
        expiring_docs.unionByName(
            cards.join(transaction_counts, "card_number", "left"),
            allowMissingColumns=True,
        )
        .groupBy(*expiring_docs.columns)
        .agg(
            F.expr("count(card_number) AS cards"),
            F.expr("coalesce(sum(count), 0) AS transactions"),
        )
    )
