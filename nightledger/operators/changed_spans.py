"""Find the stored transactions that a change can affect, so the sequence rules can be re-evaluated incrementally."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.rules import AMOUNT_PROBE_LIMIT, CITY_HOP_LIMIT
from nightledger.operators.sieve import BloomFilter
from nightledger.operators.skew import Lookup, Profile

MAX_RULE_WINDOW = max(CITY_HOP_LIMIT, AMOUNT_PROBE_LIMIT)


class ChangedSpans:
    """The transaction time spans, per client and day, covering the inserted or deleted rows in ``changed``.

    No rule looks beyond ``MAX_RULE_WINDOW``, so only a client's transactions within that distance of a span
    are affected. Those within twice that distance provide all the context needed to re-evaluate them.
    """

    def __init__(self, changed: DataFrame):
        transaction_time = F.col("trans_date")
        context_days = F.sequence(
            F.to_date(transaction_time - 2 * MAX_RULE_WINDOW),
            F.to_date(transaction_time + 2 * MAX_RULE_WINDOW),
        )
        spans_df = (
            changed.select(
                F.col("client_id").alias("_client"),
                transaction_time,
                F.explode_outer(context_days).alias("_day"),
            )
            .groupBy("_client", "_day")
            .agg(
                F.min(transaction_time).alias("_from"),
                F.max(transaction_time).alias("_to"),
            )
        )
        self._spans = Lookup.stored(spans_df, "_client")
        self._sieve = BloomFilter(
            self._spans.rows.select("_client", "_day"), self._spans.max_rows
        )
        self._profile = Profile(changed, spread_by=["tran_id"])

    def days(self) -> list[str | None]:
        """Return the date strings covering all changed, affected and context rows, with None for null timestamps."""
        return [
            day
            for (day,) in self._spans.rows.selectExpr("string(_day)")
            .distinct()
            .collect()
        ]

    def context(self, df: DataFrame) -> DataFrame:
        """Return the rows needed to re-evaluate the rules, avoiding a shuffle of other clients and days."""
        if not self._spans.is_small:
            df = self._sieve.passing(df, "client_id", F.to_date("trans_date"))
        return self._near(df, "trans_date", 2 * MAX_RULE_WINDOW, "left_semi")

    def affected(self, df: DataFrame, time_col: str = "trans_date") -> DataFrame:
        """Return the rows whose rule results may have changed."""
        return self._near(df, time_col, MAX_RULE_WINDOW, "left_semi")

    def unaffected(self, df: DataFrame, time_col: str = "trans_date") -> DataFrame:
        """Return the rows the change cannot affect, including those with a null ``client_id``."""
        if self._spans.is_small:
            return self._near(df, time_col, MAX_RULE_WINDOW, "left_anti")
        filter_key = ("client_id", F.to_date(time_col))
        candidates_df = self._sieve.passing(df, *filter_key)
        return self._sieve.failing(df, *filter_key).union(
            self._near(candidates_df, time_col, MAX_RULE_WINDOW, "left_anti")
        )

    def _near(
        self, df: DataFrame, time_col: str, margin: timedelta, how: str
    ) -> DataFrame:
        in_range = F.col(time_col).between(
            F.col("_from") - margin, F.col("_to") + margin
        )
        return self._profile.join(
            df,
            "client_id",
            self._spans,
            how,
            (F.to_date(time_col) == F.col("_day")) & in_range,
        )
