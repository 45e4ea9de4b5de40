"""Parsing and merging of the nightly passport blacklist files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.text import parse_time
from nightledger.operators.skew import join_evenly


def is_malformed() -> Column:
    """Return whether a landed row is corrupt or has an unparseable ``entry_dt``. A null ``entry_dt`` is valid."""
    entry_dt = F.col("entry_dt")
    return F.isnotnull("damage") | (
        entry_dt.isNotNull() & parse_time(entry_dt).isNull()
    )


def parse_blacklist(landed_df: DataFrame) -> DataFrame:
    """Parse the valid landed entries, with their file name and file date (``batch_dt``). Duplicates are kept."""
    return landed_df.filter(~is_malformed()).select(
        parse_time(F.col("entry_dt")).alias("entry_dt"),
        F.col("passport").alias("passport_num"),
        "file_name",
        F.col("file_dt").alias("batch_dt"),
    )


def get_blacklist_rejects(landed_df: DataFrame) -> DataFrame:
    """Return the malformed landed entries as raw text, with a ``reason`` and the full ``raw_record``."""
    reason_expr = "coalesce(damage, 'time') AS reason"
    return landed_df.filter(is_malformed()).selectExpr(
        "file_name", "entry_dt", "passport", reason_expr, "raw_record"
    )


def with_blacklisted(
    rows: DataFrame, entries: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Add a ``blacklisted`` flag for passports in ``entries``, and their earliest entry time as ``listed_at``."""
    blacklist_df = entries.groupBy("passport_num").agg(
        F.expr("min(entry_dt) AS listed_at"), F.expr("true AS blacklisted")
    )
    return join_evenly(rows, blacklist_df, "passport_num", row_count=row_count).fillna(
        False, "blacklisted"
    )


def find_new_listings(entries: DataFrame, existing_listings_df: DataFrame) -> DataFrame:
    """Return the distinct (passport, file name) pairs in ``entries`` that are not in ``existing_listings_df``."""
    listings_df = (
        entries.filter("passport_num IS NOT NULL")
        .select("passport_num", "file_name")
        .distinct()
    )
    return listings_df.join(
        existing_listings_df, ["passport_num", "file_name"], "left_anti"
    )


def upsert_passports(
    passports_df: DataFrame, entries: DataFrame, new_listings_df: DataFrame
) -> DataFrame:
    """Upsert ``entries`` into ``passports_df``, keeping one row per passport.

    Duplicates don't affect the min and max times, and only ``new_listings_df`` increments the file count, so
    the merge is idempotent and independent of file order.
    """
    updates_df = entries.selectExpr(
        "passport_num",
        "entry_dt",
        "batch_dt AS first_file_dt",
        "batch_dt AS last_file_dt",
    )
    return (
        passports_df.unionByName(
            updates_df.filter("passport_num IS NOT NULL"), allowMissingColumns=True
        )
        .unionByName(
            new_listings_df.selectExpr("passport_num", "1L AS files"),
            allowMissingColumns=True,
        )
        .groupBy("passport_num")
        .agg(
            F.min("entry_dt").alias("entry_dt"),
            F.min("first_file_dt").alias("first_file_dt"),
            F.max("last_file_dt").alias("last_file_dt"),
            F.sum("files").alias("files"),
        )
    )
