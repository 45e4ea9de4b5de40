"""Parse, order and deduplicate card transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.text import card_number, parse_amount, parse_time
from nightledger.model import ORIGIN_COLUMNS, TRANSACTION_COLUMNS
from nightledger.operators.sieve import BloomFilter
from nightledger.operators.skew import Lookup, Profile
from nightledger.runtime import materialize

# Sort by timestamp, breaking ties on the remaining columns in schema order; ascending, nulls last.
TIME_ORDER = (
    "trans_date",
    "tran_id",
    "amt",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)


def get_reject_reason() -> Column:
    """Return ``damage`` if set, else the parse error ('time', 'amount' or 'both'), else null. Null fields are valid."""
    time, amount = F.col("trans_date"), F.col("amt")
    invalid_time = time.isNotNull() & parse_time(time).isNull()
    invalid_amount = amount.isNotNull() & parse_amount(amount).isNull()
    parse_error = F.when(
        invalid_time, F.when(invalid_amount, "both").otherwise("time")
    ).when(invalid_amount, "amount")
    return F.coalesce("damage", parse_error)


def parse_transactions(raw_df: DataFrame) -> DataFrame:
    """Return valid rows with parsed timestamps and amounts, their source file and its date as ``batch_dt``."""
    parsed_columns = {
        "trans_date": parse_time(F.col("trans_date")),
        "amt": parse_amount(F.col("amt")),
    }
    valid_df = raw_df.filter(get_reject_reason().isNull()).drop(*ORIGIN_COLUMNS)
    return valid_df.withColumns(parsed_columns).withColumnRenamed("file_dt", "batch_dt")


def get_rejected_transactions(raw_df: DataFrame, need_id: bool = False) -> DataFrame:
    """Return rows that fail validation, unparsed, with a ``reason`` and the full ``raw_record``."""
    reason = (
        F.coalesce(get_reject_reason(), F.when(F.isnull("tran_id"), "no_id"))
        if need_id
        else get_reject_reason()
    )
    validated_df = raw_df.select(
        "file_name", *TRANSACTION_COLUMNS, reason.alias("reason"), "raw_record"
    )
    return validated_df.filter("reason IS NOT NULL")


def profile_transactions(stored_df: DataFrame) -> Profile:
    """Profile stored transactions for their row count and hot ``card_number`` and ``terminal`` values."""
    return Profile(
        stored_df.withColumn("card_number", card_number()),
        spread_by=("tran_id", "trans_date"),
    )


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Keep the earliest row for each ``tran_id``, dropping rows with a null ID.

    Spark also applies the rank filter before the shuffle, so a heavily duplicated ID shuffles one row per task.
    The ID hash leads the sort key because Spark sorts fastest on an eight-byte prefix, which the IDs have in common.
    """
    sort_cols = [
        name
        for name in (*TIME_ORDER, "fraud_label")
        if name != "tran_id" and name in transactions.columns
    ]
    window = Window.partitionBy("_hash", "tran_id").orderBy(
        *map(F.asc_nulls_last, sort_cols)
    )
    return (
        transactions.filter("tran_id IS NOT NULL")
        .withColumn("_hash", F.hash("tran_id"))
        .withColumn("_copy", F.row_number().over(window))
        .filter("_copy = 1")
        .drop("_hash", "_copy")
    )


def deduplicate_stored_transactions(stored_df: DataFrame) -> DataFrame:
    """Deduplicate a stored table like ``deduplicate_transactions``, shuffling only potential duplicates.

    Finding the candidates shuffles only five bytes of each ID's hash. Hash collisions do not merge distinct IDs.
    """
    non_null_df = stored_df.filter("tran_id IS NOT NULL")
    id_hash = F.shiftrightunsigned(F.xxhash64("tran_id"), 24)
    duplicate_hashes = materialize(
        non_null_df.groupBy(id_hash.alias("mark"))
        .count()
        .filter("count > 1")
        .select("mark")
    )
    bloom_filter = BloomFilter(duplicate_hashes, duplicate_hashes.count())
    return bloom_filter.failing(non_null_df, id_hash).union(
        materialize(
            deduplicate_transactions(bloom_filter.passing(non_null_df, id_hash))
        )
    )


def get_new_transactions(parsed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the rows to insert in a merge: the earliest row per new ``tran_id``, with that ID's minimum ``batch_dt``."""
    ids = parsed_df.groupBy("tran_id").agg(F.min("batch_dt").alias("batch_dt"))
    incoming_ids = Lookup.stored(ids, "tran_id")
    new_ids = incoming_ids.rows.join(
        prefilter_by_ids(stored_df, incoming_ids).select("tran_id").distinct(),
        "tran_id",
        "left_anti",
    )
    return deduplicate_transactions(parsed_df).drop("batch_dt").join(new_ids, "tran_id")


def prefilter_by_ids(stored_df: DataFrame, ids: Lookup) -> DataFrame:
    """Return a superset of the rows matching ``ids``, including null IDs, without shuffling ``stored_df``.

    A Bloom filter is applied at scan time, regardless of the number of IDs. Requires ``ids.max_rows``.
    """
    return BloomFilter(ids.rows.select(ids.key), ids.max_rows).passing(
        stored_df, "tran_id"
    )


def get_new_rows(
    parsed_df: DataFrame,
    stored_df: DataFrame,
    columns: Sequence[str] = TRANSACTION_COLUMNS,
) -> DataFrame:
    """Return the distinct rows of ``parsed_df`` not in ``stored_df``, using null-safe equality on ``columns``."""
    return (
        parsed_df.selectExpr(*columns, "false AS seen")
        .union(stored_df.selectExpr(*columns, "true"))
        .groupBy(*columns)
        .agg(F.bool_or("seen").alias("seen"))
        .filter("NOT seen")
        .drop("seen")
    )
