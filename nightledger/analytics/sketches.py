"""Sketch-based approximations of metrics that would need a full fact table shuffle to compute exactly."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.text import card_number
from nightledger.operators.skew import join_evenly

# A HyperLogLog sketch with 2**14 registers uses at most 8 kB and has a relative error of about 0.8%.
HLL_LOG_REGISTERS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
# A frequent-items sketch of this size has a count error of at most 0.025% of its input rows.
TRACKED_ITEMS = 10_000
# Pre-merge frequent-items sketches in this many groups so that no single task has to merge them all.
MERGE_GROUPS = 512
# Three passports per 64-bit word, with six bits each, give a false positive rate of about 0.1%.
PASSPORTS_PER_WORD = 3
BITS_PER_PASSPORT = 6
MIN_WORDS = 1_024


def build_daily_card_sketches(resolved: DataFrame) -> DataFrame:
    """Compute the exact row count and a mergeable HyperLogLog sketch of card numbers per city and day."""
    return (
        resolved.filter("card_number IS NOT NULL AND trans_date IS NOT NULL")
        .groupBy(
            F.col("terminal_city").alias("city"),
            F.to_date("trans_date").alias("trans_day"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("card_number", HLL_LOG_REGISTERS).alias("cards"),
        )
    )


def estimate_active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct card counts per city, using only the daily sketches."""
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("city", F.date_add("trans_day", "age").alias("trans_day"))
        .agg(
            F.expr("max(row_count) FILTER (WHERE age = 0) AS row_count"),
            F.expr(
                "max(hll_sketch_estimate(cards)) FILTER (WHERE age = 0) AS cards_day"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(cards)) AS cards_week"),
        )
        .filter("row_count IS NOT NULL")
    )


def estimate_amount_quantiles(facts: DataFrame) -> DataFrame:
    """Compute the exact min and max and the approximate p50, p90 and p99 amounts per operation type and result."""
    return (
        facts.filter("amt IS NOT NULL")
        .groupBy("oper_type", "oper_result")
        .agg(
            F.count("*").alias("row_count"),
            F.min("amt").alias("min_amt"),
            F.percentile_approx("amt", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("p"),
            F.max("amt").alias("max_amt"),
        )
        .selectExpr(
            "* EXCEPT (p, max_amt)",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
            "max_amt",
        )
    )


def find_heavy_hitters(facts: DataFrame, min_share: float) -> DataFrame:
    """Find the cards and terminals estimated to account for at least ``min_share`` of their column's non-null rows.

    At most ``1 / min_share`` values can qualify, so requesting twice as many from the sketch misses none.
    """
    return (
        facts.select(
            card_number().alias("card"),
            "terminal",
            (F.spark_partition_id() % MERGE_GROUPS).alias("part"),
        )
        .unpivot("part", ["card", "terminal"], "kind", "value")
        .filter("value IS NOT NULL")
        .groupBy("kind", "part")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {TRACKED_ITEMS}) AS sketch"),
            F.expr("count(*) AS size"),
        )
        .groupBy("kind")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {TRACKED_ITEMS}) AS sketch"),
            F.expr("sum(size) AS total_rows"),
        )
        .withColumn(
            "top", F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
        )
        .selectExpr("kind", "inline(top) AS (entity_key, est_rows)", "total_rows")
        .filter(F.col("est_rows") >= F.col("total_rows") * min_share)
    )


def build_blacklist_bloom_filter(blacklist: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the blacklist as a table of 64-bit words. It stores no passport numbers.

    All bits for a passport fall in one word, so the filter can be any size and a lookup is a single equi-join.
    """
    passports = blacklist.filter("passport_num IS NOT NULL")
    passport_count = passports.agg(F.approx_count_distinct("passport_num")).first()[0]
    word_count = max(passport_count // PASSPORTS_PER_WORD, MIN_WORDS)
    return passports.groupBy(_bloom_word_index(word_count)).agg(
        F.bit_or(_bits()).alias("bits"), F.expr(f"{word_count}L AS words")
    )


def prescreen_clients(clients: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag clients whose passport may be blacklisted according to ``bloom_filter``. There are no false negatives."""
    word_count = bloom_filter.agg(F.max("words")).first()[0] or MIN_WORDS
    maybe_listed = (F.col("bits").bitwiseAND(_bits()) == _bits()).eqNullSafe(True)
    joined = join_evenly(
        clients.select("client_id", "passport_num", _bloom_word_index(word_count)),
        bloom_filter,
        "word",
    )
    return joined.select(
        "client_id", "passport_num", maybe_listed.alias("maybe_listed")
    )


def _bloom_word_index(word_count: int) -> Column:
    return F.expr(
        f"if(passport_num IS NULL, NULL, pmod(xxhash64(passport_num), {word_count})) AS word"
    )


def _bits() -> Column:
    bit_positions = (
        f"int(pmod(xxhash64({seed}, passport_num), 64))"
        for seed in range(BITS_PER_PASSPORT)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
