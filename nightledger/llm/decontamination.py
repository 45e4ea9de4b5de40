"""Benchmark decontamination: use a positional index to find and drop documents containing benchmark passages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.positional_index import PositionalIndex, word_count, words
from nightledger.llm.texts import join_on_text_key
from nightledger.operators.skew import Lookup, Profile
from nightledger.runtime import materialize, get_unique_column_name


def with_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    threshold_percent: int = 5,
    slop: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Add columns measuring each document's overlap with ``benchmark_df``, which has ``item_id`` and ``text`` columns.

    Searches for every word n-gram of each item. Items shorter than ``ngram_size`` are matched whole, and items with
    no words are skipped. Pass ``index`` to reuse an existing index of ``docs_df``. The added columns are:

    * ``n_words`` and ``n_hit``: the total word count and the number of words covered by an exact n-gram match;
    * ``contaminated``: whether ``n_hit`` is positive and at least ``threshold_percent`` percent of ``n_words``;
    * ``items``: sorted ids of exactly matched items. Items with a null id count towards ``n_hit`` but aren't listed;
    * ``near_items``: other items with an n-gram whose words are all within ``slop`` of their expected positions.
    """
    overlap_col = get_unique_column_name(docs_df, "overlap")
    overlap_df = _compute_benchmark_overlap(
        index or PositionalIndex.build(docs_df), benchmark_df, ngram_size, slop
    )
    empty_items = F.array().cast(f"array<{dict(benchmark_df.dtypes)['item_id']}>")
    annotated_df = join_on_text_key(
        docs_df, overlap_df.withColumnRenamed("overlap", overlap_col)
    ).withColumns(
        {
            "n_words": word_count(),
            "n_hit": F.coalesce(F.col(overlap_col)["n_hit"], F.lit(0)),
            **{
                name: F.coalesce(F.col(overlap_col)[name], empty_items)
                for name in ("items", "near_items")
            },
        }
    )
    return annotated_df.withColumn(
        "contaminated",
        _is_contaminated(F.col("n_hit"), F.col("n_words"), threshold_percent),
    ).drop(overlap_col)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    threshold_percent: int = 5,
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag, preserving the schema of ``docs_df``."""
    overlap_col = get_unique_column_name(docs_df, "overlap")
    overlap_df = _compute_benchmark_overlap(
        PositionalIndex.build(docs_df), benchmark_df, ngram_size, slop=0
    ).withColumnRenamed("overlap", overlap_col)
    matched_count = F.coalesce(F.col(overlap_col)["n_hit"], F.lit(0))
    return (
        join_on_text_key(docs_df, overlap_df)
        .filter(~_is_contaminated(matched_count, word_count(), threshold_percent))
        .drop(overlap_col)
    )


def _is_contaminated(
    matched_count: Column, total_count: Column, threshold_percent: int
) -> Column:
    return (matched_count > 0) & (
        100 * matched_count >= threshold_percent * total_count
    )


def _compute_benchmark_overlap(
    index: PositionalIndex, benchmark_df: DataFrame, ngram_size: int, slop: int
) -> DataFrame:
    """Return one row per matched ``text_key`` with an ``overlap`` struct of ``n_hit``, ``items`` and ``near_items``."""
    start_positions_sql = f"sequence(1, greatest(size(item) - {ngram_size - 1}, 1))"
    ngrams_df = materialize(
        benchmark_df.select("item_id", words().alias("item"))
        .filter("size(item) > 0")
        .selectExpr(
            "item_id",
            f"explode(transform({start_positions_sql}, start -> slice(item, start, {ngram_size}))) AS words",
        )
        .withColumn("phrase_id", F.xxhash64("words"))
        .distinct()
    )
    match_profile = Profile.stored(
        index.search(ngrams_df.select("phrase_id", "words").distinct(), slop),
        ["text_key", "start"],
    )

    preceding_window = (
        Window.partitionBy("text_key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matched_counts_df = (
        match_profile.table.filter("distance = 0")
        .groupBy("text_key", "start")
        .agg(F.expr("start + max(length) AS end"))
        .withColumn(
            "new_words",
            F.col("end") - F.greatest("start", F.max("end").over(preceding_window)),
        )
        .groupBy("text_key")
        .agg(F.expr("sum(greatest(new_words, 0)) AS n_hit"))
    )
    item_lookup = Lookup(
        ngrams_df.selectExpr("phrase_id AS _phrase", "item_id"),
        "_phrase",
        ngrams_df.count(),
    )
    matched_items_df = (
        match_profile.join(match_profile.table, "phrase_id", item_lookup, "inner")
        .groupBy("text_key")
        .agg(
            F.expr("collect_set(if(distance = 0, item_id, NULL)) AS exact"),
            F.expr("collect_set(item_id) AS near"),
        )
    )
    overlap_sql = "(n_hit, sort_array(exact) AS items, sort_array(array_except(near, exact)) AS near_items) AS overlap"
    return matched_items_df.join(matched_counts_df, "text_key", "left").selectExpr(
        "text_key", overlap_sql
    )
