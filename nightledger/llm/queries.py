"""Summary reports that run each corpus operator with its production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text), ``pages`` (page_id, url, html), ``labels`` (doc_id, quality) and
``benchmark`` (item_id, text). Reports expressible in SQL are tested against the reference queries in ``queries_sql``.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.class_model import ClassModel
from nightledger.llm.decontamination import with_contamination
from nightledger.llm.html_text import with_main_text
from nightledger.llm.jaccard_join import with_components
from nightledger.llm.partenum import PartEnum
from nightledger.llm.piece_codec import PieceCodec
from nightledger.llm.quality import QualityClassifier
from nightledger.llm.secret_scan import PATTERNS, SecretScanner
from nightledger.llm.sharding import assign_shard, with_shards
from nightledger.llm.texts import text_or_empty
from nightledger.llm.url_filter import apply_url_rules

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
NUM_SHARDS = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return whether a row is in the test fold, based on a checksum of ``doc_id``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host and path, the longest matching crawl rule, and the allow/block verdict."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES, strict=True)), names=["verdict", "host", "path"])
    )
    return apply_url_rules(read_table(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    components_df = with_components(
        read_table(spark, folder, "documents"), PartEnum(words=4, percent=85)
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good quality, holding out a third of the labels for evaluation."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    scored_df = QualityClassifier.train(
        docs, labels.filter(~is_held_out(3))
    ).with_scores(docs)
    return scored_df.select(
        "doc_id",
        is_held_out(3).alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot across eight equal shards, and its shard after adding a ninth."""
    records_df = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = with_shards(
        records_df, "doc_id", NUM_SHARDS, tie_break=["size", "text_crc32"]
    )
    return sharded_df.withColumn("grown_shard", assign_shard("doc_id", NUM_SHARDS + 1))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = with_main_text(read_table(spark, folder, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of full pattern matches, plus all detected spans."""
    docs = read_table(spark, folder, "documents")
    pattern_kinds = [kind for kind, *_ in PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    scanned_df = SecretScanner.for_corpus(docs, whole_matches=True).with_spans(docs)
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    codec = PieceCodec.load()
    return codec.decode(
        codec.encode(read_table(spark, folder, "documents"))
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a class trigram model, with a 20% holdout."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", is_held_out(5).alias("held_out")
    )
    model = ClassModel.train(docs.filter("NOT held_out"))
    scored_df = model.score(docs).withColumn(
        "train_tokens", F.lit(model.train_tokens).cast("long")
    )
    count_cols = ("n_tokens", "n_known", "train_tokens")
    score_cols = ("base_score", "score", "perplexity")
    return scored_df.select("doc_id", "held_out", *count_cols, *score_cols)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which items match.

    ``n_near_items`` counts the additional items that match when each word may be off by at most one position.
    """
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs, benchmark, slop=1).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(cast(items AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_items)) AS n_near_items",
    )
