"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, redact secrets, then tokenize.

Every stage takes the Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages but the last preserve the input columns, regardless of their names. Empty input
produces empty output, null text is treated as an empty string, and ids may be null or duplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.decontamination import drop_contaminated
from nightledger.llm.jaccard_join import drop_near_duplicates
from nightledger.llm.partenum import PartEnum
from nightledger.llm.piece_codec import PieceCodec
from nightledger.llm.quality import QualityClassifier
from nightledger.llm.queries import read_table
from nightledger.llm.secret_scan import SecretScanner
from nightledger.runtime import passing_scratch, new_scratch_path, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop documents more likely bad than good. Keep all if no labels exist."""
    return QualityClassifier.train(docs, read_table(spark, sf_dir, "labels")).accepted(
        docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard threshold of 0.8 on five-word shingles, keeping one row per cluster (the smallest id).

    Documents with no words never match, so they are all kept.
    """
    return drop_near_duplicates(docs, PartEnum(words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their content covered by 13-word n-grams from the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if the column exists. No rows are dropped."""
    masked = SecretScanner.for_corpus(docs).redact(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece token ``ids`` and their count, ``n_tokens``. Null or empty text yields no tokens."""
    return (
        PieceCodec.load()
        .encode(docs)
        .withColumn("n_tokens", F.size("ids").cast("long"))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to the session's shared directory, then its intermediate tables are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with passing_scratch(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_path)
    return docs
