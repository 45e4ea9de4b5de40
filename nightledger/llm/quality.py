"""Document quality classifier: a small calibrated neural network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.network import MLPClassifier, fit_network
from nightledger.llm.texts import make_text_udf
from nightledger.llm.word_vectors import WordVectors
from nightledger.runtime import materialize


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents using only their text. Null or empty text is scored as an all-zero pooled vector."""

    vectors: WordVectors
    network: MLPClassifier

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> "QualityClassifier":
        """Train the word vectors on all ``docs`` and the network on at most ``max_examples`` labelled documents.

        ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null ids, other label values and ids with
        conflicting labels are ignored. Examples are sampled by a hash of the id, so training is reproducible.
        If either class has no examples, every text gets the same score: the smoothed positive rate.
        """
        vectors = WordVectors.learn(docs)
        pool_udf = make_text_udf(
            lambda texts: pa.array(list(vectors.pool(texts))), "array<float>"
        )
        labelled_df = docs.select("doc_id", "text").join(
            F.broadcast(_sample_labels(labels, max_examples)), "doc_id"
        )
        features_df = labelled_df.select(
            F.xxhash64("doc_id", "text").alias("draw"),
            "quality",
            pool_udf("text").alias("pooled"),
        )
        examples = (
            materialize(features_df.distinct())
            .orderBy("draw")
            .limit(max_examples)
            .toArrow()
        )
        features = (
            examples["pooled"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, vectors.pooled_size)
        )
        return cls(vectors, fit_network(features, examples["quality"].to_numpy()))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is labelled good."""
        return self.network.probabilities(self.vectors.pool(texts))

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with each text's predicted probability."""
        return docs.withColumn(
            "score",
            make_text_udf(lambda texts: pa.array(self.probabilities(texts)), "double")(
                "text"
            ),
        )

    def accepted(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``min_score``, leaving the schema unchanged."""
        return docs.filter(
            make_text_udf(
                lambda texts: pa.array(self.probabilities(texts) >= min_score),
                "boolean",
            )("text")
        )


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` valid labels with the lowest id hashes, prefiltering to about twice that before sorting."""
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    consistent_df = labels_by_doc.agg(
        F.expr("min(quality) AS quality"), F.expr("max(quality) AS highest")
    ).filter("quality = highest")
    hashed_df = materialize(
        consistent_df.selectExpr(
            "doc_id", "quality", "xxhash64(doc_id) / pow(2, 64) + 0.5 AS draw"
        )
    )
    fraction = (2 * limit + 100) / max(hashed_df.count(), 1)
    return (
        hashed_df.filter(F.col("draw") <= fraction)
        .orderBy("draw", "doc_id")
        .limit(limit)
        .drop("draw")
    )
