"""Document fingerprinting with FastCDC's gear hash and normalised content-defined chunking (Xia et al., 2016).

A chunk ends where the rolling hash falls below a threshold, so an edit only changes nearby chunks, however far it
shifts the remaining text. A fingerprint is the set of a text's chunks, each encoded as a 64-bit integer: a content
hash with the byte length in the low bits. Fingerprint comparisons weight each chunk by its byte length.
"""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.texts import make_text_udf, text_key
from nightledger.runtime import materialize

LENGTH_MASK = (1 << 12) - 1
# The gear table: one fixed random 32-bit number per byte value.
GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class Chunker:
    """Splits UTF-8 text into chunks of about ``normal`` bytes. Only the last chunk can be smaller than ``shortest``.

    A boundary is ``strictness`` times less likely than average before ``normal`` bytes and ``strictness`` times
    more likely afterwards, which narrows the chunk size distribution.
    """

    shortest: int = 12
    normal: int = 32
    longest: int = 256
    strictness: int = 2

    def __post_init__(self):
        if not 0 < self.shortest <= self.normal <= self.longest <= LENGTH_MASK:
            raise ValueError(
                f"Needs 0 < shortest <= normal <= longest <= {LENGTH_MASK}."
            )

    def chunks(self, texts: pa.Array) -> list[list[bytes]]:
        """Split each text into an ordered list of chunks."""
        encoded_texts = texts.cast(pa.binary()).to_pylist()
        data = b"".join(encoded_texts)
        hashes = self._gear_hashes(data)
        base_threshold = 2**32 // self.normal
        strict_boundaries, loose_boundaries = (
            [
                *(np.flatnonzero(hashes < threshold) + 1).tolist(),
                len(data) + self.longest,
            ]
            for threshold in (
                base_threshold // self.strictness,
                base_threshold * self.strictness,
            )
        )

        def split_span(start: int, end: int) -> list[bytes]:
            span_chunks = []
            while start < end:
                boundary = strict_boundaries[
                    bisect_left(strict_boundaries, start + self.shortest)
                ]
                if boundary >= start + self.normal:
                    boundary = min(
                        loose_boundaries[
                            bisect_left(loose_boundaries, start + self.normal)
                        ],
                        start + self.longest,
                    )
                span_chunks.append(data[start : min(boundary, end)])
                start = boundary
            return span_chunks

        return [
            split_span(*span)
            for span in pairwise(accumulate(map(len, encoded_texts), initial=0))
        ]

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        digest = xxhash.xxh3_64_intdigest
        hash_sets = (
            {digest(chunk) >> 1 & ~LENGTH_MASK | len(chunk) for chunk in chunks}
            for chunks in self.chunks(texts)
        )
        return pa.array(map(sorted, hash_sets), pa.list_(pa.int64()))

    def _gear_hashes(self, data: bytes) -> np.ndarray:
        """Compute the rolling ``hash = (hash << shift) + GEAR[byte]`` at every byte, doubling the span on each pass.

        Each byte is shifted out within ``shortest`` steps, so boundaries never depend on the preceding text.
        """
        window_size = min(1 << self.shortest.bit_length() - 1, 32)
        hashes = GEAR[np.frombuffer(data, np.uint8)]
        span = 1
        while span < window_size:
            hashes[span:] += hashes[:-span] << span * (32 // window_size)
            span *= 2
        return hashes


def fingerprint(text: Column | str, chunker: Chunker = Chunker()) -> Column:
    """Return a text's sorted, distinct chunk hashes. Deterministic; null or empty text yields an empty array."""
    return make_text_udf(chunker.fingerprints, "array<long>")(text)


def containment(query: Column, reference: Column) -> Column:
    """Return the byte-weighted fraction of the ``query`` fingerprint that also appears in ``reference``.

    An empty fingerprint is only considered contained in another empty fingerprint.
    """
    ratio = F.try_divide(
        _total_chunk_bytes(F.array_intersect(query, reference)),
        _total_chunk_bytes(query),
    )
    return F.coalesce(ratio, (F.size(reference) == 0).cast("double"))


def format_fingerprint(chunks: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal values."""
    return F.array_join(F.transform(chunks, lambda chunk: F.hex(chunk)), " ")


def compute_corpus_containment(
    docs_df: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Compute each text's containment in the rest of the corpus without pairwise comparisons.

    Returns one row per distinct non-empty text, with its minimum ``doc_id``, number of ``copies``, total
    ``chunk_bytes``, and ``contained``: the fraction of those bytes in chunks shared with a different text.
    """
    fingerprints_df = docs_df.select(
        "doc_id",
        text_key().alias("text_key"),
        fingerprint("text", chunker).alias("chunks"),
    )
    nonempty_df = materialize(fingerprints_df).filter(F.size("chunks") > 0)
    unique_bytes_df = (
        nonempty_df.select("text_key", F.explode("chunks").alias("chunk"))
        .groupBy("chunk")
        .agg(F.min("text_key").alias("text_key"), F.max("text_key").alias("last"))
        .filter("text_key = last")
        .groupBy("text_key")
        .agg(F.expr(f"sum(chunk & {LENGTH_MASK}) AS own_bytes"))
    )
    grouped_by_text = nonempty_df.groupBy(
        "text_key", _total_chunk_bytes(F.col("chunks")).alias("chunk_bytes")
    )
    distinct_texts_df = grouped_by_text.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    containment_sql = "1 - coalesce(own_bytes, 0) / chunk_bytes AS contained"
    return distinct_texts_df.join(unique_bytes_df, "text_key", "left").selectExpr(
        "doc_id", "copies", "chunk_bytes", containment_sql
    )


def _total_chunk_bytes(chunks: Column) -> Column:
    return F.aggregate(
        chunks,
        F.lit(0).cast("long"),
        lambda acc, chunk: acc + chunk.bitwiseAND(LENGTH_MASK),
    )
