"""Candidate generation for the Jaccard join: scan the corpus for texts with enough shared signatures to match.

Each text emits its signatures, and a signature emitted by only one text is unshared. Nearly all are, so Spark's
partial aggregation would fill and spill a hash table without reducing the row count. Instead, each task uses fixed
memory to combine only repeated signatures, from duplicates and boilerplate, and shuffles the rest directly.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.partenum import PartEnum
from nightledger.llm.texts import map_text_partitions
from nightledger.operators.sieve import BloomFilter
from nightledger.runtime import materialize

# Capacity of each per-task cache (texts and shared signatures). Eviction is safe: the entry is just emitted again.
MEMORY_SLOTS = 1 << 20
# Sentinel owner for a signature shared by multiple texts.
SHARED = 0

_SPARK_HASH_SEED = 42
_CLAIMS = pa.schema(
    {"signature": pa.int64(), "owner": pa.int64(), "allowance_and_band": pa.int64()}
)
_BAND_BITS = 8


def find_candidate_texts(docs: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return a superset of the distinct texts that are similar to another. Blank texts are never similar."""
    signatures = map_text_partitions(
        docs,
        partial(merged_claims, scheme),
        ", ".join(f"{name} long" for name in _CLAIMS.names),
    )
    candidate_hashes = materialize(
        signatures.repartition("signature")
        .groupBy("signature")
        .agg(
            F.expr("min(owner) AS owner"),
            F.expr("max(owner) AS last"),
            F.expr("max(allowance_and_band) AS both"),
        )
        .filter(f"owner = last AND owner != {SHARED}")
        .groupBy("owner", "both")
        .agg(F.count("*").alias("unshared"))
        .filter(f"unshared <= shiftright(both, {_BAND_BITS})")
        .select("owner")
    )
    return (
        BloomFilter(candidate_hashes, candidate_hashes.count())
        .passing(docs.select("text"), F.xxhash64("text"))
        .distinct()
    )


def merged_claims(
    scheme: PartEnum, text_blocks: Iterator[pa.Array]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's signature records, skipping duplicate texts.

    A signature repeated within a batch is collapsed into a single ``SHARED`` record.
    """
    seen_texts = _DirectMappedCache()
    seen_shared = _DirectMappedCache()
    for texts in map(pc.unique, text_blocks):
        text_hashes = _spark_xxhash64(texts)
        is_new = ~seen_texts.holds(text_hashes)
        seen_texts.add(text_hashes)
        batch = _build_signature_batch(
            scheme, texts.filter(is_new), text_hashes[is_new]
        )
        batch = batch.filter(~seen_shared.holds(batch["signature"].to_numpy()))

        sorted_signatures = np.sort(batch["signature"].to_numpy())
        shared = np.unique(
            sorted_signatures[1:][sorted_signatures[1:] == sorted_signatures[:-1]]
        )
        seen_shared.add(shared)
        yield batch.filter(
            pc.invert(pc.is_in(batch["signature"], value_set=pa.array(shared)))
        )
        yield pa.record_batch(
            [shared, np.full_like(shared, SHARED), np.zeros_like(shared)],
            schema=_CLAIMS,
        )


def _build_signature_batch(
    scheme: PartEnum, texts: pa.Array, text_hashes: np.ndarray
) -> pa.RecordBatch:
    """Build one record per signature with its text's hash and that text's limit on unshared signatures in the band."""
    signatures = [np.empty(0, np.int64)]
    metadata = [(SHARED, 0)]
    for text_hash, shingles in zip(
        text_hashes.tolist(), scheme.shingle_sets(texts), strict=True
    ):
        for band in scheme.bands(len(shingles)):
            # Append a signature unique to this text so that every text appears in the unshared counts.
            signatures.append(
                np.append(scheme.signatures(shingles, band), text_hash ^ band)
            )
            max_unshared = len(signatures[-1]) - scheme.sure_matches(
                len(shingles), band
            )
            metadata.append((text_hash, max_unshared << _BAND_BITS | band))
    metadata_columns = np.repeat(
        np.array(metadata, np.int64).T,
        [len(band_signatures) for band_signatures in signatures],
        axis=1,
    )
    return pa.record_batch(
        [np.concatenate(signatures), *metadata_columns], schema=_CLAIMS
    )


def _spark_xxhash64(texts: pa.Array) -> np.ndarray:
    """Hash each text, matching the output of Spark's ``xxhash64``."""
    hashes = (
        xxhash.xxh64_intdigest(text, _SPARK_HASH_SEED)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return np.fromiter(hashes, np.uint64, len(texts)).view(np.int64)


class _DirectMappedCache:
    """A fixed-size cache of hashes in which a new entry evicts the previous entry in the same slot."""

    def __init__(self):
        self._slots = np.arange(MEMORY_SLOTS) + 1

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return self._slots[hashes % len(self._slots)] == hashes

    def add(self, hashes: np.ndarray) -> None:
        self._slots[hashes % len(self._slots)] = hashes
