"""SentencePiece encoding and decoding, with a lookup table of distinct chunks for encoding.

SentencePiece replaces each space with a marker and prepends one to the text. If no piece in the model has a marker
after another character, pieces never cross the start of a run of markers. A text can then be split into chunks,
each a run of markers plus the following word, that are tokenized independently. A corpus has relatively few
distinct chunks, so each is tokenized once and its token IDs are joined back by position.
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nightledger.llm.texts import make_text_udf
from nightledger.llm.words import (
    Terms,
    select_top_terms,
    count_terms,
    lookup_term_indices,
)
from nightledger.runtime import configure_worker_import_path, materialize

MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

_IDS_ARROW_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class PieceCodec:
    """A codec whose output exactly matches the sentencepiece library, without BOS/EOS tokens or sampling.

    The serialised ``model`` is shipped with each task, so only the driver needs access to the model file.
    """

    model: bytes

    @classmethod
    def load(cls, path: str | Path | None = None) -> "PieceCodec":
        """Load a model, by default from ``$TOKENIZER_DIR``. Raise ``ValueError`` if it cannot encode chunk by chunk."""
        codec = cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )
        processor = _load_processor(codec.model)
        if any(
            MARKER in processor.id_to_piece(piece_id).lstrip(MARKER)
            for piece_id in range(len(processor))
        ):
            raise ValueError("The model has pieces that cross the start of a word.")
        probe_text = (
            "  " + "".join(map(chr, (*range(0xD800), *range(0xE000, 0x20000)))) + "  "
        )
        if processor.normalize(probe_text) != MARKER + probe_text.replace(" ", MARKER):
            raise ValueError(
                "The model must mark the start of a text, and leave characters and spaces as they are."
            )
        return codec

    def chunk_table(self, docs: DataFrame, max_chunks: int = 500_000) -> DataFrame:
        """Map each recurring ``chunk`` in ``docs`` to its ``ids``, limited to the ``max_chunks`` most frequent."""
        recurring = materialize(count_terms(docs, split_chunks).filter("count > 1"))
        chunks = select_top_terms(recurring, max_chunks).selectExpr("term AS chunk")
        return chunks.withColumn(
            "ids", make_text_udf(self.segment, "array<int>")("chunk")
        )

    def encode(self, docs: DataFrame, max_chunks: int = 500_000) -> DataFrame:
        """Add an ``ids`` column of token IDs. Null or empty text yields an empty array.

        The chunk table is bounded by ``max_chunks`` and broadcast, so texts and IDs are never shuffled and frequent
        words cause no skew. Chunks missing from the table are rare and are tokenized locally, once per batch. The
        output does not depend on ``max_chunks``.
        """
        table = self.chunk_table(docs, max_chunks).toArrow()
        cached_chunks = table["chunk"].combine_chunks().cast(pa.string())
        cached_ids = table["ids"].combine_chunks().cast(_IDS_ARROW_TYPE)

        def encode_batch(texts: pa.Array) -> pa.Array:
            chunks = split_chunks(texts)
            indices = lookup_term_indices(cached_chunks, chunks.distinct)
            hits = np.flatnonzero(indices >= 0)
            misses = np.flatnonzero(indices < 0)
            ids = pa.concat_arrays(
                [
                    cached_ids.take(indices[hits]),
                    self.segment(chunks.distinct.take(misses)),
                ]
            )
            ids_by_position = ids.take(
                np.argsort(np.concatenate([hits, misses]))[chunks.codes]
            )
            return pa.ListArray.from_arrays(
                ids_by_position.offsets.take(chunks.bounds), ids_by_position.values
            )

        return docs.withColumn("ids", make_text_udf(encode_batch, "array<int>")("text"))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` text column. Null ``ids`` yield an empty string."""

        def decode_batch(ids: pa.Array) -> pa.Array:
            processor = _load_processor(self.model)
            flat_ids = ids.flatten().to_numpy()
            ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
            texts = (
                processor.decode(row_ids.tolist()) if len(row_ids) else ""
                for row_ids in np.split(flat_ids, ends[:-1])
            )
            return pa.array(texts, pa.string())

        configure_worker_import_path()
        return encoded.withColumn("decoded", F.arrow_udf(decode_batch, "string")("ids"))

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Return the token IDs of each chunk. SentencePiece adds the leading marker itself, except for empty input."""
        processor = _load_processor(self.model)
        marker_ids = [processor.piece_to_id(MARKER)]
        words = (
            pc.utf8_slice_codeunits(chunks, 1).to_numpy(zero_copy_only=False).tolist()
        )
        return pa.array(
            [ids or marker_ids for ids in processor.encode(words, num_threads=1)],
            _IDS_ARROW_TYPE,
        )


def split_chunks(texts: pa.Array) -> Terms:
    """Split each text into chunks, representing markers as spaces."""
    prefixed = pc.binary_join_element_wise(
        "", pc.replace_substring(texts, MARKER, " "), " "
    )
    normalised = pc.if_else(pc.equal(texts, ""), "", prefixed)
    text_offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(normalised).to_numpy())]
    )
    data = normalised.buffers()[2]
    is_marker = np.append(
        np.frombuffer(data, np.uint8, text_offsets[-1]) == ord(" "), False
    )
    is_chunk_start = is_marker & ~np.roll(is_marker, 1)
    is_chunk_start[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_chunk_start).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data
    )
    return Terms.of(chunks, np.searchsorted(chunk_offsets, text_offsets))


@lru_cache(maxsize=2)
def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)
