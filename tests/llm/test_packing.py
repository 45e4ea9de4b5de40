"""Test the compact serialization formats for the sums and counts that tasks emit."""

import numpy as np
import pyarrow as pa
import zstandard

from nightledger.llm import word_classes, word_vectors


def test_sparse_vector_sums_compress_to_under_three_bits_each():
    rng = np.random.default_rng(0)
    shape = (word_vectors.UNITS_PER_CHUNK, 64)
    sums = rng.poisson(0.2, shape) - rng.poisson(0.2, shape)
    (encoded_chunk,) = (
        row
        for batch in word_vectors._encode_nonzero_chunks(sums)
        for row in batch.to_pylist()
    )
    assert 8 * len(encoded_chunk["sums"]) < 3 * sums.size
    assert np.array_equal(
        np.frombuffer(
            zstandard.decompress(encoded_chunk["sums"]), encoded_chunk["type"]
        ),
        sums.ravel(),
    )


def test_neighbour_lists_round_trip_through_serialization():
    word_ids = range(2 * word_classes.WORDS_PER_PACK + 1)
    neighbour_lists = [list(range(word_id % 5)) for word_id in word_ids]
    batch = pa.record_batch(
        {
            "word": word_ids,
            "others": neighbour_lists,
            "counts": [[1 << 40] * len(neighbours) for neighbours in neighbour_lists],
        }
    )
    serialized_batches = list(word_classes._serialize_batches([batch]))
    assert len(serialized_batches) == 3
    assert pa.concat_batches(list(word_classes._unpacked(serialized_batches))).equals(
        batch
    )
