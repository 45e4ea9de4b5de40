"""Apply vectorised functions to a text column in size-bounded blocks, and join results back by content hash."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.sieve import join_with_bloom_filter
from nightledger.operators.skew import Lookup
from nightledger.runtime import configure_worker_import_path, get_unique_column_name

BLOCK_BYTES = 1 << 21

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield ``texts`` in blocks of about ``BLOCK_BYTES`` without splitting any text. Nulls become empty strings."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy() + 1
    block_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // BLOCK_BYTES
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(texts)]
    ):
        yield texts[start:end].cast(pa.string())


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``func``, which takes a block of texts and returns one value per text."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(block) for block in iter_text_blocks(texts)])

    _configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_blocks, return_type)


def map_text_partitions(
    docs: DataFrame,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's text blocks and return the rows it produces, such as partial counts."""

    def apply_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            block for batch in batches for block in iter_text_blocks(batch["text"])
        )

    _configure_arrow_batch_size(docs.sparkSession)
    return docs.select("text").mapInArrow(apply_in_blocks, schema)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BLOCK_BYTES`` unless the session already sets a limit. Spark's default is 64 MB."""
    configure_worker_import_path()
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BLOCK_BYTES))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def text_key() -> Column:
    """Return a 128-bit text hash to use as a join key, so duplicates share results and ids needn't be unique."""
    return F.unhex(F.md5(text_or_empty()))


def join_on_text_key(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results_df``, which has one row per ``text_key`` for a small subset of the texts."""
    join_key = get_unique_column_name(docs, "key")
    lookup_key = get_unique_column_name(docs, "found")
    keyed_df = docs.drop(*results_df.drop("text_key").columns).withColumn(
        join_key, text_key()
    )
    lookup = Lookup.stored(
        results_df.withColumnRenamed("text_key", lookup_key), lookup_key
    )
    return join_with_bloom_filter(
        keyed_df, join_key, lookup, spread_by=["doc_id"]
    ).drop(join_key, lookup_key)
