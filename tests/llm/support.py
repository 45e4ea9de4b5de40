"""Small synthetic corpora, including the edge cases that every operator must handle."""

import random
import re
from collections.abc import Iterable
from itertools import product
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

VOCABULARY = [
    "".join(syllables)
    for syllables in product(
        ["ba", "ko", "mé", "tu", "shi", "ran", "el", "Vo"], repeat=3
    )
]
# Column names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = (
    "text_key",
    "set_id",
    "term",
    "count",
    "key",
    "_key",
    "_found",
    "_hash",
    "_row",
    "_sums",
    "_leader",
)


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=num_words))


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Build rows with null, empty, blank and very long texts, null IDs, duplicate IDs and rows, and unusual characters."""
    return [
        (9001, None),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (None, None),
        (None, generate_text("nameless", 30)),
        (9004, generate_text("repeated", 30)),
        (9004, generate_text("repeated", 30)),
        (9004, generate_text("same id", 30)),
        (9005, generate_text("long", long_text_words)),
        (-9006, "\0 ▁ 😀 İ x\x1cy\x0bz  "),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows).coalesce(3)


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns whose names collide with temporary columns and the operator's ``output_columns``."""
    return df.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMNS, *output_columns), F.lit("own"))
    )


def assert_conflicting_columns_preserved(df: DataFrame, *extra_columns: str) -> None:
    columns = (*CONFLICTING_COLUMNS, *extra_columns)
    assert set(df.select(*columns).collect()) == {("own",) * len(columns)}


def tokenize_lowercase(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(
        pattern, (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
