"""A positional inverted index with phrase and proximity search, using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.texts import lower_ascii, text_key, text_or_empty
from nightledger.operators.sieve import BloomFilter
from nightledger.operators.skew import Lookup, Profile
from nightledger.runtime import materialize, new_scratch_path, write_table

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
POSTINGS_SCHEMA = "term string, text_key binary, position int"
# Number of rarest terms per phrase whose posting lists are intersected. The rest are checked at candidate positions.
LEADING_TERMS = 2


def words() -> Column:
    """Tokenize ``text`` into words, lowercasing only A-Z. Null text yields an empty array."""
    return F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(WORD_PATTERN), 0)


def word_count() -> Column:
    return F.size(F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)).cast(
        "long"
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index whose ``postings`` hold the ``term``, ``text_key`` and ``position`` of every word occurrence.

    The index is document-partitioned: each task indexes its own input and writes each term's posting list
    contiguously. Building it requires no shuffle, and a term's postings are distributed across files.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index ``docs`` into a new directory at ``path``, by default under the session's shared scratch directory."""
        keyed_docs = docs.select(text_key().alias("text_key"), "text")
        postings = keyed_docs.select(
            "text_key", F.posexplode(words()).alias("position", "term")
        )
        sorted_postings = postings.select(
            "term", "text_key", "position"
        ).sortWithinPartitions(F.hash("term"))
        return cls(
            write_table(
                sorted_postings, path or new_scratch_path(docs.sparkSession, "postings")
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(POSTINGS_SCHEMA).parquet(path))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``. Each must have a unique ``phrase_id`` and a non-empty ``words`` array.

        A phrase matches at ``start`` if every word ``i`` occurs within ``slop`` positions of ``start + i``. Returns
        ``text_key``, ``phrase_id``, ``start``, the phrase ``length`` and ``distance``, the minimum slop the match
        requires (0 for an exact match). Matches in duplicate texts are reported once.
        """
        phrase_lookup = Lookup.stored(
            phrases.selectExpr("phrase_id AS _phrase", "words"), "_phrase"
        )
        block_size = (
            phrase_lookup.rows.agg(F.max(F.size("words"))).first()[0] or 1
        ) + 2 * slop
        starts = self._common_starts(
            self._leading_slots(phrase_lookup.rows.toDF("phrase_id", "words")), slop
        )
        block = F.floor((F.col("start") - slop) / block_size)
        candidates = Profile.stored(
            starts.withColumn("block", block), spread_by=["text_key", "start"]
        )

        with_context = candidates.table.join(
            self._surroundings(candidates.table, block_size), ["text_key", "block"]
        )
        shifts_expr = f"transform(sequence({-slop}, {slop}), by -> if(terms[start + i + by] = word, abs(by), {slop + 1}))"
        distance_expr = f"array_max(transform(words, (word, i) -> array_min({shifts_expr}))) AS distance"
        return (
            candidates.join(with_context, "phrase_id", phrase_lookup, "inner")
            .selectExpr(
                "text_key", "phrase_id", "start", "size(words) AS length", distance_expr
            )
            .filter(F.col("distance") <= slop)
        )

    def _leading_slots(self, phrases: DataFrame) -> Lookup:
        """Return each phrase's rarest terms with their ``offset`` and ``rarity`` rank (0 is the least frequent).

        Phrases containing a term absent from the corpus cannot match and are dropped.
        """
        exploded = phrases.selectExpr(
            "phrase_id", "size(words) AS length", "posexplode(words) AS (offset, term)"
        )
        query_terms = Profile.stored(exploded, spread_by=["phrase_id"])
        filtered_postings = BloomFilter(
            query_terms.table.select("term"), query_terms.row_count
        ).passing(self.postings.select("term"), "term")
        term_counts = Lookup.stored(
            filtered_postings.groupBy(F.col("term").alias("_term")).count(), "_term"
        )
        rarest_terms = (
            query_terms.join(query_terms.table, "term", term_counts, "inner")
            .groupBy("phrase_id", "length")
            .agg(
                F.expr("sort_array(collect_list(struct(count, offset, term))) AS slots")
            )
            .filter("size(slots) = length")
            .selectExpr(
                "phrase_id",
                "length",
                f"posexplode(slice(slots, 1, {LEADING_TERMS})) AS (rarity, slot)",
            )
            .selectExpr(
                "phrase_id", "length", "rarity", "slot.offset", "slot.term AS _term"
            )
        )
        return Lookup.stored(rarest_terms, "_term")

    def _common_starts(self, rarest_terms: Lookup, slop: int) -> DataFrame:
        """Find candidate ``start`` positions by intersecting the offset-adjusted posting lists of ``rarest_terms``.

        One posting can match many overlapping phrases, so postings are deduplicated and repartitioned by text before
        the join. If the phrases can be broadcast, the intersection needs no further shuffle.
        """
        filtered_postings = BloomFilter(
            rarest_terms.rows.select("_term"), rarest_terms.max_rows
        ).passing(self.postings, "term")
        posting_lists = Profile.stored(
            filtered_postings.distinct(), spread_by=["text_key"]
        )
        return (
            posting_lists.join(
                posting_lists.table.repartition("text_key"),
                "term",
                rarest_terms,
                "inner",
            )
            .selectExpr(
                "*",
                f"explode(sequence(position - offset - {slop}, position - offset + {slop})) AS start",
            )
            .groupBy("text_key", "phrase_id", "length", "start")
            .agg(F.expr("bit_count(bit_or(shiftleft(1, rarity))) AS present"))
            .filter(f"present = least(length, {LEADING_TERMS})")
            .select("text_key", "phrase_id", "start")
        )

    def _surroundings(self, candidates: DataFrame, block_size: int) -> DataFrame:
        """Build a position-to-term map (``terms``) covering each candidate's ``block`` and the next one.

        The result may include extra blocks.
        """
        required_blocks = materialize(
            candidates.selectExpr(
                "text_key", "explode(array(block, block + 1))"
            ).distinct()
        )
        posting_block = F.floor(F.col("position") / block_size)
        return (
            BloomFilter(required_blocks, required_blocks.count())
            .passing(self.postings, "text_key", posting_block)
            .withColumn("block", F.explode(F.array(posting_block - 1, posting_block)))
            .groupBy("text_key", "block")
            .agg(
                F.expr("map_from_entries(collect_set(struct(position, term))) AS terms")
            )
        )
