"""Exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

1. Scan the corpus to count each text's unshared signatures. Most texts have too many to be similar to any other.
   Only the remaining candidates are deduplicated and materialized.
2. Bucket texts by signature. Similar texts share several signatures, so each text can skip its largest buckets,
   which come from boilerplate.
3. Compare each text with the most central text in its buckets. For a cluster of near duplicates of any size, this
   takes one comparison per member and resolves their buckets.
4. Merge the unresolved buckets into candidate groups (``crowd``) and split large groups by their members' rarest
   shingles. Within each group, compare texts not yet known to be connected, block by block.

There is no capping or sampling. Text is split on ASCII whitespace, only A-Z is lowercased, and shingles are
compared by 64-bit hash. A text with fewer words than the shingle size yields a single shingle. A null or blank
text has an empty shingle set and matches nothing, not even its exact duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.partenum import BANDS_TYPE, PartEnum
from nightledger.llm.prospects import find_candidate_texts
from nightledger.llm.set_blocks import compare_in_blocks
from nightledger.llm.texts import make_text_udf, text_key, join_on_text_key
from nightledger.operators.graph import connected_components
from nightledger.operators.sieve import join_with_bloom_filter
from nightledger.operators.skew import Lookup, Profile
from nightledger.runtime import materialize, get_unique_column_name

# Candidate groups larger than LARGE_CROWD are split. A bucket is oversized if its fraction of the group exceeds FULL.
LARGE_CROWD = 128
FULL = 1 / 32

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def with_components(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the document's connected component.

    Null IDs are ignored, so ``component_id`` is null only if every ID in the component is null.
    """
    set_size_udf = make_text_udf(
        lambda texts: pa.array(map(len, scheme.shingle_sets(texts)), pa.int64()), "long"
    )
    joined = join_on_text_key(
        docs,
        _groups(docs, scheme).selectExpr("text_key", "leader.doc_id AS component_id"),
    )
    return joined.withColumns(
        {
            "n_shingles": set_size_udf("text"),
            "component_id": F.coalesce("component_id", "doc_id"),
        }
    )


def drop_near_duplicates(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Keep exactly one row per connected component, preserving the schema of ``docs``.

    The row with the smallest ``doc_id`` is kept (nulls last). Ties are broken by row hash.
    """
    leader_col = get_unique_column_name(docs, "leader")
    rank_col = get_unique_column_name(docs, "rank")
    joined = join_on_text_key(
        docs, _groups(docs, scheme).withColumnRenamed("leader", leader_col)
    )
    is_leader = F.col(leader_col)["doc_id"].eqNullSafe(F.col("doc_id")) & (
        F.col(leader_col)["text_key"] == text_key()
    )
    dedup_window = Window.partitionBy(leader_col).orderBy(
        F.xxhash64(F.to_json(F.struct("*")))
    )
    deduplicated = (
        joined.filter(is_leader)
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return joined.filter(F.isnull(leader_col)).union(deduplicated).drop(leader_col)


def find_similar_pairs(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Return all similar pairs of distinct texts as ``doc_id``, ``other_id`` and their ``jaccard`` similarity.

    Each text is identified by the smallest ID among its exact duplicates; see ``with_representatives`` for the mapping.
    """
    sets = _build_candidate_sets(docs, scheme)
    entries = _build_bucket_entries(sets, scheme)
    unresolved = _find_unresolved_members(
        entries, entries.table.withColumn("label", F.col("set_id"))
    )
    set_pairs = compare_in_blocks(
        _split_large_groups(unresolved, sets, scheme), sets, scheme, all_links=True
    ).distinct()
    id_mapping = (
        _group_exact_duplicates(docs)
        .join(sets.select("text_key", "set_id"), "text_key")
        .select("set_id", "doc_id")
    )
    doc_pairs = set_pairs.join(id_mapping.toDF("a", "one"), "a").join(
        id_mapping.toDF("b", "other"), "b"
    )
    ordered_pairs = doc_pairs.selectExpr(
        "array_sort(array(one, other)) AS ids", "jaccard"
    )
    return ordered_pairs.selectExpr("ids[0] AS doc_id", "ids[1] AS other_id", "jaccard")


def with_representatives(docs: DataFrame) -> DataFrame:
    """Add ``representative_id``, the smallest ID among exact duplicates. Null or blank texts keep their own ID."""
    duplicates = (
        _group_exact_duplicates(docs)
        .filter("copies > 1")
        .selectExpr("text_key", "doc_id AS representative_id")
    )
    return join_on_text_key(docs, duplicates).withColumn(
        "representative_id", F.coalesce("representative_id", "doc_id")
    )


def _groups(docs: DataFrame, scheme: PartEnum) -> DataFrame:
    """Map each ``text_key`` in a multi-row component to the ``doc_id`` and ``text_key`` of its ``leader``."""
    sets = _build_candidate_sets(docs, scheme)
    entries = _build_bucket_entries(sets, scheme)
    hub_edges = _link_sets_to_hubs(entries, sets, scheme)
    labelled = entries.table.join(hub_edges, "set_id", "left").withColumn(
        "label", F.coalesce("hub", "set_id")
    )
    remaining_edges = compare_in_blocks(
        _split_large_groups(_find_unresolved_members(entries, labelled), sets, scheme),
        sets,
        scheme,
        all_links=False,
    )
    components = connected_components(
        materialize(hub_edges.union(remaining_edges.select("a", "b")))
    ).toDF("set_id", "component")

    text_components = sets.join(components, "set_id").select("text_key", "component")
    texts = Profile.stored(
        _group_exact_duplicates(docs)
        .join(text_components, "text_key", "left")
        .filter("copies > 1 OR component IS NOT NULL"),
        ["text_key"],
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_key")
    leaders = texts.table.groupBy(F.col("component").alias("_component")).agg(
        F.min(sort_key).alias("leader")
    )
    with_leaders = texts.join(
        texts.table, "component", Lookup(leaders, "_component", texts.row_count)
    )
    return with_leaders.select(
        "text_key", F.coalesce("leader", sort_key).alias("leader")
    )


def _group_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group non-blank texts by ``text_key``, returning the minimum ``doc_id`` and the row count as ``copies``."""
    by_text = docs.filter(F.col("text").rlike(_WORD_CHARACTER)).groupBy(
        text_key().alias("text_key")
    )
    return by_text.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))


def _explode_band_signatures(scheme: PartEnum) -> Column:
    return F.inline(make_text_udf(scheme.signed_bands, BANDS_TYPE)("text"))


def _shingles(text_col: str, scheme: PartEnum) -> Column:
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.view(np.int64) for shingles in scheme.shingle_sets(texts)]
        )

    return make_text_udf(hash_shingles, "array<long>")(text_col)


def _build_candidate_sets(docs: DataFrame, scheme: PartEnum) -> DataFrame:
    """Assign a ``set_id`` to each distinct text with enough shared signatures. May include false positives."""
    texts = find_candidate_texts(docs, scheme)
    return materialize(
        texts.withColumns(
            {"set_id": F.monotonically_increasing_id(), "text_key": text_key()}
        )
    )


def _build_bucket_entries(sets: DataFrame, scheme: PartEnum) -> Profile:
    """Assign each ``set_id`` to buckets, with its ``size`` and ``centrality``. Similar sets share a ``bucket``."""
    signatures = sets.select("set_id", _explode_band_signatures(scheme)).selectExpr(
        "* EXCEPT (signatures)",
        "size(signatures) AS total",
        "explode(signatures) AS signature",
    )
    return Profile.stored(
        _select_rarest_buckets(signatures).select(
            "bucket", "set_id", "size", "centrality"
        ),
        ["set_id"],
    )


def _select_rarest_buckets(signatures: DataFrame) -> DataFrame:
    """Prefix-filter ``signatures`` per set and ``band``, keeping one for each ``bucket`` the set must be in.

    Signatures with identical members are merged into one bucket, weighted by signature count. All sets use the same
    bucket order, largest first, and skip as many as possible while retaining a guaranteed (``sure``) match.
    """
    buckets = (
        signatures.groupBy("signature")
        .agg(
            F.count("*").alias("members"),
            F.expr("bit_xor(xxhash64(set_id, band)) AS membership"),
        )
        .filter("members > 1")
        .groupBy("members", "membership")
        .agg(F.min("signature").alias("bucket"), F.count("*").alias("weight"))
        .drop("membership")
    )
    window = Window.partitionBy("set_id", "band")
    return (
        join_with_bloom_filter(
            signatures,
            "signature",
            Lookup.stored(buckets, "bucket"),
            ["set_id"],
            "inner",
        )
        .withColumn(
            "passed", F.sum("weight").over(window.orderBy(F.desc("members"), "bucket"))
        )
        .withColumn(
            "centrality",
            F.sum(F.expr("weight * bigint(256 * ln(members))")).over(window)
            / F.col("total"),
        )
        .filter("passed >= sure")
    )


def _link_sets_to_hubs(
    entries: Profile, sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Pair each ``set_id`` with its ``hub``, the most central set in its buckets, keeping only similar pairs."""
    hubs = entries.table.groupBy(F.col("bucket").alias("_bucket")).agg(
        F.expr("max(struct(centrality, set_id)) AS hub")
    )
    candidate_hubs = entries.join(
        entries.table, "bucket", Lookup(hubs, "_bucket", entries.row_count), "inner"
    )
    best_hubs = (
        candidate_hubs.groupBy("set_id")
        .agg(F.expr("max(hub).set_id AS hub"))
        .filter("hub != set_id")
    )
    pairs = Profile.stored(best_hubs, spread_by=["set_id"])

    hub_texts = Lookup(sets.selectExpr("set_id AS _hub", "text AS hub_text"), "_hub")
    text_pairs = pairs.join(pairs.table.join(sets, "set_id"), "hub", hub_texts, "inner")
    shingled = text_pairs.withColumns(
        {"own": _shingles("text", scheme), "other": _shingles("hub_text", scheme)}
    )
    sizes = (
        F.size(column).cast("long")
        for column in (F.array_intersect("own", "other"), "own", "other")
    )
    compared = materialize(
        shingled.select("set_id", "hub", scheme.are_similar(*sizes).alias("similar"))
    )
    return compared.filter("similar").drop("similar")


def _find_unresolved_members(entries: Profile, labelled: DataFrame) -> DataFrame:
    """Return the members of buckets that have more than one distinct ``label`` in ``labelled``.

    Buckets are merged into candidate groups (``crowd``) by the label of their most central member. ``is_open`` flags
    members with a different label.
    """
    group_expr = "max(struct(centrality, set_id, label)).label AS crowd"
    is_mixed_expr = "min(label) < max(label) AS mixed"
    mixed_buckets = (
        labelled.groupBy(F.col("bucket").alias("_bucket"))
        .agg(F.expr(group_expr), F.expr(is_mixed_expr))
        .filter("mixed")
    )
    unresolved = entries.join(
        labelled, "bucket", Lookup(mixed_buckets, "_bucket", entries.row_count), "inner"
    )
    return unresolved.selectExpr(
        "crowd", "set_id", "label", "size", "label != crowd AS is_open"
    ).distinct()


def _split_large_groups(
    groups: DataFrame, sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Split large candidate groups into smaller ones so that every similar pair still shares a group.

    Unresolved members are mostly near duplicates just below the threshold, which can only match texts that share
    one of their edits. Individual shingles are therefore used as signatures. Buckets that are still oversized stay
    in the original group.
    """
    members = Profile.stored(groups, spread_by=["set_id"])
    by_group = members.table.groupBy(F.col("crowd").alias("band"))
    group_stats = by_group.agg(
        F.count("*").alias("crowd_size"), F.min("size").alias("smallest")
    )
    large_groups = Lookup.stored(
        group_stats.filter(F.col("crowd_size") > LARGE_CROWD), "band"
    )
    if not large_groups.max_rows:
        return members.table

    min_overlap = F.expr(
        f"({scheme.percent} * (bigint(size) + smallest) - 1) div {100 + scheme.percent} + 1"
    )
    signatures = (
        members.join(members.table, "crowd", large_groups, "inner")
        .join(sets, "set_id")
        .withColumn("signature", F.explode(_shingles("text", scheme)))
        .withColumns(
            {
                "signature": F.xxhash64("crowd", "signature"),
                "total": F.col("size"),
                "sure": min_overlap,
            }
        )
        .drop("text", "text_key")
    )
    subgroups = _select_rarest_buckets(signatures).withColumn(
        "crowd", F.expr(f"if(members > {FULL} * crowd_size, crowd, bucket)")
    )
    return members.join(members.table, "crowd", large_groups, "left_anti").union(
        subgroups.select(*groups.columns).distinct()
    )
