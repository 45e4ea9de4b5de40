"""Blockwise comparison of shingle sets, without loading a large candidate group in one task or a row per pair."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.partenum import PartEnum
from nightledger.operators.skew import Lookup, Profile

# Target number of shingles per block, and a soft limit on sets per block.
BLOCK_SHINGLES = 1 << 18
BLOCK_SETS = 512
# Use up to SMALL_BLOCKS blocks of SMALL_BLOCK_SETS sets each, so medium-sized groups still run as several tasks.
SMALL_BLOCKS = 6
SMALL_BLOCK_SETS = 48
SHINGLES_PER_PRODUCT = 4096


def compare_in_blocks(
    crowds: DataFrame, sets: DataFrame, scheme: PartEnum, all_links: bool
) -> DataFrame:
    """Return label pairs ``a`` < ``b`` of similar sets within each candidate group, with their ``jaccard`` index.

    ``crowds`` has each member's ``crowd`` (group id), ``set_id``, ``label`` and ``size``; ``sets`` has its ``text``.
    Members with ``is_open`` false are already connected, so they get separate blocks, compared only with open blocks.
    If ``all_links`` is false, each block pair emits only a spanning forest of its edges.
    """

    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        shingle_sets = scheme.shingle_sets(block_pair["text"].combine_chunks())
        left, right = (
            np.flatnonzero(
                block_pair["block"].to_numpy() == block_pair[side][0].as_py()
            )
            for side in ("low", "high")
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        labels = block_pair["label"].to_numpy()
        overlap_matrix = _count_shared_shingles(shingle_sets, left, right)
        rows, columns = np.nonzero(
            scheme.are_similar(overlap_matrix, sizes[left, None], sizes[right])
        )
        src = left[rows]
        dst = right[columns]
        overlap = overlap_matrix[rows, columns]
        a = np.minimum(labels[src], labels[dst])
        b = np.maximum(labels[src], labels[dst])
        edges = pa.table(
            {"a": a, "b": b, "jaccard": overlap / (sizes[src] + sizes[dst] - overlap)}
        )
        return edges.filter(a != b if all_links else _spanning_forest_mask(a, b))

    members = Profile.stored(crowds, spread_by=["set_id"])
    block_counts_df = members.table.groupBy(F.col("crowd").alias("_crowd")).agg(
        _block_count("is_open").alias("open_blocks"),
        _block_count("NOT is_open").alias("known_blocks"),
        F.expr("min(label) < max(label) AS mixed"),
    )
    mixed_label_lookup = Lookup(
        block_counts_df.filter("mixed"), "_crowd", members.row_count
    )
    assignments_df = members.join(
        members.table, "crowd", mixed_label_lookup, "inner"
    ).selectExpr(
        "crowd",
        "set_id",
        "label",
        "if(is_open, pmod(hash(set_id), open_blocks), open_blocks + pmod(hash(set_id), known_blocks)) AS block",
        "if(is_open, open_blocks + known_blocks, open_blocks) AS partners",
    )
    return (
        assignments_df.join(sets.select("set_id", "text"), "set_id")
        .selectExpr(
            "crowd",
            "label",
            "block",
            "text",
            "explode(sequence(0, partners - 1)) AS partner",
        )
        .selectExpr(
            "* EXCEPT (partner)",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
        .groupBy("crowd", "low", "high")
        .applyInArrow(compare_block_pair, "a long, b long, jaccard double")
    )


def _block_count(condition: str) -> Column:
    """Return an aggregate expression for the number of blocks needed by members matching ``condition``."""
    full_blocks_sql = (
        f"sum(if({condition}, greatest(size / {BLOCK_SHINGLES}, 1 / {BLOCK_SETS}), 0))"
    )
    small_blocks_sql = (
        f"least(count_if({condition}) / {SMALL_BLOCK_SETS}, {SMALL_BLOCKS})"
    )
    return F.expr(f"int(ceil(greatest({full_blocks_sql}, {small_blocks_sql})))")


def _count_shared_shingles(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute ``left`` x ``right`` intersection sizes by matrix multiplication. Self-pairs may be undercounted."""
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    _, codes, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    set_indices = set_indices[is_shared[codes]]
    column_indices = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlap_matrix = np.zeros((len(left), len(right)), np.int64)
    num_shared = int(is_shared.sum())
    for start in range(0, num_shared, SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (len(shingle_sets), min(SHINGLES_PER_PRODUCT, num_shared - start)),
            np.float32,
        )
        in_chunk = (column_indices >= start) & (
            column_indices < start + SHINGLES_PER_PRODUCT
        )
        incidence[set_indices[in_chunk], column_indices[in_chunk] - start] = 1
        overlap_matrix += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap_matrix


def _spanning_forest_mask(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a mask of the edges that connect previously separate components, using union-find."""
    parent: dict[int, int] = {}

    def find_root(label: int) -> int:
        while (parent_label := parent.get(label, label)) != label:
            parent[label] = parent.get(parent_label, parent_label)
            label = parent_label
        return label

    in_forest = np.zeros(len(a), bool)
    for i, edge in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        root_a, root_b = map(find_root, edge)
        in_forest[i] = root_a != root_b
        parent[root_b] = root_a
    return in_forest
