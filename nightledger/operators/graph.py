"""Graph algorithms implemented as iterative joins and aggregations.

Iterations are materialized to the shared folder to truncate lineage, so losing an executor only requires
recomputing the last few. Neighbours are aggregated rather than joined pairwise, and joins on hubs are salted.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.limits import SEARCH_HOPS, TASK_ROWS
from nightledger.operators.contraction import find_shortest_paths
from nightledger.operators.skew import Lookup, Profile, get_salt_column_name
from nightledger.runtime import materialize, union_all

# Number of PageRank round trips (near to far and back) between materializations.
ITERATIONS_PER_PLAN = 4
# Approximate number of integer-encoded edges that use as much task memory as one transaction row.
EDGES_PER_ROW = 4


def find_shared_hubs(memberships: DataFrame) -> DataFrame:
    """Return distinct ``node`` and ``hub`` pairs for hubs with multiple members, with each hub's ``first_member``."""
    unique = Profile.stored(memberships.distinct(), spread_by=["node"])
    hubs = (
        unique.table.groupBy(F.col("hub").alias("_hub"))
        .agg(F.min("node").alias("first_member"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    shared = unique.join(
        unique.table, "hub", Lookup(hubs, "_hub", unique.row_count // 2), "inner"
    )
    return shared.select("node", "hub", "first_member")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with a representative of its ``component``, ignoring self-loops.

    Each iteration merges every node into the lowest-hash node within two hops, so even a long chain needs
    only O(log n) iterations (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
    Contractions", 2018). Fully contracted components are excluded from later iterations.
    """
    symmetric_expr = (
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    links = Profile.stored(
        edges.toDF("a", "b").filter("a != b").selectExpr(symmetric_expr),
        ["node", "other"],
    )
    leader_mappings = []
    while links.row_count:
        leaders = materialize(_assign_leaders(links, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        relabelled = _with_endpoint_value(
            _with_endpoint_value(links.table, links, "node", leaders, "a"),
            links,
            "other",
            leaders,
            "b",
        )
        contracted = (
            relabelled.filter("a != b").selectExpr("a AS node", "b AS other").distinct()
        )
        links = Profile.stored(contracted, ["node", "other"])

    components = links.table.toDF("node", "component")
    for leaders in reversed(leader_mappings):
        joined = leaders.join(components.toDF("leader", "later"), "leader", "left")
        components = joined.selectExpr("node", "coalesce(later, leader) AS component")
    return components


def _assign_leaders(links: Profile, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``, the lowest-hash node within two hops."""
    node_rank, other_rank = (
        f"struct(xxhash64({end}, {seed}) AS draw, {end} AS node)"
        for end in ("node", "other")
    )
    one_hop_min = links.table.groupBy("node").agg(
        F.expr(f"min(least({node_rank}, {other_rank})) AS best")
    )
    candidates = _with_endpoint_value(links.table, links, "other", one_hop_min, "best")
    return candidates.groupBy("node").agg(F.expr("min(best).node AS leader"))


def _with_endpoint_value(
    edges: DataFrame, links: Profile, end: str, values: DataFrame, name: str
) -> DataFrame:
    """Join per-node ``values`` to ``edges`` on the endpoint column ``end``, adding them as column ``name``."""
    return links.join(
        edges,
        end,
        Lookup(values.toDF("_node", name), "_node", links.row_count),
        "inner",
    ).drop("_node")


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` (the smallest on ties) and distance in ``hops``.

    Two nodes are one hop apart if they share a ``hub`` in ``memberships``. Breadth-first search advances one
    hop per job, which quickly covers a dense graph. The sparse, high-diameter parts left after ``SEARCH_HOPS``
    hops are solved by contraction, which takes O(log n) iterations for chains, trees and narrow bands.
    """
    members = Profile.stored(
        find_shared_hubs(memberships).select("node", "hub"), spread_by=["node", "hub"]
    )
    levels = [
        materialize(
            sources.toDF("node")
            .distinct()
            .selectExpr("node", "0 AS hops", "node AS source")
        )
    ]
    while frontier_size := levels[-1].count():
        if len(levels) > SEARCH_HOPS.of(members.table):
            visited = union_all([levels[0].limit(0), *levels[:-1]])
            return visited.union(
                _search_by_contraction(
                    members.table.join(visited, "node", "left_anti"), levels[-1]
                )
            )
        levels.append(
            materialize(
                _expand_frontier(
                    members, levels[-1], frontier_size, recent=union_all(levels[-2:])
                )
            )
        )
    return union_all(levels)


def _expand_frontier(
    members: Profile, frontier: DataFrame, frontier_size: int, recent: DataFrame
) -> DataFrame:
    """Return the frontier's unvisited neighbours. Visited neighbours can only be in the two ``recent`` levels."""
    min_aggs = (F.min("hops").alias("hops"), F.min("source").alias("source"))
    nodes = Lookup(frontier.withColumnRenamed("node", "_node"), "_node", frontier_size)
    hubs = (
        members.join(members.table, "node", nodes, "inner")
        .groupBy(F.col("hub").alias("_hub"))
        .agg(*min_aggs)
    )
    neighbours = members.join(
        members.table, "hub", Lookup(hubs, "_hub", members.row_count), "inner"
    )
    unvisited = (
        neighbours.groupBy("node")
        .agg(*min_aggs)
        .join(recent.select("node"), "node", "left_anti")
    )
    return unvisited.withColumn("hops", F.col("hops") + 1)


def _search_by_contraction(memberships: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return distances for the ``frontier`` and all nodes beyond it. Hubs are vertices too, so a hop is two steps."""
    edges = memberships.selectExpr(
        "'n' || node AS point", "'h' || hub AS other", "1 AS steps"
    )
    initial_distances = frontier.selectExpr(
        "'n' || node AS point", "2 * hops AS steps", "source"
    )
    distances = find_shortest_paths(edges, initial_distances).filter(
        "startswith(point, 'n')"
    )
    return distances.selectExpr(
        "substring(point, 2) AS node", "int(steps div 2) AS hops", "source"
    )


def compute_bipartite_pagerank(
    edges: DataFrame,
    base: DataFrame,
    node_count: int,
    damping: float,
    iterations: int,
    far_count: int | None = None,
) -> DataFrame:
    """Compute the personalised PageRank ``score`` of each ``node`` reachable from the sources in a bipartite graph.

    ``edges`` has ``near``, ``far``, ``near_degree`` and ``far_degree``; ``base`` has the ``node`` and ``base``
    weight of the sources, which are all on the near side.

    Scores alternate sides on every iteration, so two consecutive iterations, ``now`` and ``next``, are computed
    together and each join uses the edges in one direction only. Large edge tables are repartitioned once and
    cached. If the ``far_count`` far-side nodes can be broadcast, near-side sums reuse the existing partitions.
    """
    node_counts = {
        "near": node_count - (far_count or 0),
        "far": far_count or node_count,
    }
    links = Profile.stored(edges, spread_by=["near", "far"])
    restart = base.selectExpr(
        "node", *[f"base * {1 - damping}D AS {name}" for name in ("now", "next")]
    )
    initial = (
        ("0D AS now", "base AS next")
        if iterations % 2
        else ("base AS now", f"base * {1 - damping}D AS next")
    )

    def propagate_scores(
        scores: DataFrame, edges_df: DataFrame, sender: str, receiver: str
    ) -> DataFrame:
        contributions = [
            f"{damping}D * {name} / {sender}_degree AS {name}"
            for name in ("now", "next")
        ]
        joined = links.join(
            edges_df, sender, Lookup(scores, "node", node_counts[sender]), "inner"
        )
        return joined.selectExpr(f"{receiver} AS node", *contributions)

    def sum_by_node(contributions: DataFrame) -> DataFrame:
        return contributions.groupBy("node").agg(
            F.expr("sum(now) AS now"), F.expr("sum(next) AS next")
        )

    near_scores = base.selectExpr("node", *initial)
    far_scores = near_scores.limit(0)
    with ExitStack() as stack:
        edges_by_near = (
            stack.enter_context(_repartition_and_cache(links, "near"))
            if links.is_large
            else links.table
        )
        is_far_shuffled = links.shuffles_for(
            Lookup(far_scores, "node", node_counts["far"])
        )
        edges_by_far = (
            stack.enter_context(_repartition_and_cache(links, "far"))
            if is_far_shuffled
            else edges_by_near
        )
        for rounds_left in range((iterations + 1) // 2, 0, -1):
            far_scores = sum_by_node(
                propagate_scores(near_scores, edges_by_near, "near", "far")
            )
            if rounds_left % ITERATIONS_PER_PLAN == 1:
                far_scores = materialize(far_scores)
            near_scores = sum_by_node(
                propagate_scores(far_scores, edges_by_far, "far", "near").union(restart)
            )
        return materialize(
            near_scores.selectExpr("node", "now AS score").union(
                far_scores.selectExpr("node", "next")
            )
        )


@contextmanager
def _repartition_and_cache(links: Profile, end: str) -> Iterator[DataFrame]:
    """Repartition the edges by ``end`` and cache them. Use few partitions, as each emits a partial sum per receiver."""
    cores = links.table.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        cores, links.row_count // (EDGES_PER_ROW * TASK_ROWS.of(links.table))
    )
    cached = (
        links.dealt(links.table, end, num_partitions)
        .sortWithinPartitions(end, get_salt_column_name(end))
        .persist()
    )
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()
