"""Shortest paths in sparse, high-diameter graphs, using far fewer iterations than the path length.

Each iteration contracts an independent set of low-degree nodes and connects their neighbours with shortcut edges,
which shortens every chain by a third. Any remaining dense core is solved by iterative edge relaxation. The
contracted nodes are then restored in reverse order, each taking the shortest distance through its neighbours.

A single table holds both edges and distances. An edge has a node (``point``), a neighbour (``other``) and a weight
(``steps``). A distance row has a null ``other`` and holds the ``steps`` to a ``source``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.skew import Lookup, Profile
from nightledger.runtime import materialize

# Contracting a node connects every pair of its neighbours, so this limits the rows generated per node.
MAX_NEIGHBOURS = 6


def find_shortest_paths(edges: DataFrame, initial_distances: DataFrame) -> DataFrame:
    """Return each reachable ``point`` with its minimum ``steps`` and nearest ``source`` (the smallest on ties).

    ``edges`` is undirected and has ``point``, ``other`` and ``steps``. ``initial_distances`` has the result's schema.
    """
    symmetric_edges = edges.union(edges.select("other", "point", "steps"))
    links = _materialize_shortest_edges(
        symmetric_edges.unionByName(initial_distances, allowMissingColumns=True)
    )
    removed_edges = []
    while (
        leaving := _select_nodes_to_contract(links, seed=len(removed_edges))
    ).max_rows:
        removed_edges.append(
            Profile.stored(
                links.join(links.table, "point", leaving, "left_semi"), ["point"]
            )
        )
        links = _materialize_shortest_edges(
            _bypassed(links, leaving, removed_edges[-1].table)
        )

    distances = _search_core(links)
    for incident_edges in reversed(removed_edges):
        distances = Lookup.stored(
            distances.rows.union(_relax_edges(incident_edges, distances)), "_known"
        )
    return distances.rows.toDF("point", "steps", "source")


def _materialize_shortest_edges(links: DataFrame) -> Profile:
    """Deduplicate parallel edges, keeping the shortest, and materialize the result."""
    shortest = links.groupBy("point", "other").agg(
        F.expr("min(struct(steps, source)) AS best")
    )
    return Profile.stored(
        shortest.select("point", "other", "best.*"), spread_by=["point", "other"]
    )


def _select_nodes_to_contract(links: Profile, seed: int) -> Lookup:
    """Select an independent set: low-degree nodes with a lower hash than all their low-degree neighbours."""
    degrees = links.table.groupBy(F.col("point").alias("_light")).agg(
        F.count("other").alias("degree")
    )
    candidates = Lookup(
        materialize(degrees.filter(F.col("degree") <= MAX_NEIGHBOURS)),
        "_light",
        links.row_count,
    )
    lower_hash_edges = links.table.filter(
        f"xxhash64(other, {seed}) <= xxhash64(point, {seed})"
    )
    excluded = (
        links.join(lower_hash_edges, "other", candidates, "left_semi")
        .selectExpr("point AS _light")
        .distinct()
    )
    return Lookup.stored(
        candidates.rows.join(excluded, "_light", "left_anti"), "_light"
    )


def _bypassed(links: Profile, leaving: Lookup, own_links: DataFrame) -> DataFrame:
    """Remove the ``leaving`` nodes and add a shortcut for every pair of edges incident to the same removed node."""
    remaining = links.join(
        links.join(links.table, "point", leaving, "left_anti"),
        "other",
        leaving,
        "left_anti",
    )
    incoming = own_links.filter("other IS NOT NULL").selectExpr(
        "point", "other AS entry", "steps AS entry_steps"
    )
    shortcuts = incoming.join(own_links, "point").filter("entry IS DISTINCT FROM other")
    return remaining.union(
        shortcuts.selectExpr("entry", "other", "entry_steps + steps", "source")
    )


def _search_core(links: Profile) -> Lookup:
    """Relax the edges until the distances converge."""
    initial_distances = links.table.filter("other IS NULL").drop("other")
    distances = Lookup.stored(
        initial_distances.toDF("_known", "_steps", "_source"), "_known"
    )
    while distances.max_rows:
        previous = distances
        distances = Lookup.stored(_relax_edges(links, distances), "_known")
        if distances.rows.subtract(previous.rows).isEmpty():
            break
    return distances


def _relax_edges(links: Profile, known: Lookup) -> DataFrame:
    """Return the minimum of each node's own distance and its distances through ``known`` neighbours."""
    distance = "struct(steps + coalesce(_steps, 0) AS _steps, coalesce(source, _source) AS _source)"
    paths = links.join(links.table, "other", known).filter(
        "coalesce(source, _source) IS NOT NULL"
    )
    return (
        paths.groupBy("point")
        .agg(F.expr(f"min({distance}) AS best"))
        .selectExpr("point AS _known", "best.*")
    )
