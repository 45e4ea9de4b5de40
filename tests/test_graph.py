"""Test graph algorithms against pure-Python references on long chains, a high-degree hub and random edges."""

import math
import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from nightledger.limits import SEARCH_HOPS, TASK_ROWS
from nightledger.operators import contraction, graph
from tests.comparing import to_multiset
from tests.support import create_session, table


@pytest.fixture(scope="module")
def memberships() -> list[tuple[str, str]]:
    rng = random.Random(0)
    long_chain_edges = [
        (f"chain{i + offset}", f"link{i}") for i in range(400) for offset in (0, 1)
    ]
    short_chain_edges = [
        (f"stalk{i + offset}", f"joint{i}") for i in range(4) for offset in (0, 1)
    ]
    large_hub_edges = [
        (node, "crowd") for node in ("stalk4", *(f"member{i}" for i in range(1_500)))
    ]
    random_edges = [
        (f"node{rng.randrange(300)}", f"hub{rng.randrange(300)}") for _ in range(400)
    ]
    dense_core_edges = [
        (node, f"core{hub}")
        for node in ("chain400", *(f"knot{i}" for i in range(8)))
        for hub in range(8)
    ]
    return (
        long_chain_edges
        + short_chain_edges
        + large_hub_edges
        + random_edges
        + dense_core_edges
    )


def search(memberships: list[tuple[str, str]], source: str) -> dict[str, int]:
    """Return the hop count from ``source`` to each reachable node, using breadth-first search."""
    neighbours = defaultdict(set)
    for node, hub in memberships:
        neighbours[node].add(hub)
        neighbours[hub].add(node)
    distances, queue = {source: 0}, [source]
    for current in queue:
        for neighbour in neighbours[current] - distances.keys():
            distances[neighbour] = distances[current] + 1
            queue.append(neighbour)
    return {
        node: distance // 2 for node, distance in distances.items() if distance % 2 == 0
    }


def test_connected_components_match_bfs(spark, memberships):
    edges_df = graph.find_shared_hubs(
        table(spark, "node string, hub string", memberships)
    ).select("node", "first_member")
    components = defaultdict(set)
    for node, component in graph.connected_components(edges_df).collect():
        components[component].add(node)
    assert all(
        nodes == search(memberships, component).keys()
        for component, nodes in components.items()
    )
    hub_degrees = Counter(hub for _, hub in set(memberships))
    assert set().union(*components.values()) == {
        node for node, hub in memberships if hub_degrees[hub] > 1
    }


def test_nearest_sources_match_bfs_on_chains_large_hub_and_dense_core(
    spark, memberships
):
    session = create_session(spark, {SEARCH_HOPS.setting: 2, TASK_ROWS.setting: 1_000})
    sources = ["chain0", "chain300", "stalk0", "node1", "node2", "node3", "alone"]
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in search(memberships, source).items():
            candidates_by_node[node].append((hops, source))
    result_df = graph.find_nearest_sources(
        table(session, "node string, hub string", memberships),
        table(session, "node string", zip(sources)),
    )
    assert to_multiset(result_df) == to_multiset(
        [(node, *min(candidates)) for node, candidates in candidates_by_node.items()]
    )


def test_long_chain_contracts_in_logarithmic_passes(spark):
    session = create_session(spark, {SEARCH_HOPS.setting: 1, TASK_ROWS.setting: 100})
    chain_length = 3_000
    chain_edges = [
        (f"n{i + offset}", f"h{i}") for i in range(chain_length) for offset in (0, 1)
    ]
    with patch.object(
        contraction, "_bypassed", wraps=contraction._bypassed
    ) as contraction_spy:
        result_df = graph.find_nearest_sources(
            table(session, "node string, hub string", chain_edges),
            table(session, "node string", [("n0",)]),
        )
    assert to_multiset(result_df) == to_multiset(
        [(f"n{i}", i, "n0") for i in range(chain_length + 1)]
    )
    assert contraction_spy.call_count <= 2 * math.log2(2 * chain_length)


@pytest.mark.parametrize("iterations", [3, 4])
def test_pagerank_matches_reference_for_odd_and_even_iterations(spark, iterations):
    edges = [(0, 10), (0, 11), (1, 11), (2, 11), (2, 12)]
    base_scores = {0: 0.5, 1: 0.5}
    directed_edges = edges + [(dst, src) for src, dst in edges]
    degrees = Counter(node for node, _ in directed_edges)
    scores = base_scores
    for _ in range(iterations):
        contributions = {
            node: sum(
                scores.get(src, 0) / degrees[src]
                for src, dst in directed_edges
                if dst == node
            )
            for node in degrees
        }
        scores = {
            node: 0.2 * base_scores.get(node, 0) + 0.8 * contribution
            for node, contribution in contributions.items()
        }

    edge_rows = [(src, dst, degrees[src], degrees[dst]) for src, dst in edges]
    result_df = graph.compute_bipartite_pagerank(
        table(spark, "near int, far int, near_degree int, far_degree int", edge_rows),
        table(spark, "node int, base double", base_scores.items()),
        node_count=len(degrees),
        damping=0.8,
        iterations=iterations,
    )
    assert dict(result_df.collect()) == pytest.approx(scores)
