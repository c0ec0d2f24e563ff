"""Tests that compare the graph operators with brute-force reference implementations."""

import random
from collections import defaultdict

import pytest

from railhouse.operators.components import connected_components
from railhouse.operators.pagerank import pagerank
from railhouse.operators.shortest_paths import shortest_paths
from railhouse.schemas import LONG, struct
from railhouse.sources.local_rows import local_frame
from tests.compare import collect_tuples


def random_edges(num_nodes: int, max_edges: int) -> list[tuple[int, int, int]]:
    rng = random.Random(num_nodes)
    pairs = {tuple(rng.sample(range(num_nodes), 2)) for _ in range(max_edges)}
    return [(a, b, rng.randint(0, 4)) for a, b in sorted(pairs)]


def test_connected_components_on_path_star_and_random_graphs(spark):
    edges = [(a, b) for a, b, _ in random_edges(60, 35)]
    edges += [(n, n + 1) for n in range(100, 200)] + [(300, n) for n in range(301, 380)]
    components = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)

    edges_df = local_frame(
        spark, [*edges, *edges[:5], (500, 500)], struct(a=LONG, b=LONG)
    )
    actual = defaultdict(set)
    for node, label in collect_tuples(connected_components(edges_df)):
        actual[label].add(node)
    assert set(map(frozenset, actual.values())) == set(components.values())
    assert all(label == min(members) for label, members in actual.items())


def test_shortest_paths_with_zero_cost_edges_and_ties(spark):
    edges = random_edges(30, 70)
    distances = {0: (0, 0)}
    for _ in range(30):
        for a, b, cost in edges:
            if a in distances:
                candidate = (distances[a][0] + cost, distances[a][1] + 1)
                distances[b] = min(distances.get(b, candidate), candidate)

    edges_df = local_frame(spark, edges, struct(node=LONG, successor=LONG, cost=LONG))
    paths_df = shortest_paths(edges_df, spark.range(1).toDF("node"))
    assert 10 < len(distances) < 30
    assert collect_tuples(paths_df) == sorted(
        (node, *distance) for node, distance in distances.items()
    )


@pytest.mark.parametrize("iterations", [0, 1, 7, 12])
def test_pagerank_with_dangling_nodes(spark, iterations):
    edges = [(a, b, weight + 1) for a, b, weight in random_edges(20, 30)]
    nodes = {node for a, b, _ in edges for node in (a, b)}
    out_weights = {
        node: sum(weight for a, _, weight in edges if a == node) for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for a, b, weight in edges:
            contributions[b] += scores[a] * weight / out_weights[a]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    edges_df = local_frame(spark, edges, struct(node=LONG, successor=LONG, weight=LONG))
    assert 0 in out_weights.values()
    ranks_df = pagerank(edges_df, iterations)
    assert dict(collect_tuples(ranks_df)) == pytest.approx(scores, abs=1e-14)
