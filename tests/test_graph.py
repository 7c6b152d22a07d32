"""Compare graph operators with brute-force results on random graphs in two scopes that share node IDs."""

import random
from collections import Counter, defaultdict
from functools import cache
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from stammwerk.operators import graph
from stammwerk.operators.graph import components
from tests.support import collect_row_multiset, rows

SCOPE_COLUMNS = ["scope"]
EDGES_SCHEMA = "scope int, src int, dst int"


def generate_random_edges(
    seed: int, num_nodes: int = 30, count: int = 42
) -> list[tuple]:
    rng = random.Random(seed)
    return sorted(
        {
            (scope, rng.randrange(num_nodes), rng.randrange(num_nodes))
            for scope in (1, 2)
            for _ in range(count)
        }
    )


def distances(edges: list[tuple]) -> dict[tuple, int]:
    """Return the shortest path length (at least one hop) for each reachable (scope, src, dst)."""
    adjacency = defaultdict(list)
    for scope, src, dst in edges:
        adjacency[scope, src].append(dst)
    path_lengths, frontier, depth = {}, set(edges), 1
    while frontier:
        path_lengths |= dict.fromkeys(frontier, depth)
        frontier = {
            (scope, src, neighbor)
            for scope, src, dst in frontier
            for neighbor in adjacency[scope, dst]
        } - path_lengths.keys()
        depth += 1
    return path_lengths


def find_strongly_connected_components(edges: list[tuple]) -> Counter:
    reachable = distances(edges)
    members = defaultdict(set)
    for scope, src, dst in reachable:
        if (scope, dst, src) in reachable:
            members[scope, src].add(dst)
    return Counter(
        (*node, min(component), len(component)) for node, component in members.items()
    )


def test_follow_chains_handles_terminating_merging_and_cyclic_chains(frame):
    long_chain = [(1, n, n + 1) for n in range(300)]
    cycles_and_merges = [
        (2, 0, 0),
        (2, 1, 2),
        (2, 2, 3),
        (2, 3, 1),
        (2, 4, 1),
        (2, 5, 7),
        (2, 6, 7),
        (2, 7, 8),
    ]
    chains = graph.follow_chains(
        frame(EDGES_SCHEMA, long_chain + cycles_and_merges),
        SCOPE_COLUMNS,
        keep_trail=True,
    )
    assert {
        row[:2]: row[2:]
        for row in rows(chains, "scope", "src", "ended", "dst", "steps", "trail")
    } == {
        **{(1, n): (True, 300, 300 - n, list(range(n + 1, 301))) for n in range(300)},
        **{(2, n): (False, None, None, None) for n in range(5)},
        **{
            (2, 5): (True, 8, 2, [7, 8]),
            (2, 6): (True, 8, 2, [7, 8]),
            (2, 7): (True, 8, 1, [8]),
        },
    }


@pytest.mark.parametrize("length", [0, 3, 4, 15, 16])
def test_follow_chains_handles_lengths_at_iteration_boundaries(frame, length):
    chains = graph.follow_chains(
        frame(EDGES_SCHEMA, [(1, n, n + 1) for n in range(length)]), SCOPE_COLUMNS
    )
    assert dict(rows(chains, "src", "steps")) == {n: length - n for n in range(length)}


def test_hop_distances_handle_deep_graphs(frame):
    edges = generate_random_edges(1) + [
        (3, n, n + step) for n in range(100) for step in (1, -1)
    ]
    seeds = [(1, 0), (1, 4), (1, 15), (2, 3), (2, 16), (3, 0), (4, 0)]
    expected = dict.fromkeys(seeds, 0)
    for (scope, src, dst), depth in distances(edges).items():
        if (scope, src) in seeds:
            expected[scope, dst] = min(depth, expected.get((scope, dst), depth))
    result = graph.hop_distances(
        frame(EDGES_SCHEMA, edges + edges),
        frame("scope int, node int", seeds),
        SCOPE_COLUMNS,
    )
    assert collect_row_multiset(result) == Counter(
        (*node, hops) for node, hops in expected.items()
    )


def test_hop_distances_can_be_computed_per_seed(frame):
    edges = generate_random_edges(3)
    seeds = [(scope, node, node) for scope in (1, 2) for node in range(8)]
    result = graph.hop_distances(
        frame(EDGES_SCHEMA, edges),
        frame("scope int, origin int, node int", seeds),
        SCOPE_COLUMNS,
        ["origin"],
    )
    expected = {
        path: depth for path, depth in distances(edges).items() if path[1] < 8
    } | dict.fromkeys(seeds, 0)
    assert collect_row_multiset(result) == Counter(
        (*path, depth) for path, depth in expected.items()
    )


def test_shortest_paths_follow_cycles(frame):
    edges = generate_random_edges(2) + [(3, n, (n + 1) % 17) for n in range(17)]
    assert collect_row_multiset(
        graph.shortest_paths(frame(EDGES_SCHEMA, edges), SCOPE_COLUMNS)
    ) == Counter((*path, depth) for path, depth in distances(edges).items())


def test_weighted_paths_sum_weights_without_enumerating_paths(frame):
    layered_edges = [
        (1, 2 * level + a, 2 * level + 2 + b, 1.0)
        for level in range(40)
        for a in (0, 1)
        for b in (0, 1)
    ]
    paths = graph.weighted_paths(
        frame(f"{EDGES_SCHEMA}, weight double", [*layered_edges, (1, 0, 80, 0.5)]),
        SCOPE_COLUMNS,
    )
    assert dict(rows(paths.filter("src = 0 AND dst = 80"), "depth", "weight")) == {
        1: 0.5,
        40: 2.0**39,
    }


def test_dependency_waves_and_rollups_match_brute_force(frame):
    edges = generate_random_edges(4, count=34)
    nodes = [(scope, node) for scope in (1, 2) for node in range(30)]
    reachable = distances(edges)
    blocked_by_cycle = {
        (scope, src) for scope, src, dst in reachable if (scope, dst, dst) in reachable
    }

    @cache
    def compute_expected(scope: int, node: int) -> tuple:
        if (scope, node) in blocked_by_cycle:
            return None, None
        child_results = [
            compute_expected(scope, dst)
            for s, src, dst in edges
            if (s, src) == (scope, node)
        ]
        return 1 + sum(2 * total for total, _ in child_results), 1 + max(
            (wave for _, wave in child_results), default=0
        )

    nodes_df = frame("scope int, node int", nodes).withColumn(
        "total", F.lit(1).cast("long")
    )
    waves = graph.dependency_waves(
        nodes_df,
        frame(EDGES_SCHEMA, edges),
        SCOPE_COLUMNS,
        [graph.RolledUp("total", F.col("total") * 2, F.sum)],
    )
    assert 0 < len(blocked_by_cycle) < len(nodes)
    assert collect_row_multiset(waves) == Counter(
        (*node, *compute_expected(*node)) for node in nodes
    )


def test_connected_components_converge_in_few_iterations_on_long_path(
    frame, monkeypatch
):
    materialize_spy = Mock(wraps=components.materialize_measured)
    monkeypatch.setattr(components, "materialize_measured", materialize_spy)
    edges = generate_random_edges(5, count=18) + [(3, n, n + 1) for n in range(500)]
    expected = find_strongly_connected_components(
        edges + [(scope, dst, src) for scope, src, dst in edges]
    )
    assert (
        collect_row_multiset(
            graph.connected_components(frame(EDGES_SCHEMA, edges), SCOPE_COLUMNS)
        )
        == expected
    )
    assert materialize_spy.call_count < 25


def test_strong_components_exclude_nodes_between_cycles(frame):
    cycle_edges = [(3, n, (n + 1) % 40) for n in range(40)] + [
        (3, 5, 50),
        (3, 50, 60),
        (3, 60, 61),
        (3, 61, 60),
        (3, 70, 70),
    ]
    edges = generate_random_edges(6) + cycle_edges
    expected = Counter(
        row for row in find_strongly_connected_components(edges) if row[-1] > 1
    )
    assert (
        collect_row_multiset(
            graph.strong_components(frame(EDGES_SCHEMA, edges), SCOPE_COLUMNS)
        )
        == expected
    )


def test_empty_graph_returns_empty_results(frame):
    edges = frame(EDGES_SCHEMA, [])
    nodes = frame("scope int, node int", [])
    results = [
        graph.shortest_paths(edges, SCOPE_COLUMNS),
        graph.connected_components(edges, SCOPE_COLUMNS),
        graph.strong_components(edges, SCOPE_COLUMNS),
        graph.hop_distances(edges, nodes, SCOPE_COLUMNS),
        graph.dependency_waves(nodes, edges, SCOPE_COLUMNS),
    ]
    assert all(result.isEmpty() for result in results)
