"""Compare exact queries that have no SQL equivalent with in-memory reference algorithms."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest

from hopweave.queries import graphs, partitions, paths, programs, sql
from tests import brute_force
from tests.helpers import assert_rows


@pytest.mark.parametrize("query", [graphs.core_numbers])
def test_core_numbers_match_peeling(dataset, query):
    graph = brute_force.neighbours(dataset.edges)
    cores = brute_force.core_numbers(graph)
    assert_rows(dataset.rows(query), [(v, len(graph[v]), cores[v]) for v in graph])


@pytest.mark.parametrize("query", [graphs.connected_components])
def test_connected_components_match_flood_fill(dataset, query):
    graph = brute_force.neighbours(dataset.edges)
    assert_rows(dataset.rows(query), brute_force.components(graph, graph))


@pytest.mark.parametrize("query", [graphs.strong_components])
def test_strongly_connected_components_match_mutual_reachability(dataset, query):
    forward = brute_force.targets(dataset.edges)
    backward = brute_force.targets((dst, src) for src, dst in dataset.edges)
    assert_rows(dataset.rows(query), brute_force.components(forward, backward))


@pytest.mark.parametrize("query", [paths.seed_betweenness])
def test_betweenness_matches_shortest_path_enumeration(dataset, query):
    scores = brute_force.betweenness(
        brute_force.targets(dataset.arcs), dataset.seeds, limit=8
    )
    assert_rows(dataset.rows(query), scores.items())


@pytest.mark.parametrize("query", [partitions.partition_from_hubs])
def test_hub_partition_matches_per_hub_bfs(dataset, query):
    degrees = Counter(src for src, _ in dataset.edges)
    hubs = sorted(degrees, key=lambda src: (-degrees[src], src))[:100]
    labels = brute_force.nearest_seeds(brute_force.targets(dataset.edges), hubs)
    label_counts = Counter(labels.values())
    assert_rows(
        dataset.rows(query),
        [(hub, depth, n) for (depth, hub), n in label_counts.items()],
    )


@pytest.mark.parametrize("query", [partitions.partition_recentred])
def test_recentring_matches_relabelling_from_scratch(dataset, query):
    graph, seeds, expected = brute_force.targets(dataset.arcs), dataset.seeds, []
    for iteration in range(4):
        labels = brute_force.nearest_seeds(graph, seeds, limit=8)
        clusters = {seed: {v for v in labels if labels[v][1] == seed} for seed in seeds}
        seeds = []
        for centroid, members in clusters.items():
            expected.append(
                (
                    iteration,
                    centroid,
                    len(members),
                    fmean(labels[v][0] for v in members),
                )
            )
            internal_degrees = Counter(
                a for a, b in dataset.arcs if a != b and {a, b} <= members
            )
            seeds.append(min((-internal_degrees[v], v) for v in members)[1])
    assert_rows(dataset.rows(query), expected)


@pytest.mark.parametrize("query", [partitions.farthest_first_seeds])
def test_farthest_first_matches_full_bfs_per_iteration(dataset, query):
    graph = brute_force.targets((a, b) for a, b in dataset.arcs if a != b)
    candidates = {vertex for vertex in graph if graph[vertex]}
    ranked = [(-len(graph[v]), v, None) for v in candidates]
    expected = []
    while ranked and len(expected) < 10:
        expected.append((len(expected) + 1, *min(ranked)[1:]))
        hops = brute_force.distances(graph, [seed for _, seed, _ in expected])
        ranked = [(-hops[v], v, hops[v]) for v in candidates if hops.get(v)]
    assert_rows(dataset.rows(query), expected)


@pytest.mark.parametrize("query", [partitions.weighted_nearest_seed])
def test_weighted_labels_match_dijkstra(dataset, query):
    adjacency = defaultdict(list)
    for (i, j), v in dataset.cells("n").items():
        if i != j and v:
            adjacency[i].append((j, abs(v)))
            adjacency[j].append((i, abs(v)))
    assert_rows(
        dataset.rows(query),
        brute_force.cheapest_seeds(adjacency, sorted(adjacency)[:10]),
    )


@pytest.mark.parametrize("query", [programs.spanning_forest_job])
def test_spanning_forest_matches_kruskal(dataset, query):
    all_entries_sql = sql.PARSED_ENTRIES.replace("side IN ('M', 'N')", "true")
    entries = dataset.select(all_entries_sql, "SELECT i, j, v FROM parsed_entries")
    assert_rows(dataset.rows(query), brute_force.spanning_forest(entries))


@pytest.mark.parametrize("query", [programs.topological_layers_job])
def test_layers_match_topological_sort_of_components(dataset, query):
    edges = dataset.select(sql.PARSED_EDGES, "SELECT src, dst FROM parsed_edges")
    assert_rows(dataset.rows(query), brute_force.layers(edges))
