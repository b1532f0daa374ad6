"""Simple in-memory reference implementations used to verify the distributed graph algorithms."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from graphlib import TopologicalSorter

Edges = Iterable[tuple[int, int]]
Sets = Mapping[int, set[int]]


def targets(edges: Edges) -> Sets:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency.setdefault(dst, set())
    return adjacency


def neighbours(edges: Edges) -> Sets:
    undirected = targets(
        pair for src, dst in edges for pair in ((src, dst), (dst, src))
    )
    return {vertex: adjacent - {vertex} for vertex, adjacent in undirected.items()}


def distances(
    graph: Sets, sources: Iterable[int], limit: float = float("inf")
) -> dict[int, int]:
    hops, frontier, depth = {}, set(sources), 0
    while frontier and depth <= limit:
        hops.update(dict.fromkeys(frontier, depth))
        frontier = (
            set().union(*(graph.get(vertex, ()) for vertex in frontier)) - hops.keys()
        )
        depth += 1
    return hops


def nearest_seeds(
    graph: Sets, seeds: Iterable[int], limit: float = float("inf")
) -> dict[int, tuple[int, int]]:
    """Map each reachable vertex to the ``(depth, centroid)`` of its nearest seed."""
    candidates_by_vertex = defaultdict(list)
    for seed in seeds:
        for vertex, depth in distances(graph, [seed], limit).items():
            candidates_by_vertex[vertex].append((depth, seed))
    return {
        vertex: min(candidates) for vertex, candidates in candidates_by_vertex.items()
    }


def components(forward: Sets, backward: Sets) -> list[tuple[int, int, int]]:
    """Return ``(id, min id, size)`` for components found by forward and backward reachability."""
    rows = {}
    for vertex in sorted(forward):
        if vertex not in rows:
            component = (
                distances(forward, [vertex]).keys()
                & distances(backward, [vertex]).keys()
            )
            rows.update(
                {member: (member, vertex, len(component)) for member in component}
            )
    return list(rows.values())


def spanning_forest(
    edges: Iterable[tuple[int, int, float]],
) -> list[tuple[int, int, float]]:
    trees: dict[int, set[int]] = {}
    forest = []
    for cost, lo, hi in sorted((cost, min(a, b), max(a, b)) for a, b, cost in edges):
        small, large = sorted(
            (trees.setdefault(vertex, {vertex}) for vertex in (lo, hi)), key=len
        )
        if small is not large:
            large |= small
            trees.update(dict.fromkeys(small, large))
            forest.append((lo, hi, cost))
    return forest


def layers(edges: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    scc_rows = components(targets(edges), targets([(dst, src) for src, dst in edges]))
    component = {vertex: scc_id for vertex, scc_id, _ in scc_rows}
    predecessors = {scc_id: set() for scc_id in component.values()}
    for src, dst in edges:
        predecessors[component[dst]] |= {component[src]} - {component[dst]}
    layer: dict[int, int] = {}
    for scc_id in TopologicalSorter(predecessors).static_order():
        layer[scc_id] = 1 + max(
            (layer[pred] for pred in predecessors[scc_id]), default=-1
        )
    return [(vertex, scc_id, layer[scc_id]) for vertex, scc_id in component.items()]


def core_numbers(graph: Sets) -> dict[int, int]:
    remaining, cores, k = set(graph), {}, 0
    while remaining:
        low_degree = {
            vertex for vertex in remaining if len(graph[vertex] & remaining) <= k
        }
        cores.update(dict.fromkeys(low_degree, k))
        remaining -= low_degree
        k += not low_degree
    return cores


def betweenness(graph: Sets, seeds: Iterable[int], limit: int) -> dict[int, float]:
    """Compute betweenness centrality by enumerating all shortest paths from the seeds."""
    scores = defaultdict(float)
    for seed in seeds:
        hops, paths = distances(graph, [seed], limit), [(seed,)]
        while paths := [
            (*p, v) for p in paths for v in graph[p[-1]] if hops.get(v) == len(p)
        ]:
            path_counts = Counter(path[-1] for path in paths)
            for path in paths:
                for intermediate in path[1:-1]:
                    scores[intermediate] += 1 / path_counts[path[-1]]
    return scores


def cheapest_seeds(
    costs: Mapping[int, list[tuple[int, float]]], seeds: Iterable[int]
) -> list[tuple[int, int, float]]:
    queue = sorted((0.0, seed, seed) for seed in seeds)
    settled = {}
    while queue:
        cost, seed, vertex = heapq.heappop(queue)
        if vertex not in settled:
            settled[vertex] = (vertex, seed, cost)
            for neighbour, edge_cost in costs[vertex]:
                heapq.heappush(queue, (cost + edge_cost, seed, neighbour))
    return list(settled.values())


def modularity(graph: Sets, community: Mapping[int, int]) -> float:
    total_degree = sum(map(len, graph.values())) or 1
    intra_degree = sum(community[a] == community[b] for a in graph for b in graph[a])
    volumes = Counter(community[vertex] for vertex in graph for _ in graph[vertex])
    return intra_degree / total_degree - sum(
        (vol / total_degree) ** 2 for vol in volumes.values()
    )


def louvain_modularity(graph: Sets) -> float:
    """Return the modularity achieved by sequential Louvain, which moves one vertex at a time."""
    weights = {vertex: Counter(sorted(graph[vertex])) for vertex in sorted(graph)}
    total_degree = sum(map(len, graph.values())) or 1
    while True:
        community = {vertex: vertex for vertex in weights}
        volumes = {vertex: weights[vertex].total() for vertex in weights}
        previous = None
        while community != previous:
            previous = dict(community)
            for vertex, edge_weights in weights.items():
                weight_to, degree = (
                    Counter({community[vertex]: 0}),
                    edge_weights.total(),
                )
                for neighbour in edge_weights.keys() - {vertex}:
                    weight_to[community[neighbour]] += edge_weights[neighbour]
                volumes[community[vertex]] -= degree
                gains = {
                    c: weight_to[c] * total_degree - degree * volumes[c]
                    for c in weight_to
                }
                community[vertex] = max(gains, key=gains.get)
                volumes[community[vertex]] += degree
        if len(set(community.values())) == len(community):
            return sum(
                weights[v][v] / total_degree - (volumes[v] / total_degree) ** 2
                for v in weights
            )
        contracted = defaultdict(Counter)
        for vertex, edge_weights in weights.items():
            for neighbour, weight in edge_weights.items():
                contracted[community[vertex]][community[neighbour]] += weight
        weights = contracted


def cut(edges: Edges, cluster: Mapping[int, int]) -> int:
    return sum(cluster[src] != cluster[dst] for src, dst in edges)
