"""Check approximate and learning queries against exact results, baselines and held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from hopweave.queries import (
    degrees,
    graphs,
    matrices,
    partitions,
    programs,
    records,
    sql,
)
from tests import brute_force


def dense(cells: dict) -> tuple[np.ndarray, list[int], list[int]]:
    rows = sorted({i for i, _ in cells})
    columns = sorted({j for _, j in cells})
    matrix = np.zeros((len(rows), len(columns)))
    for (i, j), v in cells.items():
        matrix[bisect_left(rows, i), bisect_left(columns, j)] = v
    return matrix, rows, columns


def as_mapping(rows: list[tuple]) -> dict:
    mapping = {row[0]: row[1] for row in rows}
    assert len(mapping) == len(rows)
    return mapping


@pytest.mark.parametrize("query", [graphs.modularity_communities])
def test_community_modularity_is_comparable_to_sequential_louvain(dataset, query):
    graph = brute_force.neighbours(dataset.edges)
    rows = dataset.rows(query)
    community = as_mapping(rows)
    sizes = Counter(community.values())
    assert community.keys() == graph.keys()
    assert all(
        community[label] == label <= v and size == sizes[label]
        for v, label, size in rows
    )
    assert (
        brute_force.modularity(graph, community)
        >= brute_force.louvain_modularity(graph) - 0.02
    )


@pytest.mark.parametrize("query", [partitions.balanced_partition])
def test_partition_is_balanced_and_beats_round_robin_edge_cut(dataset, query):
    assignments = as_mapping(dataset.rows(query))
    assert assignments.keys() == dataset.listed_or_mentioned
    for cluster_id, size in Counter(assignments.values()).items():
        assert 0 <= cluster_id <= 9 and size <= math.ceil(11 * len(assignments) / 100)
    round_robin = {vertex: n % 10 for n, vertex in enumerate(sorted(assignments))}
    max_cut_ratio = 2 / 3 if len(assignments) >= 1000 else 1
    baseline_cut = brute_force.cut(dataset.arcs, round_robin)
    assert brute_force.cut(dataset.arcs, assignments) <= max_cut_ratio * baseline_cut


@pytest.mark.parametrize("query", [matrices.least_squares_solve])
def test_ridge_solution_satisfies_normal_equations(dataset, query):
    m, rows, columns = dense(dataset.cells("m"))
    row_sums = dict(dataset.select(sql.FACTORS, "SELECT i, sum(v) FROM n GROUP BY i"))
    b = np.array([row_sums.get(i, 0.0) for i in rows])
    solution = as_mapping(dataset.rows(query))
    assert sorted(solution) == columns
    x = np.array([solution[j] for j in columns])
    assert np.linalg.norm(m.T @ (m @ x - b) + 100 * x) <= 1e-5 * np.linalg.norm(m.T @ b)


@pytest.mark.parametrize("query", [matrices.truncated_svd])
def test_truncated_svd_matches_dense_svd(dataset, query):
    m, _, columns = dense(dataset.cells("m"))
    exact = np.linalg.svd(m, compute_uv=False)[:5]
    rows = sorted(dataset.rows(query))
    assert [row[:2] for row in rows] == [
        (n + 1, j) for n in range(len(exact)) for j in columns
    ]
    weights = np.array([row[3] for row in rows]).reshape(len(exact), len(columns))
    assert all(
        sigma == pytest.approx(exact[n - 1], rel=0.005) for n, _, sigma, _ in rows
    )
    assert np.linalg.norm(m @ weights.T, axis=0) == pytest.approx(exact, rel=0.005)
    assert weights @ weights.T == pytest.approx(np.eye(len(exact)), abs=1e-5)


@pytest.mark.parametrize("query", [graphs.approx_hop_plot])
def test_hop_plot_approximates_exact_reachability(dataset, query):
    graph = brute_force.targets(dataset.arcs)
    reachable = {vertex: 1 << n for n, vertex in enumerate(dataset.listed_or_mentioned)}
    hops, estimates = zip(*sorted(dataset.rows(query)))
    assert hops == tuple(range(9)) and list(estimates) == sorted(estimates)
    for estimate in estimates:
        assert estimate == pytest.approx(
            sum(map(int.bit_count, reachable.values())), rel=0.15
        )
        prev_reachable = dict(reachable)
        for src in graph:
            for dst in graph[src]:
                reachable[src] |= prev_reachable[dst]


@pytest.mark.parametrize("query", [graphs.approx_similar_vertices])
def test_similar_pairs_have_no_false_positives_and_high_recall(dataset, query):
    overlaps = dataset.select(
        sql.SEEDED_GRAPH,
        """, pairs AS (SELECT DISTINCT src, dst FROM arcs),
        sets AS (SELECT *, count(*) OVER (PARTITION BY src) AS n FROM pairs)
        SELECT a.src, b.src, count(*) / (a.n + b.n - count(*)) FROM sets a JOIN sets b USING (dst)
        WHERE a.src < b.src GROUP BY a.src, b.src, a.n, b.n HAVING count(*) >= 3""",
    )
    expected = {row for row in overlaps if row[2] >= 0.7}
    actual = dataset.rows(query)
    missed = expected - set(actual)
    assert len(actual) + len(missed) == len(expected)
    assert len(missed) <= math.ceil(len(expected) / 10) and all(
        row[2] < 1 for row in missed
    )


@pytest.mark.parametrize("query", [graphs.approx_triangle_total])
def test_triangle_estimate_is_within_tolerance(dataset, query):
    graph = brute_force.neighbours(dataset.edges)
    exact = sum(len(graph[a] & graph[b]) for a in graph for b in graph[a]) / 6
    [(wedges, triangles, transitivity)] = dataset.rows(query)
    assert wedges == sum(math.comb(len(neighbours), 2) for neighbours in graph.values())
    assert triangles == pytest.approx(exact, rel=0.06)
    assert transitivity == (pytest.approx(3 * triangles / wedges) if wedges else None)


@pytest.mark.parametrize("query", [matrices.approx_product_size])
def test_product_size_estimate_is_within_tolerance(dataset, query):
    terms_per_cell = [
        n for (n,) in dataset.select(sql.PRODUCT, "SELECT n_terms FROM product")
    ]
    [(n_terms, n_cells)] = dataset.rows(query)
    assert n_cells <= n_terms == sum(terms_per_cell)
    assert n_cells == pytest.approx(len(terms_per_cell), rel=0.05)


@pytest.mark.parametrize("query", [programs.product_audit])
def test_all_matrix_multiply_output_rows_pass_audit(dataset, query):
    rows = dataset.select(
        f"product AS ({programs.TEXT_PRODUCT_SQL})", "SELECT i FROM product"
    )
    audit_results = as_mapping([(i, passed) for i, *_, passed in dataset.rows(query)])
    assert audit_results == {i: True for (i,) in rows}


@pytest.mark.parametrize("query", [degrees.approx_distinct_neighbours])
def test_distinct_target_estimates_are_within_tolerance(dataset, query):
    graph = brute_force.targets(dataset.edges)
    rows = dataset.rows(query)
    assert as_mapping(rows) == Counter(src for src, _ in dataset.edges)
    assert all(
        n >= 1 and n == pytest.approx(len(graph[src]), 0.05, 1) for src, _, n in rows
    )


@pytest.mark.parametrize("query", [degrees.approx_degree_distribution])
def test_sampled_degree_tail_is_within_tolerance(dataset, query):
    out_degrees = list(Counter(src for src, _ in dataset.edges).values())
    tail_fractions = as_mapping(sorted(dataset.rows(query)))
    assert list(tail_fractions) == [2**n for n in range(11)]
    assert list(tail_fractions.values()) == sorted(
        tail_fractions.values(), reverse=True
    )
    for min_degree, fraction in tail_fractions.items():
        tail_count = sum(degree >= min_degree for degree in out_degrees)
        assert abs(fraction * len(out_degrees) - tail_count) <= 8 * math.sqrt(
            len(out_degrees)
        )
        assert tail_count or not fraction


@pytest.mark.parametrize("query", [records.approx_value_quantiles])
def test_percentiles_are_input_values_within_rank_tolerance(dataset, query):
    values = dict(
        dataset.select(
            sql.VALID_MEASUREMENTS,
            "SELECT key_id, list_sort(list(val)) FROM readings GROUP BY 1",
        )
    )
    rows = dataset.rows(query)
    assert as_mapping(rows) == {
        key: len(sorted_values) for key, sorted_values in values.items()
    }
    for key, n, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(values[key], estimate) + 1
            max_rank = bisect_right(values[key], estimate)
            assert (
                min_rank <= max_rank
                and min_rank - 1 - n / 200 <= quantile * n <= max_rank + 1 + n / 200
            )
