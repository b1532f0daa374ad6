"""Tests for iterative algorithms and models on small, adversarial inputs."""

import random
from datetime import UTC, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from hopweave.errors import ConvergenceError
from hopweave.graph import triangles
from hopweave.graph.components import (
    find_connected_components,
    find_strongly_connected_components,
)
from hopweave.graph.forests import compute_minimum_spanning_forest
from hopweave.graph.layering import compute_topological_layers
from hopweave.graph.sketches import find_heavy_hitter_sources
from hopweave.graph.triangles import estimate_triangle_count, count_triangles
from hopweave.learning.completion import FactorModel, split_train_validation
from hopweave.learning.links import LinkPredictionModel
from hopweave.matrix.cells import sum_rows
from hopweave.matrix.products import audit_product
from hopweave.matrix.solvers import ridge_solve
from hopweave.matrix.svd import truncated_svd
from hopweave.operators.relational import create_small_table
from hopweave.sources.tables import SCHEMAS
from tests import brute_force
from tests.helpers import assert_rows, edge_table, dense_to_entries, matrix_table

ROTATION = np.linalg.qr(np.random.default_rng(0).normal(size=(25, 25)))[0]


def test_connected_components_converge_on_long_chain(spark):
    chain = spark.range(2000).selectExpr("id AS src", "id + 1 AS dst")
    assert_rows(
        find_connected_components(chain), [(vertex, 0, 2001) for vertex in range(2001)]
    )


def test_strongly_connected_components_converge_on_long_cycle(spark):
    cycle = spark.range(2000).selectExpr("id AS src", "(id + 1) % 2000 AS dst")
    assert_rows(
        find_strongly_connected_components(cycle),
        [(vertex, 0, 2000) for vertex in range(2000)],
    )


def test_spanning_forest_drops_last_edge_of_long_equal_cost_cycle(spark):
    cycle = spark.range(2000).selectExpr(
        "id AS src", "(id + 1) % 2000 AS dst", "-0D AS cost"
    )
    expected = [(0, 1999, 0.0), *((vertex, vertex + 1, 0.0) for vertex in range(1998))]
    assert_rows(compute_minimum_spanning_forest(cycle), expected)


def test_topological_layers_use_longest_path(spark):
    edges = [
        *((vertex, vertex + 1) for vertex in range(40)),
        (0, 30),
        (30, 38),
        (39, 38),
    ]
    assert_rows(
        compute_topological_layers(edge_table(spark, edges)), brute_force.layers(edges)
    )


def test_triangle_count_avoids_enumerating_hub_neighbour_pairs(spark):
    n_spokes = 200_000
    dst_expr = f"explode(array(-1, (id + 1) % {n_spokes})) AS dst"
    wheel_graph = spark.range(n_spokes).selectExpr("id AS src", dst_expr)
    counts = count_triangles(wheel_graph).groupBy("n_neighbours", "n_triangles").count()
    assert_rows(counts, [(3, 2, n_spokes), (n_spokes, n_spokes, 1)])


def test_triangle_estimate_uses_sampling_on_dense_graph(spark):
    rng = random.Random(5)
    edges = [pair for pair in combinations(range(400), 2) if rng.random() < 0.4]
    neighbours = brute_force.neighbours(edges)
    exact = sum(len(neighbours[a] & neighbours[b]) for a, b in edges) / 3
    estimate = estimate_triangle_count(edge_table(spark, edges)).first().n_triangles
    assert estimate != exact and estimate == pytest.approx(exact, rel=0.06)


@pytest.mark.parametrize(
    ("dense", "rank"),
    [
        (np.zeros((2, 3)), 0),
        (np.outer([1, 2, 3], range(1, 30)) + np.outer([1, 0, -1], np.ones(29)), 2),
        (np.eye(3), 3),
        (np.diag([1e6, *np.linspace(9, 1, 24)]), 25),
        (np.diag([1e8, *np.linspace(9, 1, 24)]), 25),
        (ROTATION @ np.diag([1e8, *np.linspace(9, 1, 24)]) @ ROTATION, 25),
    ],
    ids=[
        "zero",
        "low rank",
        "fewer columns than components",
        "one huge value",
        "huger",
        "rotated",
    ],
)
def test_svd_returns_top_singular_values_up_to_matrix_rank(spark, dense, rank):
    sigmas = truncated_svd(matrix_table(spark, dense_to_entries(dense))).select(
        "component", "sigma"
    )
    exact = np.linalg.svd(dense, compute_uv=False)[: min(rank, 5)]
    assert [s for _, s in sorted(sigmas.distinct().collect())] == pytest.approx(
        exact, rel=0.005
    )


def test_triangle_estimate_limits_sampling_on_triangle_free_graph(spark, monkeypatch):
    strides = []
    original_closed_wedges = triangles._OrientedGraph.closed_wedges

    def closed_wedges_spy(graph, stride):
        strides.append(stride)
        return original_closed_wedges(graph, stride)

    monkeypatch.setattr(triangles._OrientedGraph, "closed_wedges", closed_wedges_spy)
    bipartite = spark.range(200 * 200).selectExpr(
        "id DIV 200 AS src", "200 + id % 200 AS dst"
    )
    assert estimate_triangle_count(bipartite).first().n_triangles == 0
    assert sum(1 / stride for stride in strides) < 0.25


def test_heavy_hitters_support_low_threshold_and_merge_across_partitions(spark, capsys):
    src_expr = "IF(id % 100 = 0, -1 - id DIV 100 % 80, id) AS src"
    edges = spark.range(400_000, numPartitions=3).selectExpr(src_expr, "id AS dst")
    heavy_hitters = find_heavy_hitter_sources(edges, one_in=20_000)
    assert_rows(heavy_hitters, [(-1 - n, 50) for n in range(80)])
    heavy_hitters.explain()
    assert "SinglePartition" not in capsys.readouterr().out


def test_matrix_completion_selects_sufficient_rank(spark):
    rng = np.random.default_rng(12)
    dense = rng.normal(size=(200, 12)) @ rng.normal(size=(12, 200))
    entries = [entry for entry in dense_to_entries(dense) if rng.random() < 0.5]
    training, held_out = split_train_validation(matrix_table(spark, entries))
    model = FactorModel.fit(training)
    assert model.rank >= 12 and model.error(held_out) < 0.2 * dense.std()


def test_ridge_solve_raises_convergence_error_at_max_iterations(spark):
    matrix = matrix_table(spark, dense_to_entries([[3, 1, 0], [1, 4, 2], [7, 1, 1]]))
    with pytest.raises(ConvergenceError):
        ridge_solve(matrix, sum_rows(matrix), penalty=1.0, max_iterations=1)


def test_audit_detects_incorrect_missing_swapped_and_extra_values(spark):
    rng = np.random.default_rng(9)
    m = rng.normal(size=(6, 4))
    n = rng.normal(size=(4, 5))
    corrupt_product = (m @ n).tolist() + [[1.0]]
    corrupt_product[1][2] += 1e-4
    corrupt_product[2][0] = None
    corrupt_product[3].reverse()
    corrupt_product[4][4] = float("nan")
    audit = audit_product(
        *(
            matrix_table(spark, dense_to_entries(dense))
            for dense in (m, n, corrupt_product)
        )
    )
    assert_rows(audit.select("i", "agrees"), [(i, i in (0, 5)) for i in range(7)])


def test_predictions_ignore_held_out_values_and_match_after_save_and_load(
    spark, tmp_path
):
    entries = dense_to_entries(np.random.default_rng(6).integers(0, 9, size=(8, 8))) + [
        (40, 50, 1.0)
    ]
    perturbed_entries = [(i, j, v if (i + j) % 10 else 99.0) for i, j, v in entries]
    training, held_out = split_train_validation(matrix_table(spark, entries))
    FactorModel.fit(training, tolerance=0.5).save(f"{tmp_path}/model")
    retrained_model = FactorModel.fit(
        split_train_validation(matrix_table(spark, perturbed_entries))[0], tolerance=0.5
    )
    loaded_model = FactorModel.load(spark, f"{tmp_path}/model")
    assert_rows(
        loaded_model.predict(held_out), retrained_model.predict(held_out).collect()
    )


def test_link_suggestions_match_exact_top_k(spark):
    rng = random.Random(8)
    start = datetime(2024, 1, 1, tzinfo=UTC)
    community_edges = {
        (v, v // 10 * 10 + rng.randrange(10)) for v in range(40) for _ in range(4)
    }
    random_edges = {(v, rng.randrange(40)) for v in range(40)}
    edges = {(src, dst) for src, dst in community_edges | random_edges if src != dst}
    events = [
        (*edge, start + timedelta(hours=rng.randrange(99))) for edge in sorted(edges)
    ]
    model = LinkPredictionModel.fit(
        create_small_table(spark, events, SCHEMAS["graph_edges"])
    )
    all_candidates = model.suggest(k=40).collect()
    assert len(all_candidates) == 40 * 39 - len(edges)
    assert_rows(model.suggest(k=3), [row for row in all_candidates if row.place <= 3])
