"""Tests for edge cases and invariants of the core operators."""

import random

import numpy as np
import pytest

import hopweave as hw
from hopweave.errors import StaleStageError
from hopweave.operators.relational import create_small_table
from tests.helpers import (
    assert_rows,
    edge_table,
    dense_to_entries,
    file_timestamps,
    id_table,
    matrix_table,
)

LABELS_SCHEMA = "id BIGINT, centroid BIGINT, depth INT"


@pytest.fixture
def adjacency(spark):
    adjacency_lists = {
        5: [1, 2],
        0: [2, 3],
        1: [4],
        2: [2, 6, 6],
        3: [0],
        4: [7],
        8: [5],
        9: [],
    }
    rows = [(pos, *row) for pos, row in enumerate(adjacency_lists.items())]
    return create_small_table(
        spark, rows, "pos INT, id BIGINT, adjacent ARRAY<BIGINT>"
    ).repartition(3)


def test_aggregates_skip_nulls_and_keep_zero_sums(spark):
    rows = [(1, 1.0), (1, None), (1, 3.0), (2, 4.0), (2, -4.0)]
    df = create_small_table(spark, rows, "k INT, v DOUBLE")
    assert_rows(hw.group_mean(df, ["k"], "v"), [(1, 2.0), (2, 0.0)])
    assert_rows(hw.group_sum(df, ["k"], "v"), [(1, 4.0), (2, 0.0)])


def test_join_fans_out_duplicate_keys_and_drops_unmatched_and_null_keys(spark):
    left = create_small_table(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k INT, l STRING"
    )
    right = create_small_table(
        spark, [(1, "x"), (1, "x"), (None, "y")], "k INT, r STRING"
    )
    assert_rows(
        hw.equi_join(left, right, "k", ["l", "r"]), 2 * [("a", "x"), ("b", "x")]
    )


def test_tagged_union_keeps_duplicates_and_fills_missing_columns_with_null(spark):
    union = hw.tagged_union(id_table(spark, [7, 7]), edge_table(spark, [(1, 2)]))
    assert_rows(union, [(0, 7, None, None), (0, 7, None, None), (1, None, 1, 2)])


def test_degrees_count_duplicate_edges_and_self_loops(spark):
    assert_rows(
        hw.degree_distribution(edge_table(spark, [(1, 2), (1, 2), (1, 1)])), [(3, 1)]
    )


def test_matmul_sums_duplicate_coordinates_and_allows_mismatched_shapes(spark):
    m = matrix_table(spark, [(0, 0, 1.0), (0, 0, 2.0)])
    n = matrix_table(spark, [(0, 0, 4.0), (9, 1, 5.0)])
    assert_rows(hw.matmul(m, n), [(0, 0, 12.0)])
    assert_rows(hw.partial_products(m, n), [(0, 0, 0, 4.0), (0, 0, 0, 8.0)])


def test_partial_products_normalize_negative_zero(spark):
    terms = hw.partial_products(
        *(matrix_table(spark, [(0, 0, v)]) for v in (-1.0, 0.0))
    )
    assert str(terms.first().v) == "0.0"


def test_matmul_by_self_or_identity_matches_numpy(cramped):
    dense = np.random.default_rng(3).integers(-5, 6, size=(9, 9))
    m = matrix_table(cramped, dense_to_entries(dense))
    identity = matrix_table(cramped, [(n, n, 1.0) for n in range(9)])
    assert_rows(hw.matmul(m, m), dense_to_entries(dense @ dense))
    assert_rows(hw.matmul(m.repartition(5), identity), dense_to_entries(dense))


def test_bfs_respects_edge_direction_tie_breaking_and_max_depth(adjacency):
    seeds = hw.first_seeds(adjacency, k=2)
    labels = hw.multi_source_bfs(
        hw.adjacency_to_edges(adjacency), seeds, 2, vertices=adjacency
    )
    reached = [
        (5, 5, 0),
        (0, 0, 0),
        (1, 5, 1),
        (2, 0, 1),
        (3, 0, 1),
        (4, 5, 2),
        (6, 0, 2),
    ]
    assert_rows(labels, [*reached, (8, None, None), (9, None, None)])
    assert_rows(hw.assigned_vertices(labels), reached)
    assert_rows(hw.cluster_sizes(labels), [(0, 4), (5, 3)])


def test_composed_steps_match_one_hop_partitioning(adjacency):
    labels = hw.seed_labels(adjacency, hw.first_seeds(adjacency, k=2, order_by="id"))
    candidates = hw.propagate_labels(labels, hw.adjacency_to_edges(adjacency))
    sizes = hw.cluster_sizes(hw.nearest_label(labels.unionByName(candidates)))
    assert_rows(sizes, [(0, 3), (1, 2)])
    assert_rows(
        hw.partition_graph(adjacency, k=2, max_depth=1, order_by="id"), [(0, 3), (1, 2)]
    )


def test_nearest_label_prefers_min_depth_then_min_centroid(spark):
    candidates = [(1, -9, 3), (1, 7, 2), (1, 0, 2), (1, None, None), (2, None, None)]
    nearest = hw.nearest_label(create_small_table(spark, candidates, LABELS_SCHEMA))
    assert_rows(nearest, [(1, 0, 2), (2, None, None)])


def test_bfs_resumes_to_greater_depth_without_recomputing_checkpoints(spark, tmp_path):
    chain = [(0, 1), (1, 2), (2, 3)]
    seeds = id_table(spark, [0])
    hw.multi_source_bfs(edge_table(spark, chain), seeds, 1, stage_dir=str(tmp_path))
    timestamps_before = file_timestamps(tmp_path)
    shuffled_edges = edge_table(spark, random.Random(4).sample(chain, 3))
    labels = hw.multi_source_bfs(shuffled_edges, seeds, None, stage_dir=str(tmp_path))
    assert_rows(labels, [(n, 0, n) for n in range(4)])
    assert timestamps_before.items() <= file_timestamps(tmp_path).items()
    with pytest.raises(StaleStageError):
        hw.multi_source_bfs(
            shuffled_edges, id_table(spark, [1]), stage_dir=str(tmp_path)
        )
