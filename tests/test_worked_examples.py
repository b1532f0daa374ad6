"""Tests with hand-computed results, independent of any SQL or reference implementation."""

import math
from datetime import UTC, datetime, timedelta
from hopweave.graph.cores import compute_core_numbers
from hopweave.graph.pagerank import pagerank, personalized_pagerank
from hopweave.graph.triangles import compute_neighbour_overlap
from hopweave.matrix.products import (
    gram_matrix,
    masked_product,
    min_plus_product,
    similar_columns,
)
from hopweave.operators.relational import create_small_table
from hopweave.sources.tables import SCHEMAS
from hopweave.streaming.graphs import TopSources
from tests.helpers import (
    assert_rows,
    edge_table,
    dense_to_entries,
    id_table,
    matrix_table,
)

M = [[1, 2, None], [None, 4, 3]]
N = [[5, None], [4, 1], [None, 1]]


def matrices(spark, *dense_matrices):
    return [matrix_table(spark, dense_to_entries(rows)) for rows in dense_matrices]


def test_pagerank_counts_duplicate_edges_and_redistributes_dangling_mass(spark):
    # Ranks start at 1/3. With damping 0.5, vertex 1 contributes 1/9 and 1/18, and vertex 2
    # contributes 1/6. The remaining 2/3 (teleport and dangling mass) is split evenly, 2/9 each.
    edges = edge_table(spark, [(1, 2), (1, 2), (1, 3), (2, 3)])
    assert_rows(
        pagerank(edges, iterations=1, damping=0.5), [(1, 2 / 9), (2, 3 / 9), (3, 4 / 9)]
    )


def test_personalized_pagerank_teleports_to_seed(spark):
    ranks = personalized_pagerank(
        edge_table(spark, [(1, 2), (2, 3)]), id_table(spark, [1]), 2, damping=0.5
    )
    assert_rows(ranks, [(1, 1, 0.5), (1, 2, 0.25), (1, 3, 0.25)])


def test_attached_and_isolated_cycles_have_core_number_two(spark):
    clique = [(a, b) for a in range(4) for b in range(a)]
    attached_cycle = [(0, 4), (4, 5), (5, 0)]
    tail = [(1, 6), (6, 7), (7, 8)]
    isolated_cycle = [(9, 10), (10, 11), (11, 9)]
    cores = compute_core_numbers(
        edge_table(
            spark, [*clique, *attached_cycle, *tail, *isolated_cycle, (12, 12), (4, 4)]
        )
    )
    assert_rows(
        cores.select("id", "core"), enumerate([3, 3, 3, 3, 2, 2, 1, 1, 1, 2, 2, 2, 0])
    )


def test_neighbour_overlap_of_triangle_with_pendant_edge(spark):
    overlap = compute_neighbour_overlap(
        edge_table(spark, [(1, 2), (2, 3), (3, 1), (3, 4)])
    )
    assert_rows(
        overlap, [(1, 2, 1, 1 / 3), (1, 3, 1, 0.25), (2, 3, 1, 0.25), (3, 4, 0, 0.0)]
    )


def test_masked_product_returns_exactly_the_mask_cells(spark):
    product = masked_product(*matrices(spark, M, N, [[9, None, 9], [None, 0]]))
    assert_rows(
        product,
        [(0, 0, 2, 1 * 5 + 2 * 4.0), (0, 2, 0, 0.0), (1, 1, 2, 4 * 1 + 3 * 1.0)],
    )


def test_min_plus_product_breaks_ties_by_lowest_index(spark):
    product = min_plus_product(*matrices(spark, M, N))
    assert_rows(
        product, [(0, 0, 6.0, 0), (0, 1, 3.0, 1), (1, 0, 8.0, 1), (1, 1, 4.0, 2)]
    )


def test_gram_matrix_and_column_cosine_similarity(spark):
    [matrix] = matrices(spark, M)
    expected_gram = [
        (0, 0, 1, 1.0),
        (0, 1, 1, 2.0),
        (1, 1, 2, 20.0),
        (1, 2, 1, 12.0),
        (2, 2, 1, 9.0),
    ]
    assert_rows(gram_matrix(matrix), expected_gram)
    low, high = 1 / math.sqrt(5), 2 / math.sqrt(5)
    expected_neighbours = [
        (0, 1, 1, low),
        (1, 1, 2, high),
        (1, 2, 0, low),
        (2, 1, 1, high),
    ]
    assert_rows(similar_columns(matrix), expected_neighbours)


def test_late_batch_updates_top_sources_in_affected_windows(spark, tmp_path):
    view = TopSources(spark, str(tmp_path))
    start = datetime(1970, 1, 1, tzinfo=UTC)
    for batch in ([(2, 7), (1, 7)], [(2, 1)]):
        rows = [(src, 0, start + timedelta(hours=hour)) for src, hour in batch]
        view.add(create_small_table(spark, rows, SCHEMAS["graph_edges"]))
    shared_window_rows = [
        (hour, *row) for hour in (-12, -6, 0) for row in ((1, 2, 2), (2, 1, 1))
    ]
    top_sources = view.result().selectExpr(
        "unix_seconds(window_start) DIV 3600", "place", "src", "degree"
    )
    assert_rows(
        top_sources, [(-18, 1, 2, 1), *shared_window_rows, (6, 1, 1, 1), (6, 2, 2, 1)]
    )
