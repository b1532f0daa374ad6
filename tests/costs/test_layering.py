"""Check that large cycles add little cost to topological layering, on synthetic graphs."""

from hopweave.graph.layering import compute_topological_layers
from tests.costs.support import random_edges, shuffle_sizes, session_with_task_budget
from tests.helpers import assert_rows, edge_table


def test_single_large_component_shuffles_few_bytes_per_edge(spark):
    session = session_with_task_budget(spark, 6000)
    edges = random_edges(session, 2000, 30_000).union(edge_table(session, [(0, -1)]))
    with shuffle_sizes(session) as sizes:
        actual = compute_topological_layers(edges).collect()
    assert_rows(actual, [(-1, -1, 1)] + [(vertex, 0, 0) for vertex in range(2000)])
    assert sizes.total() / 30_000 < 155


def test_multiple_large_components_shuffle_few_bytes_per_edge(spark):
    session = session_with_task_budget(spark, 20_000)
    upstream = random_edges(session, 5000, 75_000)
    downstream = upstream.selectExpr("src + 5000 AS src", "dst + 5000 AS dst")
    edges = upstream.union(downstream).union(edge_table(session, [(7, -1), (-1, 5007)]))
    with shuffle_sizes(session) as sizes:
        actual = compute_topological_layers(edges).collect()
    expected = [(v, v // 5000 * 5000, v // 5000 * 2) for v in range(10_000)]
    assert_rows(actual, [(-1, -1, 1), *expected])
    assert sizes.total() / 150_000 < 125
