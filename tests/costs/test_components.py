"""Check that vertices already assigned to a component add little cost, on synthetic graphs."""

from hopweave.graph.components import find_strongly_connected_components
from tests.costs.support import random_edges, shuffle_sizes, session_with_task_budget
from tests.helpers import assert_rows


def test_single_large_component_shuffles_few_bytes_per_edge(spark):
    session = session_with_task_budget(spark, 6000)
    with shuffle_sizes(session) as sizes:
        actual = find_strongly_connected_components(
            random_edges(session, 2000, 30_000)
        ).collect()
    assert_rows(actual, [(vertex, 0, 2000) for vertex in range(2000)])
    assert sizes.total() / 30_000 < 130


def test_component_includes_vertices_far_from_hubs(spark):
    session = session_with_task_budget(spark, 6000)
    long_path = session.range(199, 500).selectExpr("id AS src", "(id + 1) % 500 AS dst")
    actual = find_strongly_connected_components(
        random_edges(session, 200, 3000).union(long_path)
    )
    assert_rows(actual, [(vertex, 0, 500) for vertex in range(500)])
