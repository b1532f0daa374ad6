"""Check that Louvain iterations shuffle communities instead of edges, on a synthetic graph."""

from hopweave.graph.modularity import detect_louvain_communities
from tests.costs.support import random_edges, shuffle_sizes, session_with_task_budget


def test_iterations_do_not_shuffle_one_row_per_edge(spark):
    session = session_with_task_budget(spark, 40_000)
    with shuffle_sizes(session) as sizes:
        detect_louvain_communities(random_edges(session, 2000, 40_000), min_gain=0.04)
    assert sizes.total() / 40_000 < 100
