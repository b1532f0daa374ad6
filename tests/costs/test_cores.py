"""Check that k-core iterations shuffle estimates instead of edges, on a synthetic graph."""

from hopweave.graph.cores import compute_core_numbers
from tests import brute_force
from tests.costs.support import random_edges, shuffle_sizes, session_with_task_budget
from tests.helpers import assert_rows


def test_large_shuffles_are_limited_to_preprocessing(spark):
    session = session_with_task_budget(spark, 1200)
    hub = session.range(800).selectExpr("id AS src", "-1 AS dst")
    copies = random_edges(session, 40, 500).crossJoin(session.range(20))
    edges = copies.selectExpr("40 * id + src AS src", "40 * id + dst AS dst").union(hub)
    with shuffle_sizes(session) as sizes:
        cores = compute_core_numbers(edges).select("id", "core").collect()
    assert_rows(
        cores, brute_force.core_numbers(brute_force.neighbours(edges.collect())).items()
    )
    assert len([size for size in sizes.values() if size > 30_000]) <= 13
