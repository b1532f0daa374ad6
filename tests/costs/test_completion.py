"""Check that model fitting shuffles factors instead of normal equations, on a synthetic matrix."""

from hopweave.learning.completion import FactorModel
from tests.costs.support import random_edges, shuffle_sizes, session_with_task_budget


def test_iteration_shuffles_less_than_one_factor_per_entry(spark):
    session = session_with_task_budget(spark, 10_000)
    rank = 8
    matrix = random_edges(session, 1000, 10_000).selectExpr(
        "src AS i", "dst AS j", "sin(src) AS v"
    )
    with shuffle_sizes(session) as sizes:
        FactorModel.fit(matrix, rank=rank, penalty=1.0, tolerance=0.9)
    assert max(sizes.values()) / 10_000 < 8 * (rank + 1)
