"""Check that sketches are shuffled in small chunks, on synthetic graphs."""

import numpy as np
import pyarrow as pa

from hopweave.graph.sketches import estimate_hop_plot
from tests.costs.support import random_edges, shuffle_sizes, session_with_task_budget


def test_hops_do_not_shuffle_full_sketch_per_edge(spark):
    session = session_with_task_budget(spark, 24_000)
    with shuffle_sizes(session) as sizes:
        estimate_hop_plot(
            random_edges(session, 2000, 24_000), session.range(2000), max_hops=3
        )
    assert max(sizes.values()) / 24_000 < 80
