"""Hopweave: batch, incremental and streaming analytics for records, graphs and sparse matrices.

The core operators are exported here. They take and return DataFrames, and never create a session.
"""

from hopweave.graph.degrees import degree_distribution, degree_histogram, out_degrees
from hopweave.graph.edges import adjacency_to_edges
from hopweave.graph.partition import (
    assigned_vertices,
    cluster_sizes,
    first_seeds,
    multi_source_bfs,
    nearest_label,
    partition_graph,
    propagate_labels,
    seed_labels,
)
from hopweave.matrix.products import matmul, partial_products
from hopweave.operators.relational import (
    equi_join,
    group_mean,
    group_sum,
    sort_by_key,
    tagged_union,
)
from hopweave.plans.snapshots import scratch_scope
from hopweave.plans.stages import save_stage
from hopweave.sources.readers import (
    read_adjacency,
    read_edges,
    read_matrix,
    read_records,
    read_result,
)
from hopweave.sources.writers import write_text

__all__ = [
    "adjacency_to_edges",
    "assigned_vertices",
    "cluster_sizes",
    "degree_distribution",
    "degree_histogram",
    "equi_join",
    "first_seeds",
    "group_mean",
    "group_sum",
    "matmul",
    "multi_source_bfs",
    "nearest_label",
    "out_degrees",
    "partial_products",
    "partition_graph",
    "propagate_labels",
    "read_adjacency",
    "read_edges",
    "read_matrix",
    "read_records",
    "read_result",
    "save_stage",
    "scratch_scope",
    "seed_labels",
    "sort_by_key",
    "tagged_union",
    "write_text",
]
