"""Topological layering of a directed graph that may contain cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from hopweave.graph.components import find_strongly_connected_components
from hopweave.graph.edges import join_vertex_attributes
from hopweave.graph.forests import find_roots
from hopweave.graph.traversal import leaving
from hopweave.operators.skew import JoinIndex
from hopweave.plans.layers import LayeredTable
from hopweave.plans.snapshots import Snapshot, snapshot


def compute_topological_layers(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, layer)``, where inter-component edges point to higher layers.

    A strongly connected component's layer is the length of the longest path to it in the
    condensation DAG. A component with a single predecessor is exactly one layer above it, so such
    chains are resolved by pointer jumping and only merge points are processed step by step.
    """
    members = snapshot(find_strongly_connected_components(edges).drop("size"))
    component_pairs = join_vertex_attributes(edges, members, ["component"]).select(
        "src_component", "dst_component"
    )
    with snapshot(
        component_pairs.toDF("src", "dst").filter("src != dst").distinct()
    ) as dag_edges:
        by_dst = dag_edges.df.groupBy(col("dst").alias("id"))
        with snapshot(
            by_dst.agg(expr("count(*) AS n"), expr("min(src) AS parent"))
        ) as in_degrees:
            roots = find_roots(in_degrees.df.filter("n = 1"))
            merge_edges = join_vertex_attributes(
                dag_edges.df, in_degrees, ["n"], ["dst"]
            ).filter("dst_n > 1")
            shortcuts = join_vertex_attributes(
                merge_edges, roots, ["root", "hops"], ["src"]
            ).selectExpr(
                "coalesce(src_root, src) AS src",
                "dst",
                "coalesce(src_hops, 0) + 1 AS length",
            )
            with snapshot(shortcuts) as shortcuts_snapshot:
                merge_layers = _compute_longest_path_lengths(shortcuts_snapshot)
    with_roots = join_vertex_attributes(
        members.df, roots, ["root", "hops"], ["component"]
    )
    with_roots = with_roots.withColumn("root", coalesce("component_root", "component"))
    return join_vertex_attributes(
        with_roots, merge_layers, ["layer"], ["root"]
    ).selectExpr(
        "id",
        "component",
        "int(coalesce(root_layer, 0) + coalesce(component_hops, 0)) AS layer",
    )


def _compute_longest_path_lengths(edges: Snapshot) -> Snapshot:
    """Return ``(id, layer)``, where ``layer`` is the longest path length to each DAG vertex.

    A vertex sends messages to its successors only after receiving one from every predecessor.
    """
    by_vertex = edges.df.selectExpr("stack(2, src, 0, dst, 1) AS (id, n)").groupBy("id")
    initial = by_vertex.agg(expr("sum(n) AS waiting"), expr("0L AS layer"))
    message_aggs = expr("count(offer) AS heard"), expr("max(offer) AS offer")
    with JoinIndex(edges.df, "src", edges.rows) as index, LayeredTable(
        initial, ["id"]
    ) as state:
        while state.latest.rows:
            frontier_edges = leaving(
                state.latest.df.filter("waiting = 0"), index, state.latest.rows
            )
            joined = state.beside(
                frontier_edges.selectExpr("dst AS id", "layer + length AS offer"),
                *message_aggs,
            )
            state.put(
                joined.selectExpr(
                    "id",
                    "waiting - heard AS waiting",
                    "greatest(layer, offer) AS layer",
                )
            )
        return snapshot(state.current())
