"""Connected and strongly connected components.

Both algorithms order vertices by a hash of their id. XXH64 permutes the 64-bit integers, so hashes
never collide, and the random order keeps the iteration count low even on a chain of ascending ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    get,
    least,
    lit,
    when,
    xxhash64,
)

from hopweave.graph.edges import (
    apply_group_merges,
    relabel_groups_by_min_id,
    to_simple_edges,
    get_vertex_ids,
    join_vertex_attributes,
    symmetrize_with_direction,
)
from hopweave.graph.partition import select_top_degree_seeds
from hopweave.graph.traversal import (
    Search,
    frontier_size_metric,
    get_frontier_out_edges,
)
from hopweave.operators.relational import create_small_table, union_all
from hopweave.operators.skew import JoinIndex, lookup_join
from hopweave.plans.parallel import run_concurrently
from hopweave.plans.sizing import is_broadcastable
from hopweave.plans.snapshots import Snapshot, snapshot

_MIN_HASH = -(2**63)

# Number of hubs that seed the search for large components. Affects performance, not the result.
_MAX_HUBS = 128


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, size)``, ignoring direction. A component's label is its minimum id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): merge each vertex into the
    minimum-hash vertex in its neighbourhood, then repeat on the much smaller contracted graph.
    """
    levels = [snapshot(_find_min_hash_neighbours(edges, salt=0))]
    remaining_edges = snapshot(_contract_edges(edges, levels[-1]))
    while remaining_edges.rows:
        levels.append(
            snapshot(_find_min_hash_neighbours(remaining_edges.df, salt=len(levels)))
        )
        remaining_edges = remaining_edges.advance(
            _contract_edges(remaining_edges.df, levels[-1])
        )
    remaining_edges.release()

    roots = levels[-1]
    for level in reversed(levels[:-1]):
        roots = Snapshot(apply_group_merges(level.df, roots, "parent"), level.rows)
    members = snapshot(roots.df.withColumnRenamed("parent", "component"))
    for level in levels:
        level.release()
    return relabel_groups_by_min_id(members.df, "component")


def _find_min_hash_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    endpoints = edges.selectExpr(
        "explode(array(src, dst)) AS id",
        f"IF(xxhash64({salt}, src) < xxhash64({salt}, dst), src, dst) AS winner",
    )
    return endpoints.groupBy("id").agg(
        expr(f"min_by(winner, xxhash64({salt}, winner)) AS parent")
    )


def _contract_edges(edges: DataFrame, parents: Snapshot) -> DataFrame:
    labelled_edges = join_vertex_attributes(edges, parents, ["parent"])
    return to_simple_edges(
        labelled_edges.selectExpr("src_parent AS src", "dst_parent AS dst")
    )


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, size)`` for groups of mutually reachable vertices.

    For each vertex, compute the minimum hash among its ancestors and among its descendants. If the
    two are equal, it shares a component with the vertex that has that hash. Both values are
    constant within a component, so edges whose endpoints differ are dropped and the search repeats.

    This propagates hashes over each edge many times. For large graphs, cycles through the highest
    out-degree vertices are therefore contracted first, which usually leaves few edges.
    """
    spark = edges.sparkSession
    hub_hashes = dict(
        select_top_degree_seeds(edges, _MAX_HUBS).select("id", xxhash64("id")).collect()
    )
    hash_fn = _make_hub_first_hash(next(iter(hub_hashes.values()), 0))
    all_vertices = get_vertex_ids(edges).withColumn("pivot", lit(None).cast("bigint"))
    search_results: list[Snapshot] = []
    remaining_edges = snapshot(
        edges.select("src", "dst").filter("src != dst").distinct()
    )
    hub_members = (
        None
        if is_broadcastable(spark, remaining_edges.rows)
        else _find_hub_component_members(list(hub_hashes), remaining_edges)
    )
    if hub_members:
        remaining_edges = _trim_sources_and_sinks(
            remaining_edges.advance(_contract_into_hubs(remaining_edges, hub_members))
        )
    while remaining_edges.rows:
        min_hashes = _compute_min_reachable_hashes(remaining_edges, hash_fn)
        search_results.append(min_hashes)
        with snapshot(min_hashes.df.filter("above != below")) as unassigned:
            candidate_edges = join_vertex_attributes(
                remaining_edges.df, unassigned, ["above", "below"]
            ).filter("src_above = dst_above AND src_below = dst_below")
            remaining_edges = _trim_sources_and_sinks(
                remaining_edges.advance(candidate_edges.select("src", "dst"))
            )
    remaining_edges.release()
    pivot_dfs = [
        min_hashes.df.filter("above = below").selectExpr("id", "above AS pivot")
        for min_hashes in search_results
    ]
    if hub_members:
        pivot_dfs += _inherit_hub_pivots(
            hub_members, list(hub_hashes), pivot_dfs, hash_fn
        )
        search_results.append(hub_members)
    pivots = union_all(all_vertices, *pivot_dfs).groupBy("id")
    members = snapshot(
        pivots.agg(coalesce(F.min("pivot"), hash_fn("id")).alias("component"))
    )
    for min_hashes in search_results:
        min_hashes.release()
    return relabel_groups_by_min_id(members.df, "component")


def _make_hub_first_hash(hub_hash: int) -> Callable[[str], Column]:
    """Build a hash function whose minimum is at the top hub, from which it propagates fastest."""
    return lambda column: xxhash64(column).bitwiseXOR(hub_hash ^ _MIN_HASH)


def _find_hub_component_members(hubs: list[int], edges: Snapshot) -> Snapshot:
    """Return ``(id, hub)`` for vertices proven to share a component with one of ``hubs``.

    A forward and a backward search, each traversing an edge at most once, find every vertex's
    nearest upstream and downstream hub. If the downstream hub reaches the upstream hub, all three
    lie on a cycle. Vertices far from the hubs are left to :func:`_compute_min_reachable_hashes`,
    which traverses long chains in fewer iterations.
    """
    spark = edges.df.sparkSession
    id_type = dict(edges.df.dtypes)["src"]

    def search_from_hubs(label_col: str, *edge_cols: str) -> Snapshot:
        seeds = create_small_table(
            spark, list(enumerate(hubs)), f"{label_col} INT, id {id_type}"
        )
        with JoinIndex(edges.df.toDF(*edge_cols), "src", edges.rows) as edge_index:
            return Search(label_col, "min").run(
                seeds, edge_index, edges.rows.bit_length()
            )

    forward_labels, backward_labels = run_concurrently(
        spark,
        lambda: search_from_hubs("before", "src", "dst"),
        lambda: search_from_hubs("after", "dst", "src"),
    )
    joined = forward_labels.df.join(backward_labels.df, "id").select(
        "id", "before", "after"
    )
    with forward_labels, backward_labels, snapshot(joined) as nearest_hubs:
        reachability = np.eye(len(hubs), dtype=bool)
        for upstream, downstream in (
            nearest_hubs.df.select("before", "after").distinct().collect()
        ):
            reachability[upstream, downstream] = True
        for via in range(len(hubs)):
            reachability |= np.outer(reachability[:, via], reachability[via])
        representatives = lit(
            [hubs[i] for i in (reachability & reachability.T).argmax(axis=1)]
        )
        upstream_hub, downstream_hub = (
            get(representatives, col).cast(id_type) for col in ("before", "after")
        )
        return snapshot(
            nearest_hubs.df.filter(upstream_hub == downstream_hub).select(
                "id", upstream_hub.alias("hub")
            )
        )


def _contract_into_hubs(edges: Snapshot, hub_members: Snapshot) -> DataFrame:
    """Replace merged vertices with their hub, then drop self-loops and duplicate edges."""
    contracted = edges.df
    for endpoint in ("src", "dst"):
        hub_lookup = hub_members.df.withColumnRenamed("id", endpoint)
        contracted = lookup_join(
            contracted, hub_lookup, endpoint, "left", hub_members.rows, keys_like=edges
        )
        contracted = contracted.withColumn(endpoint, coalesce("hub", endpoint)).select(
            "src", "dst"
        )
    return contracted.filter("src != dst").distinct()


def _inherit_hub_pivots(
    hub_members: Snapshot,
    hubs: list[int],
    pivot_dfs: list[DataFrame],
    hash_fn: Callable[[str], Column],
) -> list[DataFrame]:
    """Return ``(id, pivot)`` for merged vertices: their hub's hash and any pivots found for it."""
    hub_pivots = [
        pivots.filter(F.col("id").isin(hubs)).toDF("hub", "pivot")
        for pivots in pivot_dfs
    ]
    inherited = [hub_members.df.join(broadcast(pivots), "hub") for pivots in hub_pivots]
    return [
        df.drop("hub")
        for df in (hub_members.df.withColumn("pivot", hash_fn("hub")), *inherited)
    ]


def _trim_sources_and_sinks(edges: Snapshot) -> Snapshot:
    """Drop the edges of source and sink vertices until a pass removes at most 10% of the edges."""
    row_threshold = math.inf
    while 0 < edges.rows < row_threshold:
        row_threshold = 0.9 * edges.rows
        trimmed = edges.df
        for endpoint, opposite in (("src", "dst"), ("dst", "src")):
            valid_endpoints = edges.df.select(
                F.col(opposite).alias(endpoint)
            ).distinct()
            trimmed = lookup_join(
                trimmed,
                valid_endpoints,
                endpoint,
                "left_semi",
                edges.rows,
                keys_like=edges.df,
            )
        edges = edges.advance(trimmed)
    return edges


def _compute_min_reachable_hashes(
    edges: Snapshot, hash_fn: Callable[[str], Column]
) -> Snapshot:
    """Compute the minimum hash of each vertex's ancestors (``above``) and descendants (``below``).

    Both sets include the vertex itself. Edges keep the original ids because hashes do not compress.
    """
    symmetric_edges = symmetrize_with_direction(edges.df)
    initial_state = symmetric_edges.groupBy(F.col("dst").alias("id")).agg(
        F.min(least(hash_fn("dst"), when(F.col("forward"), hash_fn("src")))).alias(
            "above"
        ),
        F.min(least(hash_fn("dst"), when(~F.col("forward"), hash_fn("src")))).alias(
            "below"
        ),
        expr("true AS fresh"),
    )
    state = snapshot(initial_state, **frontier_size_metric())
    with JoinIndex(symmetric_edges, "src", 2 * edges.rows) as edge_index:
        while state.metrics["frontier"]:
            state = state.advance(
                _propagate_min_hashes(state, edge_index, hash_fn),
                **frontier_size_metric(),
            )
    return state


def _propagate_min_hashes(
    state: Snapshot, edge_index: JoinIndex, hash_fn: Callable[[str], Column]
) -> DataFrame:
    edge_updates = get_frontier_out_edges(state, edge_index).selectExpr(
        "dst AS id",
        "IF(forward, above, NULL) AS new_above",
        "IF(forward, NULL, below) AS new_below",
    )
    jump_updates = [
        _apply_pointer_jumping(state, hash_col, hash_fn)
        for hash_col in ("above", "below")
    ]
    merged = (
        union_all(state.df, edge_updates, *jump_updates)
        .groupBy("id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("above", "below", "new_above", "new_below")
            )
        )
    )
    return merged.selectExpr(
        "id",
        "least(above, new_above) AS above",
        "least(below, new_below) AS below",
        "coalesce(new_above < above OR new_below < below, false) AS fresh",
    )


def _apply_pointer_jumping(
    state: Snapshot, hash_col: str, hash_fn: Callable[[str], Column]
) -> DataFrame:
    """Propagate minimum hashes transitively to traverse long chains in few iterations.

    Vertices already at the global minimum hash, which soon become the majority, skip the join.
    """
    active_vertices = state.df.filter(F.col(hash_col) != _MIN_HASH)
    pointers = active_vertices.select(
        hash_fn("id").alias(hash_col), F.col(hash_col).alias("further")
    )
    joined = lookup_join(
        active_vertices.select("id", hash_col), pointers, hash_col, "left", state.rows
    )
    new_hash = coalesce("further", lit(_MIN_HASH))
    return joined.filter(new_hash < F.col(hash_col)).select(
        "id", new_hash.alias(f"new_{hash_col}")
    )
