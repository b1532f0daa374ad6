"""Balanced graph partitioning into clusters of nearly equal size."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    get,
    lit,
    log2,
    pmod,
    when,
    xxhash64,
)

from hopweave.functions.columns import total
from hopweave.graph.communities import vote_on_labels
from hopweave.graph.degrees import out_degrees
from hopweave.graph.edges import (
    symmetrize_edges,
    build_self_loops,
    to_undirected_links,
    join_vertex_attributes,
)
from hopweave.graph.traversal import leaving
from hopweave.operators.ranking import add_row_numbers
from hopweave.operators.skew import JoinIndex
from hopweave.plans.snapshots import Snapshot, snapshot

# Moves are ranked by log gain, with this many ranks per doubling, and ties are broken by hash
# bucket. This keeps the rank histogram small regardless of graph size.
_RANKS_PER_DOUBLING = 8
_TIE_BREAK_BUCKETS = 64


def compute_balanced_partition(
    edges: DataFrame,
    vertices: DataFrame,
    k: int = 10,
    max_imbalance: float = 0.1,
    voting_iterations: int = 4,
    min_improvement: float = 0.01,
) -> DataFrame:
    """Partition a graph into ``k`` balanced clusters with a small edge cut: ``(id, cluster_no)``.

    Vertices are sorted by community, found with ``voting_iterations`` rounds of label propagation,
    and split into equal ranges. Each iteration then moves the highest-gain vertices to their
    preferred cluster, which may exceed an even share by at most the fraction ``max_imbalance``.
    Refinement stops when the uncut edge count grows by at most the fraction ``min_improvement``.
    The result is deterministic and never cuts more edges than round-robin assignment.
    ``vertices`` must be distinct and include every edge endpoint.
    """
    with (
        snapshot(vertices.select("id")) as ids,
        _build_voting_edges(edges, ids) as voting_edges,
        JoinIndex(voting_edges.df, "src", voting_edges.rows) as edge_index,
    ):
        with vote_on_labels(voting_edges, ids.df, voting_iterations) as communities:
            range_assignment = _assign_clusters_by_order(
                communities.df, ["community", "id"], f"n * {k:d} DIV {ids.rows or 1}"
            )
        round_robin_assignment = _assign_clusters_by_order(
            ids.df, ["id"], f"pmod(n, {k:d})"
        )
        best = _select_better_assignment(
            _compute_move_gains(range_assignment, edge_index),
            _compute_move_gains(round_robin_assignment, edge_index),
        )

        capacity = max(
            math.ceil(ids.rows / k), math.floor(ids.rows * (1 + max_imbalance) / k)
        )
        for iteration in itertools.count():
            uncut_threshold = best.metrics["uncut"] * (1 + min_improvement)
            best = _select_better_assignment(
                best,
                _compute_move_gains(
                    _apply_moves(best.df, k, capacity, iteration), edge_index
                ),
            )
            if best.metrics["uncut"] <= uncut_threshold:
                break
    return best.df.select("id", "cluster_no")


@contextmanager
def _build_voting_edges(edges: DataFrame, vertices: Snapshot) -> Iterator[Snapshot]:
    """Yield symmetrized edges and a self-loop per vertex, with ``n_edges`` and a voting ``weight``.

    The weight decays smoothly with source degree; otherwise all vertices join a hub's community.
    """
    links = to_undirected_links(edges).selectExpr("lo", "hi", "n_forward + n_backward")
    self_loops = build_self_loops(vertices.df).withColumn("n_edges", lit(0))
    with snapshot(
        symmetrize_edges(links.toDF(*self_loops.columns)).union(self_loops)
    ) as symmetric_edges:
        relative_degree = (
            col("src_degree") * vertices.rows / max(symmetric_edges.rows, 1)
        )
        weight = ceil(1e6 / (16 + relative_degree**2)).alias("weight")
        with snapshot(out_degrees(symmetric_edges.df).toDF("id", "degree")) as degrees:
            voting_edges = join_vertex_attributes(
                symmetric_edges.df, degrees, ["degree"], ["src"]
            ).select(*self_loops.columns, weight)
            yield Snapshot(voting_edges, symmetric_edges.rows)


def _assign_clusters_by_order(
    vertices: DataFrame, order_by: list[str], cluster_expr: str
) -> DataFrame:
    return add_row_numbers(vertices, order_by, "n").selectExpr(
        "id", f"int({cluster_expr}) AS cluster_no"
    )


def _compute_move_gains(assignment: DataFrame, edge_index: JoinIndex) -> Snapshot:
    """Return each vertex's cluster, preferred cluster (``wanted``) and the ``gain`` from moving."""
    affinities = (
        leaving(assignment, edge_index)
        .groupBy(col("dst").alias("id"), "cluster_no")
        .agg(expr("sum(n_edges) AS pull"), expr("bool_or(src = dst) AS own"))
    )
    moves = affinities.groupBy("id").agg(
        expr("max(IF(own, cluster_no, NULL)) AS cluster_no"),
        expr("max(IF(own, pull, NULL)) AS uncut"),
        expr("max(pull) - max(IF(own, pull, NULL)) AS gain"),
        expr("max(struct(pull, cluster_no)).cluster_no AS wanted"),
    )
    return snapshot(moves, uncut=total("uncut"))


def _select_better_assignment(first: Snapshot, second: Snapshot) -> Snapshot:
    better, worse = sorted(
        [first, second], key=lambda candidate: -candidate.metrics["uncut"]
    )
    worse.release()
    return better


def _apply_moves(moves: DataFrame, k: int, capacity: int, iteration: int) -> DataFrame:
    bucket = pmod(xxhash64("id", lit(iteration)), lit(_TIE_BREAK_BUCKETS))
    # Skip a quarter of the buckets in each iteration so neighbours do not keep swapping clusters.
    is_candidate = (col("gain") > 0) & (bucket >= _TIE_BREAK_BUCKETS // 4)
    rank = when(
        is_candidate,
        floor(_RANKS_PER_DOUBLING * log2("gain")) * _TIE_BREAK_BUCKETS + bucket,
    )
    is_admitted = rank >= _get_min_admission_rank(moves, rank, k, capacity)
    cluster = when(is_admitted, col("wanted")).otherwise(col("cluster_no"))
    return moves.select("id", cluster.alias("cluster_no"))


def _get_min_admission_rank(
    moves: DataFrame, rank: Column, k: int, capacity: int
) -> Column:
    """Return the minimum rank the target cluster has capacity for, assuming no member leaves."""
    members = moves.select("cluster_no", lit(None).alias("rank"))
    candidates = moves.select("wanted", rank).filter(rank.isNotNull())
    histogram = (
        members.union(candidates).groupBy("cluster_no", "rank").count().collect()
    )
    cumulative_sizes: Counter[int] = Counter()
    min_ranks: dict[int, int] = {}
    for cluster, move_rank, count in sorted(
        histogram, key=lambda row: -(row.rank or math.inf)
    ):
        cumulative_sizes[cluster] += count
        if move_rank is not None and cumulative_sizes[cluster] <= capacity:
            min_ranks[cluster] = move_rank
    min_rank_array = lit([min_ranks.get(cluster) for cluster in range(k)])
    return get(min_rank_array.cast("array<bigint>"), "wanted")
