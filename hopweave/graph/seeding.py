"""Seed selection and refinement strategies for graph partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, count, desc, expr, lit

from hopweave.graph.degrees import out_degrees
from hopweave.graph.edges import join_vertex_attributes
from hopweave.graph.partition import MAX_DEPTH, SEED_COUNT, grow_clusters
from hopweave.graph.traversal import leaving
from hopweave.operators.ranking import top_per_group
from hopweave.operators.relational import create_small_table, union_all
from hopweave.operators.skew import JoinIndex
from hopweave.plans.layers import LayeredTable
from hopweave.plans.snapshots import Snapshot, snapshot


def recentre_clusters(
    edges: DataFrame, seeds: DataFrame, passes: int = 3, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Move each centroid to its cluster's best-connected member and recluster, ``passes`` times.

    Returns ``(pass_no, centroid, size, mean_depth)``; pass 0 uses the given seeds.
    """
    with JoinIndex(edges.select("src", "dst"), "src") as index:
        history = [grow_clusters(index, seeds, max_depth)]
        converged = False
        for _ in range(passes):
            labels = history[-1]
            if not converged:
                move_count = expr("count_if(id != centroid)")
                with snapshot(
                    _find_best_connected_members(edges, labels), moves=move_count
                ) as centroids:
                    converged = not centroids.metrics["moves"]
                    labels = (
                        labels
                        if converged
                        else grow_clusters(index, centroids.df, max_depth)
                    )
            history.append(labels)
    labels_by_pass = [
        labels.df.withColumn("pass_no", lit(n)) for n, labels in enumerate(history)
    ]
    return (
        union_all(*labels_by_pass)
        .groupBy("pass_no", "centroid")
        .agg(count("*").alias("size"), avg("depth").alias("mean_depth"))
    )


def _find_best_connected_members(edges: DataFrame, labels: Snapshot) -> DataFrame:
    """Return each cluster's member with the highest internal out-degree, defaulting to the seed."""
    internal_degrees = (
        join_vertex_attributes(edges.filter("src != dst"), labels, ["centroid"])
        .filter("src_centroid = dst_centroid")
        .groupBy(col("src_centroid").alias("centroid"), col("src").alias("id"))
        .count()
    )
    seeds = labels.df.filter("depth = 0").selectExpr("centroid", "id", "0L AS count")
    return top_per_group(
        internal_degrees.unionByName(seeds), ["centroid"], [desc("count"), "id"], 1
    )


def select_farthest_first_seeds(edges: DataFrame, k: int = SEED_COUNT) -> DataFrame:
    """Select up to ``k`` seeds, each at the maximum hop distance from those already selected.

    The first seed is the vertex with the most distinct targets. Only vertices with an edge to
    another vertex are eligible, and ties are broken by smallest id. Returns
    ``(pick_no, seed, distance)``. Each search after the first only expands vertices whose known
    distance it reduces.
    """
    selected: list[tuple[int, int, int | None]] = []
    with (
        snapshot(edges.select("src", "dst").filter("src != dst").distinct()) as pairs,
        JoinIndex(pairs.df, "src", pairs.rows) as index,
    ):
        candidates = out_degrees(pairs.df).selectExpr(
            "src AS id", "degree", "int(NULL) AS depth"
        )
        with LayeredTable(candidates, ["id"]) as state:
            while len(selected) < k and (
                next_seed := _find_argmax_vertex(
                    state, "depth" if selected else "degree"
                )
            ):
                selected.append((len(selected) + 1, next_seed.id, next_seed.depth))
                if len(selected) < k:
                    _add_seed(state, next_seed.id, index)
    return create_small_table(
        edges.sparkSession, selected, "pick_no INT, seed BIGINT, distance INT"
    )


def _find_argmax_vertex(state: LayeredTable, column: str) -> Row | None:
    """Return the vertex with the largest positive ``column``, breaking ties by smallest id."""
    return state.current().filter(col(column) > 0).orderBy(desc(column), "id").first()


def _add_seed(state: LayeredTable, seed: int, edges: JoinIndex) -> None:
    """Relax distances from a new ``seed``, dropping messages to vertices not in ``state``."""
    spark = state.latest.df.sparkSession
    messages = create_small_table(spark, [(seed, 0)], "id BIGINT, hops INT")
    while True:
        joined = state.beside(messages, expr("min(hops) AS hops"))
        improved = joined.filter(
            "degree IS NOT NULL AND (depth IS NULL OR hops < depth)"
        )
        state.put(improved.withColumn("depth", col("hops")))
        if not state.latest.rows:
            return
        frontier_edges = leaving(state.latest.df, edges, state.latest.rows)
        messages = frontier_edges.selectExpr("dst AS id", "depth + 1 AS hops")
