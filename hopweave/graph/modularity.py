"""Community detection by modularity maximisation on the simple undirected graph."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from hopweave.functions.columns import hash_to_fraction, total
from hopweave.graph.edges import (
    symmetrize_edges,
    apply_group_merges,
    relabel_groups_by_min_id,
    build_self_loops,
    to_simple_edges,
    get_vertex_ids,
    join_vertex_attributes,
)
from hopweave.operators.relational import group_sum
from hopweave.operators.skew import lookup_join
from hopweave.operators.tiles import EdgeTiles, sum_votes
from hopweave.plans.snapshots import Snapshot, snapshot


def detect_louvain_communities(
    edges: DataFrame, min_gain: float = 0.005, max_stalled_sweeps: int = 3
) -> DataFrame:
    """Return Louvain communities as ``(id, community, size)``, labelled by smallest member id.

    Vertices move to the neighbouring community with the largest modularity gain. Once the estimated
    gain falls below ``min_gain``, communities are contracted to vertices and clustered recursively
    (Blondel et al., 2008). Each level is refined during uncoarsening (Rotta and Noack, 2011).
    A level also ends after ``max_stalled_sweeps`` sweeps that gain less than ``min_gain``; each
    such sweep reduces the fraction of vertices allowed to move in the next.
    """
    links = symmetrize_edges(to_simple_edges(edges)).withColumn("weight", lit(1))
    self_loops = build_self_loops(get_vertex_ids(edges)).withColumn("weight", lit(0))
    with snapshot(links.unionByName(self_loops), volume=total("weight")) as weighted:
        assignments = _assign_communities(
            weighted, weighted.metrics["volume"] or 1, min_gain, max_stalled_sweeps
        )
    return relabel_groups_by_min_id(
        assignments.df.select("id", "community"), "community"
    )


def _assign_communities(
    edges: Snapshot, volume: int, min_gain: float, max_stalled_sweeps: int
) -> Snapshot:
    """Assign communities recursively. ``edges`` must be symmetric with one self-loop per vertex."""
    strengths = edges.df.groupBy(col("src").alias("id")).agg(
        F.sum("weight").alias("strength")
    )
    weighted = edges.df.selectExpr(
        "src",
        "dst",
        "IF(src = dst, 0, weight) AS pull",
        "IF(src = dst, weight + 1, 0) AS loop",
    )
    with snapshot(strengths) as vertices, EdgeTiles(weighted, edges.rows) as tiles:
        level = _LouvainLevel(
            tiles, vertices.rows, volume, min_gain, max_stalled_sweeps
        )
        singletons = level.assess(vertices.df.withColumn("community", col("id")))
        assignments = level.improve(singletons)
        if (
            assignments.metrics["modularity"] - singletons.metrics["modularity"]
            <= min_gain
        ):
            return assignments
        with (
            assignments,
            snapshot(_contract_communities(edges.df, assignments)) as coarse_edges,
            _assign_communities(
                coarse_edges, volume, min_gain, max_stalled_sweeps
            ) as merges,
        ):
            merged = level.assess(
                apply_group_merges(assignments.df, merges, "community")
            )
        return level.improve(merged)


def _contract_communities(edges: DataFrame, assignments: Snapshot) -> DataFrame:
    community_edges = join_vertex_attributes(
        edges, assignments, ["community"]
    ).selectExpr("src_community AS src", "dst_community AS dst", "weight")
    return group_sum(community_edges, ["src", "dst"], "weight")


@dataclass(frozen=True)
class _LouvainLevel:
    """Local moving phase for one level of the Louvain hierarchy.

    Links store their weight in ``pull``. Self-loops store their weight plus one in ``loop``, so
    even a zero-weight self-loop identifies the vertex's current community.
    """

    arcs: EdgeTiles
    n_vertices: int
    volume: int
    min_gain: float
    max_setbacks: int

    def assess(self, assignments: DataFrame) -> Snapshot:
        """Add each vertex's best community, ``wanted``, to ``(id, community, strength)`` rows.

        Records two metrics: ``modularity``, up to a constant, and ``promise``, the estimated total
        gain of all proposed moves.
        """
        volume = self.volume

        def select_best_communities(ids: np.ndarray, *votes: np.ndarray) -> pa.Table:
            vertex_idx, labels, weights = sum_votes(*votes)
            (community, community_volume), (link_weight, loop_weight) = (
                labels.T,
                weights.T,
            )
            offsets = np.searchsorted(vertex_idx, np.arange(len(ids)))
            is_current = loop_weight > 0
            strength = np.add.reduceat(link_weight + loop_weight, offsets) - 1
            expected_weight = (
                strength[vertex_idx].astype(float)
                * (community_volume - is_current * strength[vertex_idx])
                / volume
            )
            score = (link_weight - expected_weight) / volume
            best_score = np.maximum.reduceat(score, offsets)
            # Break ties by preferring the current community, then the largest community id.
            best_idx = np.maximum.reduceat(
                np.arange(len(vertex_idx)) * (score == best_score[vertex_idx]), offsets
            )
            best_community = np.where(
                score[is_current] == best_score,
                community[is_current],
                community[best_idx],
            )
            return pa.table(
                [
                    ids,
                    strength,
                    community[is_current],
                    score[is_current],
                    best_score - score[is_current],
                    best_community,
                ],
                names=["id", "strength", "community", "staying", "gain", "wanted"],
            )

        community_volumes = assignments.groupBy("community").agg(
            F.sum("strength").alias("mass")
        )
        joined = lookup_join(
            assignments, community_volumes, "community", table_rows=self.n_vertices
        )
        proposed_moves = self.arcs.tally(
            joined.select("id", "community", "mass"),
            select_best_communities,
            "id LONG, strength LONG, community LONG, staying DOUBLE, gain DOUBLE, wanted LONG",
        )
        return snapshot(
            proposed_moves, modularity=total("staying"), promise=2 * total("gain")
        )

    def improve(self, best: Snapshot) -> Snapshot:
        """Run sweeps from an :meth:`assess` result, keeping only those that increase modularity."""
        sweep = stalled_sweeps = 0
        while (
            stalled_sweeps < self.max_setbacks
            and best.metrics["promise"] > self.min_gain
        ):
            sweep += 1
            # Only allow moves to a lower salted hash, so two communities cannot swap members.
            salt = lit(sweep)
            has_lower_hash = xxhash64(salt, "wanted") < xxhash64(salt, "community")
            can_move = has_lower_hash & (
                hash_to_fraction("id", salt) < 1 / (1 + stalled_sweeps)
            )
            target = when(can_move, col("wanted")).otherwise(col("community"))
            candidate = self.assess(
                best.df.select("id", "strength", target.alias("community"))
            )
            gain = candidate.metrics["modularity"] - best.metrics["modularity"]
            stalled_sweeps += gain < self.min_gain
            best, discarded = (candidate, best) if gain > 0 else (best, candidate)
            discarded.release()
        return best
