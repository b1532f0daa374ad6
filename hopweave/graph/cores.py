"""K-core decomposition of the undirected simple graph."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hopweave.functions.columns import total
from hopweave.graph.components import find_connected_components
from hopweave.graph.edges import (
    symmetrize_edges,
    deduplicate_links,
    count_neighbours,
    join_vertex_attributes,
)
from hopweave.operators.skew import lookup_join
from hopweave.operators.tiles import EdgeTiles
from hopweave.plans.snapshots import Snapshot, snapshot


def compute_core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(id, n_neighbours, core)``: the largest k whose k-core contains each vertex.

    Each estimate starts at the vertex's degree and is lowered to the h-index of its neighbours'
    estimates until convergence (Montresor, De Pellegrini and Miorandi, 2013). This takes dozens of
    iterations, so edges are tiled once and each iteration shuffles only the compressed estimates.

    An update would move along a chain of degree-2 vertices one hop per iteration. All vertices in
    such a chain have the same core number, so each chain is contracted to a single vertex.
    """
    with snapshot(deduplicate_links(edges)) as links:
        vertices = _assign_chain_representatives(links.df)
        with snapshot(vertices.df.filter("id != stand_in")) as merged_vertices:
            contracted = join_vertex_attributes(
                links.df, merged_vertices, ["stand_in"]
            ).selectExpr(
                "coalesce(src_stand_in, src) AS src",
                "coalesce(dst_stand_in, dst) AS dst",
            )
            symmetric_edges = symmetrize_edges(
                contracted.filter("src != dst")
            ).withColumn("n", expr("1Y"))
            tiles = EdgeTiles(symmetric_edges, 2 * links.rows)
    # A k-core has at least k (k + 1) / 2 undirected edges.
    max_core = math.isqrt(2 * links.rows)
    initial_cores = vertices.df.selectExpr(
        "id", f"int(least(degree, {max_core})) AS core"
    )
    cores = Snapshot(initial_cores, vertices.rows)
    core_sums = []
    with tiles:
        while len(core_sums) < 2 or core_sums[-1] < core_sums[-2]:
            cores = cores.advance(
                _compute_h_indices(tiles, cores.df), sum=total("core")
            )
            core_sums.append(cores.metrics["sum"])
    core_lookup = cores.df.withColumnRenamed("id", "stand_in")
    vertex_cores = lookup_join(vertices.df, core_lookup, "stand_in", "left", cores.rows)
    # Isolated vertices and fully contracted cycles have no edges, so fall back to their degree.
    return vertex_cores.selectExpr(
        "id", "degree AS n_neighbours", "int(nvl(core, degree)) AS core"
    )


def _assign_chain_representatives(links: DataFrame) -> Snapshot:
    """Return ``(id, degree, stand_in)``, mapping each vertex to its chain's min id or to itself."""
    with snapshot(count_neighbours(links)) as degrees:
        degree_two_links = join_vertex_attributes(links, degrees, ["degree"]).filter(
            "src_degree = 2 AND dst_degree = 2"
        )
        with snapshot(degree_two_links.select("src", "dst")) as chain_links:
            chains = find_connected_components(chain_links.df)
        joined = degrees.df.join(chains, "id", "left")
        return snapshot(
            joined.selectExpr("id", "degree", "coalesce(component, id) AS stand_in")
        )


def _compute_h_indices(tiles: EdgeTiles, cores: DataFrame) -> DataFrame:
    """Return ``(id, core)``: the largest h such that h neighbours have estimates of at least h."""

    def reduce_to_h_indices(
        ids: np.ndarray, dst_idx: np.ndarray, estimates: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        # Build a histogram of neighbour estimates per vertex, capped at its highest possible h-index.
        max_h = np.minimum(np.bincount(dst_idx, counts[:, 0]), estimates.max()).astype(
            np.int64
        )
        last_bins = np.cumsum(max_h + 1) - 1
        first_bins = last_bins - max_h
        bin_to_vertex = np.repeat(np.arange(len(ids)), max_h + 1)
        histogram = np.bincount(
            first_bins[dst_idx] + np.minimum(estimates[:, 0], max_h[dst_idx]),
            counts[:, 0],
            len(bin_to_vertex),
        )
        prefix_sums = np.cumsum(histogram)
        suffix_sums = prefix_sums[last_bins][bin_to_vertex] - prefix_sums + histogram
        has_enough_neighbours = (
            suffix_sums >= np.arange(len(bin_to_vertex)) - first_bins[bin_to_vertex]
        )
        return pa.table(
            {
                "id": ids,
                "core": np.bincount(bin_to_vertex[has_enough_neighbours]).astype(
                    np.int32
                )
                - 1,
            }
        )

    return tiles.tally(cores, reduce_to_h_indices, "id BIGINT, core INT")
