"""Vertex degrees and degree distributions.

A graph with E edges has fewer than sqrt(2E) + 1 distinct degrees, so histograms stay small at any
scale and are safe to use with window functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, expr, lit, log

from hopweave.functions.columns import explode_rows, total
from hopweave.graph.edges import count_edges_per_pair, join_vertex_attributes
from hopweave.operators.ranking import top_per_group
from hopweave.plans.snapshots import snapshot


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(src, degree)`` for each source, counting duplicate edges and self-loops."""
    return edges.groupBy("src").agg(count("*").alias("degree"))


def degree_histogram(degrees: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(degree, n_vertices)``, optionally grouped by the ``by`` columns."""
    return degrees.groupBy(*by, "degree").agg(count("*").alias("n_vertices"))


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Count the vertices with each positive out-degree."""
    return degree_histogram(out_degrees(edges))


def compute_vertex_degrees(edges: DataFrame) -> DataFrame:
    """Return each vertex's in/out-degree, distinct in/out-neighbour counts and self-loop count."""
    is_outgoing = col("direction") == "out"
    return (
        _explode_endpoints(count_edges_per_pair(edges))
        .groupBy("id")
        .agg(
            total("n_edges", is_outgoing).alias("out_degree"),
            total("n_edges", ~is_outgoing).alias("in_degree"),
            count_if(is_outgoing).alias("n_targets"),
            count_if(~is_outgoing).alias("n_sources"),
            total("n_edges", is_outgoing & expr("src = dst")).alias("n_self_loops"),
        )
    )


def compute_degree_tails(edges: DataFrame) -> DataFrame:
    """Return out-, in- and total-degree histograms with cumulative tails, including degree 0."""
    degrees = (
        _explode_endpoints(edges)
        .groupBy("id")
        .agg(
            count_if(col("direction") == "out").alias("out"),
            count_if(col("direction") == "in").alias("in"),
            count("*").alias("total"),
        )
        .unpivot("id", ["out", "in", "total"], "direction", "degree")
    )
    direction_window = Window.partitionBy("direction")
    tail_window = direction_window.orderBy(desc("degree"))
    degree_sum = F.sum(col("degree") * col("n_vertices"))
    return degree_histogram(degrees, by=["direction"]).withColumns(
        {
            "n_at_least": F.sum("n_vertices").over(tail_window),
            "edge_share": degree_sum.over(tail_window)
            / degree_sum.over(direction_window),
        }
    )


def get_top_degree_vertices(edges: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` vertices by degree in each direction, breaking ties by smallest id."""
    degrees = (
        _explode_endpoints(edges)
        .groupBy("direction", "id")
        .agg(count("*").alias("degree"))
    )
    top = top_per_group(degrees, ["direction"], [desc("degree"), "id"], k)
    edge_share = col("degree") / edges.select(count("*")).scalar()
    return top.select(
        "direction", "place", "id", "degree", edge_share.alias("edge_share")
    )


def compute_neighbour_degree_profile(edges: DataFrame) -> DataFrame:
    """Return the two-step walk count and mean target out-degree for each source out-degree."""
    degrees = snapshot(out_degrees(edges).withColumnRenamed("src", "id"))
    return (
        join_vertex_attributes(edges, degrees, ["degree"], ends=["dst"])
        .groupBy("src")
        .agg(count("*").alias("degree"), total("dst_degree").alias("walks"))
        .groupBy("degree")
        .agg(
            count("*").alias("n_vertices"),
            F.sum("walks").alias("n_two_step_walks"),
            (F.sum("walks") / F.sum("degree")).alias("mean_target_degree"),
        )
    )


def fit_power_law(
    histogram: DataFrame, cutoffs: Sequence[int] = (2, 4, 8, 16, 32, 64)
) -> DataFrame:
    """Fit a power law to the degrees at or above each cutoff.

    ``alpha`` is the discrete maximum-likelihood estimate of Clauset, Shalizi and Newman (2009),
    and ``fit_gap`` is the maximum distance between the observed and fitted tail distributions.
    """
    degree = col("degree")
    cutoff = col("cutoff")
    n_vertices = col("n_vertices")
    cutoff_window = Window.partitionBy("cutoff")
    n_tail = F.sum(n_vertices).over(cutoff_window)
    fit_columns = {
        "alpha": 1
        + n_tail / F.sum(n_vertices * log(degree / (cutoff - 0.5))).over(cutoff_window),
        "observed": F.sum(n_vertices).over(cutoff_window.orderBy(degree.desc()))
        / n_tail,
    }
    fitted = F.pow((degree - 0.5) / (cutoff - 0.5), 1 - col("alpha"))
    return (
        histogram.withColumn("cutoff", explode(lit(list(cutoffs))))
        .filter(degree >= cutoff)
        .withColumns(fit_columns)
        .groupBy("cutoff")
        .agg(
            F.sum(n_vertices).alias("n_tail"),
            F.max("alpha").alias("alpha"),
            F.max(F.abs(col("observed") - fitted)).alias("fit_gap"),
        )
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    outgoing = {"direction": lit("out"), "id": "src"}
    incoming = {"direction": lit("in"), "id": "dst"}
    return edges.select("*", explode_rows(outgoing, incoming))
