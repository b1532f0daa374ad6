"""Reports on a graph partition. ``labels`` contains only the vertices that were reached."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from hopweave.functions.columns import explode_rows, total
from hopweave.graph.degrees import degree_histogram, out_degrees
from hopweave.graph.edges import join_vertex_attributes
from hopweave.plans.snapshots import Snapshot


def compute_partition_quality(edges: DataFrame, labels: Snapshot) -> DataFrame:
    """Compute each cluster's size, balance, radius, and internal and cut edge counts."""
    cluster_edges = (
        join_vertex_attributes(edges, labels, ["centroid"])
        .groupBy("src_centroid", "dst_centroid")
        .count()
    )
    is_internal = F.expr("src_centroid <=> dst_centroid")
    is_outgoing = col("leaving")
    endpoints = explode_rows(
        {"centroid": "src_centroid", "leaving": lit(True)},
        {"centroid": "dst_centroid", "leaving": lit(False)},
    )
    count_exprs = {
        "n_inside": total("count", is_internal & is_outgoing),
        "n_leaving": total("count", ~is_internal & is_outgoing),
        "n_entering": total("count", ~is_internal & ~is_outgoing),
    }
    edge_counts = cluster_edges.select("*", endpoints).groupBy("centroid")
    edge_counts = edge_counts.agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )

    n_clusters = labels.df.filter("depth = 0").select(count("*")).scalar()
    clusters = labels.df.groupBy("centroid").agg(
        count("*").alias("size"), F.max("depth").alias("radius")
    )
    return (
        clusters.join(edge_counts, "centroid", "left")
        .fillna(0, list(count_exprs))
        .select(
            "centroid",
            "size",
            (col("size") / (labels.rows / n_clusters)).alias("balance"),
            "radius",
            *count_exprs,
            F.expr("try_divide(n_leaving, n_inside + n_leaving) AS cut_share"),
        )
    )


def build_cluster_graph(edges: DataFrame, labels: Snapshot) -> DataFrame:
    """Count the edges and the distinct source and target vertices for each pair of clusters.

    Unreached vertices form an additional cluster with a null centroid.
    """
    endpoints = explode_rows(
        {"id": "src", "leaving": lit(True)}, {"id": "dst", "leaving": lit(False)}
    )
    group_keys = ["src_centroid", "dst_centroid"]
    is_outgoing = col("leaving")
    return (
        join_vertex_attributes(edges, labels, ["centroid"])
        .select(*group_keys, endpoints)
        .groupBy(*group_keys, "leaving", "id")
        .count()
        .groupBy(*group_keys)
        .agg(
            total("count", is_outgoing).alias("n_edges"),
            count_if(is_outgoing).alias("n_sources"),
            count_if(~is_outgoing).alias("n_targets"),
        )
    )


def compute_cluster_degree_distribution(
    edges: DataFrame, labels: Snapshot
) -> DataFrame:
    """Compute the out-degree histogram for each cluster and for the unreached vertices."""
    degrees = out_degrees(edges).withColumnRenamed("src", "id")
    return degree_histogram(degrees.join(labels.df, "id", "left"), by=["centroid"])


def compute_cluster_overlap(labels: DataFrame, other_labels: DataFrame) -> DataFrame:
    """Compare two graph partitions, returning ``(centroid, other_centroid, n_vertices, jaccard)``.

    There is one row per pair of overlapping clusters. Vertices reached by only one partition are
    treated as a cluster with a null centroid in the other.
    """
    joined = labels.select("id", "centroid").join(
        other_labels.selectExpr("id", "centroid AS other_centroid"), "id", "full"
    )
    n_shared = col("n_vertices")
    size, other_size = (
        F.sum(n_shared).over(Window.partitionBy(c)) for c in joined.columns[1:]
    )
    counts = joined.groupBy("centroid", "other_centroid").agg(
        count("*").alias("n_vertices")
    )
    return counts.withColumn("jaccard", n_shared / (size + other_size - n_shared))


def find_ghost_vertices(edges: DataFrame, labels: Snapshot) -> DataFrame:
    """Return ``(shard, id, home)`` for the external vertices that each cluster's edges point to."""
    return (
        join_vertex_attributes(edges, labels, ["centroid"])
        .filter("src_centroid IS NOT NULL AND NOT src_centroid <=> dst_centroid")
        .selectExpr("src_centroid AS shard", "dst AS id", "dst_centroid AS home")
        .distinct()
    )
