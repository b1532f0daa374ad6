"""Graph partitioning queries, including intermediate steps and cluster reports.

Unless stated otherwise, the graph is ``adjacency_lists``, the seeds are its first ten
vertices and clusters extend at most eight hops from their seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from hopweave.graph import balancing, clusters, partition, seeding
from hopweave.graph.edges import (
    adjacency_to_edges,
    get_all_adjacency_ids,
    get_vertex_ids,
)
from hopweave.jobs.conversions import export_shards
from hopweave.matrix.cells import to_cost_graph
from hopweave.plans.snapshots import Snapshot, snapshot
from hopweave.plans.stages import save_stage
from hopweave.queries import inputs, sql
from hopweave.sources.tables import read_table

SEEDS_SQL = f"WITH {sql.SEEDED_GRAPH} SELECT id FROM seeds"


def first_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten distinct vertices in input order."""
    return partition.first_seeds(inputs.adjacency(spark, data_dir))


SEED_LABELS_SQL = f"""
WITH {sql.SEEDED_GRAPH}
SELECT DISTINCT listed.id, seeds.id AS centroid, IF(seeds.id IS NULL, NULL, 0) AS depth
FROM listed LEFT JOIN seeds ON seeds.id = listed.id"""


def seed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial labels, with only the seeds assigned to a cluster."""
    adjacency = inputs.adjacency(spark, data_dir)
    return partition.seed_labels(adjacency, partition.first_seeds(adjacency))


LABELS_SQL = f"""
WITH RECURSIVE {sql.LABELLED_GRAPH}
SELECT id, centroid, depth FROM labelled FULL JOIN (SELECT DISTINCT id FROM listed) USING (id)"""


def multi_source_bfs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save each vertex's nearest seed and hop count, leaving unreached vertices unassigned."""
    return save_stage(
        _all_labels(spark, data_dir),
        f"{inputs.resolve_work_folder(spark, work_dir)}/labels",
    )


ASSIGNED_LABELS_SQL = f"WITH RECURSIVE {sql.LABELLED_GRAPH} SELECT * FROM labelled"


def assigned_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of vertices that are assigned to a cluster."""
    return partition.assigned_vertices(_all_labels(spark, data_dir))


CANDIDATE_LABELS_SQL = f"""
WITH RECURSIVE {sql.LABELLED_GRAPH}
SELECT dst AS id, centroid, depth + 1 AS depth FROM labelled JOIN arcs ON src = id"""


def propagate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidate labels by propagating the final labels one more hop."""
    edges, labels = _labelled_graph(spark, data_dir)
    return partition.propagate_labels(labels.df, edges)


NEXT_LABELS_SQL = f"""
SELECT * FROM (({LABELS_SQL}) UNION ALL ({CANDIDATE_LABELS_SQL}))
QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth NULLS LAST, centroid) = 1"""


def nearest_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate one more hop and keep each vertex's lowest-depth current or candidate label."""
    labels = _all_labels(spark, data_dir)
    edges = adjacency_to_edges(inputs.adjacency(spark, data_dir))
    return partition.nearest_label(
        labels.unionByName(partition.propagate_labels(labels, edges))
    )


CLUSTER_SIZES_SQL = f"""
WITH RECURSIVE {sql.LABELLED_GRAPH}
SELECT centroid, count(*) AS size FROM labelled GROUP BY centroid"""


def partition_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the graph and return the cluster sizes."""
    return partition.partition_graph(inputs.adjacency(spark, data_dir))


HUB_CLUSTER_SIZES_SQL = f"""
WITH RECURSIVE {sql.SEEDED_GRAPH}, {sql.LABELLED_BY_HUB}
SELECT centroid, count(*) AS size FROM by_hub GROUP BY centroid"""


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes of eight-hop clusters seeded from the top ten vertices by out-degree."""
    edges = adjacency_to_edges(inputs.adjacency(spark, data_dir))
    hubs = partition.select_top_degree_seeds(edges, partition.SEED_COUNT)
    return partition.cluster_sizes(partition.multi_source_bfs(edges, hubs))


PARTITION_QUALITY_SQL = f"""
WITH RECURSIVE {sql.LABELLED_ARCS},
sizes AS (SELECT centroid, count(*) AS size, max(depth) AS radius FROM labelled GROUP BY centroid)
SELECT centroid, size, size / avg(size) OVER () AS balance, radius,
       count(src) FILTER (src_centroid = dst_centroid) AS n_inside,
       count(src) FILTER (dst_centroid IS DISTINCT FROM centroid) AS n_leaving,
       count(src) FILTER (src_centroid IS DISTINCT FROM centroid) AS n_entering,
       n_leaving / nullif(n_inside + n_leaving, 0) AS cut_share
FROM sizes LEFT JOIN labelled_arcs ON centroid IN (src_centroid, dst_centroid)
GROUP BY centroid, size, radius"""


def partition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's size, balance, radius and edge-cut metrics."""
    return clusters.compute_partition_quality(*_labelled_graph(spark, data_dir))


CLUSTER_GRAPH_SQL = f"""
WITH RECURSIVE {sql.LABELLED_ARCS}
SELECT src_centroid, dst_centroid, count(*) AS n_edges,
       count(DISTINCT src) AS n_sources, count(DISTINCT dst) AS n_targets
FROM labelled_arcs GROUP BY src_centroid, dst_centroid"""


def partition_cluster_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cluster-level graph, weighted by edge count."""
    return clusters.build_cluster_graph(*_labelled_graph(spark, data_dir))


CLUSTER_DEGREES_SQL = f"""
WITH RECURSIVE {sql.LABELLED_ARCS}
SELECT centroid, degree, count(*) AS n_vertices
FROM (SELECT src, src_centroid AS centroid, count(*) AS degree FROM labelled_arcs GROUP BY ALL)
GROUP BY centroid, degree"""


def cluster_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree distribution of each cluster."""
    return clusters.compute_cluster_degree_distribution(
        *_labelled_graph(spark, data_dir)
    )


SHARDS_SQL = f"""
WITH RECURSIVE {sql.LABELLED_ARCS}
SELECT centroid AS shard, id, false AS is_ghost, centroid AS home, count(dst) AS n_edges
FROM labelled LEFT JOIN arcs ON src = id GROUP BY centroid, id
UNION
SELECT src_centroid, dst, true, dst_centroid, 0 FROM labelled_arcs
WHERE src_centroid IS NOT NULL AND src_centroid IS DISTINCT FROM dst_centroid"""


def partition_shards(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one directory per cluster and return each shard's local and ghost vertices."""
    _, labels = _labelled_graph(spark, data_dir)
    output_dir = f"{inputs.resolve_work_folder(spark, work_dir)}/shards"
    return export_shards(inputs.adjacency(spark, data_dir), labels, output_dir)


CLUSTER_OVERLAP_SQL = f"""
WITH RECURSIVE {sql.LABELLED_GRAPH}, {sql.LABELLED_BY_HUB}
SELECT a.centroid, b.centroid AS other_centroid, count(*) AS n_vertices,
       count(*) / (sum(count(*)) OVER (PARTITION BY a.centroid)
                   + sum(count(*)) OVER (PARTITION BY b.centroid) - count(*)) AS jaccard
FROM labelled a FULL JOIN by_hub b USING (id) GROUP BY a.centroid, b.centroid"""


def partition_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure seed sensitivity by comparing clusters from the default and ten top-degree seeds."""
    edges, seeds = inputs.read_seeded_graph(spark, data_dir)
    hubs = partition.select_top_degree_seeds(edges, partition.SEED_COUNT)
    return clusters.compute_cluster_overlap(
        *(partition.multi_source_bfs(edges, s) for s in (seeds, hubs))
    )


def partition_from_hubs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Partition ``graph_edges`` from 100 top-degree seeds; count vertices by cluster and depth."""
    edges = inputs.edges(spark, data_dir)
    labels = partition.multi_source_bfs(
        edges, partition.select_top_degree_seeds(edges, 100), max_depth=None
    )
    saved_labels = save_stage(
        labels, f"{inputs.resolve_work_folder(spark, work_dir)}/labels"
    )
    return saved_labels.groupBy("centroid", "depth").agg(count("*").alias("n_vertices"))


def partition_recentred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster sizes over three iterations of recentring on the best-connected members."""
    return seeding.recentre_clusters(*inputs.read_seeded_graph(spark, data_dir))


def farthest_first_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten landmark vertices by farthest-first traversal."""
    return seeding.select_farthest_first_seeds(
        adjacency_to_edges(inputs.adjacency(spark, data_dir))
    )


def balanced_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the graph into ten clusters of nearly equal size with a small edge cut."""
    adjacency = inputs.adjacency(spark, data_dir)
    return balancing.compute_balanced_partition(
        adjacency_to_edges(adjacency), get_all_adjacency_ids(adjacency)
    )


def weighted_nearest_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vertex to its minimum-cost seed, treating ``matrix_n`` values as edge costs.

    The seeds are the ten smallest vertex IDs.
    """
    with snapshot(to_cost_graph(read_table(spark, data_dir, "matrix_n"))) as edges:
        seeds = partition.first_seeds(get_vertex_ids(edges.df), order_by="id")
        return partition.label_by_min_cost_seed(edges.df, seeds)


def _labelled_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Snapshot]:
    edges, seeds = inputs.read_seeded_graph(spark, data_dir)
    return edges, partition.label_by_nearest_seed(edges, seeds)


def _all_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    edges, seeds = inputs.read_seeded_graph(spark, data_dir)
    return partition.multi_source_bfs(
        edges, seeds, vertices=inputs.adjacency(spark, data_dir)
    )
