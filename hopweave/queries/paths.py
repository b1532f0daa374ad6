"""Path queries limited to eight hops from the first ten vertices of ``adjacency_lists``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopweave.graph import pagerank, paths
from hopweave.plans.stages import save_stage
from hopweave.queries import inputs, sql

SHORTEST_PATHS_SQL = f"""
WITH RECURSIVE {sql.LABELLED_GRAPH},
parents AS (
  SELECT dst AS child, min(src) AS via
  FROM arcs JOIN labelled s ON s.id = src JOIN labelled d ON d.id = dst
  WHERE s.centroid = d.centroid AND s.depth + 1 = d.depth GROUP BY dst),
routes(id, parent, path) AS (
  SELECT id, CAST(NULL AS BIGINT), CAST(id AS VARCHAR) FROM seeds
  UNION ALL
  SELECT child, via, path || ',' || child FROM routes JOIN parents ON via = id)
SELECT id, centroid, depth, parent, path FROM labelled JOIN routes USING (id)"""


def bfs_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assigned vertex's cluster label and a shortest path from its centroid."""
    return paths.find_shortest_paths(*inputs.read_seeded_graph(spark, data_dir))


SEED_DISTANCES_SQL = f"""
WITH RECURSIVE {sql.LABELLED_GRAPH}
SELECT centroid AS seed, id, min(depth) AS hops FROM labelled_walks GROUP BY centroid, id"""


def seed_distances(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the landmark distance table: hop counts from each seed to every vertex it reaches."""
    distances = paths.compute_seed_distances(*inputs.read_seeded_graph(spark, data_dir))
    return save_stage(
        distances, f"{inputs.resolve_work_folder(spark, work_dir)}/distances"
    )


SIZE_BOUNDS_SQL = f"""
WITH nearest AS (
  SELECT * FROM ({SEED_DISTANCES_SQL}) QUALIFY hops = min(hops) OVER (PARTITION BY id)),
ties AS (
  SELECT seed, count(*) OVER (PARTITION BY id) AS n, min(seed) OVER (PARTITION BY id) AS winner
  FROM nearest)
SELECT seed AS centroid, count(*) FILTER (n = 1) AS min_size,
       count(*) FILTER (seed = winner) AS size, count(*) AS max_size
FROM ties GROUP BY seed"""


def partition_size_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's size and its lower and upper bounds under any tie-breaking rule."""
    return paths.compute_cluster_size_bounds(*inputs.read_seeded_graph(spark, data_dir))


def seed_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's betweenness centrality over shortest paths from the seeds."""
    return paths.compute_seed_betweenness(*inputs.read_seeded_graph(spark, data_dir))


SEEDED_PAGERANK_SQL = f"""
WITH RECURSIVE {sql.SEEDED_GRAPH},
shares AS (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM arcs),
scores(step, seed, id, score) AS (
  SELECT 0, id, id, CAST(1 AS DOUBLE) FROM seeds
  UNION ALL
  SELECT step + 1, seed, target, sum(amount)
  FROM (SELECT step, seed, unnest([coalesce(dst, seed), seed]) AS target,
               unnest([0.85, 0.15]) * score * coalesce(share, 1) AS amount
        FROM scores LEFT JOIN shares ON src = id WHERE step < 8)
  GROUP BY step, seed, target)
SELECT seed, id, score FROM scores WHERE step = 8"""


def seeded_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank per seed and vertex as a soft cluster assignment."""
    return pagerank.personalized_pagerank(*inputs.read_seeded_graph(spark, data_dir))
