"""Graph structure queries over ``graph_edges`` and ``adjacency_lists``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopweave.graph import (
    audits,
    communities,
    components,
    cores,
    modularity,
    similarity,
    sketches,
    triangles,
)
from hopweave.graph import pagerank as ranks
from hopweave.graph.edges import (
    adjacency_to_edges,
    get_all_adjacency_ids,
    to_undirected_links,
)
from hopweave.jobs.conversions import export_adjacency, export_transition_matrix
from hopweave.plans.stages import save_stage
from hopweave.queries import inputs, sql
from hopweave.sources.tables import read_table

GRAPH_SUMMARY_SQL = f"""
WITH {sql.NEIGHBOURS}, pairs AS (SELECT DISTINCT src, dst FROM edges)
SELECT (SELECT count(*) FROM graph_edges) - count(*) AS n_unusable, count(*) AS n_edges,
       (SELECT count(*) FROM vertices) AS n_vertices, (SELECT count(*) FROM pairs) AS n_pairs,
       count(*) FILTER (src = dst) AS n_self_loops,
       (SELECT count(*) FROM vertices) - count(DISTINCT src) AS n_dead_ends,
       (SELECT avg(CAST(back.src IS NOT NULL AS INT))
        FROM pairs p LEFT JOIN pairs back ON back.src = p.dst AND back.dst = p.src
        WHERE p.src != p.dst) AS reciprocity
FROM edges"""


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size, invalid rows, duplicates, self-loops, sinks and reciprocity in one row."""
    return audits.summarize_graph(read_table(spark, data_dir, "graph_edges"))


ADJACENCY_AUDIT_SQL = f"""
WITH {sql.SEEDED_GRAPH},
listings AS (
  SELECT id, count(*) AS n_rows,
         count(DISTINCT list_sort(list_distinct(coalesce(adjacent, [])))) AS n_sets
  FROM listed GROUP BY id),
mentions AS (SELECT dst AS id, count(*) AS n_mentions FROM arcs GROUP BY dst)
SELECT id, CASE WHEN n_rows IS NULL THEN 'unlisted' WHEN n_sets > 1 THEN 'conflicting'
                WHEN n_rows > 1 THEN 'repeated'
                WHEN n_mentions IS NULL AND id NOT IN (SELECT src FROM arcs) THEN 'isolated'
           END AS finding,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_mentions, 0) AS n_mentions
FROM listings FULL JOIN mentions USING (id) WHERE finding IS NOT NULL"""


def adjacency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vertices that are isolated or have missing, conflicting or duplicate adjacency rows."""
    return audits.audit_adjacency(inputs.adjacency(spark, data_dir))


ADJACENCY_LINES_SQL = f"""
WITH {sql.NEIGHBOURS},
pieces AS (
  SELECT src AS id, dst, (row_number() OVER (PARTITION BY src ORDER BY dst) - 1) // 1000 AS piece
  FROM edges)
SELECT id, CAST(coalesce(piece, 0) AS INT) AS piece,
       concat_ws(',', id, string_agg(dst, ',' ORDER BY dst)) AS line
FROM vertices LEFT JOIN pieces USING (id) GROUP BY id, piece"""


def edges_to_adjacency(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the edges as adjacency list files for the partition job."""
    output_path = f"{inputs.resolve_work_folder(spark, work_dir)}/adjacency"
    return export_adjacency(inputs.edges(spark, data_dir), output_path)


TRANSITION_MATRIX_SQL = f"""
WITH {sql.NEIGHBOURS},
numbers AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS number FROM vertices)
SELECT src, dst, s.number AS i, d.number AS j, count(*) / sum(count(*)) OVER (PARTITION BY src) AS v
FROM edges JOIN numbers s ON s.id = src JOIN numbers d ON d.id = dst GROUP BY src, dst, i, j"""


def graph_to_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign contiguous vertex indices and write the transition matrix for the multiply job."""
    folder = inputs.resolve_work_folder(spark, work_dir)
    edges_df = inputs.edges(spark, data_dir)
    return export_transition_matrix(
        edges_df, f"{folder}/vertex_numbers", f"{folder}/matrix"
    )


UNDIRECTED_LINKS_SQL = f"""
WITH {sql.EDGES}
SELECT least(src, dst) AS lo, greatest(src, dst) AS hi,
       count(*) FILTER (src < dst) AS n_forward, count(*) FILTER (src > dst) AS n_backward
FROM edges WHERE src != dst GROUP BY lo, hi"""


def undirected_simple_graph(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the simple undirected graph with the edge count for each direction."""
    links_df = to_undirected_links(inputs.edges(spark, data_dir))
    return save_stage(links_df, f"{inputs.resolve_work_folder(spark, work_dir)}/links")


_OVERLAPS = f"""{sql.NEIGHBOURS},
sizes AS (SELECT id, count(b) AS n FROM vertices LEFT JOIN neighbours ON a = id GROUP BY id),
closed AS (
  SELECT x.a, x.b, count(*) AS n_common
  FROM neighbours x JOIN neighbours y ON y.a = x.a JOIN neighbours z ON z.a = x.b AND z.b = y.b
  GROUP BY x.a, x.b)"""

TRIANGLE_COUNTS_SQL = f"""
WITH {_OVERLAPS}
SELECT id, n AS n_neighbours, CAST(coalesce(sum(n_common), 0) // 2 AS BIGINT) AS n_triangles,
       IF(n < 2, 0, coalesce(sum(n_common), 0) / (n * (n - 1))) AS clustering
FROM sizes LEFT JOIN closed ON a = id GROUP BY id, n"""


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's triangle count and local clustering coefficient."""
    return triangles.count_triangles(inputs.edges(spark, data_dir))


NEIGHBOUR_OVERLAP_SQL = f"""
WITH {_OVERLAPS}
SELECT a AS lo, b AS hi, coalesce(n_common, 0) AS n_common,
       coalesce(n_common / (x.n + y.n - n_common), 0) AS jaccard
FROM neighbours LEFT JOIN closed USING (a, b) JOIN sizes x ON x.id = a JOIN sizes y ON y.id = b
WHERE a < b"""


def edge_neighbour_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute neighbour overlap per edge to distinguish intra-community edges from bridges."""
    return triangles.compute_neighbour_overlap(inputs.edges(spark, data_dir))


def approx_triangle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the total triangle count and the global clustering coefficient."""
    return triangles.estimate_triangle_count(inputs.edges(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vertex's connected component, ignoring edge direction."""
    return components.find_connected_components(inputs.edges(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vertex's strongly connected component."""
    return components.find_strongly_connected_components(inputs.edges(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's core number (k-core decomposition)."""
    return cores.compute_core_numbers(inputs.edges(spark, data_dir))


PAGERANK_SQL = f"""
WITH RECURSIVE {sql.NEIGHBOURS},
shares AS (
  SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share, 0 AS stuck FROM edges
  UNION ALL SELECT id, id, 0, CAST(id NOT IN (SELECT src FROM edges) AS INT) FROM vertices),
scores(step, id, score) AS (
  SELECT 0, id, 1 / count(*) OVER () FROM vertices
  UNION ALL
  SELECT step + 1, dst,
         (0.15 + 0.85 * sum(sum(score * stuck)) OVER ()) / count(*) OVER ()
           + 0.85 * sum(score * share)
  FROM scores JOIN shares ON src = id WHERE step < 20 GROUP BY step, dst)
SELECT id, score FROM scores WHERE step = 20"""


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's PageRank using 20 iterations."""
    return ranks.pagerank(inputs.edges(spark, data_dir))


LABEL_PROPAGATION_SQL = f"""
WITH RECURSIVE {sql.NEIGHBOURS},
voters AS (SELECT a, b FROM neighbours UNION ALL SELECT id, id FROM vertices),
choices(step, id, community) AS (
  SELECT 0, id, id FROM vertices
  UNION ALL
  SELECT step + 1, b, first(community ORDER BY votes DESC, community)
  FROM (SELECT step, b, community, count(*) AS votes
        FROM choices JOIN voters ON a = id WHERE step < 8 GROUP BY ALL)
  GROUP BY step, b)
SELECT id, community, count(*) OVER (PARTITION BY community) AS size FROM choices WHERE step = 8"""


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities using eight iterations of label propagation."""
    return communities.label_propagation(inputs.edges(spark, data_dir))


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities by Louvain modularity optimization, with no preset community count."""
    return modularity.detect_louvain_communities(inputs.edges(spark, data_dir))


def approx_hop_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertex pairs in ``adjacency_lists`` within 0 to 8 hops."""
    df = inputs.adjacency(spark, data_dir)
    return sketches.estimate_hop_plot(adjacency_to_edges(df), get_all_adjacency_ids(df))


def approx_similar_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vertex pairs in ``adjacency_lists`` with nearly identical out-neighbour sets."""
    return similarity.find_similar_vertices(
        adjacency_to_edges(inputs.adjacency(spark, data_dir))
    )
