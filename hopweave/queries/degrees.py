"""Vertex degree queries over ``graph_edges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopweave.graph import degrees, sketches
from hopweave.graph.edges import adjacency_to_edges
from hopweave.incremental.graphs import TargetSketches
from hopweave.queries import inputs, sql
from hopweave.sources.readers import read_edges
from hopweave.sources.writers import to_delimited_lines, write_lines

OUT_DEGREES_SQL = f"WITH {sql.DEGREES} SELECT src, degree FROM degrees"


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree of each source vertex."""
    return degrees.out_degrees(inputs.edges(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {sql.DEGREES} SELECT degree, count(*) AS n_vertices FROM degrees GROUP BY degree"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices by out-degree."""
    return degrees.degree_distribution(inputs.edges(spark, data_dir))


ADJACENCY_HISTOGRAM_SQL = f"""
WITH {sql.SEEDED_GRAPH}
SELECT degree, count(*) AS n_vertices
FROM (SELECT count(*) AS degree FROM arcs GROUP BY src) GROUP BY degree"""


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree histogram of ``adjacency_lists``."""
    edges_df = adjacency_to_edges(inputs.adjacency(spark, data_dir))
    return degrees.degree_histogram(degrees.out_degrees(edges_df))


VERTEX_DEGREES_SQL = f"""
WITH {sql.EDGES},
outs AS (
  SELECT src AS id, count(*) AS n, count(DISTINCT dst) AS others,
         count(*) FILTER (src = dst) AS loops
  FROM edges GROUP BY src),
ins AS (SELECT dst AS id, count(*) AS n, count(DISTINCT src) AS others FROM edges GROUP BY dst)
SELECT id, coalesce(outs.n, 0) AS out_degree, coalesce(ins.n, 0) AS in_degree,
       coalesce(outs.others, 0) AS n_targets, coalesce(ins.others, 0) AS n_sources,
       coalesce(loops, 0) AS n_self_loops
FROM outs FULL JOIN ins USING (id)"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's out-degree and in-degree, with and without duplicate edges."""
    return degrees.compute_vertex_degrees(inputs.edges(spark, data_dir))


_DIRECTED_DEGREES = f"""
directed AS (
  SELECT id, unnest(['out', 'in', 'total']) AS direction,
         unnest([out_degree, in_degree, out_degree + in_degree]) AS degree
  FROM ({VERTEX_DEGREES_SQL}))"""

DEGREE_TAILS_SQL = f"""
WITH {_DIRECTED_DEGREES}
SELECT DISTINCT direction, degree, count(*) OVER (PARTITION BY direction, degree) AS n_vertices,
       count(*) OVER tail AS n_at_least,
       sum(degree) OVER tail / sum(degree) OVER (PARTITION BY direction) AS edge_share
FROM directed WINDOW tail AS (PARTITION BY direction ORDER BY degree DESC)"""


def degree_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-, in- and total-degree distributions with their cumulative tails."""
    return degrees.compute_degree_tails(inputs.edges(spark, data_dir))


TOP_DEGREES_SQL = f"""
WITH {sql.EDGES}, {_DIRECTED_DEGREES}
SELECT direction,
       CAST(row_number() OVER (PARTITION BY direction ORDER BY degree DESC, id) AS INT) AS place,
       id, degree, degree / (SELECT count(*) FROM edges) AS edge_share
FROM directed WHERE direction != 'total' AND degree > 0 QUALIFY place <= 100"""


def top_degree_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 vertices by out-degree and the top 100 by in-degree."""
    return degrees.get_top_degree_vertices(inputs.edges(spark, data_dir))


NEIGHBOUR_DEGREES_SQL = f"""
WITH {sql.DEGREES}
SELECT own.degree, count(DISTINCT e.src) AS n_vertices,
       CAST(sum(coalesce(far.degree, 0)) AS BIGINT) AS n_two_step_walks,
       avg(coalesce(far.degree, 0)) AS mean_target_degree
FROM edges e JOIN degrees own ON own.src = e.src LEFT JOIN degrees far ON far.src = e.dst
GROUP BY own.degree"""


def neighbour_degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean target out-degree per source out-degree, to show degree assortativity."""
    return degrees.compute_neighbour_degree_profile(inputs.edges(spark, data_dir))


POWER_LAW_FIT_SQL = f"""
WITH {sql.DEGREES},
tails AS (
  SELECT cutoff, degree, count(*) OVER tail AS n_tail,
         1 + count(*) OVER tail / sum(ln(degree / (cutoff - 0.5))) OVER tail AS alpha,
         cume_dist() OVER (PARTITION BY cutoff ORDER BY degree DESC) AS observed
  FROM (SELECT degree, unnest([2, 4, 8, 16, 32, 64]) AS cutoff FROM degrees)
  WHERE degree >= cutoff WINDOW tail AS (PARTITION BY cutoff))
SELECT cutoff, n_tail, max(alpha) AS alpha,
       max(abs(observed - pow((degree - 0.5) / (cutoff - 0.5), 1 - alpha))) AS fit_gap
FROM tails GROUP BY cutoff, n_tail"""


def degree_power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to the tail of the out-degree distribution at each of six cutoffs."""
    return degrees.fit_power_law(degree_distribution(spark, data_dir))


def approx_distinct_neighbours(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct targets per source using stored, incrementally updatable sketches."""
    view = TargetSketches(
        spark, f"{inputs.resolve_work_folder(spark, work_dir)}/sketches"
    )
    view.start(inputs.edges(spark, data_dir))
    return view.result()


HEAVY_SOURCES_SQL = f"""
WITH {sql.DEGREES} SELECT * FROM degrees WHERE 2000 * degree >= (SELECT count(*) FROM edges)"""


def approx_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter sources (at least 0.05% of all edges) without computing every degree."""
    return sketches.find_heavy_hitter_sources(inputs.edges(spark, data_dir))


def approx_degree_distribution(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the out-degree tail from a 10% sample of sources, saving their edges as text."""
    path = f"{inputs.resolve_work_folder(spark, work_dir)}/sampled_edges"
    write_lines(
        to_delimited_lines(sketches.sample_sources(inputs.edges(spark, data_dir))), path
    )
    return sketches.compute_degree_tail_fractions(read_edges(spark, path))
