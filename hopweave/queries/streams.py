"""Streaming jobs, backfilled from the dataset.

Each table is replayed in several batches. The job stops after each batch and resumes from its
checkpoint for the next, as it would under a scheduler.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from hopweave.graph.partition import multi_source_bfs
from hopweave.incremental.graphs import DegreeDistribution
from hopweave.incremental.matrices import MatrixProduct, union_factors
from hopweave.incremental.records import KeyMeans
from hopweave.incremental.views import IncrementalView
from hopweave.plans.stages import save_stage
from hopweave.queries import inputs, sql
from hopweave.sources.tables import read_table
from hopweave.streaming.feeds import follow, follow_files
from hopweave.streaming.graphs import (
    ClusterTraffic,
    GraphGrowth,
    MutualEdges,
    TopSources,
)
from hopweave.streaming.records import EmployeeJoin, HourlyMeans
from hopweave.streaming.replay import Replay, run_replays

STREAMED_MEANS_SQL = f"""
WITH {sql.PARSED_MEASUREMENTS}
SELECT key_id, count(*) AS n_values, avg(val) AS mean FROM parsed_measurements GROUP BY key_id"""


def stream_mean_per_key(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally compute the mean per key as measurement files arrive in a folder."""
    work_path = inputs.resolve_work_folder(spark, work_dir)
    lines = read_table(spark, data_dir, "measurement_lines")
    replay = Replay(lines, f"{work_path}/replay", col("line_id"), as_text=True)
    view = KeyMeans(spark, f"{work_path}/means")
    run_replays([replay], partial(follow_files, view, replay.inbox))
    return view.result().withColumn("key_id", col("key_id").cast("int"))


HOURLY_MEANS_SQL = f"""
WITH {sql.VALID_MEASUREMENTS}
SELECT key_id, to_timestamp(floor(epoch(taken_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_values, avg(val) AS mean
FROM readings WHERE abs(epoch_us(taken_at) - epoch_us(loaded_at)) <= 7200000000 GROUP BY ALL"""


def stream_hourly_means(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute hourly means per key, quarantining late and future-dated rows."""
    work_path = inputs.resolve_work_folder(spark, work_dir)
    replay = _replay_in_load_order(spark, data_dir, work_path, "measurements")
    return _backfill(HourlyMeans(spark, f"{work_path}/hourly_means"), replay)


STREAMED_STAFF_SQL = (
    "SELECT dno, ename, dname FROM employees JOIN departments USING (dno)"
)


def stream_employee_join(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join streamed employees to their department names, quarantining unmatched rows."""
    work_path = inputs.resolve_work_folder(spark, work_dir)
    employees, departments = inputs.staff(spark, data_dir)
    view = EmployeeJoin(spark, f"{work_path}/staff", departments)
    return _backfill(view, Replay(employees, f"{work_path}/replay"))


STREAMED_PRODUCT_SQL = f"WITH {sql.PRODUCT} SELECT i, j, v FROM product"


def stream_matrix_product(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally compute the matrix product as entries of both factors stream in."""
    work_path = inputs.resolve_work_folder(spark, work_dir)
    m, n = inputs.read_factors(spark, data_dir)
    left = Replay(m, f"{work_path}/replay_m")
    right = Replay(n, f"{work_path}/replay_n")
    view = MatrixProduct(spark, f"{work_path}/product")
    run_replays(
        [left, right],
        partial(follow, view, union_factors(left.stream(), right.stream())),
    )
    return view.result()


STREAMED_DEGREES_SQL = f"""
WITH {sql.DEGREES} SELECT degree, count(*) AS n_vertices FROM degrees GROUP BY degree"""


def stream_degree_distribution(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally compute the out-degree distribution as edges stream in."""
    work_path = inputs.resolve_work_folder(spark, work_dir)
    view = DegreeDistribution(spark, f"{work_path}/degrees")
    return _backfill(
        view, _replay_in_load_order(spark, data_dir, work_path, "graph_edges")
    )


GRAPH_GROWTH_SQL = f"""
WITH {sql.TIMED_EDGES},
sightings AS (
  SELECT 'edge' AS kind, seen_on FROM timed
  UNION ALL SELECT 'pair', min(seen_on) FROM timed GROUP BY src, dst
  UNION ALL SELECT 'vertex', min(seen_on)
            FROM (SELECT unnest([src, dst]) AS id, seen_on FROM timed) GROUP BY id)
SELECT seen_on, count(*) FILTER (kind = 'edge') AS n_edges,
       count(*) FILTER (kind = 'pair') AS n_new_pairs,
       count(*) FILTER (kind = 'vertex') AS n_new_vertices
FROM sightings GROUP BY seen_on"""


def stream_graph_growth(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count new streamed edges and vertices per day, correcting for late-arriving rows."""
    work_path = inputs.resolve_work_folder(spark, work_dir)
    view = GraphGrowth(spark, f"{work_path}/growth")
    return _backfill(
        view, _replay_in_load_order(spark, data_dir, work_path, "graph_edges")
    )


TOP_SOURCES_SQL = f"""
WITH {sql.TIMED_EDGES},
windowed AS (
  SELECT src, to_timestamp((floor(epoch(seen_at) / 21600) - unnest(range(4))) * 21600) AS start
  FROM timed)
SELECT start AS window_start,
       CAST(row_number() OVER (PARTITION BY start ORDER BY count(*) DESC, src) AS INT) AS place,
       src, count(*) AS degree
FROM windowed GROUP BY start, src QUALIFY place <= 10"""


def stream_top_sources(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the top ten sources by edge count in one-day windows that slide by six hours."""
    work_path = inputs.resolve_work_folder(spark, work_dir)
    view = TopSources(spark, f"{work_path}/top_sources")
    return _backfill(
        view, _replay_in_load_order(spark, data_dir, work_path, "graph_edges")
    )


RECIPROCATED_EDGES_SQL = f"""
WITH {sql.TIMED_EDGES}
SELECT a.src, a.dst, a.seen_at, min(b.seen_at) AS answered_at
FROM timed a JOIN timed b ON b.src = a.dst AND b.dst = a.src
WHERE a.src != a.dst AND b.seen_at BETWEEN a.seen_at AND a.seen_at + INTERVAL 1 HOUR GROUP BY ALL"""


def stream_mutual_edges(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the streamed edges that are followed by their reverse edge within an hour."""
    work_path = inputs.resolve_work_folder(spark, work_dir)
    view = MutualEdges(spark, f"{work_path}/mutual_edges")
    return _backfill(
        view, _replay_in_load_order(spark, data_dir, work_path, "graph_edges")
    )


CLUSTER_TRAFFIC_SQL = f"""
WITH RECURSIVE {sql.LABELLED_GRAPH}, {sql.TIMED_EDGES}
SELECT seen_on, s.centroid, count(*) AS n_edges,
       count(*) FILTER (s.centroid = d.centroid) AS n_inside,
       count(*) FILTER (s.centroid != d.centroid) AS n_crossing
FROM timed LEFT JOIN labelled s ON s.id = src LEFT JOIN labelled d ON d.id = dst GROUP BY ALL"""


def stream_cluster_traffic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count streamed intra-cluster edges per day, using clusters from the adjacency lists."""
    work_path = inputs.resolve_work_folder(spark, work_dir)
    labels = save_stage(
        multi_source_bfs(*inputs.read_seeded_graph(spark, data_dir)),
        f"{work_path}/labels",
    )
    view = ClusterTraffic(spark, f"{work_path}/traffic", labels)
    return _backfill(
        view, _replay_in_load_order(spark, data_dir, work_path, "graph_edges")
    )


def _replay_in_load_order(
    spark: SparkSession, data_dir: str, work_path: str, table: str
) -> Replay:
    return Replay(
        read_table(spark, data_dir, table),
        f"{work_path}/replay",
        unix_seconds("loaded_at"),
    )


def _backfill(view: IncrementalView, replay: Replay) -> DataFrame:
    run_replays([replay], partial(follow, view, replay.stream()))
    return view.result()
