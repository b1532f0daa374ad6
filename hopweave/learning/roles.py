"""Vertex roles, such as broadcasters and receivers, from degree profiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, least, lit, log1p

from hopweave.functions.columns import explode_rows
from hopweave.graph.edges import get_canonical_endpoints
from hopweave.learning.kmeans import fit_centres, group_centres, nearest_centre
from hopweave.plans.snapshots import snapshot

_COUNT_COLUMNS = ["n_out", "n_in", "n_mutual"]
_FEATURE_COLUMNS = ["log_out", "log_in", "log_mutual"]


@dataclass(frozen=True)
class Roles:
    """``members`` is ``(id, role_no)``; ``centres`` has each role's size and mean profile."""

    members: DataFrame
    centres: DataFrame


def cluster_vertex_roles(edges: DataFrame, k: int = 10) -> Roles:
    """Cluster vertices by log-scaled out-degree, in-degree and reciprocal neighbour count.

    K-means runs on the distinct profiles, weighted by vertex count. It is initialised by bucketing
    on the out-degree's order of magnitude, so the result is never worse than that baseline.
    """
    features = {
        name: log1p(count) for name, count in zip(_FEATURE_COLUMNS, _COUNT_COLUMNS)
    }
    profiles = snapshot(_compute_degree_profiles(edges)).df
    weighted_profiles = profiles.groupBy(*_COUNT_COLUMNS).agg(
        F.count("*").alias("weight")
    )
    with snapshot(weighted_profiles.withColumns(features)) as points:
        degree_bucket = least(expr("IF(n_out = 0, 0, length(bin(n_out)))"), lit(k - 1))
        initial_centres = group_centres(points.df, _FEATURE_COLUMNS, degree_bucket)
        centres = fit_centres(points.df, _FEATURE_COLUMNS, k, initial_centres)
    assignments = profiles.withColumns(features)
    assignments = assignments.withColumn(
        "role_no", nearest_centre(_FEATURE_COLUMNS, centres)
    )
    means = [avg(name).alias(name) for name in _FEATURE_COLUMNS]
    return Roles(
        members=assignments.select("id", "role_no"),
        centres=assignments.groupBy("role_no").agg(
            F.count("*").alias("n_vertices"), *means
        ),
    )


def _compute_degree_profiles(edges: DataFrame) -> DataFrame:
    pair_counts = edges.groupBy(*get_canonical_endpoints()).agg(
        expr("count_if(src <= dst) AS up"), expr("count_if(src > dst) AS down")
    )
    endpoints = explode_rows(
        {"id": "lo", "leaving": "up", "entering": "down"},
        {"id": "hi", "leaving": "down", "entering": "up"},
    )
    return (
        pair_counts.select(endpoints)
        .groupBy("id")
        .agg(
            expr("sum(leaving) AS n_out"),
            expr("sum(entering) AS n_in"),
            expr("count_if(leaving > 0 AND entering > 0) AS n_mutual"),
        )
    )
