"""Data quality reports on raw graph data, to review before relying on a job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from hopweave.functions.columns import explode_rows, total
from hopweave.graph.degrees import compute_vertex_degrees
from hopweave.graph.edges import adjacency_to_edges
from hopweave.operators.relational import union_all


def summarize_graph(raw_edges: DataFrame) -> DataFrame:
    """Return a one-row profile of raw ``(src, dst)`` rows, including nulls, in a single scan."""
    src, dst = col("src"), col("dst")
    is_valid = src.isNotNull() & dst.isNotNull()
    links = raw_edges.groupBy(
        when(is_valid, least(src, dst)).alias("lo"),
        when(is_valid, greatest(src, dst)).alias("hi"),
    ).agg(
        count_if(~is_valid | (src <= dst)).alias("up"),
        count_if(src > dst).alias("down"),
    )
    # Each endpoint counts its outgoing rows. Invalid rows are counted under the null id.
    endpoints = links.select(
        (col("lo") == col("hi")).alias("is_loop"),
        explode_rows(
            {"id": "lo", "leaving": "up", "entering": "down"},
            {"id": "hi", "leaving": "down", "entering": "up"},
        ),
    )
    vertex_stats = endpoints.groupBy("id").agg(
        F.sum("leaving").alias("rows"),
        total("leaving", col("is_loop")).alias("loops"),
        expr("count_if(leaving > 0) AS targets"),
        expr("count_if(leaving > 0 AND NOT is_loop) AS other_targets"),
        expr("count_if(leaving > 0 AND entering > 0) AS answered"),
    )
    is_vertex = isnotnull("id")
    return vertex_stats.agg(
        total("rows", ~is_vertex).alias("n_unusable"),
        total("rows", is_vertex).alias("n_edges"),
        count("id").alias("n_vertices"),
        total("targets", is_vertex).alias("n_pairs"),
        total("loops").alias("n_self_loops"),
        count_if(col("rows") == 0).alias("n_dead_ends"),
        try_divide(F.sum("answered"), F.sum("other_targets")).alias("reciprocity"),
    )


def audit_adjacency(adjacency: DataFrame) -> DataFrame:
    """Report vertices that are unlisted, listed with conflicting neighbours, repeated or isolated.

    A vertex's rows are consistent if and only if their smallest neighbour set is as large as the
    union of all their sets. This avoids shuffling or comparing the adjacency lists.
    """
    n_distinct_neighbours = array_size(array_distinct(array_compact("adjacent")))
    set_sizes = adjacency.filter(isnotnull("id")).select(
        "id", coalesce(n_distinct_neighbours, lit(0)).alias("set_size")
    )
    degrees = compute_vertex_degrees(adjacency_to_edges(adjacency)).select(
        "id", "n_targets", "in_degree"
    )
    vertex_stats = (
        union_all(set_sizes, degrees)
        .groupBy("id")
        .agg(
            count("set_size").alias("n_rows"),
            F.min("set_size").alias("smallest_set"),
            total("n_targets").alias("n_targets"),
            total("in_degree").alias("n_mentions"),
        )
    )
    finding = (
        when(col("n_rows") == 0, "unlisted")
        .when(col("smallest_set") < col("n_targets"), "conflicting")
        .when(col("n_rows") > 1, "repeated")
        .when(col("n_targets") + col("n_mentions") == 0, "isolated")
    )
    report = vertex_stats.select("id", finding.alias("finding"), "n_rows", "n_mentions")
    return report.filter(isnotnull("finding"))
