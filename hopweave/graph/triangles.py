"""Triangle counting on the undirected simple graph.

Every link is oriented towards its higher-degree endpoint. This bounds each out-degree by
sqrt(2E), even for hubs, and each triangle is found exactly once by intersecting two adjacency
lists. Neighbour pairs are never enumerated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from hopweave.functions.columns import explode_rows, total
from hopweave.graph.edges import (
    deduplicate_links,
    get_canonical_endpoints,
    count_neighbours,
    join_vertex_attributes,
)
from hopweave.plans.sizing import task_count
from hopweave.plans.snapshots import Snapshot, snapshot

# Approximate number of wedges in the first sample.
_INITIAL_SAMPLE_SIZE = 50_000

# Number of standard errors that must fit within the error tolerance before sampling stops.
_CONFIDENCE = 4


class _OrientedGraph:
    """Vertex ``degrees`` and adjacency lists of each vertex's ``higher``-degree neighbours."""

    def __init__(self, edges: DataFrame) -> None:
        self.spark = edges.sparkSession
        with snapshot(deduplicate_links(edges)) as links:
            wedge_count = total(expr("degree * (degree - 1) DIV 2"))
            self.degrees = snapshot(count_neighbours(links.df), wedges=wedge_count)
            is_forward = "(src_degree <= dst_degree)"
            oriented = join_vertex_attributes(
                links.df.filter("src != dst"), self.degrees, ["degree"]
            ).selectExpr(
                f"IF({is_forward}, src, dst) AS id",
                f"IF({is_forward}, dst, src) AS other",
            )
            adjacency = snapshot(
                oriented.groupBy("id").agg(
                    sort_array(collect_list("other")).alias("higher")
                ),
                wedges=total(expr("bigint(size(higher)) * (size(higher) - 1) DIV 2")),
            )
        self.wedges = adjacency.metrics["wedges"]
        # Whether the lists can be broadcast depends on their element count, not their row count.
        self.lists = Snapshot(adjacency.df, rows=links.rows)

    def common_neighbours(self) -> DataFrame:
        """Return ``(src, dst, common)``: each link and its shared higher-degree neighbours."""
        n_partitions = task_count(self.spark, self.wedges + self.lists.rows)
        links = self.lists.df.repartition(n_partitions, "id").selectExpr(
            "id AS src", "explode(higher) AS dst", "higher"
        )
        return join_vertex_attributes(
            links, self.lists, ["higher"], ends=["dst"]
        ).selectExpr(
            "src",
            "dst",
            "coalesce(array_intersect(higher, dst_higher), array()) AS common",
        )

    def closed_wedges(self, stride: int) -> int:
        """Sample one in every ``stride`` wedges by index, and count those that form triangles."""
        adjacency = self.lists.df.repartition(
            task_count(self.spark, self.wedges / stride), "id"
        )
        adjacency = adjacency.selectExpr(
            "*", "bigint(size(higher)) AS n", "n * (n - 1) DIV 2 AS wedges"
        )
        starts = explode(sequence(lit(0), col("wedges") - 1, lit(stride)))
        sampled = (
            adjacency.filter("wedges > 0")
            .withColumn("start", starts)
            .withColumn(
                "pick", col("start") + pmod(xxhash64("id", "start"), lit(stride))
            )
            .filter("pick < wedges")
        )
        # Treat each list as circular: wedge w pairs index w mod n with the one 1 + w div n ahead.
        endpoints = sampled.selectExpr(
            "higher[int(pick % n)] AS src",
            "higher[int((pick + 1 + pick DIV n) % n)] AS dst",
        )
        links = self.lists.df.selectExpr("id AS src", "explode(higher) AS dst").select(
            get_canonical_endpoints()
        )
        closed = (
            endpoints.groupBy(*get_canonical_endpoints())
            .count()
            .join(links, ["lo", "hi"], "left_semi")
        )
        return closed.select(total("count")).first()[0]


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return each vertex's neighbour count, triangle count and local clustering coefficient."""
    graph = _OrientedGraph(edges)
    triangle_vertices = graph.common_neighbours().selectExpr(
        "size(common) AS n_common",
        "posexplode(concat(array(src, dst), common)) AS (place, id)",
    )
    counts = triangle_vertices.groupBy("id").agg(
        expr("sum(IF(place < 2, n_common, 1)) AS found")
    )
    return graph.degrees.df.join(counts, "id", "left").selectExpr(
        "id",
        "degree AS n_neighbours",
        "coalesce(found, 0) AS n_triangles",
        "coalesce(try_divide(2D * found, double(degree) * (degree - 1)), 0D) AS clustering",
    )


def compute_neighbour_overlap(edges: DataFrame) -> DataFrame:
    """Return the common neighbour count and Jaccard similarity for each link ``(lo, hi)``."""
    graph = _OrientedGraph(edges)
    # Position 0 is the link itself; each later position closes a triangle with two more links.
    triangle_vertices = graph.common_neighbours().selectExpr(
        "src",
        "dst",
        "size(common) AS n",
        "posexplode(concat(array(dst), common)) AS (place, apex)",
    )
    triangle_edges = triangle_vertices.select(
        explode_rows(
            {"src": "src", "dst": "apex", "found": expr("IF(place = 0, n, 1)")},
            {"src": "dst", "dst": "apex", "found": lit(1)},
        )
    )
    counts = (
        triangle_edges.filter("src != dst")
        .groupBy(*get_canonical_endpoints())
        .agg(F.sum("found").alias("n_common"))
    )
    return join_vertex_attributes(
        snapshot(counts).df, graph.degrees, ["degree"], ends=["lo", "hi"]
    ).selectExpr(
        "lo",
        "hi",
        "n_common",
        "n_common / (lo_degree + hi_degree - n_common) AS jaccard",
    )


def estimate_triangle_count(
    edges: DataFrame, relative_error: float = 0.1, absolute_error: float = 100
) -> DataFrame:
    """Return one row with the exact wedge count, estimated triangle count and transitivity.

    The wedge sampling rate increases until the margin of error is within the larger of the two
    tolerances. The rate is capped at one in two, where the default tolerances still cover three
    standard errors even in the worst case, a graph with a thousand triangles.
    """

    def is_sample_sufficient(stride: int, n_triangles: int) -> bool:
        margin = (
            _CONFIDENCE * math.sqrt(n_triangles * stride) + _CONFIDENCE**2 / 2 * stride
        )
        return stride <= 2 or margin <= max(
            relative_error * n_triangles, absolute_error
        )

    graph = _OrientedGraph(edges)
    stride = max(2, graph.wedges // _INITIAL_SAMPLE_SIZE)
    while not is_sample_sufficient(
        stride, stride * (n_closed := graph.closed_wedges(stride))
    ):
        estimate, stride = stride * n_closed, max(2, stride // 2)
        while not is_sample_sufficient(stride, estimate):
            stride = max(2, stride * 3 // 4)
    counts = graph.spark.range(1).select(
        lit(graph.degrees.metrics["wedges"]).cast("bigint").alias("n_wedges"),
        lit(n_closed * stride).cast("bigint").alias("n_triangles"),
    )
    return counts.withColumn(
        "transitivity", expr("try_divide(3D * n_triangles, n_wedges)")
    )
