"""Shortest paths from a set of seeds: routes, distances, ties and betweenness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, expr, get, lit, posexplode

from hopweave.functions.columns import total
from hopweave.graph.edges import get_listed_ids
from hopweave.graph.partition import MAX_DEPTH
from hopweave.graph.traversal import Search, leaving, iter_seed_batches
from hopweave.operators.relational import create_small_table, union_all
from hopweave.operators.skew import JoinIndex
from hopweave.plans.snapshots import Snapshot, snapshot

_ROUTE_SEARCH = Search(
    "route",
    combine="min",
    offer="struct(route.centroid, src AS parent, concat(route.path, ',', string(dst)) AS path)",
)
_PATH_COUNT_SEARCH = Search("n_paths", combine="sum", per=("seed",))
_TIED_SEED_SEARCH = Search("mask", combine="bit_or")


def find_shortest_paths(
    edges: DataFrame, seeds: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return each reached vertex's label, smallest ``parent`` and ``path`` from its centroid."""
    sources = get_listed_ids(seeds).selectExpr(
        "id",
        "struct(id AS centroid, bigint(NULL) AS parent, string(id) AS path) AS route",
    )
    routes = _run_search(_ROUTE_SEARCH, sources, edges, max_depth).df
    return routes.select("id", "route.centroid", "depth", "route.parent", "route.path")


def compute_seed_distances(
    edges: DataFrame, seeds: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return ``(seed, id, hops)`` for each seed and every vertex within ``max_depth`` hops of it.

    Seeds in the same batch share messages, each of which encodes a set of seeds as a bitmask.
    """
    with JoinIndex(edges.select("src", "dst"), "src") as index:
        spark = edges.sparkSession
        batches = iter_seed_batches(seeds)
        return union_all(
            *(
                _compute_batch_distances(spark, seed_ids, index, max_depth)
                for seed_ids in batches
            )
        )


def _compute_batch_distances(
    spark: SparkSession, seed_ids: list[int], edges: JoinIndex, max_depth: int
) -> DataFrame:
    """Run BFS for a seed batch. Each frontier's ``mask`` marks seeds newly reaching a vertex."""
    frontiers = [snapshot(_build_seed_masks(spark, seed_ids))]
    while frontiers[-1].rows and len(frontiers) <= max_depth:
        messages = leaving(frontiers[-1].df, edges, frontiers[-1].rows).selectExpr(
            "dst AS id", "mask AS offer"
        )
        new_seed_mask = expr("bit_or(offer) & ~coalesce(bit_or(mask), 0) AS mask")
        merged = (
            union_all(messages, *(frontier.df for frontier in frontiers))
            .groupBy("id")
            .agg(new_seed_mask)
        )
        frontiers.append(snapshot(merged.filter("mask != 0")))
    reached = union_all(
        *(
            frontier.df.withColumn("hops", lit(n))
            for n, frontier in enumerate(frontiers)
        )
    )
    by_seed = reached.select(
        "*", posexplode(_to_array_literal(seed_ids)).alias("bit", "seed")
    )
    return by_seed.filter("getbit(mask, bit) = 1").select("seed", "id", "hops")


def compute_cluster_size_bounds(
    edges: DataFrame, seeds: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return each cluster's actual size and its minimum and maximum size under any tie-breaking.

    Runs one search per seed batch, tracking each vertex's nearest seeds as a bitmask.
    """
    spark = edges.sparkSession
    batches = list(iter_seed_batches(seeds))
    with JoinIndex(edges.select("src", "dst"), "src") as index:
        batch_results = [
            _TIED_SEED_SEARCH.run(_build_seed_masks(spark, batch), index, max_depth).df
            for batch in batches
        ]
    reached = union_all(
        *(df.withColumn("group", lit(n)) for n, df in enumerate(batch_results))
    )
    vertex_window = Window.partitionBy("id")
    with_min_depth = reached.withColumn("least", F.min("depth").over(vertex_window))
    ties = with_min_depth.filter("depth = least").select(
        "group",
        "mask",
        (F.sum(bit_count("mask")).over(vertex_window) == 1).alias("alone"),
        (F.min("group").over(vertex_window) == col("group")).alias("leads"),
    )
    seed_ids = get(array(*map(_to_array_literal, batches)), "group")
    by_seed = (
        ties.groupBy(ties.columns)
        .count()
        .select("*", posexplode(seed_ids).alias("bit", "seed"))
    )
    return by_seed.groupBy(col("seed").alias("centroid")).agg(
        total("count", expr("alone AND mask = shiftleft(1L, bit)")).alias("min_size"),
        total("count", expr("leads AND (mask & -mask) = shiftleft(1L, bit)")).alias(
            "size"
        ),
        total("count", expr("getbit(mask, bit) = 1")).alias("max_size"),
    )


def _to_array_literal(seed_ids: list[int]) -> Column:
    return lit(seed_ids).cast("array<bigint>")


def _build_seed_masks(spark: SparkSession, seed_ids: list[int]) -> DataFrame:
    masks = [(seed, 1 << bit) for bit, seed in enumerate(seed_ids)]
    return create_small_table(spark, masks, "id BIGINT, mask BIGINT")


def compute_seed_betweenness(
    edges: DataFrame, seeds: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return betweenness centrality over shortest paths from the seeds as ``(id, score)``.

    Uses Brandes' (2001) algorithm: count shortest paths in a forward pass, then accumulate
    dependencies backwards one level at a time. Duplicate edges count once.
    """
    sources = get_listed_ids(seeds).selectExpr("id AS seed", "id", "1D AS n_paths")
    with (
        snapshot(edges.select("src", "dst").distinct()) as pairs,
        _run_search(_PATH_COUNT_SEARCH, sources, pairs.df, max_depth) as reached,
        JoinIndex(
            pairs.df.selectExpr("dst AS src", "src AS dst"), "src", pairs.rows
        ) as reversed_edges,
    ):
        depth = col("depth")
        deepest_level = reached.df.agg(F.max(depth)).first()[0] or 0
        levels = [
            snapshot(
                reached.df.filter(depth == deepest_level).withColumn(
                    "dependency", lit(0.0)
                )
            )
        ]
        for n in range(deepest_level - 1, 0, -1):
            levels.append(
                snapshot(
                    _accumulate_dependencies(
                        reached.df.filter(depth == n), levels[-1], reversed_edges
                    )
                )
            )
    dependencies = union_all(*(level.df for level in levels)).filter("dependency > 0")
    return dependencies.groupBy("id").agg(F.sum("dependency").alias("score"))


def _accumulate_dependencies(
    level: DataFrame, next_level: Snapshot, reversed_edges: JoinIndex
) -> DataFrame:
    contributions = next_level.df.selectExpr(
        "seed", "id", "(1 + dependency) / n_paths AS per_path"
    )
    received = (
        leaving(contributions, reversed_edges, next_level.rows)
        .groupBy("seed", col("dst").alias("id"))
        .agg(F.sum("per_path").alias("per_path"))
    )
    return level.join(received, ["seed", "id"], "left").selectExpr(
        "seed", "id", "n_paths", "n_paths * coalesce(per_path, 0) AS dependency"
    )


def _run_search(
    search: Search, sources: DataFrame, edges: DataFrame, max_depth: int
) -> Snapshot:
    with JoinIndex(edges.select("src", "dst"), "src") as index:
        return search.run(sources, index, max_depth)
