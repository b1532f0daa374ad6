"""Graph partitioning by growing clusters around seed vertices.

Labels are ``(id, centroid, depth)`` rows, where ``centroid`` is the seed that reaches the vertex in
the fewest directed hops and ``depth`` is that hop count. Ties are broken by smallest seed id, so
results are deterministic. Unassigned vertices have a null centroid rather than a sentinel, so every
64-bit value is a valid id.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull, lit, struct, when

from hopweave.graph.degrees import out_degrees
from hopweave.graph.edges import adjacency_to_edges, get_listed_ids
from hopweave.graph.traversal import Search, frontier_size_metric, leaving
from hopweave.operators.skew import JoinIndex
from hopweave.plans.layers import LayeredTable
from hopweave.plans.snapshots import Snapshot, snapshot
from hopweave.plans.stages import Stages, rows_fingerprint

SEED_COUNT = 10
MAX_DEPTH = 8

_NEAREST_SEED = Search("centroid", combine="min")


def first_seeds(
    vertices: DataFrame, k: int = SEED_COUNT, order_by: str = "pos"
) -> DataFrame:
    """Return the first ``k`` distinct non-null ids, sorted by ``order_by`` ascending."""
    first_seen = (
        vertices.filter(isnotnull("id"))
        .groupBy("id")
        .agg(F.min(order_by).alias("_first"))
    )
    return first_seen.orderBy("_first", "id").limit(k).select("id")


def select_top_degree_seeds(edges: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` sources by out-degree, breaking ties by smallest id."""
    return (
        out_degrees(edges)
        .orderBy(desc("degree"), "src")
        .limit(k)
        .selectExpr("src AS id")
    )


def seed_labels(vertices: DataFrame, seeds: DataFrame) -> DataFrame:
    """Label each seed with its own id at depth 0, and leave the other vertices unassigned."""
    return with_unassigned(
        _init_seed_centroids(seeds).withColumn("depth", lit(0)), vertices
    )


def with_unassigned(labels: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the labels plus an unassigned row for each unlabelled vertex in ``vertices``."""
    return labels.select("id", "centroid", "depth").join(
        get_listed_ids(vertices), "id", "full"
    )


def assigned_vertices(labels: DataFrame) -> DataFrame:
    """Return the labels with a non-null centroid."""
    return labels.filter(isnotnull("centroid"))


def propagate_labels(
    labels: DataFrame, edges: DataFrame, length: str | None = None
) -> DataFrame:
    """Propagate each assigned vertex's centroid along its outgoing edges, incrementing depth.

    If ``length`` names an edge column, depth increases by that column's value instead of by 1.
    """
    return _offers(leaving(assigned_vertices(labels), edges), length)


def nearest_label(candidates: DataFrame) -> DataFrame:
    """Return each vertex's assigned candidate with the smallest depth, then smallest centroid.

    Any other columns are kept and break remaining ties. A vertex without an assigned candidate
    stays unassigned.
    """
    extra_cols = [
        name for name in candidates.columns if name not in ("id", "centroid", "depth")
    ]
    best = F.min(when(isnotnull("centroid"), struct("depth", "centroid", *extra_cols)))
    fields = [f"best.{name}" for name in ("centroid", "depth", *extra_cols)]
    return candidates.groupBy("id").agg(best.alias("best")).select("id", *fields)


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """Return ``(centroid, size)``, counting assigned vertices per centroid, including the seed."""
    return assigned_vertices(labels).groupBy("centroid").agg(count("*").alias("size"))


def grow_clusters(
    edges: JoinIndex, seeds: DataFrame, max_depth: int | None
) -> Snapshot:
    """Return the labels of all vertices within ``max_depth`` hops of a seed."""
    return _NEAREST_SEED.run(_init_seed_centroids(seeds), edges, max_depth)


def iter_checkpointed_rounds(
    edges: JoinIndex, seeds: DataFrame, stages: Stages, max_depth: int | None
) -> Iterator[Snapshot]:
    """Yield the labels after seeding and after each round, checkpointing each as a separate stage.

    Checkpointed rounds are not recomputed. Once the frontier is empty, the remaining rounds reuse
    the labels without reading the edges.
    """

    def compute_next_labels() -> DataFrame:
        if state is None:
            return _NEAREST_SEED.start(_init_seed_centroids(seeds))
        return (
            _NEAREST_SEED.hop(state, edges) if state.metrics["frontier"] else state.df
        )

    state: Snapshot | None = None
    round_no = 0
    while True:
        state = stages.table(
            f"round-{round_no}", compute_next_labels, **frontier_size_metric()
        )
        yield state
        if not (
            state.metrics["frontier"] if max_depth is None else round_no < max_depth
        ):
            return
        round_no += 1


def label_by_nearest_seed(
    edges: DataFrame, seeds: DataFrame, max_depth: int | None = MAX_DEPTH
) -> Snapshot:
    """Run :func:`grow_clusters` with a temporary join index, for edges searched only once."""
    with JoinIndex(edges.select("src", "dst"), "src") as index:
        return grow_clusters(index, seeds, max_depth)


def multi_source_bfs(
    edges: DataFrame,
    seeds: DataFrame,
    max_depth: int | None = MAX_DEPTH,
    vertices: DataFrame | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Label every vertex within ``max_depth`` hops of a seed (``None`` means no limit).

    If ``vertices`` is given, unreached vertices are returned unassigned. If ``stage_dir`` is set,
    each round is checkpointed there, and later calls on the same graph resume from the checkpoints.
    """
    edges = edges.select("src", "dst")
    if stage_dir is None:
        reached = label_by_nearest_seed(edges, seeds, max_depth)
    else:
        fingerprints = {
            "edges": rows_fingerprint(edges),
            "seeds": rows_fingerprint(get_listed_ids(seeds)),
        }
        stages = Stages(edges.sparkSession, stage_dir, fingerprints)
        with JoinIndex(edges, "src") as index:
            *_, reached = iter_checkpointed_rounds(index, seeds, stages, max_depth)
    labels = reached.df.select("id", "centroid", "depth")
    return labels if vertices is None else with_unassigned(labels, vertices)


def partition_graph(
    adjacency: DataFrame,
    k: int = SEED_COUNT,
    max_depth: int | None = MAX_DEPTH,
    order_by: str = "pos",
) -> DataFrame:
    """Grow clusters from the first ``k`` vertices of adjacency lists and return their sizes."""
    seeds = first_seeds(adjacency, k, order_by)
    return cluster_sizes(
        multi_source_bfs(adjacency_to_edges(adjacency), seeds, max_depth)
    )


def relax_labels(
    labels: DataFrame,
    candidates: DataFrame,
    edges: JoinIndex,
    max_depth: float | None = None,
    length: str | None = None,
) -> Snapshot:
    """Apply the ``candidates`` that improve ``labels`` and propagate updates until convergence.

    Unlike breadth-first search, this can correct existing labels, which is required for new edges
    or edges of varying ``length``. Labels that differ from the input have ``changed`` set to true.
    """
    best = expr("min(offer) AS offer")
    initial = labels.selectExpr("id", "centroid", "depth", "false AS changed")
    with LayeredTable(initial, ["id"]) as state:
        while True:
            if max_depth is not None:
                candidates = candidates.filter(col("depth") <= max_depth)
            joined = state.beside(
                candidates.selectExpr("id", "struct(depth, centroid) AS offer"), best
            )
            improved = joined.filter(
                "centroid IS NULL OR offer < struct(depth, centroid)"
            )
            state.put(improved.selectExpr("id", "offer.*", "true AS changed"))
            if not state.latest.rows:
                return snapshot(state.current())
            candidates = _offers(
                leaving(state.latest.df, edges, state.latest.rows), length
            )


def label_by_min_cost_seed(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``(id, centroid, cost)`` by minimum-cost path. Edge ``cost`` must be positive."""
    initial = _init_seed_centroids(seeds).withColumn("depth", lit(0.0))
    with JoinIndex(edges.select("src", "dst", "cost"), "src") as index:
        labels = relax_labels(
            initial, propagate_labels(initial, edges, "cost"), index, length="cost"
        )
    return labels.df.selectExpr("id", "centroid", "depth AS cost")


def _offers(edges_with_labels: DataFrame, length: str | None) -> DataFrame:
    return edges_with_labels.selectExpr(
        "dst AS id", "centroid", f"depth + {length or 1} AS depth"
    )


def _init_seed_centroids(seeds: DataFrame) -> DataFrame:
    return get_listed_ids(seeds).selectExpr("id", "id AS centroid")
