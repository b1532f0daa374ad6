"""Link prediction with a degree-corrected block model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sequence,
    unix_seconds,
)

from hopweave.functions.columns import explode_rows
from hopweave.graph.communities import propagate_communities
from hopweave.graph.edges import (
    get_canonical_endpoints,
    get_vertex_ids,
    join_vertex_attributes,
    symmetrize_with_direction,
)
from hopweave.graph.triangles import compute_neighbour_overlap
from hopweave.operators.ranking import add_row_numbers, top_per_group
from hopweave.operators.relational import union_all
from hopweave.operators.skew import lookup_join, split_hot_keys
from hopweave.plans.sizing import is_broadcastable, min_rows_per_task, task_count
from hopweave.plans.snapshots import Snapshot, snapshot
from hopweave.sources.models import load_model, save_model

# Long ranges of candidates are split into chunks of this size before repartitioning.
_RUN_CHUNK_SIZE = 10_000


@dataclass(frozen=True)
class LinkPredictionModel:
    """Scores a missing edge by its expected count in the near future.

    A source gains edges in proportion to its out-degree, at the rate ``growth``. New edges stay in
    its community at that community's observed rate, and pick targets by popularity. An edge whose
    reverse exists has the reciprocation rate, ``answer_rate``, added to its score.
    """

    pairs: Snapshot
    vertices: Snapshot
    growth: float
    answer_rate: float

    @classmethod
    def fit(cls, events: DataFrame, lpa_iterations: int = 4) -> LinkPredictionModel:
        """Fit a model to ``(src, dst, seen_at)`` rows. Self-loops and nulls are ignored.

        Communities come from ``lpa_iterations`` rounds of label propagation; more make them larger.
        """
        valid_events = events.filter("src != dst AND seen_at IS NOT NULL")
        first_seen = valid_events.groupBy("src", "dst").agg(
            F.min(unix_seconds("seen_at")).alias("since")
        )
        edges = snapshot(first_seen, start=F.min("since"), end=F.max("since"))
        vertices = _compute_vertex_parameters(
            edges.df.select("src", "dst"), lpa_iterations
        )
        return cls(edges, vertices, *_estimate_rates(edges))

    def suggest(self, k: int = 10) -> DataFrame:
        """Return each source's top ``k`` new targets as ``(src, place, dst, score)``.

        This is the exact top ``k`` over all vertices. Scores rise with popularity, so it is enough
        to score unreciprocated edges and the most popular vertices of the community and the graph,
        over-fetching beyond ``k`` to allow for the source's existing targets.
        Candidates include their target's parameters and are shuffled once, by source.
        """
        links = symmetrize_with_direction(self.pairs.df)
        reverse_edges = join_vertex_attributes(
            links.filter("NOT forward"), self.vertices, ["community", "pull"], ["dst"]
        )
        local_top = self._popular(
            "local_rank", "first_rank", f"least(n_inside + {k:d} + 1, size)"
        )
        global_top = self._popular(
            "rank", "0L", f"least(n_out + {k:d} + 1, {self.vertices.rows})"
        )
        combined = union_all(
            links.filter("forward"), reverse_edges, local_top, global_top
        )
        salting, _ = split_hot_keys(links, "src", 2 * self.pairs.rows)
        partition_keys = ["src", *salting.columns]
        partitioned = salting.scatter(combined, by="dst").repartition(*partition_keys)
        candidates = partitioned.groupBy(*partition_keys, "dst").agg(
            expr("count_if(forward) AS is_known"),
            expr("count_if(NOT forward) AS is_answer"),
            expr("max(dst_community) AS dst_community"),
            expr("max(dst_pull) AS dst_pull"),
        )
        src_cols = [
            f"{name} AS src_{name}" for name in ("community", "n_out", "stay", "mass")
        ]
        sources = self.vertices.df.filter("n_out > 0").selectExpr(
            "id AS src", *src_cols
        )
        new_edges = candidates.filter("is_known = 0 AND src != dst")
        enriched = new_edges.join(salting.replicate(sources), partition_keys)
        scored = enriched.select(*partition_keys, "dst", self._score().alias("score"))
        order_by = [desc("score"), "dst"]
        top_k = top_per_group(scored, partition_keys, order_by, k)
        if salting.columns:
            top_k = top_per_group(top_k, ["src"], order_by, k)
        return top_k.select("src", "place", "dst", "score")

    def save(self, path: str, replace: bool = False) -> None:
        """Save the model to ``path``."""
        save_model(vars(self), path, replace)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinkPredictionModel:
        """Load a saved model from ``path``."""
        return cls(**load_model(spark, path))

    def _score(self) -> Column:
        total_mass = max(self.pairs.rows + self.vertices.rows, 1)
        community_term = expr(
            "IF(src_community = dst_community, src_stay / src_mass, 0)"
        )
        probability = col("dst_pull") * (
            community_term + (1 - col("src_stay")) / total_mass
        )
        return self.growth * col("src_n_out") * probability + self.answer_rate * col(
            "is_answer"
        )

    def _popular(self, rank_col: str, start_expr: str, count_expr: str) -> DataFrame:
        """Pair each source with ``count_expr`` vertices by ``rank_col``, from ``start_expr`` on."""
        ranges = self.vertices.df.filter("n_out > 0").selectExpr(
            "id AS src",
            f"{start_expr} AS low",
            f"{start_expr} + {count_expr} - 1 AS high",
        )
        chunks = ranges.withColumn(
            "low", explode(sequence("low", "high", lit(_RUN_CHUNK_SIZE)))
        )
        num_partitions = task_count(
            ranges.sparkSession, self.pairs.rows + 10 * self.vertices.rows
        )
        candidates = chunks.repartition(num_partitions, "src", "low").selectExpr(
            "src",
            f"explode(sequence(low, least(high, low + {_RUN_CHUNK_SIZE - 1}))) AS {rank_col}",
        )
        targets = self.vertices.df.selectExpr(
            rank_col, "id AS dst", "community AS dst_community", "pull AS dst_pull"
        )
        if rank_col != "rank" or is_broadcastable(
            ranges.sparkSession, self.vertices.rows
        ):
            return lookup_join(
                candidates, targets, rank_col, table_rows=self.vertices.rows
            ).drop(rank_col)
        # Broadcast the top-ranked vertices; only high-degree sources need the rest.
        cutoff = min_rows_per_task(ranges.sparkSession)
        splits = (col(rank_col) < cutoff, cutoff), (
            col(rank_col) >= cutoff,
            self.vertices.rows,
        )
        joined_dfs = [
            lookup_join(
                candidates.filter(predicate),
                targets.filter(predicate),
                rank_col,
                table_rows=num_rows,
            )
            for predicate, num_rows in splits
        ]
        return union_all(*joined_dfs).drop(rank_col)


def _estimate_rates(edges: Snapshot) -> tuple[float, float]:
    """Estimate growth and reciprocation rates from the last third of the time span vs. the rest."""
    start = edges.metrics["start"] or 0
    end = edges.metrics["end"] or 0
    is_early = col("since") <= start + (end - start) * 2 // 3
    pair_counts = edges.df.groupBy(*get_canonical_endpoints()).agg(
        count_if(is_early).alias("early"), count_if(~is_early).alias("late")
    )
    n_early, n_late, n_one_way, n_reciprocated = pair_counts.selectExpr(
        "coalesce(sum(early), 0)",
        "coalesce(sum(late), 0)",
        "count_if(early = 1)",
        "count_if(early = 1 AND late = 1)",
    ).first()
    return (n_late + 1) / (n_early + 1), n_reciprocated / (n_one_way + 1)


def _compute_vertex_parameters(edges: DataFrame, lpa_iterations: int) -> Snapshot:
    """Compute each vertex's community, degrees, popularity ranks and community-level aggregates."""
    with _detect_communities(edges, lpa_iterations) as communities:
        labelled = join_vertex_attributes(edges, communities, ["community"])
        endpoints = labelled.select(
            expr("src_community = dst_community AS inside"),
            explode_rows(
                {"id": "src", "community": "src_community", "leaving": lit(True)},
                {"id": "dst", "community": "dst_community", "leaving": lit(False)},
            ),
        )
        degrees = snapshot(
            endpoints.groupBy("id", "community").agg(
                expr("count_if(leaving) AS n_out"),
                expr("count_if(leaving AND inside) AS n_inside"),
                expr("count_if(NOT leaving) + 1 AS pull"),
                expr("-count_if(NOT leaving) AS obscurity"),
            )
        )
    with degrees:
        ranked = add_row_numbers(degrees.df, ["obscurity", "id"], "rank")
        ranked = add_row_numbers(ranked, ["community", "rank"], "local_rank").drop(
            "obscurity"
        )
    community_stats = ranked.groupBy("community").agg(
        expr("count(*) AS size"),
        expr("min(local_rank) AS first_rank"),
        expr("sum(pull) AS mass"),
        expr("sum(n_inside) / (sum(n_out) + 1) AS stay"),
    )
    return snapshot(
        lookup_join(ranked, community_stats, "community", table_rows=degrees.rows)
    )


def _detect_communities(edges: DataFrame, iterations: int) -> Snapshot:
    """Run label propagation, weighted by Jaccard similarity so hubs don't merge all communities."""
    weighted_edges = compute_neighbour_overlap(edges).selectExpr(
        "lo AS src", "hi AS dst", "1 + int(1000 * jaccard) AS weight"
    )
    return propagate_communities(weighted_edges, get_vertex_ids(edges), iterations)
