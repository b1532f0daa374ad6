"""Global and personalised PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hopweave.functions.columns import explode_rows, total
from hopweave.functions.vectors import literal, names, sums
from hopweave.graph.edges import (
    build_self_loops,
    compute_transition_probabilities,
    get_vertex_ids,
)
from hopweave.graph.traversal import leaving, iter_seed_batches
from hopweave.operators.relational import group_sum, create_small_table, union_all
from hopweave.operators.skew import JoinIndex
from hopweave.plans.snapshots import snapshot

DAMPING = 0.85


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = DAMPING
) -> DataFrame:
    """Return ``(id, score)`` after a fixed number of power iterations. Scores sum to 1.

    Duplicate edges add weight, and a dangling vertex spreads its score evenly over all vertices.
    """
    with snapshot(get_vertex_ids(edges)) as vertices:
        # Zero-weight self-loops keep vertices with no incoming edges in the result.
        self_loops = build_self_loops(vertices.df).withColumn("share", lit(0.0))
        transitions = snapshot(
            compute_transition_probabilities(edges).unionByName(self_loops)
        )
        state = snapshot(
            vertices.df.withColumn("inflow", lit(0.0)), inflow=total("inflow")
        )

    def compute_scores() -> DataFrame:
        # Redistribute the residual mass from teleports and dangling vertices uniformly.
        base_score = (1 - state.metrics["inflow"]) / max(state.rows, 1)
        return state.df.select("id", (col("inflow") + base_score).alias("score"))

    inflow = (damping * F.sum(col("score") * col("share"))).alias("inflow")
    with transitions, JoinIndex(transitions.df, "src", transitions.rows) as index:
        for _ in range(iterations):
            received = (
                leaving(compute_scores(), index)
                .groupBy(col("dst").alias("id"))
                .agg(inflow)
            )
            state = state.advance(received, inflow=total("inflow"))
    return compute_scores()


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, iterations: int = 8, damping: float = DAMPING
) -> DataFrame:
    """Return personalised PageRank scores for each seed as ``(seed, id, score)``.

    Teleports and dangling vertices return their mass to the seed. Only vertices within
    ``iterations`` hops of a seed have a row. Seeds are processed in batches with one column per
    seed, so each edge carries a single message per batch.
    """
    spark = edges.sparkSession
    batches = iter_seed_batches(seeds)
    with snapshot(compute_transition_probabilities(edges)) as transitions, JoinIndex(
        transitions.df, "src"
    ) as index:
        return union_all(
            *(
                _compute_batch_pagerank(spark, seed_ids, index, iterations, damping)
                for seed_ids in batches
            )
        )


def _compute_batch_pagerank(
    spark: SparkSession,
    seed_ids: list[int],
    transitions: JoinIndex,
    iterations: int,
    damping: float,
) -> DataFrame:
    if not seed_ids:
        return create_small_table(spark, [], "seed BIGINT, id BIGINT, score DOUBLE")
    columns = names("p", len(seed_ids))

    def build_restart_scores(inflow_totals: dict[str, float]) -> DataFrame:
        rows = [
            (
                seed,
                *(
                    1 - inflow_totals[seed_col] if column == seed_col else None
                    for column in columns
                ),
            )
            for seed, seed_col in zip(seed_ids, columns)
        ]
        return create_small_table(
            spark, rows, ", ".join(["id BIGINT", *(f"{c} DOUBLE" for c in columns)])
        )

    inflow = sums(columns, weight=f"{literal(damping)} * share")
    state = snapshot(build_restart_scores(dict.fromkeys(columns, 0.0)))
    scores = state.df
    for _ in range(iterations):
        messages = leaving(
            scores, transitions, (state.rows + len(seed_ids)) * len(seed_ids)
        )
        received = messages.groupBy(col("dst").alias("id")).agg(*inflow)
        state = state.advance(received, **{column: total(column) for column in columns})
        scores = state.df.unionByName(build_restart_scores(state.metrics))
    per_seed = (
        {"seed": lit(s).cast("bigint"), "score": c} for s, c in zip(seed_ids, columns)
    )
    return group_sum(
        scores.select("id", explode_rows(*per_seed)).dropna(), ["seed", "id"], "score"
    )
