"""Breadth-first search that propagates one value along shortest paths.

The state is a table of visited vertices: ``id``, the value and ``depth``. Each hop sends messages
from the frontier only, combines them in one aggregation and writes only the new vertices.
The edges are held in a :class:`JoinIndex` and are shuffled at most once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from hopweave.graph.edges import get_listed_ids
from hopweave.operators.relational import union_all
from hopweave.operators.skew import JoinIndex, lookup_join
from hopweave.plans.layers import LayeredTable
from hopweave.plans.snapshots import Snapshot, snapshot

# Batch size for searches that use one bit or column per seed. A positive long has 63 bits.
SEEDS_PER_BATCH = 63


def iter_seed_batches(seeds: DataFrame) -> Iterator[list[int]]:
    """Yield ascending seed ids in batches to search together. Always yields at least one batch."""
    remaining = get_listed_ids(seeds)
    while True:
        ids = [row.id for row in remaining.orderBy("id").take(SEEDS_PER_BATCH + 1)]
        yield ids[:SEEDS_PER_BATCH]
        if len(ids) <= SEEDS_PER_BATCH:
            return
        remaining = get_listed_ids(seeds).filter(col("id") >= ids[-1])


def frontier_size_metric() -> dict[str, Column]:
    """Return the metric that counts frontier vertices, used to detect convergence."""
    return {"frontier": expr("count_if(fresh)")}


def leaving(
    vertices: DataFrame, edges: DataFrame | JoinIndex, n_vertices: int | None = None
) -> DataFrame:
    """Return the out-edges of ``vertices``, each joined with its source vertex's columns."""
    sources = vertices.withColumnRenamed("id", "src")
    if isinstance(edges, JoinIndex):
        return edges.join(sources, n_vertices)
    return lookup_join(edges, sources, "src", table_rows=n_vertices)


def get_frontier_out_edges(state: Snapshot, edges: JoinIndex) -> DataFrame:
    """Return the frontier's out-edges. ``state`` must include :func:`frontier_size_metric`."""
    return leaving(state.df.filter("fresh"), edges, state.metrics["frontier"])


@dataclass(frozen=True)
class Search:
    """A breadth-first search, defined by the value it propagates and how messages are combined."""

    value: str
    """The column to propagate."""
    combine: str
    """The name of the SQL aggregate that combines the messages a vertex receives in one hop."""
    offer: str | None = None
    """SQL expression for the message sent along edge ``(src, dst)``; defaults to the value."""
    per: tuple[str, ...] = ()
    """Key columns that identify independent searches."""

    def run(
        self, seeds: DataFrame, edges: JoinIndex, max_depth: int | None
    ) -> Snapshot:
        """Return the state after ``max_depth`` hops, or once the frontier is empty."""
        with LayeredTable(self.start(seeds).drop("fresh"), [*self.per, "id"]) as state:
            depth = 0
            while state.latest.rows and (max_depth is None or depth < max_depth):
                candidates = state.beside(
                    self._offers(leaving(state.latest.df, edges, state.latest.rows)),
                    expr(f"{self.combine}(offer) AS offer"),
                    expr("min(hops) AS hops"),
                )
                updates = {self.value: col("offer"), "depth": col("hops")}
                state.put(candidates.filter("depth IS NULL").withColumns(updates))
                depth += 1
            return snapshot(state.current())

    def start(self, seeds: DataFrame) -> DataFrame:
        """Return the initial state at depth 0, where ``fresh`` marks the frontier."""
        return seeds.selectExpr(
            *self.per, "id", self.value, "0 AS depth", "true AS fresh"
        )

    def hop(self, state: Snapshot, edges: JoinIndex) -> DataFrame:
        """Advance a state from :meth:`start` or a previous hop by one hop.

        Returns the full state, for jobs that keep the result of every iteration.
        """
        messages = self._offers(get_frontier_out_edges(state, edges)).withColumnRenamed(
            "hops", "depth"
        )
        return (
            union_all(state.df, messages)
            .groupBy(*self.per, "id")
            .agg(
                expr(
                    f"coalesce(min({self.value}), {self.combine}(offer)) AS {self.value}"
                ),
                expr("min(depth) AS depth"),
                expr(f"min({self.value}) IS NULL AS fresh"),
            )
        )

    def _offers(self, out_edges: DataFrame) -> DataFrame:
        message_expr = f"{self.offer or self.value} AS offer"
        return out_edges.selectExpr(
            *self.per, "dst AS id", "depth + 1 AS hops", message_expr
        )
