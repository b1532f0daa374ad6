"""Forest algorithms: root finding from parent pointers, and the minimum spanning forest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from hopweave.graph.edges import (
    symmetrize_edges,
    get_canonical_endpoints,
    join_vertex_attributes,
)
from hopweave.operators.relational import union_all
from hopweave.plans.snapshots import Snapshot, snapshot


def find_roots(pointers: DataFrame) -> Snapshot:
    """Return ``(id, root, hops)`` for acyclic ``(id, parent)`` rows. Roots have no row.

    Pointer jumping doubles the distance covered per iteration, so even long chains converge fast.
    """
    metrics = {"moved": count_if("moved")}
    state = snapshot(
        pointers.selectExpr("id", "parent AS root", "1L AS hops", "true AS moved"),
        **metrics,
    )
    while state.metrics["moved"]:
        updated = join_vertex_attributes(
            state.df, state, ["root", "hops"], ends=["root"]
        ).selectExpr(
            "id",
            "coalesce(root_root, root) AS root",
            "hops + coalesce(root_hops, 0) AS hops",
            "root_root IS NOT NULL AS moved",
        )
        state = state.advance(updated, **metrics)
    return state


def compute_minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the minimum spanning forest of ``(src, dst, cost)`` edges as ``(lo, hi, cost)``.

    Direction and self-loops are ignored, and parallel edges use their minimum cost. Ties are broken
    by smallest ``lo``, then ``hi``, which makes the forest unique. Each round selects every tree's
    minimum-cost outgoing link and contracts the linked trees until no links remain (Borůvka, 1926).
    """
    # Adding 0.0 normalises negative zero to zero.
    links = (
        edges.filter("src != dst")
        .groupBy(*get_canonical_endpoints())
        .agg(expr("min(cost) + 0D AS cost"))
    )
    remaining = snapshot(
        links.selectExpr("lo AS src", "hi AS dst", "struct(cost, lo, hi) AS link")
    )
    min_link = F.min("link").alias("link")
    forest_parts = [links.limit(0)]
    while remaining.rows:
        best = expr("min(struct(link, dst)) AS best")
        best_links = (
            symmetrize_edges(remaining.df)
            .groupBy("src")
            .agg(best)
            .select("src", "best.*")
        )
        # When two trees select the same link, keep one parent pointer so the other tree is a root.
        selected = snapshot(
            best_links.groupBy("link").agg(
                F.max("src").alias("id"), F.min("dst").alias("parent")
            )
        )
        forest_parts.append(selected.df.select("link.*"))
        with find_roots(selected.df) as roots:
            contracted = join_vertex_attributes(
                remaining.df, roots, ["root"]
            ).selectExpr(
                "coalesce(src_root, src) AS src",
                "coalesce(dst_root, dst) AS dst",
                "link",
            )
            deduplicated = (
                contracted.filter("src != dst")
                .groupBy(*get_canonical_endpoints())
                .agg(min_link)
            )
            remaining = remaining.advance(deduplicated.toDF("src", "dst", "link"))
    remaining.release()
    return union_all(*forest_parts)
