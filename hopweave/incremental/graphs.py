"""Incremental views over an append-only graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, hll_sketch_agg, when

from hopweave.graph.edges import adjacency_to_edges, filter_valid_edges
from hopweave.graph.partition import (
    MAX_DEPTH,
    SEED_COUNT,
    first_seeds,
    nearest_label,
    label_by_nearest_seed,
    propagate_labels,
    relax_labels,
)
from hopweave.incremental.views import FileSourceView
from hopweave.operators.relational import group_sum
from hopweave.operators.skew import JoinIndex
from hopweave.sources import formats
from hopweave.sources.store import Table, Transaction, merge_by_key


class EdgeCounts(FileSourceView):
    """Occurrence counts per distinct edge, split between the initial load and later updates."""

    FORMAT = formats.EDGE
    TABLES = {
        "edges": Table(
            "src BIGINT, dst BIGINT, n_start BIGINT, n_later BIGINT",
            merge_by_key("src", "dst", n_start="sum", n_later="sum"),
        )
    }

    def load(self, txn: Transaction, rows: DataFrame) -> None:
        txn.upsert(
            "edges",
            filter_valid_edges(rows).selectExpr("*", "1 AS n_start", "0 AS n_later"),
        )

    def absorb(self, txn: Transaction, rows: DataFrame) -> None:
        txn.upsert(
            "edges",
            filter_valid_edges(rows).selectExpr("*", "0 AS n_start", "1 AS n_later"),
        )

    def result(self) -> DataFrame:
        """Return ``(src, dst, n_edges, status)``, with status relative to the initial load."""
        status = (
            when(col("n_start") == 0, "inserted")
            .when(col("n_later") == 0, "unchanged")
            .otherwise("updated")
        )
        n_edges = expr("n_start + n_later AS n_edges")
        return self.table("edges").select("src", "dst", n_edges, status.alias("status"))


class DegreeDistribution(FileSourceView):
    """Out-degrees and their histogram. A source that gains edges moves between two buckets."""

    FORMAT = formats.EDGE
    TABLES = {
        "degrees": Table(
            "src BIGINT, degree BIGINT",
            merge_by_key("src", degree="sum"),
            lookup=("src",),
        ),
        "histogram": Table("degree BIGINT, n_vertices BIGINT"),
    }

    def absorb(self, txn: Transaction, rows: DataFrame) -> None:
        degree_deltas = txn.upsert(
            "degrees", filter_valid_edges(rows).selectExpr("src", "1 AS degree")
        ).df
        bucket_deltas = (
            txn.read("degrees", matching=degree_deltas.select("src"))
            .join(degree_deltas.withColumnRenamed("degree", "gain"), "src")
            .selectExpr(
                "stack(2, degree, 1, degree - gain, -1) AS (degree, n_vertices)"
            )
        )
        histogram = group_sum(
            txn.read("histogram").union(bucket_deltas), ["degree"], "n_vertices"
        )
        txn.replace("histogram", histogram.filter("n_vertices > 0"))

    def result(self) -> DataFrame:
        """Return ``(degree, n_vertices)`` for each non-empty bucket of the current histogram."""
        return self.table("histogram")

    def shift_since(self, version: int) -> DataFrame:
        """Return ``(degree, n_before, n_after)``, comparing ``version`` with the latest version."""
        before = (
            self.store.version(version).read("histogram").toDF("degree", "n_before")
        )
        return before.join(
            self.result().toDF("degree", "n_after"), "degree", "full"
        ).fillna(0)


class TargetSketches(FileSourceView):
    """Each source's edge count and a HyperLogLog sketch of its targets (up to about 4 KB)."""

    LG_K = 13
    FORMAT = formats.EDGE
    TABLES = {
        "sketches": Table(
            "src BIGINT, n_edges BIGINT, sketch BINARY",
            merge_by_key("src", n_edges="sum", sketch="hll_union_agg"),
        )
    }

    def absorb(self, txn: Transaction, rows: DataFrame) -> None:
        sketches = (
            filter_valid_edges(rows)
            .groupBy("src")
            .agg(
                count("*").alias("n_edges"),
                hll_sketch_agg("dst", self.LG_K).alias("sketch"),
            )
        )
        txn.append("sketches", sketches)

    def result(self) -> DataFrame:
        """Return ``(src, n_edges, n_targets)``; ``n_targets`` has about 1% standard error."""
        estimate = "least(hll_sketch_estimate(sketch), n_edges) AS n_targets"
        return self.table("sketches").selectExpr("src", "n_edges", estimate)


class PartitionLabels(FileSourceView):
    """Nearest-seed labels, updated as edges are added. Only improved labels are propagated."""

    FORMAT = formats.ADJACENCY
    TABLES = {
        "edges": Table("src BIGINT, dst BIGINT"),
        "labels": Table("id BIGINT, centroid BIGINT, depth INT", nearest_label),
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        k: int = SEED_COUNT,
        max_depth: int = MAX_DEPTH,
    ) -> None:
        """``k`` and ``max_depth`` apply to the initial load and are fixed from then on."""
        super().__init__(spark, root)
        self._k = k
        self._max_depth = max_depth

    def load(self, txn: Transaction, rows: DataFrame) -> None:
        """Label the graph, using the first vertices of the adjacency input as permanent seeds."""
        txn.notes["max_depth"] = self._max_depth
        edges = txn.append("edges", adjacency_to_edges(rows)).df
        with label_by_nearest_seed(
            edges, first_seeds(rows, self._k), self._max_depth
        ) as labels:
            txn.replace("labels", labels.df)

    def absorb(self, txn: Transaction, rows: DataFrame) -> None:
        if "max_depth" not in txn.notes:
            raise ValueError(
                "start the labels, which fixes the seeds, before adding edges"
            )
        labels = txn.read("labels")
        candidates = propagate_labels(
            labels, txn.append("edges", adjacency_to_edges(rows)).df
        )
        with (
            JoinIndex(txn.read("edges"), "src", txn.max_rows("edges")) as index,
            relax_labels(labels, candidates, index, txn.notes["max_depth"]) as relaxed,
        ):
            txn.append("labels", relaxed.df.filter("changed"))

    def result(self) -> DataFrame:
        """Return ``(id, centroid, depth)`` for every reached vertex."""
        return self.table("labels")

    def moves_since(self, version: int) -> DataFrame:
        """Return the current labels with ``old_centroid`` and ``old_depth`` from ``version``."""
        before = (
            self.store.version(version)
            .read("labels")
            .toDF("id", "old_centroid", "old_depth")
        )
        return self.result().join(before, "id", "left")
