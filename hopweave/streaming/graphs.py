"""Incremental views over a stream of edges ``(src, dst, seen_at)``.

The views accept arbitrarily late data, so their state has no watermark and is never evicted. It is
therefore stored in Parquet tables, and each batch rewrites only the affected keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    unix_micros,
    when,
    xxhash64,
)

from hopweave.functions.columns import (
    MICROS_PER_HOUR,
    get_period_number,
    get_period_start,
    total,
    to_utc_date,
)
from hopweave.graph.edges import get_canonical_endpoints, join_vertex_attributes
from hopweave.incremental.views import IncrementalView
from hopweave.operators.ranking import top_per_group
from hopweave.operators.relational import group_sum, union_all
from hopweave.operators.skew import lookup_join
from hopweave.plans.parallel import run_concurrently
from hopweave.plans.snapshots import Snapshot
from hopweave.sources.store import Table, Transaction, merge_by_key

# A key lookup reads the keys twice more, so it only beats a scan above this stored-to-batch ratio.
_LOOKUP_RATIO = 10


def _timed_edges(df: DataFrame) -> DataFrame:
    return df.select("src", "dst", "seen_at").dropna()


def _time_range_metrics(column: str) -> dict[str, Column]:
    """Return metrics for a batch's time range, used to skip Parquet files outside that range."""
    return {"first": F.min(column), "last": F.max(column)}


class GraphGrowth(IncrementalView):
    """Counts of edges, new pairs and new vertices per UTC day."""

    TABLES = {
        "pairs": Table(
            "src BIGINT, dst BIGINT, first_seen TIMESTAMP",
            merge_by_key("src", "dst", first_seen="min"),
            lookup=("src", "dst"),
        ),
        "vertices": Table(
            "id BIGINT, first_seen TIMESTAMP",
            merge_by_key("id", first_seen="min"),
            lookup=("id",),
        ),
        "days": Table(
            "seen_on DATE, n_edges BIGINT, n_new_pairs BIGINT, n_new_vertices BIGINT"
        ),
    }

    def absorb(self, txn: Transaction, df: DataFrame) -> None:
        # Cache the batch so that the three table updates do not each re-read the source.
        edges = _timed_edges(df).withColumnRenamed("seen_at", "first_seen").persist()
        try:
            edges.count()
            self._update_tables(txn, edges)
        finally:
            edges.unpersist()

    def result(self) -> DataFrame:
        """Return ``(seen_on, n_edges, n_new_pairs, n_new_vertices)``."""
        return self.table("days")

    def _update_tables(self, txn: Transaction, edges: DataFrame) -> None:
        endpoints = edges.selectExpr("explode(array(src, dst)) AS id", "first_seen")
        deltas = run_concurrently(
            self.spark,
            lambda: self._debuts(txn, "pairs", edges),
            lambda: self._debuts(txn, "vertices", endpoints),
        )
        counts = edges.select(
            to_utc_date("first_seen").alias("seen_on"), lit(1).alias("n_edges")
        )
        aggs = [
            total(name).alias(name)
            for name in ("n_edges", "n_new_pairs", "n_new_vertices")
        ]
        daily_counts = (
            union_all(txn.read("days"), counts, *deltas).groupBy("seen_on").agg(*aggs)
        )
        txn.replace("days", daily_counts)

    def _debuts(self, txn: Transaction, table: str, updates: DataFrame) -> DataFrame:
        """Upsert ``updates`` and return deltas to the daily first-seen counts.

        Each new first-seen date yields +1, and the date it supersedes, if any, yields -1.
        """
        batch = txn.upsert(table, updates)
        stored_rows = txn.base.max_rows(table)
        keys = batch.df.drop("first_seen")
        if batch.rows * _LOOKUP_RATIO < stored_rows:
            existing = txn.base.read(table, matching=keys)
        else:
            existing = txn.base.read_unmerged(table)
        combined = union_all(
            batch.df, existing.withColumnRenamed("first_seen", "before")
        )
        if stored_rows:
            # Each key has at most one row per segment, so window partitions stay small.
            combined = combined.withColumn(
                "before", F.min("before").over(Window.partitionBy(keys.columns))
            )
        return (
            combined.filter("before IS NULL OR first_seen < before")
            .selectExpr("stack(2, first_seen, 1, before, -1) AS (moment, n)")
            .dropna()
            .select(
                to_utc_date("moment").alias("seen_on"), col("n").alias(f"n_new_{table}")
            )
        )


class TopSources(IncrementalView):
    """Top source vertices by out-degree in each sliding window.

    Edges are counted once, in panes of one slide interval. Counts never decrease, so a window's new
    top N can be computed from its previous top N and the sources in the current batch.
    """

    LEADERS = 10
    SLIDE_HOURS = 6
    PANES_PER_WINDOW = 4
    TABLES = {
        "panes": Table(
            "pane BIGINT, src BIGINT, degree BIGINT",
            merge_by_key("pane", "src", degree="sum"),
            lookup=("src",),
        ),
        "leaders": Table(
            "window_start TIMESTAMP, place INT, src BIGINT, degree BIGINT"
        ),
    }

    def absorb(self, txn: Transaction, df: DataFrame) -> None:
        pane = col("pane")
        overlap = self.PANES_PER_WINDOW - 1
        increments = _timed_edges(df).select(
            get_period_number("seen_at", self.SLIDE_HOURS).alias("pane"),
            "src",
            expr("1 AS degree"),
        )
        batch = txn.upsert("panes", increments, **_time_range_metrics("pane"))
        if not batch.rows:
            return
        min_pane = batch.metrics["first"]
        max_pane = batch.metrics["last"]
        windowed = (
            txn.read("panes", matching=batch.df.select("src").distinct())
            .filter(pane.between(min_pane - overlap, max_pane + overlap))
            .withColumn("pane", explode(sequence(pane - overlap, pane)))
            .filter(pane.between(min_pane - overlap, max_pane))
            .withColumn("window_start", get_period_start(pane, self.SLIDE_HOURS))
        )
        top_updated = self._leaders(
            group_sum(windowed, ["window_start", "src"], "degree")
        )
        candidates = union_all(txn.read("leaders"), top_updated).groupBy(
            "window_start", "src"
        )
        txn.replace(
            "leaders", self._leaders(candidates.agg(F.max("degree").alias("degree")))
        )

    def result(self) -> DataFrame:
        """Return ``(window_start, place, src, degree)``, with ties broken by lowest source ID."""
        return self.table("leaders")

    def _leaders(self, degrees: DataFrame) -> DataFrame:
        return top_per_group(
            degrees, ["window_start"], [desc("degree"), "src"], self.LEADERS
        )


class MutualEdges(IncrementalView):
    """Edges reciprocated within an hour, with the timestamp of the earliest reverse edge.

    Events for each vertex pair are sorted within two-hour buckets instead of being self-joined, so
    a hot pair costs only a sort of its events and is spread over as many tasks as it has hours.
    """

    TABLES = {
        "events": Table(
            "lo BIGINT, hi BIGINT, hour BIGINT, upwards BOOLEAN, seen_at TIMESTAMP",
            lambda events: events.distinct(),
        ),
        "answered": Table(
            "src BIGINT, dst BIGINT, seen_at TIMESTAMP, answered_at TIMESTAMP",
            merge_by_key("src", "dst", "seen_at", answered_at="min"),
        ),
    }

    def absorb(self, txn: Transaction, df: DataFrame) -> None:
        hour = get_period_number("seen_at", 1).alias("hour")
        non_loop_edges = _timed_edges(df).filter("src != dst")
        events = non_loop_edges.select(
            *get_canonical_endpoints(), hour, expr("src < dst AS upwards"), "seen_at"
        )
        batch = txn.upsert("events", events, **_time_range_metrics("hour"))
        if not batch.rows:
            return
        hour_filter = col("hour").between(
            batch.metrics["first"] - 1, batch.metrics["last"] + 1
        )
        pair_hash = xxhash64("lo", "hi").alias("link")
        stored = txn.base.read("events").filter(hour_filter).select("*", pair_hash)
        batch_keys = batch.df.select(pair_hash).distinct()
        matched = lookup_join(stored, batch_keys, "link", "left_semi", batch.rows).drop(
            "link"
        )
        txn.upsert("answered", _earliest_reverse_edges(batch.df.unionByName(matched)))

    def result(self) -> DataFrame:
        """Return ``(src, dst, seen_at, answered_at)``."""
        return self.table("answered")


def _earliest_reverse_edges(events: DataFrame) -> DataFrame:
    """Match each edge to its earliest reverse edge within the following hour.

    An event is matched in its own hour's bucket, and is replicated to the previous bucket as a
    candidate reverse edge.
    """
    lookahead_window = Window.partitionBy("lo", "hi", "frame").orderBy(desc("seen_at"))
    is_lo_to_hi = col("upwards")
    seen_at = col("seen_at")
    next_lo_to_hi = F.min(when(is_lo_to_hi, seen_at)).over(lookahead_window)
    next_hi_to_lo = F.min(when(~is_lo_to_hi, seen_at)).over(lookahead_window)
    return (
        events.withColumn("frame", expr("explode(array(hour - 1, hour))"))
        .withColumn(
            "answered_at", when(is_lo_to_hi, next_hi_to_lo).otherwise(next_lo_to_hi)
        )
        .filter("frame = hour")
        .filter(unix_micros("answered_at") - unix_micros(seen_at) <= MICROS_PER_HOUR)
        .selectExpr(
            "IF(upwards, lo, hi) AS src",
            "IF(upwards, hi, lo) AS dst",
            "seen_at",
            "answered_at",
        )
    )


class ClusterTraffic(IncrementalView):
    """Intra-cluster and inter-cluster edge counts per UTC day and source cluster."""

    TABLES = {
        "traffic": Table(
            "seen_on DATE, centroid BIGINT, n_edges BIGINT, n_inside BIGINT, n_crossing BIGINT",
            merge_by_key(
                "seen_on", "centroid", n_edges="sum", n_inside="sum", n_crossing="sum"
            ),
        )
    }

    def __init__(self, spark: SparkSession, root: str, labels: DataFrame) -> None:
        """``labels`` must be a static, materialized table of ``(id, centroid)``."""
        super().__init__(spark, root)
        self._labels = Snapshot(labels, labels.count())

    def absorb(self, txn: Transaction, df: DataFrame) -> None:
        traffic = join_vertex_attributes(
            _timed_edges(df), self._labels, ["centroid"]
        ).select(
            to_utc_date("seen_at").alias("seen_on"),
            expr("src_centroid AS centroid"),
            expr("1 AS n_edges"),
            expr("IF(src_centroid = dst_centroid, 1, 0) AS n_inside"),
            expr("IF(src_centroid != dst_centroid, 1, 0) AS n_crossing"),
        )
        txn.upsert("traffic", traffic)

    def result(self) -> DataFrame:
        """Return ``(seen_on, centroid, n_edges, n_inside, n_crossing)``."""
        return self.table("traffic")
