"""Graph statistics computed from samples and bounded-size sketches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit

from hopweave.functions.columns import explode_rows, hash_to_fraction, total
from hopweave.graph.degrees import out_degrees
from hopweave.graph.edges import build_self_loops
from hopweave.operators.relational import create_small_table
from hopweave.operators.skew import lookup_join
from hopweave.operators.tiles import EdgeTiles
from hopweave.plans.sizing import is_broadcastable
from hopweave.plans.snapshots import Snapshot, free_shuffle_files, snapshot

# Each vertex's registers are split into independent sketches of this size.
_SKETCH_REGISTERS = 256

# If a hop has more registers than this, free its shuffle files before the next hop.
_CLEANUP_THRESHOLD = 1 << 25


def find_heavy_hitter_sources(edges: DataFrame, one_in: int = 2000) -> DataFrame:
    """Return ``(src, degree)`` for sources with at least ``1 / one_in`` of all edges.

    Each task keeps a Misra-Gries summary with ``2 * one_in`` counters. Summed by source, these
    underestimate any degree by at most half the threshold (Agarwal et al., 2012). This leaves
    at most ``2 * one_in`` candidates, and a second scan counts only those.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, not {one_in}")
    n_counters = 2 * one_in

    def summarise_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, n_edges = pd.Series(dtype="int64"), 0
        for batch in batches:
            counts = (
                pd.concat([counts, batch["src"].value_counts()]).groupby(level=0).sum()
            )
            if len(counts) > n_counters:
                counts -= counts.nlargest(n_counters + 1).iloc[-1]
            counts = counts[counts > 0]
            n_edges = n_edges + len(batch)
        yield pd.DataFrame(
            {"src": counts.index, "at_least": counts.to_numpy(), "n_edges": 0}
        )
        yield pd.DataFrame({"src": [0], "at_least": 0, "n_edges": n_edges})

    sources = edges.select("src").dropna()
    summaries = sources.mapInPandas(
        summarise_partition, "src BIGINT, at_least BIGINT, n_edges BIGINT"
    )
    stored = snapshot(summaries, n_edges=total("n_edges"))
    merged = stored.df.groupBy("src").agg(F.sum("at_least").alias("at_least"))
    candidates = merged.where(col("at_least") * n_counters >= stored.metrics["n_edges"])
    degrees = out_degrees(
        lookup_join(sources, candidates, "src", "left_semi", n_counters)
    )
    return degrees.where(col("degree") * one_in >= stored.metrics["n_edges"])


def sample_sources(edges: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Sample sources deterministically by hashing their ids, and return all their edges."""
    return edges.where(hash_to_fraction("src") < fraction)


def compute_degree_tail_fractions(
    edges: DataFrame, min_degrees: Sequence[int] = tuple(2**n for n in range(11))
) -> DataFrame:
    """Return ``(min_degree, share)``, the fraction of sources with at least each out-degree."""
    share_exprs = [
        avg((col("degree") >= min_degree).cast("int")) for min_degree in min_degrees
    ]
    shares = out_degrees(edges).agg(array(*share_exprs).alias("shares"))
    rows = [
        {"min_degree": lit(min_degree).cast("bigint"), "share": col("shares")[i]}
        for i, min_degree in enumerate(min_degrees)
    ]
    return shares.select(explode_rows(*rows)).fillna(0.0)


def estimate_hop_plot(
    edges: DataFrame, vertices: DataFrame, max_hops: int = 8, lg_k: int = 10
) -> DataFrame:
    """Estimate ``(hops, n_pairs)``, the number of ordered vertex pairs within each hop count.

    Each vertex keeps HyperLogLog registers for the vertices that reach it and propagates them
    (HyperANF; Boldi, Rosa and Vigna, 2011). The standard error is 1.04 / sqrt(2 ** lg_k). The
    registers form several independent sketches, whose estimates are averaged. On large graphs the
    sketches are processed one at a time, so each shuffle holds only a subset of the registers.
    ``vertices`` must be distinct and include every edge endpoint.
    """
    n_registers = min(2**lg_k, _SKETCH_REGISTERS)
    salts = range(2**lg_k // n_registers)
    distinct_edges = edges.select("src", "dst").where("src != dst").distinct()
    self_loop_count = expr("count_if(src = dst)")
    with snapshot(
        distinct_edges.unionByName(build_self_loops(vertices)), vertices=self_loop_count
    ) as all_edges:
        batch_size = (
            len(salts) if is_broadcastable(edges.sparkSession, all_edges.rows) else 1
        )
        ids = Snapshot(
            all_edges.df.where("src = dst").selectExpr("src AS id"),
            all_edges.metrics["vertices"],
        )
        with EdgeTiles(all_edges.df, all_edges.rows, batch_size * n_registers) as tiles:
            batch_estimates = [
                _estimate_reachable_pairs(
                    tiles, ids, salts[start : start + batch_size], n_registers, max_hops
                )
                for start in salts[::batch_size]
            ]
    # The counts for zero hops and one hop are exact.
    counts = [ids.rows, all_edges.rows]
    for estimates in list(zip(*batch_estimates))[1:]:
        counts.append(max(counts[-1], round(sum(estimates) / len(salts))))
    plot = list(enumerate(counts[: max_hops + 1]))
    return create_small_table(edges.sparkSession, plot, "hops INT, n_pairs BIGINT")


def _estimate_reachable_pairs(
    tiles: EdgeTiles,
    ids: Snapshot,
    salts: Sequence[int],
    n_registers: int,
    max_hops: int,
) -> list[float]:
    """Estimate the pair counts within 1 to ``max_hops`` hops, summed over one sketch per salt."""

    def load_registers(vertices: pa.Table) -> np.ndarray:
        if "sketches" in vertices.column_names:
            stored = np.frombuffer(b"".join(vertices["sketches"].to_numpy()), np.uint8)
            return stored.reshape(len(vertices), -1)
        initial = np.zeros((len(vertices), len(salts), n_registers), np.uint8)
        for i, salt in enumerate(salts):
            fraction, register = np.modf(
                vertices[f"hash{salt}"].to_numpy() * n_registers
            )
            initial[np.arange(len(vertices)), i, register.astype(int)] = np.ceil(
                -np.log2(fraction)
            )
        return initial.reshape(len(vertices), -1)

    def finalise_sketches(targets: np.ndarray, merged: np.ndarray) -> pa.Table:
        ranks = merged.reshape(len(targets), -1, n_registers)
        harmonic_sum = np.exp2(-ranks.astype(np.float32)).sum(axis=2, dtype=float)
        raw = 0.7213 / (1 + 1.079 / n_registers) * n_registers**2 / harmonic_sum
        n_empty = (ranks == 0).sum(axis=2)
        linear = n_registers * np.log(n_registers / np.maximum(n_empty, 1))
        sizes = np.where((raw <= 2.5 * n_registers) & (n_empty > 0), linear, raw).sum(
            axis=1
        )
        sketches = list(map(bytes, merged))
        register_sums = merged.sum(axis=1, dtype=np.int64)
        return pa.table(
            {
                "id": targets,
                "sketches": sketches,
                "size": sizes,
                "filled": register_sums,
            }
        )

    hashes = [hash_to_fraction("id", lit(salt)).alias(f"hash{salt}") for salt in salts]
    state = Snapshot(ids.df.select("id", *hashes), ids.rows, {"filled": 0})
    schema = "id BIGINT, sketches BINARY, size DOUBLE, filled BIGINT"
    spark = ids.df.sparkSession
    estimates = []
    prev_register_sum = None
    for _ in range(max_hops):
        if state.metrics["filled"] != prev_register_sum:
            prev_register_sum = state.metrics["filled"]
            next_state = tiles.reduce(
                state.df,
                load_registers,
                lambda x, _: x,
                np.maximum,
                finalise_sketches,
                schema,
            )
            state = state.advance(
                next_state, pairs=total("size"), filled=total("filled")
            )
            if state.rows * len(salts) * n_registers > _CLEANUP_THRESHOLD:
                free_shuffle_files(spark)
        estimates.append(state.metrics["pairs"])
    state.release()
    return estimates
