"""Jaccard similarity join on the out-neighbour sets of vertices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from hopweave.graph.edges import get_canonical_endpoints
from hopweave.operators.ranking import rank_in_group
from hopweave.operators.skew import fan_out_join, lookup_join
from hopweave.plans.snapshots import Snapshot, snapshot


def find_similar_vertices(
    edges: DataFrame,
    min_jaccard: float = 0.7,
    min_common: int = 3,
    bands: int = 7,
    band_size: int = 2,
) -> DataFrame:
    """Return ``(lo, hi, jaccard)`` for pairs of vertices with similar target sets.

    Identical sets are first deduplicated to one representative, so a large group of duplicates
    is compared once. Two sets are then compared only if they share one of their rarest targets and
    a MinHash band; a frequent target alone never makes them a candidate pair. Candidates are
    verified exactly, so there are no false positives. A pair with similarity s is missed with
    probability (1 - s ** band_size) ** bands, which is under 1% by default and 0 for equal sets.
    """
    distinct_edges = snapshot(edges.select("src", "dst").distinct()).df
    signatures = snapshot(
        _compute_signatures(distinct_edges, bands, band_size).filter(
            col("n") >= min_common
        )
    )
    distinct_sets = signatures.df.groupBy("digest").agg(
        F.min("src").alias("set_id"), count("*").alias("copies")
    )
    members = snapshot(
        lookup_join(signatures.df, distinct_sets, "digest", table_rows=signatures.rows)
    ).df
    representatives = members.filter("src = set_id")

    prefixes = _build_prefix_index(
        distinct_edges,
        Snapshot(representatives, signatures.rows),
        min_jaccard,
        min_common,
    )
    with snapshot(prefixes) as index, snapshot(
        _generate_candidate_pairs(index.df, min_jaccard)
    ) as candidates:
        overlaps = _compute_overlaps(candidates.df, distinct_edges)
        matches = overlaps.filter(
            (col("common") >= min_common) & (col("jaccard") >= min_jaccard)
        )
        duplicates = representatives.filter("copies > 1").selectExpr(
            "set_id", "set_id", "1D"
        )
        similar_sets = snapshot(
            matches.select("small", "large", "jaccard").union(duplicates)
        ).df

    expanded = fan_out_join(
        similar_sets, members.selectExpr("set_id AS small", "src"), "small"
    )
    expanded = fan_out_join(
        expanded, members.selectExpr("set_id AS large", "src AS dst"), "large"
    )
    return expanded.filter("small != large OR src < dst").select(
        *get_canonical_endpoints(), "jaccard"
    )


def _compute_signatures(edges: DataFrame, bands: int, band_size: int) -> DataFrame:
    """Compute each source's set size ``n``, 128-bit set ``digest`` and MinHash band hashes."""

    def build_hash_sql(aggregate: str, salts: range) -> str:
        return ", ".join(f"{aggregate}(xxhash64({salt}, dst))" for salt in salts)

    band_hashes = ", ".join(
        f"xxhash64({build_hash_sql('min', range(band * band_size, (band + 1) * band_size))})"
        for band in range(bands)
    )
    return edges.groupBy("src").agg(
        expr("count(*) AS n"),
        expr(
            f"format_string('%x:%x:%x', count(*), {build_hash_sql('bit_xor', range(-2, 0))}) AS digest"
        ),
        expr(f"array({band_hashes}) AS bands"),
    )


def _build_prefix_index(
    edges: DataFrame, signatures: Snapshot, min_jaccard: float, min_common: int
) -> DataFrame:
    """Return ``(src, n, dst, rest, bands)`` for each target in a set's prefix.

    The prefix holds every target that could be the rarest one shared with a similar set. ``rest``
    counts the targets from this one to the most frequent, an upper bound on the overlap.
    """
    in_degrees = snapshot(edges.groupBy("dst").agg(count("*").alias("popularity")))
    edges_with_degree = lookup_join(
        edges, in_degrees.df, "dst", table_rows=in_degrees.rows
    )
    prefixes = (
        rank_in_group(edges_with_degree, "src", ["popularity", "dst"])
        .selectExpr("src", "dst", "group_size - rank AS rest")
        .filter(col("rest") >= min_common)
        .filter(col("rest") / col("group_size") >= min_jaccard)
    )
    return lookup_join(
        prefixes,
        signatures.df.select("src", "n", "bands"),
        "src",
        "inner",
        signatures.rows,
        edges,
    )


def _generate_candidate_pairs(prefix_index: DataFrame, min_jaccard: float) -> DataFrame:
    """Return distinct set pairs that share a prefix target and band and could be similar enough."""

    def could_be_similar(overlap: str, size_a: str, size_b: str) -> Column:
        return expr(f"{overlap} / ({size_a} + {size_b} - {overlap})") >= min_jaccard

    banded = prefix_index.withColumn("band", explode("bands"))
    entries = banded.selectExpr("xxhash64(dst, band) AS point", "src", "n", "rest")
    small_set_entries = entries.filter(could_be_similar("rest", "n", "n"))
    candidates = fan_out_join(
        small_set_entries.toDF("point", "small", "n_small", "rest_small"),
        entries.toDF("point", "large", "n_large", "rest_large"),
        "point",
    )
    return (
        candidates.filter("n_small < n_large OR (n_small = n_large AND small < large)")
        .filter(could_be_similar("least(rest_small, rest_large)", "n_small", "n_large"))
        .select("small", "n_small", "large", "n_large")
        .distinct()
    )


def _compute_overlaps(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute overlap and Jaccard similarity by join, without collecting either set into a row."""
    probes = fan_out_join(candidates, edges.toDF("small", "member"), "small")
    return (
        probes.join(edges.toDF("large", "member"), ["large", "member"])
        .groupBy(*candidates.columns)
        .agg(count("*").alias("common"))
        .withColumn("jaccard", expr("common / (n_small + n_large - common)"))
    )
