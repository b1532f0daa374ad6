"""Sparse matrix products.

Inner index k contributes one term for each pair of a cell in left column k and a cell in right row
k. An index with many terms is split into tiles to balance the work across tasks.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    hll_sketch_agg,
    least,
    lit,
    try_divide,
)

from hopweave.functions.columns import explode_rows, hash_to_fraction, total
from hopweave.matrix.cells import cells, sum_rows, transpose, usable_entries
from hopweave.operators.ranking import top_per_group
from hopweave.operators.relational import group_sum, union_all
from hopweave.operators.skew import fan_out_join, lookup_join
from hopweave.plans.parallel import run_concurrently
from hopweave.plans.sizing import rows_per_task, shuffle_partitions
from hopweave.plans.snapshots import snapshot
from hopweave.plans.stages import Stages, rows_fingerprint


def partial_products(m: DataFrame, n: DataFrame) -> DataFrame:
    """Return every term ``(i, k, j, v)`` of the product, one per pair of matching entries."""
    # Adding 0.0 normalizes negative zero to zero.
    factors = _factor_pairs(usable_entries(m), usable_entries(n))
    return factors.selectExpr("i", "k", "j", "m * n + 0D AS v")


def partition_terms_by_row(*products: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Return the terms ``(i, j, v)`` of several products, partitioned to sum with little shuffle.

    Each left entry is shuffled with its matching right row to the partition for its output row
    (Gustavson, 1978). The partition count is based on the term count, which input size predicts
    poorly. If an output row could overload one task, the terms stay partitioned by tile.
    """
    factors = [tuple(map(usable_entries, pair)) for pair in products]
    spark = factors[0][0].sparkSession
    term_counts, row_bounds = zip(
        *run_concurrently(spark, *(partial(_count_terms, *pair) for pair in factors))
    )
    if sum(row_bounds) > rows_per_task(spark):
        return union_all(*(partial_products(m, n) for m, n in factors)).drop("k")
    packed_rows = union_all(*(_factor_pairs(m, n, packed=True) for m, n in factors))
    partitioned = packed_rows.repartition(
        shuffle_partitions(spark, sum(term_counts)), "i"
    )
    pairs = partitioned.selectExpr("i", "m", "inline(arrays_zip(j, n)) AS (j, n)")
    return pairs.selectExpr("i", "j", "m * n + 0D AS v")


def matmul(m: DataFrame, n: DataFrame) -> DataFrame:
    """Return the matrix product ``(i, j, v)``, including cells whose terms sum to zero."""
    return multiply_cells(*_materialize_cells(m, n))


def multiply_cells(m: DataFrame, n: DataFrame) -> DataFrame:
    """Multiply already cleaned matrices, saving one shuffle per input over :func:`matmul`."""
    return group_sum(
        _factor_pairs(m, n).selectExpr("i", "j", "m * n AS v"), ["i", "j"], "v"
    )


def matrix_power(matrix: DataFrame, exponent: int, stage_dir: str) -> DataFrame:
    """Raise the matrix to the power ``exponent``.

    Each power is stored as the table ``power-<n>`` under ``stage_dir``. Calling again with the
    same matrix resumes from the highest completed power.
    """
    if exponent < 1:
        raise ValueError("a matrix without a shape has no powers below 1")
    fingerprints = {"matrix": rows_fingerprint(usable_entries(matrix))}
    stages = Stages(matrix.sparkSession, stage_dir, fingerprints)
    power = base = stages.table("power-1", partial(cells, matrix)).df
    for n in range(2, exponent + 1):
        power = stages.table(f"power-{n}", partial(multiply_cells, power, base)).df
    return power


def matvec(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """Multiply the matrix by a vector ``(i, v)``, returning one row per non-empty matrix row."""
    vector_snapshot = snapshot(vector.selectExpr("i AS j", "v AS x"))
    terms = lookup_join(
        usable_entries(matrix), vector_snapshot.df, "j", "left", vector_snapshot.rows
    )
    return terms.groupBy("i").agg(total(col("v") * col("x")).alias("v"))


def product_row_sums(m: DataFrame, n: DataFrame) -> DataFrame:
    """Compute the product's row sums in time linear in the inputs, as a checksum for a full run."""
    return matvec(m, sum_rows(n))


def audit_product(
    m: DataFrame, n: DataFrame, product: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Verify a computed product row by row, in time linear in the three matrices.

    Both sides are multiplied by a pseudo-random vector (Freivalds, 1977), so a wrong, missing or
    misplaced value changes its row's checksum. Returns ``(i, expected, found, agrees)``, where
    ``tolerance`` is relative to the sum of the row's absolute terms.
    """
    weighted_value = col("v") * (1 + hash_to_fraction("j"))
    right_sums = (
        usable_entries(n)
        .groupBy("i")
        .agg(F.sum(weighted_value), F.sum(F.abs(weighted_value)))
    )
    checksums = snapshot(right_sums.toDF("j", "x", "magnitude"))
    expected = lookup_join(
        usable_entries(m), checksums.df, "j", table_rows=checksums.rows
    ).selectExpr("i", "v * x AS expected", "abs(v) * magnitude AS magnitude")
    abs_error = F.abs(total("expected") - total("found"))
    return (
        union_all(expected, product.select("i", weighted_value.alias("found")))
        .groupBy("i")
        .agg(
            total("expected").alias("expected"),
            total("found").alias("found"),
            (abs_error <= tolerance * total("magnitude")).alias("agrees"),
        )
    )


def top_cells_per_row(matrix: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` largest cells per row of a cleaned matrix, breaking ties by lowest ``j``."""
    return top_per_group(matrix, ["i"], [desc("v"), "j"], k).select(
        "i", "place", "j", "v"
    )


def min_plus_product(m: DataFrame, n: DataFrame) -> DataFrame:
    """Return minimum-cost two-hop paths ``(i, j, cost, via)``, breaking ties by lowest ``via``."""
    shortest_path = F.expr("min(struct(m + n AS cost, k AS via)) AS best")
    paths = _factor_pairs(*_materialize_cells(m, n))
    return paths.groupBy("i", "j").agg(shortest_path).select("i", "j", "best.*")


def gram_matrix(matrix: DataFrame) -> DataFrame:
    """Return the dot products ``(a, b, n_rows, v)`` of columns ``a <= b`` that share a row."""
    [cleaned] = _materialize_cells(matrix)
    return (
        _factor_pairs(transpose(cleaned), cleaned)
        .filter("i <= j")
        .groupBy(col("i").alias("a"), col("j").alias("b"))
        .agg(F.expr("count(*) AS n_rows"), F.expr("sum(m * n) AS v"))
    )


def similar_columns(matrix: DataFrame, k: int = 5) -> DataFrame:
    """Return each column's ``k`` most similar other columns as ``(j, place, other_j, cosine)``.

    Ranks positive cosine similarities, rounded to nine decimals, and breaks ties by lowest index.
    """
    [cleaned] = _materialize_cells(matrix)
    stats = cleaned.groupBy("j").agg(
        F.expr("sum(v * v) AS squares"), F.expr("count(*) AS n_cells")
    )
    column_stats = snapshot(stats, cells=total("n_cells"))
    # Few enough columns can exceed this threshold that all their pairs fit in one task.
    threshold = column_stats.metrics["cells"] / math.isqrt(
        rows_per_task(matrix.sparkSession)
    )
    flagged = column_stats.df.select(
        "j", "squares", (col("n_cells") > threshold).alias("common")
    )
    cells_with_stats = snapshot(
        lookup_join(cleaned, flagged, "j", table_rows=column_stats.rows)
    ).df
    candidates = (
        _column_dot_products(cells_with_stats)
        .filter("v > 0")
        .select(
            explode_rows({"j": "a", "other_j": "b"}, {"j": "b", "other_j": "a"}),
            F.expr("v / (sqrt(squares_a) * sqrt(squares_b)) AS cosine"),
        )
    )
    nearest = top_per_group(
        candidates, ["j"], [F.round("cosine", 9).desc(), "other_j"], k
    )
    return nearest.select("j", "place", "other_j", "cosine")


def masked_product(m: DataFrame, n: DataFrame, mask: DataFrame) -> DataFrame:
    """Compute the product ``(i, j, n_terms, v)`` only at the coordinates present in ``mask``.

    Each requested cell scans the shorter of its left row and its right column, and looks up the
    matching cells on the other side. This avoids computing the full product, or scanning a long
    row or column when the other side is short.
    """
    m, n = _materialize_cells(m, n)
    left = m.toDF("i", "k", "m")
    right = n.toDF("k", "j", "n")
    coordinates = usable_entries(mask).select("i", "j")
    targets = coordinates.distinct()
    for index, side in (("i", left), ("j", right)):
        lengths = snapshot(side.groupBy(index).agg(count("*").alias(f"length_{index}")))
        targets = lookup_join(
            targets, lengths.df, index, "left", lengths.rows, coordinates
        )
    targets = snapshot(
        targets.selectExpr("i", "j", "length_i <= length_j AS along_row")
    ).df

    row_terms = fan_out_join(targets.filter("along_row"), left, "i").join(
        right, ["k", "j"]
    )
    column_terms = fan_out_join(targets.filter("NOT along_row"), right, "j").join(
        left, ["i", "k"]
    )
    return (
        union_all(targets, row_terms, column_terms)
        .groupBy("i", "j")
        .agg(count("k").alias("n_terms"), total(col("m") * col("n")).alias("v"))
    )


def product_fan_out(m: DataFrame, n: DataFrame) -> DataFrame:
    """Count the cells on each side, and the terms they would produce, per inner index ``k``."""
    inner_indices = union_all(
        cells(m).selectExpr("j AS k", "true AS is_left"),
        cells(n).selectExpr("i AS k", "false AS is_left"),
    )
    counts = inner_indices.groupBy("k").agg(
        F.expr("count_if(is_left) AS m_cells"),
        F.expr("count_if(NOT is_left) AS n_cells"),
        F.expr("count_if(is_left) * count_if(NOT is_left) AS n_terms"),
    )
    counts_snapshot = snapshot(counts, terms=total("n_terms"))
    term_share = try_divide("n_terms", lit(counts_snapshot.metrics["terms"]))
    return counts_snapshot.df.withColumn("term_share", term_share)


def approx_product_size(m: DataFrame, n: DataFrame, lg_k: int = 12) -> DataFrame:
    """Return one row with the product's exact term count and estimated cell count.

    A product row's columns are the union of some rows of ``n``, so HyperLogLog sketches of those
    rows are merged instead of enumerating terms. The standard error is 1.04 / sqrt(2 ** lg_k).
    """
    sketches = (
        cells(n)
        .groupBy(col("i").alias("j"))
        .agg(count("*").alias("length"), hll_sketch_agg("j", lg_k).alias("sketch"))
    )
    joined = lookup_join(
        cells(m).select("i", "j"), sketches, "j", keys_like=usable_entries(m)
    )
    row_estimates = joined.groupBy("i").agg(
        F.expr("sum(length) AS at_most"),
        F.expr("max(length) AS at_least"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS estimate"),
    )
    clamped = least("at_most", greatest("at_least", "estimate"))
    return row_estimates.agg(
        total("at_most").alias("n_terms"), total(clamped).alias("n_cells")
    )


def _materialize_cells(*matrices: DataFrame) -> list[DataFrame]:
    """Clean and snapshot the matrices, which are read twice: to profile keys and to multiply."""
    writes = [partial(snapshot, cells(matrix)) for matrix in matrices]
    return [result.df for result in run_concurrently(matrices[0].sparkSession, *writes)]


def _column_dot_products(cells_with_stats: DataFrame) -> DataFrame:
    """Return the dot product ``v`` and ``squares`` once for each pair of columns sharing a row.

    Two common columns co-occur often, so their terms are aggregated before the shuffle. Other
    pairs rarely repeat within a task. Their terms are partitioned by ``a``, which is never a
    common column: runs of one column compress well, and its candidates are ranked in one partition.
    """

    def self_join_on_row(entries: DataFrame) -> DataFrame:
        exprs = (
            "i",
            "v AS v_{}",
            "squares AS squares_{}",
            "j AS {}",
            "common AS common_{}",
        )
        sides = [
            entries.selectExpr(*(expr.format(side) for expr in exprs)) for side in "ab"
        ]
        return fan_out_join(*sides, "i")

    def sum_terms(terms: DataFrame) -> DataFrame:
        return terms.groupBy("a", "b", "squares_a", "squares_b").agg(
            F.expr("sum(v_a * v_b) AS v")
        )

    term_counts = cells_with_stats.groupBy("i").agg(
        F.expr("count_if(NOT common) * count(*) AS n")
    )
    # This counts most terms twice, and an aggregated pair uses about four narrow rows of memory.
    n_partitions = shuffle_partitions(
        cells_with_stats.sparkSession, 2 * term_counts.agg(total("n")).first()[0]
    )
    rare_pairs = self_join_on_row(cells_with_stats).filter(
        "IF(common_a OR common_b, NOT common_a, a < b)"
    )
    common_pairs = self_join_on_row(cells_with_stats.filter("common")).filter("a < b")
    return union_all(
        sum_terms(rare_pairs.repartition(n_partitions, "a")), sum_terms(common_pairs)
    )


def _max_row_size(matrix: DataFrame) -> int:
    return matrix.groupBy("i").count().agg(F.max("count")).first()[0] or 0


def _count_terms(m: DataFrame, n: DataFrame) -> tuple[int, int]:
    """Return the product's total term count and an upper bound on the terms per output row."""
    inner_indices = (
        m.select("j", lit(True)).union(n.select("i", lit(False))).toDF("k", "is_left")
    )
    counts = inner_indices.groupBy("k").agg(
        F.expr("count_if(is_left) AS n_left"),
        F.expr("count_if(NOT is_left) AS n_right"),
    )
    n_terms, max_right_row_size = counts.agg(
        total(F.expr("n_left * n_right")), F.max("n_right")
    ).first()
    return n_terms, _max_row_size(m) * (max_right_row_size or 0)


def _factor_pairs(left: DataFrame, right: DataFrame, packed: bool = False) -> DataFrame:
    """Join entries ``m`` at (i, k) to entries ``n`` at (k, j), returning ``(k, i, m, j, n)``."""
    left = left.selectExpr("i", "j AS k", "v AS m")
    right = right.selectExpr("i AS k", "j", "v AS n")
    return fan_out_join(left, right, "k", packed)
