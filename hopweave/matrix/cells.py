"""Cleaning, profiling and element-wise arithmetic for sparse matrices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lit, sqrt, when

from hopweave.functions.columns import explode_rows, is_finite, total
from hopweave.operators.relational import group_sum, union_all


def usable_entries(matrix: DataFrame) -> DataFrame:
    """Return the entries with non-null indices and a finite value."""
    return matrix.select("i", "j", "v").filter(_is_valid_entry())


def cells(matrix: DataFrame) -> DataFrame:
    """Sum the valid entries into one row per coordinate."""
    return group_sum(usable_entries(matrix), ["i", "j"], "v")


def transpose(matrix: DataFrame) -> DataFrame:
    """Swap the rows and columns of the matrix."""
    return matrix.selectExpr("j AS i", "i AS j", "v")


def sum_rows(matrix: DataFrame) -> DataFrame:
    """Return the sums of the non-empty rows as a vector ``(i, v)``."""
    return group_sum(usable_entries(matrix), ["i"], "v")


def compute_elementwise(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute sum and difference where either matrix has a cell, and the product where both do."""
    combined = union_all(
        usable_entries(left).toDF("i", "j", "m"),
        usable_entries(right).toDF("i", "j", "n"),
    )
    return combined.groupBy("i", "j").agg(
        (total("m") + total("n")).alias("v_sum"),
        (total("m") - total("n")).alias("v_diff"),
        # Adding 0.0 turns a negative zero into zero.
        (F.sum("m") * F.sum("n") + 0.0).alias("v_product"),
    )


def to_cost_graph(matrix: DataFrame) -> DataFrame:
    """Return ``(src, dst, cost)`` edges in both directions for each non-zero off-diagonal cell."""
    edges = cells(matrix).filter("i != j AND v != 0")
    directions = explode_rows({"src": "i", "dst": "j"}, {"src": "j", "dst": "i"})
    return edges.select(directions, F.abs("v").alias("cost"))


def profile_matrix(matrix: DataFrame) -> DataFrame:
    """Compute a one-row profile in a single scan: entry and cell counts, extent and three norms."""
    # Invalid entries are grouped into one extra cell whose indices and value are null.
    masked = matrix.select(
        *(when(_is_valid_entry(), col(name)).alias(name) for name in "ijv")
    )
    cell_stats = masked.groupBy("i", "j").agg(
        count("*").alias("entries"), F.sum("v").alias("v")
    )
    axes = explode_rows(
        {"is_row": lit(True), "index": "i"}, {"is_row": lit(False), "index": "j"}
    )
    axis_stats = (
        cell_stats.select("entries", "v", axes)
        .groupBy("is_row", "index")
        .agg(
            expr("sum(entries) AS entries"),
            expr("count(v) AS cells"),
            expr("count_if(v = 0) AS zeros"),
            expr("sum(v * v) AS squares"),
            expr("sum(abs(v)) AS magnitude"),
        )
    )
    is_row = col("is_row")
    is_valid = isnotnull("index")
    return axis_stats.agg(
        total("entries", is_row & ~is_valid).alias("n_ignored"),
        total("entries", is_row & is_valid).alias("n_entries"),
        total("cells", is_row).alias("n_cells"),
        total("zeros", is_row).alias("n_zero_cells"),
        count_if(is_row & is_valid).alias("n_rows"),
        count_if(~is_row & is_valid).alias("n_cols"),
        F.max(when(is_row, col("index"))).alias("max_i"),
        F.max(when(~is_row, col("index"))).alias("max_j"),
        sqrt(F.sum(when(is_row, col("squares")))).alias("frobenius"),
        F.max(when(~is_row, col("magnitude"))).alias("norm_1"),
        F.max(when(is_row, col("magnitude"))).alias("norm_inf"),
    )


def _is_valid_entry() -> Column:
    return isnotnull("i") & isnotnull("j") & is_finite("v")
