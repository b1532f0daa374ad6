"""Iterative least squares using repeated products with a matrix and its transpose."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hopweave.errors import ConvergenceError
from hopweave.functions.columns import total
from hopweave.functions.vectors import literal, sums
from hopweave.matrix.cells import cells
from hopweave.operators.skew import JoinIndex, lookup_join
from hopweave.plans.snapshots import Snapshot, snapshot

Operator = Callable[[DataFrame, Sequence[str]], DataFrame]
"""Multiplies the named columns of a block by a symmetric matrix, keeping their names."""

# Inner products for a conjugate gradient step: r is the residual, p the search direction,
# q the system matrix times p, and d the diagonal (Jacobi) preconditioner.
_INNER_PRODUCTS = {
    "pq": "p * q",
    "rr": "r * r",
    "rq": "r * q",
    "qq": "q * q",
    "rr_d": "r * r / d",
    "rq_d": "r * q / d",
    "qq_d": "q * q / d",
}


@contextmanager
def _normal_operator(matrix: Snapshot) -> Iterator[Operator]:
    """Yield an operator that multiplies by M and then by M^T, without materializing M^T M."""
    with (
        JoinIndex(matrix.df, "j", matrix.rows) as by_column,
        JoinIndex(matrix.df, "i", matrix.rows) as by_row,
    ):

        def apply(block: DataFrame, columns: Sequence[str]) -> DataFrame:
            weighted_sums = sums(columns, "v")
            row_sums = (
                by_column.join(block.withColumnRenamed("id", "j"))
                .groupBy("i")
                .agg(*weighted_sums)
            )
            return (
                by_row.join(row_sums).groupBy(col("j").alias("id")).agg(*weighted_sums)
            )

        yield apply


def ridge_solve(
    matrix: DataFrame,
    target: DataFrame,
    penalty: float,
    tolerance: float = 1e-6,
    max_iterations: int = 2000,
) -> DataFrame:
    """Find the vector ``(j, x)`` minimizing |Mx - b|^2 + penalty |x|^2 for a target ``(i, v)``.

    Runs preconditioned conjugate gradient until the residual norm of the normal equations falls
    to ``tolerance`` times its initial value. Inner products are collected as observed metrics
    while the state is written, so each iteration is a single Spark query.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    inner_products = {name: total(expr(term)) for name, term in _INNER_PRODUCTS.items()}
    with snapshot(cells(matrix)) as cleaned, _normal_operator(cleaned) as normal_op:
        state = snapshot(
            _initial_residual(cleaned.df, target, penalty), rr=inner_products["rr"]
        )
        threshold = tolerance**2 * state.metrics["rr"]
        current = state.df.selectExpr("id", "d", "0D AS x", "r", "r / d AS p")
        residual_norm_sq, iteration = state.metrics["rr"], 0
        while residual_norm_sq > threshold:
            if (iteration := iteration + 1) > max_iterations:
                raise ConvergenceError(
                    f"no solution within {max_iterations} iterations"
                )
            product = normal_op(current.select("id", "p"), ["p"]).withColumnRenamed(
                "p", "image"
            )
            with_product = current.join(product, "id").selectExpr(
                *current.columns, f"image + {literal(penalty)} * p AS q"
            )
            state = state.advance(with_product, **inner_products)
            current, residual_norm_sq = _conjugate_gradient_step(state)
    return current.selectExpr("id AS j", "x")


def _initial_residual(
    matrix: DataFrame, target: DataFrame, penalty: float
) -> DataFrame:
    b = snapshot(target.selectExpr("i", "v AS b"))
    by_column = lookup_join(matrix, b.df, "i", "left", b.rows).groupBy(
        col("j").alias("id")
    )
    return by_column.agg(
        total(col("v") * col("b")).alias("r"), (expr("sum(v * v)") + penalty).alias("d")
    )


def _conjugate_gradient_step(state: Snapshot) -> tuple[DataFrame, float]:
    """Return the next solution, residual and search direction, and the squared residual norm."""
    metrics = state.metrics
    alpha = metrics["rr_d"] / metrics["pq"]
    residual_norm_sq = (
        metrics["rr"] - 2 * alpha * metrics["rq"] + alpha**2 * metrics["qq"]
    )
    beta = (
        metrics["rr_d"] - 2 * alpha * metrics["rq_d"] + alpha**2 * metrics["qq_d"]
    ) / metrics["rr_d"]
    residual = f"(r - {literal(alpha)} * q)"
    next_state = state.df.selectExpr(
        "id",
        "d",
        f"x + {literal(alpha)} * p AS x",
        f"{residual} AS r",
        f"{residual} / d + {literal(beta)} * p AS p",
    )
    return next_state, residual_norm_sq
