"""Truncated singular value decomposition (SVD) of a sparse matrix."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, lit, posexplode

from hopweave.errors import ConvergenceError
from hopweave.functions.vectors import names, noise, sums
from hopweave.matrix.blocks import (
    extending_mix,
    mixed,
    orthonormal_mix,
    triangular_factor,
)
from hopweave.matrix.cells import cells
from hopweave.operators.skew import JoinIndex
from hopweave.plans.snapshots import Snapshot, snapshot

# Extra vectors, so clustered singular values don't slow convergence of the last components.
_OVERSAMPLING_VECTORS = 3

# Rounding error from multiplying by a null-space vector, relative to the largest singular value.
# Anything smaller is indistinguishable from zero in double precision.
_ROUNDING_TOLERANCE = 64 * np.finfo(float).eps

# Directions in which unit vectors have less spread than this are treated as rounding error.
_MIN_SPREAD = 1e-10


def truncated_svd(
    matrix: DataFrame, k: int = 5, tolerance: float = 0.005, max_iterations: int = 200
) -> DataFrame:
    """Compute the top ``k`` singular values and right singular vectors, up to the matrix's rank.

    Returns ``(component, j, sigma, weight)`` with components numbered from 1.

    Each iteration takes the leading Ritz vectors from the span of the current vectors, their
    products with M^T M and the previous vectors (LOBPCG; Knyazev, 2001). Sigma is the norm of
    ``Mw`` and is never squared, so small values stay accurate alongside very large ones. Iteration
    stops when every residual norm is at most ``tolerance`` times its own sigma.
    """
    with (
        snapshot(cells(matrix)) as cleaned,
        JoinIndex(
            cleaned.df.selectExpr("j AS id", "i AS to", "v"), "id", cleaned.rows
        ) as by_column,
        JoinIndex(
            cleaned.df.selectExpr("i AS id", "j AS to", "v"), "id", cleaned.rows
        ) as by_row,
    ):
        initial_vectors = [
            f"{noise('id', w)} AS {w}" for w in names("w", k + _OVERSAMPLING_VECTORS)
        ]
        subspace = snapshot(
            cleaned.df.selectExpr("j AS id")
            .distinct()
            .selectExpr("id", *initial_vectors)
        )
        if not subspace.rows:
            return _explode_components(subspace.df, np.empty(0))
        r_factor, n, products = (
            _block_triangular_factor(subspace),
            len(initial_vectors),
            None,
        )
        for _ in range(max_iterations):
            with subspace as prev_subspace:
                subspace, products, sigmas = _refine_subspace(
                    prev_subspace,
                    products,
                    r_factor,
                    n,
                    by_column,
                    by_row,
                    len(initial_vectors),
                )
            n = len(sigmas)
            r_factor = _block_triangular_factor(subspace)
            # Each residual is the component of a z column orthogonal to the current vectors.
            residual_norms = np.linalg.norm(r_factor[n:, n : 2 * n], axis=0)
            if np.all(residual_norms[:k] <= tolerance * sigmas[:k]):
                products.release()
                return _explode_components(subspace.df, sigmas[:k])
        subspace.release()
        if products:
            products.release()
    raise ConvergenceError(
        f"singular vectors did not converge in {max_iterations} iterations"
    )


def _refine_subspace(
    subspace: Snapshot,
    cached_products: Snapshot | None,
    r_factor: np.ndarray,
    n: int,
    by_column: JoinIndex,
    by_row: JoinIndex,
    block_size: int,
) -> tuple[Snapshot, Snapshot, np.ndarray]:
    """Run one LOBPCG iteration and return the next subspace, products and singular values.

    The subspace holds the Ritz vectors ``w``, ``z = M^T M w / sigma``, and directions ``p`` from
    the previous ``n`` vectors. The products, M times ``w`` and ``p``, are passed back as
    ``cached_products`` so that only new directions are multiplied. Both ``w`` and ``p`` are
    orthonormal, which keeps this reuse numerically stable (Hetmaniuk and Lehoucq, 2006).
    """
    columns = subspace.df.columns[1:]
    cached_cols = cached_products.df.columns[1:] if cached_products else []
    identity = np.eye(len(columns))
    is_cached = np.array([name in cached_cols for name in columns])
    ortho_coeffs = orthonormal_mix(r_factor[:, is_cached], _MIN_SPREAD)
    cached_coeffs = identity[:, is_cached] @ ortho_coeffs
    basis_coeffs = np.hstack(
        [
            cached_coeffs,
            extending_mix(
                r_factor, cached_coeffs, identity[:, ~is_cached], _MIN_SPREAD
            ),
        ]
    )
    x_cols = names("x", basis_coeffs.shape[1])
    with snapshot(
        subspace.df.selectExpr("id", *mixed(columns, basis_coeffs, "x"))
    ) as basis:
        blocks = (
            [
                cached_products.df.selectExpr(
                    "id", *mixed(cached_cols, ortho_coeffs, "x")
                )
            ]
            if cached_products
            else []
        )
        if new_cols := x_cols[cached_coeffs.shape[1] :]:
            blocks.append(
                _product(by_column, basis.df.select("id", *new_cols), basis.rows)
            )
        joined = blocks[0].join(blocks[1], "id") if len(blocks) > 1 else blocks[0]
        products = (
            cached_products.advance(joined) if cached_products else snapshot(joined)
        )
        _, sigmas, vt = np.linalg.svd(_block_triangular_factor(products))
        sigmas = sigmas[sigmas > _ROUNDING_TOLERANCE * sigmas[0]][:block_size]
        ritz_coeffs = vt[: len(sigmas)].T
        prev_coeffs = (r_factor @ basis_coeffs).T @ r_factor[:, :n]
        direction_coeffs = extending_mix(
            np.eye(len(x_cols)), ritz_coeffs, prev_coeffs, _MIN_SPREAD
        )
        update_exprs = [
            "id",
            *mixed(x_cols, ritz_coeffs, "w"),
            *mixed(x_cols, direction_coeffs, "p"),
        ]
        vectors = basis.df.selectExpr(*update_exprs)
        if len(sigmas):
            left_vectors = products.df.selectExpr(
                "id", *mixed(x_cols, ritz_coeffs / sigmas, "z")
            )
            vectors = vectors.join(_product(by_row, left_vectors, products.rows), "id")
        w_cols = names("w", len(sigmas))
        z_cols = names("z", len(sigmas))
        p_cols = names("p", direction_coeffs.shape[1])
        next_subspace = snapshot(vectors.select("id", *w_cols, *z_cols, *p_cols))
    return (
        next_subspace,
        replace(products, df=products.df.selectExpr(*update_exprs)),
        sigmas,
    )


def _product(matrix: JoinIndex, block: DataFrame, rows: int) -> DataFrame:
    terms = matrix.join(block, rows * len(block.columns))
    return terms.groupBy(col("to").alias("id")).agg(*sums(block.columns[1:], "v"))


def _block_triangular_factor(block: Snapshot) -> np.ndarray:
    return triangular_factor(block.df, block.df.columns[1:])


def _explode_components(subspace: DataFrame, sigmas: np.ndarray) -> DataFrame:
    weights = array(*names("w", len(sigmas))).cast("array<double>")
    return subspace.select("id", posexplode(weights).alias("n", "weight")).select(
        (col("n") + 1).alias("component"),
        col("id").alias("j"),
        get(lit(sigmas.tolist()).cast("array<double>"), "n").alias("sigma"),
        "weight",
    )
