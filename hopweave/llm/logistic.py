"""Sparse logistic regression with non-negative weights, for samples that fit in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hopweave.errors import ConvergenceError

# Pseudo-counts for the negative and positive class, which keep the bias finite.
_PRIOR_COUNTS = 0.5, 0.005


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, lists: pa.ChunkedArray, n_columns: int) -> SparseRows:
        """Build a binary matrix from each row's list of column indices."""
        rows = pc.list_parent_indices(lists).to_numpy()
        columns = pc.list_flatten(lists).to_numpy()
        return cls(rows, columns, np.ones(len(rows)), (len(lists), n_columns))

    def __sub__(self, other: SparseRows) -> SparseRows:
        rows = np.append(self.rows, other.rows)
        columns = np.append(self.columns, other.columns)
        return SparseRows(
            rows, columns, np.append(self.values, -other.values), self.shape
        )

    def by_column(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each column."""
        order = np.argsort(self.columns, kind="stable")
        offsets = np.cumsum(np.bincount(self.columns, minlength=self.shape[1]))
        return [
            (self.rows[idx], self.values[idx]) for idx in np.split(order, offsets)[:-1]
        ]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    counts: np.ndarray,
    differences: SparseRows,
    penalties: np.ndarray,
    scales: np.ndarray,
    tolerance: float = 1e-3,
    max_iter: int = 20_000,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias for binary ``features`` by coordinate descent.

    The objective is the log loss weighted by ``counts``, plus the squared logit of each row of
    ``differences`` weighted by ``penalties``. Each weight has a zero-mean Gaussian prior whose
    standard deviation is given by ``scales``.
    """
    weights, bias = np.zeros(features.shape[1]), 0.0
    logits = np.zeros(features.shape[0])
    logit_diffs = np.zeros(differences.shape[0])
    columns = list(zip(features.by_column(), differences.by_column()))
    is_full_sweep = True
    for _ in range(max_iter):
        max_step = 0.0
        for _ in range(3):
            p, q = sigmoid(logits), sigmoid(bias)
            grad = counts @ (p - labels) + sum(_PRIOR_COUNTS) * q - _PRIOR_COUNTS[1]
            step = _compute_newton_step(
                grad, counts @ (p * (1 - p)) + sum(_PRIOR_COUNTS) * q * (1 - q)
            )
            bias = bias + step
            logits = logits + step
            max_step = max(max_step, abs(step))
        for k in range(len(weights)) if is_full_sweep else np.flatnonzero(weights):
            (rows, _), (pairs, signs) = columns[k]
            p = sigmoid(logits[rows])
            n = counts[rows]
            ridge = scales[k] ** -2
            grad = n @ (p - labels[rows]) + 2 * penalties[pairs] @ (
                signs * logit_diffs[pairs]
            )
            hess = n @ (p * (1 - p)) + 2 * penalties[pairs].sum()
            step = max(
                _compute_newton_step(grad + ridge * weights[k], hess + ridge),
                -weights[k],
            )
            weights[k] += step
            logits[rows] += step
            logit_diffs[pairs] += signs * step
            max_step = max(max_step, abs(step))
        if is_full_sweep and max_step < tolerance:
            return weights, float(bias)
        is_full_sweep = max_step < tolerance
    raise ConvergenceError(f"the weights did not settle in {max_iter} sweeps")


def _compute_newton_step(grad: float, hess: float) -> float:
    """Return a Newton step, damped so that the logistic loss cannot increase (Bach, 2010)."""
    return -np.sign(grad) * np.log1p(abs(grad) / max(hess, 1e-12))
