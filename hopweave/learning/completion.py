"""Low-rank matrix completion by alternating least squares (ALS).

Factors are sent to the partitions whose cells need them, and the normal equations are aggregated in
the task that solves them. Hot rows and columns are pre-aggregated, so their cells never end up in
one task, as they would with MLlib's blocked ALS. Indices may also use all 64 bits. Parameters are
rounded to single precision, which masks differences in summation order across tasks and makes a fit
reproducible.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, stddev_pop

from hopweave.functions.columns import hash_to_fraction, total
from hopweave.functions.vectors import literal, names, noise
from hopweave.matrix.cells import cells
from hopweave.operators.skew import lookup_join
from hopweave.operators.tiles import EdgeTiles
from hopweave.plans.snapshots import Snapshot, snapshot
from hopweave.sources.models import load_model, save_model

# Initial values for the hyperparameter search, and the fraction of cells held out for validation.
_FIRST_RANK, _FIRST_PENALTY = 4, 1.7
_VALIDATION_FRACTION = 0.1


@dataclass(frozen=True)
class FactorModel:
    """Predicts a cell as ``mean`` plus row and column biases plus the dot product of their factors.

    ``rows`` and ``columns`` have the columns ``id, bias, f0, f1, ...`` and each index's ``loss``.
    """

    rows: Snapshot
    columns: Snapshot
    mean: float
    rank: int

    @classmethod
    def fit(
        cls,
        matrix: DataFrame,
        rank: int | None = None,
        penalty: float | None = None,
        tolerance: float = 0.02,
    ) -> FactorModel:
        """Fit a model to the cells of ``matrix``; missing cells are unobserved rather than zero.

        ``penalty`` is in units of the cells' standard deviation, so it suits values of any scale.
        Unless specified, the rank is doubled and the penalty halved or doubled while that lowers
        the RMSE on a 10% validation set by ``tolerance`` standard deviations. The final fit uses
        all cells. Each fit stops when the objective's relative improvement is below ``tolerance``.
        """
        with snapshot(cells(matrix), mean=avg("v"), spread=stddev_pop("v")) as known:
            tuned_model = None
            if rank is None or penalty is None:
                tuned_model, penalty = _tune_hyperparameters(
                    known, rank, penalty, tolerance
                )
            with _open_fitter(known, known.df, tolerance) as fitter:
                final_model = fitter.fit(rank or tuned_model.rank, penalty, tuned_model)
        if tuned_model:
            tuned_model.release()
        return final_model

    def error(self, known: DataFrame) -> float:
        """Return the root mean squared error on ``(i, j, v)`` cells, or 0 if there are none."""
        mse = self.predict(known).selectExpr("avg(pow(predicted - v, 2))").first()[0]
        return math.sqrt(mse or 0.0)

    def release(self) -> None:
        """Release the temporary files of a model that is no longer needed."""
        self.rows.release()
        self.columns.release()

    def predict(self, coordinates: DataFrame) -> DataFrame:
        """Add a ``predicted`` column to ``(i, j)`` rows. Unseen indices contribute zero."""
        joined = coordinates
        factors = names("f", self.rank)
        for index, params in (("i", self.rows), ("j", self.columns)):
            prefixed_cols = [f"{name} AS {index}_{name}" for name in ["bias", *factors]]
            lookup_df = params.df.selectExpr(f"id AS {index}", *prefixed_cols)
            size = params.rows * self.rank
            joined = lookup_join(
                joined, lookup_df, index, "left", size, keys_like=coordinates
            )
        terms = ["i_bias", "j_bias", *(f"i_{f} * j_{f}" for f in factors)]
        prediction = self.mean + expr(
            " + ".join(f"coalesce({term}, 0D)" for term in terms)
        )
        return joined.select(*coordinates.columns, prediction.alias("predicted"))

    def save(self, path: str, replace: bool = False) -> None:
        """Save the factors as the tables ``rows`` and ``columns`` under ``path``."""
        save_model(vars(self), path, replace)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load a saved model from ``path``."""
        return cls(**load_model(spark, path))


def split_train_validation(
    matrix: DataFrame, folds: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Return training and validation cells, holding out those where ``folds`` divides i + j."""
    # Take each index modulo folds first, because their sum could overflow.
    is_held_out = expr(f"pmod(pmod(i, {folds:d}) + pmod(j, {folds:d}), {folds:d}) = 0")
    return cells(matrix).filter(~is_held_out), cells(matrix).filter(is_held_out)


@dataclass(frozen=True)
class _Fitter:
    """Runs ALS on mean-centred cells, partitioned by column and by row for reuse across fits."""

    by_j: EdgeTiles
    by_i: EdgeTiles
    column_ids: DataFrame
    mean: float
    spread: float
    tolerance: float

    def fit(
        self, rank: int, penalty: float, warm_start: FactorModel | None
    ) -> FactorModel:
        """Run ALS from ``warm_start``'s column factors, initialising missing ones with noise."""
        factors = names("f", rank)
        ridge = [1.0] + [penalty * self.spread] * rank
        l2_terms = [
            f"{literal(weight)} * {c} * {c}"
            for weight, c in zip(ridge, ["bias", *factors])
        ]
        metrics = {"loss": total("loss"), "size": total(expr(" + ".join(l2_terms)))}

        def refit(fixed: Snapshot, tiles: EdgeTiles) -> DataFrame:
            return _refit_factors(tiles, fixed.df, factors, ridge)

        columns = snapshot(self._first_columns(factors, warm_start))
        rows = snapshot(refit(columns, self.by_j))
        objective = math.inf
        while True:
            columns = columns.advance(refit(rows, self.by_i), **metrics)
            rows = rows.advance(refit(columns, self.by_j), **metrics)
            prev_objective = objective
            objective = rows.metrics["loss"] + columns.metrics["size"]
            if not 0 < objective < prev_objective * (1 - self.tolerance):
                return FactorModel(rows, columns, self.mean, rank)

    def _first_columns(
        self, factors: list[str], warm_start: FactorModel | None
    ) -> DataFrame:
        scale = literal(self.spread**0.5 / 3)
        defaults = {"bias": "0D", **{f: f"{scale} * {noise('id', f)}" for f in factors}}
        ids = (
            self.column_ids.join(warm_start.columns.df, "id", "left")
            if warm_start
            else self.column_ids
        )
        init_exprs = {
            c: f"coalesce({c}, {sql})" if c in ids.columns else sql
            for c, sql in defaults.items()
        }
        return ids.selectExpr(
            "id", *(f"{sql} AS {column}" for column, sql in init_exprs.items())
        )


@contextmanager
def _open_fitter(
    known: Snapshot, used: DataFrame, tolerance: float
) -> Iterator[_Fitter]:
    mean = float(np.float32(known.metrics["mean"] or 0.0))
    stddev = float(np.float32(known.metrics["spread"] or 0.0)) or 1.0
    centred = used.withColumn("v", col("v") - mean)
    with (
        EdgeTiles(centred.selectExpr("j AS src", "i AS dst", "v"), known.rows) as by_j,
        EdgeTiles(centred.selectExpr("i AS src", "j AS dst", "v"), known.rows) as by_i,
        snapshot(used.selectExpr("j AS id").distinct()) as column_ids,
    ):
        yield _Fitter(by_j, by_i, column_ids.df, mean, stddev, tolerance)


def _tune_hyperparameters(
    known: Snapshot, rank: int | None, penalty: float | None, tolerance: float
) -> tuple[FactorModel, float]:
    """Tune one hyperparameter at a time by validation error; return the best model and penalty."""
    is_validation = hash_to_fraction("i", "j") < _VALIDATION_FRACTION
    validation = known.df.filter(is_validation)
    multipliers = [(2, 1)] * (rank is None) + [(1, 0.5), (1, 2)] * (penalty is None)
    penalty = _FIRST_PENALTY if penalty is None else penalty
    with _open_fitter(known, known.df.filter(~is_validation), tolerance) as fitter:
        best_model = fitter.fit(rank or _FIRST_RANK, penalty, None)
        best_rmse = best_model.error(validation)
        for rank_factor, penalty_factor in multipliers:
            while True:
                trial = fitter.fit(
                    best_model.rank * rank_factor, penalty * penalty_factor, best_model
                )
                if (
                    not (rmse := trial.error(validation))
                    < best_rmse - tolerance * fitter.spread
                ):
                    break
                best_model.release()
                best_model, penalty, best_rmse = trial, penalty * penalty_factor, rmse
            trial.release()
    return best_model, penalty


def _refit_factors(
    tiles: EdgeTiles, fixed: DataFrame, factors: list[str], ridge: list[float]
) -> DataFrame:
    """Solve for each index's bias and factors, given the other side's ``fixed`` parameters.

    ``loss`` is the index's squared error plus its own L2 penalty.
    """
    param_cols = ["bias", *factors]
    fields = [*param_cols, "loss"]
    triu_rows, triu_cols = np.triu_indices(len(fields))

    def read_params(table: pa.Table) -> np.ndarray:
        # Only the initial values need more than single precision.
        params = np.column_stack([table[name].to_numpy() for name in param_cols])
        params_f32 = params.astype(np.float32)
        return params_f32 if np.array_equal(params_f32, params) else params

    def compute_gram_entries(params: np.ndarray, values: np.ndarray) -> np.ndarray:
        terms = np.column_stack(
            [np.ones(len(params)), params[:, 1:], values[:, 0] - params[:, 0]]
        )
        return terms.take(triu_rows, axis=1) * terms.take(triu_cols, axis=1)

    def solve(ids: np.ndarray, sums: np.ndarray) -> pa.Table:
        gram = np.empty((len(ids), len(fields), len(fields)))
        gram[:, triu_rows, triu_cols] = gram[:, triu_cols, triu_rows] = sums
        xtx = gram[:, :-1, :-1]
        xty = gram[:, :-1, -1]
        yty = gram[:, -1, -1]
        solution = np.linalg.solve(xtx + np.diag(ridge), xty[:, :, None])[:, :, 0]
        rounded = solution.astype(np.float32).astype(np.float64)
        loss = yty - (solution * xty).sum(axis=1)
        return pa.table([ids, *rounded.T, loss], names=["id", *fields])

    schema = ", ".join(["id BIGINT", *(f"{name} DOUBLE" for name in fields)])
    return tiles.reduce(
        fixed.select("id", *param_cols),
        read_params,
        compute_gram_entries,
        np.add,
        solve,
        schema,
    )
