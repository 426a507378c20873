"""Fit many logistic regressions at once, sharing a few passes over the data.

Each pass is one grouped aggregation that sums the loss, gradient and Hessian of every unconverged
model. Newton's method needs about five passes to reach the optimum to about eight digits.
Spark ML fits one model at a time in dozens of passes, which adds up to hundreds for five folds or
thirty campaigns. A model's rows are never collected in one place, so skew across models is safe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from campaign_engine.errors import ModelError
from campaign_engine.frames import create_local_df
from campaign_engine.functions.numeric import logistic
from campaign_engine.functions.sql import aliased_columns
from campaign_engine.model import Bounds

MODEL_KEY = "model_key"

MAX_PASSES = 200

# The final step is applied without re-checking the loss. Convergence is quadratic, so the
# remaining error is about the square of that step.
_STEP_TOLERANCE = 5e-5
_LOSS_NOISE = 1e-11

_PARAMETER_SCHEMA = (
    f"{MODEL_KEY} bigint, buyer_weight double, other_weight double,"
    " lower array<double>, upper array<double>, centre array<double>, scale array<double>,"
    " weights array<double>"
)


@dataclass(frozen=True)
class Objective:
    """Weighted log loss on clipped features, plus `penalty` / 2 times the squared coefficients."""

    bounds: Sequence[Bounds]
    buyer_weight: float = 1.0
    other_weight: float = 1.0
    penalty: float = 0.0
    step_tolerance: float = _STEP_TOLERANCE


@dataclass(frozen=True)
class Optimum:
    intercept: float
    coefficients: tuple[float, ...]


def minimize(
    patterns: DataFrame, features: Sequence[str], objectives: Mapping[int, Objective]
) -> dict[int, Optimum]:
    """Minimize each objective over its rows in the materialized DataFrame `patterns`.

    Each row is a covariate pattern: `MODEL_KEY`, the feature values, and the `n_converters` and
    `n_non_converters` counts for those values.
    """
    solvers = {key: _NewtonSolver(objective) for key, objective in objectives.items()}
    aggregator = _DerivativeAggregator(features)
    for _ in range(MAX_PASSES):
        active_solvers = {
            key: solver for key, solver in solvers.items() if not solver.finished
        }
        if not active_solvers:
            return {key: solver.optimum() for key, solver in solvers.items()}
        for key, sums in aggregator.at(patterns, active_solvers).collect():
            solvers[key].advance(*aggregator.unpack(sums))
    raise ModelError(f"The fit did not converge in {MAX_PASSES} passes.")


def log_loss(logit: str, positives: str, negatives: str) -> str:
    """Build overflow-safe SQL for the total log loss of the given class counts at one logit."""
    common_term = f"({positives} + {negatives}) * log1p(exp(-abs({logit})))"
    return f"({common_term} + if({logit} > 0, {negatives}, {positives}) * abs({logit}))"


class _NewtonSolver:
    """Damped Newton solver for one model, on features centred and scaled by their range."""

    def __init__(self, objective: Objective):
        self.objective = objective
        self.lower, self.upper = np.array(objective.bounds, dtype=float).T
        self.centre, half_range = (
            self.lower / 2 + self.upper / 2,
            self.upper / 2 - self.lower / 2,
        )
        self.scale = np.divide(
            1.0, half_range, out=np.zeros_like(half_range), where=half_range > 0
        )
        self.penalty = np.concatenate([[0.0], objective.penalty * self.scale**2])
        # A feature that is constant after clipping keeps a weight of exactly zero.
        self.free = np.concatenate([[True], half_range > 0])
        self.weights = np.zeros(len(self.free))
        self.step = np.zeros(len(self.free))
        self.best = np.inf
        self.finished = False

    def parameters(self) -> tuple:
        arrays = (self.lower, self.upper, self.centre, self.scale, self.weights)
        class_weights = (self.objective.buyer_weight, self.objective.other_weight)
        return (*class_weights, *(array.tolist() for array in arrays))

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step, or backtrack by halving the last step if the loss increased."""
        penalized_loss = loss + self.penalty @ self.weights**2 / 2
        if penalized_loss > self.best * (1 + _LOSS_NOISE):
            self.step /= 2
            self.weights -= self.step
            return
        self.best = penalized_loss
        penalized_gradient = gradient + self.penalty * self.weights
        penalized_hessian = hessian + np.diag(self.penalty)
        self.step[self.free] = -_solve(
            penalized_hessian[np.ix_(self.free, self.free)],
            penalized_gradient[self.free],
        )
        self.weights += self.step
        tolerance = self.objective.step_tolerance * np.maximum(
            1.0, np.abs(self.weights)
        )
        self.finished = bool(np.all(np.abs(self.step) <= tolerance))
        self._recentre(hessian[0, 1:] / hessian[0, 0])

    def optimum(self) -> Optimum:
        coefficients = self.weights[1:] * self.scale
        intercept = self.weights[0] - coefficients @ self.centre
        return Optimum(float(intercept), tuple(coefficients.tolist()))

    def _recentre(self, shift: np.ndarray) -> None:
        """Recentre on the curvature-weighted mean so outliers do not cause ill-conditioning."""
        self.centre += np.divide(
            shift, self.scale, out=np.zeros_like(shift), where=self.free[1:]
        )
        for vector in (self.weights, self.step):
            vector[0] += vector[1:] @ shift


def _solve(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a linear system by least squares with diagonal scaling, tolerating collinearity."""
    scale = 1 / np.sqrt(np.maximum(np.diag(matrix), np.finfo(float).tiny))
    return scale * np.linalg.lstsq(matrix * np.outer(scale, scale), rhs * scale)[0]


class _DerivativeAggregator:
    """Aggregation for one pass. Parameters are joined as data, so Spark compiles it only once."""

    def __init__(self, features: Sequence[str]):
        scaled_features = {
            f"x{i}": f"(least(greatest({name}, lower[{i}]), upper[{i}]) - centre[{i}]) * scale[{i}]"
            for i, name in enumerate(features)
        }
        inputs = ["1D", *scaled_features]
        self._size = len(inputs)
        pairs = combinations_with_replacement(inputs, 2)
        terms = [
            log_loss("z", "buyers", "others"),
            *(f"residual * {x}" for x in inputs),
            *(f"curvature * {x} * {y}" for x, y in pairs),
        ]
        self._steps = [
            aliased_columns(
                **scaled_features,
                buyers="n_converters * buyer_weight",
                others="n_non_converters * other_weight",
            ),
            aliased_columns(
                z=" + ".join(f"weights[{i}] * {x}" for i, x in enumerate(inputs))
            ),
            # Compute q directly, since 1 - p loses all precision as p approaches 1.
            aliased_columns(p=logistic("z"), q=logistic("-z")),
            aliased_columns(
                residual="others * p - buyers * q",
                curvature="(buyers + others) * p * q",
            ),
        ]
        self._sums = aliased_columns(
            sums=f"array({', '.join(f'sum({term})' for term in terms)})"
        )

    def at(
        self, patterns: DataFrame, solvers: Mapping[int, _NewtonSolver]
    ) -> DataFrame:
        rows = ((key, *solver.parameters()) for key, solver in solvers.items())
        parameters = create_local_df(patterns.sparkSession, rows, _PARAMETER_SCHEMA)
        df = patterns.join(broadcast(parameters), MODEL_KEY)
        for columns in self._steps:
            df = df.select("*", *columns)
        return df.groupBy(MODEL_KEY).agg(*self._sums)

    def unpack(self, sums: Sequence[float]) -> tuple[float, np.ndarray, np.ndarray]:
        """Unpack one model's sums into its loss, gradient and symmetric Hessian."""
        upper_triangle = np.zeros((self._size, self._size))
        upper_triangle[np.triu_indices(self._size)] = sums[1 + self._size :]
        return (
            sums[0],
            np.array(sums[1 : 1 + self._size]),
            upper_triangle + np.triu(upper_triangle, 1).T,
        )
