"""Linear support vector regression, which MLlib lacks.

The objective is sum(w^2) / 2 + C * sum(max(|error| - epsilon, 0)). It is minimised in the primal by
Newton steps on a smoothed loss, with less smoothing as the fit converges (Chapelle, 2007). In each
pass Spark aggregates the loss, gradient and Hessian over the training rows. All requested fits share
those passes, so a full cross-validated grid search takes about twenty. A fit stops once the duality
gap guarantees that its unsmoothed objective is within `RELATIVE_GAP` of the minimum.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gradecast.models import least_squares
from gradecast.models.training import TrainingSet
from gradecast.operators.moments import Moments

RELATIVE_GAP = 5e-4
ABSOLUTE_GAP = 5e-7

# Line search step sizes, as fractions of a Newton step. All are evaluated in a single pass.
_STEP_FRACTIONS = np.array([1.0, 0.5, 0.2])
_SMOOTHING_DECAY = 0.3
_BACKTRACKING_FACTOR = 0.1
# Rows per block, small enough for the arrays of all trials to fit in the CPU cache.
_BLOCK_ROWS = 128


@dataclass(frozen=True)
class SvrProblem:
    """Parameters for one fit on the training rows, excluding the `held_out` fold if set."""

    penalty_c: float = 1.0
    epsilon: float = 0.1
    held_out: int | None = None


class SvrFit(NamedTuple):
    coefficients: np.ndarray
    objective: float


def fit_svr(
    training: TrainingSet, problems: Sequence[SvrProblem], max_passes: int = 1_000
) -> list[SvrFit]:
    """Solve all problems in shared passes over the training rows, or raise after `max_passes`."""
    solvers = [
        _SolverState(problem, training.train(problem.held_out)) for problem in problems
    ]
    profiles_df = training.arrange(training.profiles("grade", "fold"))
    scaled_df = training.scaling.apply(profiles_df).withColumn("one", lit(1.0))
    train_df = scaled_df.select(
        "fold", "copies", "one", *training.inputs, "grade"
    ).persist()
    try:
        passes = 0
        while active := [solver for solver in solvers if not solver.is_settled()]:
            if (passes := passes + 1) > max_passes:
                raise least_squares.ConvergenceError(
                    f"Fits are unproven after {max_passes} passes"
                )
            trials = np.vstack([solver.trials() for solver in active])
            stats_by_solver = np.split(
                _aggregate_loss_stats(train_df, trials), len(active)
            )
            for solver, packed_stats in zip(active, stats_by_solver, strict=True):
                solver.advance(
                    _LossStats.unpack(packed_stats, len(training.inputs) + 1)
                )
    finally:
        train_df.unpersist()
    return [solver.best for solver in solvers]


class _LossStats(NamedTuple):
    """Loss statistics summed over the data, with one entry per trial.

    The slope of a row's smoothed loss ranges from -1 to 1. `upward` and `downward` sum
    |slope| * (1, features, grade) over rows with positive and negative residuals respectively.
    `pull_per_smoothing` is the derivative of the negative loss gradient with respect to the
    smoothing parameter, and `curvature` is the Hessian.
    """

    loss: np.ndarray
    smooth_loss: np.ndarray
    upward: np.ndarray
    downward: np.ndarray
    pull_per_smoothing: np.ndarray
    curvature: np.ndarray

    @classmethod
    def unpack(cls, packed: np.ndarray, width: int) -> Self:
        offsets = np.cumsum([width + 1, width + 1, width])
        *vectors, hessian = np.split(packed[:, 2:], offsets, axis=1)
        return cls(
            packed[:, 0], packed[:, 1], *vectors, hessian.reshape(-1, width, width)
        )


def _aggregate_loss_stats(df: DataFrame, trials: np.ndarray) -> np.ndarray:
    """Aggregate the loss statistics for all trials in one pass over the data.

    Each partition returns one array, whose size depends only on the shape of `trials`.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            np.column_stack([column.to_numpy() for column in batch])
            for batch in batches
        )
        total = sum(
            _compute_block_stats(matrix[start : start + _BLOCK_ROWS], trials)
            for matrix in matrices
            for start in range(0, len(matrix), _BLOCK_ROWS)
        )
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"sums": [total.tobytes()]})

    partition_sums = df.mapInArrow(sum_partition, "sums binary").collect()
    return sum(np.frombuffer(row.sums) for row in partition_sums).reshape(
        len(trials), -1
    )


def _compute_block_stats(block: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return packed `_LossStats` for a block of rows, smoothing |x| to sqrt(x^2 + smoothing^2)."""
    fold = block[:, 0]
    counts = block[:, 1]
    values = block[:, 2:]
    design, grade = values[:, :-1], values[:, -1]
    held_out, epsilon, smoothing, coefficients = np.split(trials, [1, 2, 3], axis=1)
    weight = counts * (fold != held_out)
    residual = grade - coefficients @ design.T
    upper = residual - epsilon
    lower = residual + epsilon
    smooth_upper = np.sqrt(upper * upper + smoothing**2)
    smooth_lower = np.sqrt(lower * lower + smoothing**2)
    slope = weight * (upper / smooth_upper + lower / smooth_lower) / 2
    hess_upper = weight / (smooth_upper * smooth_upper * smooth_upper)
    hess_lower = weight / (smooth_lower * smooth_lower * smooth_lower)
    outer_products = (design[:, :, None] * design[:, None, :]).reshape(len(block), -1)
    stats = _LossStats(
        loss=np.sum(weight * np.maximum(np.abs(residual) - epsilon, 0), axis=1),
        smooth_loss=np.sum(
            weight * ((smooth_upper + smooth_lower) / 2 - epsilon), axis=1
        ),
        upward=np.maximum(slope, 0) @ values,
        downward=np.maximum(-slope, 0) @ values,
        pull_per_smoothing=-smoothing
        / 2
        * ((upper * hess_upper + lower * hess_lower) @ design),
        curvature=smoothing**2 / 2 * ((hess_upper + hess_lower) @ outer_products),
    )
    return np.column_stack(stats)


class _SolverState:
    """State of one fit between passes: current iterate, search direction and objective bounds."""

    def __init__(self, problem: SvrProblem, moments: Moments):
        self.problem = problem
        initial_coefs = least_squares.ridge(moments, 1 / problem.penalty_c)
        self.penalised = np.arange(len(initial_coefs)) > 0
        self.origin, self.step = (
            initial_coefs * ~self.penalised,
            initial_coefs * self.penalised,
        )
        self.origin_value = np.inf
        self.smoothing = _SMOOTHING_DECAY * max(moments.deviation[-1], ABSOLUTE_GAP)
        self.best = SvrFit(initial_coefs, np.inf if moments.count else 0.0)
        self.lower_bound = 0.0

    def is_settled(self) -> bool:
        duality_gap = self.best.objective - self.lower_bound
        return duality_gap <= max(RELATIVE_GAP * self.lower_bound, ABSOLUTE_GAP)

    def trials(self) -> np.ndarray:
        """Return one row per trial point: held-out fold, epsilon, smoothing and coefficients."""
        settings = [self.problem.held_out or 0, self.problem.epsilon, self.smoothing]
        return np.array([[*settings, *point] for point in self._points()])

    def advance(self, stats: _LossStats) -> None:
        """Update the bounds, then accept the best trial and compute the next step, or backtrack."""
        points = self._points()
        penalty = np.sum(points[:, 1:] ** 2, axis=1) / 2
        objective = penalty + self.problem.penalty_c * stats.loss
        if objective.min() < self.best.objective:
            self.best = SvrFit(points[objective.argmin()], float(objective.min()))
        bounds = map(self._dual_bound, stats.upward, stats.downward)
        self.lower_bound = max(self.lower_bound, *bounds)

        smooth_objective = penalty + self.problem.penalty_c * stats.smooth_loss
        best_idx = smooth_objective.argmin()
        if smooth_objective[best_idx] > self.origin_value:
            self.step *= _BACKTRACKING_FACTOR
            return
        self.origin, self.origin_value = points[best_idx], smooth_objective[best_idx]
        self._plan_step(_LossStats(*(field[best_idx] for field in stats)))

    def _points(self) -> np.ndarray:
        return self.origin + _STEP_FRACTIONS[:, None] * self.step

    def _plan_step(self, stats: _LossStats) -> None:
        """Compute a Newton step, reducing smoothing once its error exceeds the predicted gain."""
        penalty_c = self.problem.penalty_c
        slope_sums = stats.upward - stats.downward
        neg_gradient = penalty_c * slope_sums[:-1] - self.origin * self.penalised
        hessian = penalty_c * stats.curvature + np.diag(self.penalised)
        self.step = np.linalg.solve(hessian, neg_gradient)

        epsilon_term = self.problem.epsilon * (stats.upward[0] + stats.downward[0])
        smoothing_gap = penalty_c * (
            stats.loss - slope_sums[-1] + slope_sums[:-1] @ self.origin + epsilon_term
        )
        if smoothing_gap > max(
            neg_gradient @ self.step, RELATIVE_GAP * self.best.objective / 3
        ):
            delta = (_SMOOTHING_DECAY - 1) * self.smoothing
            self.step += np.linalg.solve(
                hessian, penalty_c * stats.pull_per_smoothing * delta
            )
            self.smoothing += delta
            self.origin_value = np.inf

    def _dual_bound(
        self, positive_sums: np.ndarray, negative_sums: np.ndarray
    ) -> float:
        """Return a lower bound on the objective by rescaling the slopes to be dual feasible."""
        dual_mass = self.problem.penalty_c * min(positive_sums[0], negative_sums[0])
        if dual_mass == 0:
            return 0.0
        dual_sums = dual_mass * (
            positive_sums / positive_sums[0] - negative_sums / negative_sums[0]
        )
        linear = dual_sums[-1] - 2 * self.problem.epsilon * dual_mass
        quadratic = dual_sums[1:-1] @ dual_sums[1:-1]
        if linear <= 0:
            return 0.0
        return (
            linear - quadratic / 2
            if linear >= quadratic
            else linear**2 / (2 * quadratic)
        )
