"""Least-squares solvers and metrics computed from moments aggregated by Spark.

The last column of the moments is the grade and the others are the features. Coefficients start with
the intercept, which is never penalised. Everything but `elastic_net` also accepts batched moments.

MLlib's `LinearRegression` uses the same sufficient statistics, but it would recompute them for each
of the several hundred fits in a model comparison.
"""

import numpy as np

from gradecast.operators.moments import Moments

# Relative to the largest value, anything below this is floating-point noise.
_NUMERICAL_TOLERANCE = 1e-13


class ConvergenceError(ArithmeticError):
    """Raised when a solver fails to converge. Unconverged fits are never returned."""


def input_scaling(train_moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return centres and divisors that standardise the features and leave the grade unchanged."""
    is_feature = (
        np.arange(train_moments.mean.shape[-1]) < train_moments.mean.shape[-1] - 1
    )
    divisors = np.where(
        is_feature & (train_moments.deviation > 0), train_moments.deviation, 1.0
    )
    return np.where(is_feature, train_moments.mean, 0.0), divisors


def ridge(moments: Moments, alpha: float) -> np.ndarray:
    """Minimise SSE + alpha * sum(w^2). With alpha 0, return the minimum-norm solution.

    Without a penalty, directions with variance below rounding error are treated as collinear. If
    one still covaries with the grade, raise `ConvergenceError` so that `linear.fit_linear` can use
    its fallback solver.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(moments.scatter[..., :-1, :-1])
    projections = np.einsum(
        "...ij,...i->...j", eigenvectors, moments.scatter[..., :-1, -1]
    )
    max_eigenvalue = eigenvalues[..., -1:]
    above_cutoff = eigenvalues > _NUMERICAL_TOLERANCE * max_eigenvalue
    pc_weights = projections / np.where(above_cutoff, eigenvalues + alpha, np.inf)
    scale = max_eigenvalue * np.abs(pc_weights).sum(axis=-1, keepdims=True)
    scale += np.sqrt(max_eigenvalue * moments.scatter[..., -1, -1:])
    unstable = ~above_cutoff & (np.abs(projections) > _NUMERICAL_TOLERANCE * scale)
    if unstable.any():
        if alpha == 0:
            raise ConvergenceError(
                "The inputs are too nearly collinear for their moments"
            )
        pc_weights = np.where(
            unstable, projections / (np.maximum(eigenvalues, 0) + alpha), pc_weights
        )
    weights = np.einsum("...ij,...j->...i", eigenvectors, pc_weights)
    return _with_intercept(
        moments, np.where(moments.deviation[..., :-1] > 0, weights, 0.0)
    )


def lasso(moments: Moments, alpha: float) -> np.ndarray:
    """Minimise SSE / 2n + alpha * sum(|w|)."""
    return elastic_net(moments, alpha, l1_ratio=1.0)


def elastic_net(
    moments: Moments, alpha: float, l1_ratio: float, max_sweeps: int = 10_000
) -> np.ndarray:
    """Minimise SSE / 2n + alpha * (l1_ratio * sum(|w|) + (1 - l1_ratio) * sum(w^2) / 2).

    Coordinate descent (Friedman, Hastie and Tibshirani, 2010) selects the active set. It converges
    slowly on correlated features, so the active weights are solved exactly after each sweep.
    """
    covariance = moments.scatter / max(moments.count, 1)
    target_cov = covariance[:-1, -1]
    l1_penalty = alpha * l1_ratio
    hessian = covariance[:-1, :-1] + (alpha - l1_penalty) * np.eye(len(target_cov))
    weights = np.zeros(len(target_cov))
    for _ in range(max_sweeps):
        for j in np.flatnonzero(np.diag(hessian)):
            residual_cov = (
                target_cov[j] - hessian[j] @ weights + hessian[j, j] * weights[j]
            )
            weights[j] = (
                residual_cov - np.clip(residual_cov, -l1_penalty, l1_penalty)
            ) / hessian[j, j]
        weights = _solve_active_set(weights, hessian, target_cov, l1_penalty)
        tolerance = 8 * np.spacing(np.abs(hessian) @ np.abs(weights))
        tolerance += _NUMERICAL_TOLERANCE * np.abs(target_cov).max()
        if (np.abs(target_cov - hessian @ weights) <= l1_penalty + tolerance).all():
            return _with_intercept(moments, weights)
    raise ConvergenceError(f"The elastic net has not converged in {max_sweeps} sweeps")


def mean_squared_error(moments: Moments, coefficients: np.ndarray) -> np.ndarray:
    """Return a linear model's MSE on the rows summarised by `moments`, or NaN if there are none."""
    intercept = coefficients[..., :1]
    weights = coefficients[..., 1:]
    residual_weights = np.concatenate([weights, -np.ones_like(intercept)], axis=-1)
    bias = intercept[..., 0] + np.sum(residual_weights * moments.mean, axis=-1)
    centred_sse = np.einsum(
        "...i,...ij,...j->...", residual_weights, moments.scatter, residual_weights
    )
    return bias**2 + np.maximum(centred_sse, 0) / np.where(
        moments.count > 0, moments.count, np.nan
    )


def r_squared(moments: Moments, coefficients: np.ndarray) -> np.ndarray:
    """Return a linear model's R-squared as in `functions.metrics.r_squared`, with NaN for null."""
    mse = mean_squared_error(moments, coefficients)
    variance = moments.deviation[..., -1] ** 2
    r2 = 1 - mse / np.where(variance > 0, variance, np.nan)
    is_perfect = np.sqrt(mse) <= _NUMERICAL_TOLERANCE * np.maximum(
        np.abs(moments.mean[..., -1]), 1
    )
    return np.where(moments.count < 2, np.nan, np.where(variance > 0, r2, is_perfect))


def _with_intercept(moments: Moments, weights: np.ndarray) -> np.ndarray:
    intercept = moments.mean[..., -1] - np.sum(
        moments.mean[..., :-1] * weights, axis=-1
    )
    return np.concatenate([intercept[..., None], weights], axis=-1)


def _solve_active_set(
    weights: np.ndarray, hessian: np.ndarray, target_cov: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Jointly optimise the nonzero weights, dropping any that reach 0 from the active set."""
    weights = weights.copy()
    while len(active := np.flatnonzero(weights)):
        neg_gradient = (
            target_cov[active]
            - hessian[active] @ weights
            - l1_penalty * np.sign(weights[active])
        )
        block = hessian[np.ix_(active, active)]
        step = np.linalg.solve(
            block + _NUMERICAL_TOLERANCE * np.diag(np.diag(block)), neg_gradient
        )
        overshoot = -step / weights[active]
        if overshoot.max() < 1:
            weights[active] += step
            break
        weights[active] += step / overshoot.max()
        weights[active[overshoot.argmax()]] = 0.0
    return weights
