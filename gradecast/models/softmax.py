"""Multinomial logistic regression using Newton's method, for many rows and few classes.

MLlib's solver uses only gradients and needs hundreds of passes over the data. Here Spark also
aggregates the Hessian in each pass, reaching the same optimum in ten to twenty passes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gradecast.models.least_squares import ConvergenceError

# Stop when a full step's predicted decrease is at most this fraction of the initial objective.
# The threshold stays above the rounding error of the sums, even when the loss approaches zero.
RELATIVE_TOLERANCE = 1e-13

_BACKTRACKING_FACTOR = 0.25
_SUFFICIENT_DECREASE = 1e-4
_BLOCK_ROWS = 512


class _Objective(NamedTuple):
    value: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_softmax(
    df: DataFrame, num_classes: int, penalty: float, max_passes: int
) -> np.ndarray:
    """Minimise the summed log loss plus `penalty` times sum(w^2) / 2, or raise after `max_passes`.

    The columns of `df` are a zero-based class index, a sample weight, a constant 1 and then the
    features. Returns one row of coefficients per class, intercept first.
    """
    coefs = np.zeros((num_classes, len(df.columns) - 2))
    current = _evaluate_objective(df, coefs, penalty)
    step_size = 1.0
    tolerance = RELATIVE_TOLERANCE * current.value
    for _ in range(1, max_passes):
        step = _newton_step(current)
        predicted_decrease = -np.sum(current.gradient * step) / 2
        if predicted_decrease <= tolerance:
            return coefs + step
        trial_coefs = coefs + step_size * step
        trial = _evaluate_objective(df, trial_coefs, penalty)
        if (
            current.value - trial.value
            >= _SUFFICIENT_DECREASE * step_size * predicted_decrease
        ):
            coefs = trial_coefs
            current = trial
            step_size = min(step_size / _BACKTRACKING_FACTOR, 1.0)
        else:
            step_size *= _BACKTRACKING_FACTOR
    raise ConvergenceError(
        f"The classifier was still improving after {max_passes} passes"
    )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of class logits to log probabilities."""
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _newton_step(objective: _Objective) -> np.ndarray:
    """Solve for the Newton step.

    Shifting all classes equally leaves the probabilities unchanged, so curvature is added in that
    direction to keep the Hessian nonsingular.
    """
    num_classes, width = objective.gradient.shape
    mean_diagonal = (
        objective.curvature.diagonal().reshape(num_classes, width).mean(axis=0)
    )
    damping = np.kron(
        np.full((num_classes, num_classes), 1 / num_classes), np.diag(mean_diagonal)
    )
    return -np.linalg.solve(
        objective.curvature + damping, objective.gradient.ravel()
    ).reshape(num_classes, width)


def _evaluate_objective(
    df: DataFrame, coefficients: np.ndarray, penalty: float
) -> _Objective:
    """Compute the penalised loss, gradient and Hessian in one pass over the data.

    Each partition returns one array, whose size depends only on the number of coefficients.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            np.column_stack([column.to_numpy() for column in batch])
            for batch in batches
        )
        total = sum(
            _evaluate_block(matrix[start : start + _BLOCK_ROWS], coefficients)
            for matrix in matrices
            for start in range(0, len(matrix), _BLOCK_ROWS)
        )
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"sums": [total.tobytes()]})

    partition_sums = df.mapInArrow(sum_partition, "sums binary").collect()
    totals = sum(np.frombuffer(row.sums) for row in partition_sums)
    [loss], gradient, hessian = np.split(totals, [1, 1 + coefficients.size])
    penalties = np.full(coefficients.shape, float(penalty))
    penalties[:, 0] = 0
    return _Objective(
        loss + np.sum(penalties * coefficients**2) / 2,
        gradient.reshape(coefficients.shape) + penalties * coefficients,
        hessian.reshape(coefficients.size, -1) + np.diag(penalties.ravel()),
    )


def _evaluate_block(block: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return the log loss, gradient and Hessian for a block of rows as one flat array."""
    sample_weights, design = block[:, 1], block[:, 2:]
    label_idx = np.arange(len(block)), block[:, 0].astype(int)
    log_probs = log_softmax(design @ coefficients.T)
    residuals = np.exp(log_probs)
    weighted_design = np.sqrt(sample_weights)[:, None] * design
    prob_design = (residuals[:, :, None] * weighted_design[:, None, :]).reshape(
        len(block), -1
    )
    residuals[label_idx] -= 1
    (num_classes, width), class_idx = coefficients.shape, np.arange(len(coefficients))
    hessian = -(prob_design.T @ prob_design).reshape(
        num_classes, width, num_classes, width
    )
    hessian[class_idx, :, class_idx] += (prob_design.T @ weighted_design).reshape(
        num_classes, width, width
    )
    gradient = residuals.T @ (sample_weights[:, None] * design)
    return np.concatenate(
        [[-sample_weights @ log_probs[label_idx]], gradient.ravel(), hessian.ravel()]
    )
