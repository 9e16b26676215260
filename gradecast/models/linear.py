"""Ordinary least squares that remains numerically accurate with extreme outliers."""

import numpy as np
from pyspark.sql.functions import col

from gradecast.models.least_squares import ConvergenceError, input_scaling, ridge
from gradecast.models.model import LinearPredictor
from gradecast.models.training import TrainingSet
from gradecast.operators.moments import compute_table_moments

# A standard deviation below this fraction of the largest one is row-level rounding error.
_ROW_TOLERANCE = 1e-13


def fit_linear(training: TrainingSet) -> LinearPredictor:
    """Fit OLS from the moments, falling back to principal axes if they are ill-conditioned."""
    try:
        return LinearPredictor.of(ridge(training.train(), alpha=0.0))
    except ConvergenceError:
        return LinearPredictor.of(_fit_on_principal_axes(training))


def _fit_on_principal_axes(training: TrainingSet) -> np.ndarray:
    """Project the rows onto the features' principal axes, recompute the moments and solve.

    Very large counts from a shared account can push the variance in all other directions below the
    moments' rounding error. Projecting each direction into its own column restores full precision
    (Yamamoto et al., "Roundoff Error Analysis of the CholeskyQR2 Algorithm", 2015). Any remaining
    loss is below the precision of the rows themselves.
    """
    _, eigenvectors = np.linalg.eigh(training.train().scatter[:-1, :-1])
    projected_cols = [
        sum(col(name) * loading for name, loading in zip(training.inputs, axis)).alias(
            f"axis_{i}"
        )
        for i, axis in enumerate(eigenvectors.T.tolist())
    ]
    projected_df = training.scaling.apply(training.train_rows()).select(
        *projected_cols, "grade"
    )
    moments = compute_table_moments(projected_df, projected_df.columns)
    _, divisors = input_scaling(moments)
    stddevs = moments.deviation[:-1]
    divisors[:-1][stddevs < _ROW_TOLERANCE * stddevs.max()] = np.inf
    scatter = moments.rescale(0.0, divisors).scatter
    weights = (
        np.linalg.lstsq(scatter[:-1, :-1], scatter[:-1, -1], _ROW_TOLERANCE)[0]
        / divisors[:-1]
    )
    return np.array(
        [moments.mean[-1] - moments.mean[:-1] @ weights, *eigenvectors @ weights]
    )
