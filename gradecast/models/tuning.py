"""Grid search with cross-validation for the linear models.

A linear model's score on a fold is computed from that fold's moments, so scoring needs no scan.
Scaling is fitted once on the full train split and is not refitted per fold.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from gradecast.models import least_squares
from gradecast.models.model import LinearPredictor
from gradecast.models.svr import SvrProblem, fit_svr
from gradecast.models.training import TrainingSet
from gradecast.operators.frames import create_summary_df

# Default hyperparameter grids.
ALPHAS = (1e-8, 1e-4, 1e-3, 1e-2, 1, 5, 10, 20, 30, 50, 100, 200)
L1_RATIOS = (0.1, 0.3, 0.5, 0.7, 0.9)
SVR_PENALTIES = (0.1, 1, 10, 100)
SVR_EPSILONS = (0.01, 0.1, 1, 10)

Hyperparameters = dict[str, float]
# Returns coefficients for each (hyperparameters, held-out fold) pair. None uses all train rows.
BatchFitFn = Callable[[list[tuple[Hyperparameters, int | None]]], list[np.ndarray]]


@dataclass(frozen=True)
class GridSearchResult:
    """Each candidate's R-squared per fold and its coefficients refitted on the full train split."""

    training: TrainingSet
    candidates: list[Hyperparameters]
    fold_scores: list[dict[int, float]]
    refits: list[np.ndarray]

    @property
    def mean_scores(self) -> list[float]:
        return [mean_score(list(scores.values())) for scores in self.fold_scores]

    @property
    def best(self) -> int:
        return best_index(self.mean_scores)

    def winner(self) -> LinearPredictor:
        return LinearPredictor.of(self.refits[self.best])

    def summary(self) -> DataFrame:
        """Return one row per candidate. Only the best candidate is scored on the test split."""
        best = self.best
        r2_test = float(least_squares.r_squared(self.training.test, self.refits[best]))
        rows = [
            (index, score, index == best, r2_test if index == best else None)
            for index, score in enumerate(self.mean_scores)
        ]
        return self._frame(rows, "mean_r2 double, is_best boolean, r2_test double")

    def by_fold(self) -> DataFrame:
        """Return one row per candidate and fold."""
        rows = [
            (index, fold, int(self.training.folds[fold].count), score)
            for index, scores in enumerate(self.fold_scores)
            for fold, score in scores.items()
        ]
        return self._frame(rows, "fold int, fold_rows bigint, r2 double")

    def _frame(self, rows: list[tuple], schema: str) -> DataFrame:
        param_schema = ", ".join(f"{name} double" for name in self.candidates[0])
        return create_summary_df(
            self.training.rows.sparkSession,
            (
                (index + 1, *self.candidates[index].values(), *rest)
                for index, *rest in rows
            ),
            f"candidate int, {param_schema}, {schema}",
        )


def tune_ridge(
    training: TrainingSet, alphas: Sequence[float] = ALPHAS
) -> GridSearchResult:
    """Run a grid search over `alphas` for `least_squares.ridge`."""
    return _run_grid_search(
        training, _make_moments_fit(training, least_squares.ridge), alpha=alphas
    )


def tune_lasso(
    training: TrainingSet, alphas: Sequence[float] = ALPHAS
) -> GridSearchResult:
    """Run a grid search over `alphas` for `least_squares.lasso`."""
    return _run_grid_search(
        training, _make_moments_fit(training, least_squares.lasso), alpha=alphas
    )


def tune_elastic_net(
    training: TrainingSet,
    alphas: Sequence[float] = ALPHAS,
    l1_ratios: Sequence[float] = L1_RATIOS,
) -> GridSearchResult:
    """Run a grid search over `alphas` and `l1_ratios` for `least_squares.elastic_net`."""
    fit_batch = _make_moments_fit(training, least_squares.elastic_net)
    return _run_grid_search(training, fit_batch, alpha=alphas, l1_ratio=l1_ratios)


def tune_svr(
    training: TrainingSet,
    penalties: Sequence[float] = SVR_PENALTIES,
    epsilons: Sequence[float] = SVR_EPSILONS,
) -> GridSearchResult:
    """Run a grid search over C and epsilon. All fits share the same passes over the train rows."""

    def fit_batch(
        requests: list[tuple[Hyperparameters, int | None]],
    ) -> list[np.ndarray]:
        problems = [SvrProblem(**params, held_out=fold) for params, fold in requests]
        return [fit.coefficients for fit in fit_svr(training, problems)]

    return _run_grid_search(training, fit_batch, penalty_c=penalties, epsilon=epsilons)


def mean_score(scores: Sequence[float]) -> float:
    """Return the unweighted mean of the non-NaN scores, or NaN if there are none."""
    valid_scores = [score for score in scores if not np.isnan(score)]
    return float(np.mean(valid_scores)) if valid_scores else np.nan


def best_index(scores: Sequence[float | None], tolerance: float = 0.0) -> int:
    """Return the first index scoring within `tolerance` of the best. Missing scores rank last."""
    values = np.array(scores, dtype=float)
    values[np.isnan(values)] = -np.inf
    return int(np.argmax(values >= values.max() - tolerance))


def _make_moments_fit(
    training: TrainingSet, solver: Callable[..., np.ndarray]
) -> BatchFitFn:
    moments = {fold: training.train(fold) for fold in [None, *training.folds]}
    return lambda requests: [
        solver(moments[fold], **params) for params, fold in requests
    ]


def _run_grid_search(
    training: TrainingSet, fit_batch: BatchFitFn, **grid: Sequence[float]
) -> GridSearchResult:
    """Cross-validate and refit all candidates in one batch, which is cheaper than a later refit."""
    candidates = [
        dict(zip(grid, values, strict=True)) for values in product(*grid.values())
    ]
    fit_keys = list(product(range(len(candidates)), [None, *training.folds]))
    coefficients = fit_batch([(candidates[index], fold) for index, fold in fit_keys])
    fits = dict(zip(fit_keys, coefficients, strict=True))
    fold_scores = [
        {
            fold: float(least_squares.r_squared(fold_moments, fits[index, fold]))
            for fold, fold_moments in training.folds.items()
        }
        for index in range(len(candidates))
    ]
    refits = [fits[index, None] for index in range(len(candidates))]
    return GridSearchResult(training, candidates, fold_scores, refits)
