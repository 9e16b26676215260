"""The twelve candidate models for model comparison, listed in tie-breaking order."""

from collections.abc import Callable

from gradecast.models import least_squares, tuning
from gradecast.models.boosting import fit_boosted_trees
from gradecast.models.forest import fit_forest
from gradecast.models.linear import fit_linear
from gradecast.models.logistic import fit_logistic
from gradecast.models.model import GradeModel, LinearPredictor, Predictor
from gradecast.models.svr import SvrProblem, fit_svr
from gradecast.models.training import TrainingSet

FitFn = Callable[[TrainingSet], Predictor]


def _make_solver_fit(solver: Callable, **hyperparams: float) -> FitFn:
    return lambda training: LinearPredictor.of(solver(training.train(), **hyperparams))


def _make_tuned_fit(tune: Callable[[TrainingSet], tuning.GridSearchResult]) -> FitFn:
    return lambda training: tune(training).winner()


def _fit_svr_predictor(training: TrainingSet) -> LinearPredictor:
    [fit] = fit_svr(training, [SvrProblem()])
    return LinearPredictor.of(fit.coefficients)


CATALOGUE: dict[str, FitFn] = {
    "linear": fit_linear,
    "ridge": _make_solver_fit(least_squares.ridge, alpha=1.0),
    "lasso": _make_solver_fit(least_squares.lasso, alpha=0.1),
    "elastic_net": _make_solver_fit(least_squares.elastic_net, alpha=0.1, l1_ratio=0.5),
    "linear_svr": _fit_svr_predictor,
    "logistic": fit_logistic,
    "ridge_cv": _make_tuned_fit(tuning.tune_ridge),
    "lasso_cv": _make_tuned_fit(tuning.tune_lasso),
    "elastic_net_cv": _make_tuned_fit(tuning.tune_elastic_net),
    "linear_svr_cv": _make_tuned_fit(tuning.tune_svr),
    "random_forest": fit_forest,
    "boosted_trees": fit_boosted_trees,
}


def fit_model(training: TrainingSet, name: str) -> GradeModel:
    """Fit the named catalogue model on the training split."""
    return GradeModel(
        name, training.scaling, CATALOGUE[name](training.require(train_rows=1))
    )
