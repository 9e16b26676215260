"""Tests that solvers converge to the optimum or raise, even with extreme outliers."""

import numpy as np
import pytest

from gradecast.models import least_squares, tuning
from gradecast.models.catalogue import fit_model
from gradecast.models.comparison import predict_with_actuals
from gradecast.models.least_squares import ConvergenceError
from gradecast.models.logistic import fit_logistic
from gradecast.models.svr import SvrProblem, fit_svr
from gradecast.models.training import TrainingSet
from tests.brute_force import DesignMatrix
from tests.helpers import make_modelling_table


@pytest.mark.parametrize(
    "fit",
    [
        lambda training: least_squares.elastic_net(
            training.train(), 0.1, 0.5, max_sweeps=0
        ),
        lambda training: fit_svr(training, [SvrProblem()], max_passes=1),
        lambda training: fit_logistic(training, max_passes=2),
    ],
    ids=["elastic net", "support vectors", "logistic"],
)
def test_fit_raises_at_iteration_limit(training, fit):
    with pytest.raises(ConvergenceError):
        fit(training)


@pytest.mark.parametrize(
    ("rows", "tasks"), [(400, 2), (99_000, 4), (430_000, 8), (2_600_000, 11)]
)
def test_partition_count_grows_sublinearly_with_row_count(
    training, monkeypatch, rows, tasks
):
    monkeypatch.setattr(TrainingSet, "train_count", rows)
    assert training.arrange(training.profiles()).rdd.getNumPartitions() == tasks


def test_logistic_raises_on_too_many_classes(training):
    with pytest.raises(ValueError, match="more than 3 distinct grades"):
        fit_logistic(training, max_classes=3)


@pytest.mark.parametrize("collinear", [False, True])
def test_least_squares_is_stable_with_extreme_outliers(spark, collinear):
    rng = np.random.default_rng(0)
    inputs = rng.integers(0, 12, size=(624, 6))
    grades = inputs @ [0.5, -0.3, 0.2, 0.1, 0.4, 0] + rng.normal(8, 2, size=624)
    inputs[:4] = rng.integers(5 * 10**7, 2 * 10**8, size=6)
    inputs[:, 5] = inputs[:, 4] if collinear else inputs[:, 5]
    training = TrainingSet.of(make_modelling_table(spark, inputs, grades))
    design = DesignMatrix.of(training.rows.toPandas())
    x, y = design.train()
    expected = y.mean() + x @ np.linalg.lstsq(x, y - y.mean(), rcond=1e-13)[0]
    predictions = predict_with_actuals(
        fit_model(training, "linear"), training.rows
    ).where("split = 'train'")
    actual = predictions.toPandas().sort_values("shuffle_rank")["prediction"].to_numpy()
    assert actual == pytest.approx(expected, abs=1e-4)
    assert np.isfinite(tuning.tune_lasso(training).refits).all()
