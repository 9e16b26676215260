"""Logistic regression converges in few passes on a large dataset with few grade classes."""

import numpy as np
import pytest

from gradecast.models import store
from gradecast.models.catalogue import fit_model
from gradecast.models.least_squares import ConvergenceError
from gradecast.models.logistic import fit_logistic
from gradecast.models.training import TrainingSet
from tests import brute_force
from tests.helpers import assert_same_rows, finished_stages, make_modelling_table


def make_large_training_set(spark, noise=3.0, outlier_scale=1):
    rng = np.random.default_rng(0)
    inputs = rng.poisson(rng.gamma(3, size=(3_000, 1)) * [4, 6, 1, 1, 1, 0])
    class_indices = np.digitize(
        inputs[:, 0] + rng.normal(0, noise, size=3_000), [6, 12, 20]
    )
    inputs[:10] *= outlier_scale
    return TrainingSet.of(
        make_modelling_table(
            spark, inputs, np.array([-3, 7, 12, 10**12])[class_indices]
        )
    )


@pytest.fixture(scope="module")
def many(spark):
    return make_large_training_set(spark)


def test_large_dataset_converges_to_reference_in_few_passes(spark, many):
    with finished_stages(spark) as stages:
        model = fit_logistic(many)
    assert 0 < len(stages) <= 30
    actual_pdf = (
        model.classify(many.rows, many.scaling).toPandas().sort_values("shuffle_rank")
    )
    design = brute_force.DesignMatrix.of(many.rows.toPandas())
    classes, expected_probs = brute_force.logistic_probabilities(
        *design.train(), design.x
    )
    assert actual_pdf["probability"].to_numpy() == pytest.approx(
        expected_probs.max(axis=1), rel=1e-7
    )
    assert np.array_equal(
        actual_pdf["prediction"], classes[expected_probs.argmax(axis=1)]
    )


@pytest.mark.parametrize(("noise", "busiest"), [(0, 1), (3, 100), (0, 10**6)])
def test_gradient_converges_to_zero_with_separable_classes_and_outliers(
    spark, noise, busiest
):
    training = make_large_training_set(spark, noise, busiest)
    model = fit_logistic(training, penalty_c=2.0, max_passes=60)
    x, y = brute_force.DesignMatrix.of(training.rows.toPandas()).train()
    x = np.c_[np.ones(len(x)), x]
    coefficients = np.array(model.coefficients)
    logits = x @ coefficients.T
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    residuals = exp_logits / exp_logits.sum(axis=1, keepdims=True) - (
        y[:, None] == model.grades
    )
    assert 2.0 * residuals.T @ x + coefficients * (np.arange(7) > 0) == pytest.approx(
        0, abs=1e-6
    )


def test_classifier_save_load_round_trip(spark, many, tmp_path):
    model = fit_model(many, "logistic")
    store.save_model(spark, model, str(tmp_path))
    loaded_model = store.load_model(spark, str(tmp_path))
    assert_same_rows(
        loaded_model.predict(many.rows), model.predict(many.rows), tolerance=0
    )


def test_exceeding_max_passes_raises_convergence_error(many):
    with pytest.raises(ConvergenceError):
        fit_logistic(many, max_passes=3)
