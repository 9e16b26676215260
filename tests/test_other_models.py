"""Test logistic regression and tree models against row-based reference implementations."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from gradecast.models import branches, forest
from gradecast.models.boosting import fit_boosted_trees
from gradecast.models.comparison import predict_with_actuals
from gradecast.models.logistic import fit_logistic
from gradecast.models.model import GradeModel
from gradecast.models.training import TrainingSet
from gradecast.plans import fitting
from tests import brute_force
from tests.brute_force import DesignMatrix
from tests.helpers import make_modelling_table


def in_order(df):
    return df.toPandas().sort_values("shuffle_rank")


def collect_predictions(training, fitted):
    model = GradeModel("trees", training.scaling, fitted)
    return in_order(predict_with_actuals(model, training.rows))["prediction"].to_numpy()


def assert_most_probable(actual, design):
    classes, expected = brute_force.logistic_probabilities(*design.train(), design.x)
    assert actual["probability"].to_numpy() == pytest.approx(
        expected.max(axis=1), rel=0.01
    )
    assert set(actual["prediction"]) <= set(classes)
    predicted_class_probs = expected[
        np.arange(len(expected)), np.searchsorted(classes, actual["prediction"])
    ]
    assert (predicted_class_probs >= 0.98 * expected.max(axis=1)).all()


def test_logistic_regression(spark, medium_tables, design):
    assert_most_probable(in_order(fitting.fit_logistic(spark, medium_tables)), design)


@pytest.mark.parametrize("grades", [[13], [-4, 10**12], [3, 7, 20]])
def test_logistic_regression_with_few_classes_and_constant_input(spark, grades):
    inputs = np.random.default_rng(1).integers(0, 9, size=(30, 6)) * [1, 1, 1, 1, 1, 0]
    df = make_modelling_table(
        spark, inputs, np.array(grades)[inputs[:, 0] * len(grades) // 9]
    )
    training = TrainingSet.of(df)
    actual = fit_logistic(training).classify(training.rows, training.scaling)
    assert_most_probable(in_order(actual), DesignMatrix.of(training.rows.toPandas()))


def test_boosting_starts_from_mean_and_applies_learning_rate(training, design):
    x, y = design.train()
    expected = np.full(len(y), y.mean())
    for _ in range(3):
        expected += 0.3 * brute_force.tree(x, y - expected, x, depth=2)
    actual = collect_predictions(
        training, fit_boosted_trees(training, trees=3, max_depth=2)
    )
    assert actual[design.fold > 0] == pytest.approx(expected, abs=0.02)


def test_forest_accuracy_is_comparable_to_reference(spark, medium_tables, design):
    actual = in_order(fitting.fit_random_forest(spark, medium_tables))["prediction"]
    x, y = design.train()
    assert (
        design.errors(actual)
        <= 1.1 * design.errors(brute_force.fit_predict_forest(x, y, design.x))
    ).all()
    assert actual.between(y.min(), y.max()).all()


def test_forest_predictions_are_unchanged_above_task_and_broadcast_limits(
    training, monkeypatch
):
    in_task_predictions = collect_predictions(
        training, forest.fit_forest(training, trees=20)
    )
    monkeypatch.setattr(forest, "TASK_POINTS", 60)
    fitted = forest.fit_forest(training, trees=20)
    broadcast_predictions = collect_predictions(training, fitted)
    monkeypatch.setattr(forest, "BROADCAST_NODES", 0)
    assert fitted.top_levels > 2
    assert collect_predictions(training, fitted) == pytest.approx(
        broadcast_predictions, abs=1e-12
    )
    assert broadcast_predictions == pytest.approx(in_task_predictions, abs=1e-9)


def test_forest_partitions_respect_task_row_limit(spark, monkeypatch):
    inputs = np.random.default_rng(0).integers(0, 9, size=(600, 6))
    inputs[:200] = 1
    training = TrainingSet.of(make_modelling_table(spark, inputs, np.arange(600) % 21))
    expected = collect_predictions(training, forest.fit_forest(training, trees=10))
    monkeypatch.setattr(forest, "TASK_ROWS", 150, raising=False)
    partition_ids_df = forest._draw_bootstrap_samples(training, 10).select(
        spark_partition_id().alias("task")
    )
    assert partition_ids_df.toPandas()["task"].value_counts().max() <= 150
    monkeypatch.setattr(forest, "BROADCAST_NODES", 0)
    monkeypatch.setattr(forest, "BLOCK_POINTS", 50)
    assert np.array_equal(
        collect_predictions(training, forest.fit_forest(training, trees=10)), expected
    )


def test_distributed_and_in_task_training_choose_same_splits(training, monkeypatch):
    in_task_predictions = collect_predictions(
        training, forest.fit_forest(training, trees=5, max_depth=2)
    )
    monkeypatch.setattr(forest, "TASK_POINTS", 1)
    distributed_predictions = collect_predictions(
        training, forest.fit_forest(training, trees=5, max_depth=2)
    )
    assert distributed_predictions == pytest.approx(in_task_predictions)


def test_tree_models_are_independent_of_partitioning(training, settings):
    fit_functions = [
        partial(forest.fit_forest, trees=5),
        partial(fit_boosted_trees, trees=3),
    ]
    expected = [collect_predictions(training, fit(training)) for fit in fit_functions]
    settings({"spark.sql.shuffle.partitions": 13, "spark.sql.adaptive.enabled": False})
    repartitioned = TrainingSet.of(training.rows.repartition(5))
    assert repartitioned.scaling == training.scaling
    assert np.array_equal(
        [
            collect_predictions(repartitioned, fit(repartitioned))
            for fit in fit_functions
        ],
        expected,
    )


@pytest.mark.parametrize("depth", [1, 3, 30])
def test_grow_subtree_matches_reference(depth):
    rng = np.random.default_rng(depth)
    points = rng.integers(0, 6, size=(300, 4)).astype(float)
    grades = rng.normal(size=300)
    weights = rng.integers(1, 4, size=300)
    nodes = branches.grow_subtree(1, points, weights, weights * grades, depth, tree=0)
    expected = brute_force.tree(
        points.repeat(weights, axis=0), grades.repeat(weights), points, depth
    )
    assert branches.Subtree.of(nodes).predict(points) == pytest.approx(expected)
