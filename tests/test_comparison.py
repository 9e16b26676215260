"""Tests for model comparison, persistence and scoring, including end-to-end jobs on raw exports."""

from hashlib import md5

import numpy as np
import pytest

from gradecast import cli
from gradecast.columns import MODEL_INPUTS
from gradecast.jobs.score import score
from gradecast.jobs.train import train
from gradecast.models import sensitivity
from gradecast.models.boosting import fit_boosted_trees
from gradecast.models.catalogue import CATALOGUE
from gradecast.models.comparison import (
    predict_with_actuals,
    compare_models,
    score_model,
)
from gradecast.models.forest import fit_forest
from gradecast.models.model import GradeModel
from gradecast.models.scoring import filter_valid_requests
from gradecast.models.store import get_latest_model, load_model, save_model
from gradecast.models.training import TrainingSet
from gradecast.sources.archive import unpack_archive
from gradecast.sources.tables import read_table
from gradecast.sources.versioned import Table
from tests import brute_force
from tests.helpers import assert_same_rows, make_modelling_table

FAST_MODELS = {name: CATALOGUE[name] for name in ("lasso", "linear", "ridge_cv")}


@pytest.fixture(scope="module")
def comparison(training):
    return compare_models(training)


@pytest.fixture(scope="module")
def models(comparison):
    return {entry.model.name: entry.model for entry in comparison.entries}


@pytest.fixture(scope="module")
def predictions(comparison):
    predictions_pdf = comparison.predictions().toPandas()
    return predictions_pdf.pivot(
        index="shuffle_rank", columns="model", values="prediction"
    )


def test_leaderboard_metrics_match_predictions(comparison, predictions, design):
    is_test, expected = design.fold == 0, []
    for order, name in enumerate(CATALOGUE, start=1):
        y_pred = predictions[name].to_numpy()
        r2 = [
            brute_force.r_squared(design.y[mask], y_pred[mask])
            for mask in (is_test, ~is_test)
        ]
        expected.append(
            (name, order, sum(~is_test), sum(is_test), design.errors(y_pred)[1], *r2)
        )
    best = max(expected, key=lambda row: row[5])
    assert_same_rows(
        comparison.leaderboard(), [(*row, row is best, False) for row in expected]
    )
    assert comparison.winner.name == best[0]


def test_boosted_trees_error_is_close_to_regularized_exact_split_reference(
    predictions, design
):
    reference_errors = design.errors(
        brute_force.boosted_trees(*design.train(), design.x)
    )
    assert (
        design.errors(predictions["boosted_trees"]) <= [1.25, 1.1] * reference_errors
    ).all()


@pytest.mark.parametrize(
    "name", ["linear_svr_cv", "logistic", "random_forest", "boosted_trees"]
)
def test_save_and_load_preserves_predictions(
    spark, training, models, predictions, tmp_path, name
):
    save_model(spark, models["ridge"], str(tmp_path))
    save_model(spark, models[name], str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    actual = predict_with_actuals(loaded, training.rows).select(
        "shuffle_rank", "prediction"
    )
    assert loaded.name == name
    assert_same_rows(actual, predictions[name].items(), tolerance=0)


@pytest.mark.parametrize(
    "name", ["lasso", "logistic", "random_forest", "boosted_trees"]
)
def test_cohort_surface_aggregates_per_row_predictions(spark, models, name):
    inputs = [[3, 9, 1, 2, 3, 0], [8, 1, 1, 2, 3, 0], [2, 2, 7, 0, 9, 4]]
    table = make_modelling_table(spark, inputs, [0, 0, 0])
    grid = {
        row[:2]: row
        for row in sensitivity.predict_cohort_surface(table, models[name]).collect()
    }
    assert len(grid) == 900
    for i, j in [(0, 29), (17, 4)]:
        days, interactions = 1.0 + j, 5 + 95 * i / 29
        grid_point_df = table.selectExpr(
            f"{days}D AS active_days",
            f"{interactions}D AS active_interactions",
            *MODEL_INPUTS[2:],
        )
        y_pred = [
            row.prediction for row in models[name].predict(grid_point_df).collect()
        ]
        expected = (
            i,
            j,
            days,
            interactions,
            name,
            np.mean(y_pred),
            min(y_pred),
            max(y_pred),
        )
        assert_same_rows([grid[i, j]], [expected])


@pytest.mark.parametrize("name", ["logistic", "random_forest", "boosted_trees"])
def test_each_model_type_scores_edge_case_requests(
    spark, awkward_tables, models, tmp_path, name
):
    save_model(spark, models[name], f"{tmp_path}/model")
    requests = read_table(spark, awkward_tables, "scoring_requests")
    scored = score(requests, f"{tmp_path}/model", f"{tmp_path}/output")
    expected = (
        models[name]
        .predict(filter_valid_requests(requests))
        .select("request_id", "prediction")
    )
    assert scored.count() == requests.count()
    assert_same_rows(scored.dropna().select("request_id", "prediction"), expected)
    surfaces = Table(spark, f"{tmp_path}/output/surfaces").read()
    assert surfaces.dropna().count() == 900 * expected.count()


def test_tree_models_outperform_linear_models_on_nonlinear_grades(spark):
    """The data includes a constant feature, duplicate inputs and a shared account's outlier counts."""
    inputs = np.random.default_rng(5).integers(0, 10, size=(300, 6)) * [
        1,
        1,
        1,
        1,
        1,
        0,
    ]
    inputs[:30], inputs[30:34] = inputs[0], 10**9
    grades = np.where((inputs[:, 0] > 2) & (inputs[:, 0] < 7), 16, 5) + (
        inputs[:, 1] > 4
    )
    catalogue = FAST_MODELS | {
        "random_forest": lambda training_set: fit_forest(training_set, trees=10),
        "boosted_trees": lambda training_set: fit_boosted_trees(training_set, trees=8),
    }
    comparison = compare_models(
        TrainingSet.of(make_modelling_table(spark, inputs, grades)), catalogue
    )
    assert [entry.scores.r2_test > 0.95 for entry in comparison.entries] == [
        0,
        0,
        0,
        1,
        1,
    ]
    assert comparison.winner.name not in FAST_MODELS


def test_all_models_fit_constant_grade_exactly(spark):
    inputs = np.random.default_rng(0).integers(0, 5, size=(9, 6))
    catalogue = CATALOGUE | {
        "boosted_trees": lambda training_set: fit_boosted_trees(training_set, trees=3)
    }
    comparison = compare_models(
        TrainingSet.of(make_modelling_table(spark, inputs, [13] * 9)), catalogue
    )
    scores = comparison.leaderboard().select("rmse", "r2_test", "r2_train")
    assert_same_rows(scores, [(0.0, 1.0, 1.0)] * 12)
    assert comparison.winner.name == "linear"


def test_fewer_than_five_training_rows_raises(spark):
    with pytest.raises(ValueError, match="found 4"):
        compare_models(
            TrainingSet.of(make_modelling_table(spark, np.ones((7, 6)), range(7)))
        )


def test_resumed_comparison_fits_only_missing_models(spark, training, tmp_path):
    def failing_fit(training_set):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        compare_models(training, FAST_MODELS | {"linear": failing_fit}, str(tmp_path))
    resumed = compare_models(
        training,
        FAST_MODELS | {"lasso": failing_fit, "ridge_cv": failing_fit},
        str(tmp_path),
    )
    assert [entry.reused for entry in resumed.entries] == [True, False, True]
    uninterrupted = compare_models(training, FAST_MODELS)
    assert_same_rows(
        resumed.leaderboard().drop("reused"), uninterrupted.leaderboard().drop("reused")
    )

    modified_training = TrainingSet.of(training.rows.where("shuffle_rank > 1"))
    retrained = compare_models(modified_training, FAST_MODELS, str(tmp_path))
    assert not any(entry.reused for entry in retrained.entries)


def test_failed_save_preserves_previous_model(spark, models, tmp_path):
    class FailingSavePredictor:
        kind = "linear"

        def save(self, path):
            spark.range(1).write.parquet(f"{path}/part")
            raise InterruptedError

    save_model(spark, models["ridge"], str(tmp_path))
    with pytest.raises(InterruptedError):
        save_model(
            spark,
            GradeModel("new", models["ridge"].scaling, FailingSavePredictor()),
            str(tmp_path),
        )
    assert load_model(spark, str(tmp_path)) == models["ridge"]


def test_missing_model_raises(spark, small_tables, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    with pytest.raises(LookupError):
        get_latest_model(read_table(spark, small_tables, "saved_models").limit(0))


def test_training_and_scoring_from_raw_exports(spark, medium_tables, tmp_path):
    logs_dir, grades_dir = (
        unpack_archive(read_table(spark, medium_tables, name), f"{tmp_path}/{name}")
        for name in ("log_files", "grade_files")
    )
    model_path = f"{tmp_path}/model"
    output_dir = f"{tmp_path}/output"
    [best] = (
        train(spark, logs_dir, grades_dir, model_path, output_dir)
        .where("is_best")
        .collect()
    )
    requests_path = f"{medium_tables}/scoring_requests.parquet"
    cli.main(
        [
            "score",
            "--requests",
            requests_path,
            "--model",
            model_path,
            "--output",
            output_dir,
        ]
    )

    def read_output(name):
        return Table(spark, f"{output_dir}/{name}").read()

    split_df = TrainingSet.of(read_output("modelling_table")).rows
    graded = read_output("modelling_table").select("learner_id", "grade").collect()
    graded.sort(
        key=lambda row: (md5(f"42:{row.learner_id}".encode()).hexdigest(), row.grade)
    )
    test_predictions = read_output("test_predictions").where("model = 'boosted_trees'")
    assert_same_rows(
        test_predictions.select("learner_id", "grade"),
        graded[: -(-3 * len(graded) // 10)],
    )
    assert score_model(load_model(spark, model_path), split_df).rmse == pytest.approx(
        best.rmse
    )
    scored = read_output("predictions").collect()
    assert {row.model for row in scored} == {best.model}
    assert all(row.is_valid == (row.prediction is not None) for row in scored)
    expected_counts = {
        "modelling_table": best.train_rows + best.test_rows,
        "preview": 5,
        "feature_correlation": 289,
        "input_correlation": 49,
        "test_predictions": 12 * best.test_rows,
        "leaderboard": 12,
        "predictions": spark.read.parquet(requests_path).count(),
        "surfaces": 900 * sum(row.is_valid for row in scored),
    }
    assert {
        name: read_output(name).count() for name in expected_counts
    } == expected_counts
    assert read_output("learner_activity").where("activity_rank = 1").count() == 1


def test_training_validates_input_directories_before_writing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        cli.main(
            [
                "train",
                f"--logs={tmp_path}",
                "--grades=nowhere",
                f"--model={tmp_path}/model",
            ]
        )
    assert not list(tmp_path.iterdir())
