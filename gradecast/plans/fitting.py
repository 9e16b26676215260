"""Queries that fit, tune and compare grade models, all on the same split of the modelling table."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gradecast.columns import FEATURES, MODEL_INPUTS
from gradecast.models import grouped, logistic, selection, sensitivity, svr, tuning
from gradecast.models.catalogue import CATALOGUE, fit_model
from gradecast.models.comparison import predict_with_actuals, compare_models
from gradecast.models.model import LinearPredictor
from gradecast.models.store import save_model
from gradecast.models.training import TrainingSet
from gradecast.operators.frames import create_summary_df
from gradecast.plans.common import activity_log, load_labelled_inputs
from gradecast.plans.modelling import modelling_table
from gradecast.sources.tables import read_table
from gradecast.storage import new_work_folder


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinary least squares on the scaled inputs and return the coefficients."""
    return _build_coefficients_df(
        spark, fit_model(_load_training_set(spark, data_dir), "linear").predictor
    )


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression (alpha=1) and return the coefficients."""
    return _build_coefficients_df(
        spark, fit_model(_load_training_set(spark, data_dir), "ridge").predictor
    )


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit lasso regression (alpha=0.1) and return the coefficients; weak ones shrink to 0."""
    return _build_coefficients_df(
        spark, fit_model(_load_training_set(spark, data_dir), "lasso").predictor
    )


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net (alpha=0.1, L1 ratio=0.5) and return the coefficients."""
    return _build_coefficients_df(
        spark, fit_model(_load_training_set(spark, data_dir), "elastic_net").predictor
    )


def fit_linear_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear SVR (C=1, epsilon=0.1) and return the coefficients and objective value."""
    [fit] = svr.fit_svr(
        _load_training_set(spark, data_dir).require(train_rows=1), [svr.SvrProblem()]
    )
    coefficients = _build_coefficients_df(spark, LinearPredictor.of(fit.coefficients))
    return coefficients.withColumn("objective", lit(fit.objective))


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression and return each row's predicted grade class and its probability."""
    training_set = _load_training_set(spark, data_dir).require(train_rows=1)
    predictions = logistic.fit_logistic(training_set).classify(
        training_set.rows, training_set.scaling
    )
    return predictions.select(
        "shuffle_rank", "learner_id", "split", "grade", "prediction", "probability"
    )


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest of 100 fully grown trees and predict each modelling row's grade."""
    training_set = _load_training_set(spark, data_dir)
    return predict_with_actuals(
        fit_model(training_set, "random_forest"), training_set.rows
    )


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 boosted trees of depth 6 and predict each modelling row's grade."""
    training_set = _load_training_set(spark, data_dir)
    return predict_with_actuals(
        fit_model(training_set, "boosted_trees"), training_set.rows
    )


def cross_validate_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out R-squared for each of 12 ridge penalties on each of the five folds."""
    return tuning.tune_ridge(_load_training_set(spark, data_dir)).by_fold()


def tune_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 12 ridge penalties, then refit the best and score it on the test set."""
    return tuning.tune_ridge(_load_training_set(spark, data_dir)).summary()


def tune_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 12 lasso penalties, then refit the best and score it on the test set."""
    return tuning.tune_lasso(_load_training_set(spark, data_dir)).summary()


def tune_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 60 elastic net hyperparameter sets and score the best on the test set."""
    return tuning.tune_elastic_net(_load_training_set(spark, data_dir)).summary()


def tune_linear_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen support vector settings by cross-validated score, with the winner's test score."""
    return tuning.tune_svr(_load_training_set(spark, data_dir)).summary()


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evaluation metrics for the 12 models and save the best with its scaling parameters."""
    comparison = compare_models(_load_training_set(spark, data_dir))
    save_model(spark, comparison.winner, new_work_folder(spark, "model"))
    return comparison.leaderboard().drop("reused")


def resume_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a comparison after six models, resume it and return the full leaderboard."""
    work_dir = new_work_folder(spark, "comparison")
    first_half = dict(islice(CATALOGUE.items(), len(CATALOGUE) // 2))
    compare_models(
        _load_training_set(spark, data_dir),
        first_half,
        progress=f"{work_dir}/candidates",
    )
    comparison = compare_models(
        _load_training_set(spark, data_dir), progress=f"{work_dir}/candidates"
    )
    save_model(spark, comparison.winner, f"{work_dir}/model")
    return comparison.leaderboard()


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual grades for all 12 models on the train and test splits."""
    return compare_models(_load_training_set(spark, data_dir)).predictions()


def cohort_sensitivity_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the best model's sensitivity to active days and interactions over all rows."""
    training_set = _load_training_set(spark, data_dir)
    return sensitivity.predict_cohort_surface(
        training_set.rows, compare_models(training_set).winner
    )


def input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drop-column importance for the six inputs as the decrease in ridge test score."""
    return selection.input_importance(_load_training_set(spark, data_dir))


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select six of the 16 features by cross-validation, to compare with the default inputs."""
    return selection.forward_selection(
        TrainingSet.of(modelling_table(spark, data_dir), FEATURES)
    )


def per_course_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one ridge model per course and return the coefficients and test scores."""
    roster = read_table(spark, data_dir, "course_roster")
    return grouped.fit_ridge_by_course(
        load_labelled_inputs(spark, data_dir), roster
    ).drop("r2_train")


def early_prediction_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate grade predictions using only the activity up to the end of each week."""
    weekly_metrics = grouped.fit_ridge_by_week(
        load_labelled_inputs(spark, data_dir), activity_log(spark, data_dir)
    )
    return weekly_metrics.select("week_start", "rmse", "r2_test", "r2_train")


def _load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.of(load_labelled_inputs(spark, data_dir))


def _build_coefficients_df(
    spark: SparkSession, predictor: LinearPredictor
) -> DataFrame:
    rows = [
        ("intercept", predictor.intercept),
        *zip(MODEL_INPUTS, predictor.weights, strict=True),
    ]
    return create_summary_df(spark, rows, "term string, weight double")
