"""Test linear model fitting and tuning against row-based reference implementations."""

from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pytest

from gradecast.columns import FEATURES, MODEL_INPUTS
from gradecast.models import svr
from gradecast.models.training import TrainingSet
from gradecast.plans import activity, fitting, modelling
from tests import brute_force
from tests.brute_force import DesignMatrix
from tests.helpers import assert_same_rows, make_modelling_table, run_sql
from tests.known_values import ALPHAS, L1_RATIOS, SVR_EPSILONS, SVR_PENALTIES

FOLDS = range(1, 6)


def run_sql_to_pandas(statement, data_dir):
    columns, rows = run_sql(statement, data_dir)
    return pd.DataFrame(rows, columns=columns)


def cross_val_score(design, fit, **options):
    return np.mean([design.score(fit, fold, **options) for fold in FOLDS])


@pytest.fixture(scope="module")
def awkward_design(awkward_tables):
    return DesignMatrix.of(
        run_sql_to_pandas(modelling.SPLIT_TRAIN_TEST_SQL, awkward_tables)
    )


@pytest.mark.parametrize(
    ("query", "fit"),
    [
        (fitting.fit_linear, partial(brute_force.ridge, alpha=0)),
        (fitting.fit_ridge, brute_force.ridge),
        (fitting.fit_lasso, partial(brute_force.elastic_net, alpha=0.1, l1_ratio=1)),
        (
            fitting.fit_elastic_net,
            partial(brute_force.elastic_net, alpha=0.1, l1_ratio=0.5),
        ),
    ],
)
def test_coefficients_match_reference(
    spark, awkward_tables, awkward_design, query, fit
):
    expected = zip(
        ["intercept", *MODEL_INPUTS], fit(*awkward_design.train()), strict=True
    )
    assert_same_rows(query(spark, awkward_tables), expected)


def test_fold_scores_match_reference(spark, awkward_tables, awkward_design):
    expected = [
        (
            candidate_id,
            alpha,
            fold,
            sum(awkward_design.fold == fold),
            awkward_design.score(fit, fold),
        )
        for candidate_id, alpha in enumerate(ALPHAS, start=1)
        for fit, fold in product([partial(brute_force.ridge, alpha=alpha)], FOLDS)
    ]
    assert_same_rows(fitting.cross_validate_folds(spark, awkward_tables), expected)


@pytest.mark.parametrize(
    ("query", "fit", "grid"),
    [
        (fitting.tune_ridge, brute_force.ridge, [ALPHAS]),
        (fitting.tune_lasso, partial(brute_force.elastic_net, l1_ratio=1), [ALPHAS]),
        (fitting.tune_elastic_net, brute_force.elastic_net, [ALPHAS, L1_RATIOS]),
    ],
)
def test_grid_search_matches_reference(
    spark, awkward_tables, awkward_design, query, fit, grid
):
    rows = query(spark, awkward_tables).orderBy("candidate").collect()
    best_id = max(rows, key=lambda row: row.mean_r2).candidate
    expected = []
    for candidate_id, params in enumerate(product(*grid), start=1):
        fit_candidate = partial(
            fit, **dict(zip(["alpha", "l1_ratio"], params, strict=False))
        )
        r2_test = (
            awkward_design.score(fit_candidate) if candidate_id == best_id else None
        )
        mean_r2 = cross_val_score(awkward_design, fit_candidate)
        expected.append(
            (candidate_id, *params, mean_r2, candidate_id == best_id, r2_test)
        )
    assert_same_rows(rows, expected, tolerance=1e-6)


def test_svr_minimises_objective(spark, medium_tables, design):
    rows = fitting.fit_linear_svr(spark, medium_tables).collect()
    problem = (*design.train(), 1.0, 0.1)
    objective = brute_force.svr_objective(
        np.array([row.weight for row in rows]), *problem
    )
    assert [row.objective for row in rows] == pytest.approx([objective] * 7)
    assert objective <= 1.001 * brute_force.svr_objective(
        brute_force.svr(*problem), *problem
    )


@pytest.mark.filterwarnings("error:Some fits")
@pytest.mark.parametrize(
    "shape", ["five rows", "exact line", "wide grades", "huge outlier"]
)
def test_svr_grid_minimises_objective_on_edge_cases(spark, shape):
    rng = np.random.default_rng(3)
    inputs = rng.integers(0, 9, size=(5 if shape == "five rows" else 60, 6))
    inputs[:, 5], inputs[:, 4] = 2, inputs[:, 3]
    grades = (
        inputs[:, 0] * 2 if shape == "exact line" else rng.integers(-5, 30, len(inputs))
    )
    if shape == "huge outlier":
        inputs[::20, :4] *= 10**5
    training = TrainingSet.of(make_modelling_table(spark, inputs, grades))
    x, y = DesignMatrix.of(training.rows.toPandas()).train()
    grid = list(product(SVR_PENALTIES, SVR_EPSILONS))
    fits = svr.fit_svr(training, [svr.SvrProblem(*params) for params in grid])
    for params, fit in zip(grid, fits, strict=True):
        minimum = brute_force.svr_objective(
            brute_force.svr(x, y, *params), x, y, *params
        )
        objective = brute_force.svr_objective(fit.coefficients, x, y, *params)
        assert objective <= minimum + max(1e-3 * minimum, 1e-6)


def test_svr_grid_search_matches_reference(spark, medium_tables, design):
    rows = fitting.tune_linear_svr(spark, medium_tables).orderBy("candidate").collect()
    assert [row[1:3] for row in rows] == list(
        product([0.1, 1, 10, 100], [0.01, 0.1, 1, 10])
    )
    [best] = [row for row in rows if row.is_best]
    assert best.mean_r2 == max(row.mean_r2 for row in rows)
    for row in (rows[0], rows[9], rows[14], best):
        fit = partial(brute_force.svr, penalty_c=row.penalty_c, epsilon=row.epsilon)
        assert row.mean_r2 == pytest.approx(cross_val_score(design, fit), abs=0.02)
        assert row.r2_test == (
            pytest.approx(design.score(fit), abs=0.02) if row.is_best else None
        )


def test_input_importance(spark, awkward_tables, awkward_design):
    baseline_r2 = awkward_design.score(brute_force.ridge)
    drop_column_masks = ~np.eye(6, dtype=bool)
    scores = [
        awkward_design.score(brute_force.ridge, columns=mask)
        for mask in drop_column_masks
    ]
    expected = [
        (name, r2, baseline_r2 - r2)
        for name, r2 in zip(MODEL_INPUTS, scores, strict=True)
    ]
    assert_same_rows(fitting.input_importance(spark, awkward_tables), expected)


def test_forward_selection(spark, awkward_tables):
    split_pdf = run_sql_to_pandas(modelling.SPLIT_TRAIN_TEST_SQL, awkward_tables)
    features_pdf = run_sql_to_pandas(activity.LEARNER_FEATURES_SQL, awkward_tables)
    design = DesignMatrix.of(split_pdf.merge(features_pdf), FEATURES)
    selected_indices, expected = [], []
    for step in range(1, 7):
        scores = {
            name: cross_val_score(
                design, brute_force.ridge, columns=[*selected_indices, index]
            )
            for index, name in enumerate(FEATURES)
            if index not in selected_indices
        }
        name = min(
            name for name in scores if scores[name] >= max(scores.values()) - 1e-9
        )
        selected_indices.append(FEATURES.index(name))
        expected.append((step, name, scores[name]))
    assert_same_rows(fitting.forward_feature_selection(spark, awkward_tables), expected)


def ridge_summary(split_pdf):
    """Fit a ridge model and return coefficients, test RMSE, test R-squared and train R-squared."""
    design = DesignMatrix.of(split_pdf)
    x, y = design.train()
    coefficients = brute_force.ridge(x, y)
    _, rmse = design.errors(brute_force.predict(coefficients, design.x))
    r2_train = brute_force.r_squared(y, brute_force.predict(coefficients, x))
    return coefficients, rmse, design.score(brute_force.ridge), r2_train


def test_per_course_models_match_reference(spark, data_dir):
    expected = []
    for (course,) in run_sql("SELECT DISTINCT course_id FROM course_roster", data_dir)[
        1
    ]:
        course_split_sql = f"""
            WITH enrolled AS (
                SELECT raw_grades.* FROM raw_grades JOIN course_roster USING (learner_id)
                WHERE course_id = {course}
            )
            FROM (
                WITH raw_grades AS (FROM enrolled)
                {modelling.SPLIT_TRAIN_TEST_SQL}
            )
        """
        split_pdf = run_sql_to_pandas(course_split_sql, data_dir)
        if len(split_pdf) >= 2:
            coefficients, rmse, r2_test, _ = ridge_summary(split_pdf)
            sizes = split_pdf["split"].value_counts()
            expected.append(
                (course, sizes["train"], sizes["test"], *coefficients, rmse, r2_test)
            )
    assert_same_rows(
        fitting.per_course_models(spark, data_dir), expected, tolerance=1e-7
    )


def test_weekly_models_match_reference(spark, awkward_tables):
    split_pdf = run_sql_to_pandas(modelling.SPLIT_TRAIN_TEST_SQL, awkward_tables)
    split_pdf = split_pdf.drop(columns=list(MODEL_INPUTS))
    weeks = run_sql_to_pandas(
        activity.WEEKLY_LEARNER_INPUTS_SQL, awkward_tables
    ).groupby("week_start")
    expected = [
        (week, *ridge_summary(split_pdf.merge(inputs, how="left").fillna(0))[1:])
        for week, inputs in weeks
    ]
    assert_same_rows(fitting.early_prediction_by_week(spark, awkward_tables), expected)
