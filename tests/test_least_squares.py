"""Test that moment-based and row-based fits match, even on tiny, constant and collinear inputs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from gradecast.models import least_squares
from gradecast.models.tuning import best_index
from gradecast.operators.moments import Moments, compute_table_moments
from tests import brute_force
from tests.known_values import ALPHAS

deterministic_settings = settings(
    derandomize=True, deadline=None, database=None, max_examples=150
)
tables = arrays(
    float, st.tuples(st.integers(1, 12), st.just(7)), elements=st.integers(0, 4)
)


def compute_moments(table):
    centred = table - table.mean(axis=0)
    return Moments(np.array(len(table)), table.mean(axis=0), centred.T @ centred)


@pytest.mark.parametrize(
    ("solve", "options", "weights"),
    [
        (least_squares.ridge, [0], [3, 2, -1]),
        (least_squares.ridge, [1], np.array([3, 2, -1]) * 64 / 65),
        (least_squares.lasso, [0.1], [2.9, 1.9, -0.9]),
        (least_squares.lasso, [2.5], [0.5, 0, 0]),
        (least_squares.elastic_net, [0.1, 0.5], np.array([2.95, 1.95, -0.95]) / 1.05),
    ],
)
def test_solvers_match_closed_form_on_orthogonal_design(solve, options, weights):
    x = 2.0 * ((np.arange(64)[:, None] >> np.arange(6)) & 1) - 1
    moments = compute_moments(np.c_[x, 10 + x @ [3, 2, -1, 0, 0, 0]])
    assert solve(moments, *options) == pytest.approx([10, *weights, 0, 0, 0])


@deterministic_settings
@given(tables, st.sampled_from([0, *ALPHAS]))
def test_ridge_matches_reference(table, alpha):
    expected = brute_force.ridge(table[:, :-1], table[:, -1], alpha)
    assert least_squares.ridge(compute_moments(table), alpha) == pytest.approx(
        expected, abs=1e-6
    )


@deterministic_settings
@given(tables, st.sampled_from([0.1, *ALPHAS[:5]]), st.sampled_from([0.1, 0.9, 1.0]))
def test_elastic_net_minimises_objective(table, alpha, l1_ratio):
    problem = table[:, :-1], table[:, -1], alpha, l1_ratio
    coefficients = least_squares.elastic_net(compute_moments(table), alpha, l1_ratio)
    minimum = brute_force.elastic_net_objective(
        brute_force.elastic_net(*problem), *problem
    )
    assert (
        brute_force.elastic_net_objective(coefficients, *problem)
        <= minimum * (1 + 1e-9) + 1e-18
    )


@deterministic_settings
@given(tables, tables)
def test_r_squared_from_moments_matches_reference(train, test):
    coefficients = least_squares.ridge(compute_moments(train), 1.0)
    expected = brute_force.r_squared(
        test[:, -1], brute_force.predict(coefficients, test[:, :-1])
    )
    actual = least_squares.r_squared(compute_moments(test), coefficients)
    assert (
        np.isnan(actual)
        if expected is None
        else actual == pytest.approx(expected, abs=1e-9)
    )


@deterministic_settings
@given(tables, tables)
def test_merged_moments_match_moments_of_combined_rows(left, right):
    merged = Moments.empty(7) + compute_moments(left) + compute_moments(right)
    expected = compute_moments(np.vstack([left, right]))
    assert merged.mean == pytest.approx(expected.mean)
    assert merged.scatter == pytest.approx(expected.scatter, abs=1e-9)


@deterministic_settings
@given(tables, tables, st.sampled_from([0, 10**6]))
def test_integer_moments_are_bitwise_identical_in_any_order(left, right, offset):
    merged = (
        compute_moments(left + offset) + compute_moments(right + offset)
    ).of_whole_numbers()
    stacked = np.vstack([right, left])
    assert np.array_equal(
        merged.scatter, compute_moments(stacked + offset).of_whole_numbers().scatter
    )
    assert merged.scatter == pytest.approx(compute_moments(stacked).scatter, abs=1e-12)


def test_moments_handle_large_offsets_and_constant_columns(spark):
    df = spark.range(1_000).selectExpr(
        "1e12 + id AS offset", "0.1D AS fixed", "-id AS falling"
    )
    correlation = compute_table_moments(df, df.columns).correlation()
    assert correlation[0, 2] == pytest.approx(-1, abs=1e-9)
    assert np.isnan(correlation[1]).all()
    assert np.isnan(compute_table_moments(df.limit(0), df.columns).correlation()).all()


def test_best_index_selects_first_highest_score():
    assert best_index([None, -3.0, float("nan"), -2.0, -2.0]) == 3
    assert best_index([None, None]) == 0
    assert best_index([0.5, 0.5 + 1e-10], tolerance=1e-9) == 0
