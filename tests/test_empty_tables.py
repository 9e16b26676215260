"""Tests that queries return a fixed row count or raise when activity and grades are empty."""

import pytest

from gradecast.cli import get_available_queries
from tests.awkward_tables import write_tables

QUERIES = get_available_queries()
FIXED_ROW_COUNTS = {
    "feature_correlation": 289,
    "model_input_correlation": 49,
    "grade_range": 1,
    "pause_threshold_sweep": 5,
    "evaluate_saved_models": 1,
    "bootstrap_model_error": 1,
    "cross_validate_folds": 60,
    "tune_ridge": 12,
    "tune_lasso": 12,
    "tune_elastic_net": 60,
    "tune_linear_svr": 16,
    "input_importance": 6,
    "forward_feature_selection": 6,
}
QUERIES_REQUIRING_TRAINING_DATA = {
    name for name in QUERIES if name.startswith("fit_")
} | {
    "model_leaderboard",
    "resume_model_comparison",
    "predicted_vs_actual",
    "cohort_sensitivity_surface",
    "train_and_save_best",
    "score_with_best_model",
}


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_tables(data_dir, saved_models=[(1, "linear", *[1.0] * 19)])
    return str(data_dir)


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - QUERIES_REQUIRING_TRAINING_DATA)
)
def test_query_returns_fixed_row_count_on_empty_tables(spark, empty_tables, name):
    assert len(QUERIES[name](spark, empty_tables).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_TRAINING_DATA))
def test_fit_raises_on_empty_tables(spark, empty_tables, name):
    with pytest.raises(ValueError, match="train rows, found 0"):
        QUERIES[name](spark, empty_tables)
