"""Test that each query with a reference SQL statement matches that statement's result in DuckDB."""

import pytest

from gradecast.cli import get_available_queries
from gradecast.plans import (
    activity,
    audits,
    incremental,
    modelling,
    predictions,
    streams,
)
from tests.helpers import assert_same_rows, get_physical_plan, run_sql

QUERIES = get_available_queries()
STATEMENTS = {
    "classify_events": activity.CLASSIFY_EVENTS_SQL,
    "assignment_submissions": activity.ASSIGNMENT_SUBMISSIONS_SQL,
    "active_event_counts": activity.ACTIVE_EVENT_COUNTS_SQL,
    "learners_by_activity": activity.LEARNERS_BY_ACTIVITY_SQL,
    "daily_gaps": activity.DAILY_GAPS_SQL,
    "daily_time": activity.DAILY_TIME_SQL,
    "daily_time_by_clock": activity.DAILY_TIME_BY_CLOCK_SQL,
    "event_gaps": activity.EVENT_GAPS_SQL,
    "mean_gap": activity.MEAN_GAP_SQL,
    "learner_features": activity.LEARNER_FEATURES_SQL,
    "learner_features_by_clock": activity.LEARNER_FEATURES_BY_CLOCK_SQL,
    "study_sessions": activity.STUDY_SESSIONS_SQL,
    "time_by_resource": activity.TIME_BY_RESOURCE_SQL,
    "course_weekly_activity": activity.COURSE_WEEKLY_ACTIVITY_SQL,
    "weekly_learner_inputs": activity.WEEKLY_LEARNER_INPUTS_SQL,
    "clean_grades": modelling.CLEAN_GRADES_SQL,
    "modelling_table": modelling.MODELLING_TABLE_SQL,
    "modelling_preview": modelling.MODELLING_PREVIEW_SQL,
    "feature_correlation": modelling.FEATURE_CORRELATION_SQL,
    "model_input_correlation": modelling.MODEL_INPUT_CORRELATION_SQL,
    "grade_range": modelling.GRADE_RANGE_SQL,
    "features_by_grade": modelling.FEATURES_BY_GRADE_SQL,
    "pause_threshold_sweep": modelling.PAUSE_THRESHOLD_SWEEP_SQL,
    "split_train_test": modelling.SPLIT_TRAIN_TEST_SQL,
    "standardize_inputs": modelling.STANDARDIZE_INPUTS_SQL,
    "prepare_scoring_inputs": predictions.PREPARE_SCORING_INPUTS_SQL,
    "score_requests": predictions.SCORE_REQUESTS_SQL,
    "sensitivity_surface": predictions.SENSITIVITY_SURFACE_SQL,
    "requests_outside_observed_range": predictions.REQUESTS_OUTSIDE_OBSERVED_RANGE_SQL,
    "score_learners": predictions.SCORE_LEARNERS_SQL,
    "at_risk_learners": predictions.AT_RISK_LEARNERS_SQL,
    "learner_sensitivity_curves": predictions.LEARNER_SENSITIVITY_CURVES_SQL,
    "evaluate_saved_models": predictions.EVALUATE_SAVED_MODELS_SQL,
    "prediction_error_by_grade": predictions.PREDICTION_ERROR_BY_GRADE_SQL,
    "model_input_drift": predictions.MODEL_INPUT_DRIFT_SQL,
    "log_quality_by_day": audits.LOG_QUALITY_BY_DAY_SQL,
    "label_coverage": audits.LABEL_COVERAGE_SQL,
    "learner_coverage": audits.LEARNER_COVERAGE_SQL,
    "repeated_grades": audits.REPEATED_GRADES_SQL,
    "merge_log_delta": incremental.MERGE_LOG_DELTA_SQL,
    "upsert_learner_features": incremental.UPSERT_LEARNER_FEATURES_SQL,
    "backfill_daily_time": incremental.BACKFILL_DAILY_TIME_SQL,
    "rescore_changed_learners": incremental.RESCORE_CHANGED_LEARNERS_SQL,
    "upsert_grades": incremental.UPSERT_GRADES_SQL,
}
STREAM_STATEMENTS = {
    "stream_learner_features": activity.LEARNER_FEATURES_SQL,
    "stream_daily_time": activity.DAILY_TIME_SQL,
    "stream_study_sessions": activity.STUDY_SESSIONS_SQL,
    "stream_hourly_activity": streams.HOURLY_ACTIVITY_SQL,
    "stream_learner_predictions": incremental.LEARNER_PREDICTIONS_SQL,
    "stream_score_requests": predictions.SCORE_REQUESTS_SQL,
    "stream_grade_updates": incremental.LATEST_GRADES_SQL,
    "stream_modelling_table": modelling.MODELLING_TABLE_SQL,
}


def assert_query_matches_sql(spark, name, statement, data_dir):
    result = QUERIES[name](spark, data_dir)
    columns, expected = run_sql(statement, data_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in get_physical_plan(result)
    return expected


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_sample_tables(spark, small_tables, name):
    assert_query_matches_sql(spark, name, STATEMENTS[name], small_tables)


@pytest.mark.parametrize("name", STATEMENTS | STREAM_STATEMENTS)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_tables, name):
    assert assert_query_matches_sql(
        spark, name, (STATEMENTS | STREAM_STATEMENTS)[name], awkward_tables
    )
