"""Test the feature definitions on logs small enough to verify by hand."""

import math

import pytest
from pyspark.sql.functions import col

from gradecast.columns import MODEL_INPUTS
from gradecast.functions.labels import PLATFORM_LABELS, EventTaxonomy
from gradecast.operators.events import rank_by_activity
from gradecast.operators.features import learner_features, build_learner_inputs
from gradecast.operators.frames import create_summary_df
from gradecast.operators.gaps import CLOCK_ORDER, daily_gaps, compute_mean_gaps
from gradecast.operators.grades import join_grades, clean_grades
from gradecast.operators.sessions import study_sessions
from tests.helpers import assert_same_rows, make_log

ACTIONS = [
    (1, "2024-01-01 10:00:00", "Cours consulté"),
    (1, "2024-01-01 10:04:59", "Module de cours consulté"),
    (1, "2024-01-01 10:09:59", "Fichier déposé"),
    (1, "2024-01-01 10:10:59", "Travail de devoir remis"),
    (1, "2024-01-02 08:00:00", "Questionnaire soumis"),
    (2, "2024-01-01 09:00:00", "Autre"),
    (3, "2024-01-01 23:59:00", "Discussion consultée"),
    (3, "2024-01-02 00:01:00", "Travail de devoir créé"),
    (4, "2024-01-01 12:02:00", "Rapport d’évaluation utilisateur consulté"),
    (4, "2024-01-01 12:01:00", "Rapport d'évaluation utilisateur consulté"),
    (4, "2024-01-01 12:00:00", None),
    (5, "2024-01-01 14:00:00.900", "Rapport de session consulté"),
    (5, "2024-01-01 14:00:02.100", "Statut du travail remis consulté"),
    (5, "2024-01-01 14:00:02.100", "Statut du travail remis consulté"),
    (6, "2024-01-01 23:59:00", "Cours consulté"),
    (6, "2024-01-01 00:01:00", "Cours consulté"),
    (7, None, "Cours consulté"),
    (None, "2024-01-01 10:00:00", "Cours consulté"),
    (8, None, "Fichier déposé"),
    (8, "2024-01-03 07:30:00", "Cours consulté"),
]


@pytest.fixture(scope="module")
def log(spark):
    return make_log(spark, ACTIONS)


@pytest.fixture(scope="module")
def features(log):
    return learner_features(log).toPandas().set_index("learner_id").sort_index()


def test_features_require_learner_id_and_timestamped_action(features):
    assert list(features.index) == [1, 2, 3, 4, 5, 6, 8]


@pytest.mark.parametrize(
    ("feature", "expected"),
    {
        "action_count": [5, 1, 2, 3, 3, 2, 2],
        "total_seconds": [359, 0, 0, 0, 1, 120, 0],
        "log_total_seconds": [math.log(360), 0, 0, 0, math.log(2), math.log(121), 0],
        "active_days": [2, 1, 2, 1, 1, 1, 1],
        "distinct_events": [5, 1, 2, 2, 2, 1, 2],
        "mean_hour": [9.6, 9, 11.5, 12, 14, 11.5, 7],
        "active_interactions": [3, 0, 2, 0, 0, 0, 1],
        "passive_interactions": [2, 0, 0, 1, 3, 2, 1],
        "active_ratio": [0.6, 0, 1, 0, 0, 0, 0.5],
        "passive_ratio": [0.4, 0, 0, 1 / 3, 1, 1, 0.5],
        "assignments_submitted": [1, 0, 0, 0, 0, 0, 0],
        "questionnaires_submitted": [1, 0, 0, 0, 0, 0, 0],
        "files_uploaded": [1, 0, 0, 0, 0, 0, 1],
        "discussions_viewed": [0, 0, 1, 0, 0, 0, 0],
        "assignments_created": [0, 0, 1, 0, 0, 0, 0],
        "mean_gap_seconds": [19_800, 0, 120, 60, 0.6, 86_280, 0],
    }.items(),
)
def test_feature_values(features, feature, expected):
    assert list(features[feature]) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"order": CLOCK_ORDER}, [359, 0, 0, 120, 1, 0, 0]),
        ({"pause_seconds": 301}, [659, 0, 0, 0, 1, 120, 0]),
    ],
)
def test_total_seconds_with_custom_order_or_pause_threshold(log, options, expected):
    rows = learner_features(log, **options).orderBy("learner_id").collect()
    assert [row.total_seconds for row in rows] == expected


def test_custom_event_taxonomy(log):
    taxonomy = EventTaxonomy(
        {**PLATFORM_LABELS.active, "files_uploaded": "Autre"}, passive=("x",)
    )
    [row] = learner_features(log, vocabulary=taxonomy).where("learner_id = 2").collect()
    assert (row.files_uploaded, row.active_ratio) == (1, 1.0)


def test_model_inputs_match_full_features(log, features):
    assert_same_rows(
        build_learner_inputs(log), features[list(MODEL_INPUTS)].itertuples()
    )


def test_gaps_are_floored_and_wrap_modulo_24_hours(spark):
    times = ["23:58:00", "23:58:01.2", "23:58:00.7", "23:59:00", "00:01:00", "00:00:00"]
    log = make_log(spark, [(1, f"2024-03-31 {time}", None) for time in times])
    gaps = [row.gap_seconds for row in daily_gaps(log).orderBy("seq").collect()]
    assert gaps == [0, 1, 86_399, 59, 120, 86_340]


def test_mean_gap_is_null_with_fewer_than_two_timestamps(log):
    null_gap_df = compute_mean_gaps(log).where(col("mean_gap_seconds").isNull())
    assert_same_rows(null_gap_df, [(2, 1, None), (7, 0, None), (8, 1, None)])


def test_activity_ranking_sorts_descending_and_ranks_ties_equally(log):
    rows = [
        (row.action_count, row.activity_rank) for row in rank_by_activity(log).collect()
    ]
    assert rows == [(5, 1), (3, 2), (3, 2), (2, 4), (2, 4), (2, 4), (1, 7), (1, 7)]


def test_session_spans_midnight_and_ends_at_exact_five_minute_gap(spark):
    times = [
        "2024-01-02 00:07:59.999",
        "2024-01-01 23:58:00",
        "2024-01-02 00:02:59.999",
    ]
    sessions_df = study_sessions(make_log(spark, [(1, time, None) for time in times]))
    assert_same_rows(
        sessions_df.select("action_count", "duration_seconds"), [(2, 299.999), (1, 0.0)]
    )


def test_clean_grades_parses_valid_values_and_drops_invalid_ones(spark):
    # Synthetic edge-case and malformed grades.
    valid = {
        "12.9": 12,
        "-0.5": 0,
        "1e1": 10,
        " +7.\t": 7,
        ".5": 0,
        "-21": -21,
        "9e18": 9 * 10**18,
    }
    invalid = [
        None,
        "",
        "-",
        ".",
        "12,5",
        "12d",
        "0x10",
        "nan",
        "inf",
        "1e30",
        "1e",
        " 12",
    ]
    raw_df = create_summary_df(
        spark, enumerate([*valid, *invalid]), "learner_id bigint, grade string"
    )
    assert_same_rows(clean_grades(raw_df), enumerate(valid.values()))


def test_join_grades_keeps_duplicates_and_drops_unmatched_rows(spark, log):
    rows = [
        (1, "12.9"),
        (5, "15"),
        (5, "15"),
        (5, "9"),
        (7, "11"),
        (9, "10"),
        (None, "14"),
    ]
    grades_df = clean_grades(
        create_summary_df(spark, rows, "learner_id bigint, grade string")
    )
    joined_df = join_grades(build_learner_inputs(log), grades_df)
    assert_same_rows(
        joined_df.select("learner_id", "grade"), [(1, 12), (5, 15), (5, 15), (5, 9)]
    )
