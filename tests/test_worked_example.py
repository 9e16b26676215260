"""Check queries against hand-calculated results for a minimal academic term dataset.

Learner 1 is active for 60 + 200 seconds on Monday 1 January, returns 400 seconds later, and again
the following Monday. Learner 2 is active for 100 seconds on the Tuesday and has three valid grades.
Learner 3 has no timestamped action, and learner 4 has no valid grade.
"""

from datetime import date, datetime
from math import sqrt

import pytest

from gradecast.cli import get_available_queries
from tests.awkward_tables import write_tables
from tests.helpers import assert_same_rows

UPLOAD = "Fichier déposé"
VIEW = "Cours consulté"
FIRST_WEEK = date(2024, 1, 1)
SECOND_WEEK = date(2024, 1, 8)

ACTIONS = [
    ("2024-01-01 10:00:00", 1, "Algebra", "Core", VIEW),
    ("2024-01-01 10:01:00", 1, "Essay", "Work", UPLOAD),
    ("2024-01-01 10:04:20", 1, "Algebra", "Core", VIEW),
    ("2024-01-08 09:00:00", 1, "Essay", "Work", UPLOAD),
    ("2024-01-01 10:11:00", 1, "Algebra", "Core", "cours  consulté"),
    ("2024-01-02 14:00:00", 2, "Algebra", "Core", VIEW),
    ("2024-01-02 14:00:00", 2, "Algebra", "Core", VIEW),
    ("2024-01-02 14:01:40", 2, None, "Core", None),
    (None, 3, "Essay", "Work", UPLOAD),
    ("2024-01-08 12:00:00", 4, "Algebra", "Core", VIEW),
    ("2024-01-08 12:00:00", None, "Algebra", "Core", VIEW),
]
GRADES = [
    (1, "15.9"),
    (2, "8"),
    (2, "8"),
    (2, "15"),
    (3, "11"),
    (4, "absent"),
    (6, None),
]

# Centre, scale and weight of each input. The current model predicts 8 + 2 * days + uploads.
ZERO_WEIGHT_PARAMS = (0.0, 1.0, 0.0)
MODELS = [
    (1, "flat", 11.0, *ZERO_WEIGHT_PARAMS * 6),
    (
        2,
        "linear",
        10.0,
        1.0,
        0.25,
        0.5,
        *ZERO_WEIGHT_PARAMS * 3,
        0.0,
        2.0,
        2.0,
        *ZERO_WEIGHT_PARAMS,
    ),
]
REQUESTS = [
    (1, *[None] * 6),
    (2, float("nan"), 0.0, 1.0, 2.0, 3.0, 1e9),
    (3, 1.5, 1.0, 1.0, 1.0, 1.0, 1.0),
    (4, 1.0, -1.0, 1.0, 1.0, 1.0, None),
]

# Correlation of total time (one value for learner 1, another for learner 2) with grades 15 and 8, 8, 15.
EXPECTED_CORRELATION = 1 / sqrt(3)

EXPECTED = {
    "time_by_resource": [
        ("Core", "Algebra", 6, 3, 160),
        ("Work", "Essay", 2, 1, 200),
        ("Core", None, 1, 1, 0),
    ],
    "course_weekly_activity": [
        (10, FIRST_WEEK, 3, 2, 7, 1, 4, 360),
        (10, SECOND_WEEK, 3, 1, 1, 1, 0, 0),
    ],
    "weekly_learner_inputs": [
        (1, FIRST_WEEK, 1, 1, 0, 0, 1, 0),
        (1, SECOND_WEEK, 2, 2, 0, 0, 2, 0),
        (2, FIRST_WEEK, 1, 0, 0, 0, 0, 0),
        (2, SECOND_WEEK, 1, 0, 0, 0, 0, 0),
        (4, SECOND_WEEK, 1, 0, 0, 0, 0, 0),
    ],
    "log_quality_by_day": [
        (date(2024, 1, 1), 4, 0, 0, 0, 1),
        (date(2024, 1, 2), 3, 0, 1, 1, 0),
        (date(2024, 1, 8), 3, 1, 0, 0, 0),
        (None, 1, 0, 0, 0, 0),
    ],
    "label_coverage": [
        (VIEW, "passive", 6, 3, None),
        (UPLOAD, "active", 3, 2, None),
        ("cours  consulté", "other", 1, 1, VIEW),
    ],
    "learner_coverage": [
        (1, 5, 5, 1, 1, "modelled"),
        (2, 3, 3, 3, 3, "modelled"),
        (3, 1, 0, 1, 1, "no_activity"),
        (4, 1, 1, 1, 0, "no_grade"),
        (6, 0, 0, 1, 0, "neither"),
    ],
    "pause_threshold_sweep": [
        (60, 0.0, None, None),
        (120, 90.0, -EXPECTED_CORRELATION, -EXPECTED_CORRELATION),
        (300, 140.0, EXPECTED_CORRELATION, EXPECTED_CORRELATION),
        (600, 240.0, EXPECTED_CORRELATION, EXPECTED_CORRELATION),
        (1800, 240.0, EXPECTED_CORRELATION, EXPECTED_CORRELATION),
    ],
    "prepare_scoring_inputs": [
        (1, 5, 20, 10, 5, 5, 3, 6, True),
        (2, 5, 0, 1, 2, 3, 1e9, 1, True),
        (3, 1.5, 1, 1, 1, 1, 1, 0, False),
        (4, 1, -1, 1, 1, 1, 3, 1, False),
    ],
    "at_risk_learners": [
        (10, 1, 3, 8.0),
        (10, 2, 2, 10.0),
        (10, 3, 1, 14.0),
        (20, 1, 5, 8.0),
    ],
    "evaluate_saved_models": [
        (1, 4, -0.5, sqrt(50 / 4), 1 - 50 / 49, False),
        (2, 4, -0.5, sqrt(34 / 4), 1 - 34 / 49, True),
    ],
    "model_input_drift": [
        ("active_days", 3, 4 / 3, 4 * sqrt(2) / 3, 1),
        ("active_interactions", 3, 2 / 3, 2 * sqrt(2) / 3, 0),
        ("assignments_submitted", 3, 0.0, 0.0, 0),
        ("questionnaires_submitted", 3, 0.0, 0.0, 0),
        ("files_uploaded", 3, 1 / 3, sqrt(2) / 3, 0),
        ("assignments_created", 3, 0.0, 0.0, 0),
    ],
    "repeated_grades": [(2, 3, 2, 8, 15)],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example")
    write_tables(
        data_dir,
        activity_log=[
            (seq, event_time and datetime.fromisoformat(event_time), *rest)
            for seq, (event_time, *rest) in enumerate(ACTIONS)
        ],
        raw_grades=GRADES,
        course_roster=[(1, 10), (2, 10), (3, 10), (5, 20)],
        saved_models=MODELS,
        scoring_requests=REQUESTS,
    )
    return lambda name: get_available_queries()[name](spark, str(data_dir))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run, name):
    assert_same_rows(run(name), EXPECTED[name])


def test_features_by_grade(run):
    rows = run("features_by_grade").collect()
    assert len(rows) == 2 * 16
    assert_same_rows(
        [row for row in rows if row.feature in ("total_seconds", "mean_hour")],
        [
            (8, "total_seconds", 2, 100.0, 0.0, 100.0),
            (15, "total_seconds", 2, 180.0, 80.0, 180.0),
            (8, "mean_hour", 2, 14.0, 0.0, 14.0),
            (15, "mean_hour", 2, 11.9, 2.1, 11.9),
        ],
    )
