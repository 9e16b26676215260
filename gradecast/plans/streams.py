"""Queries that replay full tables through the streaming jobs, restarting after each batch.

Each produces the same rows as its batch counterpart, regardless of how the input is split.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from gradecast.plans.activity import IS_ACTIVE, IS_PASSIVE
from gradecast.plans.common import activity_log, load_current_model
from gradecast.sources.tables import read_table
from gradecast.storage import new_work_folder
from gradecast.streaming import activity, grades, predictions
from gradecast.streaming.replay import (
    split_by_hash,
    split_by_seq_range,
    replay,
    replay_archive,
)


def stream_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each log export exactly once as it arrives in a watched directory."""
    batches = split_by_hash(read_table(spark, data_dir, "log_files"), col("file_id"))
    return replay_archive(batches, new_work_folder(spark, "log-exports"))


def stream_learner_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each learner's sixteen features from the log stream."""
    job = activity.FeatureStream(spark, new_work_folder(spark, "features"))
    return replay(job, _build_log_batches(spark, data_dir))


def stream_daily_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update time spent per learner and day from the log stream."""
    job = activity.DailyTimeStream(spark, new_work_folder(spark, "daily-time"))
    return replay(job, _build_log_batches(spark, data_dir))


def stream_study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the log stream, correcting study sessions when late events arrive."""
    job = activity.SessionStream(spark, new_work_folder(spark, "sessions"))
    return replay(job, _build_log_batches(spark, data_dir))


HOURLY_ACTIVITY_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS action_count,
       count(*) FILTER ({IS_ACTIVE}) AS active_interactions,
       count(*) FILTER ({IS_PASSIVE}) AS passive_interactions,
       count(DISTINCT learner_id) AS learner_count
FROM activity_log WHERE event_time IS NOT NULL GROUP BY hour_start
"""


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly counts of actions and distinct learners from the log stream."""
    job = activity.HourlyActivityStream(
        spark, new_work_folder(spark, "hourly-activity")
    )
    return replay(job, _build_log_batches(spark, data_dir))


def stream_learner_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each learner's predicted grade from the log stream."""
    work_dir = new_work_folder(spark, "learner-predictions")
    job = predictions.LearnerPredictionStream(
        spark, work_dir, load_current_model(spark, data_dir)
    )
    return replay(job, _build_log_batches(spark, data_dir))


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed request exactly once with the current model."""
    work_dir = new_work_folder(spark, "request-predictions")
    job = predictions.RequestScoreStream(
        spark, work_dir, load_current_model(spark, data_dir)
    )
    return replay(job, _build_unordered_batches(spark, data_dir, "scoring_requests"))


def stream_grade_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's latest grade from a stream with duplicate or out-of-order updates."""
    job = grades.LatestGradeStream(spark, new_work_folder(spark, "latest-grades"))
    return replay(job, _build_unordered_batches(spark, data_dir, "grade_updates"))


def stream_modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table, kept current while both activity and grades stream in."""
    job = grades.ModellingTableStream(spark, new_work_folder(spark, "modelling"))
    grade_batches = _build_unordered_batches(spark, data_dir, "raw_grades")
    return replay(job, _build_log_batches(spark, data_dir), grade_batches)


def _build_log_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split the log into batches by `seq` range, dropping the two text columns no job reads."""
    return split_by_seq_range(
        activity_log(spark, data_dir).drop("context", "component")
    )


def _build_unordered_batches(
    spark: SparkSession, data_dir: str, table: str
) -> list[DataFrame]:
    return split_by_hash(read_table(spark, data_dir, table), struct("*"))
