"""Queries that persist a table and then apply the next incremental batch to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradecast.columns import LOG_COLUMNS, MODEL_INPUTS
from gradecast.jobs import refresh
from gradecast.plans.activity import DAILY_TIME_BY_CLOCK_SQL, LEARNER_FEATURES_SQL
from gradecast.plans.common import activity_log, load_current_model
from gradecast.plans.modelling import CLEAN_GRADES_SQL, build_clean_grades_sql
from gradecast.plans.predictions import CURRENT_MODEL_SQL, build_prediction_sql
from gradecast.sources.tables import read_table
from gradecast.storage import new_work_folder

_NEXT_BATCH_ID = 1
_NEW_ROWS_SQL = (
    "SELECT DISTINCT * FROM activity_log_delta ANTI JOIN activity_log USING (seq)"
)

MERGE_LOG_DELTA_SQL = f"""
SELECT *, false AS is_new FROM activity_log UNION ALL SELECT *, true FROM ({_NEW_ROWS_SQL})
"""


def _substitute_merged_log(query: str) -> str:
    """Wrap a SQL query so it reads the merged log instead of the stored log."""
    return f"""
WITH merged AS ({MERGE_LOG_DELTA_SQL})
SELECT * FROM (WITH activity_log AS (SELECT * FROM merged) {query})
"""


def merge_log_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next batch into the stored log, deduplicating on `seq`, and return the log."""
    store = refresh.ActivityLogStore(spark, new_work_folder(spark, "log"))
    store.create(activity_log(spark, data_dir))
    store.merge(_NEXT_BATCH_ID, read_table(spark, data_dir, "activity_log_delta"))
    is_new = (col("delivery") == _NEXT_BATCH_ID).alias("is_new")
    return store.table.read().select(*LOG_COLUMNS, is_new)


UPSERT_LEARNER_FEATURES_SQL = f"""
SELECT *, CASE
    WHEN learner_id NOT IN (SELECT learner_id FROM ({LEARNER_FEATURES_SQL})) THEN 'inserted'
    WHEN learner_id IN (SELECT learner_id FROM ({_NEW_ROWS_SQL})) THEN 'updated'
    ELSE 'unchanged' END AS change_kind
FROM ({_substitute_merged_log(LEARNER_FEATURES_SQL)})
"""


def upsert_learner_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert features for the learners affected by the next batch and return the full table."""
    store = refresh.FeatureStore(spark, new_work_folder(spark, "features"))
    store.create(activity_log(spark, data_dir))
    return store.refresh(_load_next_batch(spark, data_dir))


BACKFILL_DAILY_TIME_SQL = f"""
SELECT learner_id, event_day, earlier.day_seconds AS old_seconds, later.day_seconds
FROM ({_substitute_merged_log(DAILY_TIME_BY_CLOCK_SQL)}) AS later
LEFT JOIN ({DAILY_TIME_BY_CLOCK_SQL}) AS earlier USING (learner_id, event_day)
WHERE earlier.day_seconds IS DISTINCT FROM later.day_seconds
"""


def backfill_daily_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily times that the next batch inserts or corrects with late-arriving rows."""
    store = refresh.DailyTimeStore(spark, new_work_folder(spark, "daily-time"))
    store.create(activity_log(spark, data_dir))
    return store.backfill(_load_next_batch(spark, data_dir))


LEARNER_PREDICTIONS_SQL = f"""
SELECT learner_id, {", ".join(MODEL_INPUTS)}, {build_prediction_sql()} AS prediction
FROM ({LEARNER_FEATURES_SQL}), {CURRENT_MODEL_SQL}
"""
RESCORE_CHANGED_LEARNERS_SQL = f"""
SELECT learner_id, earlier.prediction AS old_prediction, later.prediction AS new_prediction
FROM ({_substitute_merged_log(LEARNER_PREDICTIONS_SQL)}) AS later
LEFT JOIN ({LEARNER_PREDICTIONS_SQL}) AS earlier USING (learner_id)
WHERE {" OR ".join(f"earlier.{name} IS DISTINCT FROM later.{name}" for name in MODEL_INPUTS)}
"""


def rescore_changed_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refreshed predictions for learners whose model inputs change in the next batch."""
    work_dir = new_work_folder(spark, "predictions")
    store = refresh.PredictionStore(
        spark, work_dir, load_current_model(spark, data_dir)
    )
    store.create(activity_log(spark, data_dir))
    return store.rescore(_load_next_batch(spark, data_dir))


LATEST_GRADES_SQL = f"""
SELECT learner_id, max(update_id) AS update_id, arg_max(grade, update_id) AS grade,
       count(DISTINCT update_id) AS update_count
FROM ({build_clean_grades_sql("grade_updates")}) GROUP BY learner_id
"""
UPSERT_GRADES_SQL = f"""
SELECT learner_id, grade, update_id FROM ({LATEST_GRADES_SQL})
UNION ALL
SELECT learner_id, grade, NULL
FROM ({CLEAN_GRADES_SQL}) ANTI JOIN ({LATEST_GRADES_SQL}) USING (learner_id)
"""


def upsert_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and corrected grades and return the stored grades."""
    store = refresh.GradeStore(spark, new_work_folder(spark, "grades"))
    store.create(read_table(spark, data_dir, "raw_grades"))
    return store.correct(read_table(spark, data_dir, "grade_updates"))


def _load_next_batch(spark: SparkSession, data_dir: str) -> refresh.Delivery:
    delta_df = read_table(spark, data_dir, "activity_log_delta")
    return refresh.Delivery.of(_NEXT_BATCH_ID, delta_df, activity_log(spark, data_dir))
