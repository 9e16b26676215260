"""Data quality queries for the activity log and grades."""

from pyspark.sql import DataFrame, SparkSession

from gradecast.functions.labels import PLATFORM_LABELS
from gradecast.operators import quality
from gradecast.plans.activity import IS_ACTIVE, IS_PASSIVE
from gradecast.plans.common import activity_log, usable_grades
from gradecast.plans.modelling import CLEAN_GRADES_SQL
from gradecast.sources.tables import read_table

LOG_QUALITY_BY_DAY_SQL = """
SELECT event_time::DATE AS event_day, count(*) AS row_count,
       count(*) FILTER (learner_id IS NULL) AS null_learner_rows,
       count(*) FILTER (event_name IS NULL) AS null_label_rows,
       count(*) FILTER (occurrence > 1) AS repeated_rows,
       count(*) FILTER (learner_id IS NOT NULL AND reached > event_time) AS out_of_order_rows
FROM (
    SELECT *, max(event_time) OVER (PARTITION BY learner_id ORDER BY seq) AS reached,
           row_number() OVER (
               PARTITION BY event_time, learner_id, context, component, event_name ORDER BY seq
           ) AS occurrence
    FROM activity_log
) GROUP BY event_day
"""


def log_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values, duplicate events and out-of-order rows per day."""
    return quality.count_quality_issues_by_day(activity_log(spark, data_dir))


def _normalize_label_sql(label: str) -> str:
    normalized = f"replace(lower(nfc_normalize({label})), '’', '''')"
    return rf"trim(regexp_replace({normalized}, '[[:space:]\xa0]+', ' ', 'g'), ' ')"


LABEL_COVERAGE_SQL = f"""
SELECT event_name, kind, action_count, learner_count, if(kind = 'other', known, NULL) AS near_label
FROM (
    SELECT event_name, count(*) AS action_count, count(DISTINCT learner_id) AS learner_count,
           if({IS_ACTIVE}, 'active', if({IS_PASSIVE}, 'passive', 'other')) AS kind
    FROM activity_log WHERE event_name IS NOT NULL GROUP BY event_name
) LEFT JOIN (SELECT unnest({list(PLATFORM_LABELS.labels)}) AS known)
ON {_normalize_label_sql("event_name")} = {_normalize_label_sql("known")}
"""


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each label's category and usage, flagging spelling variants the features miss."""
    return quality.label_coverage(activity_log(spark, data_dir))


LEARNER_COVERAGE_SQL = f"""
SELECT learner_id, count(seq) AS action_count, count(event_time) AS timed_actions,
       count(exported) AS grade_rows, count(grade) AS usable_grades,
       CASE WHEN timed_actions > 0 THEN if(usable_grades > 0, 'modelled', 'no_grade')
            ELSE if(usable_grades > 0, 'no_activity', 'neither') END AS outcome
FROM (
    SELECT learner_id, seq, event_time FROM activity_log
    UNION ALL BY NAME SELECT learner_id, true AS exported FROM raw_grades
    UNION ALL BY NAME ({CLEAN_GRADES_SQL})
) WHERE learner_id IS NOT NULL GROUP BY learner_id
"""


def learner_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which learners reach the modelling table, and why the others are lost."""
    raw_grades = read_table(spark, data_dir, "raw_grades")
    return quality.learner_coverage(activity_log(spark, data_dir), raw_grades)


REPEATED_GRADES_SQL = f"""
SELECT learner_id, count(*) AS grade_rows, count(DISTINCT grade) AS distinct_grades,
       min(grade) AS min_grade, max(grade) AS max_grade
FROM ({CLEAN_GRADES_SQL}) GROUP BY learner_id HAVING grade_rows > 1
"""


def repeated_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find learners with duplicate or conflicting grades, who would be overcounted in training."""
    return quality.repeated_grades(usable_grades(spark, data_dir))
