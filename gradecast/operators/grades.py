"""Cleaning grades and joining them to learners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from gradecast.functions.grades import parse_grade
from gradecast.operators.joins import skew_join


def clean_grades(raw_df: DataFrame) -> DataFrame:
    """Parse grade strings as integers and drop rows with a null in any column.

    Grades are not range-checked, and neither rows nor learners are deduplicated.
    """
    return raw_df.withColumn("grade", parse_grade(col("grade"))).dropna()


def join_grades(learners_df: DataFrame, grades_df: DataFrame) -> DataFrame:
    """Inner-join on `learner_id`, returning the learner columns and `grade` for each grade."""
    graded_df = skew_join(
        grades_df.select("learner_id", "grade"), learners_df, ["learner_id"]
    )
    return graded_df.select(*learners_df.columns, "grade")


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return each learner's latest valid update by `update_id`, with a count of valid updates.

    Handles out-of-order and duplicate updates, in both batch and streaming DataFrames.
    """
    valid_df = clean_grades(updates_df).dropDuplicates(["update_id"])
    return valid_df.groupBy("learner_id").agg(
        F.max("update_id").alias("update_id"),
        max_by("grade", "update_id").alias("grade"),
        count("*").alias("update_count"),
    )
