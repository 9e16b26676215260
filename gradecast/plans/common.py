"""Shared read and write helpers for queries."""

from pyspark.sql import DataFrame, SparkSession

from gradecast.models import store
from gradecast.models.model import GradeModel
from gradecast.operators.features import build_learner_inputs
from gradecast.operators.grades import join_grades, clean_grades
from gradecast.sources.tables import read_table
from gradecast.sources.versioned import Table
from gradecast.storage import new_work_folder


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_log")


def usable_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_grades(read_table(spark, data_dir, "raw_grades"))


def load_labelled_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the modelling table with only the six model inputs and the grade."""
    inputs = build_learner_inputs(activity_log(spark, data_dir))
    return join_grades(inputs, usable_grades(spark, data_dir))


def load_current_model(spark: SparkSession, data_dir: str) -> GradeModel:
    return store.get_latest_model(read_table(spark, data_dir, "saved_models"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new table and read it back."""
    spark = df.sparkSession
    return Table(spark, new_work_folder(spark, name)).replace(df).read()
