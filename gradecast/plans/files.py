"""Queries over raw CSV exports extracted from the archive tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gradecast.jobs import ingest
from gradecast.jobs.score import score
from gradecast.jobs.train import prepare_training_data, train
from gradecast.plans.common import stored
from gradecast.sources import exports
from gradecast.sources.archive import ARCHIVE_ID_PATTERN, unpack_archive
from gradecast.sources.csv_files import CsvFiles
from gradecast.sources.tables import read_table
from gradecast.storage import new_work_folder, staging_folder


def load_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log exports into one typed table, quarantining malformed records with a reason."""
    with _stage_archive(spark, data_dir, "log_files") as staging_dir:
        table_path = new_work_folder(spark, "log")
        return ingest.load_logs(
            spark, staging_dir, table_path, id_pattern=ARCHIVE_ID_PATTERN
        ).accepted()


def load_grade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the grade exports as integer grades, quarantining invalid records with a reason."""
    with _stage_archive(spark, data_dir, "grade_files") as staging_dir:
        table_path = new_work_folder(spark, "grades")
        return ingest.load_grades(
            spark, staging_dir, table_path, id_pattern=ARCHIVE_ID_PATTERN
        ).accepted()


def log_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted record counts and rejection reasons for each log export."""
    with _stage_archive(spark, data_dir, "log_files") as staging_dir:
        records = exports.read_log_records(
            CsvFiles.at(spark, staging_dir, ARCHIVE_ID_PATTERN)
        )
        return stored(
            exports.build_file_report(records, exports.LOG_REJECT_REASONS),
            "log-file-report",
        )


def grade_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted record counts and rejection reasons for each grade export."""
    with _stage_archive(spark, data_dir, "grade_files") as staging_dir:
        records = exports.read_grade_records(
            CsvFiles.at(spark, staging_dir, ARCHIVE_ID_PATTERN)
        )
        return stored(
            exports.build_file_report(records, exports.GRADE_REJECT_REASONS),
            "grade-file-report",
        )


def build_modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table of the exported learners, built from their files and stored."""
    with (
        _stage_archive(spark, data_dir, "log_files") as logs_dir,
        _stage_archive(spark, data_dir, "grade_files") as grades_dir,
    ):
        output_dir = new_work_folder(spark, "modelling")
        return prepare_training_data(
            spark, logs_dir, grades_dir, output_dir, id_pattern=ARCHIVE_ID_PATTERN
        ).modelling_table


def train_and_save_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job, save its reports and best model, and return the leaderboard."""
    return _train_from_archives(spark, data_dir, new_work_folder(spark, "model")).drop(
        "reused"
    )


def score_with_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, score every request with the best saved model, and write the sensitivity surfaces."""
    model_path = new_work_folder(spark, "model")
    _train_from_archives(spark, data_dir, model_path)
    requests = read_table(spark, data_dir, "scoring_requests")
    return score(requests, model_path, new_work_folder(spark, "scores"))


def _train_from_archives(
    spark: SparkSession, data_dir: str, model_path: str
) -> DataFrame:
    with (
        _stage_archive(spark, data_dir, "log_files") as logs_dir,
        _stage_archive(spark, data_dir, "grade_files") as grades_dir,
    ):
        return train(
            spark, logs_dir, grades_dir, model_path, id_pattern=ARCHIVE_ID_PATTERN
        )


@contextmanager
def _stage_archive(spark: SparkSession, data_dir: str, archive: str) -> Iterator[str]:
    with staging_folder(spark) as staging_dir:
        yield unpack_archive(read_table(spark, data_dir, archive), staging_dir)
