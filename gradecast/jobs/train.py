"""Training job: ingest raw exports, write reports, compare models and save the best one."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gradecast import storage
from gradecast.columns import FEATURES, MODEL_INPUTS
from gradecast.jobs.ingest import load_grades, load_logs
from gradecast.models.catalogue import CATALOGUE, FitFn
from gradecast.models.comparison import compare_models
from gradecast.models.store import save_model
from gradecast.models.training import TrainingSet
from gradecast.operators.events import rank_by_activity
from gradecast.operators.features import learner_features
from gradecast.operators.grades import join_grades
from gradecast.operators.statistics import compute_correlation_matrix, preview
from gradecast.session import run_concurrently
from gradecast.sources.exports import EXPORT_SORT_KEYS
from gradecast.sources.versioned import Table


class PreparedData(NamedTuple):
    log: DataFrame
    modelling_table: DataFrame


def prepare_training_data(
    spark: SparkSession,
    log_dir: str,
    grade_dir: str,
    output: str,
    time_pattern: str | None = None,
    id_pattern: str | None = None,
) -> PreparedData:
    """Ingest both directories and write `log`, `grades` and `modelling_table` under `output`."""
    for input_dir in (log_dir, grade_dir):
        storage.require_path(spark, input_dir)
    patterns = time_pattern, id_pattern
    log, grades = run_concurrently(
        spark,
        [
            lambda: load_logs(spark, log_dir, f"{output}/log", *patterns).accepted(),
            lambda: load_grades(spark, grade_dir, f"{output}/grades").accepted(),
        ],
    )
    modelling_df = join_grades(learner_features(log, EXPORT_SORT_KEYS), grades)
    return PreparedData(
        log, Table(spark, f"{output}/modelling_table").replace(modelling_df).read()
    )


def train(
    spark: SparkSession,
    log_dir: str,
    grade_dir: str,
    model_path: str,
    output: str | None = None,
    catalogue: Mapping[str, FitFn] = CATALOGUE,
    resume: bool = False,
    time_pattern: str | None = None,
    id_pattern: str | None = None,
) -> DataFrame:
    """Compare the models, save the best one to `model_path` and return the leaderboard.

    In addition to the tables from `prepare_training_data`, this writes `learner_activity`,
    `preview`, `feature_correlation`, `input_correlation`, `test_predictions` and `leaderboard`
    under `output`, which defaults to `<model_path>/training`. With `resume`, each fitted model is
    also saved there, so rerunning an interrupted job fits only the remaining models.

    `time_pattern` is the Spark datetime pattern for logs with non-ISO timestamps. `id_pattern`
    extracts a sequence number from each log file name, for names that don't sort in export order.
    """
    output = output or f"{model_path}/training"
    log, modelling_df = prepare_training_data(
        spark, log_dir, grade_dir, output, time_pattern, id_pattern
    )

    def write_table(name: str, df: DataFrame) -> Table:
        return Table(spark, f"{output}/{name}").replace(df)

    def write_reports() -> None:
        write_table("learner_activity", rank_by_activity(log))
        write_table("preview", preview(modelling_df))
        write_table(
            "feature_correlation",
            compute_correlation_matrix(modelling_df, [*FEATURES, "grade"]),
        )
        write_table(
            "input_correlation",
            compute_correlation_matrix(modelling_df, [*MODEL_INPUTS, "grade"]),
        )

    def select_best_model() -> Table:
        candidates_dir = f"{output}/candidates" if resume else None
        comparison = compare_models(
            TrainingSet.of(modelling_df), catalogue, candidates_dir
        )
        write_table("test_predictions", comparison.predictions("test"))
        save_model(spark, comparison.winner, model_path)
        return write_table("leaderboard", comparison.leaderboard())

    _, leaderboard = run_concurrently(spark, [write_reports, select_best_model])
    return leaderboard.read()
