"""Fit a catalogue of models on one train/test split and select the best.

The best model is the one with the highest test R-squared. Because the test set is used for model
selection, that model's test scores are slightly optimistic.
"""

from collections.abc import Mapping
from dataclasses import asdict, astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gradecast.functions.metrics import r_squared, rmse
from gradecast.models import store
from gradecast.models.catalogue import CATALOGUE, FitFn
from gradecast.models.model import GradeModel
from gradecast.models.training import TrainingSet
from gradecast.models.tuning import best_index
from gradecast.operators.frames import create_summary_df, union_all
from gradecast.session import run_concurrently


@dataclass(frozen=True)
class Scores:
    rmse: float | None
    r2_test: float | None
    r2_train: float | None


@dataclass(frozen=True)
class ScoredModel:
    """A model with its scores. `reused` is true if it was loaded from a previous run."""

    model: GradeModel
    scores: Scores
    reused: bool = False


@dataclass(frozen=True)
class ModelComparison:
    training: TrainingSet
    entries: list[ScoredModel]

    @property
    def winner(self) -> GradeModel:
        return self.entries[
            best_index([entry.scores.r2_test for entry in self.entries])
        ].model

    def leaderboard(self) -> DataFrame:
        """Return one row of scores per model, in catalogue order."""
        counts = (self.training.train_count, self.training.test_count)
        best_model = self.winner
        rows = [
            (
                e.model.name,
                order,
                *counts,
                *astuple(e.scores),
                e.model is best_model,
                e.reused,
            )
            for order, e in enumerate(self.entries, start=1)
        ]
        schema = (
            "model string, model_order int, train_rows bigint, test_rows bigint, "
            "rmse double, r2_test double, r2_train double, is_best boolean, reused boolean"
        )
        return create_summary_df(self.training.rows.sparkSession, rows, schema)

    def predictions(self, split: str | None = None) -> DataFrame:
        """Return every model's predictions with the actual grades, optionally for one split."""
        df = self.training.rows
        if split is not None:
            df = df.filter(col("split") == split)
        return union_all(
            predict_with_actuals(entry.model, df).select(
                lit(entry.model.name).alias("model"), "*"
            )
            for entry in self.entries
        )


def compare_models(
    training: TrainingSet,
    catalogue: Mapping[str, FitFn] = CATALOGUE,
    progress: str | None = None,
) -> ModelComparison:
    """Fit and score all models concurrently.

    If a `progress` directory is given, each model is saved there as soon as it completes. A later
    run on the same data and split loads the saved models and fits only the missing ones.
    """
    spark = training.require(train_rows=len(training.folds)).rows.sparkSession
    fingerprint = training.fingerprint() if progress else None

    def fit_and_score(name: str) -> ScoredModel:
        model = GradeModel(name, training.scaling, catalogue[name](training))
        return ScoredModel(model, score_model(model, training.rows))

    def load_or_fit(name: str) -> ScoredModel:
        path = f"{progress}/{name}"
        metadata = store.load_model_notes(spark, path)
        if metadata.get("fingerprint") == fingerprint:
            return ScoredModel(
                store.load_model(spark, path), Scores(**metadata["scores"]), reused=True
            )
        entry = fit_and_score(name)
        metadata = {"fingerprint": fingerprint, "scores": asdict(entry.scores)}
        store.save_model(spark, entry.model, path, metadata)
        return entry

    jobs = [
        partial(load_or_fit if progress else fit_and_score, name) for name in catalogue
    ]
    return ModelComparison(training, run_concurrently(spark, jobs))


def predict_with_actuals(model: GradeModel, df: DataFrame) -> DataFrame:
    """Return each row's identifiers, split, actual grade and prediction."""
    return model.predict(df).select(
        "shuffle_rank", "learner_id", "split", "grade", "prediction"
    )


def score_model(model: GradeModel, df: DataFrame) -> Scores:
    """Evaluate a model on the train and test splits in one pass."""
    columns = col("grade"), col("prediction")
    metrics_df = (
        model.predict(df).groupBy("split").agg(rmse(*columns), r_squared(*columns))
    )
    metrics_by_split = {split: (error, r2) for split, error, r2 in metrics_df.collect()}
    test, train = (
        metrics_by_split.get(split, (None, None)) for split in ("test", "train")
    )
    return Scores(rmse=test[0], r2_test=test[1], r2_train=train[1])
