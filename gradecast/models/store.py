"""Save and load models of any kind together with their feature scaling."""

from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc

from gradecast.columns import MODEL_INPUTS
from gradecast.models.boosting import BoostedTrees
from gradecast.models.forest import Forest
from gradecast.models.logistic import GradeClassifier, SoftmaxClassifier
from gradecast.models.model import GradeModel, LinearPredictor, Scaling
from gradecast.sources.versioned import Version, commit, get_latest_commit

_PREDICTORS = {
    cls.kind: cls
    for cls in (
        LinearPredictor,
        GradeClassifier,
        SoftmaxClassifier,
        Forest,
        BoostedTrees,
    )
}


def save_model(
    spark: SparkSession, model: GradeModel, path: str, notes: dict | None = None
) -> None:
    """Save `model` as a new version at `path`. Readers see the previous one until it commits."""

    def write_version(version: Version) -> dict:
        return {
            "name": model.name,
            "kind": model.predictor.kind,
            "scaling": asdict(model.scaling),
            "predictor": model.predictor.save(version.folder),
            "notes": notes or {},
        }

    commit(spark, path, write_version)


def load_model(spark: SparkSession, path: str) -> GradeModel:
    """Load the latest model saved at `path`."""
    latest_commit = get_latest_commit(spark, path)
    if latest_commit is None:
        raise FileNotFoundError(f"No model has been saved at {path}")
    version, metadata = latest_commit
    predictor = _PREDICTORS[metadata["kind"]].load(
        spark, version.folder, metadata["predictor"]
    )
    return GradeModel(metadata["name"], Scaling(**metadata["scaling"]), predictor)


def load_model_notes(spark: SparkSession, path: str) -> dict:
    """Return the notes saved with the model at `path`, or an empty dict if there is no model."""
    latest_commit = get_latest_commit(spark, path)
    return latest_commit[1]["notes"] if latest_commit else {}


def get_latest_model(models_df: DataFrame) -> GradeModel:
    """Return the model with the highest ID from a table of linear model coefficients."""
    latest_row = models_df.orderBy(desc("model_id")).first()
    if latest_row is None:
        raise LookupError("The table of saved models is empty")
    return model_from_row(latest_row)


def model_from_row(row: Row) -> GradeModel:
    """Build a linear model from one row of a coefficients table."""

    def get_feature_params(suffix: str) -> list[float]:
        return [row[f"{name}_{suffix}"] for name in MODEL_INPUTS]

    scaling = Scaling(
        MODEL_INPUTS, get_feature_params("mean"), get_feature_params("scale")
    )
    predictor = LinearPredictor(row.intercept, get_feature_params("weight"))
    return GradeModel(row.model_name, scaling, predictor, row.model_id)
