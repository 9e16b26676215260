"""Batch scoring job. Its only dependency on training is the saved model."""

from pyspark.sql import DataFrame

from gradecast.models.scoring import score_requests
from gradecast.models.sensitivity import predict_request_surfaces
from gradecast.models.store import load_model
from gradecast.sources.versioned import Table


def score(requests: DataFrame, model_path: str, output: str) -> DataFrame:
    """Write `predictions` and sensitivity `surfaces` under `output`, and return the predictions."""
    spark = requests.sparkSession
    model = load_model(spark, model_path)
    Table(spark, f"{output}/surfaces").replace(
        predict_request_surfaces(requests, model)
    )
    return (
        Table(spark, f"{output}/predictions")
        .replace(score_requests(requests, model))
        .read()
    )
