"""Streaming grade predictions from scoring requests and learner actions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, size, to_date

from gradecast.columns import MODEL_INPUTS
from gradecast.functions.labels import PLATFORM_LABELS
from gradecast.models.model import GradeModel
from gradecast.models.scoring import score_requests
from gradecast.operators.events import filter_with_learner
from gradecast.streaming.job import StreamJob


class RequestScoreStream(StreamJob):
    """Scores each request once. Invalid ones get a null prediction without failing the query."""

    def __init__(self, spark: SparkSession, folder: str, model: GradeModel):
        super().__init__(spark, folder)
        self.model = model
        self.output = self.table("predictions")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.append(score_requests(batch_df, self.model), batch_id)


class LearnerPredictionStream(StreamJob):
    """Maintains each learner's model inputs and predicted grade, with counts in the state store."""

    stateful = True

    def __init__(self, spark: SparkSession, folder: str, model: GradeModel):
        super().__init__(spark, folder)
        self.model = model
        self.output = self.table("predictions", "learner_id")

    def transform(self, stream: DataFrame) -> DataFrame:
        """Compute the equivalent of `build_learner_inputs` in a single streaming aggregation.

        Each learner's set of dates is bounded by the number of calendar days.
        """
        active_days = size(collect_set(to_date("event_time"))).cast("bigint")
        return (
            filter_with_learner(stream)
            .groupBy("learner_id")
            .agg(active_days.alias("active_days"), *PLATFORM_LABELS.counts().values())
            .filter(col("active_days") > 0)
            .select("learner_id", *MODEL_INPUTS)
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.upsert(self.model.predict(batch_df), batch_id)
