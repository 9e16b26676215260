"""Streaming jobs that maintain tables derived from grades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradecast.operators.frames import union_all
from gradecast.operators.grades import join_grades, clean_grades, get_latest_updates
from gradecast.streaming.activity import FeatureStream, get_batch_learners
from gradecast.streaming.job import StreamJob


class LatestGradeStream(StreamJob):
    """Maintains each learner's latest grade, handling duplicate and out-of-order updates."""

    stateful = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = self.table("latest_grades", "learner_id")

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_latest_updates(stream)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.upsert(batch_df, batch_id)


class ModellingTableStream(StreamJob):
    """The modelling table, from a stream of actions and a stream of raw grades.

    A stream-to-stream join could not revise rows that it has emitted. Both streams therefore feed
    one query, and a learner's rows are rebuilt whenever either brings news of them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.features = FeatureStream(spark, folder)
        self.grades = self.table("grades")
        self.output = self.table("modelling_table", "learner_id")

    def transform(self, log: DataFrame, raw_grades: DataFrame) -> DataFrame:
        actions = self.features.transform(log)
        return actions.unionByName(clean_grades(raw_grades), allowMissingColumns=True)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_grade = col("grade").isNotNull()
        self.grades.append(
            batch_df.filter(is_grade).select("learner_id", "grade"), batch_id
        )
        self.features.apply_batch(batch_df.filter(~is_grade), batch_id)
        updates = (self.features.output.last_written(), self.grades.last_written())
        learners = get_batch_learners(
            union_all(df.select("learner_id") for df in updates)
        )
        joined = join_grades(
            self.features.output.read(learners), self.grades.read(learners)
        )
        self.output.upsert(joined, batch_id)
