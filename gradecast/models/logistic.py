"""Logistic regression that treats each integer grade as a class."""

from dataclasses import asdict, dataclass
from typing import ClassVar, Self

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    get,
    lit,
    pandas_udf,
    struct,
)

from gradecast.models.least_squares import ConvergenceError
from gradecast.models.model import Scaling
from gradecast.models.softmax import fit_softmax, log_softmax
from gradecast.models.training import TrainingSet

# The Hessian grows quadratically with the coefficient count. This caps it at 2 MB per partition.
MAX_NEWTON_COEFFICIENTS = 512


@dataclass(frozen=True)
class GradeClassifier:
    """Predicts the most probable of `grades`, the sorted grades seen in training."""

    kind: ClassVar[str] = "logistic"

    fitted: LogisticRegressionModel
    grades: list[int]

    def classify(self, df: DataFrame, scaling: Scaling) -> DataFrame:
        """Add the integer `prediction` and its `probability`."""
        features_df = df.withColumn(
            "features", array_to_vector(array(*scaling.columns()))
        )
        return self.fitted.transform(features_df).select(
            *df.columns,
            get(_to_array_literal(self.grades), col("prediction").cast("int")).alias(
                "prediction"
            ),
            array_max(vector_to_array(col("probability"))).alias("probability"),
        )

    def predict(self, df: DataFrame, scaling: Scaling) -> DataFrame:
        prediction = col("prediction").cast("double")
        return self.classify(df, scaling).select(*df.columns, prediction)

    def save(self, folder: str) -> dict:
        self.fitted.save(f"{folder}/classifier")
        return {"grades": self.grades}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, metadata: dict) -> Self:
        return cls(
            LogisticRegressionModel.load(f"{folder}/classifier"), metadata["grades"]
        )


@dataclass(frozen=True)
class SoftmaxClassifier:
    """Like `GradeClassifier`, but backed by per-grade `coefficients` (intercept first)."""

    kind: ClassVar[str] = "softmax"

    coefficients: list[list[float]]
    grades: list[int]

    def classify(self, df: DataFrame, scaling: Scaling) -> DataFrame:
        """Add the integer `prediction` and its `probability`."""
        (intercepts, *weights), grades = np.transpose(self.coefficients), np.array(
            self.grades
        )

        @pandas_udf("prediction bigint, probability double")
        def classify_batch(features: pd.DataFrame) -> pd.DataFrame:
            # Avoid a matrix product, which could round identical rows differently.
            log_probs = log_softmax(
                sum(map(np.outer, features.to_numpy().T, weights), intercepts)
            )
            prediction = grades[log_probs.argmax(axis=1)]
            probability = np.exp(log_probs.max(axis=1))
            return pd.DataFrame({"prediction": prediction, "probability": probability})

        scored_df = df.withColumn("_found", classify_batch(struct(*scaling.columns())))
        return scored_df.select(*df.columns, "_found.*")

    def predict(self, df: DataFrame, scaling: Scaling) -> DataFrame:
        prediction = col("prediction").cast("double")
        return self.classify(df, scaling).select(*df.columns, prediction)

    def save(self, folder: str) -> dict:
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, metadata: dict) -> Self:
        return cls(**metadata)


def fit_logistic(
    training: TrainingSet,
    penalty_c: float = 1.0,
    max_classes: int = 10_000,
    max_passes: int = 20_000,
) -> GradeClassifier | SoftmaxClassifier:
    """Minimise `penalty_c` times the summed log loss plus sum(w^2) / 2.

    Fits a binary model for two grades and a multinomial model for more. Model size grows with the
    number of distinct grades, so exceeding `max_classes` raises `ValueError`. Failing to converge
    within `max_passes` raises `ConvergenceError`.

    Small multinomial models use Newton's method when training rows outnumber Hessian entries, as
    passes over the data then dominate the cost and it needs far fewer. MLlib fits all other models.
    """
    profiles_df = training.arrange(training.profiles("grade"))
    grade_rows = (
        profiles_df.select("grade").distinct().orderBy("grade").take(max_classes + 1)
    )
    if len(grade_rows) > max_classes:
        raise ValueError(f"Cannot classify more than {max_classes} distinct grades")
    grades = [row.grade for row in grade_rows]
    label = (array_position(_to_array_literal(grades), col("grade")) - 1).alias("label")
    num_coefs = len(grades) * (len(training.inputs) + 1)
    if (
        len(grades) > 2
        and num_coefs <= MAX_NEWTON_COEFFICIENTS
        and num_coefs**2 < training.train_count
    ):
        scaled_df = training.scaling.apply(profiles_df).withColumn("one", lit(1.0))
        train_df = scaled_df.select(label, "copies", "one", *training.inputs).persist()
        try:
            coefficients = fit_softmax(train_df, len(grades), 1 / penalty_c, max_passes)
        finally:
            train_df.unpersist()
        return SoftmaxClassifier(coefficients.tolist(), grades)
    labelled_df = profiles_df.select(
        array_to_vector(array(*training.scaling.columns())).alias("features"),
        label,
        "copies",
    )
    estimator = LogisticRegression(
        weightCol="copies",
        # MLlib averages the loss over the rows, so divide the penalty by the row count too.
        regParam=1 / (penalty_c * training.train_count),
        standardization=False,
        tol=1e-9,
        maxIter=max_passes,
    )
    model = estimator.fit(labelled_df)
    if model.summary.totalIterations >= max_passes:
        raise ConvergenceError(
            f"The classifier was still improving after {max_passes} passes"
        )
    return GradeClassifier(model, grades)


def _to_array_literal(grades: list[int]) -> Column:
    return lit(grades).cast("array<bigint>")
