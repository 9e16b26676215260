"""Grade models, which bundle a predictor with the feature scaling used to train it."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Scaling:
    """Standardisation parameters (centre and divisor) for each feature column."""

    inputs: Sequence[str]
    centres: Sequence[float]
    divisors: Sequence[float]

    def columns(self) -> list[Column]:
        return [
            (col(name) - centre) / divisor
            for name, centre, divisor in zip(
                self.inputs, self.centres, self.divisors, strict=True
            )
        ]

    def unscaled(self) -> list[Column]:
        """Return raw features as doubles. Scaling only adds rounding error to tree thresholds."""
        return [col(name).cast("double") for name in self.inputs]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature column with its scaled value."""
        return df.withColumns(dict(zip(self.inputs, self.columns(), strict=True)))


class Predictor(Protocol):
    """Interface for fitted models that predict a grade from features."""

    kind: ClassVar[str]

    def predict(self, df: DataFrame, scaling: Scaling) -> DataFrame:
        """Add a `prediction` column of type double."""

    def save(self, folder: str) -> dict:
        """Write large artifacts under `folder` and return the rest as JSON-compatible metadata."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str, metadata: dict) -> Self:
        """Restore a predictor from the artifacts and metadata produced by `save`."""


@dataclass(frozen=True)
class GradeModel:
    """Takes unscaled features by column name, so callers can't skip or misorder the scaling."""

    name: str
    scaling: Scaling
    predictor: Predictor
    model_id: int | None = None

    def label(self) -> Column:
        """Return the column identifying this model in outputs: `model_id` if set, else `model`."""
        if self.model_id is None:
            return lit(self.name).alias("model")
        return lit(self.model_id).cast("bigint").alias("model_id")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `prediction`, which is neither rounded nor clipped to the grading scale."""
        return self.predictor.predict(df, self.scaling)


@dataclass(frozen=True)
class LinearPredictor:
    """An intercept plus a weighted sum, evaluated as a native column expression."""

    kind: ClassVar[str] = "linear"

    intercept: float
    weights: Sequence[float]

    @classmethod
    def of(cls, coefficients: np.ndarray) -> Self:
        """Create a predictor from solver coefficients (intercept first)."""
        return cls(float(coefficients[0]), coefficients[1:].tolist())

    def expression(self, scaling: Scaling) -> Column:
        terms = zip(self.weights, scaling.columns(), strict=True)
        return sum((weight * value for weight, value in terms), lit(self.intercept))

    def predict(self, df: DataFrame, scaling: Scaling) -> DataFrame:
        return df.withColumn("prediction", self.expression(scaling))

    def save(self, folder: str) -> dict:
        return {"intercept": self.intercept, "weights": list(self.weights)}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, metadata: dict) -> Self:
        return cls(**metadata)
