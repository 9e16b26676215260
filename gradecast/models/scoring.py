"""Batch scoring for prediction requests and real learners."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnan,
    lit,
    rint,
    row_number,
    struct,
    when,
)

from gradecast.columns import MODEL_INPUTS
from gradecast.models.model import GradeModel

# Default values for features missing from a request.
DEFAULT_INPUTS = {
    "active_days": 5,
    "active_interactions": 20,
    "assignments_submitted": 10,
    "questionnaires_submitted": 5,
    "files_uploaded": 5,
    "assignments_created": 3,
}


def prepare_requests(
    requests_df: DataFrame, defaults: Mapping[str, float] = DEFAULT_INPUTS
) -> DataFrame:
    """Fill null and NaN features with defaults, and add `defaults_used` and `is_valid`.

    A request is valid if every feature is a finite, non-negative integer. Counts are not checked
    for consistency with one another.
    """
    missing_flags = [col(name).isNull() | isnan(name) for name in defaults]
    return (
        requests_df.withColumn(
            "defaults_used", sum(flag.cast("int") for flag in missing_flags)
        )
        .fillna({name: float(value) for name, value in defaults.items()})
        .withColumn(
            "is_valid", reduce(and_, (_is_valid_count(col(name)) for name in defaults))
        )
    )


def filter_valid_requests(requests_df: DataFrame) -> DataFrame:
    """Return the ID and features of each valid request, with defaults applied."""
    return (
        prepare_requests(requests_df)
        .filter("is_valid")
        .select("request_id", *MODEL_INPUTS)
    )


def score_requests(requests_df: DataFrame, model: GradeModel) -> DataFrame:
    """Return one prediction per request, with null for invalid requests."""
    prediction = when(col("is_valid"), col("prediction")).alias("prediction")
    scored_df = model.predict(prepare_requests(requests_df))
    return scored_df.select("request_id", model.label(), "is_valid", prediction)


def score_learners(
    features_df: DataFrame, grades_df: DataFrame, model: GradeModel
) -> DataFrame:
    """Return one prediction per learner and flag those who already have a grade."""
    graded_df = (
        grades_df.select("learner_id").distinct().withColumn("graded", lit(True))
    )
    has_grade = col("graded").isNotNull().alias("has_grade")
    scored_df = model.predict(features_df).join(graded_df, "learner_id", "left")
    return scored_df.select("learner_id", model.label(), has_grade, "prediction")


def get_lowest_predictions_by_course(
    features_df: DataFrame, roster_df: DataFrame, model: GradeModel, limit: int = 10
) -> DataFrame:
    """Return the `limit` learners with the lowest predictions per course. Missing features are 0.

    Spark applies the rank limit to each partition before the shuffle, so a course can be any size.
    """
    enrolled_df = roster_df.join(features_df, "learner_id", "left").fillna(
        0, list(MODEL_INPUTS)
    )
    rank = row_number().over(
        Window.partitionBy("course_id").orderBy("prediction", "learner_id")
    )
    ranked_df = model.predict(enrolled_df).withColumn("risk_rank", rank)
    at_risk_df = ranked_df.filter(col("risk_rank") <= limit)
    return at_risk_df.select("course_id", "risk_rank", "learner_id", "prediction")


def find_out_of_range_inputs(
    requests_df: DataFrame, reference_df: DataFrame
) -> DataFrame:
    """Return one row per valid request and feature outside the range seen in `reference_df`."""
    [ranges] = reference_df.agg(
        *(array(F.min(name), F.max(name)) for name in MODEL_INPUTS)
    ).collect()
    range_checks = [
        struct(
            lit(name).alias("input_name"),
            col(name).alias("input_value"),
            lit(min_value).cast("bigint").alias("observed_min"),
            lit(max_value).cast("bigint").alias("observed_max"),
        )
        for name, (min_value, max_value) in zip(MODEL_INPUTS, ranges, strict=True)
    ]
    unpivoted_df = filter_valid_requests(requests_df).select(
        "request_id", inline(array(*range_checks))
    )
    return unpivoted_df.filter(
        ~col("input_value").between(col("observed_min"), col("observed_max"))
    )


def _is_valid_count(value: Column) -> Column:
    return (value >= 0) & (value < float("inf")) & (value == rint(value))
