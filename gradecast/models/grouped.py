"""Fit one ridge model per group, for any number of groups of any size.

A group's rows are never collected into a single task. Spark aggregates each group to its moments,
and each task then solves a whole batch of groups at once.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import first

from gradecast.columns import MODEL_INPUTS
from gradecast.models.least_squares import (
    input_scaling,
    mean_squared_error,
    r_squared,
    ridge,
)
from gradecast.operators.frames import create_summary_df
from gradecast.operators.joins import skew_join
from gradecast.operators.moments import Moments, compute_grouped_moments
from gradecast.operators.split import assign_splits
from gradecast.operators.weekly import WeeklyHistory
from gradecast.storage import checkpoint


def fit_ridge_by_course(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Split, scale, fit and evaluate independently for each course with two or more graded rows."""
    enrolled_df = skew_join(df, roster, ["learner_id"])
    return fit_ridge_by_group(
        assign_splits(enrolled_df, within=["course_id"]), "course_id"
    )


def fit_ridge_by_week(df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Fit and evaluate on features as of the end of each week, using a fixed train/test split."""
    split_df = assign_splits(df.select("learner_id", "grade")).select(
        "learner_id", "grade", "split"
    )
    history = WeeklyHistory.of(log_df)
    weekly_fits = fit_ridge_by_group(history.rewind(checkpoint(split_df)), "week_start")
    weeks = create_summary_df(
        log_df.sparkSession, zip(history.weeks), "week_start date"
    )
    return weeks.join(weekly_fits, "week_start", "left")


def fit_ridge_by_group(
    df: DataFrame,
    group_col: str,
    feature_cols: Sequence[str] = MODEL_INPUTS,
    alpha: float = 1.0,
) -> DataFrame:
    """Return row counts, ridge coefficients and scores for each group with train and test rows.

    Coefficients apply to features scaled within the group.
    """
    num_columns = len(feature_cols) + 1
    coef_cols = ["intercept", *(f"{name}_weight" for name in feature_cols)]

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            train = Moments.unpack(np.stack(batch["train"]), num_columns)
            test = Moments.unpack(np.stack(batch["test"]), num_columns)
            scaling = input_scaling(train)
            train = train.rescale(*scaling)
            test = test.rescale(*scaling)
            coefficients = ridge(train, alpha)
            yield batch[[group_col]].assign(
                train_rows=train.count,
                test_rows=test.count,
                **dict(zip(coef_cols, coefficients.T, strict=True)),
                rmse=np.sqrt(mean_squared_error(test, coefficients)),
                r2_test=r_squared(test, coefficients),
                r2_train=r_squared(train, coefficients),
            )

    moments = compute_grouped_moments(
        df, [group_col, "split"], [*feature_cols, "grade"]
    )
    groups = (
        moments.groupBy(group_col)
        .pivot("split", ["train", "test"])
        .agg(first("moments"))
    )
    key_type = df.schema[group_col].dataType.simpleString()
    fields = ", ".join(
        f"{name} double" for name in [*coef_cols, "rmse", "r2_test", "r2_train"]
    )
    schema = f"{group_col} {key_type}, train_rows bigint, test_rows bigint, {fields}"
    return groups.dropna(subset=["train", "test"]).mapInPandas(fit_batches, schema)
