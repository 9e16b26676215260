"""Descriptions of the modelling table: how behaviour and grades go together."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    row_number,
    stddev_pop,
    struct,
    when,
)

from gradecast.functions import clock
from gradecast.functions.metrics import pearson_correlation
from gradecast.operators.events import filter_with_learner
from gradecast.operators.features import unpivot_features, learner_features
from gradecast.operators.frames import create_summary_df
from gradecast.operators.gaps import daily_gaps
from gradecast.operators.grades import join_grades
from gradecast.operators.moments import compute_table_moments
from gradecast.operators.ordering import with_running_total
from gradecast.storage import checkpoint

PAUSE_THRESHOLDS = (60, 120, 300, 600, 1800)


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """The most active rows of the modelling table, numbered from 1."""
    sort_cols = [desc("action_count"), "learner_id", "grade"]
    row_no = row_number().over(Window.orderBy(*sort_cols)).alias("row_no")
    return df.orderBy(*sort_cols).limit(num_rows).select(row_no, "*")


def build_preview_from_log(
    log: DataFrame, grades: DataFrame, num_rows: int = 5
) -> DataFrame:
    """Return the same rows as `preview`, computing features only for the selected learners."""
    count_exprs = count("*").alias("action_count"), count("event_time").alias(
        "timed_actions"
    )
    activity = (
        filter_with_learner(log)
        .groupBy("learner_id")
        .agg(*count_exprs)
        .filter(col("timed_actions") > 0)
    )
    top_rows = preview(join_grades(activity, grades), num_rows).collect()
    is_selected = col("learner_id").isin([row.learner_id for row in top_rows])
    return preview(
        join_grades(
            learner_features(log.filter(is_selected)), grades.filter(is_selected)
        ),
        num_rows,
    )


def grade_range(df: DataFrame) -> DataFrame:
    """Return the minimum grade, maximum grade and row count."""
    return df.agg(
        F.min("grade").alias("min_grade"),
        F.max("grade").alias("max_grade"),
        count("*").alias("row_count"),
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair; null if either is constant."""
    matrix = compute_table_moments(df, columns).correlation()
    rows = [(columns[i], columns[j], value) for (i, j), value in np.ndenumerate(matrix)]
    schema = "column_a string, column_b string, correlation double"
    return create_summary_df(df.sparkSession, rows, schema)


def features_by_grade(df: DataFrame) -> DataFrame:
    """Compute each feature's mean, population standard deviation and exact median per grade.

    Spark's `median` holds a whole group in one task's memory, so the median is computed by rank.
    """
    indexed = checkpoint(df.withColumn("row_id", monotonically_increasing_id()))
    unpivoted = unpivot_features(indexed, keep=["grade", "row_id"])
    ranked = with_running_total(
        unpivoted, ["grade", "feature"], ["value", "row_id"], lit(1)
    )
    is_median_row = F.abs(2 * col("total_before") + 1 - col("group_total")) <= 1
    return ranked.groupBy("grade", "feature").agg(
        count("*").alias("row_count"),
        avg("value").alias("mean_value"),
        stddev_pop("value").alias("deviation"),
        avg(when(is_median_row, col("value"))).alias("median_value"),
    )


def sweep_pause_thresholds(
    log: DataFrame, grades: DataFrame, thresholds: Sequence[int] = PAUSE_THRESHOLDS
) -> DataFrame:
    """Compute the mean time spent and the time-grade correlation for each idle timeout."""
    total_exprs = [
        struct(
            lit(threshold).alias("threshold_seconds"),
            F.sum(clock.active_gap_seconds(col("gap_seconds"), threshold)).alias(
                "total"
            ),
        )
        for threshold in thresholds
    ]
    learner_totals = (
        daily_gaps(log).groupBy("learner_id").agg(array(*total_exprs).alias("totals"))
    )
    total, grade = col("total"), col("grade")
    threshold_stats = (
        join_grades(learner_totals, grades)
        .select(grade, inline("totals"))
        .groupBy("threshold_seconds")
        .agg(
            avg(total).alias("mean_total_seconds"),
            pearson_correlation(total, grade).alias("correlation"),
            pearson_correlation(log1p(total), grade).alias("log_correlation"),
        )
    )
    thresholds_df = create_summary_df(
        log.sparkSession, zip(thresholds), "threshold_seconds int"
    )
    return thresholds_df.join(threshold_stats, "threshold_seconds", "left")
