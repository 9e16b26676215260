"""Queries that build, describe and split the modelling table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gradecast.columns import FEATURES, MODEL_INPUTS
from gradecast.models.training import TrainingSet
from gradecast.operators import statistics
from gradecast.operators.grades import join_grades
from gradecast.operators.split import assign_splits
from gradecast.plans.activity import (
    DAILY_GAPS_SQL,
    LEARNER_FEATURES_SQL,
    learner_features,
)
from gradecast.plans.common import activity_log, load_labelled_inputs, usable_grades


def build_clean_grades_sql(table: str) -> str:
    """Build SQL that keeps rows with a learner ID and a numeric grade, truncated to an integer."""
    return rf"""
SELECT * EXCLUDE (number) REPLACE (trunc(number)::BIGINT AS grade)
FROM (
    SELECT *, try_cast(regexp_extract(
        grade, '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
    ) AS DOUBLE) AS number
    FROM {table}
) WHERE learner_id IS NOT NULL AND abs(number) < pow(2, 63)
"""


CLEAN_GRADES_SQL = build_clean_grades_sql("raw_grades")


def clean_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported grades as integers, dropping invalid rows."""
    return usable_grades(spark, data_dir)


MODELLING_TABLE_SQL = f"""
SELECT * FROM ({LEARNER_FEATURES_SQL}) JOIN ({CLEAN_GRADES_SQL}) USING (learner_id)
"""


def modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid grade of an active learner, with that learner's sixteen features."""
    return join_grades(
        learner_features(spark, data_dir), usable_grades(spark, data_dir)
    )


MODELLING_PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY action_count DESC, learner_id, grade))::INT AS row_no, *
FROM ({MODELLING_TABLE_SQL}) QUALIFY row_no <= 5
"""


def modelling_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most active rows of the modelling table."""
    log_df = activity_log(spark, data_dir)
    return statistics.build_preview_from_log(log_df, usable_grades(spark, data_dir))


def _build_correlation_sql(columns: Sequence[str]) -> str:
    return f"""
WITH cells AS MATERIALIZED (
    UNPIVOT (
        SELECT row_number() OVER () AS row_id, COLUMNS({list(columns)})::DOUBLE
        FROM ({MODELLING_TABLE_SQL})
    ) ON {", ".join(columns)} INTO NAME label VALUE amount
)
SELECT a.label AS column_a, b.label AS column_b,
       nullif(corr(a.amount, b.amount), 'NaN'::DOUBLE) AS correlation
FROM cells AS a JOIN cells AS b USING (row_id) GROUP BY a.label, b.label
"""


FEATURE_CORRELATION_SQL = _build_correlation_sql([*FEATURES, "grade"])


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the sixteen features and the grade, one row per cell."""
    return statistics.compute_correlation_matrix(
        modelling_table(spark, data_dir), [*FEATURES, "grade"]
    )


MODEL_INPUT_CORRELATION_SQL = _build_correlation_sql([*MODEL_INPUTS, "grade"])


def model_input_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the six model inputs and the grade."""
    return statistics.compute_correlation_matrix(
        load_labelled_inputs(spark, data_dir), [*MODEL_INPUTS, "grade"]
    )


GRADE_RANGE_SQL = f"""
SELECT min(grade) AS min_grade, max(grade) AS max_grade, count(*) AS row_count
FROM ({MODELLING_TABLE_SQL})
"""


def grade_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max modelled grade, the endpoints of the predicted = actual line."""
    return statistics.grade_range(load_labelled_inputs(spark, data_dir))


FEATURES_BY_GRADE_SQL = f"""
SELECT grade, feature, count(*) AS row_count, avg(amount) AS mean_value,
       stddev_pop(amount) AS deviation, median(amount) AS median_value
FROM (
    UNPIVOT (SELECT grade, COLUMNS({list(FEATURES)})::DOUBLE FROM ({MODELLING_TABLE_SQL}))
    ON {", ".join(FEATURES)} INTO NAME feature VALUE amount
) GROUP BY grade, feature
"""


def features_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feature, grouped by grade."""
    return statistics.features_by_grade(modelling_table(spark, data_dir))


PAUSE_THRESHOLD_SWEEP_SQL = f"""
SELECT threshold_seconds, avg(total) AS mean_total_seconds,
       nullif(corr(total, grade), 'NaN'::DOUBLE) AS correlation,
       nullif(corr(ln(1 + total), grade), 'NaN'::DOUBLE) AS log_correlation
FROM (
    SELECT learner_id, threshold_seconds,
           sum(if(gap_seconds < threshold_seconds, gap_seconds, 0))::BIGINT AS total
    FROM (SELECT *, unnest([60, 120, 300, 600, 1800]) AS threshold_seconds FROM ({DAILY_GAPS_SQL}))
    GROUP BY learner_id, threshold_seconds
) JOIN ({CLEAN_GRADES_SQL}) USING (learner_id)
GROUP BY threshold_seconds
"""


def pause_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate time on the platform with the grade at five inactivity thresholds."""
    log_df = activity_log(spark, data_dir)
    return statistics.sweep_pause_thresholds(log_df, usable_grades(spark, data_dir))


SPLIT_TRAIN_TEST_SQL = f"""
SELECT *, if(split = 'train', ntile(5) OVER (PARTITION BY split ORDER BY shuffle_rank), NULL)::INT
           AS fold
FROM (
    SELECT row_number() OVER (ORDER BY md5('42:' || learner_id), learner_id, grade) AS shuffle_rank,
           learner_id, {", ".join(MODEL_INPUTS)}, grade,
           if(shuffle_rank <= ceil(3 * count(*) OVER () / 10), 'test', 'train') AS split
    FROM ({MODELLING_TABLE_SQL})
)
"""


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model inputs with a deterministic 70/30 split and five cross-validation folds."""
    return assign_splits(load_labelled_inputs(spark, data_dir))


_STANDARDIZE_EXPRS = ", ".join(
    f"""({name} - avg({name}) FILTER (split = 'train') OVER ())
        / coalesce(nullif(stddev_pop({name}) FILTER (split = 'train') OVER (), 0), 1) AS {name}"""
    for name in MODEL_INPUTS
)
STANDARDIZE_INPUTS_SQL = (
    f"SELECT * REPLACE ({_STANDARDIZE_EXPRS}) FROM ({SPLIT_TRAIN_TEST_SQL})"
)


def standardize_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the inputs of both splits using statistics from the training split only."""
    training_set = TrainingSet.of(load_labelled_inputs(spark, data_dir))
    return training_set.scaling.apply(training_set.rows)
