"""Queries that apply and evaluate the linear models saved from earlier terms."""

from pyspark.sql import DataFrame, SparkSession

from gradecast.columns import MODEL_INPUTS
from gradecast.models import evaluation, scoring, sensitivity
from gradecast.operators.features import build_learner_inputs
from gradecast.plans.activity import LEARNER_FEATURES_SQL
from gradecast.plans.common import (
    activity_log,
    load_current_model,
    load_labelled_inputs,
    stored,
    usable_grades,
)
from gradecast.plans.modelling import CLEAN_GRADES_SQL, MODELLING_TABLE_SQL
from gradecast.sources.tables import read_table

CURRENT_MODEL_SQL = "(SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1)"


def build_prediction_sql(**overrides: str) -> str:
    """Build SQL for a saved model's prediction, optionally overriding inputs with expressions."""
    terms = (
        f"{name}_weight * (({overrides.get(name, name)} - {name}_mean) / {name}_scale)"
        for name in MODEL_INPUTS
    )
    return f"(intercept + {' + '.join(terms)})"


_IS_MISSING_EXPRS = {name: f"coalesce(isnan({name}), true)" for name in MODEL_INPUTS}
_FILL_DEFAULT_EXPRS = ", ".join(
    f"if({_IS_MISSING_EXPRS[name]}, {default}, {name}) AS {name}"
    for name, default in scoring.DEFAULT_INPUTS.items()
)
_IS_VALID = " AND ".join(
    f"isfinite({name}) AND {name} = abs(trunc({name}))" for name in MODEL_INPUTS
)
PREPARE_SCORING_INPUTS_SQL = f"""
SELECT *, {_IS_VALID} AS is_valid
FROM (
    SELECT request_id, {_FILL_DEFAULT_EXPRS},
           {" + ".join(f"{flag}::INT" for flag in _IS_MISSING_EXPRS.values())} AS defaults_used
    FROM scoring_requests
)
"""


def prepare_scoring_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing inputs with defaults and flag whether each request is valid for scoring."""
    return scoring.prepare_requests(_read_scoring_requests(spark, data_dir))


SCORE_REQUESTS_SQL = f"""
SELECT request_id, model_id, is_valid, if(is_valid, {build_prediction_sql()}, NULL) AS prediction
FROM ({PREPARE_SCORING_INPUTS_SQL}), {CURRENT_MODEL_SQL}
"""


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the current model and persist the predictions as a table."""
    scored_df = scoring.score_requests(
        _read_scoring_requests(spark, data_dir), load_current_model(spark, data_dir)
    )
    return stored(scored_df, "request-predictions")


SENSITIVITY_SURFACE_SQL = f"""
SELECT request_id, i::INT AS i, j::INT AS j, x AS active_days, y AS active_interactions,
       {build_prediction_sql(active_days="x", active_interactions="y")} AS prediction
FROM (
    SELECT *, point // 30 AS i, point % 30 AS j, (1 + j)::DOUBLE AS x, 5 + 95 * i / 29 AS y
    FROM (SELECT *, unnest(range(900)) AS point FROM ({PREPARE_SCORING_INPUTS_SQL}) WHERE is_valid)
), {CURRENT_MODEL_SQL}
"""


def sensitivity_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid request's grade over a 30 by 30 grid of active days and interactions."""
    return sensitivity.predict_request_surfaces(
        _read_scoring_requests(spark, data_dir), load_current_model(spark, data_dir)
    )


REQUESTS_OUTSIDE_OBSERVED_RANGE_SQL = f"""
SELECT request_id, input_name, input_value, observed_min, observed_max
FROM (
    UNPIVOT (SELECT * FROM ({PREPARE_SCORING_INPUTS_SQL}) WHERE is_valid)
    ON {", ".join(MODEL_INPUTS)} INTO NAME input_name VALUE input_value
) JOIN (
    SELECT input_name, min(seen) AS observed_min, max(seen) AS observed_max
    FROM ({MODELLING_TABLE_SQL}) UNPIVOT (seen FOR input_name IN ({", ".join(MODEL_INPUTS)}))
    GROUP BY input_name
) USING (input_name)
WHERE input_value < observed_min OR input_value > observed_max
"""


def requests_outside_observed_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request inputs outside the range of the labelled data, where a model extrapolates."""
    requests_df = _read_scoring_requests(spark, data_dir)
    return scoring.find_out_of_range_inputs(
        requests_df, load_labelled_inputs(spark, data_dir)
    )


SCORE_LEARNERS_SQL = f"""
SELECT learner_id, model_id,
       learner_id IN (SELECT learner_id FROM ({CLEAN_GRADES_SQL})) AS has_grade,
       {build_prediction_sql()} AS prediction
FROM ({LEARNER_FEATURES_SQL}), {CURRENT_MODEL_SQL}
"""


def score_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every active learner with the current model and persist the predictions as a table."""
    inputs_df = build_learner_inputs(activity_log(spark, data_dir))
    model = load_current_model(spark, data_dir)
    scored_df = scoring.score_learners(inputs_df, usable_grades(spark, data_dir), model)
    return stored(scored_df, "learner-predictions")


_FILL_ZERO_EXPRS = {name: f"coalesce({name}, 0)" for name in MODEL_INPUTS}
AT_RISK_LEARNERS_SQL = f"""
SELECT course_id, (row_number() OVER lowest_first)::INT AS risk_rank, learner_id, prediction
FROM (
    SELECT course_id, learner_id, {build_prediction_sql(**_FILL_ZERO_EXPRS)} AS prediction
    FROM course_roster LEFT JOIN ({LEARNER_FEATURES_SQL}) USING (learner_id), {CURRENT_MODEL_SQL}
)
WINDOW lowest_first AS (PARTITION BY course_id ORDER BY prediction, learner_id)
QUALIFY risk_rank <= 10
"""


def at_risk_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten learners with the lowest predicted grades in each course."""
    inputs_df = build_learner_inputs(activity_log(spark, data_dir))
    model = load_current_model(spark, data_dir)
    return scoring.get_lowest_predictions_by_course(
        inputs_df, read_table(spark, data_dir, "course_roster"), model
    )


LEARNER_SENSITIVITY_CURVES_SQL = " UNION ALL ".join(
    f"""
SELECT learner_id, '{name}' AS input_name, step::INT AS step_no, ({value})::DOUBLE AS input_value,
       {build_prediction_sql(**{name: "input_value"})} AS prediction,
       prediction - {build_prediction_sql()} AS grade_change
FROM (SELECT *, unnest(range(30)) AS step FROM ({LEARNER_FEATURES_SQL})), {CURRENT_MODEL_SQL}
"""
    for name, value in [
        ("active_days", "1 + step"),
        ("active_interactions", "5 + 95 * step / 29"),
    ]
)


def learner_sensitivity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each learner's grade while varying active days and interactions one at a time."""
    inputs_df = build_learner_inputs(activity_log(spark, data_dir))
    return sensitivity.predict_learner_curves(
        inputs_df, load_current_model(spark, data_dir)
    )


EVALUATE_SAVED_MODELS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY r2 DESC NULLS LAST, model_id) = 1 AS is_best
FROM (
    SELECT model_id, count(*) AS row_count, avg(miss) AS mean_error, sqrt(avg(miss * miss)) AS rmse,
           CASE WHEN count(*) < 2 THEN NULL
                WHEN min(grade) = max(grade) THEN (rmse = 0)::DOUBLE
                ELSE 1 - avg(miss * miss) / var_pop(grade) END AS r2
    FROM (SELECT *, {build_prediction_sql()} - grade AS miss FROM ({MODELLING_TABLE_SQL}), saved_models)
    GROUP BY model_id
)
"""


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model against this term's actual grades and flag the best one."""
    models_df = read_table(spark, data_dir, "saved_models")
    return evaluation.evaluate_models(load_labelled_inputs(spark, data_dir), models_df)


PREDICTION_ERROR_BY_GRADE_SQL = f"""
SELECT grade, count(*) AS row_count, avg(prediction) AS mean_prediction,
       min(prediction) AS min_prediction, max(prediction) AS max_prediction,
       sqrt(avg(pow(prediction - grade, 2))) AS rmse
FROM (SELECT grade, {build_prediction_sql()} AS prediction FROM ({MODELLING_TABLE_SQL}), {CURRENT_MODEL_SQL})
GROUP BY grade
"""


def prediction_error_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current model's error by actual grade to show over- or underprediction."""
    return evaluation.error_by_grade(
        load_labelled_inputs(spark, data_dir), load_current_model(spark, data_dir)
    )


MODEL_INPUT_DRIFT_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS input_name, count(*) AS learner_count, avg(scaled) AS mean_shift,
       stddev_pop(scaled) AS spread_ratio,
       count(*) FILTER (abs(scaled) > 3) AS beyond_three_deviations
FROM (
    SELECT ({name} - {name}_mean) / {name}_scale AS scaled
    FROM ({LEARNER_FEATURES_SQL}), {CURRENT_MODEL_SQL}
)
""" for name in MODEL_INPUTS)


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure this term's input drift from the current model's training data, without labels."""
    inputs_df = build_learner_inputs(activity_log(spark, data_dir))
    return evaluation.input_drift(inputs_df, load_current_model(spark, data_dir))


def bootstrap_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each saved model's RMSE.

    The intervals help distinguish real differences between models from sampling noise.
    """
    models_df = read_table(spark, data_dir, "saved_models")
    return evaluation.bootstrap_rmse(load_labelled_inputs(spark, data_dir), models_df)


def _read_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")
