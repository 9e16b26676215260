"""Evaluate linear models from previous terms against actual grades."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc_nulls_last,
    floor,
    inline,
    lit,
    percentile,
    pmod,
    sqrt,
    stddev_pop,
    struct,
    xxhash64,
)

from gradecast.functions.metrics import r_squared, rmse
from gradecast.models.model import GradeModel
from gradecast.models.store import model_from_row
from gradecast.operators.frames import union_all
from gradecast.operators.split import SEED, shuffle
from gradecast.storage import checkpoint

# Maximum number of models compiled into one pass over the data. More models need extra passes.
MODELS_PER_PASS = 16

BOOTSTRAP_REPLICATES = 4_000
BOOTSTRAP_BUCKETS = 1_024


def evaluate_models(df: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Score each saved model on graded rows. Flag the best by highest R-squared, then lowest ID."""
    grade = col("grade")
    prediction = col("prediction")
    metrics_df = (
        union_all(_predict_in_model_batches(df, saved_models))
        .groupBy("model_id")
        .agg(
            count("*").alias("row_count"),
            avg(prediction - grade).alias("mean_error"),
            rmse(grade, prediction).alias("rmse"),
            r_squared(grade, prediction).alias("r2"),
        )
    )
    scores = checkpoint(
        _left_join_to_models(saved_models, metrics_df).fillna(0, "row_count")
    )
    best = scores.orderBy(desc_nulls_last("r2"), "model_id").first()
    return scores.withColumn("is_best", col("model_id") == best.model_id)


def error_by_grade(df: DataFrame, model: GradeModel) -> DataFrame:
    """Return prediction summary statistics and RMSE for each actual grade."""
    by_grade = model.predict(df).groupBy("grade")
    return by_grade.agg(
        count("*").alias("row_count"),
        avg("prediction").alias("mean_prediction"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        rmse(col("grade"), col("prediction")).alias("rmse"),
    )


def input_drift(features_df: DataFrame, model: GradeModel) -> DataFrame:
    """Measure each feature's drift from the data used to fit the model's scaling.

    `mean_shift` is in training standard deviations. With no drift, it is 0 and `spread_ratio` is 1.
    """
    feature_cols = list(model.scaling.inputs)
    scaled_df = model.scaling.apply(features_df).unpivot(
        [], feature_cols, "input_name", "value"
    )
    return scaled_df.groupBy("input_name").agg(
        count("*").alias("learner_count"),
        avg("value").alias("mean_shift"),
        stddev_pop("value").alias("spread_ratio"),
        count_if(F.abs("value") > 3).alias("beyond_three_deviations"),
    )


def bootstrap_rmse(
    df: DataFrame, saved_models: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return each saved model's RMSE with a 95% bootstrap confidence interval.

    Rows are randomly assigned to buckets and the buckets are resampled, which has the same variance
    as resampling rows (Chamandy et al., 2012). All rows are used, but the cost of the replicates
    is independent of table size. Empty buckets are also sampled, so on a small table this reduces
    to a row-level Poisson bootstrap.
    """
    bucket = pmod(xxhash64("shuffle_rank", lit(seed)), BOOTSTRAP_BUCKETS)
    bucketed_df = checkpoint(shuffle(df, seed=seed).withColumn("bucket", bucket))
    resamples = df.sparkSession.range(BOOTSTRAP_REPLICATES * BOOTSTRAP_BUCKETS).select(
        floor(col("id") / BOOTSTRAP_BUCKETS).alias("replicate"),
        pmod(xxhash64(lit(seed), "id"), BOOTSTRAP_BUCKETS).alias("bucket"),
    )
    intervals = (
        _compute_bootstrap_intervals(batch, resamples)
        for batch in _predict_in_model_batches(bucketed_df, saved_models)
    )
    return _left_join_to_models(saved_models, union_all(intervals))


def _compute_bootstrap_intervals(
    predictions: DataFrame, resamples: DataFrame
) -> DataFrame:
    """Compute RMSE and its 95% percentile interval for one batch of models.

    The broadcast holds at most `MODELS_PER_PASS` times `BOOTSTRAP_BUCKETS` rows.
    """
    error = col("prediction") - col("grade")
    bucket_stats = predictions.groupBy("model_id", "bucket").agg(
        count("*").alias("rows"), F.sum(error * error).alias("squares")
    )
    pooled_rmse = sqrt(F.sum("squares") / F.sum("rows")).alias("rmse")
    bounds = (
        resamples.join(broadcast(bucket_stats), "bucket")
        .groupBy("model_id", "replicate")
        .agg(pooled_rmse)
        .groupBy("model_id")
        .agg(
            percentile("rmse", 0.025).alias("rmse_low"),
            percentile("rmse", 0.975).alias("rmse_high"),
        )
    )
    return bucket_stats.groupBy("model_id").agg(pooled_rmse).join(bounds, "model_id")


def _predict_in_model_batches(
    df: DataFrame, saved_models: DataFrame
) -> Iterator[DataFrame]:
    """For each batch of models, yield `df` exploded by model, with `model_id` and `prediction`."""
    model_rows = saved_models.toLocalIterator()
    while batch := [model_from_row(row) for row in islice(model_rows, MODELS_PER_PASS)]:
        prediction_structs = [
            struct(
                model.label(),
                model.predictor.expression(model.scaling).alias("prediction"),
            )
            for model in batch
        ]
        yield df.select("*", inline(array(*prediction_structs)))


def _left_join_to_models(saved_models: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Left join metrics onto the model IDs so models without evaluation data still get a row."""
    return saved_models.select("model_id").join(metrics_df, "model_id", "left")
